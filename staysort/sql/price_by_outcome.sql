WITH d AS (SELECT DISTINCT ON (srch_id, prop_id) * FROM search_impressions)
SELECT click_bool, booking_bool, count(*) AS rows, round(avg(price_usd), 2) AS price_mean, round(quantile_cont(price_usd, 0.5), 2) AS price_median
FROM d GROUP BY 1, 2
