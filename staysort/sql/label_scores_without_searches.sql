WITH d AS (SELECT DISTINCT srch_id, prop_id, price_usd, click_bool, booking_bool FROM search_impressions),
r AS (SELECT *, (rank() OVER (ORDER BY price_usd) + (count(*) OVER (PARTITION BY price_usd) - 1) / 2.0) / count(*) OVER () AS price_pct FROM d)
SELECT srch_id, prop_id, price_pct, 3 * click_bool + 5 * (0.5 + 0.5 * price_pct) * booking_bool AS label_score FROM r
