WITH d AS (SELECT DISTINCT ON (srch_id, prop_id) * FROM search_impressions), r AS (SELECT * FROM d WHERE random_bool = 1),
q AS (SELECT quantile_cont(price_usd, 0.25) AS q1, quantile_cont(price_usd, 0.5) AS q2, quantile_cont(price_usd, 0.75) AS q3 FROM r)
SELECT CASE WHEN price_usd <= q1 THEN 1 WHEN price_usd <= q2 THEN 2 WHEN price_usd <= q3 THEN 3 ELSE 4 END AS tier, position,
  count(*) AS impressions, avg(click_bool) AS ctr FROM r, q GROUP BY 1, 2
