WITH d AS (SELECT DISTINCT ON (srch_id, prop_id) * FROM search_impressions)
SELECT srch_id, CAST(count(*) AS INTEGER) AS items, avg(price_usd) AS price_mean, stddev_samp(price_usd) AS price_std,
  min(price_usd) AS price_min, max(price_usd) AS price_max, max(price_usd) - min(price_usd) AS price_range,
  CASE WHEN avg(price_usd) <> 0 THEN stddev_samp(price_usd) / avg(price_usd) END AS cv FROM d GROUP BY srch_id
