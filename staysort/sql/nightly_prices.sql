WITH d AS (SELECT DISTINCT srch_id, prop_id, site_id, price_usd, prop_log_historical_price h, srch_length_of_stay n FROM search_impressions),
s AS (SELECT site_id, CASE WHEN count(DISTINCT n) > 1 AND regr_slope(ln(price_usd) - h, ln(n)) > 0.5 THEN 'stay' ELSE 'night' END AS basis
      FROM d WHERE price_usd > 0 AND h > 0 AND n > 0 GROUP BY site_id)
SELECT srch_id, prop_id, site_id, coalesce(basis, 'night') AS price_basis,
       CASE WHEN basis = 'stay' THEN price_usd / greatest(n, 1) ELSE price_usd END AS nightly_price
FROM d LEFT JOIN s USING (site_id)
