WITH d AS (SELECT DISTINCT ON (srch_id, prop_id) * FROM search_impressions), m AS (SELECT median(prop_location_score2) AS m2 FROM d),
w AS (SELECT *, avg(price_usd) OVER (PARTITION BY srch_id) AS mp, median(price_usd) OVER (PARTITION BY srch_id) AS medp,
              coalesce(stddev_samp(price_usd) OVER (PARTITION BY srch_id), 1) AS sp,
              avg(prop_starrating) OVER (PARTITION BY srch_id) AS ms FROM d)
SELECT srch_id, prop_id, price_usd - mp AS price_diff_from_query_mean,
  price_usd / greatest(medp, 1) AS price_ratio_to_query_median,
  CASE WHEN sp = 0 THEN 0 ELSE (price_usd - mp) / sp END AS price_zscore_in_query,
  prop_starrating - ms AS star_diff_from_query_mean,
  coalesce(abs(prop_starrating - visitor_hist_starrating), 0) AS star_match_visitor_pref,
  0.6 * prop_location_score1 + 0.4 * coalesce(prop_location_score2, (SELECT m2 FROM m)) AS location_score_composite,
  CAST((CASE WHEN coalesce(comp1_rate, 0) > 0 THEN 1 ELSE 0 END) + (CASE WHEN coalesce(comp2_rate, 0) > 0 THEN 1 ELSE 0 END) + (CASE WHEN coalesce(comp3_rate, 0) > 0 THEN 1 ELSE 0 END) + (CASE WHEN coalesce(comp4_rate, 0) > 0 THEN 1 ELSE 0 END) + (CASE WHEN coalesce(comp5_rate, 0) > 0 THEN 1 ELSE 0 END) + (CASE WHEN coalesce(comp6_rate, 0) > 0 THEN 1 ELSE 0 END) + (CASE WHEN coalesce(comp7_rate, 0) > 0 THEN 1 ELSE 0 END) + (CASE WHEN coalesce(comp8_rate, 0) > 0 THEN 1 ELSE 0 END) AS INTEGER) AS competitor_rate_advantage,
  CAST((CASE WHEN coalesce(comp1_rate, 0) < 0 THEN 1 ELSE 0 END) + (CASE WHEN coalesce(comp2_rate, 0) < 0 THEN 1 ELSE 0 END) + (CASE WHEN coalesce(comp3_rate, 0) < 0 THEN 1 ELSE 0 END) + (CASE WHEN coalesce(comp4_rate, 0) < 0 THEN 1 ELSE 0 END) + (CASE WHEN coalesce(comp5_rate, 0) < 0 THEN 1 ELSE 0 END) + (CASE WHEN coalesce(comp6_rate, 0) < 0 THEN 1 ELSE 0 END) + (CASE WHEN coalesce(comp7_rate, 0) < 0 THEN 1 ELSE 0 END) + (CASE WHEN coalesce(comp8_rate, 0) < 0 THEN 1 ELSE 0 END) AS INTEGER) AS competitor_rate_disadvantage,
  (coalesce(comp1_rate, 0) + coalesce(comp2_rate, 0) + coalesce(comp3_rate, 0) + coalesce(comp4_rate, 0) + coalesce(comp5_rate, 0) + coalesce(comp6_rate, 0) + coalesce(comp7_rate, 0) + coalesce(comp8_rate, 0)) / 8.0 AS competitor_rate_mean,
  CAST((CASE WHEN coalesce(comp1_inv, 0) = 1 THEN 1 ELSE 0 END) + (CASE WHEN coalesce(comp2_inv, 0) = 1 THEN 1 ELSE 0 END) + (CASE WHEN coalesce(comp3_inv, 0) = 1 THEN 1 ELSE 0 END) + (CASE WHEN coalesce(comp4_inv, 0) = 1 THEN 1 ELSE 0 END) + (CASE WHEN coalesce(comp5_inv, 0) = 1 THEN 1 ELSE 0 END) + (CASE WHEN coalesce(comp6_inv, 0) = 1 THEN 1 ELSE 0 END) + (CASE WHEN coalesce(comp7_inv, 0) = 1 THEN 1 ELSE 0 END) + (CASE WHEN coalesce(comp8_inv, 0) = 1 THEN 1 ELSE 0 END) AS INTEGER) AS competitor_inv_advantage
FROM w
