WITH d AS (SELECT DISTINCT ON (srch_id, prop_id) * FROM search_impressions)
SELECT srch_id, prop_id, price_usd / greatest(srch_length_of_stay, 1) AS price_per_night,
  CAST(srch_adults_count + srch_children_count AS INTEGER) AS total_guests,
  CASE WHEN prop_review_score IS NULL OR prop_review_score = 0 THEN 0 ELSE prop_starrating / prop_review_score END AS star_review_ratio,
  CASE WHEN visitor_hist_adr_usd IS NULL THEN 0 ELSE price_usd / greatest(visitor_hist_adr_usd, 1) END AS price_vs_visitor_hist,
  ln(1 + greatest(price_usd, 0)) AS price_log,
  CAST(rank() OVER (PARTITION BY srch_id ORDER BY price_usd) AS INTEGER) AS price_rank_in_query
FROM d
