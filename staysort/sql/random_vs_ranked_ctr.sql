WITH d AS (SELECT DISTINCT ON (srch_id, prop_id) * FROM search_impressions),
r AS (SELECT position, avg(click_bool) AS ctr_random FROM d WHERE random_bool = 1 GROUP BY 1),
k AS (SELECT position, avg(click_bool) AS ctr_ranked FROM d WHERE random_bool = 0 GROUP BY 1)
SELECT position, ctr_random, ctr_ranked, CASE WHEN ctr_random <> 0 THEN ctr_ranked / ctr_random END AS ratio FROM r JOIN k USING (position)
