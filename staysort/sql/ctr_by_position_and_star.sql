WITH d AS (SELECT DISTINCT ON (srch_id, prop_id) * FROM search_impressions)
SELECT prop_starrating, position, count(*) AS impressions, avg(click_bool) AS ctr FROM d
WHERE random_bool = 1 AND prop_starrating > 0 GROUP BY 1, 2
