WITH d AS (SELECT DISTINCT ON (srch_id, prop_id) * FROM search_impressions)
SELECT 'prop_starrating' AS column_name, CAST(prop_starrating AS INTEGER) AS value, count(*) AS cnt FROM d GROUP BY 2
UNION ALL
SELECT 'srch_saturday_night_bool', CAST(v AS INTEGER), count(*) FROM (SELECT srch_id, min(srch_saturday_night_bool) AS v FROM d GROUP BY 1) GROUP BY 2
