WITH d AS (SELECT DISTINCT ON (srch_id, prop_id) * FROM search_impressions) SELECT srch_id, CAST(count(*) AS INTEGER) AS items FROM d GROUP BY srch_id
