WITH d AS (SELECT DISTINCT ON (srch_id, prop_id) * FROM search_impressions), s AS (SELECT comp1_rate AS v FROM d UNION ALL SELECT comp2_rate AS v FROM d UNION ALL SELECT comp3_rate AS v FROM d UNION ALL SELECT comp4_rate AS v FROM d UNION ALL SELECT comp5_rate AS v FROM d UNION ALL SELECT comp6_rate AS v FROM d UNION ALL SELECT comp7_rate AS v FROM d UNION ALL SELECT comp8_rate AS v FROM d) SELECT v + 0.0 AS value, count(*) AS cnt FROM s WHERE v IS NOT NULL GROUP BY 1
