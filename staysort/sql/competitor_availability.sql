WITH d AS (SELECT DISTINCT ON (srch_id, prop_id) * FROM search_impressions) SELECT 'comp1_rate' AS column_name, 100.0 * count(comp1_rate) / count(*) AS available_pct FROM d UNION ALL SELECT 'comp2_rate' AS column_name, 100.0 * count(comp2_rate) / count(*) AS available_pct FROM d UNION ALL SELECT 'comp3_rate' AS column_name, 100.0 * count(comp3_rate) / count(*) AS available_pct FROM d UNION ALL SELECT 'comp4_rate' AS column_name, 100.0 * count(comp4_rate) / count(*) AS available_pct FROM d UNION ALL SELECT 'comp5_rate' AS column_name, 100.0 * count(comp5_rate) / count(*) AS available_pct FROM d UNION ALL SELECT 'comp6_rate' AS column_name, 100.0 * count(comp6_rate) / count(*) AS available_pct FROM d UNION ALL SELECT 'comp7_rate' AS column_name, 100.0 * count(comp7_rate) / count(*) AS available_pct FROM d UNION ALL SELECT 'comp8_rate' AS column_name, 100.0 * count(comp8_rate) / count(*) AS available_pct FROM d UNION ALL SELECT 'comp1_inv', 100.0 * count(comp1_inv) / count(*) FROM d UNION ALL SELECT 'comp2_inv', 100.0 * count(comp2_inv) / count(*) FROM d UNION ALL SELECT 'comp3_inv', 100.0 * count(comp3_inv) / count(*) FROM d UNION ALL SELECT 'comp4_inv', 100.0 * count(comp4_inv) / count(*) FROM d UNION ALL SELECT 'comp5_inv', 100.0 * count(comp5_inv) / count(*) FROM d UNION ALL SELECT 'comp6_inv', 100.0 * count(comp6_inv) / count(*) FROM d UNION ALL SELECT 'comp7_inv', 100.0 * count(comp7_inv) / count(*) FROM d UNION ALL SELECT 'comp8_inv', 100.0 * count(comp8_inv) / count(*) FROM d
