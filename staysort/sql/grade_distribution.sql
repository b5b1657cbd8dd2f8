WITH d AS (SELECT DISTINCT ON (srch_id, prop_id) * FROM search_impressions), lab AS (
  SELECT *, 3 * click_bool + 5 * (0.5 + 0.5 * pct) * booking_bool AS label_score
  FROM (SELECT *, (rank() OVER (PARTITION BY srch_id ORDER BY price_usd)
                   + (count(*) OVER (PARTITION BY srch_id, price_usd) - 1) / 2.0)
                  / count(*) OVER (PARTITION BY srch_id) AS pct
        FROM d)
),
gr AS (
  SELECT *, CASE WHEN mx > mn AND label_score <> 0
                 THEN CAST(least(greatest(floor((label_score - mn) / (mx - mn) * 4), 0), 4) AS INTEGER)
                 ELSE 0 END AS grade
  FROM (SELECT *, min(label_score) OVER (PARTITION BY srch_id) AS mn,
                  max(label_score) OVER (PARTITION BY srch_id) AS mx FROM lab)
), g AS (SELECT range AS grade FROM range(5)),
c AS (SELECT grade, count(*) AS n FROM gr GROUP BY grade)
SELECT CAST(g.grade AS INTEGER) AS grade, coalesce(c.n, 0) AS rows, 100.0 * coalesce(c.n, 0) / (SELECT count(*) FROM gr) AS pct
FROM g LEFT JOIN c USING (grade)
