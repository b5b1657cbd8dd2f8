WITH d AS (SELECT DISTINCT ON (srch_id, prop_id) * FROM search_impressions), sc AS (SELECT DISTINCT ON (model_version, srch_id, prop_id) * FROM ranker_scores WHERE model_version = 'ranker_v3'),
j AS (SELECT d.srch_id, d.prop_id, d.position, d.price_usd, d.click_bool, d.booking_bool, sc.score FROM d JOIN sc USING (srch_id, prop_id)),
lab AS (
  SELECT *, 3 * click_bool + 5 * (0.5 + 0.5 * pct) * booking_bool AS label_score
  FROM (SELECT *, (rank() OVER (PARTITION BY srch_id ORDER BY price_usd)
                   + (count(*) OVER (PARTITION BY srch_id, price_usd) - 1) / 2.0)
                  / count(*) OVER (PARTITION BY srch_id) AS pct
        FROM j)
),
gr AS (
  SELECT *, CASE WHEN mx > mn AND label_score <> 0
                 THEN CAST(least(greatest(floor((label_score - mn) / (mx - mn) * 4), 0), 4) AS INTEGER)
                 ELSE 0 END AS grade
  FROM (SELECT *, min(label_score) OVER (PARTITION BY srch_id) AS mn,
                  max(label_score) OVER (PARTITION BY srch_id) AS mx FROM lab)
),
b AS (SELECT srch_id, prop_id, score AS s, grade, pow(2, grade) - 1 AS G,
        1 / log2(row_number() OVER (PARTITION BY srch_id ORDER BY score DESC, position) + 1) AS D,
        1 / log2(row_number() OVER (PARTITION BY srch_id ORDER BY grade DESC) + 1) AS Di FROM gr),
m AS (SELECT *, sum(G * Di) OVER (PARTITION BY srch_id) AS M FROM b),
p AS (SELECT i.srch_id, i.prop_id AS pi, j.prop_id AS pj, 1 / (1 + exp(i.s - j.s)) AS rho,
        abs((i.G - j.G) * (i.D - j.D)) / i.M AS dz
      FROM m i JOIN m j ON i.srch_id = j.srch_id AND i.grade > j.grade WHERE i.M > 0),
x AS (SELECT srch_id, pi AS prop_id, rho * dz AS l, rho * (1 - rho) * dz AS h FROM p
      UNION ALL SELECT srch_id, pj, -rho * dz, rho * (1 - rho) * dz FROM p),
s AS (SELECT srch_id, prop_id, sum(l) AS l, sum(h) AS h FROM x GROUP BY 1, 2)
SELECT m.srch_id, m.prop_id, coalesce(s.l, 0) AS lambda, coalesce(s.h, 0) AS hess FROM m LEFT JOIN s USING (srch_id, prop_id)
