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
), sc AS (SELECT DISTINCT ON (model_version, srch_id, prop_id) * FROM ranker_scores),
ev AS (
  SELECT e.model_version, g.srch_id, g.prop_id, g.position, g.grade, g.random_bool, g.srch_destination_id,
         g.price_usd, g.click_bool, g.booking_bool, g.prop_starrating,
         coalesce(s.score, '-Infinity'::DOUBLE) AS ms, -CAST(g.position AS DOUBLE) AS bs
  FROM gr g JOIN (SELECT DISTINCT model_version, srch_id FROM sc) e USING (srch_id)
  LEFT JOIN sc s ON s.model_version = e.model_version AND s.srch_id = g.srch_id AND s.prop_id = g.prop_id
),
rk AS (
  SELECT *,
    row_number() OVER (PARTITION BY model_version, srch_id ORDER BY ms DESC, position) AS rn_m,
    row_number() OVER (PARTITION BY model_version, srch_id ORDER BY bs DESC, position) AS rn_b,
    row_number() OVER (PARTITION BY model_version, srch_id ORDER BY grade DESC) AS irn,
    avg(grade) OVER (PARTITION BY model_version, srch_id, ms) AS tg_m,
    avg(grade) OVER (PARTITION BY model_version, srch_id, bs) AS tg_b
  FROM ev
),
ps AS (
  SELECT model_version, srch_id, count(*) AS items, min(random_bool) AS min_random,
    sum(CASE WHEN rn_m <= 5 THEN tg_m / log2(rn_m + 1) ELSE 0 END) AS dm5,
    sum(CASE WHEN rn_b <= 5 THEN tg_b / log2(rn_b + 1) ELSE 0 END) AS db5,
    sum(CASE WHEN irn <= 5 THEN grade / log2(irn + 1) ELSE 0 END) AS i5,
    sum(CASE WHEN rn_m <= 10 THEN tg_m / log2(rn_m + 1) ELSE 0 END) AS dm10,
    sum(CASE WHEN rn_b <= 10 THEN tg_b / log2(rn_b + 1) ELSE 0 END) AS db10,
    sum(CASE WHEN irn <= 10 THEN grade / log2(irn + 1) ELSE 0 END) AS i10,
    min(CASE WHEN grade >= 1 THEN rn_m END) AS fm, min(CASE WHEN grade >= 1 THEN rn_b END) AS fb
  FROM rk GROUP BY model_version, srch_id
),
pq AS (
  SELECT model_version, srch_id, items, min_random,
    CASE WHEN items >= 2 THEN CASE WHEN i5 > 0 THEN dm5 / i5 ELSE 0 END END AS m5,
    CASE WHEN items >= 2 THEN CASE WHEN i5 > 0 THEN db5 / i5 ELSE 0 END END AS b5,
    CASE WHEN items >= 2 THEN CASE WHEN i10 > 0 THEN dm10 / i10 ELSE 0 END END AS m10,
    CASE WHEN items >= 2 THEN CASE WHEN i10 > 0 THEN db10 / i10 ELSE 0 END END AS b10,
    coalesce(1.0 / fm, 0) AS rr_m, coalesce(1.0 / fb, 0) AS rr_b
  FROM ps
), pr AS (SELECT model_version, srch_id, m5, b5, m5 - b5 AS d FROM pq WHERE items >= 2),
r AS (SELECT *, row_number() OVER (PARTITION BY model_version ORDER BY d DESC, srch_id) AS rank FROM pr)
SELECT model_version, CAST(rank AS INTEGER) AS rank, srch_id, m5 AS model_ndcg, b5 AS original_ndcg, d AS improvement FROM r WHERE rank <= 10
