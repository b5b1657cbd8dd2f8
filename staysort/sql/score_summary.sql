WITH sc AS (SELECT DISTINCT ON (model_version, srch_id, prop_id) * FROM ranker_scores),
t AS (SELECT *, count(*) OVER (PARTITION BY model_version, srch_id, score) > 1 AS tie FROM sc)
SELECT model_version, count(*) AS rows, count(DISTINCT srch_id) AS searches, min(score) AS min, quantile_cont(score, 0.5) AS median,
  avg(score) AS mean, max(score) AS max, stddev_pop(score) AS std, count(*) FILTER (WHERE score = 0) AS zeros,
  count(*) FILTER (WHERE tie) AS tied_rows FROM t GROUP BY 1
