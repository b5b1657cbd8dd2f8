WITH d AS (SELECT DISTINCT ON (srch_id, prop_id) * FROM search_impressions), t AS (SELECT * FROM d WHERE CASE WHEN substr(md5('42:' || CAST(srch_id AS VARCHAR)), 1, 8) < 'b3333333' THEN 'train' WHEN substr(md5('42:' || CAST(srch_id AS VARCHAR)), 1, 8) < 'd9999999' THEN 'val' ELSE 'test' END = 'train'),
p AS (SELECT prop_id, count(*) AS n, sum(click_bool) AS c FROM t GROUP BY 1)
SELECT count(*) AS properties, count(*) FILTER (WHERE n < 10) AS low_support, count(*) FILTER (WHERE n > 100) AS high_support,
  avg(CASE WHEN n < 10 THEN c / n END) AS raw_mean, avg(CASE WHEN n < 10 THEN (c + 1.5) / (n + 30) END) AS smoothed_mean FROM p
