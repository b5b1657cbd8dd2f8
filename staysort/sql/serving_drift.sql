WITH a AS (SELECT DISTINCT ON (srch_id, prop_id) * EXCLUDE (date_time, position, click_bool, booking_bool, gross_bookings_usd) FROM search_impressions),
b AS (SELECT DISTINCT ON (srch_id, prop_id) * EXCLUDE (date_time) FROM unlabelled_impressions),
la AS (SELECT column_name, x FROM (SELECT CAST(COLUMNS(lambda c: NOT ends_with(c, '_id')) AS DOUBLE) FROM a) UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(*)))),
lb AS (SELECT column_name, x FROM (SELECT CAST(COLUMNS(lambda c: NOT ends_with(c, '_id')) AS DOUBLE) FROM b) UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(*)))),
v AS (SELECT column_name, x, sum(p) AS p, sum(q) AS q FROM (SELECT column_name, x, 1 AS p, 0 AS q FROM la UNION ALL SELECT column_name, x, 0, 1 FROM lb) GROUP BY ALL),
m AS (SELECT column_name, sum(p) FILTER (x IS NULL) AS mp, sum(q) FILTER (x IS NULL) AS mq, sum(p) AS np, sum(q) AS nq FROM v GROUP BY column_name),
c AS (SELECT column_name, sum(p) OVER w / nullif(sum(p) OVER t, 0) AS fp, sum(q) OVER w / nullif(sum(q) OVER t, 0) AS fq FROM v WHERE x IS NOT NULL
  WINDOW w AS (PARTITION BY column_name ORDER BY x), t AS (PARTITION BY column_name))
SELECT m.column_name, coalesce(mp, 0) / np AS labelled_missing, coalesce(mq, 0) / nq AS unlabelled_missing, max(abs(fp - fq)) AS distance
FROM m LEFT JOIN c USING (column_name) GROUP BY ALL
