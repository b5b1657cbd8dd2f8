WITH d AS (SELECT DISTINCT ON (srch_id, prop_id) * FROM search_impressions), s AS (SELECT *, CASE WHEN substr(md5('42:' || CAST(srch_id AS VARCHAR)), 1, 8) < 'b3333333' THEN 'train' WHEN substr(md5('42:' || CAST(srch_id AS VARCHAR)), 1, 8) < 'd9999999' THEN 'val' ELSE 'test' END AS split FROM d),
p AS (SELECT split, srch_id, count(*) n, sum(click_bool) c, sum(booking_bool) b, max(random_bool) r FROM s GROUP BY 1, 2)
SELECT split, count(*) AS searches, sum(n) AS rows, sum(c) / sum(n) AS click_rate, sum(b) / sum(n) AS booking_rate,
       count(*) FILTER (WHERE r = 1) AS random_searches FROM p GROUP BY split
