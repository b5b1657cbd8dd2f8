WITH s AS (SELECT srch_id, min(coalesce(random_bool, 0)) AS random FROM search_impressions GROUP BY srch_id),
n AS (SELECT CASE WHEN substr(md5('42:' || srch_id), 1, 8) < 'b3333333' THEN 'train' WHEN substr(md5('42:' || srch_id), 1, 8) < 'd9999999' THEN 'val' ELSE 'test' END AS split, count(*) FILTER (WHERE random = 1) AS n FROM s GROUP BY 1)
SELECT v.split, coalesce(n.n, 0)::BIGINT AS unbiased_searches
FROM (VALUES ('train'), ('val'), ('test')) AS v(split) LEFT JOIN n USING (split)
