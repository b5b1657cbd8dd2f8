WITH d AS (SELECT DISTINCT srch_id, prop_id, price_usd, click_bool, booking_bool FROM search_impressions),
r AS (SELECT *, rank() OVER (PARTITION BY srch_id ORDER BY price_usd) AS low,
             count(*) OVER (PARTITION BY srch_id, price_usd) AS ties, count(*) OVER (PARTITION BY srch_id) AS n FROM d),
s AS (SELECT CASE WHEN substr(md5('42:' || srch_id), 1, 8) < 'b3333333' THEN 'train' WHEN substr(md5('42:' || srch_id), 1, 8) < 'd9999999' THEN 'val' ELSE 'test' END AS split,
             3 * click_bool + 5 * (0.5 + 0.5 * (low + (ties - 1) / 2.0) / n) * booking_bool AS score FROM r)
SELECT split, count(*) AS rows, min(score)::DOUBLE AS min, median(score)::DOUBLE AS median, avg(score)::DOUBLE AS mean,
       max(score)::DOUBLE AS max, count(*) FILTER (WHERE score > 0) AS nonzero
FROM s GROUP BY split
