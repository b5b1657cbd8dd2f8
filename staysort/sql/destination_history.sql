WITH d AS (SELECT DISTINCT ON (srch_id, prop_id) * FROM search_impressions), t AS (SELECT * FROM d WHERE CASE WHEN substr(md5('42:' || CAST(srch_id AS VARCHAR)), 1, 8) < 'b3333333' THEN 'train' WHEN substr(md5('42:' || CAST(srch_id AS VARCHAR)), 1, 8) < 'd9999999' THEN 'val' ELSE 'test' END = 'train')
SELECT srch_destination_id, avg(price_usd) AS dest_avg_price, avg(prop_starrating) AS dest_avg_star,
  (sum(booking_bool) + 1.5) / (count(*) + 30) AS dest_booking_rate FROM t GROUP BY srch_destination_id
