WITH d AS (SELECT DISTINCT ON (srch_id, prop_id) * FROM search_impressions), t AS (SELECT * FROM d WHERE CASE WHEN substr(md5('42:' || CAST(srch_id AS VARCHAR)), 1, 8) < 'b3333333' THEN 'train' WHEN substr(md5('42:' || CAST(srch_id AS VARCHAR)), 1, 8) < 'd9999999' THEN 'val' ELSE 'test' END = 'train')
SELECT prop_id, (sum(click_bool) + 1.5) / (count(*) + 30) AS prop_click_rate,
  (sum(booking_bool) + 1.5) / (count(*) + 30) AS prop_booking_rate, avg(position) AS prop_avg_position,
  ln(1 + count(*)) AS prop_impression_count FROM t GROUP BY prop_id
