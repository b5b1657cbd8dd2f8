WITH d AS (SELECT DISTINCT ON (srch_id, prop_id) * FROM search_impressions), s AS (SELECT *, CASE WHEN substr(md5('42:' || CAST(srch_id AS VARCHAR)), 1, 8) < 'b3333333' THEN 'train' WHEN substr(md5('42:' || CAST(srch_id AS VARCHAR)), 1, 8) < 'd9999999' THEN 'val' ELSE 'test' END AS split FROM d),
ph AS (SELECT prop_id, (sum(click_bool) + 1.5) / (count(*) + 30) AS prop_click_rate,
  (sum(booking_bool) + 1.5) / (count(*) + 30) AS prop_booking_rate, avg(position) AS prop_avg_position,
  ln(1 + count(*)) AS prop_impression_count FROM s WHERE split = 'train' GROUP BY prop_id),
dh AS (SELECT srch_destination_id, avg(price_usd) AS dest_avg_price, avg(prop_starrating) AS dest_avg_star,
  (sum(booking_bool) + 1.5) / (count(*) + 30) AS dest_booking_rate FROM s WHERE split = 'train' GROUP BY srch_destination_id),
j AS (SELECT s.srch_id, s.prop_id, s.split, s.price_usd, ph.*, dh.dest_avg_price, dh.dest_avg_star, dh.dest_booking_rate,
      dh.srch_destination_id IS NOT NULL AS seen
      FROM s LEFT JOIN ph USING (prop_id) LEFT JOIN dh USING (srch_destination_id)),
md AS (SELECT split, median(dest_avg_price) AS mp, median(dest_avg_star) AS ms, median(dest_booking_rate) AS mb FROM j WHERE seen GROUP BY split),
f AS (SELECT j.srch_id, j.prop_id, j.split, j.price_usd,
  coalesce(prop_click_rate, 0.05) AS prop_click_rate, coalesce(prop_booking_rate, 0.05) AS prop_booking_rate,
  coalesce(prop_avg_position, 0) AS prop_avg_position, coalesce(prop_impression_count, 0) AS prop_impression_count,
  coalesce(dest_avg_price, md.mp, 0) AS dest_avg_price, coalesce(dest_avg_star, md.ms, 0) AS dest_avg_star,
  coalesce(dest_booking_rate, md.mb, 0) AS dest_booking_rate
  FROM j LEFT JOIN md USING (split))
SELECT srch_id, prop_id, split, prop_click_rate, prop_booking_rate, prop_avg_position, prop_impression_count,
  dest_avg_price, dest_avg_star, dest_booking_rate, price_usd / greatest(dest_avg_price, 1) AS price_vs_dest_avg FROM f
