WITH d AS (SELECT DISTINCT ON (srch_id, prop_id) * FROM search_impressions),
h AS (SELECT srch_id, prop_id, price_usd,
  count(*) OVER hotel AS n, coalesce(sum(click_bool) OVER hotel, 0) AS clicks, coalesce(sum(booking_bool) OVER hotel, 0) AS bookings, avg(position) OVER hotel AS places,
  count(*) OVER dest AS m, coalesce(sum(booking_bool) OVER dest, 0) AS dest_bookings, avg(price_usd) OVER dest AS price, avg(prop_starrating) OVER dest AS star
  FROM d WINDOW
  hotel AS (PARTITION BY prop_id ORDER BY date_time RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING),
  dest AS (PARTITION BY srch_destination_id ORDER BY date_time RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING))
SELECT srch_id, prop_id, (clicks + 1.5) / (n + 30) AS prop_click_rate, (bookings + 1.5) / (n + 30) AS prop_booking_rate,
  coalesce(places, 0) AS prop_avg_position, ln(1 + n) AS prop_impression_count, price AS dest_avg_price, star AS dest_avg_star,
  (dest_bookings + 1.5) / (m + 30) AS dest_booking_rate, CASE WHEN m > 0 THEN price_usd / greatest(price, 1) END AS price_vs_dest_avg
FROM h
