WITH d AS (SELECT DISTINCT ON (srch_id, prop_id) * FROM search_impressions)
SELECT prop_id, count(*) AS n, sum(click_bool) AS clicks, sum(booking_bool) AS bookings, (sum(click_bool) + 1.5) / (count(*) + 30) AS prop_click_rate,
  (sum(booking_bool) + 1.5) / (count(*) + 30) AS prop_booking_rate, avg(position) AS prop_avg_position, ln(1 + count(*)) AS prop_impression_count
FROM d GROUP BY 1
