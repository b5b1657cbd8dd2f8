WITH d AS (SELECT DISTINCT ON (srch_id, prop_id) * FROM search_impressions), s AS (SELECT srch_id, CAST(min(date_time) AS DATE) AS day, max(random_bool) AS r FROM d GROUP BY 1),
r AS (SELECT CAST(date_time AS DATE) AS day, count(*) AS impressions, sum(click_bool) AS clicks, sum(booking_bool) AS bookings FROM d GROUP BY 1),
q AS (SELECT day, count(*) AS searches, sum(r) AS rs FROM s GROUP BY 1)
SELECT day, searches, impressions, clicks, bookings, clicks / impressions AS ctr, bookings / impressions AS booking_rate, rs / searches AS random_share
FROM r JOIN q USING (day)
