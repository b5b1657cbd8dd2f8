WITH d AS (SELECT DISTINCT ON (srch_id, prop_id) * FROM search_impressions),
l AS (SELECT 'all' AS traffic, * FROM d UNION ALL SELECT CASE WHEN random_bool = 1 THEN 'random' ELSE 'ranked' END, * FROM d)
SELECT traffic, position, count(*) AS impressions, sum(click_bool) AS clicks, sum(booking_bool) AS bookings,
  sum(click_bool) / count(*) AS ctr, sum(booking_bool) / count(*) AS booking_rate FROM l GROUP BY 1, 2
