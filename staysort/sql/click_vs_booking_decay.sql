WITH d AS (SELECT DISTINCT ON (srch_id, prop_id) * FROM search_impressions), p AS (SELECT position, avg(click_bool) AS click_rate, avg(booking_bool) AS booking_rate FROM d WHERE random_bool = 1 GROUP BY 1),
m AS (SELECT max(click_rate) AS mc, max(booking_rate) AS mb FROM p)
SELECT position, click_rate, booking_rate, CASE WHEN mc > 0 THEN click_rate / mc ELSE click_rate END AS click_norm,
  CASE WHEN mb > 0 THEN booking_rate / mb ELSE booking_rate END AS booking_norm FROM p, m
