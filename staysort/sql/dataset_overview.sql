WITH d AS (SELECT DISTINCT ON (srch_id, prop_id) * FROM search_impressions), p AS (SELECT srch_id, count(*) AS items FROM d GROUP BY 1)
SELECT (SELECT count(*) FROM search_impressions) AS rows, (SELECT count(*) FROM d) AS distinct_rows,
  (SELECT count(*) FROM p) AS searches, (SELECT count(DISTINCT prop_id) FROM d) AS properties,
  (SELECT count(DISTINCT srch_destination_id) FROM d) AS destinations,
  (SELECT avg(items) FROM p) AS items_mean, (SELECT CAST(quantile_cont(items, 0.5) AS DOUBLE) FROM p) AS items_median,
  (SELECT CAST(min(items) AS INTEGER) FROM p) AS items_min, (SELECT CAST(max(items) AS INTEGER) FROM p) AS items_max,
  (SELECT sum(click_bool) FROM d) AS clicks, (SELECT sum(booking_bool) FROM d) AS bookings,
  (SELECT avg(click_bool) FROM d) AS click_rate, (SELECT avg(booking_bool) FROM d) AS booking_rate,
  (SELECT avg(random_bool) FROM d) AS random_rate
