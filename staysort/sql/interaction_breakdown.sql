WITH d AS (SELECT DISTINCT ON (srch_id, prop_id) * FROM search_impressions)
SELECT count(*) AS rows, count(*) FILTER (WHERE click_bool = 0 AND booking_bool = 0) AS none,
  count(*) FILTER (WHERE click_bool = 1 AND booking_bool = 0) AS click_only, count(*) FILTER (WHERE booking_bool = 1) AS booked,
  100.0 * count(*) FILTER (WHERE click_bool = 0 AND booking_bool = 0) / count(*) AS none_pct,
  100.0 * count(*) FILTER (WHERE click_bool = 1 AND booking_bool = 0) / count(*) AS click_only_pct,
  100.0 * count(*) FILTER (WHERE booking_bool = 1) / count(*) AS booked_pct,
  count(*) FILTER (WHERE click_bool = 1 AND booking_bool = 1) AS click_and_book,
  count(*) FILTER (WHERE click_bool = 0 AND booking_bool = 1) AS book_without_click,
  CASE WHEN sum(click_bool) > 0 THEN sum(booking_bool) / sum(click_bool) END AS booking_to_click FROM d
