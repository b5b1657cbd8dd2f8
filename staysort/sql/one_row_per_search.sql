WITH d AS (SELECT DISTINCT ON (srch_id, prop_id) * FROM search_impressions)
SELECT srch_id, first(date_time ORDER BY position) AS date_time, first(site_id ORDER BY position) AS site_id,
  first(visitor_location_country_id ORDER BY position) AS visitor_location_country_id,
  first(visitor_hist_starrating ORDER BY position) AS visitor_hist_starrating, first(visitor_hist_adr_usd ORDER BY position) AS visitor_hist_adr_usd,
  first(srch_destination_id ORDER BY position) AS srch_destination_id, first(srch_length_of_stay ORDER BY position) AS srch_length_of_stay,
  first(srch_booking_window ORDER BY position) AS srch_booking_window, first(srch_adults_count ORDER BY position) AS srch_adults_count,
  first(srch_children_count ORDER BY position) AS srch_children_count, first(srch_room_count ORDER BY position) AS srch_room_count,
  first(srch_saturday_night_bool ORDER BY position) AS srch_saturday_night_bool, first(random_bool ORDER BY position) AS random_bool,
  CAST(count(*) AS INTEGER) AS items, sum(click_bool) AS clicks, sum(booking_bool) AS bookings
FROM d GROUP BY srch_id
