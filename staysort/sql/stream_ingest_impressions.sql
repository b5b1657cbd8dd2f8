WITH d AS (SELECT DISTINCT ON (srch_id, prop_id) * FROM search_impressions) SELECT srch_id, prop_id, date_time, position, price_usd, random_bool, click_bool, booking_bool FROM d
