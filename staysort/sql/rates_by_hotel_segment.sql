WITH d AS (SELECT DISTINCT ON (srch_id, prop_id) * FROM search_impressions),
l AS (SELECT 'prop_starrating' AS segment, prop_starrating AS value, click_bool, booking_bool FROM d
      UNION ALL SELECT 'promotion_flag', promotion_flag, click_bool, booking_bool FROM d
      UNION ALL SELECT 'prop_brand_bool', prop_brand_bool, click_bool, booking_bool FROM d)
SELECT segment, CAST(value AS INTEGER) AS value, count(*) AS impressions, avg(click_bool) AS click_rate, avg(booking_bool) AS booking_rate
FROM l GROUP BY 1, 2
