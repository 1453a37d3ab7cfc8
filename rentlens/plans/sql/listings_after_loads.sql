-- Shared CTEs in DuckDB SQL: raw rows of both loads with their failing numeric columns (checked),
-- the valid rows typed (clean_first, clean_second) and the stored listings table after both loads (l).
raw_both AS (
  SELECT 1 AS load, * FROM listings_raw
  UNION ALL
  SELECT 2 AS load, * FROM listings_increment
),
checked AS (
  SELECT *, concat_ws(',',
    CASE WHEN accommodates IS NOT NULL AND NOT regexp_full_match(trim(accommodates, ' '), '[+-]?[0-9]+') THEN 'accommodates' END,
    CASE WHEN price IS NOT NULL AND NOT regexp_full_match(price, '[+-]?[0-9]+(\.[0-9]+)?') THEN 'price' END,
    CASE WHEN availability_30 IS NOT NULL AND NOT regexp_full_match(trim(availability_30, ' '), '[+-]?[0-9]+') THEN 'availability_30' END,
    CASE WHEN number_of_reviews IS NOT NULL AND NOT regexp_full_match(trim(number_of_reviews, ' '), '[+-]?[0-9]+') THEN 'number_of_reviews' END,
    CASE WHEN review_scores_rating IS NOT NULL AND NOT regexp_full_match(review_scores_rating, '[+-]?[0-9]+(\.[0-9]+)?') THEN 'review_scores_rating' END,
    CASE WHEN review_scores_accuracy IS NOT NULL AND NOT regexp_full_match(review_scores_accuracy, '[+-]?[0-9]+(\.[0-9]+)?') THEN 'review_scores_accuracy' END,
    CASE WHEN review_scores_cleanliness IS NOT NULL AND NOT regexp_full_match(review_scores_cleanliness, '[+-]?[0-9]+(\.[0-9]+)?') THEN 'review_scores_cleanliness' END,
    CASE WHEN review_scores_checkin IS NOT NULL AND NOT regexp_full_match(review_scores_checkin, '[+-]?[0-9]+(\.[0-9]+)?') THEN 'review_scores_checkin' END,
    CASE WHEN review_scores_communication IS NOT NULL AND NOT regexp_full_match(review_scores_communication, '[+-]?[0-9]+(\.[0-9]+)?') THEN 'review_scores_communication' END,
    CASE WHEN review_scores_value IS NOT NULL AND NOT regexp_full_match(review_scores_value, '[+-]?[0-9]+(\.[0-9]+)?') THEN 'review_scores_value' END
  ) AS bad_columns
  FROM raw_both
),
typed AS (
  SELECT load, listing_id, scrape_id, scraped_date, host_id, host_name, host_since,
    CASE host_is_superhost WHEN 't' THEN TRUE WHEN 'f' THEN FALSE END AS host_is_superhost,
    host_neighbourhood, listing_neighbourhood, property_type, room_type,
    CAST(trim(accommodates, ' ') AS INTEGER) AS accommodates,
    CAST(price AS DECIMAL(18,2)) AS price,
    CASE has_availability WHEN 't' THEN TRUE WHEN 'f' THEN FALSE END AS has_availability,
    CAST(trim(availability_30, ' ') AS INTEGER) AS availability_30,
    CAST(trim(number_of_reviews, ' ') AS INTEGER) AS number_of_reviews,
    CAST(review_scores_rating AS DECIMAL(18,2)) AS review_scores_rating,
    CAST(review_scores_accuracy AS DECIMAL(18,2)) AS review_scores_accuracy,
    CAST(review_scores_cleanliness AS DECIMAL(18,2)) AS review_scores_cleanliness,
    CAST(review_scores_checkin AS DECIMAL(18,2)) AS review_scores_checkin,
    CAST(review_scores_communication AS DECIMAL(18,2)) AS review_scores_communication,
    CAST(review_scores_value AS DECIMAL(18,2)) AS review_scores_value
  FROM checked WHERE bad_columns = ''
),
clean_first AS (SELECT * FROM typed WHERE load = 1),
clean_second AS (SELECT * EXCLUDE (load) FROM typed WHERE load = 2),
l AS (
  SELECT f.* EXCLUDE (load) FROM clean_first f
  WHERE NOT EXISTS (SELECT 1 FROM clean_second s
                    WHERE s.listing_id = f.listing_id AND s.scraped_date = f.scraped_date)
  UNION ALL
  SELECT * FROM clean_second
)
