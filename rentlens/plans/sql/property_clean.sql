-- property_clean, in DuckDB SQL over the raw tables; shared CTEs come from listings_after_loads.sql
SELECT DISTINCT listing_id, property_type, room_type, accommodates, number_of_reviews,
       review_scores_rating, review_scores_accuracy, review_scores_cleanliness, review_scores_checkin,
       review_scores_communication, review_scores_value
FROM l WHERE listing_id IS NOT NULL
