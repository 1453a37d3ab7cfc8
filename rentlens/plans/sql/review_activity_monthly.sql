-- review_activity_monthly, in DuckDB SQL over the raw tables; shared CTEs come from listings_after_loads.sql
SELECT CAST(year(scraped_date) AS INTEGER) AS year, CAST(month(scraped_date) AS INTEGER) AS month,
       CAST(sum(gain) AS BIGINT) AS new_reviews,
       count(DISTINCT CASE WHEN gain > 0 THEN listing_id END) AS listings_reviewed,
       count(DISTINCT listing_id) AS listings_compared
FROM (SELECT listing_id, scraped_date, greatest(c - lag(c) OVER w, 0) AS gain, lag(c) OVER w AS prev
      FROM (SELECT listing_id, scraped_date, max(number_of_reviews) AS c FROM l
            WHERE listing_id IS NOT NULL AND scraped_date IS NOT NULL AND number_of_reviews IS NOT NULL GROUP BY 1, 2)
      WINDOW w AS (PARTITION BY listing_id ORDER BY scraped_date))
WHERE prev IS NOT NULL GROUP BY 1, 2
