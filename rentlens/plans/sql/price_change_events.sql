-- price_change_events, in DuckDB SQL over the raw tables; shared CTEs come from listings_after_loads.sql
SELECT listing_id, previous_date, scraped_date, previous_price, price,
       100.0 * CAST(price - previous_price AS DOUBLE) / CAST(previous_price AS DOUBLE) AS pct_change
FROM (SELECT listing_id, scraped_date, price,
             lag(scraped_date) OVER w AS previous_date, lag(price) OVER w AS previous_price
      FROM (SELECT listing_id, scraped_date, max(price) AS price FROM l
            WHERE listing_id IS NOT NULL AND scraped_date IS NOT NULL AND price IS NOT NULL GROUP BY 1, 2)
      WINDOW w AS (PARTITION BY listing_id ORDER BY scraped_date))
WHERE previous_date IS NOT NULL AND price <> previous_price
