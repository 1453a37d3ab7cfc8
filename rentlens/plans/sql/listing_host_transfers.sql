-- listing_host_transfers, in DuckDB SQL over the raw tables; shared CTEs come from listings_after_loads.sql
SELECT listing_id, from_host_id, to_host_id, previous_date, changed_on
FROM (SELECT listing_id, lag(host) OVER w AS from_host_id, host AS to_host_id,
             lag(scraped_date) OVER w AS previous_date, scraped_date AS changed_on
      FROM (SELECT listing_id, scraped_date, min(host_id) AS host FROM l
            WHERE listing_id IS NOT NULL AND host_id IS NOT NULL AND scraped_date IS NOT NULL GROUP BY 1, 2)
      WINDOW w AS (PARTITION BY listing_id ORDER BY scraped_date))
WHERE from_host_id IS NOT NULL AND from_host_id <> to_host_id
