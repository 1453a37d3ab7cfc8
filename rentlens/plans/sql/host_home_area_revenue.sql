-- host_home_area_revenue, in DuckDB SQL over the raw tables; shared CTEs come from listings_after_loads.sql
SELECT coalesce(lower(trim(host_neighbourhood, ' ')), 'Unknown') AS home_area,
       CAST(year(scraped_date) AS INTEGER) AS year, CAST(month(scraped_date) AS INTEGER) AS month,
       count(DISTINCT host_id) AS hosts, count(DISTINCT listing_id) AS listings,
       CAST(sum((30 - availability_30) * price) AS DECIMAL(38,2)) AS total_estimated_revenue
FROM l WHERE host_id IS NOT NULL GROUP BY 1, 2, 3
