-- host_portfolio_monthly, in DuckDB SQL over the raw tables; shared CTEs come from listings_after_loads.sql
SELECT host_id, CAST(year(scraped_date) AS INTEGER) AS year, CAST(month(scraped_date) AS INTEGER) AS month,
       count(DISTINCT listing_id) AS listings, count(*) AS rows,
       count(*) FILTER (WHERE availability_30 > 0) AS active_rows,
       CAST(sum(CASE WHEN availability_30 > 0 THEN (30 - availability_30) * price END) AS DECIMAL(38,2))
         AS estimated_revenue
FROM l WHERE host_id IS NOT NULL AND scraped_date IS NOT NULL GROUP BY 1, 2, 3
