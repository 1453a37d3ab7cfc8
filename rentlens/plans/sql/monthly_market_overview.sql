-- monthly_market_overview, in DuckDB SQL over the raw tables; shared CTEs come from listings_after_loads.sql
SELECT CAST(year(scraped_date) AS INTEGER) AS year, CAST(month(scraped_date) AS INTEGER) AS month,
       count(*) AS rows, count(*) FILTER (WHERE availability_30 > 0) AS active_rows,
       count(DISTINCT listing_id) AS listings, count(DISTINCT host_id) AS hosts,
       quantile_cont(CAST(price AS DOUBLE), 0.5) FILTER (WHERE availability_30 > 0) AS median_active_price,
       CAST(sum(CASE WHEN availability_30 > 0 THEN (30 - availability_30) * price END) AS DECIMAL(38,2))
         AS estimated_revenue
FROM l WHERE scraped_date IS NOT NULL GROUP BY 1, 2
