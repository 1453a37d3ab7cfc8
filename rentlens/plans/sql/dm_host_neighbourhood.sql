-- dm_host_neighbourhood, in DuckDB SQL over the raw tables; shared CTEs come from listings_after_loads.sql and star_schema.sql
SELECT coalesce(f.lga_key, 'Unknown') AS host_neighbourhood_lga,
       CAST(year(f.scraped_date) AS INTEGER) AS year, CAST(month(f.scraped_date) AS INTEGER) AS month,
       count(DISTINCT f.host_key) AS distinct_hosts,
       CAST(sum((30 - f.availability_30) * f.price) AS DECIMAL(38,2)) AS total_estimated_revenue,
       CASE WHEN count(DISTINCT f.host_key) <> 0
            THEN CAST(sum((30 - f.availability_30) * f.price) AS DOUBLE) / count(DISTINCT f.host_key) END
         AS estimated_revenue_per_host
FROM fact f
LEFT JOIN dim_host h ON f.host_key = h.host_key
     AND f.scraped_date >= h.valid_from AND f.scraped_date <= coalesce(h.valid_to, DATE '2024-12-31')
GROUP BY 1, 2, 3
