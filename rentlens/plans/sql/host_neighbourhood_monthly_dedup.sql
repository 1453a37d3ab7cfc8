-- host_neighbourhood_monthly_dedup, in DuckDB SQL over the raw tables; shared CTEs come from listings_after_loads.sql and star_schema.sql
SELECT coalesce(a.lga_key, 'Unknown') AS host_neighbourhood_lga,
       CAST(year(f.scraped_date) AS INTEGER) AS year, CAST(month(f.scraped_date) AS INTEGER) AS month,
       count(DISTINCT f.host_id) AS distinct_hosts,
       CAST(sum((30 - f.availability_30) * f.price) AS DECIMAL(38,2)) AS total_estimated_revenue,
       CASE WHEN count(DISTINCT f.host_id) <> 0
            THEN CAST(sum((30 - f.availability_30) * f.price) AS DOUBLE) / count(DISTINCT f.host_id) END
         AS estimated_revenue_per_host
FROM l f LEFT JOIN area_codes a ON lower(trim(f.listing_neighbourhood, ' ')) = a.name
GROUP BY 1, 2, 3
