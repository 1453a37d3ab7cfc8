-- host_tenure_cohorts, in DuckDB SQL over the raw tables; shared CTEs come from listings_after_loads.sql
SELECT CAST(year(host_since) AS INTEGER) AS cohort, CAST(year(scraped_date) AS INTEGER) AS year,
       CAST(month(scraped_date) AS INTEGER) AS month, count(DISTINCT host_id) AS hosts,
       count(DISTINCT listing_id) AS listings, count(*) FILTER (WHERE availability_30 > 0) AS active_rows
FROM l WHERE host_id IS NOT NULL AND scraped_date IS NOT NULL GROUP BY 1, 2, 3
