-- availability_distribution, in DuckDB SQL over the raw tables; shared CTEs come from listings_after_loads.sql
SELECT CAST(year(scraped_date) AS INTEGER) AS year, CAST(month(scraped_date) AS INTEGER) AS month,
       availability_30, count(*) AS rows
FROM l WHERE scraped_date IS NOT NULL GROUP BY 1, 2, 3
