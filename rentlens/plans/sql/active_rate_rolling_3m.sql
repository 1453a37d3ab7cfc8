-- active_rate_rolling_3m, in DuckDB SQL over the raw tables; shared CTEs come from listings_after_loads.sql and star_schema.sql
SELECT lga_code, year, month, total_rows, active_rows,
       CAST(100.0 AS DOUBLE) * active_rows / total_rows AS active_rate,
       CAST(100.0 AS DOUBLE) * sum(active_rows) OVER w / sum(total_rows) OVER w AS rolling_rate
FROM (SELECT coalesce(a.lga_code, 'Unknown') AS lga_code, CAST(year(f.scraped_date) AS INTEGER) AS year,
             CAST(month(f.scraped_date) AS INTEGER) AS month, count(*) AS total_rows,
             count(*) FILTER (WHERE f.availability_30 > 0) AS active_rows
      FROM l f LEFT JOIN area_codes a ON lower(trim(f.listing_neighbourhood, ' ')) = a.name
      WHERE f.scraped_date IS NOT NULL GROUP BY 1, 2, 3)
WINDOW w AS (PARTITION BY lga_code ORDER BY year * 12 + month RANGE BETWEEN 2 PRECEDING AND CURRENT ROW)
