-- listings_per_capita, in DuckDB SQL over the raw tables; shared CTEs come from listings_after_loads.sql and star_schema.sql
SELECT c.lga_code, c.year, c.month, c.listings, p.population,
       CASE WHEN p.population <> 0 THEN CAST(1000.0 AS DOUBLE) * c.listings / p.population END AS listings_per_1000
FROM (SELECT a.lga_code, CAST(year(f.scraped_date) AS INTEGER) AS year, CAST(month(f.scraped_date) AS INTEGER) AS month,
             count(DISTINCT f.listing_id) AS listings
      FROM l f JOIN area_codes a ON lower(trim(f.listing_neighbourhood, ' ')) = a.name
      WHERE f.scraped_date IS NOT NULL GROUP BY 1, 2, 3) c
LEFT JOIN (SELECT trim(CAST(lga_code_2016 AS VARCHAR), ' ') AS code, max(tot_p_p) AS population
           FROM census_g01_raw WHERE lga_code_2016 IS NOT NULL GROUP BY 1) p ON c.lga_code = p.code
