-- price_band_distribution, in DuckDB SQL over the raw tables; shared CTEs come from listings_after_loads.sql
SELECT room_type, year, month, band, count(*) AS rows,
       100.0 * count(*) / sum(count(*)) OVER (PARTITION BY room_type, year, month) AS share_pct
FROM (SELECT room_type, CAST(year(scraped_date) AS INTEGER) AS year, CAST(month(scraped_date) AS INTEGER) AS month,
             CASE WHEN price < 50 THEN '<50' WHEN price < 100 THEN '50-99.99' WHEN price < 200 THEN '100-199.99'
                  WHEN price < 400 THEN '200-399.99' ELSE '400+' END AS band
      FROM l WHERE availability_30 > 0 AND price IS NOT NULL AND scraped_date IS NOT NULL)
GROUP BY 1, 2, 3, 4
