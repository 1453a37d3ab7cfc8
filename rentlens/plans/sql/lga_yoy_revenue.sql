-- lga_yoy_revenue, in DuckDB SQL over the raw tables; shared CTEs come from listings_after_loads.sql and star_schema.sql
SELECT * FROM (
  WITH m AS (
    SELECT coalesce(a.lga_code, 'Unknown') AS lga_code, CAST(year(f.scraped_date) AS INTEGER) AS year,
           CAST(month(f.scraped_date) AS INTEGER) AS month,
           CAST(sum(CASE WHEN f.availability_30 > 0 THEN (30 - f.availability_30) * f.price END) AS DECIMAL(38,2))
             AS revenue
    FROM l f LEFT JOIN area_codes a ON lower(trim(f.listing_neighbourhood, ' ')) = a.name
    WHERE f.scraped_date IS NOT NULL GROUP BY 1, 2, 3)
  SELECT m.lga_code, m.year, m.month, m.revenue, p.revenue AS previous_revenue,
         CASE WHEN p.revenue <> 0 THEN CAST(100.0 AS DOUBLE) * CAST(m.revenue - p.revenue AS DOUBLE)
                                       / CAST(p.revenue AS DOUBLE) END AS yoy_pct
  FROM m JOIN m p ON m.lga_code = p.lga_code AND m.year * 12 + m.month = p.year * 12 + p.month + 12
  WHERE m.revenue IS NOT NULL AND p.revenue IS NOT NULL)
