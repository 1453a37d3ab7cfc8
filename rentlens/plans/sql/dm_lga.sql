-- dm_lga, in DuckDB SQL over the raw tables; shared CTEs come from listings_after_loads.sql
SELECT md5(lga_code) AS lga_key, lga_code, lga_name FROM (
  SELECT DISTINCT trim(lga_code, ' ') AS lga_code, lower(trim(lga_name, ' ')) AS lga_name
  FROM lga_code WHERE lga_code IS NOT NULL)
