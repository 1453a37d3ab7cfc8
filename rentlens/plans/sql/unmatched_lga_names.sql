-- unmatched_lga_names, in DuckDB SQL over the raw tables; shared CTEs come from listings_after_loads.sql
SELECT lower(trim(s.lga_name, ' ')) AS lga_name, count(DISTINCT lower(trim(s.suburb_name, ' '))) AS suburbs
FROM lga_suburb s
WHERE s.lga_name IS NOT NULL AND lower(trim(s.lga_name, ' ')) NOT IN (
  SELECT lower(trim(lga_name, ' ')) FROM lga_code WHERE lga_name IS NOT NULL)
GROUP BY 1
