-- host_clean, in DuckDB SQL over the raw tables; shared CTEs come from listings_after_loads.sql
SELECT DISTINCT host_id, host_name, host_since, host_is_superhost, host_neighbourhood
FROM l WHERE host_id IS NOT NULL
