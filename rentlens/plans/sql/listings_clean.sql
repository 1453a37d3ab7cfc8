-- listings_clean, in DuckDB SQL over the raw tables; shared CTEs come from listings_after_loads.sql
SELECT * EXCLUDE (load) FROM clean_first
