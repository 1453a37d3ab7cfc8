-- listings_quarantine, in DuckDB SQL over the raw tables; shared CTEs come from listings_after_loads.sql
SELECT load, listing_id, scraped_date, bad_columns, price AS raw_price,
       accommodates AS raw_accommodates, availability_30 AS raw_availability_30
FROM checked WHERE bad_columns <> ''
