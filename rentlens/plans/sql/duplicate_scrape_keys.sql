-- duplicate_scrape_keys, in DuckDB SQL over the raw tables; shared CTEs come from listings_after_loads.sql
SELECT k.load, k.listing_id, k.scraped_date, k.rows, d.distinct_rows, d.distinct_rows > 1 AS conflicting
FROM (SELECT load, listing_id, scraped_date, count(*) AS rows FROM raw_both
      WHERE listing_id IS NOT NULL AND scraped_date IS NOT NULL
      GROUP BY load, listing_id, scraped_date HAVING count(*) >= 2) k
JOIN (SELECT load, listing_id, scraped_date, count(*) AS distinct_rows
      FROM (SELECT DISTINCT * FROM raw_both WHERE listing_id IS NOT NULL AND scraped_date IS NOT NULL)
      GROUP BY load, listing_id, scraped_date) d
  ON k.load = d.load AND k.listing_id = d.listing_id AND k.scraped_date = d.scraped_date
