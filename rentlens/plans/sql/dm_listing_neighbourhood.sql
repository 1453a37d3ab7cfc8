-- dm_listing_neighbourhood, in DuckDB SQL over the raw tables; shared CTEs come from listings_after_loads.sql and star_schema.sql
SELECT * FROM (
  WITH agg AS (
    SELECT coalesce(lga_key, 'Unknown') AS listing_neighbourhood_lga, year, month,
         count(*) AS n, count(*) FILTER (WHERE availability_30 > 0) AS a,
         min(price) FILTER (WHERE availability_30 > 0) AS min_price,
         max(price) FILTER (WHERE availability_30 > 0) AS max_price,
         quantile_cont(CAST(price AS DOUBLE), 0.5) FILTER (WHERE availability_30 > 0) AS median_price,
         CAST(sum(price) FILTER (WHERE availability_30 > 0) AS DOUBLE)
           / count(price) FILTER (WHERE availability_30 > 0) AS avg_price,
         count(DISTINCT host_key) AS distinct_hosts,
         count(DISTINCT CASE WHEN availability_30 > 0 AND superhost THEN host_key END) AS super,
         CAST(sum(rating) FILTER (WHERE availability_30 > 0) AS DOUBLE)
           / count(rating) FILTER (WHERE availability_30 > 0) AS avg_review_score,
         CAST(sum(30 - availability_30) FILTER (WHERE availability_30 > 0) AS BIGINT) AS total_stays,
         CAST(sum((30 - availability_30) * price) FILTER (WHERE availability_30 > 0) AS DECIMAL(38,2))
           AS total_estimated_revenue
    FROM mart_base GROUP BY 1, 2, 3)
  SELECT listing_neighbourhood_lga, year, month,
       CAST(100.0 AS DOUBLE) * a / n AS active_listings_rate, min_price, max_price, median_price, avg_price,
       distinct_hosts,
       CASE WHEN distinct_hosts <> 0 THEN CAST(100.0 AS DOUBLE) * super / distinct_hosts END AS superhost_rate,
       avg_review_score, total_stays,
       CASE WHEN lag(a) OVER w <> 0 THEN CAST(100.0 AS DOUBLE) * (a - lag(a) OVER w) / lag(a) OVER w END
         AS pct_change_active,
       CASE WHEN lag(n - a) OVER w <> 0
            THEN CAST(100.0 AS DOUBLE) * ((n - a) - lag(n - a) OVER w) / lag(n - a) OVER w END AS pct_change_inactive,
       total_estimated_revenue,
       CASE WHEN a <> 0 THEN CAST(total_estimated_revenue AS DOUBLE) / a END AS avg_estimated_revenue_per_listing
FROM agg
WINDOW w AS (PARTITION BY listing_neighbourhood_lga ORDER BY year ASC NULLS LAST, month ASC NULLS LAST))
