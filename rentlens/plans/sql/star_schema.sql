-- Shared CTEs in DuckDB SQL: host history after both snapshot runs, the dimensions and the fact,
-- written as the plain join chain (no folding of fan-out rows).
host_first AS (
  SELECT DISTINCT host_id, host_name, host_since, host_is_superhost, host_neighbourhood
  FROM clean_first WHERE host_id IS NOT NULL
),
snap1 AS (
  SELECT host_id, host_name, host_since, host_is_superhost, host_neighbourhood,
         md5(coalesce(CAST(host_id AS VARCHAR), '') || '|' || coalesce(strftime(host_since, '%Y-%m-%d'), '')) AS scd_id,
         host_since AS updated_at, host_since AS valid_from, CAST(NULL AS DATE) AS valid_to
  FROM host_first
),
host_all AS (
  SELECT DISTINCT host_id, host_name, host_since, host_is_superhost, host_neighbourhood
  FROM l WHERE host_id IS NOT NULL
),
closing AS (
  SELECT o.host_id, o.valid_from, min(r.host_since) AS close_at
  FROM (SELECT DISTINCT host_id, valid_from FROM snap1 WHERE valid_to IS NULL) o
  JOIN host_all r ON r.host_id = o.host_id AND r.host_since > o.valid_from
  GROUP BY o.host_id, o.valid_from
),
snap2 AS (
  SELECT s.host_id, s.host_name, s.host_since, s.host_is_superhost, s.host_neighbourhood, s.scd_id, s.updated_at,
         s.valid_from, c.close_at AS valid_to
  FROM snap1 s LEFT JOIN closing c ON s.host_id = c.host_id AND s.valid_from = c.valid_from
  UNION ALL
  SELECT r.host_id, r.host_name, r.host_since, r.host_is_superhost, r.host_neighbourhood,
         md5(coalesce(CAST(r.host_id AS VARCHAR), '') || '|' || coalesce(strftime(r.host_since, '%Y-%m-%d'), '')),
         r.host_since, r.host_since, CAST(NULL AS DATE)
  FROM snap1 o JOIN host_all r ON r.host_id = o.host_id AND r.host_since > o.valid_from
  UNION ALL
  SELECT r.host_id, r.host_name, r.host_since, r.host_is_superhost, r.host_neighbourhood,
         md5(coalesce(CAST(r.host_id AS VARCHAR), '') || '|' || coalesce(strftime(r.host_since, '%Y-%m-%d'), '')),
         r.host_since, r.host_since, CAST(NULL AS DATE)
  FROM host_all r WHERE r.host_id NOT IN (SELECT host_id FROM snap1)
),
dim_host AS (
  SELECT host_id, md5(CAST(host_id AS VARCHAR)) AS host_key, host_name, host_is_superhost, valid_from, valid_to
  FROM snap2
),
dim_property AS (
  SELECT md5(CAST(listing_id AS VARCHAR)) AS property_key, * FROM (
    SELECT DISTINCT listing_id, property_type, room_type, accommodates, number_of_reviews, review_scores_rating,
           review_scores_accuracy, review_scores_cleanliness, review_scores_checkin, review_scores_communication,
           review_scores_value
    FROM l WHERE listing_id IS NOT NULL)
),
official AS (
  SELECT lower(trim(s.suburb_name, ' ')) AS suburb_name, trim(c.lga_code, ' ') AS lga_code,
         lower(trim(c.lga_name, ' ')) AS lga_name
  FROM lga_suburb s LEFT JOIN lga_code c ON lower(trim(s.lga_name, ' ')) = lower(trim(c.lga_name, ' '))
  WHERE s.suburb_name IS NOT NULL
),
observed AS (
  SELECT DISTINCT lower(trim(listing_neighbourhood, ' ')) AS listing_neighbourhood, listing_id FROM l
),
suburbs AS (
  SELECT coalesce(o.listing_neighbourhood, f.suburb_name) AS listing_neighbourhood, f.suburb_name, f.lga_name,
         f.lga_code, md5(coalesce(o.listing_neighbourhood, f.suburb_name)) AS suburb_key
  FROM observed o FULL OUTER JOIN official f ON o.listing_neighbourhood = f.suburb_name
),
dim_suburb AS (
  SELECT DISTINCT md5(lower(trim(coalesce(listing_neighbourhood, suburb_name), ' '))) AS suburb_key,
         coalesce(listing_neighbourhood, suburb_name) AS suburb_name, lga_code, lga_name
  FROM suburbs WHERE coalesce(listing_neighbourhood, suburb_name) IS NOT NULL
),
dim_lga AS (
  SELECT md5(lga_code) AS lga_key, lga_code, lga_name FROM (
    SELECT DISTINCT trim(lga_code, ' ') AS lga_code, lower(trim(lga_name, ' ')) AS lga_name
    FROM lga_code WHERE lga_code IS NOT NULL)
),
fact AS (
  SELECT f.listing_id, f.scraped_date, f.price, f.number_of_reviews, f.availability_30,
         h.host_key, s.suburb_key, a.lga_key, a.lga_code, p.property_key
  FROM l f
  LEFT JOIN dim_suburb s ON lower(trim(f.listing_neighbourhood, ' ')) = lower(trim(s.suburb_name, ' '))
  LEFT JOIN dim_lga a ON s.lga_code = a.lga_code
  LEFT JOIN dim_property p ON f.listing_id = p.listing_id
  LEFT JOIN dim_host h ON f.host_id = h.host_id
),
mart_base AS (
  SELECT f.*, h.host_is_superhost AS superhost, p.property_type, p.room_type, p.accommodates,
         p.review_scores_rating AS rating,
         CAST(year(f.scraped_date) AS INTEGER) AS year, CAST(month(f.scraped_date) AS INTEGER) AS month
  FROM fact f
  LEFT JOIN dim_host h ON f.host_key = h.host_key
       AND f.scraped_date >= h.valid_from AND f.scraped_date <= coalesce(h.valid_to, DATE '2024-12-31')
  LEFT JOIN dim_property p ON f.property_key = p.property_key
),
area_codes AS (
  SELECT DISTINCT lower(trim(s.suburb_name, ' ')) AS name, a.lga_key, a.lga_code
  FROM dim_suburb s JOIN dim_lga a ON s.lga_code = a.lga_code
)
