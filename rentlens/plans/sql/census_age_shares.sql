-- census_age_shares, in DuckDB SQL over the raw tables; shared CTEs come from listings_after_loads.sql
SELECT lga_code, b.band AS band, b.persons AS persons,
       CASE WHEN total_population <> 0 THEN 100.0 * b.persons / total_population END AS share_pct
FROM (SELECT CAST(lga_code_2016 AS VARCHAR) AS lga_code, tot_p_p AS total_population, unnest([
    struct_pack(band := '0_4', persons := age_0_4_yr_m + age_0_4_yr_f),
    struct_pack(band := '5_14', persons := age_5_14_yr_m + age_5_14_yr_f),
    struct_pack(band := '15_19', persons := age_15_19_yr_m + age_15_19_yr_f),
    struct_pack(band := '20_24', persons := age_20_24_yr_m + age_20_24_yr_f),
    struct_pack(band := '25_34', persons := age_25_34_yr_m + age_25_34_yr_f),
    struct_pack(band := '35_44', persons := age_35_44_yr_m + age_35_44_yr_f),
    struct_pack(band := '45_54', persons := age_45_54_yr_m + age_45_54_yr_f),
    struct_pack(band := '55_64', persons := age_55_64_yr_m + age_55_64_yr_f),
    struct_pack(band := '65_74', persons := age_65_74_yr_m + age_65_74_yr_f),
    struct_pack(band := '75_84', persons := age_75_84_yr_m + age_75_84_yr_f),
    struct_pack(band := '85_plus', persons := age_85ov_m + age_85ov_f)
  ]) AS b
  FROM census_g01_raw WHERE lga_code_2016 IS NOT NULL)
