-- census_g01_clean, in DuckDB SQL over the raw tables; shared CTEs come from listings_after_loads.sql
SELECT CAST(lga_code_2016 AS VARCHAR) AS lga_code,
       age_0_4_yr_m + age_0_4_yr_f AS age_0_4, age_5_14_yr_m + age_5_14_yr_f AS age_5_14,
       age_15_19_yr_m + age_15_19_yr_f AS age_15_19, age_20_24_yr_m + age_20_24_yr_f AS age_20_24,
       age_25_34_yr_m + age_25_34_yr_f AS age_25_34, age_35_44_yr_m + age_35_44_yr_f AS age_35_44,
       age_45_54_yr_m + age_45_54_yr_f AS age_45_54, age_55_64_yr_m + age_55_64_yr_f AS age_55_64,
       age_65_74_yr_m + age_65_74_yr_f AS age_65_74, age_75_84_yr_m + age_75_84_yr_f AS age_75_84,
       age_85ov_m + age_85ov_f AS age_85_plus, tot_p_p AS total_population,
       indigenous_p_tot_p AS indigenous_population, birthplace_elsewhere_p AS born_overseas_population
FROM census_g01_raw WHERE lga_code_2016 IS NOT NULL
