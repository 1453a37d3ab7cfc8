-- census_g02_clean, in DuckDB SQL over the raw tables; shared CTEs come from listings_after_loads.sql
SELECT CAST(lga_code_2016 AS VARCHAR) AS lga_code, median_age_persons, median_mortgage_repay_monthly,
       median_tot_prsnl_inc_weekly, median_rent_weekly, median_tot_fam_inc_weekly,
       CAST(average_num_psns_per_bedroom AS DECIMAL(18,2)) AS average_num_psns_per_bedroom,
       median_tot_hhd_inc_weekly, CAST(average_household_size AS DECIMAL(18,2)) AS average_household_size
FROM census_g02_raw WHERE lga_code_2016 IS NOT NULL
