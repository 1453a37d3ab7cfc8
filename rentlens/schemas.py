"""Declared schemas of the five raw inputs and of the cleaned listings table."""

from __future__ import annotations

from pyspark.sql import types as T

PRICE_TYPE = T.DecimalType(18, 2)
REVENUE_TYPE = T.DecimalType(38, 2)

# Raw listing scrape: flags and numbers arrive as text.
LISTINGS_RAW = T.StructType([
    T.StructField("listing_id", T.LongType()),
    T.StructField("scrape_id", T.LongType()),
    T.StructField("scraped_date", T.DateType()),
    T.StructField("host_id", T.LongType()),
    T.StructField("host_name", T.StringType()),
    T.StructField("host_since", T.DateType()),
    T.StructField("host_is_superhost", T.StringType()),
    T.StructField("host_neighbourhood", T.StringType()),
    T.StructField("listing_neighbourhood", T.StringType()),
    T.StructField("property_type", T.StringType()),
    T.StructField("room_type", T.StringType()),
    T.StructField("accommodates", T.StringType()),
    T.StructField("price", T.StringType()),
    T.StructField("has_availability", T.StringType()),
    T.StructField("availability_30", T.StringType()),
    T.StructField("number_of_reviews", T.StringType()),
    T.StructField("review_scores_rating", T.StringType()),
    T.StructField("review_scores_accuracy", T.StringType()),
    T.StructField("review_scores_cleanliness", T.StringType()),
    T.StructField("review_scores_checkin", T.StringType()),
    T.StructField("review_scores_communication", T.StringType()),
    T.StructField("review_scores_value", T.StringType()),
])

FLAG_COLUMNS = ["host_is_superhost", "has_availability"]
INTEGER_TEXT_COLUMNS = ["accommodates", "availability_30", "number_of_reviews"]
SCORE_COLUMNS = [
    "review_scores_rating", "review_scores_accuracy", "review_scores_cleanliness",
    "review_scores_checkin", "review_scores_communication", "review_scores_value",
]
DECIMAL_TEXT_COLUMNS = ["price"] + SCORE_COLUMNS
# The ten numeric text columns, in raw column order.
NUMERIC_TEXT_COLUMNS = [f.name for f in LISTINGS_RAW.fields
                        if f.name in INTEGER_TEXT_COLUMNS + DECIMAL_TEXT_COLUMNS]


def _clean_type(field: T.StructField) -> T.DataType:
    if field.name in FLAG_COLUMNS:
        return T.BooleanType()
    if field.name in INTEGER_TEXT_COLUMNS:
        return T.IntegerType()
    if field.name in DECIMAL_TEXT_COLUMNS:
        return PRICE_TYPE
    return field.dataType


LISTINGS_CLEAN = T.StructType([T.StructField(f.name, _clean_type(f)) for f in LISTINGS_RAW.fields])
LISTING_COLUMNS = [f.name for f in LISTINGS_CLEAN.fields]
LISTING_KEY = ["listing_id", "scraped_date"]

AGE_BANDS = ["0_4", "5_14", "15_19", "20_24", "25_34", "35_44", "45_54",
             "55_64", "65_74", "75_84"]

CENSUS_G01_RAW = T.StructType(
    [T.StructField("lga_code_2016", T.StringType())]
    + [T.StructField(f"age_{band}_yr_{sex}", T.IntegerType())
       for band in AGE_BANDS for sex in ("m", "f")]
    + [T.StructField("age_85ov_m", T.IntegerType()), T.StructField("age_85ov_f", T.IntegerType())]
    + [T.StructField(name, T.IntegerType())
       for name in ("tot_p_p", "indigenous_p_tot_p", "birthplace_elsewhere_p")]
)

G02_MEDIANS = ["median_age_persons", "median_mortgage_repay_monthly", "median_tot_prsnl_inc_weekly",
               "median_rent_weekly", "median_tot_fam_inc_weekly"]
CENSUS_G02_RAW = T.StructType([
    T.StructField("lga_code_2016", T.StringType()),
    T.StructField("median_age_persons", T.IntegerType()),
    T.StructField("median_mortgage_repay_monthly", T.IntegerType()),
    T.StructField("median_tot_prsnl_inc_weekly", T.IntegerType()),
    T.StructField("median_rent_weekly", T.IntegerType()),
    T.StructField("median_tot_fam_inc_weekly", T.IntegerType()),
    T.StructField("average_num_psns_per_bedroom", PRICE_TYPE),
    T.StructField("median_tot_hhd_inc_weekly", T.IntegerType()),
    T.StructField("average_household_size", PRICE_TYPE),
])

LGA_CODE = T.StructType([
    T.StructField("lga_code", T.StringType()),
    T.StructField("lga_name", T.StringType()),
])

LGA_SUBURB = T.StructType([
    T.StructField("lga_name", T.StringType()),
    T.StructField("suburb_name", T.StringType()),
])

RAW_TABLES = {
    "listings_raw": LISTINGS_RAW,
    "listings_increment": LISTINGS_RAW,
    "lga_code": LGA_CODE,
    "lga_suburb": LGA_SUBURB,
    "census_g01_raw": CENSUS_G01_RAW,
    "census_g02_raw": CENSUS_G02_RAW,
}

HISTORY_COLUMNS = ["host_id", "host_name", "host_since", "host_is_superhost", "host_neighbourhood",
                   "scd_id", "updated_at", "valid_from", "valid_to"]
