"""Silver layer: validated, typed and de-duplicated inputs.

Each function is a pure DataFrame transformation; storing the results is the
job of ``rentlens.plans.warehouse``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlens import schemas
from rentlens.functions.columns import (
    bad_decimal_text, bad_integer_text, decode_flag, normalize_name, plain_price, surrogate_key,
    to_decimal, to_int,
)
from rentlens.operators.upsert import upsert
from rentlens.sources.raw import RawInputs


# ---------------------------------------------------------------- listings

def invalid_columns(raw: DataFrame) -> F.Column:
    """Comma-joined names of the numeric text columns that fail validation,
    in raw column order; empty text when the row is valid."""
    parts = []
    for name in schemas.NUMERIC_TEXT_COLUMNS:
        bad = bad_integer_text(name) if name in schemas.INTEGER_TEXT_COLUMNS else bad_decimal_text(name)
        parts.append(F.when(bad, F.lit(name)))
    return F.concat_ws(",", *parts)


def typed_listings(raw: DataFrame, *others: str) -> DataFrame:
    """Decode flags and cast numeric text of rows known to be valid; ``others`` are
    further columns to keep."""
    cols = []
    for name in schemas.LISTING_COLUMNS:
        if name in schemas.FLAG_COLUMNS:
            cols.append(decode_flag(name).alias(name))
        elif name in schemas.INTEGER_TEXT_COLUMNS:
            cols.append(to_int(name).alias(name))
        elif name in schemas.DECIMAL_TEXT_COLUMNS:
            cols.append(to_decimal(name).alias(name))
        else:
            cols.append(F.col(name))
    return raw.select(*cols, *others)


def with_validation(raw: DataFrame) -> DataFrame:
    return raw.withColumn("_bad", invalid_columns(raw))


def listings_clean(raw: DataFrame) -> DataFrame:
    """Valid raw rows, typed: no de-duplication and no key filter.  Rows that already
    went through ``with_validation`` are not checked again."""
    checked = raw if "_bad" in raw.columns else with_validation(raw)
    return typed_listings(checked.where(F.col("_bad") == F.lit("")))


def quarantine_rows(raw: DataFrame, load: int, whole: bool = False) -> DataFrame:
    """Raw rows failing validation, once per occurrence; if ``whole``, with all their
    columns as ``raw``."""
    checked = raw if "_bad" in raw.columns else with_validation(raw)
    return (checked.where(F.col("_bad") != F.lit(""))
            .select(F.lit(load).cast("int").alias("load"),
                    "listing_id", "scraped_date",
                    F.col("_bad").alias("bad_columns"),
                    F.col("price").alias("raw_price"),
                    F.col("accommodates").alias("raw_accommodates"),
                    F.col("availability_30").alias("raw_availability_30"),
                    *([F.struct(*schemas.LISTING_COLUMNS).alias("raw")] if whole else [])))


def recheck_prices(quarantined: DataFrame) -> DataFrame:
    """Validate whole quarantined rows again, now accepting currency signs and thousands
    separators in prices.  ``held`` is the row as it was quarantined."""
    rows = quarantined.select(F.struct("*").alias("held"), "raw.*", "load_id", "part")
    return with_validation(rows.withColumn("price", plain_price("price")))


def listings_quarantine(inputs: RawInputs) -> DataFrame:
    return quarantine_rows(inputs.listings_raw, 1).unionByName(
        quarantine_rows(inputs.listings_increment, 2))


def listings_upserted(first: DataFrame, batch: DataFrame) -> DataFrame:
    """The stored listings table after the second load (called L elsewhere)."""
    return upsert(first, batch, schemas.LISTING_KEY)


def listings_after_loads(inputs: RawInputs) -> DataFrame:
    """L: the first load upserted with the validated second load."""
    return listings_upserted(listings_clean(inputs.listings_raw),
                             listings_clean(inputs.listings_increment))


# ---------------------------------------------------------------- hosts, properties

HOST_COLUMNS = ["host_id", "host_name", "host_since", "host_is_superhost", "host_neighbourhood"]
PROPERTY_COLUMNS = ["listing_id", "property_type", "room_type", "accommodates", "number_of_reviews",
                    *schemas.SCORE_COLUMNS]


def host_clean(listings: DataFrame) -> DataFrame:
    """Distinct host attribute tuples with a host id; a host may have several."""
    return listings.where(F.col("host_id").isNotNull()).select(*HOST_COLUMNS).distinct()


def property_clean(listings: DataFrame) -> DataFrame:
    """Distinct property attribute tuples per listing (one per variant)."""
    return listings.where(F.col("listing_id").isNotNull()).select(*PROPERTY_COLUMNS).distinct()


# ---------------------------------------------------------------- geography

def lga_code_clean(lga_code: DataFrame) -> DataFrame:
    """Distinct trimmed codes with trimmed, lower-cased names."""
    return (lga_code.where(F.col("lga_code").isNotNull())
            .select(F.trim("lga_code").alias("lga_code"), normalize_name("lga_name").alias("lga_name"))
            .distinct())


def official_suburbs(lga_suburb: DataFrame, lga_code: DataFrame) -> DataFrame:
    """Each named suburb with every area whose name matches (NULLs if none).

    Reads the raw code table, so code rows without a code take part.
    """
    s = lga_suburb.where(F.col("suburb_name").isNotNull()).select(
        normalize_name("suburb_name").alias("suburb_name"),
        normalize_name("lga_name").alias("_area"))
    c = lga_code.select(F.trim("lga_code").alias("lga_code"),
                        normalize_name("lga_name").alias("lga_name"),
                        normalize_name("lga_name").alias("_area_c"))
    return (s.join(c, s["_area"] == c["_area_c"], "left")
            .select("suburb_name", "lga_code", "lga_name"))


def observed_neighbourhoods(listings: DataFrame) -> DataFrame:
    """Distinct (normalised neighbourhood, listing) pairs, NULLs included."""
    return listings.select(normalize_name("listing_neighbourhood").alias("listing_neighbourhood"),
                           "listing_id").distinct()


def lga_suburb_clean(listings: DataFrame, lga_suburb: DataFrame, lga_code: DataFrame) -> DataFrame:
    """Observed neighbourhood names full-outer-joined to official suburbs.

    Written as a left join of the large observed side to the small official
    side (which can be broadcast, so the observed side is not shuffled) plus
    the official suburbs no listing names.  That equals the full outer join.
    """
    official = official_suburbs(lga_suburb, lga_code)
    observed = observed_neighbourhoods(listings)
    matched = observed.join(official,
                            observed["listing_neighbourhood"] == official["suburb_name"], "left") \
        .select("listing_neighbourhood", "suburb_name", "lga_name", "lga_code")
    names = observed.where(F.col("listing_neighbourhood").isNotNull()) \
        .select(F.col("listing_neighbourhood").alias("_seen")).distinct()
    unseen = official.join(names, official["suburb_name"] == names["_seen"], "left_anti") \
        .select(F.col("suburb_name").alias("listing_neighbourhood"), "suburb_name", "lga_name", "lga_code")
    return (matched.unionByName(unseen)
            .withColumn("suburb_key", surrogate_key("listing_neighbourhood"))
            .select("listing_neighbourhood", "suburb_name", "lga_name", "lga_code", "suburb_key"))


def sort_suburbs(lga_suburb_clean_df: DataFrame) -> DataFrame:
    """Presentation order: by neighbourhood name, NULLs last.  A row number breaks
    ties, so that a common name is sorted by several tasks."""
    return (lga_suburb_clean_df.withColumn("_row", F.monotonically_increasing_id())
            .orderBy(F.col("listing_neighbourhood").asc_nulls_last(), "_row").drop("_row"))


# ---------------------------------------------------------------- census

CENSUS_G01_OUTPUT = ["lga_code"] + [f"age_{b}" for b in schemas.AGE_BANDS] + [
    "age_85_plus", "total_population", "indigenous_population", "born_overseas_population"]


def census_g01_clean(raw: DataFrame) -> DataFrame:
    """Band totals (male + female, NULL if either is NULL) and renamed totals."""
    bands = [(F.col(f"age_{b}_yr_m") + F.col(f"age_{b}_yr_f")).alias(f"age_{b}") for b in schemas.AGE_BANDS]
    return (raw.where(F.col("lga_code_2016").isNotNull())
            .select(F.col("lga_code_2016").cast("string").alias("lga_code"),
                    *bands,
                    (F.col("age_85ov_m") + F.col("age_85ov_f")).alias("age_85_plus"),
                    F.col("tot_p_p").alias("total_population"),
                    F.col("indigenous_p_tot_p").alias("indigenous_population"),
                    F.col("birthplace_elsewhere_p").alias("born_overseas_population")))


CENSUS_G02_OUTPUT = ["lga_code", "median_age_persons", "median_mortgage_repay_monthly",
                     "median_tot_prsnl_inc_weekly", "median_rent_weekly", "median_tot_fam_inc_weekly",
                     "average_num_psns_per_bedroom", "median_tot_hhd_inc_weekly", "average_household_size"]


def census_g02_clean(raw: DataFrame) -> DataFrame:
    """Medians and averages of areas with a code, values unchanged."""
    return (raw.where(F.col("lga_code_2016").isNotNull())
            .select(F.col("lga_code_2016").cast("string").alias("lga_code"),
                    *[F.col(c) for c in CENSUS_G02_OUTPUT[1:]]))
