"""Monthly market reports (marts) over the star schema, and corrected
variants that count each observation once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentlens import DEFAULT_AS_OF
from rentlens.functions.columns import (
    estimated_revenue, is_active, normalize_name,
    pct_change, safe_ratio, year_month,
)
from rentlens.operators.joins import validity_join
from rentlens.plans import gold, reports
from rentlens.schemas import REVENUE_TYPE

MEASURES = list(reports.MEASURES)
HOST_MART_COLUMNS = ["host_neighbourhood_lga", "year", "month", "distinct_hosts",
                     "total_estimated_revenue", "estimated_revenue_per_host"]


def month_order(keys: list[str]) -> Window:
    """Previous observed month within a group; a NULL date sorts after all months."""
    return Window.partitionBy(*keys).orderBy(F.col("year").asc_nulls_last(), F.col("month").asc_nulls_last())


def market_measures(base: DataFrame, keys: list[str]) -> DataFrame:
    """The thirteen monthly measures per ``keys`` + year + month.

    ``base`` rows carry price, availability_30, host (the id counted by
    distinct_hosts), superhost and the weights that ``reports.AGGREGATES`` describes.
    One aggregation (partial aggregation before the shuffle; the two distinct
    counts expand each row) and one window for both month-on-month changes.
    """
    group, months = [*keys, "year", "month"], month_order(keys)
    sums = base.groupBy(*group).agg(*(F.expr(sql).alias(name) for name, sql in reports.AGGREGATES.items()))
    changes = sums.select("*", F.lag("a").over(months).alias("last_a"), F.lag(F.col("n") - F.col("a")).over(months).alias("last_inactive"))
    return changes.select(*group, *(F.expr(sql).alias(name) for name, sql in reports.MEASURES.items()))


def sorted_by(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.orderBy(*[F.col(k).asc_nulls_last() for k in keys])


def unweighted(df: DataFrame) -> DataFrame:
    """Multiplicity columns for a base where every row counts once."""
    return (df.withColumn("w", F.lit(1).cast("bigint"))
            .withColumn("rating_total", F.col("rating"))
            .withColumn("rating_n", F.when(F.col("rating").isNotNull(), F.lit(1)).otherwise(F.lit(0)).cast("bigint")))


# ---------------------------------------------------------------- star-schema marts

PROPERTY_GROUP = list(reports.PROPERTY_GROUP)


def fact_with_host_versions(fact: DataFrame, dm_host_df: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Each fact row with every host version valid on its scrape date."""
    versions = dm_host_df.select(F.col("host_key").alias("_hv_key"), F.col("host_is_superhost").alias("superhost"), "valid_from", "valid_to")
    return validity_join(fact, versions, "host_key", "_hv_key", "scraped_date", as_of)


def _property_group_columns() -> list[Column]:
    return [F.expr(f"coalesce({name}, {default})").alias(name) for name, default in reports.PROPERTY_GROUP.items()]


def dm_listing_neighbourhood(fact: DataFrame, dm_host_df: DataFrame, dm_property_df: DataFrame,
                             as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Thirteen monthly measures per listing area (hashed area key or 'Unknown').

    Every fact row stands for (valid host versions) x (property variants of its key)
    combinations; the property side contributes the variants' ratings.
    """
    return reports.report("dm_listing_neighbourhood", fact, dm_host_df, dm_property_df, as_of)


def dm_property_type(fact: DataFrame, dm_host_df: DataFrame, dm_property_df: DataFrame,
                     as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Thirteen monthly measures per matched property type, room type and capacity."""
    return reports.report("dm_property_type", fact, dm_host_df, dm_property_df, as_of)


def dm_host_neighbourhood(fact: DataFrame, dm_host_df: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Distinct hosts and revenue over all rows (active or not) per listing area."""
    return reports.report("dm_host_neighbourhood", fact, dm_host_df, None, as_of)


def host_revenue(base: DataFrame) -> DataFrame:
    agg = base.groupBy("host_neighbourhood_lga", "year", "month").agg(
        F.count_distinct("host").cast("bigint").alias("distinct_hosts"),
        F.sum(estimated_revenue() * F.col("w")).cast(REVENUE_TYPE).alias("total_estimated_revenue"))
    return agg.withColumn("estimated_revenue_per_host",
                          safe_ratio(F.col("total_estimated_revenue"), F.col("distinct_hosts"))) \
        .select(*HOST_MART_COLUMNS)


# ---------------------------------------------------------------- one count per observation

def with_areas(listings: DataFrame, lga_suburb: DataFrame, lga_code: DataFrame,
               key: str = "lga_key", unknown: bool = True) -> DataFrame:
    """Each listing row once per distinct area its neighbourhood maps to.

    ``key`` picks the area label (``lga_key`` or ``lga_code``).  Rows without
    an area get 'Unknown' when ``unknown`` is set and are dropped otherwise.
    The lookup comes from the small lookup tables, which Spark broadcasts by
    their size, so the listings side is rarely shuffled for it.
    """
    lookup = gold.area_codes(lga_suburb, lga_code).select("_suburb", F.col(key).alias("_area")).distinct()
    joined = listings.join(lookup, normalize_name("listing_neighbourhood") == lookup["_suburb"],
                           "left" if unknown else "inner").drop("_suburb")
    if unknown:
        joined = joined.withColumn("_area", F.coalesce(F.col("_area"), F.lit("Unknown")))
    return joined


def _own_value_base(listings: DataFrame) -> DataFrame:
    return unweighted(listings.select("*", *year_month("scraped_date"),
                                      F.col("host_id").alias("host"),
                                      F.col("host_is_superhost").alias("superhost"),
                                      F.col("review_scores_rating").alias("rating")))


def listing_neighbourhood_monthly_dedup(listings: DataFrame, lga_suburb: DataFrame,
                                        lga_code: DataFrame) -> DataFrame:
    base = _own_value_base(with_areas(listings, lga_suburb, lga_code, "lga_key")) \
        .withColumnRenamed("_area", "listing_neighbourhood_lga")
    return market_measures(base, ["listing_neighbourhood_lga"])


def property_type_monthly_dedup(listings: DataFrame) -> DataFrame:
    base = _own_value_base(listings).select(*_property_group_columns(), "year", "month", "price",
                                            "availability_30", "host", "superhost", "w",
                                            "rating_total", "rating_n")
    return market_measures(base, PROPERTY_GROUP)


def host_neighbourhood_monthly_dedup(listings: DataFrame, lga_suburb: DataFrame,
                                     lga_code: DataFrame) -> DataFrame:
    base = with_areas(listings, lga_suburb, lga_code, "lga_key")
    return host_revenue(base.select(F.col("_area").alias("host_neighbourhood_lga"),
                                    *year_month("scraped_date"), F.col("host_id").alias("host"),
                                    "availability_30", "price", F.lit(1).alias("w")))


def listing_neighbourhood_calendar_change(listings: DataFrame, lga_suburb: DataFrame,
                                          lga_code: DataFrame) -> DataFrame:
    """Active and inactive counts per area over a gap-free monthly calendar."""
    base = with_areas(listings.where(F.col("scraped_date").isNotNull()), lga_suburb, lga_code, "lga_key")
    counts = (base.groupBy(F.col("_area").alias("listing_neighbourhood_lga"),
                           F.year("scraped_date").alias("year"), F.month("scraped_date").alias("month"))
              .agg(F.count(F.lit(1)).alias("total_rows"), F.count_if(is_active()).alias("active_rows"))
              .withColumn("_m", F.col("year") * 12 + F.col("month") - 1))
    # One calendar row per area and month between its first and last month:
    # bounded by areas x months, generated per area with sequence().
    spans = counts.groupBy("listing_neighbourhood_lga").agg(F.min("_m").alias("_lo"), F.max("_m").alias("_hi"))
    calendar = spans.select("listing_neighbourhood_lga",
                            F.explode(F.sequence("_lo", "_hi")).alias("_m"))
    full = calendar.join(counts, ["listing_neighbourhood_lga", "_m"], "left").select(
        "listing_neighbourhood_lga",
        (F.floor(F.col("_m") / 12)).cast("int").alias("year"),
        (F.col("_m") % 12 + 1).cast("int").alias("month"),
        "_m",
        F.coalesce(F.col("total_rows"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.coalesce(F.col("active_rows"), F.lit(0)).cast("bigint").alias("active_rows"))
    w = Window.partitionBy("listing_neighbourhood_lga").orderBy("_m")
    inactive = F.col("total_rows") - F.col("active_rows")
    return full.select(
        "listing_neighbourhood_lga", "year", "month", "total_rows", "active_rows",
        pct_change(F.col("active_rows"), F.lag("active_rows").over(w)).alias("pct_change_active"),
        pct_change(inactive, F.lag(inactive).over(w)).alias("pct_change_inactive"))
