"""Gold layer: the star schema.  Dimensions carry MD5 surrogate keys of their
natural keys; the fact keeps one row per combination of dimension matches."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlens.functions.columns import normalize_name, surrogate_key
from rentlens.plans import silver

PROPERTY_DIM_COLUMNS = ["property_key", *silver.PROPERTY_COLUMNS]
FACT_COLUMNS = ["listing_id", "scraped_date", "price", "number_of_reviews", "availability_30",
                "host_key", "suburb_key", "lga_key", "lga_code", "property_key"]


def dm_host(history: DataFrame) -> DataFrame:
    """One row per host version; versions of a host share ``host_key``."""
    return history.select("host_id", surrogate_key("host_id").alias("host_key"), "host_name",
                          "host_is_superhost", "valid_from", "valid_to")


def dm_property(property_clean_df: DataFrame) -> DataFrame:
    """One row per property variant, keyed by the listing id alone."""
    return (property_clean_df.distinct()
            .withColumn("property_key", surrogate_key("listing_id"))
            .select(*PROPERTY_DIM_COLUMNS))


def dm_lga(lga_code_clean_df: DataFrame) -> DataFrame:
    """Areas keyed by the hashed code; a code with two names has two rows."""
    return lga_code_clean_df.select(surrogate_key("lga_code").alias("lga_key"), "lga_code", "lga_name")


def dm_suburb(lga_suburb_clean_df: DataFrame) -> DataFrame:
    """Distinct suburb and area pairs keyed by the hashed normalised name."""
    n = F.coalesce(F.col("listing_neighbourhood"), F.col("suburb_name"))
    return (lga_suburb_clean_df.where(n.isNotNull())
            .select(surrogate_key(normalize_name(n)).alias("suburb_key"),
                    n.alias("suburb_name"), "lga_code", "lga_name")
            .distinct())


def dm_census_g01(g01: DataFrame) -> DataFrame:
    return g01.select(*silver.CENSUS_G01_OUTPUT)


def dm_census_g02(g02: DataFrame) -> DataFrame:
    return g02.select(*silver.CENSUS_G02_OUTPUT)


def dm_census(g01: DataFrame, g02: DataFrame) -> DataFrame:
    """Every demographic row with its matching household rows (exact code text)."""
    right = g02.withColumnRenamed("lga_code", "_g02_code")
    joined = g01.join(right, g01["lga_code"] == right["_g02_code"], "left")
    return joined.select(*silver.CENSUS_G01_OUTPUT, *silver.CENSUS_G02_OUTPUT[1:])


# ---------------------------------------------------------------- geography lookup

def suburb_areas(lga_suburb: DataFrame, lga_code: DataFrame) -> DataFrame:
    """Official part of the suburb dimension joined to the area dimension.

    A listing's neighbourhood either names an official suburb, matching these
    rows, or matches only a dimension row that carries no area (the suburb
    dimension's rows for names seen only on listings).  So the geography of a
    fact row needs only this small lookup, built from the lookup tables,
    plus the hash of its own normalised name.
    """
    official = silver.official_suburbs(lga_suburb, lga_code).distinct()
    areas = dm_lga(silver.lga_code_clean(lga_code))
    return (official.join(areas.withColumnRenamed("lga_code", "_area_code"),
                          official["lga_code"] == F.col("_area_code"), "left")
            .select(F.col("suburb_name").alias("_suburb"),
                    F.col("lga_key"), F.col("_area_code").alias("lga_code")))


def area_codes(lga_suburb: DataFrame, lga_code: DataFrame) -> DataFrame:
    """Distinct (normalised suburb name, area key, area code) with a known area."""
    return (suburb_areas(lga_suburb, lga_code)
            .where(F.col("lga_code").isNotNull())
            .select("_suburb", "lga_key", "lga_code").distinct())


def with_geography(listings: DataFrame, lga_suburb: DataFrame, lga_code: DataFrame) -> DataFrame:
    """Attach suburb_key, lga_key and lga_code: one row per suburb-area match.

    The lookup is tiny and size-checked, so it is broadcast and the large
    listings side is never shuffled for it.
    """
    geo = suburb_areas(lga_suburb, lga_code)
    name = normalize_name("listing_neighbourhood")
    return (listings.join(geo, name == geo["_suburb"], "left")
            .withColumn("suburb_key", surrogate_key(name))
            .drop("_suburb"))


def _counted(dimension: DataFrame, natural: str, key: str, prefix: str) -> DataFrame:
    """Each key of a dimension with the number of its rows."""
    return dimension.groupBy(F.col(natural).alias(f"{prefix}_id"), key).agg(F.count(F.lit(1)).alias(f"{prefix}_rows"))


def _with_dimension_keys(located: DataFrame, dm_property_df: DataFrame, dm_host_df: DataFrame) -> DataFrame:
    """Located observations with their property and host keys.

    The property variants of a listing share one key and so do the versions of a host:
    the fact rows of all their combinations are equal.  ``fact_weight`` counts them."""
    props = _counted(dm_property_df, "listing_id", "property_key", "_p")
    hosts = _counted(dm_host_df, "host_id", "host_key", "_h")
    return (located.join(props, located["listing_id"] == props["_p_id"], "left")
            .join(hosts, located["host_id"] == hosts["_h_id"], "left")
            .select(*FACT_COLUMNS, (F.coalesce("_p_rows", F.lit(1)) * F.coalesce("_h_rows", F.lit(1))).alias("fact_weight")))


def unfolded(folded: DataFrame) -> DataFrame:
    """Every row as often as its ``fact_weight`` says, in the order of ``folded``."""
    return folded.withColumn("fact_weight", F.explode(F.sequence(F.lit(1).cast("bigint"), "fact_weight"))).drop("fact_weight")


def fact_folded(listings: DataFrame, lga_suburb: DataFrame, lga_code: DataFrame,
                dm_property_df: DataFrame, dm_host_df: DataFrame) -> DataFrame:
    """Observations with four dimension keys, equal rows folded into ``fact_weight``.

    Geography comes from a broadcast lookup; property variants and host
    versions join by listing and host id with shuffle joins, since both grow
    with the data.  Adaptive execution splits the hot host's partition.
    """
    geo = with_geography(listings.select("listing_id", "scraped_date", "price", "number_of_reviews",
                                         "availability_30", "host_id", "listing_neighbourhood"),
                         lga_suburb, lga_code)
    return _with_dimension_keys(geo, dm_property_df, dm_host_df)


def fact_listings(listings: DataFrame, lga_suburb: DataFrame, lga_code: DataFrame,
                  dm_property_df: DataFrame, dm_host_df: DataFrame) -> DataFrame:
    """Observations with four dimension keys, one row per combination of matches."""
    return unfolded(fact_folded(listings, lga_suburb, lga_code, dm_property_df, dm_host_df))


def folded_from_dimensions(listings: DataFrame, dm_suburb_df: DataFrame, dm_lga_df: DataFrame,
                           dm_property_df: DataFrame, dm_host_df: DataFrame) -> DataFrame:
    """The folded fact built from stored dimensions, exactly as the join chain reads:
    suburb by normalised name, area through the suburb's code, property by
    listing id and host by host id.  The suburb-area lookup is bounded by
    distinct neighbourhood names and broadcast after a size check."""
    areas = dm_lga_df.select(F.col("lga_code").alias("_area_code"), "lga_key")
    geo = (dm_suburb_df.select(normalize_name("suburb_name").alias("_suburb"), "suburb_key",
                               F.col("lga_code").alias("_s_code"))
           .join(areas, F.col("_s_code") == F.col("_area_code"), "left")
           .select("_suburb", "suburb_key", "lga_key", F.col("_area_code").alias("lga_code")))
    obs = listings.select("listing_id", "scraped_date", "price", "number_of_reviews",
                          "availability_30", "host_id", "listing_neighbourhood")
    located = obs.join(geo, normalize_name("listing_neighbourhood") == geo["_suburb"], "left")
    return _with_dimension_keys(located, dm_property_df, dm_host_df)


def fact_from_dimensions(listings: DataFrame, dm_suburb_df: DataFrame, dm_lga_df: DataFrame,
                         dm_property_df: DataFrame, dm_host_df: DataFrame) -> DataFrame:
    """The fact built from stored dimensions, one row per combination of matches."""
    return unfolded(folded_from_dimensions(listings, dm_suburb_df, dm_lga_df, dm_property_df, dm_host_df))


def fact_weighted(listings: DataFrame, lga_suburb: DataFrame, lga_code: DataFrame, dm_property_df: DataFrame,
                  dm_host_df: DataFrame, key: Callable[[str], Column] = surrogate_key) -> DataFrame:
    """The fact folded to one row per observation and geography match, with
    ``fact_weight`` = (property variants of the listing) x (versions of the
    host): the number of identical fact rows it stands for.

    Variant and version counts are aggregated per listing and per host
    first, so the fan-out is never materialised.  ``key`` makes the host and
    property keys from the ids."""
    geo = with_geography(listings.select("listing_id", "scraped_date", "price", "availability_30", "host_id",
                                         "listing_neighbourhood"), lga_suburb, lga_code)
    variants = dm_property_df.groupBy(F.col("listing_id").alias("_p_listing")).agg(F.count(F.lit(1)).alias("_pn"))
    versions = dm_host_df.groupBy(F.col("host_id").alias("_h_host")).agg(F.count(F.lit(1)).alias("_hn"))
    joined = (geo.join(variants, geo["listing_id"] == variants["_p_listing"], "left")
              .join(versions, geo["host_id"] == versions["_h_host"], "left"))
    return joined.select(
        "lga_key", "scraped_date", "price", "availability_30",
        F.when(F.col("_hn").isNotNull(), key("host_id")).alias("host_key"),
        F.when(F.col("_pn").isNotNull(), key("listing_id")).alias("property_key"),
        (F.coalesce(F.col("_pn"), F.lit(1)) * F.coalesce(F.col("_hn"), F.lit(1))).cast("bigint").alias("fact_weight"))
