"""Monthly market analytics over the stored listings table L.

Every function takes DataFrames and returns a DataFrame.  Area-level reports
attach areas through ``marts.with_areas`` (a broadcast of the small
suburb-to-area lookup), so the listings side is never shuffled for geography.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentlens.functions.columns import (
    estimated_revenue, exact_median, is_active, month_index, normalize_name, safe_ratio, year_month,
)
from rentlens.plans import marts
from rentlens.schemas import PRICE_TYPE, REVENUE_TYPE


def active_revenue() -> F.Column:
    """Revenue of a row counted only when it is active with known price."""
    return F.when(is_active(), estimated_revenue())


def dated(listings: DataFrame) -> DataFrame:
    return listings.where(F.col("scraped_date").isNotNull()).select("*", *year_month("scraped_date"))


def from_month_index(m: str = "_m") -> list[F.Column]:
    return [F.floor(F.col(m) / 12).cast("int").alias("year"), (F.col(m) % 12 + 1).cast("int").alias("month")]


# ---------------------------------------------------------------- region-wide

def monthly_market_overview(listings: DataFrame) -> DataFrame:
    return dated(listings).groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(is_active()).alias("active_rows"),
        F.count_distinct("listing_id").alias("listings"),
        F.count_distinct("host_id").alias("hosts"),
        exact_median(F.when(is_active(), F.col("price"))).alias("median_active_price"),
        F.sum(active_revenue()).cast(REVENUE_TYPE).alias("estimated_revenue"),
    )


def availability_distribution(listings: DataFrame) -> DataFrame:
    return dated(listings).groupBy("year", "month", "availability_30").agg(F.count(F.lit(1)).alias("rows"))


PRICE_BANDS = [(50, "<50"), (100, "50-99.99"), (200, "100-199.99"), (400, "200-399.99")]


def price_band(price: F.Column) -> F.Column:
    """Nightly price band; lower bounds inclusive."""
    expr = F.lit("400+")
    for upper, label in reversed(PRICE_BANDS):
        expr = F.when(price < F.lit(upper), F.lit(label)).otherwise(expr)
    return expr


def price_band_distribution(listings: DataFrame) -> DataFrame:
    rows = dated(listings).where(is_active() & F.col("price").isNotNull())
    counts = rows.groupBy("room_type", "year", "month", price_band(F.col("price")).alias("band")) \
        .agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy("room_type", "year", "month"))
    return counts.withColumn("share_pct", safe_ratio(F.col("rows"), total, 100.0))


def host_tenure_cohorts(listings: DataFrame) -> DataFrame:
    rows = dated(listings).where(F.col("host_id").isNotNull())
    return rows.groupBy(F.year("host_since").alias("cohort"), "year", "month").agg(
        F.count_distinct("host_id").alias("hosts"),
        F.count_distinct("listing_id").alias("listings"),
        F.count_if(is_active()).alias("active_rows"))


def listing_churn_monthly(listings: DataFrame) -> DataFrame:
    """New, continuing, returning and departed listings per calendar month.

    Each listing's months are ordered once (window by listing), so every
    listing-month knows its previous and next month seen; the monthly counts
    are then plain sums over a gap-free calendar.
    """
    seen = (listings.where(F.col("listing_id").isNotNull() & F.col("scraped_date").isNotNull())
            .select("listing_id", month_index(F.year("scraped_date"), F.month("scraped_date")).alias("_m"))
            .distinct())
    w = Window.partitionBy("listing_id").orderBy("_m")
    marked = seen.select("listing_id", "_m",
                         F.lag("_m").over(w).alias("_prev"), F.lead("_m").over(w).alias("_next"))
    per_month = marked.groupBy("_m").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count_if(F.col("_prev").isNull()).alias("new"),
        F.count_if(F.col("_prev") == F.col("_m") - 1).alias("continuing"),
        F.count_if(F.col("_prev") < F.col("_m") - 1).alias("returning"))
    # A listing seen in m and not in m + 1 departs in m + 1.
    departed = marked.where(F.col("_next").isNull() | (F.col("_next") > F.col("_m") + 1)) \
        .groupBy((F.col("_m") + 1).alias("_m")).agg(F.count(F.lit(1)).alias("departed"))
    span = seen.agg(F.min("_m").alias("_lo"), F.max("_m").alias("_hi"))
    calendar = span.select(F.explode(F.sequence("_lo", "_hi")).alias("_m"))
    out = calendar.join(per_month, "_m", "left").join(departed, "_m", "left")
    return out.select(*from_month_index("_m"),
                      *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                        for c in ("listings", "new", "continuing", "returning", "departed")])


def review_activity_monthly(listings: DataFrame) -> DataFrame:
    daily = (listings.where(F.col("listing_id").isNotNull() & F.col("scraped_date").isNotNull()
                            & F.col("number_of_reviews").isNotNull())
             .groupBy("listing_id", "scraped_date").agg(F.max("number_of_reviews").alias("_c")))
    w = Window.partitionBy("listing_id").orderBy("scraped_date")
    pairs = daily.withColumn("_prev", F.lag("_c").over(w)).where(F.col("_prev").isNotNull())
    pairs = pairs.withColumn("_gain", F.greatest(F.col("_c") - F.col("_prev"), F.lit(0)))
    return pairs.groupBy(*year_month("scraped_date")).agg(
        F.sum("_gain").cast("bigint").alias("new_reviews"),
        F.count_distinct(F.when(F.col("_gain") > 0, F.col("listing_id"))).alias("listings_reviewed"),
        F.count_distinct("listing_id").alias("listings_compared"))


def chained_price_index(listings: DataFrame) -> DataFrame:
    """Matched-listing price index chained from 100 in the first month.

    Links are geometric means of month-on-month price ratios of listings
    priced in both months; the chain is a running sum of log-links over the
    (few) months, computed by a window over the monthly link table.
    """
    monthly = (listings.where(F.col("listing_id").isNotNull() & F.col("scraped_date").isNotNull()
                              & (F.col("price") > 0))
               .groupBy("listing_id", month_index(F.year("scraped_date"), F.month("scraped_date")).alias("_m"))
               .agg(F.max("price").cast("double").alias("_p")))
    prev = monthly.select("listing_id", (F.col("_m") + 1).alias("_m"), F.col("_p").alias("_pp"))
    links = monthly.join(prev, ["listing_id", "_m"]).groupBy("_m").agg(
        F.count(F.lit(1)).alias("matched"),
        F.avg(F.log(F.col("_p") / F.col("_pp"))).alias("_loglink"))
    span = monthly.agg(F.min("_m").alias("_lo"), F.max("_m").alias("_hi"))
    calendar = span.select(F.explode(F.sequence("_lo", "_hi")).alias("_m"), "_lo")
    out = calendar.join(links, "_m", "left")
    first = F.col("_m") == F.col("_lo")
    loglink = F.when(first, F.lit(0.0)).otherwise(F.coalesce(F.col("_loglink"), F.lit(0.0)))
    chain = F.sum(loglink).over(Window.orderBy("_m").rowsBetween(Window.unboundedPreceding, 0))
    return out.select(*from_month_index("_m"),
                      F.when(first, F.lit(0)).otherwise(F.coalesce(F.col("matched"), F.lit(0))).cast("bigint")
                      .alias("matched"),
                      F.when(first, F.lit(None).cast("double")).otherwise(F.exp(loglink)).alias("link"),
                      (F.lit(100.0) * F.exp(chain)).alias("index"))


def host_churn_monthly(listings: DataFrame) -> DataFrame:
    """Hosts entering, staying, returning and leaving per calendar month, from the
    first to the last month with a host, gaps included.

    A host seen in a month adds one to the month, and one to the next month's
    leavers unless the host is seen there again."""
    seen = (listings.where(F.col("host_id").isNotNull() & F.col("scraped_date").isNotNull())
            .select("host_id", F.trunc("scraped_date", "month").alias("m")).distinct())
    by_host = Window.partitionBy("host_id").orderBy("m")
    steps = seen.select("m", F.lag("m").over(by_host).alias("before"), F.lead("m").over(by_host).alias("after"))
    follows = F.col("before") == F.add_months("m", -1)
    here = steps.groupBy("m").agg(
        F.count("*").alias("hosts"), F.count_if(F.col("before").isNull()).alias("entering"),
        F.count_if(follows).alias("staying"), F.count_if(F.col("before").isNotNull() & ~follows).alias("returning"))
    gone = (steps.where(F.col("after").isNull() | (F.col("after") > F.add_months("m", 1)))
            .groupBy(F.add_months("m", 1).alias("m")).agg(F.count("*").alias("leaving")))
    months = (here.agg(F.min("m").alias("first"), F.max("m").alias("last")).where("first is not null")
              .select(F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("m")))
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("hosts", "entering", "staying", "returning", "leaving")]
    return (months.join(here, "m", "left").join(gone, "m", "left")
            .select(F.year("m").alias("year"), F.month("m").alias("month"), *counts))


def price_outliers(listings: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Rows far from their room type and month's median price, by MAD.

    Two grouped exact medians; the per-group statistics are small (room types
    x months).
    """
    rows = dated(listings).where(F.col("price").isNotNull())
    keys = ["room_type", "year", "month"]
    med = rows.groupBy(*keys).agg(exact_median(F.col("price")).alias("median_price"))
    with_med = rows.join(med, keys_null_safe(rows, med, keys), "inner") \
        .select(rows["*"], med["median_price"])
    dev = F.abs(F.col("price").cast("double") - F.col("median_price"))
    mad = with_med.groupBy(*keys).agg(F.percentile(dev, F.lit(0.5)).alias("mad"))
    scored = with_med.join(mad, keys_null_safe(with_med, mad, keys), "inner") \
        .select(with_med["*"], mad["mad"])
    score = (F.col("price").cast("double") - F.col("median_price")) / F.col("mad")
    return (scored.where((F.col("mad") > 0) & (F.abs(F.col("price").cast("double") - F.col("median_price"))
                                               > F.lit(threshold) * F.col("mad")))
            .select("listing_id", "scraped_date", "room_type", "price", "median_price", "mad",
                    score.alias("score")))


def keys_null_safe(left: DataFrame, right: DataFrame, keys: list[str]) -> F.Column:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


# ---------------------------------------------------------------- hosts

def host_portfolio_monthly(listings: DataFrame) -> DataFrame:
    rows = dated(listings).where(F.col("host_id").isNotNull())
    return rows.groupBy("host_id", "year", "month").agg(
        F.count_distinct("listing_id").alias("listings"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(is_active()).alias("active_rows"),
        F.sum(active_revenue()).cast(REVENUE_TYPE).alias("estimated_revenue"))


def top_hosts_by_revenue(portfolio: DataFrame, top: int = 10) -> DataFrame:
    """Hosts ranked by revenue per month, ties sharing a rank, rank <= top.

    The rank filter lets Spark keep only each partition's leading hosts per
    month before the shuffle (window group limit)."""
    w = Window.partitionBy("year", "month").orderBy(F.col("estimated_revenue").desc())
    ranked = portfolio.where(F.col("estimated_revenue").isNotNull()).withColumn("rank", F.rank().over(w))
    return ranked.where(F.col("rank") <= top).select(
        "year", "month", F.col("rank").cast("int").alias("rank"), "host_id", "listings", "estimated_revenue")


def host_home_area_revenue(listings: DataFrame) -> DataFrame:
    rows = listings.where(F.col("host_id").isNotNull())
    area = F.coalesce(normalize_name("host_neighbourhood"), F.lit("Unknown"))
    return rows.groupBy(area.alias("home_area"), *year_month("scraped_date")).agg(
        F.count_distinct("host_id").alias("hosts"),
        F.count_distinct("listing_id").alias("listings"),
        F.sum(estimated_revenue()).cast(REVENUE_TYPE).alias("total_estimated_revenue"))


# ---------------------------------------------------------------- by area

def multi_listing_host_share(listings: DataFrame, lga_suburb: DataFrame, lga_code: DataFrame) -> DataFrame:
    rows = dated(listings).where(F.col("listing_id").isNotNull())
    multi = (rows.where(F.col("host_id").isNotNull())
             .groupBy("host_id", "year", "month").agg(F.count_distinct("listing_id").alias("_n"))
             .where(F.col("_n") >= 2).select("host_id", "year", "month", F.lit(True).alias("_multi")))
    flagged = rows.join(multi, ["host_id", "year", "month"], "left")
    placed = marts.with_areas(flagged, lga_suburb, lga_code, "lga_code")
    out = placed.groupBy(F.col("_area").alias("lga_code"), "year", "month").agg(
        F.count_distinct("listing_id").alias("listings"),
        F.count_distinct(F.when(F.col("_multi"), F.col("listing_id"))).alias("multi_listings"))
    return out.withColumn("share_pct", safe_ratio(F.col("multi_listings"), F.col("listings"), 100.0))


def active_rate_rolling_3m(listings: DataFrame, lga_suburb: DataFrame, lga_code: DataFrame) -> DataFrame:
    placed = marts.with_areas(dated(listings), lga_suburb, lga_code, "lga_code")
    monthly = placed.groupBy(F.col("_area").alias("lga_code"), "year", "month").agg(
        F.count(F.lit(1)).alias("total_rows"), F.count_if(is_active()).alias("active_rows"))
    w = Window.partitionBy("lga_code").orderBy(month_index()).rangeBetween(-2, 0)
    return monthly.select(
        "lga_code", "year", "month", "total_rows", "active_rows",
        safe_ratio(F.col("active_rows"), F.col("total_rows"), 100.0).alias("active_rate"),
        safe_ratio(F.sum("active_rows").over(w), F.sum("total_rows").over(w), 100.0).alias("rolling_rate"))


def lga_yoy_revenue(listings: DataFrame, lga_suburb: DataFrame, lga_code: DataFrame) -> DataFrame:
    placed = marts.with_areas(dated(listings), lga_suburb, lga_code, "lga_code")
    monthly = placed.groupBy(F.col("_area").alias("lga_code"), "year", "month") \
        .agg(F.sum(active_revenue()).cast(REVENUE_TYPE).alias("revenue")) \
        .where(F.col("revenue").isNotNull()).withColumn("_m", month_index())
    earlier = monthly.select("lga_code", (F.col("_m") + 12).alias("_m"), F.col("revenue").alias("previous_revenue"))
    return monthly.join(earlier, ["lga_code", "_m"]).select(
        "lga_code", "year", "month", "revenue", "previous_revenue",
        safe_ratio(F.col("revenue") - F.col("previous_revenue"), F.col("previous_revenue"), 100.0).alias("yoy_pct"))


def approx_price_quantiles(listings: DataFrame, lga_suburb: DataFrame, lga_code: DataFrame,
                           accuracy: int = 10_000) -> DataFrame:
    """10th, 50th and 90th percentile of active prices with bounded rank error
    (1/accuracy of the group size), from mergeable per-partition sketches."""
    placed = marts.with_areas(dated(listings), lga_suburb, lga_code, "lga_code") \
        .where(is_active() & F.col("price").isNotNull())
    q = F.percentile_approx(F.col("price"), [0.1, 0.5, 0.9], accuracy)
    out = placed.groupBy(F.col("_area").alias("lga_code"), "year", "month").agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select("lga_code", "year", "month", "n",
                      *[F.col("_q")[i].cast(PRICE_TYPE).alias(name) for i, name in enumerate(["p10", "p50", "p90"])])


def approx_distinct_hosts(listings: DataFrame, lga_suburb: DataFrame, lga_code: DataFrame,
                          rsd: float = 0.01) -> DataFrame:
    """Distinct hosts per area and month from HyperLogLog++ sketches."""
    placed = marts.with_areas(dated(listings), lga_suburb, lga_code, "lga_code")
    return placed.groupBy(F.col("_area").alias("lga_code"), "year", "month").agg(
        F.count(F.lit(1)).alias("exact_rows"),
        F.approx_count_distinct("host_id", rsd).cast("double").alias("approx_hosts"))


def _population(census_clean: DataFrame, value: str) -> DataFrame:
    """Greatest census value per trimmed area code (small, one row per area)."""
    return census_clean.groupBy(F.trim("lga_code").alias("_code")).agg(F.max(value).alias(value))


def listings_per_capita(listings: DataFrame, lga_suburb: DataFrame, lga_code: DataFrame,
                        g01_clean: DataFrame) -> DataFrame:
    placed = marts.with_areas(dated(listings), lga_suburb, lga_code, "lga_code", unknown=False)
    counts = placed.groupBy(F.col("_area").alias("lga_code"), "year", "month") \
        .agg(F.count_distinct("listing_id").alias("listings"))
    pop = _population(g01_clean, "total_population")
    out = counts.join(pop, counts["lga_code"] == pop["_code"], "left")
    return out.select("lga_code", "year", "month", "listings",
                      F.col("total_population").alias("population"),
                      safe_ratio(F.col("listings"), F.col("total_population"), 1000.0).alias("listings_per_1000"))


def rent_vs_short_stay(listings: DataFrame, lga_suburb: DataFrame, lga_code: DataFrame,
                       g02_clean: DataFrame) -> DataFrame:
    placed = marts.with_areas(dated(listings), lga_suburb, lga_code, "lga_code", unknown=False) \
        .where(is_active() & F.col("price").isNotNull())
    med = placed.groupBy(F.col("_area").alias("lga_code"), "year", "month") \
        .agg(exact_median(F.col("price")).alias("median_nightly_price"))
    rent = _population(g02_clean, "median_rent_weekly")
    out = med.join(rent, med["lga_code"] == rent["_code"], "left")
    return out.select("lga_code", "year", "month", "median_nightly_price", "median_rent_weekly",
                      safe_ratio(F.col("median_nightly_price") * 7, F.col("median_rent_weekly")).alias("ratio"))
