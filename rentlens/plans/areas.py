"""Reports that compare areas: prices, review scores, revenue and census traits.

``listings`` is the stored listings table.  A row counts in every area that its
neighbourhood lies in, so that areas can be compared with each other; sums over
areas can therefore exceed the region's total.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentlens.functions.columns import estimated_stays, is_active, mean_of, month_index, normalize_name, safe_ratio
from rentlens.plans import gold, marts, silver
from rentlens.plans.analytics import active_revenue, dated, from_month_index
from rentlens.schemas import REVENUE_TYPE

SUB_SCORES = ("accuracy", "cleanliness", "checkin", "communication", "value")


def last_twelve_months(listings: DataFrame) -> DataFrame:
    """Rows of the calendar month of the latest scrape and the eleven before it."""
    first = listings.agg(F.add_months(F.trunc(F.max("scraped_date"), "month"), -11)).scalar()
    return listings.where(F.col("scraped_date") >= first)


def by_code(census: DataFrame) -> DataFrame:
    """Census rows with their area code as ``_code``, without outer spaces."""
    return census.withColumn("_code", F.trim("lga_code")).drop("lga_code")


def listing_home_area(listings: DataFrame, lga_suburb: DataFrame, lga_code: DataFrame) -> DataFrame:
    """One area for each listing: the one that most of its scrape dates name.

    A neighbourhood names the areas of the suburb, or else the area of that name, as
    some hosts type the area.  So a listing whose neighbourhood is missing or mistyped
    on some scrapes keeps its area.  Ties go to the smallest code.
    """
    suburbs = gold.area_codes(lga_suburb, lga_code).select(F.col("_suburb").alias("_name"), "lga_code").distinct()
    areas = silver.lga_code_clean(lga_code).select(F.col("lga_name").alias("_name"), "lga_code").distinct()
    names = suburbs.union(areas.join(suburbs, "_name", "left_anti"))
    seen = (listings.where(F.col("listing_id").isNotNull())
            .select("listing_id", "scraped_date", normalize_name("listing_neighbourhood").alias("_name")).distinct())
    votes = (seen.join(names, "_name").select("listing_id", "scraped_date", "lga_code").distinct()
             .groupBy("listing_id", "lga_code").agg(F.count("*").alias("votes")))
    named = votes.groupBy("listing_id").agg(F.min(F.struct((-F.col("votes")).alias("less"), "lga_code")).alias("best"), F.count("*").alias("areas"))
    dates = seen.select("listing_id", "scraped_date").distinct().groupBy("listing_id").agg(F.count("*").alias("dates"))
    none = F.lit(0).cast("bigint")
    return dates.join(named, "listing_id", "left").select(
        "listing_id", "best.lga_code", F.coalesce(-F.col("best.less"), none).alias("votes"), "dates", F.coalesce("areas", none).alias("areas"))


def revenue_change_drivers(listings: DataFrame, lga_suburb: DataFrame, lga_code: DataFrame) -> DataFrame:
    """What changed each area's revenue against the month before: listings that became
    active or stopped being so, prices, and booked nights.  The four effects add up to
    the whole change.

    A listing counts with its latest active row of a month.  Where both price and nights
    changed, each effect is taken at the mean of the other's two values.
    """
    active = dated(listings).where(F.col("listing_id").isNotNull() & F.col("price").isNotNull() & is_active())
    latest = F.max(F.struct("scraped_date", "price", estimated_stays().alias("nights")))
    monthly = active.groupBy("listing_id", month_index().alias("_m")).agg(latest.alias("new"))
    homes = listing_home_area(listings, lga_suburb, lga_code).select("listing_id", F.coalesce("lga_code", F.lit("Unknown")).alias("lga_code"))
    # Each month of a listing is the new side of one comparison and the old side of the next.
    none = F.lit(None).cast(monthly.schema["new"].dataType)
    sides = monthly.select("listing_id", "_m", "new", none.alias("old")).union(
        monthly.select("listing_id", F.col("_m") + 1, none, F.col("new")))
    compared = sides.groupBy("listing_id", "_m").agg(F.max("new").alias("new"), F.max("old").alias("old")).join(homes, "listing_id")
    months = active.agg(F.min(month_index()).alias("first"), F.max(month_index()).alias("last"))
    (p0, n0), (p1, n1) = ((F.col(f"{side}.price"), F.col(f"{side}.nights")) for side in ("old", "new"))
    half = F.lit(Decimal("0.5"))

    def total(value: F.Column, digits: int = 2) -> F.Column:
        return F.coalesce(F.sum(value), F.lit(0)).cast(f"decimal(38,{digits})")
    return (compared.join(F.broadcast(months), (F.col("_m") > F.col("first")) & (F.col("_m") <= F.col("last")))  # one row
            .groupBy("lga_code", "_m").agg(
                total(n0 * p0).alias("previous_revenue"), total(n1 * p1).alias("revenue"),
                total(F.when(F.col("old").isNull(), n1 * p1)).alias("started_effect"),
                total(F.when(F.col("new").isNull(), -n0 * p0)).alias("stopped_effect"),
                total((p1 - p0) * (n0 + n1) * half, 3).alias("price_effect"),
                total((n1 - n0) * (p0 + p1) * half, 3).alias("stays_effect"))
            .select("lga_code", *from_month_index("_m"), "previous_revenue", "revenue",
                    "started_effect", "stopped_effect", "price_effect", "stays_effect"))


def best_listing_type_by_area(listings: DataFrame, lga_suburb: DataFrame, lga_code: DataFrame) -> DataFrame:
    """The kind of listing with the most booked nights in each area over the last twelve
    months, all of them if several tie, and what a listing of that kind earns."""
    kind = [F.coalesce("property_type", F.lit("Unknown")).alias("property_type"), F.coalesce("room_type", F.lit("Unknown")).alias("room_type"),
            F.coalesce("accommodates", F.lit(0)).alias("accommodates")]
    rows = marts.with_areas(last_twelve_months(listings).where(is_active()), lga_suburb, lga_code, "lga_code", unknown=False)
    kinds = rows.groupBy(F.col("_area").alias("lga_code"), *kind).agg(
        F.sum(estimated_stays()).alias("stays"), safe_ratio(F.sum(active_revenue()), F.count("*")).alias("revenue_per_listing"))
    area = Window.partitionBy("lga_code")  # one row for each kind
    return (kinds.withColumn("_most", F.max("stays").over(area)).withColumn("_all", F.sum("stays").over(area)).where("stays = _most")
            .select("lga_code", "property_type", "room_type", "accommodates", "stays",
                    safe_ratio(F.col("stays"), F.col("_all"), 100.0).alias("stays_share_pct"), "revenue_per_listing"))


def area_price_index(listings: DataFrame, lga_suburb: DataFrame, lga_code: DataFrame) -> DataFrame:
    """Price index of each area, chained from 100 in the region's first month.

    A month's link is the geometric mean of the price ratios of listings seen in
    the area in that month and the one before; months without such listings leave
    the index as it is.
    """
    priced = dated(listings).where(F.col("listing_id").isNotNull() & (F.col("price") > 0))
    monthly = (marts.with_areas(priced, lga_suburb, lga_code, "lga_code")
               .groupBy("_area", "listing_id", month_index().alias("_m")).agg(F.max("price").cast("double").alias("p")))
    before = Window.partitionBy("_area", "listing_id").orderBy("_m").rangeBetween(-1, -1)
    links = (monthly.withColumn("before", F.max("p").over(before)).groupBy("_area", "_m")
             .agg(F.count("before").alias("matched"), F.avg(F.log(F.col("p") / F.col("before"))).alias("step")))
    everywhere = Window.partitionBy()  # one row for each area and month
    spans = links.select("_area", F.min("_m").over(everywhere).alias("first"), F.max("_m").over(everywhere).alias("last")).distinct()
    calendar = spans.select("_area", "first", F.explode(F.sequence("first", "last")).alias("_m"))
    step = F.coalesce("step", F.lit(0.0))
    chain = F.sum(step).over(Window.partitionBy("_area").orderBy("_m"))
    return calendar.join(links, ["_area", "_m"], "left").select(
        F.col("_area").alias("lga_code"), *from_month_index("_m"),
        F.coalesce("matched", F.lit(0)).cast("bigint").alias("matched"),
        F.when(F.col("_m") > F.col("first"), F.exp(step)).alias("link"), (100 * F.exp(chain)).alias("index"))


def review_score_trends(listings: DataFrame, lga_suburb: DataFrame, lga_code: DataFrame) -> DataFrame:
    """Mean review sub-scores per area and month, from each listing's latest score."""
    names = [f"review_scores_{s}" for s in SUB_SCORES]
    scored = dated(listings).where(F.col("listing_id").isNotNull() & F.coalesce(*names).isNotNull())
    latest = [F.max(F.when(F.col(c).isNotNull(), F.struct("scraped_date", c)))[c].alias(c) for c in names]
    per_listing = (marts.with_areas(scored, lga_suburb, lga_code, "lga_code")
                   .groupBy(F.col("_area").alias("lga_code"), "listing_id", "year", "month").agg(*latest))
    return per_listing.groupBy("lga_code", "year", "month").agg(
        F.count("*").alias("scored_listings"), *(mean_of(F.col(c)).alias(f"avg_{s}") for c, s in zip(names, SUB_SCORES, strict=True)))


def host_area_concentration(listings: DataFrame, lga_suburb: DataFrame, lga_code: DataFrame) -> DataFrame:
    """Whether hosts with several listings keep them in one area, per month.

    A host's main area is the one with most of the month's listings.
    """
    known = dated(listings).where(F.col("host_id").isNotNull() & F.col("listing_id").isNotNull())
    host_month = ["host_id", "year", "month"]
    held = (marts.with_areas(known, lga_suburb, lga_code, "lga_code", unknown=False)
            .groupBy(*host_month, "listing_id").agg(F.collect_set("_area").alias("areas")))
    n = held.groupBy(*host_month).agg(F.count("*").alias("n")).where("n >= 2")
    largest = (held.select(*host_month, F.explode("areas").alias("area")).groupBy(*host_month, "area").agg(F.count("*").alias("k"))
               .groupBy(*host_month).agg(F.max("k").alias("largest")))
    one_area = F.count_if(F.col("largest") == F.col("n"))
    return n.join(largest, host_month).groupBy("year", "month").agg(
        F.count("*").alias("hosts"), one_area.alias("one_area_hosts"),
        safe_ratio(one_area, F.count("*"), 100.0).alias("one_area_pct"),
        F.avg(safe_ratio(F.col("largest"), F.col("n"), 100.0)).alias("avg_largest_share_pct"))


def revenue_restatement(first: DataFrame, listings: DataFrame, lga_suburb: DataFrame, lga_code: DataFrame) -> DataFrame:
    """Monthly revenue per area that differs between the ``first`` load, as once
    reported, and ``listings`` as they stand now; only months of the first load."""
    either = dated(first).withColumn("_old", F.lit(True)).unionByName(dated(listings).withColumn("_old", F.lit(False)))
    revenue = marts.with_areas(either, lga_suburb, lga_code, "lga_code").groupBy(F.col("_area").alias("lga_code"), "year", "month").agg(
        F.sum(F.when(F.col("_old"), active_revenue())).cast(REVENUE_TYPE).alias("reported_revenue"),
        F.sum(F.when(~F.col("_old"), active_revenue())).cast(REVENUE_TYPE).alias("restated_revenue"),
        F.bool_or("_old").alias("_old"))
    reported = F.bool_or("_old").over(Window.partitionBy("year", "month"))
    old, new = F.col("reported_revenue"), F.col("restated_revenue")
    change = (F.coalesce(new, F.lit(0)) - F.coalesce(old, F.lit(0))).cast(REVENUE_TYPE)
    return revenue.withColumn("_reported", reported).where(F.col("_reported") & ~old.eqNullSafe(new)).select(
        "lga_code", "year", "month", old, new, change.alias("change"), safe_ratio(change, old, 100.0).alias("change_pct"))


def mortgage_cover_by_area(listings: DataFrame, lga_suburb: DataFrame, lga_code: DataFrame, g02_clean: DataFrame) -> DataFrame:
    """Per area, how many hosts with a single listing earn the area's median
    mortgage repayments with it, over the last twelve months."""
    rows = last_twelve_months(listings).where(F.col("host_id").isNotNull() & F.col("listing_id").isNotNull())
    earned = (rows.groupBy("host_id").agg(F.min("listing_id").alias("a"), F.max("listing_id").alias("b"),
                                          F.coalesce(F.sum(active_revenue()), F.lit(0)).alias("revenue")).where("a = b"))
    areas = marts.with_areas(rows.select("host_id", "listing_neighbourhood"), lga_suburb, lga_code, "lga_code",
                             unknown=False).select("host_id", F.col("_area").alias("lga_code")).distinct()
    mortgage = by_code(g02_clean).groupBy("_code").agg((12 * F.max("median_mortgage_repay_monthly")).cast("bigint").alias("annual_mortgage"))
    hosts = areas.join(earned, "host_id").join(mortgage, F.col("lga_code") == F.col("_code"), "left")
    known = F.col("annual_mortgage").isNotNull()
    return (hosts.groupBy("lga_code", "annual_mortgage")
            .agg(F.count("*").alias("hosts"), F.count_if(F.col("revenue") >= F.col("annual_mortgage")).alias("covering"))
            .select("lga_code", "annual_mortgage", "hosts", F.when(known, F.col("covering")).alias("covering_hosts"),
                    F.when(known, safe_ratio(F.col("covering"), F.col("hosts"), 100.0)).alias("covering_pct")))


def census_measures(g01_clean: DataFrame, g02_clean: DataFrame) -> DataFrame:
    """(_code, measure, x) for every census column; counts of people are given as
    shares of the area's population."""
    def long(census: DataFrame, total: str | None = None) -> DataFrame:
        values = [c for c in census.columns if c != "lga_code"]
        shares = [(safe_ratio(F.col(c), F.col(total)) if total and c != total else F.col(c).cast("double")).alias(c) for c in values]
        return by_code(census.select("lga_code", *shares)).unpivot("_code", values, "measure", "x")

    return (long(g01_clean, "total_population").union(long(g02_clean))
            .groupBy("_code", "measure").agg(F.max("x").alias("x")))


def revenue_census_correlation(listings: DataFrame, lga_suburb: DataFrame, lga_code: DataFrame,
                               g01_clean: DataFrame, g02_clean: DataFrame) -> DataFrame:
    """Correlation over areas of each census trait with the revenue per active
    observation of the last twelve months."""
    revenue = (marts.with_areas(last_twelve_months(listings).where(is_active()), lga_suburb, lga_code, "lga_code", unknown=False)
               .groupBy("_area").agg(safe_ratio(F.sum(active_revenue()), F.count("*")).alias("y")))
    pairs = census_measures(g01_clean, g02_clean).join(revenue, F.col("_code") == F.col("_area"), "left")
    both = F.col("x").isNotNull() & F.col("y").isNotNull()
    x, y = F.when(both, F.col("x")), F.when(both, F.col("y"))
    varied = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return pairs.groupBy("measure").agg(
        F.count(x).alias("areas"),
        F.when(varied, safe_ratio(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))).alias("correlation"))
