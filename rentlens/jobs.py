"""Runnable jobs: each takes a SparkSession and the folder holding the raw
tables (``<name>.parquet``) and returns the dataset as a DataFrame.

They compose the pure dataset functions of ``rentlens.plans``; jobs whose
contract includes storing state write into a fresh warehouse folder under the
session's checkpoint root and return what they read back.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from threading import Barrier

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens import DEFAULT_AS_OF
from rentlens.operators import scd2
from rentlens.plans import analytics, areas, gold, histories, marts, models, quality, reports, silver
from rentlens.plans.warehouse import HISTORY, LISTINGS, MART_VIEWS, Warehouse
from rentlens.session import checkpoint_root, scratch_folder, stored
from rentlens.sources.raw import RawInputs, read_inputs
from rentlens.sources.store import TableChanged
from rentlens.streaming import listings as streams


# Jobs build warehouses of their own, whose reports must not replace published ones.
SCRATCH_DATABASE = "rentlens_jobs"


class Star:
    """The star schema over the stored listings table L, computed lazily."""

    def __init__(self, inputs: RawInputs, listings: DataFrame, history: DataFrame | None = None):
        self.inputs = inputs
        self.listings = listings
        if history is None:
            # A snapshot run reads the history and the hosts several times.
            first = stored(scd2.snapshot_first(silver.host_clean(silver.listings_clean(inputs.listings_raw))), "first-history")
            history = stored(scd2.snapshot_next(first, stored(silver.host_clean(listings), "hosts")), "history")
        self.history = history
        self.dm_host = gold.dm_host(history)
        self.dm_property = gold.dm_property(silver.property_clean(listings))
        self.fact_folded = gold.fact_folded(listings, inputs.lga_suburb, inputs.lga_code,
                                            self.dm_property, self.dm_host)
        self.fact = gold.unfolded(self.fact_folded)
        # The marts only need the fact folded by multiplicity.
        self.fact_weighted = gold.fact_weighted(listings, inputs.lga_suburb, inputs.lga_code,
                                                self.dm_property, self.dm_host)

    def by_ids(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """The folded fact, hosts and properties with ids for keys.  Reports compare keys
        but never show them, and ids take a quarter of the bytes of their hashes."""
        fact = gold.fact_weighted(self.listings, self.inputs.lga_suburb, self.inputs.lga_code,
                                  self.dm_property, self.dm_host, key=F.col)
        return (fact, self.dm_host.withColumn("host_key", F.col("host_id")),
                self.dm_property.withColumn("property_key", F.col("listing_id")))


def _inputs(spark: SparkSession, data_dir: str) -> RawInputs:
    return read_inputs(spark, data_dir)


def _listings(inputs: RawInputs) -> DataFrame:
    return silver.listings_after_loads(inputs)


def _star(spark: SparkSession, data_dir: str) -> Star:
    inputs = _inputs(spark, data_dir)
    return Star(inputs, stored(_listings(inputs), "listings"))


def _published(report: DataFrame, name: str) -> DataFrame:
    """Make a report readable by name in the session and return it."""
    report.createOrReplaceTempView(name)
    return report


# ---------------------------------------------------------------- marts

def dm_listing_neighbourhood(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    report = marts.sorted_by(marts.dm_listing_neighbourhood(*_star(spark, data_dir).by_ids(), as_of),
                           ["listing_neighbourhood_lga", "year", "month"])
    return _published(report, "dm_listing_neighbourhood")


def dm_property_type(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    report = marts.sorted_by(marts.dm_property_type(*_star(spark, data_dir).by_ids(), as_of),
                           [*marts.PROPERTY_GROUP, "year", "month"])
    return _published(report, "dm_property_type")


def dm_host_neighbourhood(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    fact, hosts, _ = _star(spark, data_dir).by_ids()
    report = marts.sorted_by(marts.dm_host_neighbourhood(fact, hosts, as_of),
                           ["host_neighbourhood_lga", "year", "month"])
    return _published(report, "dm_host_neighbourhood")


# ---------------------------------------------------------------- stored warehouse

def _warehouse(spark: SparkSession, label: str, **kwargs) -> Warehouse:
    return Warehouse(spark, scratch_folder(spark, label), database=SCRATCH_DATABASE, **kwargs)


def _loaded(spark: SparkSession, data_dir: str, label: str, second: bool = True) -> tuple[Warehouse, RawInputs]:
    inputs = _inputs(spark, data_dir)
    wh = _warehouse(spark, label)
    wh.load_listings(inputs.listings_raw, 1)
    if second:
        wh.load_listings(inputs.listings_increment, 2)
    return wh, inputs


def listings_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """First load stored as the silver listings table, read back."""
    wh, _ = _loaded(spark, data_dir, "listings-clean", second=False)
    return wh.listings()


def listings_clean_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Second load upserted into the stored listings table, read back."""
    wh, _ = _loaded(spark, data_dir, "listings-upsert")
    return wh.listings()


def listings_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid raw rows of both loads, from the quarantine table."""
    wh, _ = _loaded(spark, data_dir, "quarantine")
    return wh.quarantined()


def quarantine_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both loads, then the quarantined rows whose only fault was a price written with a
    currency sign or thousands separators; the stored table, read back."""
    wh, _ = _loaded(spark, data_dir, "quarantine-recovery")
    wh.recover_quarantined(["load-1", "load-2"])
    return wh.listings()


def listings_upsert_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """The second load interrupted after its write and before publication,
    then rerun twice: the stored table ends as after one load."""
    inputs = _inputs(spark, data_dir)
    wh = _warehouse(spark, "upsert-restart")
    wh.load_listings(inputs.listings_raw, 1)
    interrupted = _interrupting_store(wh)
    try:
        interrupted.load_listings(inputs.listings_increment, 2)
    except InterruptedBuild:
        pass
    wh.load_listings(inputs.listings_increment, 2)
    wh.load_listings(inputs.listings_increment, 2)
    return wh.listings()


def concurrent_loads(spark: SparkSession, data_dir: str, split: str = "2024-04-01") -> DataFrame:
    """Two parts of the second load written at the same time: scrapes before ``split``
    and all others.  Both writers start from the same stored table and publish
    together; the one that is refused runs again on the state it then finds."""
    inputs = _inputs(spark, data_dir)
    wh = _warehouse(spark, "concurrent-loads")
    wh.load_listings(inputs.listings_raw, 1)
    early = F.coalesce(F.col("scraped_date") < F.lit(split).cast("date"), F.lit(False))
    batches = {"load-2-early": inputs.listings_increment.where(early), "load-2-late": inputs.listings_increment.where(~early)}
    both_written = Barrier(len(batches), timeout=3600)

    def load(load_id: str) -> str | None:
        """The load's id if it was refused."""
        writer = Warehouse(spark, wh.store.root, as_of=wh.as_of, database=wh.database)
        publish = writer.store._publish

        def publish_together(name, *args, **kwargs):
            if name == LISTINGS:
                both_written.wait()
            return publish(name, *args, **kwargs)
        writer.store._publish = publish_together
        try:
            writer.load_listings(batches[load_id], 2, load_id)
        except TableChanged:
            return load_id
        except BaseException:
            both_written.abort()  # the other writer need not wait for this one
            raise

    with ThreadPoolExecutor(len(batches)) as writers:
        refused = [load_id for load_id in writers.map(load, batches) if load_id]
    for load_id in refused:
        wh.load_listings(batches[load_id], 2, load_id)
    return wh.listings()


def month_partition_backfill(spark: SparkSession, data_dir: str, month: str = "2024-03") -> DataFrame:
    """Rebuild one scrape month of the stored table; return that month."""
    wh, inputs = _loaded(spark, data_dir, "backfill")
    wh.backfill_month(inputs, month)
    return wh.listings(months=[month])


def _silver_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    wh, inputs = _loaded(spark, data_dir, name.replace("_", "-"))
    wh.rebuild_silver(inputs, only=[name])
    return wh.table(f"silver/{name}")


def host_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return _silver_table(spark, data_dir, "host_clean")


def property_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return _silver_table(spark, data_dir, "property_clean")


def lga_code_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver.lga_code_clean(_inputs(spark, data_dir).lga_code)


def lga_suburb_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = _inputs(spark, data_dir)
    return silver.sort_suburbs(silver.lga_suburb_clean(_listings(inputs), inputs.lga_suburb, inputs.lga_code))


def census_g01_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver.census_g01_clean(_inputs(spark, data_dir).census_g01_raw)


def census_g02_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver.census_g02_clean(_inputs(spark, data_dir).census_g02_raw)


def host_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """First snapshot run over the first load, stored and read back."""
    wh, inputs = _loaded(spark, data_dir, "snapshot-1", second=False)
    wh.rebuild_silver(inputs, only=["host_clean"])
    wh.snapshot_hosts("snapshot-1")
    return wh.table(HISTORY)


def _two_snapshots(spark: SparkSession, data_dir: str, label: str) -> tuple[Warehouse, RawInputs]:
    wh, inputs = _loaded(spark, data_dir, label, second=False)
    wh.rebuild_silver(inputs, only=["host_clean"])
    wh.snapshot_hosts("snapshot-1")
    wh.load_listings(inputs.listings_increment, 2)
    wh.rebuild_silver(inputs, only=["host_clean"])
    wh.snapshot_hosts("snapshot-2")
    return wh, inputs


def host_snapshot_second_load(spark: SparkSession, data_dir: str) -> DataFrame:
    wh, _ = _two_snapshots(spark, data_dir, "snapshot-2")
    return wh.table(HISTORY)


def dm_host(spark: SparkSession, data_dir: str) -> DataFrame:
    wh, _ = _two_snapshots(spark, data_dir, "dm-host")
    wh.store.replace("gold/dm_host", gold.dm_host(wh.table(HISTORY)))
    return wh.table("gold/dm_host")


def dm_property(spark: SparkSession, data_dir: str) -> DataFrame:
    wh, inputs = _loaded(spark, data_dir, "dm-property")
    wh.rebuild_silver(inputs, only=["property_clean"])
    wh.store.replace("gold/dm_property", gold.dm_property(wh.table("silver/property_clean")))
    return wh.table("gold/dm_property")


def dm_lga(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.dm_lga(silver.lga_code_clean(_inputs(spark, data_dir).lga_code))


def dm_suburb(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = _inputs(spark, data_dir)
    return gold.dm_suburb(silver.lga_suburb_clean(_listings(inputs), inputs.lga_suburb, inputs.lga_code))


def dm_census_g01(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.dm_census_g01(silver.census_g01_clean(_inputs(spark, data_dir).census_g01_raw))


def dm_census_g02(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.dm_census_g02(silver.census_g02_clean(_inputs(spark, data_dir).census_g02_raw))


def dm_census(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = _inputs(spark, data_dir)
    return gold.dm_census(silver.census_g01_clean(inputs.census_g01_raw),
                          silver.census_g02_clean(inputs.census_g02_raw))


def _full_warehouse(spark: SparkSession, data_dir: str, label: str, **kwargs) -> tuple[Warehouse, RawInputs]:
    inputs = _inputs(spark, data_dir)
    wh = _warehouse(spark, label, **kwargs)
    wh.build(inputs)
    wh.incremental_build(inputs)
    return wh, inputs


def _gold_after_loads(spark: SparkSession, data_dir: str, label: str) -> Warehouse:
    """Both loads and snapshots, then the gold tables once, with the reports published."""
    wh, inputs = _two_snapshots(spark, data_dir, label)
    wh.rebuild_silver(inputs)
    wh.rebuild_gold()
    wh.publish_views()
    return wh


def warehouse_reopen(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Read the reports of a stored warehouse in another session, which finds them in
    the catalog, and sum up each by month."""
    built = _gold_after_loads(spark, data_dir, "reopen")
    reader = spark.newSession()
    reports.read_as_of(reader, as_of, built.database)
    found = [reader.table(name).groupBy(F.lit(name).alias("report"), "year", "month").agg(
        F.count("*").alias("report_rows"), F.sum("total_estimated_revenue").cast("decimal(38,2)").alias("total_estimated_revenue"))
        for name in MART_VIEWS]
    return found[0].union(found[1]).union(found[2])


def fact_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _gold_after_loads(spark, data_dir, "fact")
    return wh.fact()


def fact_listings_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored fact with its year and month layout columns."""
    wh = _gold_after_loads(spark, data_dir, "fact-layout")
    return wh.table("gold/fact_listings").select(*gold.FACT_COLUMNS, "year", "month")


def mart_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows read through the published dm_host_neighbourhood view after the
    second build."""
    _gold_after_loads(spark, data_dir, "views")
    return spark.table("dm_host_neighbourhood")


def warehouse_build(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    inputs = _inputs(spark, data_dir)
    wh = _warehouse(spark, "build", as_of=as_of)
    wh.build(inputs)
    return wh.row_counts()


def warehouse_incremental_build(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    wh, _ = _full_warehouse(spark, data_dir, "incremental", as_of=as_of)
    return wh.row_counts()


def warehouse_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the keys of the warehouse's tables after both loads."""
    wh = _gold_after_loads(spark, data_dir, "tests")
    keyed = [("listings_clean", wh.listings(), ["listing_id", "scraped_date"]),
             ("host_snapshot", wh.table(HISTORY).where("valid_to is null"), ["host_id"]),
             *((name, wh.table(f"gold/{name}"), [key]) for name, key in (
                 ("dm_host", "host_key"), ("dm_property", "property_key"), ("dm_suburb", "suburb_key"),
                 ("dm_lga", "lga_key"), ("dm_census", "lga_code")))]
    out = quality.reference_tests(wh.folded_fact(), "fact_listings", ["host_key", "suburb_key", "lga_key", "property_key"], F.col("fact_weight"))
    for name, table, key in keyed:
        out = out.union(quality.key_tests(table, name, key))
    return out


class InterruptedBuild(RuntimeError):
    """Raised to stop a build part-way, as a crash would."""


def _interrupting_store(wh: Warehouse) -> Warehouse:
    """A handle on ``wh``'s folder whose next publication of the listings
    table fails after the data was written, leaving an unpublished folder
    behind as a crash would."""
    other = Warehouse(wh.spark, wh.store.root, as_of=wh.as_of, database=wh.database)
    publish = other.store._publish

    def fail(name, *args, **kwargs):
        if name == LISTINGS:
            raise InterruptedBuild("stopped before publishing")
        return publish(name, *args, **kwargs)
    other.store._publish = fail
    return other


def build_resume_after_failure(spark: SparkSession, data_dir: str,
                               stop_before: tuple[str, ...] = ("silver", "host_snapshot", "gold", "views"),
                               as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Run both builds, stopping once before each stage named in
    ``stop_before`` of either build and once inside the second load's table
    write, restarting after every stop.  The result equals an uninterrupted
    build's row counts."""
    inputs = _inputs(spark, data_dir)
    pending = {(b, s) for b in ("build-1", "build-2") for s in stop_before}
    current = {"build": ""}

    def hook(stage: str) -> None:
        if (current["build"], stage) in pending:
            pending.discard((current["build"], stage))
            raise InterruptedBuild(f"stopped before {stage}")

    wh = Warehouse(spark, scratch_folder(spark, "resume"), as_of=as_of, before_stage=hook, database=SCRATCH_DATABASE)
    crashed_write = False
    for _ in range(len(pending) + 3):
        try:
            current["build"] = "build-1"
            wh.build(inputs, "build-1")
            current["build"] = "build-2"
            if not crashed_write:
                crashed_write = True
                try:
                    _interrupting_store(wh).load_listings(inputs.listings_increment, 2)
                except InterruptedBuild:
                    pass
            wh.incremental_build(inputs, "build-2")
            break
        except InterruptedBuild:
            continue
    return wh.row_counts()


# ---------------------------------------------------------------- analytics over L

def _with_listings(spark: SparkSession, data_dir: str) -> tuple[RawInputs, DataFrame]:
    inputs = _inputs(spark, data_dir)
    return inputs, _listings(inputs)


def monthly_market_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.monthly_market_overview(_with_listings(spark, data_dir)[1])


def host_portfolio_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.host_portfolio_monthly(_with_listings(spark, data_dir)[1])


def top_hosts_by_revenue(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    return analytics.top_hosts_by_revenue(analytics.host_portfolio_monthly(_with_listings(spark, data_dir)[1]), top)


def multi_listing_host_share(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs, L = _with_listings(spark, data_dir)
    return analytics.multi_listing_host_share(L, inputs.lga_suburb, inputs.lga_code)


def listing_churn_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.listing_churn_monthly(_with_listings(spark, data_dir)[1])


def active_rate_rolling_3m(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs, L = _with_listings(spark, data_dir)
    return analytics.active_rate_rolling_3m(L, inputs.lga_suburb, inputs.lga_code)


def review_activity_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.review_activity_monthly(_with_listings(spark, data_dir)[1])


def price_band_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.price_band_distribution(_with_listings(spark, data_dir)[1])


def availability_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.availability_distribution(_with_listings(spark, data_dir)[1])


def host_tenure_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.host_tenure_cohorts(_with_listings(spark, data_dir)[1])


def lga_yoy_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs, L = _with_listings(spark, data_dir)
    return analytics.lga_yoy_revenue(L, inputs.lga_suburb, inputs.lga_code)


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs, L = _with_listings(spark, data_dir)
    return analytics.approx_price_quantiles(L, inputs.lga_suburb, inputs.lga_code)


def approx_distinct_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs, L = _with_listings(spark, data_dir)
    return analytics.approx_distinct_hosts(L, inputs.lga_suburb, inputs.lga_code)


def heavy_hitter_neighbourhoods(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = _inputs(spark, data_dir)
    return quality.heavy_hitter_neighbourhoods(inputs.listings_raw, inputs.listings_increment)


def stratified_listing_sample(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    return quality.stratified_listing_sample(_with_listings(spark, data_dir)[1], seed=seed)


def host_home_area_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.host_home_area_revenue(_with_listings(spark, data_dir)[1])


def chained_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.chained_price_index(_with_listings(spark, data_dir)[1])


def host_churn_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.host_churn_monthly(_with_listings(spark, data_dir)[1])


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.price_outliers(stored(_with_listings(spark, data_dir)[1], "listings"))


def listings_per_capita(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs, L = _with_listings(spark, data_dir)
    return analytics.listings_per_capita(L, inputs.lga_suburb, inputs.lga_code,
                                         silver.census_g01_clean(inputs.census_g01_raw))


def rent_vs_short_stay(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs, L = _with_listings(spark, data_dir)
    return analytics.rent_vs_short_stay(L, inputs.lga_suburb, inputs.lga_code,
                                        silver.census_g02_clean(inputs.census_g02_raw))


def listing_neighbourhood_monthly_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs, L = _with_listings(spark, data_dir)
    return marts.listing_neighbourhood_monthly_dedup(L, inputs.lga_suburb, inputs.lga_code)


def property_type_monthly_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.property_type_monthly_dedup(_with_listings(spark, data_dir)[1])


def host_neighbourhood_monthly_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs, L = _with_listings(spark, data_dir)
    return marts.host_neighbourhood_monthly_dedup(L, inputs.lga_suburb, inputs.lga_code)


def listing_neighbourhood_calendar_change(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs, L = _with_listings(spark, data_dir)
    return marts.listing_neighbourhood_calendar_change(L, inputs.lga_suburb, inputs.lga_code)


# ---------------------------------------------------------------- areas compared

def area_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs, L = _with_listings(spark, data_dir)
    return areas.area_price_index(L, inputs.lga_suburb, inputs.lga_code)


def review_score_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs, L = _with_listings(spark, data_dir)
    return areas.review_score_trends(L, inputs.lga_suburb, inputs.lga_code)


def host_area_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs, L = _with_listings(spark, data_dir)
    return areas.host_area_concentration(L, inputs.lga_suburb, inputs.lga_code)


def revenue_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs, L = _with_listings(spark, data_dir)
    return areas.revenue_restatement(silver.listings_clean(inputs.listings_raw), L, inputs.lga_suburb, inputs.lga_code)


def mortgage_cover_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs, L = _with_listings(spark, data_dir)
    return areas.mortgage_cover_by_area(stored(L, "listings"), inputs.lga_suburb, inputs.lga_code,
                                        silver.census_g02_clean(inputs.census_g02_raw))


def _area_report(spark: SparkSession, data_dir: str, report) -> DataFrame:
    inputs, L = _with_listings(spark, data_dir)
    return report(stored(L, "listings"), inputs.lga_suburb, inputs.lga_code)


def listing_home_area(spark: SparkSession, data_dir: str) -> DataFrame:
    return _area_report(spark, data_dir, areas.listing_home_area)


def revenue_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _area_report(spark, data_dir, areas.revenue_change_drivers)


def best_listing_type_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    return _area_report(spark, data_dir, areas.best_listing_type_by_area)


def revenue_census_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs, L = _with_listings(spark, data_dir)
    return areas.revenue_census_correlation(stored(L, "listings"), inputs.lga_suburb, inputs.lga_code,
                                            silver.census_g01_clean(inputs.census_g01_raw),
                                            silver.census_g02_clean(inputs.census_g02_raw))


# ---------------------------------------------------------------- histories

def listing_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return histories.listing_latest_state(_with_listings(spark, data_dir)[1])


def host_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return histories.host_attribute_history(_with_listings(spark, data_dir)[1])


def property_variant_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    return histories.property_variant_spans(_with_listings(spark, data_dir)[1])


def listing_host_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    return histories.listing_host_transfers(_with_listings(spark, data_dir)[1])


def price_change_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return histories.price_change_events(_with_listings(spark, data_dir)[1])


def host_transfer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    checkpoint_root(spark)
    return histories.host_transfer_groups(_with_listings(spark, data_dir)[1])


def host_snapshot_monthly_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    checkpoint_root(spark)
    return histories.host_snapshot_monthly_replay(spark, _with_listings(spark, data_dir)[1])


def fact_host_on_date(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    s = _star(spark, data_dir)
    return histories.fact_host_on_date(s.fact_folded, s.dm_host, as_of)


def host_versions_as_of(spark: SparkSession, data_dir: str, day: str = "2024-01-15",
                        as_of: str = DEFAULT_AS_OF) -> DataFrame:
    inputs, listings = _with_listings(spark, data_dir)
    history = scd2.snapshot_next(scd2.snapshot_first(silver.host_clean(silver.listings_clean(inputs.listings_raw))),
                                 silver.host_clean(listings))
    return histories.host_versions_as_of(gold.dm_host(history), day, as_of)


# ---------------------------------------------------------------- quality and reconciliation

def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = _inputs(spark, data_dir)
    return quality.raw_column_profile(inputs.listings_raw, 1).unionByName(
        quality.raw_column_profile(inputs.listings_increment, 2))


def duplicate_scrape_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = _inputs(spark, data_dir)
    return quality.duplicate_scrape_keys(inputs.listings_raw, 1).unionByName(
        quality.duplicate_scrape_keys(inputs.listings_increment, 2))


def neighbourhood_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs, L = _with_listings(spark, data_dir)
    return quality.neighbourhood_reconciliation(L, inputs.lga_suburb, inputs.lga_code)


def unmatched_lga_names(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = _inputs(spark, data_dir)
    return quality.unmatched_lga_names(inputs.lga_suburb, inputs.lga_code)


def census_code_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = _inputs(spark, data_dir)
    return quality.census_code_reconciliation(inputs.lga_code, inputs.census_g01_raw, inputs.census_g02_raw)


def census_age_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.census_age_shares(silver.census_g01_clean(_inputs(spark, data_dir).census_g01_raw))


# ---------------------------------------------------------------- streams

def stream_source(data_dir: str, *names: str) -> str:
    """A file-stream path over the named tables' files (a glob, since file
    streams list folders or patterns rather than single files)."""
    return f"{data_dir.rstrip('/')}/listings_{{{','.join(names)}}}.parquet"


def stream_listings_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The second load consumed as a stream and upserted per micro-batch."""
    wh, _ = _loaded(spark, data_dir, "stream-upsert", second=False)
    streams.stream_upsert(wh, stream_source(data_dir, "increment"))
    return wh.listings()


def stream_lga_monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both raw loads read as one appended stream.  A micro-batch takes all files that have
    arrived: each publishes all counts again, so that one per file would cost more with
    every file."""
    inputs = _inputs(spark, data_dir)
    wh = _warehouse(spark, "stream-counts")
    source = stream_source(data_dir, "raw", "increment")
    return streams.stream_lga_monthly_counts(wh, source, inputs.lga_suburb, inputs.lga_code)


def stream_price_change_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = _inputs(spark, data_dir)
    wh = _warehouse(spark, "stream-alerts")
    return streams.stream_price_change_alerts(wh, stream_source(data_dir, "increment"), inputs.listings_raw)


def stream_host_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """First load and snapshot, then one snapshot run per streamed micro-batch."""
    wh, inputs = _loaded(spark, data_dir, "stream-hosts", second=False)
    wh.rebuild_silver(inputs, only=["host_clean"])
    wh.snapshot_hosts("snapshot-1")
    return streams.stream_host_snapshot(wh, stream_source(data_dir, "increment"))


# ---------------------------------------------------------------- models

def nightly_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs, L = _with_listings(spark, data_dir)
    return models.nightly_price_model(stored(L, "listings"), inputs.lga_suburb, inputs.lga_code)


def booked_out_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.booked_out_classifier(_with_listings(spark, data_dir)[1])


def listing_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.listing_segments(_with_listings(spark, data_dir)[1])


def revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs, L = _with_listings(spark, data_dir)
    return models.revenue_forecast(L, inputs.lga_suburb, inputs.lga_code)
