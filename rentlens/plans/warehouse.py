"""The warehouse: loads, snapshots and rebuilds stored in a ``TableStore``.

A build runs fixed stages in order: the listings load, the silver tables, the
host snapshot, the gold tables and the mart views.  Each stage's outcome is
published atomically, and finished stages are recorded, so a build that fails
at any point can simply be started again: finished stages are skipped, the
stateful ones (listings upsert, host snapshot) also refuse to apply the same
batch twice, and readers only ever see complete table versions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens import DEFAULT_AS_OF, schemas
from rentlens.operators import scd2
from rentlens.operators.upsert import merge_loads, upsert, upsert_from_other_loads
from rentlens.plans import gold, marts, reports, silver
from rentlens.session import stored
from rentlens.sources.raw import RawInputs
from rentlens.sources.store import TableStore

LISTINGS = "silver/listings_clean"
QUARANTINE = "silver/listings_quarantine"
HISTORY = "silver/host_snapshot"
FACT = "gold/fact_listings"
SILVER_TABLES = ["host_clean", "property_clean", "lga_code_clean", "lga_suburb_clean",
                 "census_g01_clean", "census_g02_clean"]
GOLD_TABLES = ["dm_host", "dm_property", "dm_lga", "dm_suburb", "dm_census_g01", "dm_census_g02",
               "dm_census", "fact_listings"]
MART_VIEWS = ["dm_listing_neighbourhood", "dm_property_type", "dm_host_neighbourhood"]
DATASETS = ["listings_clean", *SILVER_TABLES, "host_snapshot", *GOLD_TABLES, *MART_VIEWS]
FACT_LAYOUT = ["year", "month"]
FACT_CLUSTER = ["host_key", "suburb_key", "property_key"]
LOAD_COLUMN = "load_id"


def month_key(date_col: str = "scraped_date") -> F.Column:
    """Storage partition of a listing row: its scrape month, or 'none'."""
    return F.coalesce(F.date_format(F.col(date_col), "yyyy-MM"), F.lit("none"))


def distinct_values(df: DataFrame, column: F.Column) -> list[str]:
    """Distinct values of a low-cardinality column (months, loads): a small
    aggregate brought to the driver to name the partitions a write touches."""
    return sorted(r[0] for r in df.select(column.alias("_v")).distinct().collect())


class Warehouse:
    """The tables stored under ``root``.  Its reports are published in the catalog as
    views of ``database``, which other warehouses should not share."""

    def __init__(self, spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF,
                 before_stage: Callable[[str], None] | None = None, database: str = "rentlens"):
        self.spark = spark
        self.store = TableStore(spark, root)
        self.as_of = as_of
        self.database = database
        self.before_stage = before_stage or (lambda stage: None)

    # ------------------------------------------------------------ listings

    def listings(self, months: list[str] | None = None) -> DataFrame:
        """The stored listings table L (22 columns)."""
        return self.store.read(LISTINGS, parts=months).select(*schemas.LISTING_COLUMNS)

    def quarantine(self, checked: DataFrame, load_no: int, part: str, load_id: str | None = None) -> None:
        """Store the invalid rows of a load, or of the ``part`` of it that has arrived."""
        rows = silver.quarantine_rows(checked, load_no, whole=True).select(
            "*", F.lit(load_id or part).alias(LOAD_COLUMN), F.lit(part).alias("part"))
        self.store.replace_parts(QUARANTINE, rows, F.col("part"), [part], cluster_by=["listing_id", "scraped_date"])

    def quarantined(self) -> DataFrame:
        """Load, key, failing columns and raw values of all rows in quarantine."""
        return self.table(QUARANTINE).drop("raw", LOAD_COLUMN, "part")

    def recover_quarantined(self, loads: list[str]) -> bool:
        """Move quarantined rows that are valid once prices may have a currency sign and
        thousands separators to the listings table, as if their loads had brought them.

        ``loads`` names all loads from the oldest to the newest: a recovered row replaces
        rows of earlier loads only, and gives way to those of later ones.  The listings
        are published first, with a note of the parts of the quarantine that they took
        in, so a recovery that stops in between can be run again.  Returns False if there
        is nothing to recover.
        """
        base, held = self.store.manifest(LISTINGS), self.store.manifest(QUARANTINE)
        notes = {part: f"recovered:{folder}" for part, folder in held["parts"].items()}
        waiting = [part for part, note in notes.items() if note not in base["applied"]]
        checked = stored(silver.recheck_prices(self.store.read(QUARANTINE, version=held)), "rechecked")
        valid = checked.where(F.col("_bad") == "")
        if valid.isEmpty():
            return False
        recovered = silver.typed_listings(valid.where(F.col("part").isin(waiting)), LOAD_COLUMN)
        months = distinct_values(recovered, month_key())
        if months:
            rows = self.store.read(LISTINGS, parts=months, version=base).unionByName(recovered)
            self.store.replace_parts(LISTINGS, merge_loads(rows, schemas.LISTING_KEY, LOAD_COLUMN, loads), month_key(), months,
                                     applied=[notes[part] for part in waiting], cluster_by=["listing_id"], base=base)
        left = checked.where(F.col("_bad") != "").select("held.*", "_bad").withColumn("bad_columns", F.col("_bad")).drop("_bad")
        self.store.replace_parts(QUARANTINE, left, F.col("part"), list(notes), cluster_by=["listing_id", "scraped_date"], base=held)
        return True

    def load_listings(self, raw: DataFrame, load_no: int, load_id: str | None = None) -> bool:
        """Validate a raw load, quarantine its invalid rows and upsert the rest
        on (listing_id, scraped_date).  The load is read and validated once; only the
        scrape months present in it are rewritten.  Returns False if the load was
        applied.  Raises ``TableChanged`` if another load was published meanwhile;
        nothing has changed then and the load can be run again."""
        load_id = load_id or f"load-{load_no}"
        base = self.store.manifest(LISTINGS)
        if base and load_id in base["applied"]:
            return False
        checked = stored(silver.with_validation(raw), "checked-load")
        self.quarantine(checked, load_no, load_id)
        batch = silver.listings_clean(checked).withColumn(LOAD_COLUMN, F.lit(load_id))
        months = distinct_values(batch, month_key())
        rows = upsert(self.store.read(LISTINGS, parts=months, version=base), batch, schemas.LISTING_KEY) if base else batch
        self.store.replace_parts(LISTINGS, rows, month_key(), months, applied=[load_id], cluster_by=["listing_id"], base=base)
        return True

    def apply_stream_batch(self, batch_clean: DataFrame, stream_id: str, epoch: int) -> bool:
        """Upsert one micro-batch of a streamed load.  Rows of the same stream
        never replace each other; an epoch already applied is skipped."""
        tag, base = f"{stream_id}#{epoch}", self.store.manifest(LISTINGS)
        if tag in base["applied"]:
            return False
        batch = batch_clean.withColumn(LOAD_COLUMN, F.lit(stream_id))
        months = distinct_values(batch, month_key())
        earlier = self.store.read(LISTINGS, parts=months, version=base)
        rows = upsert_from_other_loads(earlier, batch, schemas.LISTING_KEY, LOAD_COLUMN, stream_id)
        self.store.replace_parts(LISTINGS, rows, month_key(), months, applied=[tag], cluster_by=["listing_id"], base=base)
        return True

    def backfill_month(self, inputs: RawInputs, month: str) -> None:
        """Recompute one scrape month ('yyyy-MM') from both raw loads and
        replace only that partition."""
        start = F.to_date(F.lit(f"{month}-01"))

        def in_month(raw: DataFrame) -> DataFrame:
            return silver.listings_clean(raw.where(F.col("scraped_date").between(start, F.last_day(start))))
        first = in_month(inputs.listings_raw).withColumn(LOAD_COLUMN, F.lit("load-1"))
        second = in_month(inputs.listings_increment).withColumn(LOAD_COLUMN, F.lit("load-2"))
        rows = upsert(first, second, schemas.LISTING_KEY)
        self.store.replace_parts(LISTINGS, rows, month_key(), [month], applied=[f"backfill-{month}"],
                                 cluster_by=["listing_id"])

    # ------------------------------------------------------------ silver, snapshot, gold

    def table(self, name: str) -> DataFrame:
        """The rows of a stored table; equal fact rows are stored once and repeated here."""
        rows = self.store.read(name)
        return gold.unfolded(rows) if name == FACT else rows

    def folded_fact(self) -> DataFrame:
        """The fact as stored: ``fact_weight`` says how often each row occurs."""
        return self.store.read(FACT)

    def rebuild_silver(self, inputs: RawInputs, only: list[str] | None = None) -> None:
        L = self.listings()
        built = {
            "host_clean": lambda: silver.host_clean(L),
            "property_clean": lambda: silver.property_clean(L),
            "lga_code_clean": lambda: silver.lga_code_clean(inputs.lga_code),
            "lga_suburb_clean": lambda: silver.lga_suburb_clean(L, inputs.lga_suburb, inputs.lga_code),
            "census_g01_clean": lambda: silver.census_g01_clean(inputs.census_g01_raw),
            "census_g02_clean": lambda: silver.census_g02_clean(inputs.census_g02_raw),
        }
        for name, make in built.items():
            if only is None or name in only:
                self.store.replace(f"silver/{name}", make())

    def snapshot_hosts(self, run_id: str, source: DataFrame | None = None) -> bool:
        """One snapshot run of the host history; skipped if ``run_id`` ran.

        Only open versions can change, so they form a partition of their own.  The
        versions that a run closes become a new one and are never written again."""
        base = self.store.manifest(HISTORY)
        runs = base["applied"] if base else []
        if run_id in runs:
            return False
        source = source if source is not None else self.table("silver/host_clean")
        if base:
            versions = scd2.snapshot_next(self.store.read(HISTORY, parts=["open"], version=base), source)
        else:
            versions = scd2.snapshot_first(source)
        closed = f"closed-{len(runs)}"
        self.store.replace_parts(HISTORY, versions, F.when(F.col("valid_to").isNull(), "open").otherwise(closed),
                                 ["open", closed], applied=[run_id], cluster_by=["host_id"], base=base)
        return True

    def rebuild_gold(self) -> None:
        t = self.table
        self.store.replace("gold/dm_host", gold.dm_host(t(HISTORY)))
        self.store.replace("gold/dm_property", gold.dm_property(t("silver/property_clean")))
        self.store.replace("gold/dm_lga", gold.dm_lga(t("silver/lga_code_clean")))
        self.store.replace("gold/dm_suburb", gold.dm_suburb(t("silver/lga_suburb_clean")))
        g01, g02 = t("silver/census_g01_clean"), t("silver/census_g02_clean")
        self.store.replace("gold/dm_census_g01", gold.dm_census_g01(g01))
        self.store.replace("gold/dm_census_g02", gold.dm_census_g02(g02))
        self.store.replace("gold/dm_census", gold.dm_census(t("gold/dm_census_g01"), t("gold/dm_census_g02")))
        fact = gold.folded_from_dimensions(self.listings(), t("gold/dm_suburb"), t("gold/dm_lga"),
                                           t("gold/dm_property"), t("gold/dm_host"))
        fact = fact.withColumn("year", F.year("scraped_date")).withColumn("month", F.month("scraped_date"))
        self.store.replace(FACT, fact, partition_by=FACT_LAYOUT, sort_within=FACT_CLUSTER)

    def fact(self) -> DataFrame:
        return self.table(FACT).select(*gold.FACT_COLUMNS)

    def mart(self, name: str) -> DataFrame:
        """A mart computed on read over the current gold tables."""
        fact, hosts = self.folded_fact(), self.table("gold/dm_host")
        if name == "dm_host_neighbourhood":
            return marts.sorted_by(marts.dm_host_neighbourhood(fact, hosts, self.as_of),
                                   ["host_neighbourhood_lga", "year", "month"])
        props = self.table("gold/dm_property")
        if name == "dm_listing_neighbourhood":
            return marts.sorted_by(marts.dm_listing_neighbourhood(fact, hosts, props, self.as_of),
                                   ["listing_neighbourhood_lga", "year", "month"])
        if name == "dm_property_type":
            return marts.sorted_by(marts.dm_property_type(fact, hosts, props, self.as_of),
                                   [*marts.PROPERTY_GROUP, "year", "month"])
        raise KeyError(name)

    def publish_views(self) -> None:
        """Publish the reports over the current gold tables for all sessions, and let
        this session read them by name as of its ``as_of``.  Where no catalog is kept
        between applications, this also attaches an existing warehouse."""
        reports.publish(self.store, self.database)
        reports.read_as_of(self.spark, self.as_of, self.database)

    # ------------------------------------------------------------ builds

    def _stage(self, build_id: str, stage: str, work: Callable[[], object]) -> None:
        marker = f"{self.store.root}/_builds/{build_id}/{stage}.done"
        if self.store.fs.exists(marker):
            return
        self.before_stage(stage)
        work()
        self.store.fs.write_text_atomic(marker, stage)

    def build(self, inputs: RawInputs, build_id: str = "build-1") -> None:
        """First build into an empty warehouse from the first load."""
        self._stage(build_id, "listings_clean", lambda: self.load_listings(inputs.listings_raw, 1))
        self._stage(build_id, "silver", lambda: self.rebuild_silver(inputs))
        self._stage(build_id, "host_snapshot", lambda: self.snapshot_hosts(f"{build_id}:snapshot"))
        self._stage(build_id, "gold", self.rebuild_gold)
        self.publish_views()  # also after a stop between the gold tables and their publication

    def incremental_build(self, inputs: RawInputs, build_id: str = "build-2") -> None:
        """Second build: upsert the increment, snapshot again, rebuild gold."""
        self._stage(build_id, "listings_clean_upsert",
                    lambda: self.load_listings(inputs.listings_increment, 2))
        self._stage(build_id, "silver", lambda: self.rebuild_silver(inputs))
        self._stage(build_id, "host_snapshot", lambda: self.snapshot_hosts(f"{build_id}:snapshot"))
        self._stage(build_id, "gold", self.rebuild_gold)
        self.publish_views()  # also after a stop between the gold tables and their publication

    def row_counts(self) -> DataFrame:
        """Rows held by every stored dataset, and rows returned by each mart."""
        counts = [("listings_clean", self.listings().count())]
        counts += [(n, self.table(f"silver/{n}").count()) for n in SILVER_TABLES]
        counts.append(("host_snapshot", self.table(HISTORY).count()))
        counts += [(n, self.table(f"gold/{n}").count()) for n in GOLD_TABLES if f"gold/{n}" != FACT]
        counts.append(("fact_listings", self.folded_fact().agg(F.coalesce(F.sum("fact_weight"), F.lit(0))).first()[0]))
        counts += [(n, self.mart(n).count()) for n in MART_VIEWS]
        return self.spark.createDataFrame(counts, "dataset string, row_count bigint")
