"""Structured Streaming over raw listing files.

Every stream reads Parquet files with the declared raw schema and writes
through ``foreachBatch`` into the table store.  Each micro-batch publishes its
result atomically together with the batch's epoch id, so a restart from the
stream checkpoint that replays an epoch finds it applied and skips it: nothing
is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens import schemas
from rentlens.functions.columns import is_active, normalize_name
from rentlens.plans import gold, silver
from rentlens.plans.warehouse import Warehouse


def read_listing_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """A stream of raw listing rows from Parquet files under ``path`` (a
    folder, file or glob), bound to the declared raw schema."""
    reader = spark.readStream.schema(schemas.LISTINGS_RAW)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def _run(stream: DataFrame, handler, checkpoint: str, output_mode: str = "append") -> None:
    query = (stream.writeStream.foreachBatch(handler).outputMode(output_mode)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ---------------------------------------------------------------- upsert

def stream_upsert(wh: Warehouse, source: str, stream_id: str = "stream-increment", load_no: int = 2,
                  files_per_batch: int | None = None) -> None:
    """Validate each micro-batch, quarantine its invalid rows and upsert the
    valid ones into the stored listings table."""
    def handle(batch: DataFrame, epoch: int) -> None:
        batch = batch.persist()
        try:
            wh.quarantine(batch, load_no, f"{stream_id}-{epoch}", stream_id)
            wh.apply_stream_batch(silver.listings_clean(batch), stream_id, epoch)
        finally:
            batch.unpersist()
    _run(read_listing_stream(wh.spark, source, files_per_batch), handle,
         f"{wh.store.root}/_streams/{stream_id}")


# ---------------------------------------------------------------- running area counts

LGA_COUNTS = "streams/lga_monthly_counts"


def stream_lga_monthly_counts(wh: Warehouse, source: str, lga_suburb: DataFrame, lga_code: DataFrame,
                              files_per_batch: int | None = None) -> DataFrame:
    """Running rows and active rows per area and month over an appended stream.

    A stateful streaming aggregation (state in the checkpoint) joined to the
    static, broadcast suburb-to-area lookup; every epoch publishes the complete
    (small: areas x months) result table."""
    lookup = gold.area_codes(lga_suburb, lga_code).select("_suburb", "lga_code").distinct()
    rows = silver.listings_clean(read_listing_stream(wh.spark, source, files_per_batch)) \
        .where(F.col("scraped_date").isNotNull())
    placed = rows.join(lookup, normalize_name("listing_neighbourhood") == lookup["_suburb"], "left") \
        .withColumn("lga_code", F.coalesce(F.col("lga_code"), F.lit("Unknown")))
    counts = placed.groupBy("lga_code", F.year("scraped_date").alias("year"),
                            F.month("scraped_date").alias("month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.when(is_active(), 1).otherwise(0)).cast("bigint").alias("active_rows"))

    def handle(batch: DataFrame, epoch: int) -> None:
        tag = f"epoch-{epoch}"
        if tag not in wh.store.applied(LGA_COUNTS):
            wh.store.replace(LGA_COUNTS, batch, applied=[tag])
    _run(counts, handle, f"{wh.store.root}/_streams/lga_monthly_counts", output_mode="complete")
    return wh.table(LGA_COUNTS)


# ---------------------------------------------------------------- price alerts

DAILY_PRICES = "streams/daily_prices"
STREAM_ROWS = "streams/price_rows"
ALERTS = "streams/price_alerts"


def priced_rows(clean: DataFrame) -> DataFrame:
    return clean.where(F.col("listing_id").isNotNull() & F.col("scraped_date").isNotNull()
                       & F.col("price").isNotNull()).select("listing_id", "scraped_date", "price")


def price_alerts(rows: DataFrame, daily: DataFrame, threshold: str = "0.5") -> DataFrame:
    """Rows whose price moved more than ``threshold`` against the listing's
    previous scrape date (its greatest price that day).

    ``daily`` has one row per listing and date with the greatest price; the
    previous date comes from a lag over each listing's dates, never from
    pairing rows."""
    from pyspark.sql import Window
    w = Window.partitionBy("listing_id").orderBy("scraped_date")
    prev = daily.select("listing_id", "scraped_date",
                        F.lag("scraped_date").over(w).alias("previous_date"),
                        F.lag("price").over(w).alias("previous_price"))
    joined = rows.join(prev, ["listing_id", "scraped_date"])
    # Decimals, so that a change of exactly the threshold raises no alert.
    moved = F.abs(F.col("price") - F.col("previous_price")) > F.abs("previous_price") * F.lit(threshold).cast("decimal(4,2)")
    return joined.where(F.col("previous_date").isNotNull() & (F.col("previous_price") != 0)
                        & moved) \
        .select("listing_id", "scraped_date", "price", "previous_date", "previous_price")


def daily_prices(rows: DataFrame) -> DataFrame:
    return rows.groupBy("listing_id", "scraped_date").agg(F.max("price").alias("price"))


def stream_price_change_alerts(wh: Warehouse, source: str, first_load: DataFrame,
                               files_per_batch: int | None = None) -> DataFrame:
    """Alerts over a stream of new scrapes, with per-listing state.

    State only grows: to the first load's greatest price per listing and day, each
    micro-batch adds its own rows and the alerts of the listings it touches, marked
    with its epoch.  Those alerts are computed from all rows of the listing, so late
    rows correct earlier results; the last epoch that touched a listing is right.
    The final alerts do not depend on arrival order or batch boundaries."""
    store = wh.store
    priced = priced_rows(silver.listings_clean(first_load))
    seed = daily_prices(priced)
    epoch_zero = F.lit(0).cast("bigint").alias("epoch")
    if not store.exists(DAILY_PRICES):
        store.replace_parts(DAILY_PRICES, seed, F.lit("seed"), ["seed"], cluster_by=["listing_id"])
    if not store.exists(STREAM_ROWS):
        store.create_empty(STREAM_ROWS, priced.select("*", epoch_zero).schema)
    if not store.exists(ALERTS):
        store.create_empty(ALERTS, price_alerts(priced, seed).select("*", epoch_zero).schema)

    def handle(batch: DataFrame, epoch: int) -> None:
        tag, mark = f"epoch-{epoch}", F.lit(epoch).cast("bigint").alias("epoch")

        def append(name: str, rows: DataFrame) -> None:
            store.replace_parts(name, rows.select("*", mark), F.lit(tag), [tag], applied=[tag], cluster_by=["listing_id"])
        if tag in store.applied(ALERTS):
            return
        if tag not in store.applied(STREAM_ROWS):
            append(STREAM_ROWS, priced_rows(silver.listings_clean(batch)))
        touched = store.read(STREAM_ROWS, parts=[tag]).select("listing_id").distinct()
        rows = store.read(STREAM_ROWS).drop("epoch").join(touched, "listing_id", "left_semi")
        earlier = store.read(DAILY_PRICES).join(touched, "listing_id", "left_semi")
        append(ALERTS, price_alerts(rows, daily_prices(earlier.unionByName(rows))))
    _run(read_listing_stream(wh.spark, source, files_per_batch), handle, f"{store.root}/_streams/price_alerts")
    last = store.read(STREAM_ROWS).groupBy("listing_id").agg(F.max("epoch").alias("epoch"))
    return store.read(ALERTS).join(last, ["listing_id", "epoch"], "left_semi").drop("epoch")


# ---------------------------------------------------------------- host snapshot per micro-batch

def stream_host_snapshot(wh: Warehouse, source: str, stream_id: str = "stream-hosts",
                         files_per_batch: int | None = None) -> DataFrame:
    """Run the host snapshot on the host tuples of every micro-batch, in
    arrival order, on top of the stored history."""
    def handle(batch: DataFrame, epoch: int) -> None:
        hosts = silver.host_clean(silver.listings_clean(batch))
        wh.snapshot_hosts(f"{stream_id}#{epoch}", source=hosts)
    _run(read_listing_stream(wh.spark, source, files_per_batch), handle, f"{wh.store.root}/_streams/{stream_id}")
    return wh.table("silver/host_snapshot").select(*schemas.HISTORY_COLUMNS)
