"""Inputs beyond the sizes that usual data has."""

import datetime as dt
from decimal import Decimal
from threading import Barrier

from pyspark.sql import functions as F

from helpers import raw_listing
from rentlens import jobs, schemas
from rentlens.functions.columns import DECIMAL_TEXT, INTEGER_TEXT
from rentlens.operators.components import bipartite_components, connected_components
from rentlens.operators.upsert import upsert, upsert_from_other_loads
from rentlens.plans import analytics, gold
from rentlens.plans.warehouse import FACT, LISTINGS, Warehouse
from rentlens.sources import deliveries
from rentlens.sources.raw import RawInputs, read_table, table_path
from rentlens.sources.store import TableStore
from rentlens.streaming.listings import LGA_COUNTS, daily_prices, price_alerts


def test_long_chains_are_one_component(spark):
    chain = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    other = spark.createDataFrame([(900, 901), (905, 905), (None, 3)], "a long, b long")
    found = {r.node: r.component for r in connected_components(chain.union(other)).collect()}
    assert found == {**{i: 0 for i in range(301)}, 900: 900, 901: 900, 905: 905}


def test_hosts_connected_by_listings(spark):
    edges = spark.createDataFrame([(h, x) for h in range(50) for x in (h, h + 1)], "host long, listing long")
    assert {r.group_id for r in bipartite_components(edges, "host", "listing").collect()} == {0}


def test_price_change_of_exactly_one_half_is_no_alert(spark):
    rows = spark.createDataFrame([(1, dt.date(2024, 1, 1), Decimal("50.08")), (1, dt.date(2024, 2, 1), Decimal("75.12")),
                                  (1, dt.date(2024, 3, 1), Decimal("112.69"))], "listing_id long, scraped_date date, price decimal(10,2)")
    assert [r.scraped_date.month for r in price_alerts(rows, daily_prices(rows)).collect()] == [3]


def test_numbers_do_not_end_in_a_line_break(spark):
    row = spark.range(1).select(F.lit("12\n").rlike(INTEGER_TEXT), F.lit("1.5\n").rlike(DECIMAL_TEXT), F.lit("-12").rlike(INTEGER_TEXT)).first()
    assert tuple(row) == (False, False, True)


def test_host_churn_counts_gaps_and_returns(spark):
    seen = [(1, 1), (1, 2), (2, 1), (2, 4), (3, 2), (3, 2)]
    rows = spark.createDataFrame([(h, dt.date(2024, m, 5)) for h, m in seen] + [(None, dt.date(2024, 6, 1))], "host_id long, scraped_date date")
    found = {r.month: tuple(r)[2:] for r in analytics.host_churn_monthly(rows).collect()}
    assert found == {1: (2, 2, 0, 0, 0), 2: (2, 1, 1, 0, 1), 3: (0, 0, 0, 0, 2), 4: (1, 0, 0, 1, 0)}


def test_upsert_never_sends_all_keys_to_one_place(spark):
    old = spark.range(20).select("id", F.lit("old").alias("v"), F.lit("load-1").alias("load_id"))
    new = spark.range(10, 30).select("id", F.lit("new").alias("v"), F.lit("load-2").alias("load_id"))
    for merged in (upsert(old, new, ["id"]), upsert_from_other_loads(old, new, ["id"], "load_id", "load-2")):
        assert "Broadcast" not in merged._jdf.queryExecution().executedPlan().toString()
        assert merged.where("v = 'old'").count() == 10 and merged.count() == 30


def test_running_counts_take_all_waiting_files_at_once(spark, scratch, small_dir, monkeypatch):
    for name, schema in schemas.RAW_TABLES.items():
        table = read_table(spark, table_path(small_dir, name), schema)
        (table.repartition(4) if name.startswith("listings") else table).write.parquet(table_path(scratch, name))
    made, build = [], jobs._warehouse
    monkeypatch.setattr(jobs, "_warehouse", lambda *args, **kwargs: made.append(build(*args, **kwargs)) or made[-1])
    found, expected = jobs.stream_lga_monthly_counts(spark, scratch), jobs.stream_lga_monthly_counts(spark, small_dir)
    assert made[0].store.versions(LGA_COUNTS) == [1]
    assert sorted(found.collect()) == sorted(expected.collect())


def test_equal_fact_rows_are_unfolded_after_their_layout(spark, scratch):
    store = TableStore(spark, scratch)
    folded = spark.createDataFrame([(m, k, 1000 * m) for m in (1, 2) for k in "cab"], "month int, key string, fact_weight long")
    store.replace("fact", folded, partition_by=["month"], sort_within=["key"], unfold=gold.unfolded)
    read = store.read("fact")
    assert {(r.month, r.key): r["count"] for r in read.groupBy("month", "key").count().collect()} == {(m, k): 1000 * m for m in (1, 2) for k in "abc"}
    for file in read.inputFiles():
        keys = [r.key for r in spark.read.parquet(file).collect()]
        assert keys == sorted(keys)


def test_fact_rows_are_stored_once_and_read_as_often_as_they_occur(spark, scratch):
    wh, day = Warehouse(spark, scratch, database="folded_fact_test"), dt.date(2024, 3, 5)
    L = spark.createDataFrame([raw_listing(listing_id=i, scraped_date=day, host_id=i, number_of_reviews=n, host_name=f"{n % 7}")
                               for i in (1, 2) for n in range(50 * i)], schemas.LISTINGS_CLEAN)
    wh.store.replace_parts(LISTINGS, L, F.lit("all"), ["all"])
    wh.rebuild_silver(RawInputs(L, L, *(spark.createDataFrame([], schemas.RAW_TABLES[t]) for t in list(schemas.RAW_TABLES)[2:])))
    wh.snapshot_hosts("first")
    wh.rebuild_gold()
    wh.publish_views()
    assert wh.store.read(FACT).count() == 150
    for fact in (wh.fact(), wh.table(FACT), spark.table("folded_fact_test.gold_fact_listings")):
        assert {r.listing_id: r["count"] for r in fact.groupBy("listing_id").count().collect()} == {1: 50 * 50 * 7, 2: 100 * 100 * 7}
    assert {r.dataset: r.row_count for r in wh.row_counts().collect()}["fact_listings"] == 87500


def test_upsert_never_sorts_stored_rows(spark):
    old = spark.range(20).select("id", F.lit("old").alias("v"), F.lit("load-1").alias("load_id"))
    for merged in (upsert(old, old, ["id"]), upsert_from_other_loads(old, old, ["id"], "load_id", "load-2")):
        assert "Sort" not in merged._jdf.queryExecution().executedPlan().toString()


def test_deliveries_are_loaded_side_by_side(spark, scratch, monkeypatch):
    for name in "abc":
        (spark.range(3).select(F.col("id").alias("listing_id"), F.lit(name).alias("host_name"))
         .coalesce(1).write.csv(f"{scratch}/{name}", header=True))
    all_begun, read = Barrier(3, timeout=60), deliveries.read_delivery
    monkeypatch.setattr(deliveries, "read_delivery", lambda *args: all_begun.wait() >= 0 and read(*args))
    store, sent = TableStore(spark, f"{scratch}/tables"), {name: (1, f"{scratch}/{name}") for name in "abc"}
    assert deliveries.load_deliveries(store, sent) == ["a", "b", "c"]
    assert deliveries.load_deliveries(store, sent) == []
    assert sorted((r.host_name, r.listing_id) for r in store.read(deliveries.RAW_LISTINGS).collect()) == [(n, i) for n in "abc" for i in range(3)]
