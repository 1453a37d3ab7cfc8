"""Stored state: atomic publication, idempotent loads, partial rewrites,
table layout and streamed loads, on the smallest data folder."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from rentlens import jobs, schemas
from rentlens.plans import reports, silver
from rentlens.plans.warehouse import LISTINGS, MART_VIEWS, Warehouse
from rentlens.sources.raw import read_inputs
from rentlens.sources.store import TableChanged, TableStore
from rentlens.streaming import listings as streams


def _multiset(df, cols=None):
    cols = cols or df.columns
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def inputs(spark, small_dir):
    return read_inputs(spark, small_dir)


@pytest.fixture(scope="module")
def expected_l(inputs):
    return _multiset(silver.listings_after_loads(inputs))


def test_load_then_upsert_equals_pure_upsert(spark, inputs, expected_l, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    assert wh.load_listings(inputs.listings_raw, 1)
    assert wh.load_listings(inputs.listings_increment, 2)
    assert not wh.load_listings(inputs.listings_increment, 2)
    assert _multiset(wh.listings()) == expected_l
    q = wh.table("silver/listings_quarantine")
    raw_rows = inputs.listings_raw.count() + inputs.listings_increment.count()
    passed = silver.listings_clean(inputs.listings_raw).count() + silver.listings_clean(inputs.listings_increment).count()
    assert q.count() + passed == raw_rows


def test_interrupted_publication_keeps_old_state(spark, inputs, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    wh.load_listings(inputs.listings_raw, 1)
    before = _multiset(wh.listings())
    broken = jobs._interrupting_store(wh)
    with pytest.raises(jobs.InterruptedBuild):
        broken.load_listings(inputs.listings_increment, 2)
    assert _multiset(wh.listings()) == before
    assert wh.load_listings(inputs.listings_increment, 2)
    assert _multiset(wh.listings()) == _multiset(silver.listings_after_loads(inputs))


def test_upsert_restart_job(spark, small_dir, expected_l):
    assert _multiset(jobs.listings_upsert_restart(spark, small_dir)) == expected_l


def test_backfill_touches_one_month(spark, inputs, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    wh.load_listings(inputs.listings_raw, 1)
    wh.load_listings(inputs.listings_increment, 2)
    before = wh.store.manifest(LISTINGS)["parts"]
    wh.backfill_month(inputs, "2024-03")
    after = wh.store.manifest(LISTINGS)["parts"]
    changed = {k for k in after if after[k] != before.get(k)}
    assert changed == {"2024-03"}
    month = silver.listings_after_loads(inputs).where(F.date_format("scraped_date", "yyyy-MM") == "2024-03")
    assert _multiset(wh.listings(months=["2024-03"])) == _multiset(month)


def test_builds_and_resume(spark, small_dir):
    plain = {r.dataset: r.row_count for r in jobs.warehouse_incremental_build(spark, small_dir).collect()}
    resumed = {r.dataset: r.row_count for r in jobs.build_resume_after_failure(spark, small_dir).collect()}
    assert resumed == plain
    assert plain["listings_clean"] == len(silver.listings_after_loads(read_inputs(spark, small_dir)).collect())


def test_fact_layout_prunes_months(spark, small_dir):
    wh, _ = jobs._full_warehouse(spark, small_dir, "layout-test")
    fact = wh.table("gold/fact_listings")
    plan = fact.where((F.col("year") == 2024) & (F.col("month") == 3))._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan
    assert fact.where((F.col("year") == 2024) & (F.col("month") == 3)).count() == \
        wh.fact().where(F.date_format("scraped_date", "yyyy-MM") == "2024-03").count()
    views = {r.row_count for r in wh.row_counts().where(F.col("dataset") == "dm_host_neighbourhood").collect()}
    assert views == {spark.table("dm_host_neighbourhood").count()}


def test_stream_upsert_in_pieces_equals_batch(spark, inputs, expected_l, tmp_path):
    pieces = str(tmp_path / "pieces")
    inputs.listings_increment.repartition(3).write.parquet(pieces)
    wh = Warehouse(spark, str(tmp_path / "wh"))
    wh.load_listings(inputs.listings_raw, 1)
    streams.stream_upsert(wh, pieces, files_per_batch=1)
    applied = [a for a in wh.store.applied(LISTINGS) if a.startswith("stream-increment#")]
    assert len(applied) == len([f for f in os.listdir(pieces) if f.endswith(".parquet")])
    assert _multiset(wh.listings()) == expected_l
    # A second run from the same checkpoint finds nothing new.
    streams.stream_upsert(wh, pieces, files_per_batch=1)
    assert _multiset(wh.listings()) == expected_l


def test_stream_alerts_equal_batch_definition(spark, inputs, tmp_path):
    pieces = str(tmp_path / "pieces")
    inputs.listings_increment.repartition(2).write.parquet(pieces)
    wh = Warehouse(spark, str(tmp_path / "wh"))
    got = streams.stream_price_change_alerts(wh, pieces, inputs.listings_raw, files_per_batch=1)
    ref = streams.priced_rows(silver.listings_clean(inputs.listings_raw)).unionByName(
        streams.priced_rows(silver.listings_clean(inputs.listings_increment)))
    expected = streams.price_alerts(streams.priced_rows(silver.listings_clean(inputs.listings_increment)),
                                    streams.daily_prices(ref))
    assert _multiset(got) == _multiset(expected)


def test_raw_reader_ignores_case_and_extra_columns(spark, tmp_path):
    path = str(tmp_path / "t.parquet")
    spark.createDataFrame([(1, "x", 5)], "LISTING_ID bigint, Room_Type string, extra int").write.parquet(path)
    from rentlens.sources.raw import read_table
    df = read_table(spark, path, schemas.LISTINGS_RAW)
    assert df.columns == [f.name for f in schemas.LISTINGS_RAW.fields]
    row = df.first()
    assert row.listing_id == 1 and row.room_type == "x" and row.price is None


def test_sql_mart_views_follow_rebuilds(spark, inputs, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    wh.build(inputs)
    first = _multiset(spark.table("dm_host_neighbourhood"))
    assert first == _multiset(wh.mart("dm_host_neighbourhood"))
    wh.incremental_build(inputs)
    for name in ("dm_host_neighbourhood", "dm_listing_neighbourhood", "dm_property_type"):
        view = spark.table(name)
        assert view.columns == wh.mart(name).columns
        got, expected = view.collect(), wh.mart(name).collect()
        assert len(got) == len(expected)
        for a, b in zip(sorted(got, key=repr), sorted(expected, key=repr)):
            for x, y in zip(a, b):
                assert (x == y) or (isinstance(x, float) and abs(x - y) <= 1e-9 * max(1.0, abs(x))), (name, a, b)
    assert _multiset(spark.table("dm_host_neighbourhood")) != first


def test_reports_outlast_their_session_and_follow_rebuilds(spark, small_dir, tmp_path):
    builder = spark.newSession()
    wh = Warehouse(builder, str(tmp_path / "wh"), database="reports_test")
    wh.build(read_inputs(builder, small_dir))
    reader = spark.newSession()  # knows the catalog only
    first = {name: _multiset(reader.table(f"reports_test.{name}")) for name in MART_VIEWS}
    assert first["dm_host_neighbourhood"] == _multiset(wh.mart("dm_host_neighbourhood")) != []
    reports.read_as_of(reader, "2023-06-30", "reports_test")
    early = reader.table("dm_listing_neighbourhood")
    assert early.where("superhost_rate > 0 and (year, month) > (2023, 7)").count() == 0 < early.count()
    wh.incremental_build(read_inputs(builder, small_dir))
    for name in MART_VIEWS:
        rows = _multiset(reader.table(f"reports_test.{name}"))
        assert len(rows) == wh.mart(name).count() and rows != first[name]
    assert reader.table("dm_host_neighbourhood").count() == wh.mart("dm_host_neighbourhood").count()


def test_one_of_two_writers_is_refused(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    row = lambda i: spark.createDataFrame([(i,)], "i int")
    store.replace_parts("t", row(0), F.lit("a"), ["a"])
    base = store.manifest("t")
    store.replace_parts("t", row(1), F.lit("b"), ["b"], applied=["one"], base=base)
    with pytest.raises(TableChanged):
        store.replace_parts("t", row(2), F.lit("c"), ["c"], applied=["two"], base=base)
    assert _multiset(store.read("t")) == [(0,), (1,)] and store.applied("t") == {"one"}
    # Many writers of one version at once: exactly one gets it.
    with ThreadPoolExecutor(8) as writers:
        won = list(writers.map(lambda i: store.fs.write_text_atomic(str(tmp_path / "v.json"), f"writer {i}"), range(8)))
    assert sum(won) == 1 and store.fs.read_text(str(tmp_path / "v.json")) == f"writer {won.index(True)}"
    assert not [n for n in store.fs.list_names(str(tmp_path)) if n.endswith(".tmp")]


def test_two_loads_at_once_are_both_kept(spark, small_dir, expected_l):
    assert _multiset(jobs.concurrent_loads(spark, small_dir)) == expected_l


def test_a_load_scans_its_raw_rows_once(spark, inputs, tmp_path):
    reads = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            reads.add(batch.num_rows)
            yield batch
    raw = inputs.listings_increment.mapInArrow(counted, inputs.listings_increment.schema)
    Warehouse(spark, str(tmp_path / "wh")).load_listings(raw, 1)
    assert reads.value == inputs.listings_increment.count()
