"""Reports, histories, streams and models on small inputs with worked-out results."""

from decimal import Decimal

import pytest

from helpers import d, raw_listing, raw_listings
from rentlens import schemas
from rentlens.plans import analytics, marts, silver
from rentlens.plans.warehouse import HISTORY, Warehouse
from rentlens.sources.deliveries import RAW_LISTINGS, load_deliveries
from rentlens.sources.store import TableStore
from rentlens.streaming import listings as streams


def listings(spark, *rows):
    """Cleaned listing rows; columns not given are NULL."""
    rows = [{**r, "price": Decimal(r["price"])} if r.get("price") is not None else r for r in rows]
    return spark.createDataFrame([raw_listing(**r) for r in rows], schemas.LISTINGS_CLEAN)


@pytest.fixture(scope="module")
def lookup(spark):
    """Suburb x lies in area 1, y in area 2, and both in both."""
    return (spark.createDataFrame([("A", "x"), ("B", "y"), ("A", "both"), ("B", "both")], schemas.LGA_SUBURB),
            spark.createDataFrame([("1", "A"), ("2", "B")], schemas.LGA_CODE))


# ---------------------------------------------------------------- reports

def test_top_hosts_share_ranks(spark):
    portfolio = spark.createDataFrame([(h, 2024, 1, 1, r) for h, r in ((1, 30), (2, 20), (3, 20), (4, 10), (5, None))],
                                      "host_id long, year int, month int, listings long, estimated_revenue int")
    assert {(r.host_id, r["rank"]) for r in analytics.top_hosts_by_revenue(portfolio, 2).collect()} == {(1, 1), (2, 2), (3, 2)}


def test_multi_listing_hosts_count_over_all_areas(spark, lookup):
    L = listings(spark, *({"listing_id": i, "host_id": h, "scraped_date": "2024-01-05", "listing_neighbourhood": n}
                          for i, h, n in ((1, 7, "x"), (2, 7, "y"), (3, 8, "x"), (4, None, "x"), (4, None, "x"))))
    rows = {r.lga_code: (r.listings, r.multi_listings, round(r.share_pct, 2)) for r in analytics.multi_listing_host_share(L, *lookup).collect()}
    assert rows == {"1": (3, 1, 33.33), "2": (1, 1, 100)}


def test_price_outliers(spark):
    prices = [("a", p) for p in (10, 11, 12, 13, 100)] + [("b", p) for p in (5, 5, 5, 99)]
    L = listings(spark, *({"listing_id": i, "scraped_date": "2024-01-05", "room_type": t, "price": p} for i, (t, p) in enumerate(prices)))
    assert [(r.listing_id, r.median_price, r.mad, r.score) for r in analytics.price_outliers(L).collect()] == [(4, 12, 1, 88)]


def test_rent_compares_with_active_prices(spark, lookup):
    L = listings(spark, *({"listing_id": 1, "scraped_date": "2024-01-05", "listing_neighbourhood": n, "price": p, "availability_30": a}
                          for n, p, a in (("x", 100, 1), ("x", 300, 1), ("x", 900, 0), ("y", 50, 1), ("nowhere", 1, 1))))
    census = spark.createDataFrame([("1 ", 700)], "lga_code string, median_rent_weekly int")
    rows = {r.lga_code: (r.median_nightly_price, r.ratio) for r in analytics.rent_vs_short_stay(L, *lookup, census).collect()}
    assert rows == {"1": (200, 2), "2": (50, None)}


def test_calendar_has_months_without_rows(spark, lookup):
    L = listings(spark, *({"listing_id": 1, "scraped_date": day, "listing_neighbourhood": "x", "availability_30": a}
                          for day, a in (("2023-12-05", 1), ("2023-12-05", 0), ("2024-02-05", 3))))
    rows = sorted(tuple(r)[1:] for r in marts.listing_neighbourhood_calendar_change(L, *lookup).collect())
    assert rows == [(2023, 12, 2, 1, None, None), (2024, 1, 0, 0, -100, -100), (2024, 2, 1, 1, None, None)]


# ---------------------------------------------------------------- histories


# ---------------------------------------------------------------- streams

def test_running_counts_add_up_over_files(spark, lookup, tmp_path):
    source = str(tmp_path / "in")
    for rows in ([("x", "2024-01-05", "3"), ("nowhere", "2024-02-05", "0")], [("x", "2024-01-06", "0"), ("x", None, "1")]):
        raw_listings(spark, [{"listing_id": 1, "listing_neighbourhood": n, "scraped_date": day, "availability_30": a} for n, day, a in rows]) \
            .coalesce(1).write.mode("append").parquet(source)
    counts = streams.stream_lga_monthly_counts(Warehouse(spark, str(tmp_path / "wh")), source, *lookup, files_per_batch=1)
    assert {tuple(r) for r in counts.collect()} == {("1", 2024, 1, 2, 1), ("Unknown", 2024, 2, 1, 0)}


def test_streamed_snapshots_leave_closed_versions_alone(spark, tmp_path):
    wh, source = Warehouse(spark, str(tmp_path / "wh")), str(tmp_path / "in")
    rows = lambda *hosts: raw_listings(spark, [{"listing_id": 1, "host_id": h, "host_since": s} for h, s in hosts]).coalesce(1)
    wh.snapshot_hosts("first", source=silver.host_clean(silver.listings_clean(rows((1, "2020-01-01"), (2, "2020-01-01")))))
    rows((1, "2021-01-01"), (3, "2019-01-01")).write.mode("append").parquet(source)
    streams.stream_host_snapshot(wh, source)
    before = wh.store.manifest(HISTORY)["parts"]
    rows((1, "2022-01-01")).write.mode("append").parquet(source)
    history = streams.stream_host_snapshot(wh, source)
    after = wh.store.manifest(HISTORY)["parts"]
    assert {k for k in after if after[k] != before.get(k)} == {"open", "closed-2"} and "closed-1" in after
    assert {(r.host_id, str(r.valid_from), str(r.valid_to)) for r in history.collect()} == {
        (1, "2020-01-01", "2021-01-01"), (1, "2021-01-01", "2022-01-01"), (1, "2022-01-01", "None"), (2, "2020-01-01", "None"), (3, "2019-01-01", "None")}


def test_late_prices_withdraw_alerts(spark, tmp_path):
    wh, source = Warehouse(spark, str(tmp_path / "wh")), str(tmp_path / "in")
    rows = lambda *prices: raw_listings(spark, [{"listing_id": i, "scraped_date": day, "price": p} for i, day, p in prices]).coalesce(1)
    first = rows((1, "2024-01-05", "100"), (2, "2024-01-05", "10"))
    rows((1, "2024-03-05", "160"), (2, "2024-03-05", "20"), (2, "2024-03-05", "20")).write.mode("append").parquet(source)
    found = lambda: sorted((r.listing_id, str(r.scraped_date), int(r.price), str(r.previous_date), int(r.previous_price))
                           for r in streams.stream_price_change_alerts(wh, source, first).collect())
    kept = [(2, "2024-03-05", 20, "2024-01-05", 10)] * 2
    assert found() == [(1, "2024-03-05", 160, "2024-01-05", 100), *kept]
    rows((1, "2024-02-05", "150")).write.mode("append").parquet(source)
    assert found() == kept


# ---------------------------------------------------------------- deliveries

def test_delivered_values_arrive_unchanged_and_once(spark, tmp_path):
    (tmp_path / "a").mkdir()
    (tmp_path / "a" / "1.csv").write_bytes('HOST_NAME,extra,listing_id,Price\n"a ""b"", c\r\nd\\",,1,\n é ,,2,""\n é ,,2,""\n'.encode())
    (tmp_path / "b").mkdir()
    (tmp_path / "b" / "1.csv").write_text("listing_id,price\n3,$1\n")
    (tmp_path / "b" / "2.csv").write_text("price,listing_id\n$1,3\n")
    store = TableStore(spark, str(tmp_path / "store"))
    first = {"a": (1, str(tmp_path / "a"))}
    assert load_deliveries(store, first) == ["a"] and load_deliveries(store, first) == []
    assert load_deliveries(store, {**first, "b": (2, str(tmp_path / "b"))}) == ["b"]  # its files order their columns differently
    rows = sorted((r.load, r.listing_id, r.host_name, r.price) for r in store.read(RAW_LISTINGS).collect())
    assert rows == [(1, 1, 'a "b", c\r\nd\\', None), (1, 2, " é ", ""), (1, 2, " é ", ""), (2, 3, None, "$1"), (2, 3, None, "$1")]


# ---------------------------------------------------------------- models
