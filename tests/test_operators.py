"""Edge cases of the individual operators."""

from decimal import Decimal

import pytest
from helpers import d, raw_listings
from pyspark.sql import functions as F

from rentlens import schemas
from rentlens.functions.columns import decode_flag, exact_median
from rentlens.operators import scd2
from rentlens.operators.upsert import upsert, upsert_from_other_loads
from rentlens.plans import gold, silver

KEY = ["listing_id", "scraped_date"]


@pytest.fixture(scope="module")
def stored(spark):
    return spark.createDataFrame(
        [(1, d("2024-01-01"), 10), (2, d("2024-01-01"), 20), (None, d("2024-01-01"), 30)],
        "listing_id bigint, scraped_date date, price int")


def test_upsert_replaces_and_keeps(spark, stored):
    batch = spark.createDataFrame([(1, d("2024-01-01"), 11)], stored.schema)
    out = upsert(stored, batch, KEY)
    assert sorted(((r.listing_id or 0), r.price) for r in out.collect()) == [(0, 30), (1, 11), (2, 20)]


def test_upsert_duplicates_in_batch_survive_replay(spark, stored):
    batch = spark.createDataFrame([(1, d("2024-01-01"), 11), (1, d("2024-01-01"), 12)], stored.schema)
    once = upsert(stored, batch, KEY)
    twice = upsert(once, batch, KEY)
    assert sorted(r.price for r in once.collect()) == [11, 12, 20, 30]
    assert sorted(r.price for r in twice.collect()) == [11, 12, 20, 30]


def test_upsert_null_key_rows_pile_up(spark, stored):
    batch = spark.createDataFrame([(None, d("2024-01-01"), 31)], stored.schema)
    twice = upsert(upsert(stored, batch, KEY), batch, KEY)
    assert sorted(r.price for r in twice.collect()) == [10, 20, 30, 31, 31]


def test_stream_pieces_do_not_replace_each_other(spark):
    stored = spark.createDataFrame([(1, d("2024-01-01"), 10, "load-1")],
                                   "listing_id bigint, scraped_date date, price int, load_id string")
    piece1 = spark.createDataFrame([(1, d("2024-01-01"), 11, "s")], stored.schema)
    piece2 = spark.createDataFrame([(1, d("2024-01-01"), 12, "s")], stored.schema)
    out = upsert_from_other_loads(upsert_from_other_loads(stored, piece1, KEY, "load_id", "s"),
                                  piece2, KEY, "load_id", "s")
    assert sorted(r.price for r in out.collect()) == [11, 12]


def _hosts(spark, rows):
    return spark.createDataFrame(
        [(h, n, d(s), sup, None) for h, n, s, sup in rows],
        "host_id bigint, host_name string, host_since date, host_is_superhost boolean, host_neighbourhood string")


def test_snapshot_moves_forward_and_ignores_rest(spark):
    first = scd2.snapshot_first(_hosts(spark, [(1, "a", "2020-01-01", True), (2, "b", "2020-01-01", False),
                                               (3, "c", "2020-01-01", False), (4, "d", None, False)]))
    source = _hosts(spark, [(1, "a", "2021-06-01", True),      # later start: close and open
                            (2, "b", "2020-01-01", True),      # flag change, same date: nothing
                            (4, "d", "2022-01-01", False),     # open version without start: never superseded
                            (5, "e", "2021-01-01", False)])    # new host: opened
    out = scd2.snapshot_next(first, source)
    rows = {(r.host_id, r.valid_from, r.valid_to) for r in out.collect()}
    assert rows == {(1, d("2020-01-01"), d("2021-06-01")), (1, d("2021-06-01"), None),
                    (2, d("2020-01-01"), None), (3, d("2020-01-01"), None), (4, None, None),
                    (5, d("2021-01-01"), None)}
    again = scd2.snapshot_next(out, source)
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(map(tuple, out.collect()), key=repr)


def test_snapshot_first_load_keeps_all_variants(spark):
    out = scd2.snapshot_first(_hosts(spark, [(1, "a", "2020-01-01", True), (1, "a", "2020-01-01", False)]))
    assert out.where(F.col("valid_to").isNull()).count() == 2
    ids = {r.scd_id for r in out.collect()}
    assert ids == {__import__("hashlib").md5(b"1|2020-01-01").hexdigest()}


def test_snapshot_closes_at_earliest_later_date(spark):
    first = scd2.snapshot_first(_hosts(spark, [(1, "a", "2020-01-01", True)]))
    out = scd2.snapshot_next(first, _hosts(spark, [(1, "a", "2022-01-01", True), (1, "a", "2021-01-01", True)]))
    closed = out.where(F.col("valid_from") == d("2020-01-01")).collect()
    assert [r.valid_to for r in closed] == [d("2021-01-01")]
    assert out.where(F.col("valid_to").isNull()).count() == 2


def test_flag_decode(spark):
    df = spark.createDataFrame([("t",), ("f",), ("T",), ("true",), ("",), (None,)], "v string")
    assert [r.b for r in df.select(decode_flag("v").alias("b")).collect()] == [True, False, None, None, None, None]


def test_validation_and_casts(spark):
    raw = raw_listings(spark, [dict(listing_id=1, room_type="x", price="150.75", accommodates=" 3 "),
                               dict(listing_id=2, room_type="x", price="$150"),
                               dict(listing_id=3, room_type="x", price=""),
                               dict(listing_id=4, room_type="x", availability_30="2.5")])
    clean = silver.listings_clean(raw).collect()
    assert [(r.listing_id, r.price, r.accommodates) for r in clean] == [(1, Decimal("150.75"), 3)]
    bad = silver.quarantine_rows(raw, 1).orderBy("listing_id").collect()
    assert [(r.listing_id, r.bad_columns, r.raw_price) for r in bad] == [
        (2, "price", "$150"), (3, "price", ""), (4, "availability_30", None)]


def test_exact_median_interpolates(spark):
    df = spark.createDataFrame([(Decimal("1.01"),), (Decimal("1.02"),)], "p decimal(18,2)")
    assert abs(df.select(exact_median(F.col("p"))).first()[0] - 1.015) < 1e-12


def test_census_band_null_and_join(spark):
    g01 = spark.createDataFrame([tuple(["A"] + [5, None] + [1] * 23)], schemas.CENSUS_G01_RAW)
    clean = silver.census_g01_clean(g01).first()
    assert clean.age_0_4 is None and clean.age_5_14 == 2
    g01b = spark.createDataFrame([tuple([c] + [1] * 25) for c in ("A", "B")], schemas.CENSUS_G01_RAW)
    g02 = spark.createDataFrame([("B", 1, 1, 1, 1, 1, Decimal("1.00"), 1, Decimal("2.00")),
                                 ("C", 1, 1, 1, 1, 1, Decimal("1.00"), 1, Decimal("2.00"))], schemas.CENSUS_G02_RAW)
    out = gold.dm_census(silver.census_g01_clean(g01b), silver.census_g02_clean(g02))
    got = {r.lga_code: r.median_age_persons for r in out.collect()}
    assert got == {"A": None, "B": 1}


def test_suburb_in_two_areas_duplicates_fact_rows(spark):
    lga_code = spark.createDataFrame([("1", "east"), ("2", "west")], schemas.LGA_CODE)
    lga_suburb = spark.createDataFrame([("east", "Hill"), ("west", "Hill")], schemas.LGA_SUBURB)
    L = silver.listings_clean(raw_listings(spark, [dict(listing_id=7, room_type="x", listing_neighbourhood="hill")]))
    fact = gold.fact_listings(L, lga_suburb, lga_code, gold.dm_property(silver.property_clean(L)),
                              gold.dm_host(scd2.snapshot_first(silver.host_clean(L))))
    assert sorted(r.lga_code for r in fact.collect()) == ["1", "2"]
