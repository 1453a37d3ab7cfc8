"""Whole pipeline on five hand-made observations, one load, as_of 2021-01-01.

The expected values were worked out by hand from the dataset definitions.
Listing 1 has two property variants, so its rows count twice in the fact and
in the host mart and four times in the area and property marts.
"""

from decimal import Decimal
from hashlib import md5

import pytest
from helpers import raw_listings, rows_of
from pyspark.sql import functions as F

from rentlens.operators import scd2
from rentlens.plans import gold, marts, silver

AS_OF = "2021-01-01"
K = md5(b"100").hexdigest()


@pytest.fixture(scope="module")
def golden(spark):
    lga_code = spark.createDataFrame(
        [(" 100 ", " North "), ("200", "South"), ("200", "SOUTH"), (None, "Nowhere")],
        "lga_code string, lga_name string")
    lga_suburb = spark.createDataFrame(
        [("NORTH", "ALPHA"), ("south", "Beta"), ("Missing", "Gamma"), ("North", None)],
        "lga_name string, suburb_name string")
    common = dict(room_type=None)
    raw = raw_listings(spark, [
        dict(listing_id=1, scraped_date="2020-05-10", host_id=10, host_since="2015-01-01", host_is_superhost="t",
             listing_neighbourhood=" Alpha ", property_type="Flat", room_type="Entire", accommodates="2",
             price="100", availability_30="10", number_of_reviews="5", review_scores_rating="90"),
        dict(listing_id=1, scraped_date="2020-07-10", host_id=10, host_since="2015-01-01", host_is_superhost="t",
             listing_neighbourhood=" Alpha ", property_type="Flat", room_type="Entire", accommodates="2",
             price="120", availability_30="20", number_of_reviews="6", review_scores_rating="90"),
        dict(listing_id=2, scraped_date="2020-05-11", host_id=20, host_since="2016-01-01", host_is_superhost="f",
             listing_neighbourhood="alpha", property_type="House", room_type="Private", accommodates="4",
             price="200", availability_30="0", number_of_reviews="1", review_scores_rating="80"),
        dict(listing_id=3, scraped_date="2020-05-12", host_id=20, host_since="2016-01-01", host_is_superhost="f",
             listing_neighbourhood="ALPHA", property_type="Flat", room_type="Entire", accommodates="2",
             price="50.50", availability_30="25", number_of_reviews="0"),
        dict(listing_id=4, scraped_date="2020-05-13", listing_neighbourhood="Delta", price="80",
             number_of_reviews="0", **common),
    ])
    L = silver.listings_clean(raw)
    history = scd2.snapshot_first(silver.host_clean(L))
    dm_host = gold.dm_host(history)
    dm_property = gold.dm_property(silver.property_clean(L))
    fact = gold.fact_listings(L, lga_suburb, lga_code, dm_property, dm_host)
    return dict(L=L, lga_code=lga_code, lga_suburb=lga_suburb, history=history, dm_host=dm_host,
                dm_property=dm_property, fact=fact)


def test_row_counts(golden):
    g = golden
    lsc = silver.lga_suburb_clean(g["L"], g["lga_suburb"], g["lga_code"])
    counts = {
        "listings_clean": g["L"].count(),
        "host_clean": silver.host_clean(g["L"]).count(),
        "property_clean": silver.property_clean(g["L"]).count(),
        "lga_code_clean": silver.lga_code_clean(g["lga_code"]).count(),
        "lga_suburb_clean": lsc.count(),
        "host_snapshot": g["history"].count(),
        "dm_host": g["dm_host"].count(),
        "dm_property": g["dm_property"].count(),
        "dm_lga": gold.dm_lga(silver.lga_code_clean(g["lga_code"])).count(),
        "dm_suburb": gold.dm_suburb(lsc).count(),
        "fact_listings": g["fact"].count(),
    }
    assert counts == {"listings_clean": 5, "host_clean": 2, "property_clean": 5, "lga_code_clean": 2,
                      "lga_suburb_clean": 7, "host_snapshot": 2, "dm_host": 2, "dm_property": 5,
                      "dm_lga": 2, "dm_suburb": 4, "fact_listings": 7}


def test_fact_from_stored_dimensions_matches(golden):
    g = golden
    lsc = silver.lga_suburb_clean(g["L"], g["lga_suburb"], g["lga_code"])
    other = gold.fact_from_dimensions(g["L"], gold.dm_suburb(lsc), gold.dm_lga(silver.lga_code_clean(g["lga_code"])),
                                      g["dm_property"], g["dm_host"])
    assert sorted(map(tuple, other.collect()), key=repr) == sorted(map(tuple, g["fact"].collect()), key=repr)


def test_host_mart(golden):
    out = rows_of(marts.dm_host_neighbourhood(golden["fact"], golden["dm_host"], AS_OF)
                  .withColumn("_u", F.col("host_neighbourhood_lga") == "Unknown"), "_u", "year", "month")
    out = [{k: v for k, v in r.items() if k != "_u"} for r in out]
    assert out == [
        dict(host_neighbourhood_lga=K, year=2020, month=5, distinct_hosts=2,
             total_estimated_revenue=Decimal("10252.50"), estimated_revenue_per_host=5126.25),
        dict(host_neighbourhood_lga=K, year=2020, month=7, distinct_hosts=1,
             total_estimated_revenue=Decimal("2400.00"), estimated_revenue_per_host=2400.0),
        dict(host_neighbourhood_lga="Unknown", year=2020, month=5, distinct_hosts=0,
             total_estimated_revenue=None, estimated_revenue_per_host=None),
    ]


EXPECTED_MEASURES = {
    # (area mart key) -> measures
    "active_listings_rate": [500 / 6, 100.0, 0.0],
    "min_price": [Decimal("50.50"), Decimal("120.00"), None],
    "max_price": [Decimal("100.00"), Decimal("120.00"), None],
    "median_price": [100.0, 120.0, None],
    "avg_price": [90.10, 120.0, None],
    "distinct_hosts": [2, 1, 0],
    "superhost_rate": [50.0, 100.0, None],
    "avg_review_score": [90.0, 90.0, None],
    "total_stays": [85, 40, None],
    "pct_change_active": [None, -20.0, None],
    "pct_change_inactive": [None, -100.0, None],
    "total_estimated_revenue": [Decimal("8252.50"), Decimal("4800.00"), None],
    "avg_estimated_revenue_per_listing": [1650.50, 1200.0, None],
}


def _close(a, b):
    if a is None or b is None:
        return a is b
    if isinstance(a, float) or isinstance(b, float):
        return abs(float(a) - float(b)) < 1e-9
    return a == b


def test_area_mart(golden):
    out = marts.dm_listing_neighbourhood(golden["fact"], golden["dm_host"], golden["dm_property"], AS_OF)
    got = rows_of(out.withColumn("_u", F.col("listing_neighbourhood_lga") == "Unknown"), "_u", "year", "month")
    assert [(r["listing_neighbourhood_lga"], r["year"], r["month"]) for r in got] == \
        [(K, 2020, 5), (K, 2020, 7), ("Unknown", 2020, 5)]
    for name, expected in EXPECTED_MEASURES.items():
        for row, value in zip(got, expected):
            assert _close(row[name], value), (name, row[name], value)


def test_property_mart(golden):
    out = marts.dm_property_type(golden["fact"], golden["dm_host"], golden["dm_property"], AS_OF)
    got = {(r["property_type"], r["room_type"], r["accommodates"], r["month"]): r for r in out.collect()}
    assert set(got) == {("Flat", "Entire", 2, 5), ("Flat", "Entire", 2, 7), ("House", "Private", 4, 5),
                        ("Unknown", "Unknown", 0, 5)}
    flat_may, flat_jul = got[("Flat", "Entire", 2, 5)], got[("Flat", "Entire", 2, 7)]
    house, unknown = got[("House", "Private", 4, 5)], got[("Unknown", "Unknown", 0, 5)]
    for name, (may, jul, _) in EXPECTED_MEASURES.items():
        if name in ("active_listings_rate", "pct_change_inactive"):
            continue
        assert _close(flat_may[name], may), (name, flat_may[name], may)
        assert _close(flat_jul[name], jul), (name, flat_jul[name], jul)
    assert flat_may["active_listings_rate"] == 100.0 and flat_jul["active_listings_rate"] == 100.0
    assert flat_jul["pct_change_inactive"] is None
    assert house["active_listings_rate"] == 0.0 and house["distinct_hosts"] == 1
    assert house["superhost_rate"] == 0.0 and house["median_price"] is None
    assert unknown["distinct_hosts"] == 0 and unknown["superhost_rate"] is None
    assert unknown["active_listings_rate"] == 0.0 and unknown["total_estimated_revenue"] is None
