"""Reports that compare areas, and key tests, on small inputs with worked-out results."""

import math
from decimal import Decimal

import pytest

from helpers import d
from rentlens import schemas
from rentlens.plans import areas

SCHEMA = ("listing_id long, host_id long, scraped_date date, listing_neighbourhood string, price decimal(18,2), "
          "availability_30 int, review_scores_accuracy decimal(18,2), review_scores_cleanliness decimal(18,2), "
          "review_scores_checkin decimal(18,2), review_scores_communication decimal(18,2), review_scores_value decimal(18,2)")


def listings(spark, *rows):
    """(listing, host, date, neighbourhood, price, free nights, accuracy) rows."""
    number = lambda x: None if x is None else Decimal(x)
    return spark.createDataFrame(
        [(r[0], r[1], d(r[2]), r[3], number(r[4]), r[5], number(r[6] if len(r) > 6 else None), *[None] * 4) for r in rows], SCHEMA)


@pytest.fixture(scope="module")
def lookup(spark):
    """Suburb x lies in area 1, y in area 2, and both in both."""
    def table(schema, rows):
        return spark.createDataFrame([tuple(r.get(f.name.lower()) for f in schema.fields) for r in rows], schema)
    suburbs = [("A", "x"), ("B", "y"), ("A", "both"), ("B", "both")]
    return (table(schemas.RAW_TABLES["lga_suburb"], [{"lga_name": a, "suburb_name": s} for a, s in suburbs]),
            table(schemas.RAW_TABLES["lga_code"], [{"lga_code": c, "lga_name": n} for c, n in ((1, "A"), (2, "B"))]))


def test_price_index_chains_over_gaps(spark, lookup):
    L = listings(spark, (1, 1, "2024-01-05", "x", 100, 5), (1, 1, "2024-02-05", "x", 120, 5), (1, 1, "2024-02-06", "x", 110, 5),
                 (1, 1, "2024-04-05", "x", 500, 5), (2, 1, "2024-03-05", "y", 50, 5), (2, 1, "2024-04-05", "y", 25, 5),
                 (3, 1, "2024-04-05", None, 0, 5))
    rows = {(r.lga_code, r.month): r for r in areas.area_price_index(L, *lookup).collect()}
    assert len(rows) == 8
    assert rows["1", 1].link is None and rows["1", 1]["index"] == 100
    assert [rows["1", m].matched for m in (1, 2, 3, 4)] == [0, 1, 0, 0]
    assert [round(rows["1", m]["index"], 6) for m in (2, 3, 4)] == [120, 120, 120]
    assert [round(rows["2", m]["index"], 6) for m in (1, 2, 3, 4)] == [100, 100, 100, 50]


def test_latest_score_of_a_listing_counts_once(spark, lookup):
    L = listings(spark, (1, 1, "2024-01-05", "x", 1, 5, 3), (1, 1, "2024-01-09", "x", 1, 5, 7), (1, 1, "2024-01-09", "x", 1, 5, 8),
                 (1, 1, "2024-01-20", "x", 1, 5, None), (2, 1, "2024-01-01", "both", 1, 5, 4), (3, 1, "2024-01-01", "x", 1, 5, None))
    rows = {r.lga_code: r for r in areas.review_score_trends(L.union(L), *lookup).collect()}
    assert set(rows) == {"1", "2"}
    assert rows["1"].scored_listings == 2 and rows["1"].avg_accuracy == 6 and rows["1"].avg_value is None
    assert rows["2"].scored_listings == 1 and rows["2"].avg_accuracy == 4


def test_a_suburb_in_two_areas_does_not_spread_a_host(spark, lookup):
    L = listings(spark, (1, 7, "2024-01-05", "x", 1, 5), (2, 7, "2024-01-05", "both", 1, 5),
                 (3, 8, "2024-01-05", "x", 1, 5), (4, 8, "2024-01-05", "y", 1, 5),
                 (5, 9, "2024-01-05", "x", 1, 5), (6, 9, "2024-01-05", "nowhere", 1, 5))
    row, = areas.host_area_concentration(L.union(L), *lookup).collect()
    assert (row.hosts, row.one_area_hosts, row.one_area_pct, row.avg_largest_share_pct) == (2, 1, 50, 75)


def test_restatement_lists_changed_months_of_the_first_load(spark, lookup):
    first = listings(spark, (1, 1, "2024-01-05", "x", 10, 20), (2, 1, "2024-01-05", "y", 10, 20), (4, 1, "2024-02-05", "x", 10, 0))
    now = listings(spark, (1, 1, "2024-01-05", "x", 15, 20), (2, 1, "2024-01-05", "y", 10, 20), (4, 1, "2024-02-05", "x", 10, 0),
                   (5, 1, "2024-02-07", "y", 2, 29), (6, 1, "2024-03-05", "x", 10, 20))
    rows = sorted(tuple(r) for r in areas.revenue_restatement(first, now, *lookup).collect())
    assert rows == [("1", 2024, 1, 100, 150, 50, 50.0), ("2", 2024, 2, None, 2, 2, None)]


def test_mortgage_cover_takes_hosts_with_one_listing(spark, lookup):
    L = listings(spark, (1, 1, "2024-12-05", "x", 100, 6), (2, 2, "2024-01-05", "both", 10, 20), (3, 3, "2024-05-05", "x", 900, 1),
                 (4, 3, "2024-06-05", "x", 900, 1), (5, 1, "2023-12-31", "x", 900, 1))
    census = spark.createDataFrame([(" 1 ", 200), ("1", 100)], "lga_code string, median_mortgage_repay_monthly int")
    rows = {r.lga_code: tuple(r)[1:] for r in areas.mortgage_cover_by_area(L, *lookup, census).collect()}
    assert rows == {"1": (2400, 2, 1, 50.0), "2": (None, 1, None, None)}


def test_census_correlation(spark, lookup):
    L = listings(spark, (1, 1, "2024-12-05", "x", 10, 20), (2, 2, "2024-12-05", "y", 30, 20), (3, 2, "2024-12-05", "y", None, 20))
    g01 = spark.createDataFrame([("1", 5, 10), ("2", 5, 20), ("3", 9, 0)], "lga_code string, age_0_4 int, total_population int")
    g02 = spark.createDataFrame([("1", 3), ("2", 3)], "lga_code string, median_age_persons int")
    rows = {r.measure: (r.areas, r.correlation) for r in areas.revenue_census_correlation(L, *lookup, g01, g02).collect()}
    assert rows["median_age_persons"] == (2, None)
    assert rows["age_0_4"][0] == 2 and math.isclose(rows["age_0_4"][1], -1)
    assert math.isclose(rows["total_population"][1], 1)


def test_home_area_by_most_dates(spark, lookup):
    L = listings(spark, (1, 1, "2024-01-05", " X ", 1, 5), (1, 1, "2024-01-05", "x", 1, 5), (1, 1, "2024-02-05", "y", 1, 5), (1, 1, None, "y", 1, 5),
                 (2, 1, "2024-01-05", "both", 1, 5), (3, 1, "2024-01-05", " b", 1, 5), (4, 1, "2024-01-05", "nowhere", 1, 5), (4, 1, None, None, 1, 5),
                 (None, 1, "2024-01-05", "x", 1, 5))
    found = {tuple(r) for r in areas.listing_home_area(L, *lookup).collect()}
    assert found == {(1, "2", 2, 3, 2), (2, "1", 1, 1, 2), (3, "2", 1, 1, 1), (4, None, 0, 2, 0)}


def test_revenue_change_is_explained_in_full(spark, lookup):
    L = listings(spark, (1, 1, "2024-01-05", "x", 100, 20), (1, 1, "2024-01-04", "x", 900, 1),  # only the later row counts
                 (1, 1, "2024-02-05", "x", 110, 15), (2, 1, "2024-01-05", "x", 50, 10), (3, 1, "2024-02-05", "x", 70, 29),
                 (4, 1, "2024-04-05", None, 10, 20), (5, 1, "2024-04-05", "x", None, 5), (6, 1, "2024-04-05", "x", 10, 0))
    rows = {(r.lga_code, r.month): tuple(map(float, r[3:])) for r in areas.revenue_change_drivers(L, *lookup).collect()}
    assert rows == {("1", 2): (2000, 1720, 70, -1000, 125, 525), ("1", 3): (1720, 0, 0, -1720, 0, 0), ("Unknown", 4): (0, 100, 100, 0, 0, 0)}
    assert all(new - old == pytest.approx(sum(effects)) for old, new, *effects in rows.values())


def test_most_booked_kinds_of_an_area(spark, lookup):
    rows = [("x", "House", 2, 20, 100), ("x", "House", 2, 25, None), ("x", None, None, 15, 10), ("x", "Flat", 2, 29, 10),
            ("both", "Boat", 1, 28, None), ("x", "Tent", 1, 0, 10), (None, "Tent", 1, 1, 10)]
    L = spark.createDataFrame([(d("2024-01-05"), n, t, "Private room", a, free, p) for n, t, a, free, p in rows],
                              "scraped_date date, listing_neighbourhood string, property_type string, room_type string, accommodates int, "
                              "availability_30 int, price int")
    found = {(r.lga_code, r.property_type): tuple(r[3:]) for r in areas.best_listing_type_by_area(L, *lookup).collect()}
    share = pytest.approx(100 * 15 / 33)
    assert found == {("1", "House"): (2, 15, share, 500), ("1", "Unknown"): (0, 15, share, 150), ("2", "Boat"): (1, 2, 100, None)}
