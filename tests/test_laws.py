"""Queries without an SQL statement of their result, checked against plain
Python versions or against the bounds they promise, on the smallest folder."""

import math
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from rentlens.plans import analytics, marts, silver
from rentlens.sources.raw import read_inputs


@pytest.fixture(scope="module")
def inputs(spark, small_dir):
    return read_inputs(spark, small_dir)


@pytest.fixture(scope="module")
def L(inputs):
    listings = silver.listings_after_loads(inputs).cache()
    yield listings
    listings.unpersist()


@pytest.fixture(scope="module")
def rows(L):
    return [r.asDict() for r in L.collect()]


def _month(d):
    return d.year * 12 + d.month - 1


def test_churn_matches_python(rows, L):
    seen = defaultdict(set)
    for r in rows:
        if r["listing_id"] is not None and r["scraped_date"] is not None:
            seen[_month(r["scraped_date"])].add(r["listing_id"])
    lo, hi = min(seen), max(seen)
    earlier, expected = set(), {}
    for m in range(lo, hi + 1):
        cur, prev = seen.get(m, set()), seen.get(m - 1, set())
        expected[(m // 12, m % 12 + 1)] = (len(cur), len(cur - earlier), len(cur & prev),
                                           len((cur - prev) & earlier), len(prev - cur) if m > lo else 0)
        earlier |= cur
    got = {(r.year, r.month): (r.listings, r.new, r.continuing, r.returning, r.departed)
           for r in analytics.listing_churn_monthly(L).collect()}
    assert got == expected


def test_price_index_matches_python(rows, L):
    best = {}
    for r in rows:
        if r["listing_id"] is not None and r["scraped_date"] is not None and r["price"] is not None and r["price"] > 0:
            k = (r["listing_id"], _month(r["scraped_date"]))
            best[k] = max(best.get(k, 0), float(r["price"]))
    months = sorted({m for _, m in best})
    index, expected = 100.0, {}
    for m in range(months[0], months[-1] + 1):
        if m == months[0]:
            expected[m] = (0, None, 100.0)
            continue
        ratios = [math.log(best[(lid, m)] / best[(lid, m - 1)]) for (lid, mm) in best if mm == m and (lid, m - 1) in best]
        link = math.exp(sum(ratios) / len(ratios)) if ratios else 1.0
        index *= link
        expected[m] = (len(ratios), link, index)
    for r in analytics.chained_price_index(L).collect():
        m, link, index = expected[r.year * 12 + r.month - 1]
        assert r.matched == m
        assert (r.link is None) == (link is None) and (link is None or abs(r.link - link) < 1e-9)
        assert abs(r["index"] - index) < 1e-6 * index


def test_approx_quantiles_within_rank_bounds(L, inputs):
    placed = marts.with_areas(analytics.dated(L), inputs.lga_suburb, inputs.lga_code, "lga_code") \
        .where((F.col("availability_30") > 0) & F.col("price").isNotNull())
    prices = defaultdict(list)
    for r in placed.select(F.col("_area").alias("a"), "year", "month", "price").collect():
        prices[(r.a, r.year, r.month)].append(r.price)
    out = analytics.approx_price_quantiles(L, inputs.lga_suburb, inputs.lga_code).collect()
    assert len(out) == len(prices)
    for r in out:
        vals = sorted(prices[(r.lga_code, r.year, r.month)])
        n = len(vals)
        assert r.n == n and r.p10 <= r.p50 <= r.p90
        for q, v in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            positions = [i + 1 for i, x in enumerate(vals) if x == v]
            assert positions and min(abs(p - q * n) for p in positions) <= 0.01 * n + 1


def test_approx_distinct_hosts_error(L, inputs):
    placed = marts.with_areas(analytics.dated(L), inputs.lga_suburb, inputs.lga_code, "lga_code")
    exact = {(r._area, r.year, r.month): r.h for r in
             placed.groupBy("_area", "year", "month").agg(F.count_distinct("host_id").alias("h")).collect()}
    for r in analytics.approx_distinct_hosts(L, inputs.lga_suburb, inputs.lga_code).collect():
        e = exact[(r.lga_code, r.year, r.month)]
        assert abs(r.approx_hosts - e) <= (1 if e < 20 else 0.05 * e)
