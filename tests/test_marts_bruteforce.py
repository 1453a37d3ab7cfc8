"""The weighted marts against a brute-force version that materialises every
combination of dimension matches, on the smallest data folder."""

import re

import pytest
from pyspark.sql import functions as F

from rentlens import jobs
from rentlens.plans import marts

AS_OF = "2024-12-31"


def _materialised_base(star):
    hosts = star.dm_host.select(F.col("host_key").alias("hk"), F.col("host_is_superhost").alias("superhost"),
                                "valid_from", "valid_to")
    props = star.dm_property.select(F.col("property_key").alias("pk"), "property_type", "room_type",
                                    "accommodates", F.col("review_scores_rating").alias("rating"))
    f = star.fact
    cond = ((f["host_key"] == hosts["hk"]) & (f["scraped_date"] >= hosts["valid_from"])
            & (f["scraped_date"] <= F.coalesce(hosts["valid_to"], F.to_date(F.lit(AS_OF)))))
    base = f.join(hosts, cond, "left").join(props, f["property_key"] == props["pk"], "left")
    return base.select("*", F.year("scraped_date").alias("year"), F.month("scraped_date").alias("month"),
                       F.col("host_key").alias("host"))


def _measures(base, keys):
    return marts.market_measures(marts.unweighted(base), keys)


def _compare(a, b, keys):
    left = {tuple(r[k] for k in keys): r.asDict() for r in a.collect()}
    right = {tuple(r[k] for k in keys): r.asDict() for r in b.collect()}
    assert left.keys() == right.keys()
    for k, row in left.items():
        for col, value in row.items():
            other = right[k][col]
            if isinstance(value, float) and other is not None:
                assert abs(value - other) <= 1e-9 * max(1.0, abs(value)), (k, col, value, other)
            else:
                assert value == other, (k, col, value, other)


@pytest.fixture(scope="module")
def star(spark, small_dir):
    return jobs._star(spark, small_dir)


def test_area_mart_equals_materialised(star):
    base = _materialised_base(star).withColumn("listing_neighbourhood_lga",
                                               F.coalesce(F.col("lga_key"), F.lit("Unknown")))
    expected = _measures(base, ["listing_neighbourhood_lga"])
    got = marts.dm_listing_neighbourhood(star.fact, star.dm_host, star.dm_property, AS_OF)
    _compare(got, expected, ["listing_neighbourhood_lga", "year", "month"])


def test_property_mart_equals_materialised(star):
    base = _materialised_base(star)
    base = base.select(F.coalesce("property_type", F.lit("Unknown")).alias("property_type"),
                       F.coalesce("room_type", F.lit("Unknown")).alias("room_type"),
                       F.coalesce("accommodates", F.lit(0)).alias("accommodates"),
                       "year", "month", "price", "availability_30", "host", "superhost", "rating")
    expected = _measures(base, marts.PROPERTY_GROUP)
    got = marts.dm_property_type(star.fact, star.dm_host, star.dm_property, AS_OF)
    _compare(got, expected, [*marts.PROPERTY_GROUP, "year", "month"])


def test_host_mart_equals_materialised(star):
    hosts = star.dm_host.select(F.col("host_key").alias("hk"), "valid_from", "valid_to")
    f = star.fact
    cond = ((f["host_key"] == hosts["hk"]) & (f["scraped_date"] >= hosts["valid_from"])
            & (f["scraped_date"] <= F.coalesce(hosts["valid_to"], F.to_date(F.lit(AS_OF)))))
    base = f.join(hosts, cond, "left").select(
        F.coalesce(F.col("lga_key"), F.lit("Unknown")).alias("host_neighbourhood_lga"),
        F.year("scraped_date").alias("year"), F.month("scraped_date").alias("month"),
        F.col("host_key").alias("host"), "availability_30", "price", F.lit(1).alias("w"))
    _compare(marts.dm_host_neighbourhood(star.fact, star.dm_host, AS_OF), marts.host_revenue(base),
             ["host_neighbourhood_lga", "year", "month"])


def test_weighted_fact_equals_folded_fact(star):
    columns = ["lga_key", "scraped_date", "price", "availability_30", "host_key", "property_key"]
    folded = star.fact.groupBy(*columns).agg(F.count("*").alias("fact_weight"))
    direct = star.fact_weighted.groupBy(*columns).agg(F.sum("fact_weight").alias("fact_weight"))
    assert sorted(map(tuple, folded.collect()), key=repr) == sorted(map(tuple, direct.collect()), key=repr)
    got = marts.dm_listing_neighbourhood(star.fact_weighted, star.dm_host, star.dm_property, AS_OF)
    expected = marts.dm_listing_neighbourhood(star.fact, star.dm_host, star.dm_property, AS_OF)
    _compare(got, expected, ["listing_neighbourhood_lga", "year", "month"])


def test_reports_join_by_ids_instead_of_their_hashes(star, spark, small_dir):
    fact, hosts, properties = star.by_ids()
    _compare(marts.dm_property_type(fact, hosts, properties, AS_OF),
             marts.dm_property_type(star.fact_weighted, star.dm_host, star.dm_property, AS_OF), [*marts.PROPERTY_GROUP, "year", "month"])
    for report in (jobs.dm_listing_neighbourhood, jobs.dm_property_type, jobs.dm_host_neighbourhood):
        plan = report(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
        assert not re.search(r"md5\(cast\((cast\()?(host|listing)_id", plan)
