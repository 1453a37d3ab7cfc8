"""Rows set aside for their prices return to the listings as if they had never been refused."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from helpers import raw_listings
from rentlens.functions.columns import plain_price
from rentlens.plans import silver
from rentlens.plans.warehouse import LISTINGS, QUARANTINE, Warehouse
from rentlens.sources.raw import read_inputs

LOADS = ["load-1", "load-2"]


def listing(key, price, day="2024-01-05", **others):
    return {"listing_id": key, "scraped_date": day, "price": price, **others}


FIRST = [listing(1, "$1,000.00"), listing(2, "$20"), listing(2, "20.5"), listing(3, "30"), listing(4, "$40"), listing(None, "$50"),
         listing(None, "51"), listing(5, "$5", accommodates="many"), listing(6, "1,000"), listing(7, "$7", None)]
SECOND = [listing(1, "$1"), listing(1, "2"), listing(3, " $33 "), listing(3, "$34.50", "2024-02-05"), listing(4, "44"), listing(None, "$52"), listing(7, "$7", None)]


def rows_of(df):
    return Counter(map(tuple, df.collect()))


def expected(first, second):
    """Both loads under the wider rule from the start."""
    return rows_of(silver.listings_upserted(*(silver.listings_clean(df.withColumn("price", plain_price("price"))) for df in (first, second))))


def loaded(spark, root, first, second):
    wh = Warehouse(spark, root)
    wh.load_listings(first, 1)
    wh.load_listings(second, 2)
    return wh


def test_recovered_rows_keep_the_order_of_loads(spark, scratch):
    first, second = raw_listings(spark, FIRST), raw_listings(spark, SECOND)
    wh = loaded(spark, scratch, first, second)
    publish = wh.store._publish

    def stop_at_quarantine(name, *args, **kwargs):
        if name == QUARANTINE:
            raise InterruptedError
        return publish(name, *args, **kwargs)
    wh.store._publish = stop_at_quarantine
    with pytest.raises(InterruptedError):
        wh.recover_quarantined(LOADS)
    wh.store._publish = publish

    assert wh.recover_quarantined(LOADS)
    assert rows_of(wh.listings()) == expected(first, second)
    left = {(r.listing_id, r.bad_columns, r.raw_price) for r in wh.quarantined().collect()}
    assert left == {(5, "accommodates", "$5"), (6, "price", "1,000")}
    version = wh.store.manifest(LISTINGS)["version"]
    assert not wh.recover_quarantined(LOADS) and wh.store.manifest(LISTINGS)["version"] == version


def test_rows_of_unlisted_loads_are_refused(spark, scratch):
    wh = loaded(spark, scratch, raw_listings(spark, FIRST), raw_listings(spark, SECOND))
    with pytest.raises(Exception, match="unlisted load: load-2"):
        wh.recover_quarantined(LOADS[:1])


def test_recovery_of_whole_loads(spark, scratch, small_dir):
    inputs = read_inputs(spark, small_dir)
    wh = loaded(spark, scratch, inputs.listings_raw, inputs.listings_increment)
    before = wh.quarantined().where(F.col("raw_price").startswith("$")).count()
    assert before and wh.recover_quarantined(LOADS)
    assert rows_of(wh.listings()) == expected(inputs.listings_raw, inputs.listings_increment)


def test_prices_with_signs_and_separators(spark):
    texts = ["$1", " $1,234.50 ", "$1234,567", "$12,34", "$,123", "$1,234,567", "1,234", "$1.", "$-1", "", None, "12", "$1\n"]
    df = spark.createDataFrame([(t,) for t in texts], "price string").select(plain_price("price"))
    assert [r[0] for r in df.collect()] == ["1", "1234.50", "$1234,567", "$12,34", "$,123", "1234567", "1,234", "$1.", "$-1", "", None, "12", "$1\n"]
