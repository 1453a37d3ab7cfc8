"""Keyed upsert: replace stored rows by batch key and keep the rest."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def batch_keys(batch: DataFrame, keys: list[str]) -> DataFrame:
    """Distinct fully non-null keys of a batch; a NULL key part matches nothing."""
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    # Narrow columns of a compressed file look small enough to broadcast however many keys they hold.
    # Each task holds its share of these keys only; a merge join would sort whole stored rows.
    return batch.select(*keys).where(cond).distinct().hint("shuffle_hash")


def upsert(stored: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Stored rows whose key is absent from the batch, plus every batch row.

    Duplicates inside the batch survive; rows with a NULL key part are never
    matched, so stored ones stay and batch ones are added.  The anti join
    shuffles both sides on the key; neither side is collected.
    """
    kept = stored.join(batch_keys(batch, keys), on=keys, how="left_anti").select(*stored.columns)
    return kept.unionByName(batch.select(*stored.columns))


def merge_loads(rows: DataFrame, keys: list[str], load_col: str, loads: list[str]) -> DataFrame:
    """What would remain of rows from several loads, had they been upserted one after
    the other: for each key, the rows of its latest load.

    ``loads`` goes from the oldest to the newest; a row of any other load is an error.
    Rows with a NULL key part all stay.
    """
    age = F.array_position(F.array(*map(F.lit, loads)), F.col(load_col))
    unlisted = F.raise_error(F.concat(F.lit("row of an unlisted load: "), F.coalesce(load_col, F.lit("none"))))
    aged = rows.withColumn("_age", F.when(age > 0, age).otherwise(unlisted.cast("bigint")))
    latest = aged.dropna(subset=keys).groupBy(*keys).agg(F.max("_age").alias("_latest"))
    return aged.join(latest, keys, "left").where(F.coalesce(F.col("_age") == F.col("_latest"), F.lit(True))).select(*rows.columns)


def upsert_from_other_loads(stored: DataFrame, batch: DataFrame, keys: list[str],
                            load_col: str, load_id: str) -> DataFrame:
    """Upsert in which a batch only replaces rows delivered by other loads.

    Used when one load arrives in several pieces (stream micro-batches): rows
    of the same load never replace each other, whichever piece they came in.
    """
    keyset = batch_keys(batch, keys).withColumn("_hit", F.lit(True)).hint("shuffle_hash")
    joined = stored.join(keyset, on=keys, how="left")
    kept = joined.where(F.col("_hit").isNull() | (F.col(load_col) == F.lit(load_id))).drop("_hit")
    return kept.select(*stored.columns).unionByName(batch.select(*stored.columns))
