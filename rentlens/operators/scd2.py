"""Type-2 history keyed by host and versioned by a timestamp column.

The rules are those of a timestamp-strategy snapshot: only open versions take
part; a strictly later timestamp closes the open version at that timestamp and
opens a new one; keys without an open version are inserted; nothing else
changes.  Every step is a join or aggregate keyed by the entity id, so the
history partitions by host.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlens.schemas import HISTORY_COLUMNS


def version_id(key: str, updated_at: str) -> F.Column:
    """MD5 of key text, '|', and the timestamp as yyyy-MM-dd; NULL read as empty."""
    return F.md5(F.concat(
        F.coalesce(F.col(key).cast("string"), F.lit("")),
        F.lit("|"),
        F.coalesce(F.date_format(F.col(updated_at), "yyyy-MM-dd"), F.lit("")),
    ))


def open_versions(source: DataFrame, key: str = "host_id", updated_at: str = "host_since") -> DataFrame:
    """One new open version per source row."""
    return (source
            .withColumn("scd_id", version_id(key, updated_at))
            .withColumn("updated_at", F.col(updated_at))
            .withColumn("valid_from", F.col(updated_at))
            .withColumn("valid_to", F.lit(None).cast("date"))
            .select(*source.columns, "scd_id", "updated_at", "valid_from", "valid_to"))


def snapshot_first(source: DataFrame, key: str = "host_id", updated_at: str = "host_since") -> DataFrame:
    """First run into an empty history: every source row becomes an open version."""
    return open_versions(source, key, updated_at).select(*HISTORY_COLUMNS)


def snapshot_next(history: DataFrame, source: DataFrame, key: str = "host_id",
                  updated_at: str = "host_since") -> DataFrame:
    """Apply one snapshot run of ``source`` to ``history``.

    * An open version is closed at the earliest source timestamp of its key
      that is strictly later than its ``valid_from``.
    * Each (source row, open version) pair qualifying that way opens a new
      version with the source row's columns.
    * Source rows whose key has no open version open a version.
    * NULL timestamps never qualify; closed versions never change.
    Rerunning with the same source changes nothing unless the source holds several later dates of one host.
    """
    src_cols = source.columns
    hist = history.select(*HISTORY_COLUMNS)
    closed = hist.where(F.col("valid_to").isNotNull())
    opened = hist.where(F.col("valid_to").isNull())

    open_starts = opened.select(F.col(key).alias("_k"), F.col("valid_from").alias("_vf"))
    src = source.select(*[F.col(c) for c in src_cols])
    pairs = open_starts.join(
        src, (F.col("_k") == F.col(key)) & (F.col(updated_at) > F.col("_vf")), "inner")

    # Earliest qualifying timestamp per (key, valid_from): depends on nothing else.
    closing = (pairs.groupBy("_k", "_vf")
               .agg(F.min(F.col(updated_at)).alias("_close_at")))
    updated_open = (opened
                    .join(closing, (F.col(key) == F.col("_k")) & (F.col("valid_from") == F.col("_vf")), "left")
                    .withColumn("valid_to", F.col("_close_at"))
                    .select(*HISTORY_COLUMNS))

    successors = open_versions(pairs.select(*src_cols), key, updated_at).select(*HISTORY_COLUMNS)

    open_keys = opened.select(F.col(key)).where(F.col(key).isNotNull()).distinct()
    newcomers = open_versions(src.join(open_keys, on=key, how="left_anti"), key, updated_at) \
        .select(*HISTORY_COLUMNS)

    return closed.unionByName(updated_open).unionByName(successors).unionByName(newcomers)
