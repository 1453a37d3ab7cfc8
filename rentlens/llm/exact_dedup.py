"""Exact deduplication by an extendible-hash index on shared files.

Every text gets a 64-bit hash, lower-cased in A-Z only.  The index starts as one
bucket for all hashes.  A bucket with more of them than it may hold is split in two by
the next bit, and again until its parts fit; the others stay whole.  The directory has
a slot for each value of as many leading bits as the deepest bucket takes, and names
the bucket of each slot.

A bucket is a range of hashes.  One task owns it, gathers its texts and compares them
byte by byte, so that different texts with the same hash form a chain of entries.  A
text with more copies than a bucket may hold is spread over overflow pages, which have
owners of their own; the pages' entries are joined by hash and SHA-256.

Only built-in SQL functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlens.llm.shared import store

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# The directory never has more slots than 2 to this power, so every task can hold it.
DEEPEST = 20


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and nothing else; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    ascii_only = F.octet_length(text) == F.char_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def leading_bits(key: Column, depth: int) -> Column:
    return F.shiftrightunsigned(key, 64 - depth) if depth else F.lit(0).cast("long")


def build_buckets(hashes: DataFrame, capacity: int) -> DataFrame:
    """(depth, prefix) of the buckets that hold the distinct ``key`` of ``hashes``.

    A bucket holds all hashes whose leading ``depth`` bits are ``prefix``.  Only buckets
    of the greatest depth can exceed ``capacity``.
    """
    cells = hashes.groupBy(leading_bits(F.col("key"), DEEPEST).alias("cell")).agg(F.count("*").alias("n"))
    overfull = store(cells.select("n", "cell", F.explode(F.sequence(F.lit(0), F.lit(DEEPEST - 1))).alias("depth"))
                     .groupBy("depth", F.call_function("shiftright", "cell", DEEPEST - F.col("depth")).alias("prefix"))
                     .agg(F.sum("n").alias("n")).where(F.col("n") > capacity).select("depth", "prefix"), "overfull-buckets")
    halves = overfull.select((F.col("depth") + 1).alias("depth"), F.explode(F.array(F.col("prefix") * 2, F.col("prefix") * 2 + 1)).alias("prefix"))
    root = hashes.sparkSession.range(1).select(F.lit(0).alias("depth"), F.col("id").alias("prefix"))
    return root.union(halves).join(overfull, ["depth", "prefix"], "left_anti")


def build_directory(buckets: DataFrame) -> tuple[DataFrame, int]:
    """(slot, bucket) for every value of the leading bits, and the number of these bits.
    A bucket is named by its first slot."""
    depth = buckets.agg(F.max("depth")).first()[0]
    first = F.call_function("shiftleft", "prefix", depth - F.col("depth"))
    last = F.call_function("shiftleft", F.col("prefix") + 1, depth - F.col("depth")) - 1
    return buckets.select(F.explode(F.sequence(first, last)).alias("slot"), first.alias("bucket")), depth


def find_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", capacity: int | None = None) -> DataFrame:
    """For every row: ``key``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Of equal texts the row with the largest ``key`` stays; among rows that also
    share the key, all stay.  Null and empty texts are equal to each other.  A
    null key stays only if its whole group has none.

    A bucket holds ``capacity`` hashes, by default at least 100 and so many that about
    2^18 buckets hold all rows.
    """
    norm = lower_ascii(F.col(text))
    entries = store(docs.select(F.col(key).alias("id"), norm.alias("norm"))
                    .select("id", F.xxhash64("norm").alias("key"), F.sha2("norm", 256).alias("sha")), "hash-entries")
    capacity = capacity or max(100, entries.count() >> 18)
    hashes = store(entries.groupBy("key").agg(F.count("*").alias("copies")), "hashes")
    directory, depth = build_directory(store(build_buckets(hashes, capacity), "buckets"))
    # At most one hash in ``capacity`` rows has overflow pages.
    pages = hashes.where(F.col("copies") > capacity).select("key", F.ceil(F.col("copies") / capacity).alias("pages"))
    owned = (docs.select(F.col(key).alias("id"), norm.alias("norm"), F.monotonically_increasing_id().alias("row"))
             .withColumn("key", F.xxhash64("norm")).withColumn("slot", leading_bits(F.col("key"), depth))
             .join(F.broadcast(directory), "slot").join(F.broadcast(pages), "key", "left")
             .select("bucket", F.coalesce(F.col("row") % F.col("pages"), F.lit(0)).alias("page"), "key", "norm", "id")
             .repartition("bucket", "page"))
    chains = (owned.groupBy("bucket", "page", "key", "norm").agg(F.max("id").alias("keep_id"), F.count("*").alias("size"))
              .select("key", F.sha2("norm", 256).alias("sha"), "keep_id", "size")
              .groupBy("key", "sha").agg(F.max("keep_id").alias("keep_id"), F.sum("size").alias("group_size")))
    found = entries.join(store(chains, "chains"), ["key", "sha"])
    return found.select(
        F.col("id").alias(key), "keep_id", "group_size",
        F.coalesce(F.col("id") == F.col("keep_id"), F.col("keep_id").isNull()).alias("kept"),
        F.col("sha").alias("text_sha256"))
