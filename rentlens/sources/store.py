"""A versioned table store on plain Parquet with atomic publication.

Plain Parquet has no MERGE and overwriting a path the query reads from
destroys it.  Every table here is therefore a series of manifests: small JSON
files, one per version, that name the data folders making up the table.

* Writers put new data in fresh folders, then publish a new manifest in a
  single step.  Readers always open the newest manifest, so they see the
  complete old state or the complete new state, never a partial write.
* Of several writers that start from one version, one publishes the next; the
  others get ``TableChanged`` and leave no trace in the table.
* Partitioned tables (listings by scrape month, quarantine by load) replace
  only the partitions a write touches; other partitions keep their files.
* A manifest records the batch ids applied to the table in the same step as
  the data, so re-running an applied batch is detected and skipped.

Old versions and abandoned folders are left in place for the operator's
retention policy; nothing is deleted here.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentlens.sources.fs import FileSystem

WHOLE = "all"
PART_COL = "store_part"
# Files that a task may write at a time before Spark sorts its rows by partition instead.
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"


class TableChanged(RuntimeError):
    """Another writer has published a version since this write began."""


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fs = FileSystem(spark)

    # ------------------------------------------------------------ manifests

    def table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _manifest_dir(self, name: str) -> str:
        return f"{self.table_dir(name)}/_manifest"

    def versions(self, name: str) -> list[int]:
        return sorted(int(n[:-5]) for n in self.fs.list_names(self._manifest_dir(name))
                      if n.endswith(".json") and n[:-5].isdigit())

    def manifest(self, name: str, version: int | None = None) -> dict | None:
        versions = self.versions(name)
        if not versions:
            return None
        v = versions[-1] if version is None else version
        return json.loads(self.fs.read_text(f"{self._manifest_dir(name)}/{v:010d}.json"))

    def exists(self, name: str) -> bool:
        return self.manifest(name) is not None

    def applied(self, name: str) -> set[str]:
        m = self.manifest(name)
        return set(m["applied"]) if m else set()

    def _publish(self, name: str, base: dict | None, parts: dict, schema: T.StructType,
                 layout: list[str], applied: list[str]) -> dict:
        version = (base["version"] + 1) if base else 1
        manifest = {"version": version, "schema": schema.json(), "parts": parts,
                    "partition_by": layout, "applied": applied}
        path = f"{self._manifest_dir(name)}/{version:010d}.json"
        if not self.fs.write_text_atomic(path, json.dumps(manifest, sort_keys=True)):
            raise TableChanged(f"table {name} changed during the write (version {version} exists)")
        return manifest

    # ------------------------------------------------------------ reading

    def read(self, name: str, parts: list[str] | None = None, version: dict | None = None) -> DataFrame:
        """The rows of a table, optionally restricted to some partitions; those of the
        manifest ``version`` instead of the current ones if it is given."""
        m = version or self.manifest(name)
        if m is None:
            raise KeyError(f"table {name} does not exist under {self.root}")
        schema = T.StructType.fromJson(json.loads(m["schema"]))
        chosen = [d for k, d in sorted(m["parts"].items()) if parts is None or k in parts]
        if not chosen:
            return self.spark.createDataFrame([], schema)
        paths = [f"{self.table_dir(name)}/{d}" for d in chosen]
        return self.spark.read.schema(schema).parquet(*paths)

    def data_paths(self, name: str) -> list[str]:
        m = self.manifest(name)
        return [f"{self.table_dir(name)}/{d}" for _, d in sorted(m["parts"].items())] if m else []

    # ------------------------------------------------------------ writing

    def replace(self, name: str, df: DataFrame, partition_by: list[str] | None = None,
                sort_within: list[str] | None = None, applied: list[str] | None = None,
                unfold: Callable[[DataFrame], DataFrame] | None = None) -> dict:
        """Replace the whole table with ``df`` (written to a fresh folder).

        ``unfold`` makes the final rows from those of ``df`` once they are laid out and
        sorted, so that rows repeated many times are neither shuffled nor sorted."""
        base = self.manifest(name)
        folder = f"data/{uuid.uuid4().hex}"
        out = df
        if partition_by:
            # Range-partition on the layout and clustering columns: a large
            # month is split over many tasks instead of landing in one, and
            # each task writes few files with rows sorted for lookups.
            order = [*partition_by, *(sort_within or [])]
            out = out.repartitionByRange(*[F.col(c) for c in order]).sortWithinPartitions(*order)
        out = unfold(out) if unfold else out
        writer = out.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        open_files = self.spark.conf.get(OPEN_FILES)
        try:
            if unfold:
                self.spark.conf.set(OPEN_FILES, "20")
            writer.parquet(f"{self.table_dir(name)}/{folder}")
        finally:
            self.spark.conf.set(OPEN_FILES, open_files)
        done = sorted(set(base["applied"] if base else []) | set(applied or []))
        return self._publish(name, base, {WHOLE: folder}, out.schema, partition_by or [], done)

    def replace_parts(self, name: str, df: DataFrame, part_key: F.Column, parts: list[str],
                      applied: list[str] | None = None, cluster_by: list[str] | None = None,
                      base: dict | None = None) -> dict:
        """Replace the partitions named in ``parts`` with the rows of ``df``.

        ``part_key`` computes each row's partition name; ``parts`` must list
        every partition ``df`` has rows for (a partition listed without rows
        becomes empty).  Other partitions keep their folders untouched.

        If ``df`` was made from the table itself, ``base`` must be the manifest that it
        was read from: the write then fails if the table has changed since.  Rows that
        do not depend on the table's state are added to whatever version is current.
        """
        run = f"data/{uuid.uuid4().hex}"
        keyed = df.withColumn(PART_COL, part_key)
        order = [PART_COL, *(cluster_by or [])]
        # Adaptive execution splits large partitions over tasks and needs no sample of the rows.
        (keyed.hint("rebalance", PART_COL).sortWithinPartitions(*order)
         .write.mode("errorifexists").partitionBy(PART_COL).parquet(f"{self.table_dir(name)}/{run}"))
        written = set(self.fs.list_names(f"{self.table_dir(name)}/{run}"))
        while True:
            current = base or self.manifest(name)
            new_parts = dict(current["parts"]) if current else {}
            for p in parts:
                sub = f"{PART_COL}={p}"
                if sub in written:
                    new_parts[p] = f"{run}/{sub}"
                else:
                    new_parts.pop(p, None)
            done = sorted(set(current["applied"] if current else []) | set(applied or []))
            try:
                return self._publish(name, current, new_parts, df.schema, [], done)
            except TableChanged:
                if base:
                    raise

    def record(self, name: str, applied: list[str]) -> dict:
        """Publish a new version that only adds applied-batch ids."""
        base = self.manifest(name)
        schema = T.StructType.fromJson(json.loads(base["schema"]))
        done = sorted(set(base["applied"]) | set(applied))
        return self._publish(name, base, dict(base["parts"]), schema, base["partition_by"], done)

    def create_empty(self, name: str, schema: T.StructType, applied: list[str] | None = None) -> dict:
        return self._publish(name, None, {}, schema, [], sorted(applied or []))
