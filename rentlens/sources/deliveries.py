"""Delivered text files, loaded into the raw listings table as they are, each delivery once."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens import schemas
from rentlens.sources.fs import FileSystem
from rentlens.sources.raw import conform
from rentlens.sources.store import TableStore

RAW_LISTINGS = "raw/listings"
# Deliveries loaded at the same time.
AT_ONCE = 16


def read_delivery(spark: SparkSession, path: str) -> DataFrame:
    """The rows of the comma-separated files in the folder ``path``, typed as declared.

    Columns are found by header name, whatever their order and letter case, which may
    differ between files.  Quoted values may hold separators, line breaks and doubled
    quotes; ``""`` is an empty text, nothing at all is null.
    """
    def read(files: str | list[str]) -> DataFrame:
        # By default an empty text reads as null too; a lone NUL character stands for null instead.
        return spark.read.csv(files, header=True, multiLine=True, escape='"', enforceSchema=False, nullValue="\0")

    by_header: dict[tuple[str, ...], list[str]] = {}
    for name in FileSystem(spark).list_names(path):
        if not name.startswith(("_", ".")):
            by_header.setdefault(tuple(read(f"{path}/{name}").columns), []).append(f"{path}/{name}")
    return reduce(DataFrame.unionByName, [conform(read(files), schemas.LISTINGS_RAW) for files in by_header.values()])


def load_deliveries(store: TableStore, deliveries: dict[str, tuple[int, str]]) -> list[str]:
    """Load the deliveries, given as name: (load, folder), that the raw table lacks,
    and return their names.

    The rows of a delivery and the record that it is loaded are published in one
    step, so a load that stops at any point can be started again.  Quoted line breaks
    leave each file to a single task, so several deliveries are loaded side by side.
    """
    new = sorted(deliveries.keys() - store.applied(RAW_LISTINGS))

    def load_one(name: str) -> None:
        load, path = deliveries[name]
        rows = read_delivery(store.spark, path).select(F.lit(load).cast("int").alias("load"), "*")
        store.replace_parts(RAW_LISTINGS, rows, F.lit(name), [name], applied=[name], cluster_by=["listing_id", "scraped_date"])

    with ThreadPoolExecutor(AT_ONCE) as loads:
        list(loads.map(load_one, new))
    return new
