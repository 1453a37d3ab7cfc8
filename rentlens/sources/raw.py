"""Readers for the raw input tables, bound to their declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentlens import schemas


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Project ``df`` onto ``schema``.

    Column names match case-insensitively, extra columns are dropped, missing
    ones become NULL and differing types are cast.  Only the declared columns
    reach the scan, so Parquet reads nothing else.
    """
    by_lower = {name.lower(): name for name in df.columns}
    cols = []
    actual = {f.name: f.dataType for f in df.schema.fields}
    for field in schema.fields:
        source = by_lower.get(field.name.lower())
        if source is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif actual[source] == field.dataType:
            cols.append(F.col(f"`{source}`").alias(field.name))
        else:
            cols.append(F.col(f"`{source}`").cast(field.dataType).alias(field.name))
    return df.select(*cols)


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read one Parquet table at ``path`` under its declared schema."""
    return conform(spark.read.parquet(path), schema)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


@dataclass
class RawInputs:
    """The six raw tables of one data folder."""

    listings_raw: DataFrame
    listings_increment: DataFrame
    lga_code: DataFrame
    lga_suburb: DataFrame
    census_g01_raw: DataFrame
    census_g02_raw: DataFrame


def read_inputs(spark: SparkSession, data_dir: str) -> RawInputs:
    """Read every raw table found in ``data_dir`` (``<name>.parquet`` each)."""
    tables = {name: read_table(spark, table_path(data_dir, name), schema)
              for name, schema in schemas.RAW_TABLES.items()}
    return RawInputs(**tables)
