"""Builders for small hand-made inputs."""

from __future__ import annotations

import datetime as dt

from rentlens import schemas


def d(text: str | None):
    return None if text is None else dt.date.fromisoformat(text)


def raw_listing(**values):
    """One raw listing row; columns not given are NULL."""
    row = {f.name: None for f in schemas.LISTINGS_RAW.fields}
    for k, v in values.items():
        assert k in row, k
        row[k] = d(v) if k in ("scraped_date", "host_since") and isinstance(v, str) else v
    return tuple(row[f.name] for f in schemas.LISTINGS_RAW.fields)


def raw_listings(spark, rows):
    return spark.createDataFrame([raw_listing(**r) for r in rows], schemas.LISTINGS_RAW)


def rows_of(df, *order):
    return [r.asDict() for r in (df.orderBy(*order).collect() if order else df.collect())]
