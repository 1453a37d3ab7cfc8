"""Each job against its independent DuckDB SQL, on the smallest data folder
and on the folder of odd rows (nulls, repeats, repeated keys) when present."""

import datetime as dt
import os
from collections import Counter
from decimal import Decimal

import duckdb
import pytest

from rentlens import jobs
from rentlens.oracles import ORACLE_SQL
from rentlens.schemas import RAW_TABLES


def _folders(root):
    out = [os.path.join(root, "sf0.001")]
    odd = os.path.join(root, "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


def _norm(value):
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, Decimal):
        return Decimal(value).quantize(Decimal("0.01"))
    if isinstance(value, dt.datetime):
        return value.date()
    return value


def _duckdb_rows(folder, sql):
    con = duckdb.connect()
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    result = con.execute(sql)
    cols = [c[0] for c in result.description]
    return cols, Counter(tuple(_norm(v) for v in row) for row in result.fetchall())


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_matches_sql(spark, data_root, name):
    for folder in _folders(data_root):
        df = getattr(jobs, name)(spark, folder)
        cols, expected = _duckdb_rows(folder, ORACLE_SQL[name])
        assert df.columns == cols, (name, df.columns, cols)
        got = Counter(tuple(_norm(v) for v in row) for row in df.collect())
        assert got == expected, (name, folder, list((got - expected).items())[:3],
                                 list((expected - got).items())[:3])
