"""Run reference SQL in DuckDB over a folder of Parquet tables and compare results."""

from __future__ import annotations

import math
import os

import duckdb


def _norm(value):
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else round(value, 6)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def _key(row):
    return tuple((v is None, str(v)) for v in row)


def normalised(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


# DuckDB type names and the Spark type names they correspond to.
SQL_TYPES = {
    "BIGINT": "bigint", "INTEGER": "int", "DOUBLE": "double", "VARCHAR": "string",
    "BOOLEAN": "boolean", "TIMESTAMP": "timestamp_ntz", "DOUBLE[]": "array<double>",
}


def run_sql(folder: str, sql: str) -> tuple[list[str], list[str], list[tuple]]:
    con = duckdb.connect()
    for f in sorted(os.listdir(folder)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    rel = con.sql(sql)
    types = [SQL_TYPES.get(str(t), str(t)) for t in rel.types]
    return list(rel.columns), types, normalised(rel.fetchall())


def assert_same(df, folder: str, sql: str) -> None:
    cols, types, want = run_sql(folder, sql)
    assert df.columns == cols
    assert [t for _, t in df.dtypes] == types
    got = normalised(df.collect())
    assert len(got) == len(want)
    assert got == want
