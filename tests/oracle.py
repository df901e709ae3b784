"""Compare Spark results with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def normalize(value):
    """Comparable form of one value across Spark and DuckDB result types."""
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, int):
        return float(value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat(sep=" ")
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (bytes, bytearray)):
        return bytes(value)
    return value


def normalize_rows(rows) -> list[tuple]:
    out = [tuple(normalize(v) for v in row) for row in rows]
    return sorted(out, key=lambda r: tuple((v is None, str(v)) for v in r))


class Oracle:
    """DuckDB connection with every table of a folder registered as a view."""

    def __init__(self, folder: str):
        self.con = duckdb.connect()
        self.con.execute("SET TimeZone = 'UTC'")
        for path in glob.glob(os.path.join(folder, "*.parquet")):
            name = os.path.basename(path)[: -len(".parquet")]
            self.con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")

    def rows(self, sql: str) -> list[tuple]:
        return normalize_rows(self.con.execute(sql).fetchall())


def spark_rows(df) -> list[tuple]:
    return normalize_rows([tuple(r) for r in df.collect()])


def assert_same(df, oracle: Oracle, sql: str, columns=None):
    if columns is not None:
        assert df.columns == list(columns), df.columns
    got, want = spark_rows(df), oracle.rows(sql)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
