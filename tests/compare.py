"""Result comparison between Spark DataFrames and DuckDB cross-check SQL over the same Parquet files."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb
from pyspark.sql import DataFrame, Row


def duck_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB connection with one view per Parquet table of ``data_dir``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    return con


def normalize(v):
    """A hashable, order-insensitive-friendly form of a value from either engine."""
    if v is None:
        return None
    if isinstance(v, Row):
        return tuple(normalize(x) for x in v)
    if isinstance(v, dict):
        return tuple(normalize(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(normalize(x) for x in v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, decimal.Decimal):
        return ("num", str(v.normalize()) if v == v else "nan")
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return ("num", "nan") if math.isnan(v) else ("num", repr(round(v, 9)))
    if isinstance(v, int):
        return ("num", str(decimal.Decimal(v).normalize()))
    return v


def sort_key(row):
    return repr(row)


def rows_of(df: DataFrame) -> list[tuple]:
    return sorted((normalize(r) for r in df.collect()), key=sort_key)


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return rel.columns, sorted((normalize(r) for r in rel.fetchall()), key=sort_key)


def assert_same(df: DataFrame, con: duckdb.DuckDBPyConnection, sql: str, check_columns: bool = True) -> None:
    cols, expected = duck_rows(con, sql)
    if check_columns:
        assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    got = rows_of(df)
    if got != expected:
        missing = [r for r in expected if r not in set(got)][:5]
        extra = [r for r in got if r not in set(expected)][:5]
        raise AssertionError(
            f"{len(got)} rows from Spark, {len(expected)} from SQL\nmissing: {missing}\nextra: {extra}"
        )
