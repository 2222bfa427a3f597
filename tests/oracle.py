"""Compare a Spark result with the same question answered by DuckDB SQL."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def duck(base: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table under ``base`` as a view of its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(f"{base}/*.parquet"):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, places: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, places) for x in v)
    return v


def rows_of(df, places: int = 6) -> list[tuple]:
    return sorted((tuple(_norm(v, places) for v in r) for r in df.collect()), key=repr)


def sql_rows(con, sql: str, places: int = 6) -> list[tuple]:
    return sorted((tuple(_norm(v, places) for v in r) for r in con.execute(sql).fetchall()),
                  key=repr)


def assert_same(spark_df, con, sql: str, places: int = 6) -> None:
    got = rows_of(spark_df, places)
    want = sql_rows(con, sql, places)
    assert len(got) == len(want), f"{len(got)} rows, SQL gives {len(want)}"
    bad = [(g, w) for g, w in zip(got, want) if g != w]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:3]}"
