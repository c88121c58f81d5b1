"""Helpers to compare a Spark result with a DuckDB reference statement, as multisets."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame

from parcelmend import schemas


def duckdb_connection(folder: str, tables=None):
    """An in-process DuckDB connection with each table as a view over its parquet file."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in tables or schemas.TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    return v


def _key(row):
    return tuple((v is None, type(v).__name__, str(v)) for v in row)


def normalised_rows(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def compare(df: DataFrame, con, sql: str) -> tuple[list[str], list[str], list[tuple], list[tuple]]:
    """(spark columns, sql columns, spark rows, sql rows), rows normalised and sorted."""
    rel = con.sql(sql)
    return (df.columns, list(rel.columns), normalised_rows(df.collect()),
            normalised_rows(rel.fetchall()))


def differences(df: DataFrame, con, sql: str, limit: int = 5) -> str | None:
    """None when equal; otherwise a short description of the first differences."""
    from collections import Counter

    s_cols, q_cols, s_rows, q_rows = compare(df, con, sql)
    if s_cols != q_cols:
        return f"columns differ: spark {s_cols} vs sql {q_cols}"
    if s_rows == q_rows:
        return None
    cs, cq = Counter(s_rows), Counter(q_rows)
    only_s = list((cs - cq).elements())[:limit]
    only_q = list((cq - cs).elements())[:limit]
    return (f"rows differ: spark {len(s_rows)} vs sql {len(q_rows)}\n"
            f"  only in spark: {only_s}\n  only in sql: {only_q}")
