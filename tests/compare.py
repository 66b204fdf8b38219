"""Compare a Spark result with a DuckDB statement over the same lake tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb
import pandas as pd

LAKE_TABLES = [
    "listings", "quote_requests", "quote_responses", "stored_bars", "bar_changes", "table_commits",
    "table_refs", "bars_gen1", "bars_gen2", "metadata_files",
]


def duckdb_lake(lake_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in LAKE_TABLES:
        path = os.path.join(lake_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm_value(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (2, round(v, 6))
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return (3, v.isoformat())
    if hasattr(v, "isoformat"):
        s = v.isoformat()
        return (3, s.replace("+00:00", ""))
    if isinstance(v, (list, tuple)):
        return (4, tuple(_norm_value(x) for x in v))
    if hasattr(v, "tolist"):
        return _norm_value(v.tolist())
    if isinstance(v, bool):
        return (5, int(v))
    if isinstance(v, int):
        return (2, float(v))
    return (6, str(v))


def _rows(df: pd.DataFrame) -> list:
    out = []
    for rec in df.itertuples(index=False, name=None):
        vals = []
        for v in rec:
            if v is pd.NaT:
                v = None
            elif not isinstance(v, (list, tuple)) and not hasattr(v, "tolist") and v is not None:
                try:
                    if pd.isna(v) and not isinstance(v, float):
                        v = None
                except (TypeError, ValueError):
                    pass
            vals.append(_norm_value(v))
        out.append(tuple(vals))
    return sorted(out)


def _plain(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, Decimal):
        return float(v)
    return v


def _tuples(records) -> list:
    return sorted(tuple(_norm_value(_plain(v)) for v in rec) for rec in records)


def spark_rows(df) -> list:
    return _tuples([tuple(r) for r in df.collect()])


def duck_rows(con, sql: str) -> list:
    return _tuples(con.execute(sql).fetchall())


def assert_same(spark_df, con, sql: str, columns: list[str] | None = None) -> None:
    cols = spark_df.columns
    rel = con.execute(sql)
    dcols = [d[0] for d in rel.description]
    b = _tuples(rel.fetchall())
    if columns is not None:
        assert cols == columns
    assert cols == dcols, (cols, dcols)
    a = spark_rows(spark_df)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} duckdb {len(b)}"
    if a != b:
        diff = [(x, y) for x, y in zip(a, b) if x != y][:3]
        raise AssertionError(f"rows differ, first: {diff}")
