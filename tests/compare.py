"""Helpers that compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pandas as pd

# Doubles are compared to this many decimals; SENSORFLOW_EXACT_FLOATS=1 compares them bit for bit.
DIGITS = None if os.environ.get("SENSORFLOW_EXACT_FLOATS") == "1" else 9


def _r(v: float) -> float:
    return (v if DIGITS is None else round(v, DIGITS)) + 0.0

TABLES = ("raw_iot_events", "cdc_messages", "reading_messages", "snapshot_rows", "clean_events", "device_day_stats")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    # The statements must not depend on DuckDB's time zone; SENSORFLOW_DUCKDB_TZ tries another one.
    con.execute(f"SET TimeZone = '{os.environ.get('SENSORFLOW_DUCKDB_TZ', 'UTC')}'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NaT:
        return (0, "")
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return (0, "")
        return (1, repr(_r(v)))
    if isinstance(v, pd.Timestamp):
        if pd.isna(v):
            return (0, "")
        return (1, v.tz_convert(None).isoformat() if v.tzinfo else v.isoformat())
    if isinstance(v, dt.datetime):
        return (1, v.replace(tzinfo=None).isoformat() if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return (1, dt.datetime.combine(v, dt.time()).isoformat())
    try:
        if pd.isna(v):
            return (0, "")
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        v = v.item()
        if isinstance(v, float):
            return (1, repr(_r(v)))
    if isinstance(v, bool):
        return (1, str(v))
    if isinstance(v, (int,)):
        return (1, repr(float(v)) if abs(v) < 2**53 else str(v))
    return (1, str(v))


def rows(df: pd.DataFrame) -> list[tuple]:
    """Rows as sortable tuples; doubles compared to 9 decimals, integers and doubles alike."""
    out = []
    for rec in df.itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return sorted(out)


def spark_rows(sdf) -> tuple[list[str], list[tuple]]:
    pdf = sdf.toPandas()
    return list(pdf.columns), rows(pdf)


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck(folder)
    pdf = con.execute(sql).df()
    return list(pdf.columns), rows(pdf)


def assert_same(sdf, folder: str, sql: str) -> None:
    s_cols, s_rows = spark_rows(sdf)
    d_cols, d_rows = duck_rows(folder, sql)
    assert s_cols == d_cols, (s_cols, d_cols)
    assert len(s_rows) == len(d_rows), (len(s_rows), len(d_rows))
    for a, b in zip(s_rows, d_rows):
        assert a == b, (a, b)
