"""Comparing a Spark result with rows computed by DuckDB."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = [
    "stations", "climate_monthly", "climate_payloads", "river_readings", "lab_results", "index_lines",
    "index_wide", "reservoir_daily", "water_risk", "tap_samples", "file_listing", "basin_links",
]


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) if abs(v) < 1e6 else float(f"{v:.9e}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _plain(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_plain(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _plain(x)) for k, x in v.items()))
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is not None else "", str(x)) for x in row)


def compare(spark_df, folder: str, sql: str) -> list[str]:
    """Differences between the Spark result and the DuckDB rows, as text."""
    cols, drows = duck_rows(folder, sql)
    s_cols = spark_df.columns
    problems = []
    if [c.lower() for c in cols] != [c.lower() for c in s_cols]:
        problems.append(f"columns differ: spark {s_cols} duckdb {cols}")
        return problems
    srows = [r for _, r in sorted(((_key(tuple(_norm(v) for v in r)), tuple(_plain(v) for v in r)) for r in spark_df.collect()), key=lambda p: p[0])]
    drows = [r for _, r in sorted(((_key(tuple(_norm(v) for v in r)), tuple(_plain(v) for v in r)) for r in drows), key=lambda p: p[0])]
    if len(srows) != len(drows):
        problems.append(f"row counts differ: spark {len(srows)} duckdb {len(drows)}")
    bad = 0
    for a, b in zip(srows, drows):
        if not _close(a, b):
            bad += 1
            if bad <= 5:
                problems.append(f"spark {a} != duckdb {b}")
    if bad:
        problems.append(f"{bad} rows differ")
    return problems


def _close(a, b) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, (float, int)) and not isinstance(y, bool):
            if not math.isclose(x, float(y), rel_tol=1e-7, abs_tol=1e-7):
                return False
        elif isinstance(y, float) and isinstance(x, int) and not isinstance(x, bool):
            if not math.isclose(float(x), y, rel_tol=1e-7, abs_tol=1e-7):
                return False
        elif isinstance(x, tuple) and isinstance(y, tuple):
            if not _close(x, y):
                return False
        elif x != y:
            return False
    return True
