"""Compare a Spark query with its reference SQL run by DuckDB over the same dumps."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from pathlib import Path

import duckdb

SQL_DIR = Path(__file__).resolve().parent.parent / "fleetscope" / "plans" / "sql"

TABLES = ["container_snapshots", "network_snapshots", "volume_snapshots", "container_records", "image_events"]


def reference_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def duckdb_rows(sql: str, source_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    rel = con.sql(sql)
    cols = rel.columns
    return cols, rel.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    return v


def spark_rows(df, columns: list[str]) -> list[tuple]:
    return [tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()]


def compare(df, sql: str, source_dir: str, limit: int = 5) -> list[str]:
    """Differences between the Spark result and the SQL result, as short messages."""
    cols, rows = duckdb_rows(sql, source_dir)
    problems = []
    if sorted(cols) != sorted(df.columns):
        problems.append(f"columns differ: spark={df.columns} sql={cols}")
        cols = [c for c in cols if c in df.columns]
    want = Counter(tuple(_norm(v) for v in r) for r in rows)
    got = Counter(spark_rows(df, cols))
    missing = want - got
    extra = got - want
    if missing or extra:
        problems.append(
            f"{sum(missing.values())} rows missing, {sum(extra.values())} extra of {sum(want.values())}"
        )
        for r in list(missing)[:limit]:
            problems.append(f"  missing {r}")
        for r in list(extra)[:limit]:
            problems.append(f"  extra   {r}")
    return problems
