"""Order-insensitive comparison of Spark results with DuckDB results, floats within a relative tolerance."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

RAW_TABLES = (
    "trip_records",
    "trip_records_typed",
    "trip_csv_lines",
    "url_manifests",
    "http_responses",
    "lake_objects",
    "telemetry_events",
)


def duckdb_rows(data_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for table in RAW_TABLES:
        con.sql(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{data_dir}/{table}.parquet')")
    return con.sql(sql).fetchall()


def _norm(value):
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(_norm(v) for v in value.values())
    if hasattr(value, "asDict"):
        return tuple(_norm(v) for v in value)
    if isinstance(value, (bytes, bytearray)):
        return bytes(value)
    return value


def _key(row):
    return tuple(
        ("float", f"{v:.6e}") if isinstance(v, float) else ("null", "") if v is None else (type(v).__name__, repr(v))
        for v in row
    )


def _same(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)):
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, expected: list[tuple], ordered: bool = False, rel: float = 1e-9) -> None:
    got = [_norm(tuple(r)) for r in spark_df.collect()]
    want = [_norm(tuple(r)) for r in expected]
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    if not ordered:
        got, want = sorted(got, key=_key), sorted(want, key=_key)
    for g, w in zip(got, want):
        assert _same(g, w, rel), f"row differs:\n got  {g}\n want {w}"
