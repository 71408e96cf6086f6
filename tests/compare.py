"""Comparing a Spark result with rows from DuckDB, ignoring row order."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["interactions", "questions", "lectures", "students", "log_files", "log_lines", "loaded_files", "lecture_views"]


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return columns, cur.fetchall()


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return round(value, 9) if abs(value) < 1e6 else float(f"{value:.12g}")
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(_norm(v) for v in value.values())
    if hasattr(value, "asDict"):
        return tuple(_norm(v) for v in value.asDict().values())
    return value


def _key(row):
    return tuple((v is None, repr(v)) for v in row)


def assert_same_rows(spark_df, folder: str, sql: str) -> None:
    columns, expected = duckdb_rows(folder, sql)
    assert spark_df.columns == columns, f"columns {spark_df.columns} != {columns}"
    got = sorted((_norm(tuple(r)) for r in spark_df.collect()), key=_key)
    want = sorted((_norm(tuple(r)) for r in expected), key=_key)
    assert len(got) == len(want), f"{len(got)} rows != {len(want)} rows"
    mismatches = [(g, w) for g, w in zip(got, want) if not _close(g, w)]
    assert not mismatches, f"{len(mismatches)} differing rows, first: {mismatches[:3]}"


def _close(a, b) -> bool:
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, float) and isinstance(b, (float, int)):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(b, float) and isinstance(a, int):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b
