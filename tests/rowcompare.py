"""Multiset comparison of result rows with float tolerance."""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Iterable, Sequence

import duckdb


def duckdb_rows(base_dir: str, sql: str, tables: Iterable[str] = ("tee_sightings", "course_aliases", "course_roster", "sales_channels")):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    rel = con.sql(sql)
    cols = rel.columns
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, float):
        return v
    if hasattr(v, "is_integer") and not isinstance(v, int):  # Decimal
        return float(v)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{round(v, 4):.4f}" if math.isfinite(v) else str(v)))
        else:
            out.append((1, str(v)))
    return out


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    return a == b


def assert_same_rows(actual: Sequence[Sequence], expected: Sequence[Sequence], columns: Sequence[str] = ()):
    act = sorted((tuple(_norm(v) for v in r) for r in actual), key=_sort_key)
    exp = sorted((tuple(_norm(v) for v in r) for r in expected), key=_sort_key)
    assert len(act) == len(exp), f"row count {len(act)} != expected {len(exp)}"
    bad = []
    for a, e in zip(act, exp):
        if len(a) != len(e) or not all(_close(x, y) for x, y in zip(a, e)):
            bad.append((a, e))
    assert not bad, f"{len(bad)} rows differ; first: {bad[:3]} columns={list(columns)}"
