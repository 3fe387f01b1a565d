"""Comparing a job's rows with DuckDB's answer to the SQL that states it."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb

TABLES = ("customers", "menu_items", "reservations", "dine_orders", "order_items", "students",
          "terms", "courses", "sections", "enrollments", "properties", "estate_docs")


def duck_rows(sql: str, tables_dir: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalize(rows):
    return [tuple(_norm(v) for v in r) for r in rows]


def _sort_key(row):
    """Order rows by their values with floats coarsened, so engines' last-bit
    differences do not change the order."""
    return repr(tuple(round(v, 3) if isinstance(v, float) else v for v in row))


def _same(a, b, rel):
    if isinstance(a, float) and isinstance(b, (float, int)) or isinstance(b, float) and isinstance(a, int):
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_same_rows(df, expected, ordered=False, rel=1e-9):
    """Equal rows (as a multiset unless ``ordered``); floats equal to a relative 1e-9."""
    got = normalize([tuple(r) for r in df.collect()])
    exp = normalize(expected)
    if not ordered:
        got, exp = sorted(got, key=_sort_key), sorted(exp, key=_sort_key)
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    for g, e in zip(got, exp):
        assert _same(g, e, rel), f"{g} != {e}"
