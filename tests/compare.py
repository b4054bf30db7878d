"""Comparing Spark results with DuckDB results, as multisets of rows."""

from __future__ import annotations

import contextlib
import datetime
import decimal
import math
import os

import duckdb

PROJECT_TABLES = ["order_lines", "customer_feed", "product_feed", "order_feed",
                  "order_messages", "lineage_log"]


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in PROJECT_TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def normalize(value):
    if hasattr(value, "asDict"):
        return {k: normalize(v) for k, v in value.asDict().items()}
    if isinstance(value, dict):
        return {k: normalize(v) for k, v in value.items()}
    if isinstance(value, (bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, datetime.datetime) and value.tzinfo is not None:
        return value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    return value


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, "nan" if math.isnan(v) else f"{v:.6e}"))
        else:
            out.append((2, repr(v)))
    return out


def values_equal(a, b, rel=1e-9, abs_tol=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(values_equal(a[k], b[k]) for k in a)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(values_equal(x, y) for x, y in zip(a, b))
    return a == b


def rows_match(actual: list[tuple], expected: list[tuple], ordered: bool = False) -> tuple[bool, str]:
    actual = [tuple(normalize(v) for v in r) for r in actual]
    expected = [tuple(normalize(v) for v in r) for r in expected]
    if len(actual) != len(expected):
        return False, f"row counts differ: {len(actual)} vs {len(expected)}"
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for i, (a, e) in enumerate(zip(actual, expected)):
        if not values_equal(a, e):
            return False, f"row {i} differs:\n  spark  {a}\n  duckdb {e}"
    return True, ""


def assert_same_as_sql(df, tables_dir: str, sql: str, ordered: bool = False) -> None:
    cols, expected = duckdb_rows(tables_dir, sql)
    assert list(df.columns) == cols, f"columns differ: {df.columns} vs {cols}"
    ok, why = rows_match([tuple(r) for r in df.collect()], expected, ordered)
    assert ok, why


def assert_ranked_same_as_sql(df, tables_dir: str, sql: str, value_col: str, rank_col: str = "rank") -> None:
    """Compare a top-k result whose order key is a floating sum.

    Sums of doubles differ in their last bits between engines, so groups whose
    totals are equal up to rounding may swap places.  Rows are compared as a
    multiset without the rank, and ranks must follow the values within rounding.
    """
    cols, expected = duckdb_rows(tables_dir, sql)
    assert list(df.columns) == cols
    got = [r.asDict() for r in df.orderBy(rank_col).collect()]
    assert [g[rank_col] for g in got] == list(range(1, len(got) + 1))
    strip = lambda rows: [tuple(v for k, v in r.items() if k != rank_col) for r in rows]
    exp = [dict(zip(cols, r)) for r in expected]
    ok, why = rows_match(strip(got), strip(exp))
    assert ok, why
    values = [g[value_col] for g in got if g[value_col] is not None and not math.isnan(g[value_col])]
    for a, b in zip(values, values[1:]):
        assert a >= b or math.isclose(a, b, rel_tol=1e-9), (a, b)


@contextlib.contextmanager
def conf(spark, **settings):
    old = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
