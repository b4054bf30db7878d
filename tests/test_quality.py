"""Quality checks against DuckDB, a brute-force decoder and hand-sized fixtures."""

from __future__ import annotations

import json
import os
import re

import duckdb
import pytest

from compare import assert_same_as_sql, rows_match
from shoplane.operators import quality
from shoplane.plans import quality as plans

PAIRS = [
    (plans.schema_check, plans.SCHEMA_CHECK_SQL),
    (plans.null_counts, plans.NULL_COUNTS_SQL),
    (plans.feed_null_profile, plans.FEED_NULL_PROFILE_SQL),
    (plans.duplicate_keys, plans.DUPLICATE_KEYS_SQL),
    (plans.feed_duplicate_profile, plans.FEED_DUPLICATE_PROFILE_SQL),
    (plans.reconcile_counts, plans.RECONCILE_COUNTS_SQL),
    (plans.quality_report, plans.QUALITY_REPORT_SQL),
    (plans.sales_quality_report, plans.SALES_QUALITY_REPORT_SQL),
    (plans.quality_report_store, plans.QUALITY_REPORT_STORE_SQL),
    (plans.orphan_keys, plans.ORPHAN_KEYS_SQL),
    (plans.join_fanout_keys, plans.JOIN_FANOUT_KEYS_SQL),
    (plans.merged_product_names, plans.MERGED_PRODUCT_NAMES_SQL),
    (plans.complete_rows, plans.COMPLETE_ROWS_SQL),
]


@pytest.mark.parametrize("query,sql", PAIRS, ids=[q.__name__ for q, _ in PAIRS])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, query, sql):
    tables = request.getfixturevalue(which)
    assert_same_as_sql(query(spark, tables), tables, sql)


def _brute_force_rejects(tables_dir):
    """Reject list computed row by row in Python, as an independent check."""
    con = duckdb.connect()
    rows = con.execute("SELECT partition, \"offset\", value FROM read_parquet(?)",
                       [os.path.join(tables_dir, "order_messages.parquet")]).fetchall()
    limits = {"order_id": 2 ** 63, "quantity": 2 ** 31}
    number = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
    out = []
    for part, off, value in rows:
        if value is None:
            continue
        text = bytes(value).decode("utf-8", errors="replace")
        if not re.fullmatch(r"[ \t\r\n]*\{[\s\S]*\}[ \t\r\n]*", text):
            continue
        try:
            obj = json.loads(text, parse_int=str, parse_float=str,
                             parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
        except ValueError:
            continue
        if not isinstance(obj, dict):
            continue
        for field in ("order_id", "quantity", "price"):
            v = obj.get(field)
            if v is None:
                continue
            raw = v if isinstance(v, str) else json.dumps(v, separators=(",", ":"))
            t = raw.strip()
            if field in limits:
                ok = re.fullmatch(r"[+-]?[0-9]+", t) is not None and -limits[field] <= int(t) < limits[field]
            else:
                ok = number.fullmatch(t) is not None
            if not ok:
                out.append((part, off, field, raw))
    return out


@pytest.mark.parametrize("which", ["sf001", "sf01", "odd"])
def test_cast_rejects_brute_force(spark, request, which):
    tables = request.getfixturevalue(which)
    got = [tuple(r) for r in plans.cast_rejects(spark, tables).collect()]
    ok, why = rows_match(got, _brute_force_rejects(tables))
    assert ok, why


def test_quality_summary(spark, sf001):
    rows = {r.check: r.result for r in plans.quality_summary(spark, sf001).collect()}
    report = plans.quality_report(spark, sf001).collect()[0]
    assert rows["Schema Validation"] == "Passed"
    assert json.loads(rows["Null Check"]) == dict(report.null_check)
    assert rows["Duplicate Check"] == str(report.duplicate_count)
    assert json.loads(rows["Reconciliation Check"]) == report.reconciliation.asDict()


def test_summary_without_report_is_empty(spark, scratch_dir):
    from shoplane.sources.reports import load_report
    missing = load_report(spark, os.path.join(scratch_dir, "nothing-here"))
    assert missing.count() == 0
    assert quality.quality_summary(missing).count() == 0


def _orders(spark):
    import datetime
    d = datetime.date(2025, 1, 1)
    return spark.createDataFrame(
        [(1, 1, 10, 2, d), (2, 1, 11, 1, d), (2, 1, 11, 1, d), (2, 1, 11, 1, d), (3, 2, 10, 1, d),
         (4, 9, 10, 3, d), (5, 1, 99, 4, d), (6, 1, 12, 1, d), (None, 1, 10, 1, d), (None, None, 10, None, d)],
        "order_id bigint, customer_id bigint, product_id bigint, quantity int, order_date date")


def test_hand_sized_checks(spark):
    orders = _orders(spark)
    nulls = {r.column_name: r.null_count for r in quality.null_counts(
        orders, ["order_id", "customer_id", "product_id", "quantity"]).collect()}
    assert nulls == {"order_id": 2, "customer_id": 1, "product_id": 0, "quantity": 1}
    assert quality.duplicate_keys(orders, "order_id").collect()[0].duplicate_count == 2
    target = orders.unionByName(orders.limit(1))
    rec = quality.reconcile_counts(quality.row_count(orders), quality.row_count(target)).collect()[0]
    assert tuple(rec) == (10, 11, -1)


def test_empty_table_counts_zero(spark):
    empty = spark.createDataFrame([], "a bigint, b string")
    assert {r.column_name: r.null_count for r in quality.null_counts(empty).collect()} == {"a": 0, "b": 0}
    assert quality.duplicate_keys(empty, "a").collect()[0].duplicate_count == 0


def test_missing_columns_in_expected_order():
    assert quality.missing_columns(["b", "a", "x"], ["a", "b"]) == []
    assert quality.missing_columns(["A"], ["a", "b"]) == ["a", "b"]


def test_cast_columns_round_trip_and_failure(spark):
    text = spark.createDataFrame(
        [("1", "Lamp", "Home", "20.5", "2"), (None, None, None, None, None), ("-3", "x", "y", "NaN", "-1")],
        "order_id string, product string, category string, price string, quantity string")
    typed = quality.cast_columns(text)
    assert [f.simpleString() for f in typed.schema.fields] == [
        "order_id:bigint", "product:string", "category:string", "price:double", "quantity:int"]
    rows = typed.collect()
    assert tuple(rows[0]) == (1, "Lamp", "Home", 20.5, 2)
    assert tuple(rows[1]) == (None,) * 5
    # Made-up row whose quantity text is a fraction, which an int cannot hold.
    bad = spark.createDataFrame([("1", "a", "b", "2.0", "1.5")], text.schema)
    with pytest.raises(Exception, match="cannot read quantity as int"):
        quality.cast_columns(bad).collect()


def test_complete_rows_keeps_nan_and_blank(spark):
    df = spark.createDataFrame(
        [(1, "", "c", float("nan"), -1), (2, "p", None, 1.0, 1), (3, "p", "c", None, 1)],
        "order_id bigint, product string, category string, price double, quantity int")
    kept = quality.complete_priced_orders(df).collect()
    assert [r.order_id for r in kept] == [1]


@pytest.mark.parametrize("text", ["12d", "1.5f", "2.D ", "x"])
def test_prices_with_other_text_fail(spark, text):
    # Made-up price that is not a number.
    rows = spark.createDataFrame([(text,)], "price string")
    with pytest.raises(Exception, match="cannot read price"):
        quality.cast_columns(rows).collect()


def test_cast_rejects_reports_text_as_sent(spark):
    # Made-up payloads whose fields have unusual numbers and types.
    payloads = ['{"order_id": 2.50, "quantity": 1e3, "price": 1e400}',
                '{"order_id": true, "quantity": {"quantity": 7.5}, "price": [1]}',
                '{"note": {"quantity": 3.0}, "quantity": 4.10, "order_id": " 12x ", "price": "12d"}',
                '{"order_id": 99999999999999999999, "quantity": 3000000000, "price": null}',
                '{"order_id": 2.5}}']
    messages = spark.createDataFrame([(0, i, p.encode()) for i, p in enumerate(payloads)],
                                     "partition int, offset bigint, value binary")
    assert sorted((r.offset, r.field, r.text) for r in quality.cast_rejects(messages).collect()) == [
        (0, "order_id", "2.50"), (0, "quantity", "1e3"),
        (2, "order_id", " 12x "), (2, "price", "12d"), (2, "quantity", "4.10"),
        (3, "order_id", "99999999999999999999"), (3, "quantity", "3000000000")]
