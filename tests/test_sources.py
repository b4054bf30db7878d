"""CSV and Parquet scans and sinks: inference, declared schemas, exact round trips."""

from __future__ import annotations

import os

import pytest

from shoplane.schemas import PRODUCT_FEED
from shoplane.sources.files import csv_scan, csv_sink, parquet_sink
from shoplane.sources.reports import load_report, save_report
from shoplane.sources.snapshots import Snapshots, Version


def _write(path, text):
    with open(path, "w") as f:
        f.write(text)
    return path


def test_csv_inference(spark, scratch_dir):
    src = _write(os.path.join(scratch_dir, "orders.csv"), "order_id,price,order_date\n1,2.5,2025-01-02\n2,,2025-02-03\n")
    df = csv_scan(spark, src)
    assert [f.dataType.simpleString() for f in df.schema.fields] == ["int", "double", "date"]
    assert df.count() == 2


def test_declared_schema_fails_fast_on_bad_value(spark, scratch_dir):
    # Made-up feed with a price that is not a number.
    src = _write(os.path.join(scratch_dir, "products.csv"),
                 "product_id,product_name,category,price\n1,Lamp,Home,cheap\n")
    with pytest.raises(Exception):
        csv_scan(spark, src, PRODUCT_FEED).collect()


def test_csv_round_trip_keeps_text_exactly(spark, scratch_dir):
    rows = [(1, " padded ", "", float("nan")), (2, None, "a,b \"q\"", 1e7), (3, "Tür", "x", None)]
    df = spark.createDataFrame(rows, "product_id bigint, product_name string, category string, price double")
    path = os.path.join(scratch_dir, "out")
    csv_sink(df, path)
    back = sorted((tuple(r) for r in csv_scan(spark, path, PRODUCT_FEED).collect()), key=lambda r: r[0])
    assert back[0][:3] == (1, " padded ", "") and back[0][3] != back[0][3]
    assert back[1] == (2, None, "a,b \"q\"", 1e7)
    assert back[2] == (3, "Tür", "x", None)


def test_parquet_sink_replaces(spark, scratch_dir):
    path = os.path.join(scratch_dir, "t")
    parquet_sink(spark.range(5), path)
    parquet_sink(spark.range(2), path)
    assert spark.read.parquet(path).count() == 2


def test_report_round_trip(spark, scratch_dir):
    from shoplane.operators.quality import quality_report, row_count
    orders = spark.createDataFrame([(1, "p", "c", 2.0, 1), (1, None, "c", None, 2)],
                                   "order_id bigint, product string, category string, price double, quantity int")
    report = quality_report(orders, row_count(orders), orders.columns, orders.columns, ["order_id"])
    path = os.path.join(scratch_dir, "report")
    save_report(report, path)
    save_report(report, path)
    got = load_report(spark, path).collect()
    assert len(got) == 1
    assert dict(got[0].null_check) == {"order_id": 0, "product": 1, "category": 0, "price": 1, "quantity": 0}
    assert got[0].duplicate_count == 1


@pytest.mark.parametrize("multi_line", [False, True])
def test_one_column_keeps_missing_values(spark, scratch_dir, multi_line):
    df = spark.createDataFrame([("a",), (None,), ("",), (" ",), ('"b"',), (None,)], "t string")
    csv_sink(df, scratch_dir)
    back = [r.t for r in csv_scan(spark, scratch_dir, df.schema, multi_line).collect()]
    assert sorted(back, key=repr) == sorted([r.t for r in df.collect()], key=repr)


def test_multi_line_text(spark, scratch_dir):
    rows = [(1, "two\nlines", "c", 1.0), (2, "one", "c", 2.0)]
    df = spark.createDataFrame(rows, "product_id bigint, product_name string, category string, price double")
    path = os.path.join(scratch_dir, "ml")
    csv_sink(df, path)
    back = sorted(tuple(r) for r in csv_scan(spark, path, PRODUCT_FEED, multi_line=True).collect())
    assert back == sorted(rows)


def test_ingest_all_stops_at_first_failure(spark, scratch_dir):
    from shoplane.sources.ingest import ingest_all
    good = _write(os.path.join(scratch_dir, "products.csv"), "product_id,product_name,category,price\n1,Lamp,Home,2.5\n")
    # Made-up second feed whose header does not match its declared schema.
    bad = _write(os.path.join(scratch_dir, "orders.csv"), "wrong,header\n1,2\n")
    raw = os.path.join(scratch_dir, "raw")
    with pytest.raises(Exception):
        ingest_all(spark, {"product_feed": good, "order_feed": bad, "customer_feed": good}, raw)
    assert spark.read.parquet(os.path.join(raw, "product_feed")).count() == 1
    assert not os.path.exists(os.path.join(raw, "customer_feed"))


def test_stored_datasets_are_compressed_with_zstd(spark, scratch_dir):
    rows = spark.range(3)
    store = Snapshots(f"{scratch_dir}/versions")
    parquet_sink(rows, f"{scratch_dir}/landed")
    for path in (f"{scratch_dir}/landed", f"{store.root}/{store.write(rows, Version(), 'numbers')}"):
        assert all(".zstd." in f for f in spark.read.parquet(path).inputFiles())
