"""End-to-end jobs: outputs equal the operators' results; reruns replace, not add."""

from __future__ import annotations

import datetime
import os

import pytest

from compare import assert_same_as_sql, rows_match
from shoplane.operators import lineage, monitor
from shoplane.operators.synth import synthesize_orders
from shoplane.plans import jobs, quality, sales
from shoplane.schemas import ORDER_FEED
from shoplane.sources.files import csv_sink
from shoplane.sources.ingest import ingest_feed
from shoplane.sources.reports import load_report


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_flat_orders_job(spark, odd, scratch_dir):
    wh = jobs.Warehouse(scratch_dir)
    orders = spark.read.parquet(os.path.join(odd, "order_feed.parquet"))
    first = jobs.flat_orders_job(spark, orders, wh)
    assert_same_as_sql(first, odd, sales.REVENUE_BY_CATEGORY_FLAT_SQL)
    first_rows = sorted(_rows(first), key=repr)
    again = jobs.flat_orders_job(spark, orders, wh)
    ok, why = rows_match(_rows(again), first_rows)
    assert ok, why
    report = load_report(spark, wh.report("flat_orders_job"))
    assert_same_as_sql(report, odd, quality.QUALITY_REPORT_SQL)
    edges = lineage.read_edges(spark, wh.lineage).count()
    assert edges == 2


def test_flat_job_missing_column_saves_failed_report(spark, scratch_dir):
    wh = jobs.Warehouse(scratch_dir)
    orders = spark.createDataFrame([(1, "p", 2.0, 1)], "order_id bigint, product string, price double, quantity int")
    with pytest.raises(ValueError, match="category"):
        jobs.flat_orders_job(spark, orders, wh)
    report = load_report(spark, wh.report("flat_orders_job")).collect()
    assert report[0].schema_validation is False
    assert not os.path.exists(wh.flat("revenue_by_category"))


def test_sales_job(spark, odd, scratch_dir):
    wh = jobs.Warehouse(scratch_dir)
    read = lambda n: spark.read.parquet(os.path.join(odd, f"{n}.parquet"))
    enriched = jobs.sales_job(spark, read("order_lines"), read("customer_feed"), read("product_feed"), wh)
    assert_same_as_sql(enriched, odd, sales.ENRICHED_SALES_SQL)
    report = load_report(spark, wh.report("sales_job"))
    assert_same_as_sql(report, odd, quality.SALES_QUALITY_REPORT_SQL)
    edges = {tuple(r) for r in lineage.read_edges(spark, wh.lineage).collect()}
    assert {e[1] for e in edges if e[2] == "INPUT_TO"} == {"order_lines", "customer_feed", "product_feed"}


def test_curated_refresh_twice(spark, odd, scratch_dir):
    wh = jobs.Warehouse(scratch_dir)
    feeds = {f: os.path.join(odd, f"{f}.parquet") for f in ["order_lines", "customer_feed", "product_feed"]}
    first = dict(_rows(jobs.curated_refresh(spark, feeds, wh, "parquet")))
    second = dict(_rows(jobs.curated_refresh(spark, feeds, wh, "parquet")))
    assert first == second
    assert_same_as_sql(wh.curated(spark, "customer_metrics"), odd, sales.CUSTOMER_METRICS_SQL)
    assert_same_as_sql(wh.curated(spark, "product_metrics"), odd, sales.PRODUCT_METRICS_SQL)
    revenue_csv = spark.read.option("header", "true").schema("category string, total_revenue double").csv(
        wh.curated_csv("revenue_by_category"))
    assert_same_as_sql(revenue_csv, odd, sales.REVENUE_BY_CATEGORY_SQL)
    assert first["enriched_sales"] == wh.curated(spark, "enriched_sales").count()


def test_orders_clean_job(spark, odd, scratch_dir):
    wh = jobs.Warehouse(scratch_dir)
    orders = spark.read.parquet(os.path.join(odd, "order_feed.parquet"))
    clean = jobs.orders_clean_job(spark, orders, wh)
    assert_same_as_sql(clean, odd, sales.TOTAL_PRICE_SQL)
    assert_same_as_sql(wh.curated(spark, "orders_clean_revenue_by_category"), odd,
                       sales.REVENUE_BY_CATEGORY_FLAT_SQL)
    assert_same_as_sql(wh.curated(spark, "orders_clean_product_metrics"), odd,
                       sales.PRODUCT_METRICS_FLAT_SQL)


def test_status_and_overview(spark, sf001):
    from compare import duckdb_rows
    from test_stream import expected_bronze, expected_gold, expected_silver
    status = {r.dataset: (r.layer, r.available, r.row_count) for r in jobs.dataset_status_query(spark, sf001).collect()}
    _, curated = duckdb_rows(sf001, jobs.CURATED_REFRESH_SQL)
    silver = expected_silver(sf001)
    expected = {**{name: ("curated", True, n) for name, n in curated},
                "bronze": ("stream", True, len(expected_bronze(sf001))),
                "silver": ("stream", True, len(silver)),
                "gold": ("stream", True, len(expected_gold(silver)))}
    assert status == expected
    overview = jobs.run_overview_query(spark, sf001).collect()[0]
    _, kpis = duckdb_rows(sf001, jobs.RUN_OVERVIEW_SQL)
    assert tuple(overview) == kpis[0]


def test_status_missing_and_empty(spark, scratch_dir):
    empty = os.path.join(scratch_dir, "empty")
    spark.createDataFrame([], "a int").write.parquet(empty)
    os.makedirs(os.path.join(scratch_dir, "no_files"))
    status = monitor.dataset_status(spark, [("e", "curated", empty), ("m", "curated", os.path.join(scratch_dir, "x")),
                                            ("n", "stream", os.path.join(scratch_dir, "no_files"))])
    got = {r.dataset: (r.available, r.row_count) for r in status.collect()}
    assert got == {"e": (True, 0), "m": (False, None), "n": (False, None)}
    overview = monitor.run_overview(status, load_report(spark, os.path.join(scratch_dir, "none"))).collect()[0]
    assert tuple(overview) == (False, None, None, False)


def test_synthesize_orders_laws(spark, odd):
    customers = spark.read.parquet(os.path.join(odd, "customer_feed.parquet"))
    products = spark.read.parquet(os.path.join(odd, "product_feed.parquet"))
    rows = synthesize_orders(spark, customers, products)
    got = sorted(_rows(rows))
    assert [r[0] for r in got] == list(range(1, 3001))
    cids = {r.customer_id for r in customers.collect()}
    pids = {r.product_id for r in products.collect()}
    assert all(r[1] in cids and r[2] in pids and 1 <= r[3] <= 5 for r in got)
    assert all(datetime.date(2025, 1, 1) <= r[4] <= datetime.date(2026, 4, 1) for r in got)
    assert all(v is not None for r in got for v in r)
    again = sorted(_rows(synthesize_orders(spark, customers.repartition(5), products.repartition(3))))
    assert again == got
    other = sorted(_rows(synthesize_orders(spark, customers, products, seed=7)))
    assert other != got
    assert {r[3] for r in got} == {1, 2, 3, 4, 5}
    assert len({r[4] for r in got}) > 100


def test_line_breaks_survive_csv(spark, scratch_dir):
    # Made-up categories with line breaks.
    texts = ["a\nb", "a\rb", "a\r\nb", "plain"]
    orders = spark.createDataFrame([(i, "p", t, 2.0, 1) for i, t in enumerate(texts)], ORDER_FEED)
    revenue = jobs.flat_orders_job(spark, orders, jobs.Warehouse(os.path.join(scratch_dir, "wh")))
    assert sorted(r.category for r in revenue.collect()) == sorted(texts)
    landing = os.path.join(scratch_dir, "csv")
    csv_sink(orders, landing)
    landed = ingest_feed(spark, "order_feed", landing, os.path.join(scratch_dir, "raw"), multi_line=True)
    assert sorted(r.category for r in landed.collect()) == sorted(texts)
