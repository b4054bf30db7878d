"""Plan properties: pruned and filtered scans, distributed top-k, no Python, skew splitting."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import conf
from shoplane.operators import joins
from shoplane.operators.joins import enrich_sales
from shoplane.plans import explore, lineage, quality, sales, stream


def executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def optimized_plan(df) -> str:
    """The formatted physical plan, with scan details (read schema, pushed filters) in full."""
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_customer_scan_reads_only_the_key(spark, sf001):
    plan = optimized_plan(sales.revenue_by_category(spark, sf001))
    assert "ReadSchema: struct<customer_id:bigint>" in plan or "struct<customer_id:bigint>" in plan


def test_explore_filter_reaches_product_scan_and_uses_top_k(spark, sf001):
    plan = optimized_plan(explore.explore(spark, sf001))
    assert "TakeOrderedAndProject" in plan
    assert "PushedFilters: [In(category, [Audio,Kitchen])" in plan or "In(category, [Audio,Kitchen])" in plan


def test_complete_rows_pushes_null_checks(spark, sf001):
    plan = optimized_plan(quality.complete_rows(spark, sf001))
    for c in ["order_id", "product", "category", "price", "quantity"]:
        assert f"IsNotNull({c})" in plan


PYTHON_NODES = ["BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF"]


@pytest.mark.parametrize("query", [
    sales.enriched_sales, sales.customer_metrics, sales.top_products_by_revenue, sales.approx_distinct_customers,
    quality.feed_duplicate_profile, quality.cast_rejects, quality.orphan_keys, explore.search_rows,
    explore.distinct_values, stream.decode_json, stream.bronze_parse_health, lineage.lineage_summary,
], ids=lambda q: q.__name__)
def test_no_python_evaluation(spark, sf001, query):
    plan = optimized_plan(query(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_hot_product_partition_is_split(spark):
    with conf(spark, **{"spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
                        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
                        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
                        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                        "spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        orders = spark.range(30000).select(
            F.col("id").alias("order_id"), (F.col("id") % 500).alias("customer_id"),
            F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id") % 1000).alias("product_id"),
            F.lit(1).alias("quantity"))
        customers = spark.range(500).select(F.col("id").alias("customer_id"), F.lit("n").alias("customer_name"))
        products = spark.range(1000).select(F.col("id").alias("product_id"), F.lit(2.0).alias("price"))
        df = enrich_sales(orders, customers, products)
        plan = executed_plan(df)
        assert "skew=true" in plan
        assert df.count() == 30000


@pytest.mark.parametrize("query", [
    sales.revenue_by_category, sales.product_metrics, sales.customer_metrics, sales.revenue_by_day,
    quality.reconcile_counts], ids=lambda q: q.__name__)
def test_lines_are_totalled_before_they_move_by_customer(spark, sf001, query):
    with conf(spark, **{"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = query(spark, sf001)._jdf.queryExecution().executedPlan().toString().splitlines()
    below = [plan[i + 1] for i, line in enumerate(plan) if "Exchange hashpartitioning(customer_id" in line]
    assert below
    assert all("HashAggregate" in line for line in below), below


def test_stored_lines_move_once_unless_products_are_many(spark, sf001, monkeypatch):
    tables = [spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("order_lines", "customer_feed", "product_feed")]
    expected = enrich_sales(*tables)
    with conf(spark, **{"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for limit, moves_by_product in [(joins.COPIED_BYTES, False), (0, True)]:
            monkeypatch.setattr(joins, "COPIED_BYTES", limit)
            stored = joins.enrich_stored_sales(*tables)
            plan = stored._jdf.queryExecution().executedPlan().toString()
            assert ("hashpartitioning(product_id" in plan) == moves_by_product
            assert stored.columns == expected.columns
            assert stored.exceptAll(expected).isEmpty() and expected.exceptAll(stored).isEmpty()


def test_products_are_totalled_without_a_row_for_each_buyer(spark, sf001):
    for query in (sales.product_metrics, sales.top_products_by_revenue, sales.revenue_by_category):
        plan = query(spark, sf001)._jdf.queryExecution().executedPlan().toString().splitlines()
        totals = [line for line in plan if "HashAggregate(keys=" in line]
        assert totals and not any("customer_id" in line and ("product" in line or "category" in line) for line in totals), totals


def test_cube_copies_no_order_lines(spark, sf001):
    plan = sales.sales_cube(spark, sf001)._jdf.queryExecution().executedPlan().toString().splitlines()
    copied = [plan[i + 1] for i, line in enumerate(plan) if "Expand" in line]
    assert len(copied) == 1 and "HashAggregate(keys=[month" in copied[0], plan
