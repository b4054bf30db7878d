"""The command line runs named queries and jobs; sizing settings scale with input."""

from __future__ import annotations

import os

from shoplane.__main__ import main, named_query
from shoplane.plans import jobs, quality
from shoplane.session import cluster_conf


def test_named_query_prefers_runner():
    assert named_query("flat_orders_job") is jobs.flat_orders_job_query
    assert named_query("null_counts") is quality.null_counts


def test_query_writes_result(spark, sf001, scratch_dir):
    out = os.path.join(scratch_dir, "nulls")
    main(["query", "null_counts", "--tables", sf001, "--out", out])
    assert {r.column_name for r in spark.read.parquet(out).collect()} == {
        "order_id", "customer_id", "product_id", "quantity"}


def test_refresh_command(spark, sf001, scratch_dir):
    main(["refresh", "--tables", sf001, "--out", scratch_dir])
    assert jobs.Warehouse(scratch_dir).curated(spark, "revenue_by_category").count() > 0


def test_cluster_conf_scales():
    small = cluster_conf(10 * 1024 ** 2, 64)
    big = cluster_conf(100 * 1024 ** 4, 8000)
    assert small["spark.sql.shuffle.partitions"] == "64"
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * 1024 ** 4 // (256 * 1024 ** 2)
    assert big["spark.sql.adaptive.enabled"] == "true"
