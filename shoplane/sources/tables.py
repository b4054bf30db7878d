"""Named tables kept as Parquet under one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

#: The shop's batch feeds, in the order a full landing processes them.
BATCH_FEEDS = ["order_feed", "order_lines", "customer_feed", "product_feed"]


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` (a Parquet file or folder) under ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))
