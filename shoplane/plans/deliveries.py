"""Enriched sales kept up to date by deliveries of order lines instead of rebuilds.

Enriched sales are stored by month.  A delivery adds its lines to the months they
belong to, late ones included, and replaces the revenue of just these months.  Its
data and the note that it was applied are published in one step, so applying it
again, or after a failure halfway, changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplane.operators.joins import enrich_stored_sales
from shoplane.plans.jobs import Warehouse
from shoplane.sources.snapshots import Snapshots, Version

SALES, REVENUE, DELIVERIES = "enriched_sales", "monthly_revenue", "deliveries"


def _part(date: str) -> Column:
    """The name of a month's part; rows without a date have their own."""
    return F.coalesce(F.trunc(date, "month").cast("string"), F.lit("undated")).alias("part")


def _folders(written: DataFrame, folder: str) -> dict[str, str]:
    """The folder of every month in ``written``; at most one row for each month reaches the driver."""
    return {row.part: f"{folder}/part={row.part}" for row in written.select("part").distinct().collect()}


def apply_delivery(spark: SparkSession, delivery: str, lines: DataFrame, customers: DataFrame, products: DataFrame,
                   warehouse: Warehouse) -> Version:
    """Add ``lines`` to the stored sales unless a delivery named ``delivery`` was applied before.

    Of two deliveries that are applied at the same time one fails and can be
    applied again.
    """
    store = warehouse.delivered
    base = store.current(spark)
    if delivery in base.datasets.get(DELIVERIES, {}):
        return base
    # Large months are written as several files and small ones as few.
    sales = enrich_stored_sales(lines.withColumn("part", _part("order_date")), customers, products, "part")
    folder = store.write(sales, base, SALES, "part")
    sales = spark.read.schema("part string, order_date date, total_price double").parquet(f"{store.root}/{folder}")
    added = sales.groupBy("part").agg(
        F.first(F.trunc("order_date", "month")).alias("month"), F.count("*").alias("total_rows"), F.sum("total_price").alias("total_revenue"))
    added_folder = store.write(added, base, DELIVERIES)
    added = spark.read.parquet(f"{store.root}/{added_folder}")
    new = _folders(added, folder)
    before = store.read(spark, REVENUE, base, parts=list(new))
    totals = added.drop("part") if before is None else added.drop("part").unionByName(before)
    totals = totals.groupBy("month").agg(F.sum("total_rows").alias("total_rows"), F.sum("total_revenue").alias("total_revenue"))
    revenue_folder = store.write(totals.withColumn("part", _part("month")), base, REVENUE, "part")
    stored = base.datasets.get(SALES, {})
    return store.publish(spark, base, {
        SALES: {**stored, **{part: [*stored.get(part, []), path] for part, path in new.items()}},
        REVENUE: {**base.datasets.get(REVENUE, {}), **{part: [f"{revenue_folder}/part={part}"] for part in new}},
        DELIVERIES: {**base.datasets.get(DELIVERIES, {}), delivery: [added_folder]}}, delivery)


def merge_months(spark: SparkSession, warehouse: Warehouse, most: int = 32) -> list[str]:
    """Rewrite each month that more than ``most`` deliveries have added to as one; returns their names.

    Keeps the number of small files bounded.  Readers of earlier versions aren't disturbed.
    """
    store = warehouse.delivered
    base = store.current(spark)
    stored = base.datasets.get(SALES, {})
    parts = sorted(part for part, folders in stored.items() if len(folders) > most)
    if parts:
        sales = store.read(spark, SALES, base, parts).withColumn("part", _part("order_date"))
        folder = store.write(sales.hint("rebalance", "part"), base, SALES, "part")
        store.publish(spark, base, {SALES: {**stored, **{part: [f"{folder}/part={part}"] for part in parts}}}, "merge_months")
    return parts


def monthly_revenue(spark: SparkSession, warehouse: Warehouse, delivery: str) -> DataFrame:
    """``(month, added_rows, total_rows, total_revenue)`` as stored, with the rows that ``delivery`` added."""
    store = warehouse.delivered
    version = store.current(spark)
    added = store.read(spark, DELIVERIES, version, [delivery]).select(
        F.col("month").alias("changed"), F.col("total_rows").alias("added_rows"))
    totals = store.read(spark, REVENUE, version)
    return totals.join(added, F.col("month").eqNullSafe(F.col("changed")), "left").select(
        "month", F.coalesce("added_rows", F.lit(0)).alias("added_rows"), "total_rows", "total_revenue")
