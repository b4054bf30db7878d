"""Totals of the enriched sales fact, taken without building it.

In the enriched fact a customer listed k times repeats each of that customer's
lines k times.  These rollups reach the same totals without moving lines by
customer: either the few customers listed twice or more are copied to the lines,
or lines are totalled per customer first, partially in each task, and only the
totals are joined and multiplied by k.  A customer with very many lines, or the
lines without a customer, thus send one row per task and group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplane.functions.pricing import with_total_price
from shoplane.operators.joins import join_products


#: Up to this many customers listed twice or more are copied to every executor.
COPIED_LISTINGS = 2_000_000


def priced_lines(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Order lines with their product's attributes and ``total_price``."""
    return with_total_price(join_products(orders, products))


def repeated_listings(dimension: DataFrame, key: str) -> DataFrame:
    """``(key, listings)`` of the keys that ``dimension`` lists twice or more."""
    return dimension.groupBy(key).agg(F.count(F.lit(1)).alias("listings")).where(F.col("listings") > 1)


def sales_totals(orders: DataFrame, customers: DataFrame, products: DataFrame, by: list[str]) -> DataFrame:
    """``order_lines``, ``units_sold`` and ``total_revenue`` of enriched sales per group of ``by``.

    ``by`` names columns of ``orders`` or ``products``; null is a group of its own.
    For columns of products alone, lines are totalled per product before they get its
    columns, so a task holds a short row for each product and none for each buyer.
    Sales, returns and zeros are totalled apart, as an infinite price tells them apart.
    """
    of_lines = [name for name in by if name in orders.columns]
    repeated = repeated_listings(customers, "customer_id")
    repeated = repeated.hint("broadcast" if repeated.count() <= COPIED_LISTINGS else "shuffle_hash")
    times = F.coalesce(F.col("listings"), F.lit(1))
    lines = (orders.select("customer_id", "product_id", "quantity", *of_lines).join(repeated, "customer_id", "left")
             .select("product_id", *of_lines, times.alias("_lines"), (F.col("quantity").cast("bigint") * times).alias("quantity")))
    if not of_lines:
        lines = (lines.groupBy("product_id", F.signum("quantity").alias("_sign"))
                 .agg(F.sum("_lines").alias("_lines"), F.sum("quantity").alias("quantity")).drop("_sign"))
    return priced_lines(lines, products).groupBy(*by).agg(
        F.sum("_lines").alias("order_lines"), F.sum("quantity").alias("units_sold"), F.sum("total_price").alias("total_revenue"))


def customer_totals(priced: DataFrame, customers: DataFrame) -> DataFrame:
    """The customer metrics of enriched sales: lines, spend and mean line value per id and name."""
    per_customer = priced.groupBy("customer_id").agg(
        F.count("order_id").alias("_orders"), F.sum("total_price").alias("_spend"),
        F.avg("total_price").alias("avg_order_value"))
    listed = customers.groupBy("customer_id", "customer_name").agg(F.count(F.lit(1)).alias("listings"))
    times = F.coalesce(F.col("listings"), F.lit(1))
    return per_customer.join(listed, "customer_id", "left").select(
        "customer_id", "customer_name", (F.col("_orders") * times).alias("total_orders"),
        (F.col("_spend") * times).alias("total_spend"), "avg_order_value")


def enriched_count(orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """One row, ``row_count``: how many rows enriched sales has, without building it."""
    times = F.coalesce(F.col("listings"), F.lit(1))
    per_customer = (orders.select("customer_id", "product_id")
                    .join(repeated_listings(products, "product_id"), "product_id", "left")
                    .groupBy("customer_id").agg(F.sum(times).alias("_lines")))
    return (per_customer.join(repeated_listings(customers, "customer_id"), "customer_id", "left")
            .agg(F.coalesce(F.sum(F.col("_lines") * times), F.lit(0)).alias("row_count")))
