"""Synthetic keyed orders drawn from the customer and product feeds."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplane.functions.ordering import number_rows, sort_key

#: The generator's defaults: rows, seed, quantity range and order-date range.
DEFAULT_ROWS = 3000
DEFAULT_SEED = 42
QUANTITY_RANGE = (1, 5)
DATE_RANGE = (datetime.date(2025, 1, 1), datetime.date(2026, 4, 1))


def _draw(seed: int, tag: str, n: int):
    """A uniform integer in 0..n-1 from a hash of (seed, tag, order_id).

    Draws depend only on their inputs, never on partitioning or task order.
    """
    return F.pmod(F.xxhash64(F.lit(seed), F.lit(tag), F.col("order_id")), F.lit(n))


def _indexed(rows: DataFrame, key: str, name: str) -> DataFrame:
    """Rows of a dimension numbered 0..R-1 in key order, without a single-task numbering.

    Rows with the same key are interchangeable for drawing, so key order is
    a complete order and the numbering does not depend on partitioning.
    """
    index = f"_{name}_index"
    return number_rows(rows.select(key), [sort_key(key)], position=index).select(
        (F.col(index) - 1).alias(index), F.col(key).alias(name))


def synthesize_orders(spark: SparkSession, customers: DataFrame, products: DataFrame,
                      n: int = DEFAULT_ROWS, seed: int = DEFAULT_SEED) -> DataFrame:
    """``n`` keyed order lines with ids 1..n drawn from the two feeds.

    ``customer_id`` and ``product_id`` are drawn uniformly from the feeds'
    rows with replacement (an id listed twice is twice as likely); quantity is
    uniform on 1..5 and the order date uniform over the date range, both ends
    included.  Each feed is numbered once and joined to the draws by index.
    """
    customer_index = _indexed(customers.where(F.col("customer_id").isNotNull()), "customer_id", "customer_id")
    product_index = _indexed(products.where(F.col("product_id").isNotNull()), "product_id", "product_id")
    n_customers = customer_index.count()
    n_products = product_index.count()
    if n_customers == 0 or n_products == 0:
        raise ValueError("both feeds need at least one row to draw from")
    low, high = QUANTITY_RANGE
    first, last = DATE_RANGE
    days = (last - first).days + 1
    draws = spark.range(1, n + 1).select(F.col("id").alias("order_id")).select(
        "order_id",
        _draw(seed, "customer", n_customers).alias("_customer_id_index"),
        _draw(seed, "product", n_products).alias("_product_id_index"),
        (F.lit(low) + _draw(seed, "quantity", high - low + 1)).cast("int").alias("quantity"),
        F.date_add(F.lit(first), _draw(seed, "date", days).cast("int")).alias("order_date"))
    joined = draws.join(customer_index, "_customer_id_index").join(product_index, "_product_id_index")
    return joined.select("order_id", "customer_id", "product_id", "quantity", "order_date")
