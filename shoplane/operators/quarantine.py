"""Order lines that can't be trusted, and why."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Copies of one row that a task writes before the next ones go elsewhere.
COPIES_TOGETHER = 10_000

_LINE = ["order_id", "customer_id", "product_id", "quantity", "order_date"]


def _single_prices(products: DataFrame) -> DataFrame:
    """The lowest and highest price of every listed product; missing and NaN prices don't count."""
    price = F.when(~F.isnan("price"), F.col("price"))
    return products.groupBy(F.col("product_id").alias("listed")).agg(F.min(price).alias("low"), F.max(price).alias("high"))


def judged_lines(orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Every order line with ``total_price`` and the ``reasons`` for which it can't be published.

    Reasons are ``missing_value``, ``no_price``, ``price_conflict``,
    ``repeated_row`` (all but one of identical rows), ``unknown_customer`` and
    ``unknown_product``; a trustworthy line has none.  The price is the product's only
    one, so a product or customer that is listed several times adds no rows.

    Identical rows are counted and judged as one, then written out again, so a row
    that is repeated very often is never gathered in one task.
    """
    lines = orders.groupBy(*_LINE).agg(F.count("*").alias("copies"))
    buyers = customers.select(F.col("customer_id").alias("buyer")).distinct()
    joined = (lines.join(_single_prices(products), F.col("product_id") == F.col("listed"), "left")
              .join(buyers, F.col("customer_id") == F.col("buyer"), "left"))
    found = {
        "missing_value": reduce(Column.__or__, [F.col(c).isNull() for c in _LINE]),
        "no_price": F.col("listed").isNotNull() & F.col("low").isNull(),
        "price_conflict": F.col("low") < F.col("high"),
        "repeated_row": F.col("copy") > 0,
        "unknown_customer": F.col("customer_id").isNotNull() & F.col("buyer").isNull(),
        "unknown_product": F.col("product_id").isNotNull() & F.col("listed").isNull(),
    }
    runs = joined.withColumn("first", F.explode(F.sequence(F.lit(0).cast("long"), F.col("copies") - 1, F.lit(COPIES_TOGETHER).cast("long"))))
    last = F.least(F.col("first") + COPIES_TOGETHER, F.col("copies")) - 1
    rows = runs.hint("rebalance").withColumn("copy", F.explode(F.sequence("first", last)))
    price = F.when(F.col("low") == F.col("high"), F.col("low"))
    return rows.select(*_LINE, (price * F.col("quantity")).alias("total_price"),
                       F.array_compact(F.array(*[F.when(test, F.lit(reason)) for reason, test in found.items()])).alias("reasons"))
