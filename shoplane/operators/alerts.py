"""Days on which a feed departs from what was usual."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Calendar days that today is compared with, and how many standard deviations are still usual.
USUAL_DAYS = 28
USUAL_SPREAD = 3

_METRICS = ["lines", "incomplete", "unknown"]


def _daily_totals(orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Order lines, incomplete ones and ones with an unknown customer or product, for each day with any."""
    known = lambda feed, key: feed.select(F.col(key).alias(f"known_{key}")).distinct()
    missing = reduce(Column.__or__, [F.col(c).isNull() for c in ("order_id", "customer_id", "product_id", "quantity")])
    dated = orders.where("order_date is not null").withColumn("incomplete", missing)
    # Lines are totalled per day and customer before the second join moves them.
    totals = dated.join(known(products, "product_id"), F.col("product_id") == F.col("known_product_id"), "left").groupBy(
        F.col("order_date").alias("day"), "customer_id", "incomplete",
        (F.col("product_id").isNotNull() & F.col("known_product_id").isNull()).alias("unknown")).agg(F.count("*").alias("n"))
    totals = totals.join(known(customers, "customer_id"), F.col("customer_id") == F.col("known_customer_id"), "left")
    unknown = F.col("unknown") | (F.col("customer_id").isNotNull() & F.col("known_customer_id").isNull())
    return totals.groupBy("day").agg(F.sum("n").alias("lines"), F.sum(F.when(F.col("incomplete"), F.col("n"))).alias("incomplete"),
                                     F.sum(F.when(unknown, F.col("n"))).alias("unknown"))


def quality_alerts(orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """``(day, metric, value, usual, alert)`` for every calendar day from the first to the last order date.

    ``lines`` counts the day's order lines, ``incomplete`` those with a missing value
    and ``unknown`` those whose customer or product isn't listed.  ``usual`` is the
    mean of the 28 days before, null until there are as many; a day that is more than
    three standard deviations away from it is an alert.  Days without lines count as
    zero.
    """
    totals = _daily_totals(orders, customers, products)
    span = orders.agg(F.min("order_date").alias("first"), F.max("order_date").alias("last")).where("first is not null")
    calendar = span.select(F.explode(F.sequence("first", "last")).alias("day"))
    values = calendar.join(totals, "day", "left").fillna(0, _METRICS).unpivot("day", _METRICS, "metric", "value")
    # Only daily totals reach the window.
    before = Window.partitionBy("metric").orderBy("day").rowsBetween(-USUAL_DAYS, -1)
    compared = values.withColumns({"mean": F.avg("value").over(before), "spread": F.stddev_pop("value").over(before),
                                   "full": F.count("*").over(before) == USUAL_DAYS})
    return compared.select("day", "metric", "value", F.when(F.col("full"), F.col("mean")).alias("usual"),
                           (F.col("full") & (F.abs(F.col("value") - F.col("mean")) > USUAL_SPREAD * F.col("spread"))).alias("alert"))
