"""Sales marts: revenue by category, customer and product metrics, top lists.

All marts are grouped aggregates with decomposable functions (count, sum,
avg, sketches), so Spark aggregates partially before the shuffle: a hot
category or product sends one partial row per task, not its lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplane.functions.ordering import sort_key, top_rows
from shoplane.functions.pricing import total_price


#: White space at either end, as Unicode defines it.
OUTER_SPACE = r"(?U)^\s+|\s+$"


def revenue_by_category(sales: DataFrame, category: str = "category",
                        amount: str = "total_price") -> DataFrame:
    """Revenue per category as stored (null is a group); null when no line has a total."""
    return sales.groupBy(category).agg(F.sum(amount).alias("total_revenue"))


def merge_spellings(revenue: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue per category, merging those equal but for case and white space at both ends.

    A merged category takes its most frequent spelling in ``products``, and
    among equals the first in code point order.  Null stays a category.
    """
    trimmed = F.regexp_replace("category", OUTER_SPACE, "")
    spellings = (products.groupBy(trimmed.alias("category")).agg(F.count(F.lit(1)).alias("rows"))
                 .groupBy(F.lower("category").alias("same"))
                 .agg(F.min_by("category", F.struct(-F.col("rows"), F.col("category"))).alias("category")))
    merged = revenue.groupBy(F.lower(trimmed).alias("same")).agg(F.sum("total_revenue").alias("total_revenue"))
    return (merged.join(spellings.where(F.col("same").isNotNull()), "same", "left")
            .select(F.coalesce("category", "same").alias("category"), "total_revenue"))


def revenue_by_category_flat(orders: DataFrame) -> DataFrame:
    """Revenue per category straight from flat order lines (price * quantity)."""
    return orders.groupBy("category").agg(F.sum(total_price()).alias("total_revenue"))


def customer_metrics(sales: DataFrame) -> DataFrame:
    """Order lines, spend and mean line value per (customer_id, customer_name).

    ``total_orders`` counts lines with an order id, not distinct orders; the
    mean skips null totals, so it need not equal spend / orders.
    """
    return sales.groupBy("customer_id", "customer_name").agg(
        F.count("order_id").alias("total_orders"),
        F.sum("total_price").alias("total_spend"),
        F.avg("total_price").alias("avg_order_value"))


def product_metrics(sales: DataFrame, name: str = "product_name", category: str = "category",
                    amount: str | None = "total_price") -> DataFrame:
    """Units and revenue per (product name, category); ids sharing both merge.

    ``amount=None`` prices each line from ``price * quantity`` (flat feeds).
    """
    revenue = F.col(amount) if amount else total_price()
    return sales.groupBy(name, category).agg(
        F.sum(F.col("quantity").cast("bigint")).alias("units_sold"),
        F.sum(revenue).alias("total_revenue"))


#: Decimal places money totals are ranked at.  Sums of doubles carry rounding
#: noise far below a cent that depends on summation order; ranking on totals
#: rounded to micro-units makes totals equal in exact arithmetic tie, so the
#: tie-breakers decide and the ranking does not depend on partitioning.
RANKING_DECIMALS = 6


def money_rank_key(column: str) -> Column:
    """Descending, nulls last, NaN first, on the total rounded for ranking."""
    return F.round(F.col(column), RANKING_DECIMALS).desc_nulls_last()


def top_customers_by_spend(metrics: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` customers with the highest spend (NaN first, nulls last)."""
    order = [money_rank_key("total_spend"), sort_key("customer_id"), sort_key("customer_name")]
    return top_rows(metrics, order, n, position="rank")


def top_products_by_revenue(metrics: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` (product name, category) pairs with the highest revenue."""
    order = [money_rank_key("total_revenue"), sort_key("product_name"), sort_key("category")]
    return top_rows(metrics, order, n, position="rank")


def approx_distinct_customers(sales: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct buying customers per category, from mergeable HLL sketches.

    Each task builds a sketch per category and only sketches are shuffled, so a
    hot category costs no more than a cold one.  With ``lg_config_k = 14`` the
    relative standard error is under 1 %, and small groups are held as exact
    coupon lists, so counts under a few hundred come back exact.
    """
    return sales.groupBy("category").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_config_k)).cast("bigint")
        .alias("approx_customers"))


def repeat_customers(lines: DataFrame) -> DataFrame:
    """Customers who ordered on two or more distinct days, with their first and last day.

    ``avg_days_between`` is the mean gap between consecutive order days,
    (last - first) / (order_days - 1).  Distinct days are counted with a
    two-step aggregation, so a customer with many lines costs one row per day.
    """
    dated = lines.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
    per_customer = dated.groupBy("customer_id").agg(
        F.count_distinct("order_date").alias("order_days"),
        F.min("order_date").alias("first_order"), F.max("order_date").alias("last_order"))
    return (per_customer.where(F.col("order_days") >= 2)
            .withColumn("avg_days_between",
                        F.datediff("last_order", "first_order") / (F.col("order_days") - 1)))
