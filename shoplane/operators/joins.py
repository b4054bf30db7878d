"""Enrichment joins of order lines with the customer and product dimensions.

Joins are left equi-joins written plainly; Spark chooses the strategy.  With
adaptive execution a dimension is broadcast only once its shuffle output has
been measured below the adaptive threshold, otherwise both sides are
hash-partitioned on the key and sort-merge joined.  A product holding a large
share of the lines makes one join partition hot; adaptive skew handling splits
the order-line side of that partition and replicates the matching dimension
rows, which is valid for a left join because the order lines are the
preserved side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplane.functions.pricing import with_total_price


#: Up to this size in memory, products are copied to every executor when all order lines are stored.
COPIED_BYTES = 320 * 1024 * 1024


def _check_shared_columns(left: DataFrame, right: DataFrame, key: str) -> None:
    shared = sorted((set(left.columns) & set(right.columns)) - {key})
    if shared:
        raise ValueError(f"columns on both sides of the {key} join: {shared}; rename them first")


def join_dimension(facts: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Left equi-join on ``key``; the key column comes first.

    Every fact row is kept: a row without a match gets null dimension columns,
    a null key never matches, and a key listed k times in the dimension
    multiplies its fact rows by k.
    """
    _check_shared_columns(facts, dimension, key)
    return facts.join(dimension, on=key, how="left")


def join_customers(orders: DataFrame, customers: DataFrame, key: str = "customer_id") -> DataFrame:
    """Attach customer attributes to every order line."""
    return join_dimension(orders, customers, key)


def join_products(orders: DataFrame, products: DataFrame, key: str = "product_id") -> DataFrame:
    """Attach product name, category and price to every order line."""
    return join_dimension(orders, products, key)


def enrich_sales(orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """The enriched sales fact: orders with customers and products, priced per line.

    Columns: product_id, customer_id, the other order columns, the customer
    columns, the product columns, then total_price = price * quantity.

    The two left joins commute (their keys are independent and each multiplies
    rows by its own matches), so products are joined first: a filter on a
    product column (a category, say) then shrinks the order lines before the
    customer join shuffles them, and a small filtered product side can be
    broadcast after adaptive execution measures it.
    """
    return _priced(join_customers(join_products(orders, products), customers), orders, customers, products)


def _priced(joined: DataFrame, orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    order_cols = [c for c in orders.columns if c not in ("product_id", "customer_id")]
    customer_cols = [c for c in customers.columns if c != "customer_id"]
    product_cols = [c for c in products.columns if c != "product_id"]
    ordered = joined.select("product_id", "customer_id", *order_cols, *customer_cols, *product_cols)
    return with_total_price(ordered)


def _copied(products: DataFrame) -> bool:
    """Whether products, at their text's length and 64 bytes a row, stay within :data:`COPIED_BYTES`."""
    size = products.agg(F.sum(F.octet_length(F.to_csv(F.struct("*"))) + 64)).first()[0]
    return (size or 0) <= COPIED_BYTES


def enrich_stored_sales(orders: DataFrame, customers: DataFrame, products: DataFrame, part: str | None = None) -> DataFrame:
    """The rows of :func:`enrich_sales`, for jobs that write them all.

    Nothing is filtered here, so what counts is how much moves with each line.  Lines
    move to their customers while they are narrow, and products are copied to them,
    unless there are too many products for that.  With ``part``, a column of
    ``orders``, rows are also gathered by it, large parts in several tasks, before
    they get their product's columns.
    """
    gathered = lambda df: df.hint("rebalance", part) if part else df
    if _copied(products):
        return _priced(join_products(gathered(join_customers(orders, customers)), F.broadcast(products)), orders, customers, products)
    return gathered(enrich_sales(orders, customers, products))
