"""Sales by month, country and category, with every subtotal."""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplane.operators.rollups import priced_lines

DIMENSIONS = ["month", "country", "category"]

#: Sort orders in which each subset of the dimensions is the start of one, with the lengths of those starts.
ORDERS = [(("month", "category", "country"), (0, 1, 2, 3)), (("category", "country"), (1, 2)), (("country", "month"), (1, 2))]

#: Lines that a task sorts at a time.
LINES_PER_TASK = 500_000


def _left_out(kept: tuple[str, ...]) -> int:
    """The grouping id of the level that has the dimensions ``kept``."""
    return sum(1 << i for i, name in enumerate(reversed(DIMENSIONS)) if name not in kept)


def _with_firsts(sales: DataFrame, key: str) -> DataFrame:
    """Append ``{key}_firsts``: a bit for each level in which a row is the first of its ``key`` in its combination.

    Counts of a bit over any rows of its level are distinct keys, so they are taken
    without a copy of the rows for each level.  Rows without a key have no bit.
    """
    firsts = F.lit(0)
    for order, lengths in ORDERS:
        before = F.lag(F.struct(*order)).over(Window.partitionBy(key).orderBy(*order))
        sales = sales.withColumn("_before", before)
        for n in lengths:
            same = F.col("_before").isNotNull()
            for name in order[:n]:
                same = same & F.col("_before")[name].eqNullSafe(F.col(name))
            firsts = firsts + F.when(same | F.col(key).isNull(), 0).otherwise(1 << _left_out(order[:n]))
        sales = sales.withColumn(f"{key}_firsts", firsts).drop("_before")
        firsts = F.col(f"{key}_firsts")
    return sales


def _of_level(key: str) -> Column:
    """The count of distinct ``key`` that belongs to the level of a row of the cube."""
    return F.element_at(F.array(*[F.sum(f"{key}_{i}") for i in range(1 << len(DIMENSIONS))]), F.grouping_id().cast("int") + 1)


def sales_cube(orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Lines, orders, customers and revenue of enriched sales for each subset of the dimensions.

    ``level`` names the dimensions of a row, joined by commas, and is empty for the
    grand total; the others are null.  Null is also a value of its own in each
    dimension.  A customer listed several times repeats its lines, in the country of
    each listing.  Without order lines there is no row, not even a grand total.

    Lines move once to their customer and once to their order, where the first line of
    each combination is marked.  They are then totalled by the finest combinations, and
    only these totals are cubed.
    """
    tasks = max(1, ceil(orders.count() / LINES_PER_TASK))
    lines = priced_lines(orders, products).select("customer_id", "order_id", F.trunc("order_date", "month").alias("month"), "category", "total_price")
    listed = customers.groupBy("customer_id", "country").agg(F.count(F.lit(1)).alias("listings"))
    sales = lines.repartition(tasks, "customer_id").join(listed.hint("shuffle_hash"), "customer_id", "left")
    marked = _with_firsts(_with_firsts(sales, "customer_id").repartition(tasks, "order_id"), "order_id")
    times = F.coalesce(F.col("listings"), F.lit(1))
    cells = marked.groupBy(*DIMENSIONS).agg(
        F.sum(times).alias("_lines"), F.sum(F.col("total_price") * times).alias("_revenue"),
        *[F.count_if(F.col(f"{key}_firsts").bitwiseAND(F.lit(1 << i)) != 0).alias(f"{key}_{i}")
          for key in ("order_id", "customer_id") for i in range(1 << len(DIMENSIONS))])
    cube = cells.cube(*DIMENSIONS).agg(
        F.grouping_id().alias("_left_out"), F.sum("_lines").alias("order_lines"), _of_level("order_id").alias("orders"),
        _of_level("customer_id").alias("customers"), F.sum("_revenue").alias("total_revenue"))
    bits = {name: 1 << i for i, name in enumerate(reversed(DIMENSIONS))}
    level = F.concat_ws(",", *[F.when(F.col("_left_out").bitwiseAND(F.lit(bits[name])) == 0, name) for name in DIMENSIONS])
    return cube.select(level.alias("level"), *DIMENSIONS, "order_lines", "orders", "customers", "total_revenue")
