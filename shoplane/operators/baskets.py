"""Products that are bought in the same order."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplane.session import shared_dir

#: Products of one order that a task pairs with as many others.
BLOCK = 500

#: Order lines, or pairs of products, that a task holds.
ROWS_PER_TASK = 1_000_000


def _tasks(rows: int) -> int:
    return max(1, ceil(rows / ROWS_PER_TASK))


def _pairs(baskets: DataFrame, sizes: DataFrame, largest: int, tasks: int) -> DataFrame:
    """``(product_a, product_b)``, once for every order that holds both, ``product_a`` being the smaller.

    The products of an order with more than a block of them are dealt into blocks, and
    each pair of blocks is paired on its own, so a very large order takes many tasks.
    """
    held = baskets.select("order_id", F.lit(0).alias("i"), F.lit(0).alias("j"), F.struct("product_id", F.lit(0).alias("block")).alias("product"))
    if largest > BLOCK:
        large = sizes.where(F.col("n") > BLOCK).select("order_id", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
        dealt = baskets.join(large.hint("shuffle_hash"), "order_id", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
        dealt = dealt.withColumn("block", F.pmod(F.xxhash64("product_id"), "blocks").cast("int"))
        other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
        held = dealt.select("order_id", "product_id", "block", other).select(
            "order_id", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"),
            F.struct("product_id", "block").alias("product")).repartition(tasks, "order_id", "i", "j")
    lists = held.groupBy("order_id", "i", "j").agg(F.sort_array(F.collect_list("product")).alias("products")).where(F.size("products") > 1)
    first = lists.select("i", "j", "products", F.posexplode("products").alias("at", "x"))
    both = first.select("i", "j", "x", F.explode(F.slice("products", F.col("at") + 2, F.size("products"))).alias("y"))
    return both.where("i = j or x.block != y.block").select(F.col("x.product_id").alias("product_a"), F.col("y.product_id").alias("product_b"))


def bought_together(lines: DataFrame) -> DataFrame:
    """``(product_a, product_b, orders_together, lift)`` for every two products that share an order.

    ``lift`` is how many times more often orders hold both than if products were
    bought independently.  An order holds a product once, however many of its lines
    name it; lines without an order or product don't count.

    Lines and pairs are dealt to as many tasks as their number asks for, so the memory
    of a task does not grow with them.
    """
    shared_dir(lines.sparkSession)
    tasks = _tasks(lines.count())
    named = lines.where("order_id is not null and product_id is not null").select("order_id", "product_id")
    saved = named.repartition(tasks, "order_id").distinct().checkpoint()
    baskets = saved.repartition(tasks, "order_id")
    sizes = baskets.groupBy("order_id").agg(F.count("*").alias("n"))
    orders, pairs, largest = sizes.agg(F.count("*"), F.sum(F.col("n") * (F.col("n") - 1) / 2), F.max("n")).first()
    holding = saved.groupBy("product_id").agg(F.count("*").cast("double").alias("n")).hint("shuffle_hash")
    counted = (_pairs(baskets, sizes, largest or 0, tasks).repartition(_tasks(pairs or 0), "product_a", "product_b")
               .groupBy("product_a", "product_b").agg(F.count("*").alias("orders_together")))
    both = (counted.join(holding.select(F.col("product_id").alias("product_a"), F.col("n").alias("a")), "product_a")
            .join(holding.select(F.col("product_id").alias("product_b"), F.col("n").alias("b")), "product_b"))
    return both.select("product_a", "product_b", "orders_together",
                       (F.col("orders_together") * F.lit(float(orders)) / (F.col("a") * F.col("b"))).alias("lift"))
