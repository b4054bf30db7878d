"""Connected components over a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplane.session import shared_dir


def _minimum_star(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Point the neighbours of every node ``u`` at the smallest node around ``u``.

    With ``larger_only`` (large star) only neighbours above ``u`` move, otherwise
    (small star) ``u`` and its neighbours below it do.
    """
    if larger_only:
        around = edges.unionAll(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    else:
        around = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    # Stored, so that Spark can split the links of a node that has very many.
    centre = around.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")).checkpoint()
    moved = around.join(centre, "u")
    if larger_only:
        moved = moved.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        moved = moved.select(F.col("v").alias("u"), F.col("m").alias("v")).unionAll(
            centre.select("u", F.col("m").alias("v")))
    return moved.where("u <> v").distinct()


def component_roots(edges: DataFrame) -> DataFrame:
    """``(u, v)`` links of bigint nodes -> ``(node, root)``, root the smallest node reachable.

    Alternates large-star and small-star steps until nothing moves, which takes
    a number of steps logarithmic in the size of a component.  The minimum
    around a node is aggregated before the shuffle, so a node with very many
    links costs one row per task; every step is checkpointed to the shared
    folder.  Roots themselves and nodes without links have no row.
    """
    shared_dir(edges.sparkSession)
    edges = edges.select("u", "v").where("u <> v").distinct().checkpoint()
    before = None
    while True:
        edges = _minimum_star(_minimum_star(edges, True), False).checkpoint()
        now = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
        if now == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        before = now
