"""Running totals within groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplane.session import shared_dir


def running_totals(rows: DataFrame, group: str, order: list[Column], totals: dict[str, Column]) -> DataFrame:
    """``rows`` with the totals of each row and those before it in its group, as new columns.

    The rows are range-partitioned by group and order, so a group that holds much of
    the table is spread over many tasks; each of them totals its slice, and the totals
    of the slices before it (one row for each slice) are added.
    """
    shared_dir(rows.sparkSession)
    values = {name: f"_{name}" for name in totals}
    sliced = rows.withColumns({values[n]: total for n, total in totals.items()}).repartitionByRange(group, *order).withColumn(
        "_slice", F.spark_partition_id()).checkpoint()
    so_far = Window.partitionBy("_slice", group).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy(group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    sums = sliced.groupBy("_slice", group).agg(*[F.sum(v).alias(v) for v in values.values()]).select(
        "_slice", group, *[F.sum(v).over(earlier).alias(f"{v}_before") for v in values.values()])
    within = sliced.withColumns({v: F.sum(v).over(so_far) for v in values.values()})
    found = within.join(sums, ["_slice", group])
    return found.select(*rows.columns, *[
        F.when(F.col(f"{v}_before").isNull(), F.col(v)).otherwise(F.col(v) + F.col(f"{v}_before")).alias(n)
        for n, v in values.items()])
