"""Sort orders and row numbering that scale past one partition.

Spark compares strings by their UTF-8 bytes, which is code point order, and
ranks NaN above every number; so the orders here need no custom comparator.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from shoplane.session import shared_dir

_PARTITION_SHIFT = 33  # monotonically_increasing_id keeps the partition index above bit 33


def sort_key(column: str, descending: bool = False) -> Column:
    """One sort key with nulls last in both directions."""
    return F.col(column).desc_nulls_last() if descending else F.col(column).asc_nulls_last()


def sort_keys(df: DataFrame, column: str, descending: bool = True,
              tie_breakers: list[str] | None = None) -> list[Column]:
    """Sort on ``column`` then break ties on the other orderable columns, ascending.

    Without explicit tie breakers every other column that Spark can order is
    used, in column order, so the result does not depend on partitioning.
    """
    if tie_breakers is None:
        tie_breakers = [f.name for f in df.schema.fields
                        if f.name != column and _orderable(f.dataType)]
    return [sort_key(column, descending)] + [sort_key(c) for c in tie_breakers]


def _orderable(dtype) -> bool:
    return not isinstance(dtype, MapType)


def top_rows(df: DataFrame, order: list[Column], n: int, position: str = "position",
             position_type: str = "int") -> DataFrame:
    """The first ``n`` rows in ``order`` with ``position`` 1..n.

    ``orderBy().limit()`` plans as a distributed top-k (each task keeps its
    best ``n``), so only ``n`` rows per task ever move; numbering then runs
    over at most ``n`` rows.
    """
    head = df.orderBy(*order).limit(n)
    numbered = head.withColumn(position, F.row_number().over(Window.orderBy(*order)).cast(position_type))
    return numbered.select(position, *df.columns)


def number_rows(df: DataFrame, order: list[Column], position: str = "position",
                position_type: str = "bigint") -> DataFrame:
    """Every row of ``df`` with its 1-based ``position`` in ``order``.

    A global ``row_number()`` would pull all rows into one task.  Instead the
    rows are range-partitioned and sorted by Spark, tagged with a per-partition
    sequence, and saved with a reliable checkpoint in the shared folder so the
    tags survive executor loss and are computed once.  Per-partition counts (one
    row per partition, a bounded table) give each partition's offset.
    """
    shared_dir(df.sparkSession)
    tagged = df.orderBy(*order).withColumn("_row_tag", F.monotonically_increasing_id())
    tagged = tagged.checkpoint(eager=True)
    part = F.shiftright(F.col("_row_tag"), _PARTITION_SHIFT)
    counts = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    offsets = counts.select(
        "_part",
        (F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, 0))
         - F.col("_rows")).alias("_offset"))
    within = F.col("_row_tag").bitwiseAND(F.lit((1 << _PARTITION_SHIFT) - 1))
    numbered = (tagged.join(F.broadcast(offsets), part == F.col("_part"))
                .withColumn(position, (F.col("_offset") + within + 1).cast(position_type)))
    return numbered.select(position, *df.columns)
