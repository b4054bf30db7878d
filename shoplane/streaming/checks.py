"""Checks over the order topic and the stream layers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplane.functions.codec import ORDER_FIELDS, field_types
from shoplane.operators import quality
from shoplane.schemas import COMPLETE_ORDER_COLUMNS, ORDER_FEED
from shoplane.streaming.medallion import bronze_rows, gold_rows

#: Largest relative difference between stream and batch totals that still agrees.
AGREEMENT_TOLERANCE = 1e-9


def parse_health(messages: DataFrame) -> DataFrame:
    """One row: messages, unparsed (five fields null), partial, complete (six present)."""
    bronze = bronze_rows(messages)
    unparsed = F.lit(True)
    for f in ORDER_FIELDS:
        unparsed = unparsed & F.col(f).isNull()
    complete = F.lit(True)
    for f in COMPLETE_ORDER_COLUMNS:
        complete = complete & F.col(f).isNotNull()
    counts = bronze.agg(F.count(F.lit(1)).alias("messages"), F.count_if(unparsed).alias("unparsed"),
                        F.count_if(complete).alias("complete"))
    return counts.select("messages", "unparsed",
                         (F.col("messages") - F.col("unparsed") - F.col("complete")).alias("partial"), "complete")


def duplicate_messages(messages: DataFrame, value: str = "value") -> DataFrame:
    """One row: payloads delivered at two or more offsets, and the surplus messages.

    Payloads are compared byte for byte; the grouped count is pre-aggregated
    per task, so a payload retried many times costs one row per task.
    """
    per_value = (messages.where(F.col(value).isNotNull()).groupBy(value)
                 .agg(F.count(F.lit(1)).alias("_n")))
    totals = per_value.agg(F.count_if(F.col("_n") >= 2).alias("repeated_values"),
                           F.coalesce(F.sum("_n"), F.lit(0)).alias("_messages"),
                           F.count(F.lit(1)).alias("_values"))
    return totals.select("repeated_values", (F.col("_messages") - F.col("_values")).alias("surplus_messages"))


def gold_vs_batch(gold: DataFrame, silver: DataFrame) -> DataFrame:
    """Stream gold totals against a batch revenue rollup of the same silver rows.

    One row per category on either side; ``agree`` is true when both totals are
    null, or both present and equal within :data:`AGREEMENT_TOLERANCE`.
    """
    batch = gold_rows(silver).select(F.col("category").alias("_b_category"),
                                     F.col("total_revenue").alias("batch_revenue"))
    stream = gold.select(F.col("category").alias("_s_category"), F.col("total_revenue").alias("stream_revenue"))
    joined = stream.join(batch, stream["_s_category"].eqNullSafe(batch["_b_category"]), "full")
    s, b = F.col("stream_revenue"), F.col("batch_revenue")
    close = (s == b) | (F.abs(s - b) <= F.lit(AGREEMENT_TOLERANCE) * F.greatest(F.abs(s), F.abs(b)))
    agree = (s.isNull() & b.isNull()) | (s.isNotNull() & b.isNotNull() & F.coalesce(close, F.lit(False)))
    return joined.select(F.coalesce("_s_category", "_b_category").alias("category"), "stream_revenue",
                         "batch_revenue", agree.alias("agree"))


def stream_quality_report(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Null counts and repeated order ids in bronze, and bronze-to-silver reconciliation."""
    report = quality.quality_report(bronze, quality.row_count(silver), COMPLETE_ORDER_COLUMNS, COMPLETE_ORDER_COLUMNS, ["order_id"])
    return report.select("null_check", "duplicate_count", "reconciliation")


def offset_gaps(messages: DataFrame) -> DataFrame:
    """Per topic partition: first and last offset, distinct offsets seen, and offsets missing between."""
    return (messages.groupBy("topic", "partition")
            .agg(F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
                 F.count_distinct("offset").alias("offsets_seen"))
            .withColumn("missing", F.col("last_offset") - F.col("first_offset") + 1 - F.col("offsets_seen")))


def field_drift(messages: DataFrame) -> DataFrame:
    """Which fields order messages hold in which JSON type, how often, and since when.

    One row per ``field`` and ``json_type`` over all payloads that are one JSON object,
    with ``expected`` telling whether producers should send it so; expected fields that
    a message lacks count as ``missing``.  Field names are compared exactly.
    """
    kinds = {f.name: "string" if f.dataType.simpleString() == "string" else "number" for f in ORDER_FEED.fields}
    expected = F.struct("field", "json_type").isin(*[F.struct(F.lit(f).alias("field"), F.lit(k).alias("json_type")) for f, k in kinds.items()])
    return (messages.select("timestamp", F.inline(field_types("value", list(kinds))))
            .groupBy("field", "json_type").agg(F.count(F.lit(1)).alias("messages"), F.min("timestamp").alias("first_seen"),
                                               F.max("timestamp").alias("last_seen"))
            .select("field", "json_type", expected.alias("expected"), "messages", "first_seen", "last_seen"))
