"""Live revenue per hour and category, each message counted once.

A message that is sent again has the same value.  The state store keeps the hours in
which every value was sent; when one arrives that is earlier than those before, its
line moves from the hour it was counted in to the right one.  Changes of each
micro-batch are added to the stored totals, which are replaced in one step together
with the number of the batch, so a batch that is repeated after a stop isn't added
twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplane.functions.codec import with_decoded_orders
from shoplane.functions.pricing import with_total_price
from shoplane.operators.quality import complete_rows
from shoplane.schemas import COMPLETE_ORDER_COLUMNS
from shoplane.sources.snapshots import WHOLE
from shoplane.streaming.medallion import DEFAULT_TRIGGER, StreamLayout

REVENUE = "hour timestamp, category string, order_lines long, total_revenue double"


def _hour(timestamp: str) -> Column:
    """The start of the UTC hour, in any session time zone."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(3_600_000_000)))


def arrivals(messages: DataFrame) -> DataFrame:
    """Every value of a complete order line, with the hours in which it was sent and when those arrived.

    As a stream, ``seen`` grows by at most one entry for each hour and micro-batch;
    a micro-batch is known by its start time, which a repeated one keeps.
    """
    kept = [F.sha2("value", 256).alias("message"), _hour("timestamp").alias("hour"), F.current_timestamp().alias("arrived")]
    lines = complete_rows(with_total_price(with_decoded_orders(messages, keep=kept)), COMPLETE_ORDER_COLUMNS)
    return lines.groupBy("message").agg(F.collect_set(F.struct("hour", "arrived")).alias("seen"),
                                        F.first("category").alias("category"), F.first("total_price").alias("total_price"))


def changes(updated: DataFrame) -> DataFrame:
    """What the latest arrivals of ``updated`` values change: lines and revenue to add per hour and category."""
    latest = F.array_max(F.transform("seen", lambda s: s.arrived))
    first_hour = lambda seen: F.array_min(F.transform(seen, lambda s: s.hour))
    moved = updated.select("category", "total_price", first_hour(F.col("seen")).alias("now"),
                           first_hour(F.filter("seen", lambda s: s.arrived < latest)).alias("before"))
    moved = moved.where("before is null or now < before")
    entries = moved.select("category", "total_price", F.inline(F.array(
        F.struct(F.col("now").alias("hour"), F.lit(1).alias("lines")), F.struct(F.col("before").alias("hour"), F.lit(-1).alias("lines")))))
    return entries.where("hour is not null").groupBy("hour", "category").agg(
        F.sum("lines").alias("order_lines"), F.sum(F.col("lines") * F.col("total_price")).alias("total_revenue"))


def start_hourly_revenue(messages: DataFrame, layout: StreamLayout, trigger: dict | None = None) -> StreamingQuery:
    """Keep ``layout.hourly`` up to date with ``messages``, however late they come."""
    def add(updated: DataFrame, batch_id: int) -> None:
        spark, store = updated.sparkSession, layout.hourly
        base = store.current(spark)
        if base.version and int(base.label) >= batch_id:
            updated.write.format("noop").mode("overwrite").save()  # the state of a repeated batch is still to be stored
            return
        totals, before = changes(updated), store.read(spark, "revenue", base)
        if before is not None:
            totals = before.unionByName(totals).groupBy("hour", "category").agg(
                F.sum("order_lines").alias("order_lines"), F.sum("total_revenue").alias("total_revenue")).where("order_lines > 0")
        store.publish(spark, base, {"revenue": {WHOLE: [store.write(totals, base, "revenue")]}}, str(batch_id))

    return (arrivals(messages).writeStream.outputMode("update").foreachBatch(add)
            .option("checkpointLocation", layout.checkpoint("hourly")).trigger(**(trigger or DEFAULT_TRIGGER)).start())


def read_hourly_revenue(spark: SparkSession, layout: StreamLayout) -> DataFrame:
    """``(hour, category, order_lines, total_revenue)`` of all messages so far."""
    stored = layout.hourly.read(spark, "revenue")
    return spark.createDataFrame([], REVENUE) if stored is None else stored
