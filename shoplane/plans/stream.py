"""Order-stream queries: codec, topic records, the three layers and their checks.

Stream queries follow the ``order_messages`` table as a file stream from its
first message, run each layer until drained (``availableNow``) in a fresh
folder under the shared folder, and return the final layer content.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplane.functions.codec import decode_order_messages, encode_order_messages
from shoplane.session import run_dir
from shoplane.sources.tables import read_table, table_path
from shoplane.sources.topic import message_file_source, topic_records
from shoplane.streaming import checks
from shoplane.streaming.medallion import (CUMULATIVE, PRICED_ORDER, StreamLayout, catch_up, drain,
                                           read_gold, read_layer, run_medallion, start_bronze, start_gold,
                                           start_medallion, start_quarantine, start_silver, stop_all)
from shoplane.streaming.hourly import read_hourly_revenue, start_hourly_revenue

#: The order topic the shop's producer writes to.
ORDER_TOPIC = "shop.orders.v1"


def _messages_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    return message_file_source(spark, table_path(tables_dir, "order_messages"))


def _layout(spark: SparkSession, job: str) -> StreamLayout:
    return StreamLayout(run_dir(spark, job))


def encode_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each flat order row as one UTF-8 JSON message."""
    return encode_order_messages(read_table(spark, tables_dir, "order_feed"))


def decode_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order message decoded into typed order fields, keyed by partition and offset."""
    return decode_order_messages(read_table(spark, tables_dir, "order_messages"), keep=["partition", "offset"])


def topic_publish(spark: SparkSession, tables_dir: str, topic: str = ORDER_TOPIC) -> DataFrame:
    """The records handed to the order topic for the flat order feed, one per row."""
    return topic_records(read_table(spark, tables_dir, "order_feed"), topic)


def stream_bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final bronze content after streaming every order message."""
    layout = _layout(spark, "stream_bronze")
    drain(start_bronze(_messages_stream(spark, tables_dir), layout))
    return read_layer(spark, layout.bronze)


def _bronze_and_silver(spark: SparkSession, tables_dir: str, job: str) -> StreamLayout:
    layout = _layout(spark, job)
    drain(start_bronze(_messages_stream(spark, tables_dir), layout))
    drain(start_silver(spark, layout))
    return layout


def stream_silver(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final silver content: complete bronze rows, retries kept."""
    layout = _bronze_and_silver(spark, tables_dir, "stream_silver")
    return read_layer(spark, layout.silver, PRICED_ORDER)


def stream_gold_cumulative(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final cumulative gold: running revenue per category over all silver rows."""
    layout = _bronze_and_silver(spark, tables_dir, "stream_gold")
    drain(start_gold(spark, layout, CUMULATIVE))
    return read_gold(spark, layout)


def stream_medallion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run bronze, silver and cumulative gold; rows per layer at the end."""
    layout = _layout(spark, "stream_medallion")
    return run_medallion(spark, _messages_stream(spark, tables_dir), layout, CUMULATIVE)


def stream_continuous(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per category of the always-on job, once all messages have passed its three layers."""
    layout = _layout(spark, "stream_continuous")
    queries = start_medallion(spark, _messages_stream(spark, tables_dir), layout,
                              trigger={"processingTime": "0 seconds"})
    try:
        catch_up(queries)
    finally:
        stop_all(queries)
    return read_gold(spark, layout)


def stream_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined messages: those whose bronze row silver drops, with raw payload."""
    layout = _layout(spark, "stream_rejects")
    drain(start_quarantine(_messages_stream(spark, tables_dir), layout))
    return spark.read.schema("partition int, offset bigint, value_text string").parquet(layout.quarantine)


def bronze_parse_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many order messages parse fully, partly or not at all."""
    return checks.parse_health(read_table(spark, tables_dir, "order_messages"))


def stream_duplicate_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Producer retries: payloads delivered more than once."""
    return checks.duplicate_messages(read_table(spark, tables_dir, "order_messages"))


STREAM_DUPLICATE_MESSAGES_SQL = """
SELECT CAST(COUNT(*) FILTER (WHERE n >= 2) AS BIGINT) AS repeated_values,
       CAST(COALESCE(SUM(n), 0) - COUNT(*) AS BIGINT) AS surplus_messages
FROM (SELECT value, COUNT(*) AS n FROM order_messages WHERE value IS NOT NULL GROUP BY value)
"""


def gold_vs_batch_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming gold totals against a batch rollup of the final silver rows."""
    layout = _layout(spark, "gold_vs_batch")
    run_medallion(spark, _messages_stream(spark, tables_dir), layout, CUMULATIVE)
    gold = read_gold(spark, layout)
    silver = read_layer(spark, layout.silver, PRICED_ORDER)
    return checks.gold_vs_batch(gold, silver)


def stream_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null counts and repeated ids in bronze, and bronze-to-silver reconciliation."""
    layout = _bronze_and_silver(spark, tables_dir, "stream_quality")
    return checks.stream_quality_report(read_layer(spark, layout.bronze), read_layer(spark, layout.silver))


def stream_hourly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per hour and category after the last message, messages sent again counted once."""
    layout = _layout(spark, "stream_hourly_revenue")
    drain(start_hourly_revenue(_messages_stream(spark, tables_dir), layout))
    return read_hourly_revenue(spark, layout)


def stream_offset_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition, offsets missing between the first and last message delivered."""
    return checks.offset_gaps(read_table(spark, tables_dir, "order_messages"))


STREAM_OFFSET_GAPS_SQL = """
SELECT topic, partition, MIN("offset") AS first_offset, MAX("offset") AS last_offset,
       COUNT(DISTINCT "offset") AS offsets_seen,
       MAX("offset") - MIN("offset") + 1 - COUNT(DISTINCT "offset") AS missing
FROM order_messages GROUP BY topic, partition
"""


def message_field_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields of the order messages by JSON type, to notice when producers change them."""
    return checks.field_drift(read_table(spark, tables_dir, "order_messages"))
