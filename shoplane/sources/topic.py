"""The order topic: publishing rows as messages and subscribing to them.

A Kafka broker is reached through Spark's Kafka connector.  For replays and
tests the same message shape can be followed from a Parquet folder of
messages (``key``, ``value``, ``topic``, ``partition``, ``offset``, ...).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplane.functions.codec import encode_orders
from shoplane.schemas import TOPIC_MESSAGE


def topic_records(rows: DataFrame, topic: str, columns: list[str] | None = None) -> DataFrame:
    """One unkeyed JSON message per row, as handed to the topic."""
    return rows.select(F.lit(topic).alias("topic"), F.lit(None).cast("binary").alias("key"),
                       F.encode(encode_orders(rows, columns), "UTF-8").alias("value"))


def publish(records: DataFrame, servers: str, topic: str | None = None) -> None:
    """Write records to Kafka (needs the Spark Kafka connector on the classpath)."""
    writer = records.write.format("kafka").option("kafka.bootstrap.servers", servers)
    if topic is not None:
        writer = writer.option("topic", topic)
    writer.save()


def publish_orders(rows: DataFrame, servers: str, topic: str, typed: bool = True) -> DataFrame:
    """Publish flat order rows to ``topic``, one unkeyed JSON message per row.

    Text feeds (``typed=False``) are first cast strictly, so a value that is not
    a number fails the publish instead of being sent as text.  Returns the
    records handed to the topic.
    """
    from shoplane.operators.quality import cast_columns
    records = topic_records(rows if typed else cast_columns(rows), topic)
    publish(records, servers)
    return records


def kafka_source(spark: SparkSession, servers: str, topic: str,
                 max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to ``topic`` from the earliest offset as a stream."""
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic).option("startingOffsets", "earliest"))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load()


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` names a single file (not a folder), on any Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isFile()


def message_file_source(spark: SparkSession, path: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Follow Parquet topic messages as a stream, oldest files first.

    ``path`` is a folder that receives message files, or one message file, which
    is followed through its folder with a file-name filter.
    """
    reader = spark.readStream.schema(TOPIC_MESSAGE).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_file(spark, path):
        folder, _, name = path.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", name).parquet(folder or "/")
    return reader.parquet(path)
