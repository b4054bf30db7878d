"""Landing batch feeds: CSV in, raw Parquet out, rows unchanged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplane.schemas import FEED_SCHEMAS
from shoplane.sources.files import csv_scan, parquet_scan, parquet_sink


def ingest_feed(spark: SparkSession, feed: str, source_path: str, raw_root: str,
                source_format: str = "csv", schema=None, multi_line: bool = False) -> DataFrame:
    """Land one feed unchanged as ``raw_root/feed``, replacing an earlier landing.

    The feed is read with its declared schema (no inference pass); for CSV a
    header that does not match the schema fails the landing (``multi_line``
    for text with line breaks inside quotes).  Returns the landed dataset as
    read back from storage.
    """
    schema = schema or FEED_SCHEMAS.get(feed)
    if source_format == "csv":
        df = csv_scan(spark, source_path, schema, multi_line)
    elif source_format == "parquet":
        df = parquet_scan(spark, source_path)
        if schema is not None:
            df = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
    else:
        raise ValueError(f"unsupported feed format: {source_format}")
    target = f"{raw_root.rstrip('/')}/{feed}"
    parquet_sink(df, target)
    return spark.read.parquet(target)


def ingest_all(spark: SparkSession, sources: dict[str, str], raw_root: str,
               source_format: str = "csv", multi_line: bool = False) -> DataFrame:
    """Land every feed of ``sources`` (name -> path) in order; stop at the first error.

    Returns one row per landed feed with the number of rows landed, counted
    from the stored dataset.
    """
    counts = []
    for feed, path in sources.items():
        landed = ingest_feed(spark, feed, path, raw_root, source_format, multi_line=multi_line)
        counts.append(landed.groupBy().count().selectExpr(f"'{feed}' AS feed", "count AS row_count"))
    result = counts[0]
    for extra in counts[1:]:
        result = result.unionByName(extra)
    return result
