"""CSV and Parquet scans and sinks.

Sinks replace their target (the datasets are full snapshots); a dataset is one
folder of part files, and readers read all parts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


#: Reader-side null marker.  The writer leaves a null field empty and quotes an
#: empty string (""); with the default marker (the empty string) the reader
#: would turn both into null.  Unquoted empty fields reach the reader as this
#: marker, so they become null while "" stays an empty string.
NULL_MARKER = "\u0000"


def csv_scan(spark: SparkSession, path: str, schema: StructType | None = None,
             multi_line: bool = False) -> DataFrame:
    """Read CSV with a header line.

    With an explicit ``schema`` there is no inference pass, and the header must
    name the schema's columns in order: a mismatched header fails the read
    instead of silently binding columns by position.  Without one, types are
    inferred (an extra pass over the data).  An empty field is null and a
    quoted empty field ("") an empty string.  ``multi_line`` reads quoted
    fields that span lines; each file is then read by a single task, so it is
    off unless a feed needs it.
    """
    reader = (spark.read.option("header", "true").option("mode", "FAILFAST")
              .option("nullValue", NULL_MARKER).option("multiLine", str(multi_line).lower()))
    if schema is None:
        return reader.option("inferSchema", "true").csv(path)
    return reader.schema(schema).option("enforceSchema", "false").csv(path)


def csv_scan_in_order(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a folder written from a sorted result, in the order it was written.

    A plain scan packs files into tasks by size.  Here rows are sorted by file
    and place: part files are numbered in sort order, shorter numbers first.
    Text may hold line breaks.
    """
    rows = csv_scan(spark, path, schema, multi_line=True)
    file = F.col("_metadata.file_name")
    placed = rows.select("*", F.length(file).alias("_digits"), file.alias("_file"),
                         F.monotonically_increasing_id().alias("_place"))
    return placed.orderBy("_digits", "_file", "_place").select(*rows.columns)


def parquet_scan(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def parquet_sink(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace the dataset at ``path`` with ``df``."""
    writer = df.write.mode("overwrite").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def csv_sink(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Replace the CSV folder at ``path`` with ``df``, with a header line.

    Values are written exactly: Spark's writer would otherwise trim spaces
    around text, so padding is kept explicitly; nulls are empty fields.  Readers
    skip empty lines, so a table of one column has :data:`NULL_MARKER` in quotes there.

    ``single_file`` writes one part file (a download); it funnels the final
    write through one task, so keep it for results a person will open.
    """
    out = df.coalesce(1) if single_file else df
    nulls = {"nullValue": NULL_MARKER, "quoteAll": "true"} if len(df.columns) == 1 else {}
    (out.write.mode("overwrite").options(header="true", **nulls)
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .csv(path))


def export_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Export a whole query result as CSV with a header, replacing an earlier export.

    A sorted ``df`` is written as range-partitioned part files whose names
    follow the sort order, so no task holds more than its range.
    ``single_file=True`` merges the result into one file for a small download;
    it funnels every row through one task, so keep it for bounded results.
    """
    csv_sink(df, path, single_file=single_file)
