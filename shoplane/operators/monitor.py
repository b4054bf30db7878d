"""Monitoring: which datasets exist and a one-row run overview."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from shoplane.operators.quality import single_row_product

STATUS_SCHEMA = "dataset string, layer string, available boolean, row_count bigint"


def _readable(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        df = spark.read.parquet(path)
        df.schema
        return df
    except AnalysisException:
        return None


def dataset_status(spark: SparkSession, datasets: list[tuple[str, str, DataFrame | str | None]]) -> DataFrame:
    """``(dataset, layer, available, row_count)`` for each ``(name, layer, data)``.

    ``data`` is a path, or a dataset that was read already, ``None`` if there was
    none.  Available means Spark can read the dataset, even with zero rows; a missing
    path or a folder without data files is unavailable with a null count.
    Other read errors propagate.  Counts come from Parquet footers.
    """
    parts = []
    for name, layer, data in datasets:
        df = _readable(spark, data) if isinstance(data, str) else data
        if df is None:
            parts.append(spark.createDataFrame([(name, layer, False, None)], STATUS_SCHEMA))
        else:
            parts.append(df.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("dataset"), F.lit(layer).alias("layer"), F.lit(True).alias("available"),
                "row_count"))
    return reduce(DataFrame.unionByName, parts)


def run_overview(status: DataFrame, report: DataFrame, batch_dataset: str = "revenue_by_category",
                 stream_layer: str = "stream") -> DataFrame:
    """One row: batch_ok, records_processed, duplicate_count, streaming_active.

    ``batch_ok`` tells whether ``batch_dataset`` is readable; streaming is
    active only when every stream layer is; the two counts come from the saved
    quality report and are null without one.
    """
    flags = status.agg(
        F.coalesce(F.max(F.when(F.col("dataset") == batch_dataset, F.col("available"))), F.lit(False))
        .alias("batch_ok"),
        F.coalesce(F.bool_and(F.when(F.col("layer") == stream_layer, F.col("available"))), F.lit(False))
        .alias("streaming_active"))
    counts = report.select(F.col("reconciliation.source_count").alias("records_processed"),
                           F.col("duplicate_count")).limit(1)
    joined = single_row_product(flags, counts)
    return joined.select("batch_ok", F.col("records_processed").cast("bigint"),
                         F.col("duplicate_count").cast("bigint"), "streaming_active")
