"""Saving and loading the quality report as JSON."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from shoplane.schemas import QUALITY_REPORT


def save_report(report: DataFrame, path: str) -> None:
    """Replace the JSON report at ``path`` (one small file)."""
    report.coalesce(1).write.mode("overwrite").json(path)


def load_report(spark: SparkSession, path: str, schema=QUALITY_REPORT) -> DataFrame:
    """Read a saved report back with its declared types.

    A missing or unreadable report reads as an empty table with the report's
    columns, so dashboards show "no report" instead of failing.
    """
    try:
        df = spark.read.schema(schema).option("mode", "DROPMALFORMED").json(path)
        df.schema  # resolve now, so a missing path is caught here
        return df
    except AnalysisException:
        return spark.createDataFrame([], schema)
