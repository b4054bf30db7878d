"""The times at which lineage was recorded, kept by many jobs in one store.

A store is a set of rows ``(source, transformation, target, recorded_at)``.  Every
delivery adds the rows that are new to files of its own, so jobs never write to the
same place and none has to wait.  A merge copies small files into larger ones and then
names, in one small file, those that readers can skip; a row that is in both, or was
delivered twice at the same time, still counts once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from shoplane.operators.lineage import TRIPLE, complete_triples
from shoplane.session import shared_dir

ROW = [*TRIPLE, "recorded_at"]
_SCHEMA = "source string, transformation string, target string, recorded_at timestamp"

#: Files below this size are merged.
SMALL_FILE_BYTES = 64 * 1024 * 1024


def _read(spark: SparkSession, kind: str, schema: str, folder: str) -> DataFrame:
    try:
        return spark.read.format(kind).schema(schema).option("recursiveFileLookup", "true").load(folder)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def current_files(spark: SparkSession, store: str) -> list[str]:
    """The files that hold the store's rows, without those that a merge replaced."""
    # Merges are read first: what they replaced is then sure to be listed in its new place.
    merged = {r.file for r in _read(spark, "json", "file string", f"{store}/merged").collect()}
    return sorted(set(_read(spark, "parquet", _SCHEMA, f"{store}/recordings").inputFiles()) - merged)


def recordings(spark: SparkSession, store: str) -> DataFrame:
    """The store's rows; some may occur more than once."""
    files = current_files(spark, store)
    return spark.read.schema(_SCHEMA).parquet(*files) if files else spark.createDataFrame([], _SCHEMA)


def record(spark: SparkSession, log: DataFrame, store: str) -> None:
    """Add the complete rows of ``log`` that ``store`` doesn't have yet; without any, no file is written."""
    shared_dir(spark)
    rows = complete_triples(log).where("recorded_at is not null").select(*ROW).distinct()
    new = rows.join(recordings(spark, store), ROW, "left_anti").checkpoint()
    if not new.isEmpty():
        new.write.parquet(f"{store}/recordings/{uuid.uuid4().hex}")


def merge(spark: SparkSession, store: str) -> None:
    """Copy the store's small files into few larger ones, which readers use from then on.

    Other jobs may record or merge meanwhile.  The small files stay until you delete them.
    """
    files = current_files(spark, store)
    if not files:
        return
    found = spark.read.schema(_SCHEMA).parquet(*files).select("_metadata.file_name", "_metadata.file_size").distinct()
    sizes = dict(found.where(F.col("file_size") < SMALL_FILE_BYTES).collect())
    small = [file for file in files if file.rsplit("/", 1)[1] in sizes]
    if len(small) < 2:
        return
    rows = spark.read.schema(_SCHEMA).parquet(*small).distinct()
    rows.repartition(1 + sum(sizes.values()) // (2 * SMALL_FILE_BYTES), *TRIPLE).write.parquet(f"{store}/recordings/{uuid.uuid4().hex}")
    spark.createDataFrame([(file,) for file in small], "file string").coalesce(1).write.json(f"{store}/merged/{uuid.uuid4().hex}")


def history(spark: SparkSession, store: str) -> DataFrame:
    """When each ``(source, transformation, target)`` was first and last recorded, and at how many times."""
    return recordings(spark, store).groupBy(*TRIPLE).agg(
        F.min("recorded_at").alias("first_recorded"), F.max("recorded_at").alias("last_recorded"),
        F.count_distinct("recorded_at").alias("recordings"))
