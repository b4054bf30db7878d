"""Datasets that are replaced all at once.

New data goes to folders of its own.  A version, one small JSON file, then names the
folders that each dataset consists of, so readers see all changes of a refresh or
none, and a reader goes on with the version it began with.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

_VERSION = "version long, label string, datasets map<string, map<string, array<string>>>"

#: The part of a dataset that isn't divided.
WHOLE = "all"


@dataclass(frozen=True)
class Version:
    """The folders, relative to the root, of each part of each dataset."""

    version: int = 0
    label: str | None = None
    datasets: dict[str, dict[str, list[str]]] = field(default_factory=dict)


@dataclass(frozen=True)
class Snapshots:
    """Versions of the datasets under ``root``.

    With ``keep`` only the latest versions stay, each in one of as many slots that
    are used in turn; all data of such a version must be new.  Otherwise versions stay
    until their folders are deleted by hand, and may share folders.
    """

    root: str
    keep: int | None = None

    def _at(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    def _slot(self, version: int) -> int:
        return version if self.keep is None else version % self.keep

    def versions(self, spark: SparkSession) -> DataFrame:
        """``(version, label, datasets)`` of every version kept."""
        try:
            # A slot may be taken by a new version between listing and reading.
            return spark.read.schema(_VERSION).option("ignoreMissingFiles", "true").json(self._at("versions", "*"))
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return spark.createDataFrame([], _VERSION)

    def current(self, spark: SparkSession) -> Version:
        """The latest version; version 0, without datasets, before the first."""
        latest = self.versions(spark).orderBy(F.desc("version")).first()
        return Version(**latest.asDict()) if latest else Version()

    def write(self, df: DataFrame, base: Version, dataset: str, partition_by: str | None = None) -> str:
        """Write data for the version after ``base``; its folder, which nobody reads before it is published."""
        folder = f"data/{uuid.uuid4().hex if self.keep is None else self._slot(base.version + 1)}/{dataset}"
        writer = df.write.mode("overwrite").option("compression", "zstd")
        (writer.partitionBy(partition_by) if partition_by else writer).parquet(self._at(folder))
        return folder

    def publish(self, spark: SparkSession, base: Version, changes: dict[str, dict[str, list[str]]],
                label: str | None = None) -> Version:
        """Make ``base`` with ``changes``, datasets to replace or add, the current version.

        If another version was published since ``base`` was read, this one fails
        and changes nothing, so no update is lost.
        """
        new = Version(base.version + 1, label, {**base.datasets, **changes})
        row = spark.createDataFrame([(new.version, label, new.datasets)], _VERSION).coalesce(1)
        row.write.mode("errorifexists" if self.keep is None else "overwrite").json(self._at("versions", str(self._slot(new.version))))
        return new

    def restore(self, spark: SparkSession, version: int) -> Version:
        """Make the datasets of an earlier version current again, as a new version."""
        found = self.versions(spark).where(F.col("version") == version).first()
        if found is None:
            raise ValueError(f"no version {version} in {self.root}")
        return self.publish(spark, Version(self.current(spark).version), found.datasets, found.label)

    def read(self, spark: SparkSession, dataset: str, version: Version | None = None, parts: list[str] | None = None,
             schema: StructType | str | None = None) -> DataFrame | None:
        """A dataset, or some of its parts, as of ``version`` (the current one if not given); ``None`` if it has no data."""
        folders = (version or self.current(spark)).datasets.get(dataset, {})
        paths = [self._at(path) for part in (folders if parts is None else parts) for path in folders.get(part, [])]
        if not paths:
            return None
        return (spark.read if schema is None else spark.read.schema(schema)).parquet(*paths)
