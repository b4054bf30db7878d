"""Exact duplicates by sorting the documents' contents.

Sampled splitters range-partition the normalised texts, each partition is sorted
on disk if need be, and rows are compared in full with their neighbours.  A
group of copies too large for one task is sorted in several runs, whose totals
come from the digest counts taken beforehand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Bytes of text that one run of equal rows may hold before it is split.
RUN_BYTES = 32 * 1024 * 1024

#: Rows that one run of a split group holds on average.
RUN_ROWS = 256

#: Characters of the text that lead the sort key; the digest follows them.
_LEAD_CHARS = 24


def normalised(text: Column) -> Column:
    """The text with every run of ASCII white space as one space; null as empty."""
    # A lone space needs no change, so ordinary prose has few matches.
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\t-\r][ \t-\r]*| [ \t-\r]+", " ")


def _split_groups(rows: DataFrame, partitions: int) -> DataFrame:
    """Groups of copies to sort in several runs, at most four for each partition.

    These are the largest ones by rows or bytes, whichever needs more runs.  Any group
    beyond them holds about a quarter of a mean partition at most, so the table's size
    is bounded and no group left out is large.
    """
    groups = rows.groupBy("digest").agg(F.count("*").alias("copies"), F.min("doc_id").alias("first_id"),
                                        F.max("size").alias("size"))
    runs = F.greatest(F.ceil(F.col("copies") * F.col("size") / RUN_BYTES), F.ceil(F.col("copies") / RUN_ROWS))
    largest = groups.withColumn("runs", runs).where("copies > 1 and runs > 1").orderBy(F.desc("runs"), F.desc("copies"), "digest")
    return largest.limit(4 * partitions).select(
        F.col("digest").alias("split_digest"), "copies", "first_id", "runs")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` with the group of equal texts it belongs to.

    Returns ``row`` (a struct of the input's columns), ``keep_id``,
    ``group_size``, ``kept`` and ``text_sha256`` (of the normalised UTF-8 text).
    Texts are equal when identical after each run of ASCII white space becomes
    one space; null counts as empty.  The row with the smallest ``doc_id`` stays;
    of rows that repeat that id exactly one stays, and a null id comes after all
    others.  The struct keeps any other column, whatever its name.
    """
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    text = normalised(F.col("text"))
    sizes = docs.select("doc_id", F.sha2(text, 256).alias("digest"), F.octet_length("text").alias("size"))
    keyed = docs.select(F.struct("*").alias("row"), F.substring(text, 1, _LEAD_CHARS).alias("lead"),
                        F.sha2(text, 256).alias("digest"))
    # The bound above holds for any input, so this side is always small.
    split = F.broadcast(_split_groups(sizes, partitions))
    keyed = keyed.join(split, F.col("digest") == F.col("split_digest"), "left").withColumn(
        "run", F.coalesce(F.pmod(F.xxhash64("row.doc_id"), "runs"), F.lit(0)))
    ranged = keyed.repartitionByRange("lead", "digest", "run").withColumn("content", normalised(F.col("row.text")))
    equal = Window.partitionBy("lead", "digest", "run", "content").orderBy(F.asc_nulls_last("row.doc_id"))
    whole = equal.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    first = F.first("row.doc_id").over(whole)
    compared = ranged.select("row", "digest", "copies", F.when(F.col("copies").isNull(), first).otherwise(
        F.col("first_id")).alias("keep_id"), F.count(F.lit(1)).over(whole).alias("run_size"),
        F.row_number().over(equal).alias("place"), first.alias("run_first"))
    return compared.select(
        "row", "keep_id", F.coalesce("copies", "run_size").alias("group_size"),
        ((F.col("place") == 1) & F.col("run_first").eqNullSafe(F.col("keep_id"))).alias("kept"),
        F.col("digest").alias("text_sha256"))
