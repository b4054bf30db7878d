"""From documents to training sequences: the stages of a corpus build.

Each stage takes ``(spark, docs, tables_dir)`` and returns what it keeps of
``docs``, with the same columns; the last one returns the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplane.llm import contamination, exact, language, packing, simhash
from shoplane.llm.queries import tokenizer_file
from shoplane.session import run_dir, shared_dir


def _key() -> Column:
    """What tells a document from all others, also if its id is missing or repeated.

    Of equal texts one document is left, so id and text together are unique.
    Keys sort by id, missing ones last.
    """
    return F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", F.xxhash64("text").alias("text"), F.hash("text").alias("more"))


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with their keys in place of their ids."""
    return docs.select(_key().alias("doc_id"), "text")


def _with_keys(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Rows of ``docs`` whose key is (``left_semi``) or isn't (``left_anti``) in the one column of ``keys``.

    Only the keys are held in memory; the documents are not sorted.
    """
    shared_dir(docs.sparkSession)
    keys = keys.toDF("key").distinct().checkpoint().hint("shuffle_hash")
    return docs.join(keys, _key() == keys["key"], how)


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose language the classifier recognises."""
    model = language.train_language_model(docs)
    rows = docs.select(F.struct("*").alias("row"), language.predicted(model, F.col("text")).alias("found"))
    return rows.where("found.accepted").select("row.*")


def distinct_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact.exact_duplicates(docs).where("kept").select("row.*")


def distinct_fingerprints(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    groups = simhash.near_duplicates(_keyed(docs), shingle=3, max_bits=3)
    return _with_keys(docs, groups.select("component_id"), "left_semi")


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    found = contamination.contaminated(_keyed(docs), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return _with_keys(docs, found.select("doc_id"), "left_anti")


def packed_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' pieces and their places in sequences of 2048 tokens."""
    return packing.pack(docs, tokenizer_file("word_bpe_49k.json"), 2048)


STAGES = [
    ("language identification", known_language),
    ("exact deduplication", distinct_texts),
    ("near deduplication", distinct_fingerprints),
    ("benchmark decontamination", without_benchmarks),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is a table in the shared folder."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    folder = run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
