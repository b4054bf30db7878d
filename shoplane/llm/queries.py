"""The operators applied to stored tables: ``(spark, tables_dir) -> DataFrame``.

Tables are ``<tables_dir>/<name>.parquet``: ``documents``, ``pages``,
``benchmark`` and ``labels``.  Tokenizer files come from the folder that the
environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplane.llm import contamination, exact, filter_audit, html_text, language, licenses, packing, simhash, token_store, toxicity
from shoplane.llm import warc, wordpiece
from shoplane.session import run_dir


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A file of the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(folds: int) -> Column:
    """The fold of a document, by the CRC-32 of its id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page, with its length."""
    return html_text.page_texts(_table(spark, tables_dir, "pages"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, by a model that never saw a third of them (``held_out``)."""
    docs = _table(spark, tables_dir, "documents")
    held_out = _fold(3) == 1
    model = language.train_language_model(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language.predicted(model, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(_table(spark, tables_dir, "documents"), shingle=3, max_bits=3)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the passage and its similarity."""
    return contamination.contaminated(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words and greedy word pieces of every document."""
    vocabulary = wordpiece.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))
    return wordpiece.token_counts(_table(spark, tables_dir, "documents"), vocabulary)


def duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document the one that stays of its group of equal texts."""
    found = exact.exact_duplicates(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select("row.doc_id", "keep_id", "group_size", "kept", "text_sha256")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chance that each document is toxic, by a model that never saw a fifth of the labels (``held_out``)."""
    docs = _table(spark, tables_dir, "documents")
    held_out = _fold(5) == 0
    model = toxicity.train_toxicity_model(docs, _table(spark, tables_dir, "labels").where(~held_out))
    return toxicity.passages(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "passages")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's pieces and their places in sequences of 2048 tokens."""
    return packing.pack(_table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"), 2048)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page and read the records back."""
    records = warc.read_records(warc.archive_pages(_table(spark, tables_dir, "pages")))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence labels of every document, and where its licence phrases stand."""
    found = licenses.license_statements(_table(spark, tables_dir, "documents"))
    base = F.filter("detections", lambda d: d.base)
    first = F.transform(base, lambda d: d["first"])
    names = lambda found: F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda d: d.label))), ",")
    return found.select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"),
        F.array_min(first).cast("long").alias("first_word"), F.array_max(first).cast("long").alias("last_word"),
        names(base).alias("base_labels"), names(F.col("detections")).alias("labels"),
        F.coalesce(F.array_max(F.transform("detections", lambda d: d.confidence)), F.lit(0.0)).alias("score"))


def stored_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the token ids of every document and read them back: their place, number and CRC-32."""
    rows = token_store.stored_documents(_table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"),
                                        run_dir(spark, "token-ids"))
    return rows.select("doc_id", "start", F.col("length").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def filter_effects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five document filters remove in every order, for each language."""
    return filter_audit.filter_audit(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))
