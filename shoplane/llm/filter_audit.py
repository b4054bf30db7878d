"""What each filter of a corpus removes, alone and in any order.

Every document is judged once by all filters.  From the counts of documents by the
set of filters they fail, the removals of all 32 coalitions of filters follow, and
from those everything else: a step of an order removes the difference of two
coalitions.  Shapley values are the solution of the least-squares problem that fits
one number per filter to all coalitions, weighted by the Shapley kernel and tied to
the removal of all filters together, solved in exact fractions.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from fractions import Fraction
from itertools import permutations
from math import comb, factorial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplane.llm.batches import slices
from shoplane.session import shared_dir

#: Under 100 words; few distinct words; many capitals; markup characters; a copy of an earlier text.
FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")
ORDERS = ["".join(order) for order in permutations(FILTERS)]

_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_MARKS = b"#$%&*|"
_CONTINUATION = bytes(range(0x80, 0xC0))  # bytes of UTF-8 that begin no character

_COUNTS = ["removed", "good_lost", "toxic_lost"]
_RESULT = ("part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
           "good_lost long, toxic_lost long, shapley long")


# --- one document --------------------------------------------------------------------

def failed_filters(text: bytes) -> int:
    """The filters that a UTF-8 text fails on its own, as bits in the order of :data:`FILTERS`."""
    words = text.split()  # of bytes: at ASCII white space only
    capitals = len(text) - len(text.translate(None, _CAPITALS))
    characters = len(text.translate(None, _CONTINUATION))
    return ((len(words) < 100) | (100 * len(set(words)) < 80 * len(words)) << 1 | (100 * capitals > 10 * characters) << 2
            | (len(text.translate(None, _MARKS)) < len(text)) << 3)


def judged(docs: DataFrame) -> DataFrame:
    """``(doc_id, part, failed, digest)`` of every document, ``part`` being its language."""
    names = ["doc_id", "part", "failed", "digest"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                texts = [text or b"" for text in part.column(2).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array([failed_filters(t) for t in texts], pa.int32()),
                     pa.array([hashlib.sha256(t).digest() for t in texts], pa.binary())], names)

    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("lang").cast("string"), F.lit("")), F.col("text").cast("binary"))
    return rows.mapInArrow(run, "doc_id long, part string, failed int, digest binary")


# --- coalitions --------------------------------------------------------------------------

def solve(matrix: list[list[Fraction]], right: list[list[Fraction]]) -> list[list[Fraction]]:
    """The solutions of a regular system for all right-hand sides at once, by elimination."""
    rows = [a + b for a, b in zip(matrix, right)]
    for column in range(len(rows)):
        pivot = next(r for r in range(column, len(rows)) if rows[r][column])
        rows[column], rows[pivot] = rows[pivot], rows[column]
        rows[column] = [x / rows[column][column] for x in rows[column]]
        for r in range(len(rows)):
            if r != column and rows[r][column]:
                rows[r] = [x - rows[r][column] * y for x, y in zip(rows[r], rows[column])]
    return [row[len(rows):] for row in rows]


def shapley_weights(players: int) -> list[list[Fraction]]:
    """For every player the weight of each coalition's value in its Shapley value.

    The normal equations of the weighted fit, with a multiplier that holds the sum
    of all values to the value of the whole; one right-hand side for each coalition.
    """
    whole = (1 << players) - 1
    members = [[s >> i & 1 for i in range(players)] for s in range(whole + 1)]
    kernel = [Fraction(players - 1, comb(players, sum(m)) * sum(m) * (players - sum(m))) if 0 < s < whole else Fraction(0)
              for s, m in enumerate(members)]
    matrix = [[sum(k * m[i] * m[j] for k, m in zip(kernel, members)) for j in range(players)] + [Fraction(1)] for i in range(players)]
    right = [[k * m[i] for k, m in zip(kernel, members)] for i in range(players)]
    matrix.append([Fraction(1)] * players + [Fraction(0)])
    right.append([Fraction(s == whole) for s in range(whole + 1)])
    return solve(matrix, right)[:players]


def coalition_removals(counts: list[int]) -> list[int]:
    """Documents that each coalition of filters removes, from the counts by failed filters."""
    return [sum(n for failed, n in enumerate(counts) if failed & coalition) for coalition in range(len(counts))]


def audit(counts: dict[str, list[int]], weights: list[list[Fraction]]) -> Iterator[tuple]:
    """The steps of every order, from counts by failed filters of all, good and toxic documents."""
    values = {name: coalition_removals(counts[name]) for name in _COUNTS}
    removals, total, whole = values["removed"], sum(counts["removed"]), len(counts["removed"]) - 1
    orders = factorial(len(FILTERS))
    shapley = [int(orders * sum(w * v for w, v in zip(row, removals))) for row in weights]
    for order in ORDERS:
        before = 0
        for step, letter in enumerate(order, 1):
            player = FILTERS.index(letter)
            own = 1 << player
            removed, good, toxic = (values[name][before | own] - values[name][before] for name in _COUNTS)
            before |= own
            yield (order, step, total - removals[before], removed, removals[own] - removed, removals[whole] - removals[whole ^ own],
                   good, toxic, shapley[player])


# --- the table ------------------------------------------------------------------------------

def filter_audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The effect of five filters on ``docs`` (``doc_id``, ``lang``, ``text``), for each language and order of them.

    Columns: ``part`` (the language, null as empty), ``filter_order``, ``step``, and
    counts: documents ``kept`` after the step and ``removed`` in it, ``redundant``
    (failing the step's filter but removed before), ``unique_fails`` (failing no
    other filter), ``good_lost`` and ``toxic_lost`` (removed, with ``quality`` or
    ``toxic`` 1 in ``labels``), and ``shapley``, the filter's removals summed over all
    orders.

    A text is a copy if a smaller ``doc_id`` has the same one; rows that repeat an id
    aren't copies of each other, and rows without an id come after all others.  A
    null text is empty.  Labels count once for each id.  An empty table gives an
    empty result.
    """
    shared_dir(docs.sparkSession)
    rows = judged(docs).checkpoint()
    firsts = rows.groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    # Joined on the id too, so a text with very many copies isn't gathered in one task.
    copies = rows.alias("r").join(firsts.alias("f"), (F.col("r.digest") == F.col("f.digest"))
                                  & F.col("r.doc_id").eqNullSafe(F.col("f.first_id")), "left").select(
        "r.doc_id", "r.part", (F.col("r.failed") + F.when(F.col("f.digest").isNull(), COPY).otherwise(0)).alias("failed"))
    marks = labels.groupBy(F.col("doc_id").alias("labelled")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    joined = copies.join(marks, F.col("doc_id") == F.col("labelled"), "left")
    counted = joined.groupBy("part", "failed").agg(
        F.count("*").alias("removed"), F.count_if("good").alias("good_lost"), F.count_if("toxic").alias("toxic_lost"))
    tables = counted.groupBy("part").agg(F.collect_list(F.struct("failed", *_COUNTS)).alias("rows"))  # at most 32

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = shapley_weights(len(FILTERS))
        kinds = [pa.string(), pa.string(), pa.int32(), *[pa.int64()] * 7]
        names = [field.split()[0] for field in _RESULT.split(", ")]
        for batch in batches:
            for table in batch.to_pylist():
                counts = {name: [0] * (1 << len(FILTERS)) for name in _COUNTS}
                for row in table["rows"]:
                    for name in _COUNTS:
                        counts[name][row["failed"]] = row[name]
                steps = [(table["part"], *step) for step in audit(counts, weights)]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*steps), kinds)], names)

    return tables.mapInArrow(run, _RESULT)
