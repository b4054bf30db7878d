"""Toxic passages as maximum-scoring segments.

Words get their log-odds between toxic and other labelled documents, smoothed by
a Dirichlet prior and shrunk towards zero by their standard error, so that rare
words say little; so do word beginnings, for endings that no labelled document has.
Words typical of clean text lower the running sum, and every word without a score
lowers it a little.  A linear scan finds all maximal segments, and the best one's sum is
held against the extreme-value law of the sums in clean documents.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplane.llm.batches import slices

_WORD = re.compile(r"\w+")

#: Lengths of the word beginnings that are scored beside whole words.
PREFIXES = (4, 5, 6)

#: Pseudo-count of every word in either class.
PRIOR = 0.5

#: Log-odds ``z`` standard errors from zero are multiplied by ``1 - (SHRINKAGE / z) ** 2``, and are zero if that is negative.
SHRINKAGE = 3.0

#: What a word without a score takes from the running sum.
DRIFT = 0.02

#: Sum from which a segment is reported as a passage.
PASSAGE_SUM = 3.0

_WORDS_KEPT = 500_000


def segments(places: list[int], scores: list[float], drift: float = DRIFT) -> list[tuple[int, int, float]]:
    """All maximal scoring segments ``(first, last, sum)`` in one pass.

    ``places`` are the words that have a score; each word between two of them takes
    ``drift`` from the sum.
    """
    # First and last word, running sum before and after, and the nearest earlier segment that starts lower.
    found: list[tuple[int, int, float, float, int]] = []
    total, last = 0.0, -1
    for place, score in zip(places, scores):
        before = total - drift * (place - last - 1)
        total, last = before + score, place
        if score <= 0:
            continue
        first, low, high = place, before, total
        while True:
            at = len(found) - 1
            while at >= 0 and found[at][2] >= low:
                at = found[at][4]
            if at < 0 or found[at][3] >= high:
                break
            first, low = found[at][0], found[at][2]
            del found[at:]
        found.append((first, place, low, high, at))
    return [(a, b, high - low) for a, b, low, high, _ in found]


@dataclass
class ToxicityModel:
    """Scores of words and beginnings, and the calibration of segment sums."""

    words: dict[str, float]
    beginnings: dict[str, float]
    location: float = 0.0
    scale: float = 0.5
    offset: float = -5.0
    slope: float = 1.0

    def word_score(self, word: str) -> float:
        """The strongest of the scores of a word and of its beginnings."""
        return max([self.words.get(word, 0.0), *[self.beginnings.get(word[:n], 0.0) for n in PREFIXES if len(word) >= n]], key=abs)

    def surprise(self, best: float, n_words: int) -> float:
        """Minus the log of the chance that a clean text of this length has such a segment."""
        expected = math.exp(min((self.location - best) / self.scale + math.log(max(n_words, 1)), 50.0))
        return -math.log(max(-math.expm1(-expected), 1e-30))

    def chance(self, best: float, n_words: int) -> float:
        return 1 / (1 + math.exp(-max(min(self.offset + self.slope * self.surprise(best, n_words), 50.0), -50.0)))


def passages(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``(doc_id, score, best, n_words, passages)`` for every row of ``docs`` (``doc_id``, ``text``).

    ``score`` (0 to 1) is the chance that the document is toxic; ``passages`` holds
    ``first`` and ``last`` word and the ``sum`` of every significant segment.
    Null, empty and wordless texts have no passage and the lowest score.
    Repeated rows each get a row; other columns are ignored.
    """
    kind = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32()), ("sum", pa.float64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, float] = {}
        for batch in batches:
            for part in slices(batch):
                rows = []
                for text in part.column(1).to_pylist():
                    words = _WORD.findall((text or "").lower())
                    if len(known) > _WORDS_KEPT:
                        known.clear()
                    for word in set(words).difference(known):
                        known[word] = model.word_score(word)
                    scored = [(i, s) for i, s in enumerate([known[w] for w in words]) if s]
                    found = segments([i for i, _ in scored], [s for _, s in scored])
                    best = max((s for *_, s in found), default=0.0)
                    rows.append((model.chance(best, len(words)), best, len(words),
                                 [{"first": a, "last": b, "sum": s} for a, b, s in found if s >= PASSAGE_SUM]))
                columns = [pa.array(c, k) for c, k in zip(zip(*rows), (pa.float64(), pa.float64(), pa.int64(), kind))]
                yield pa.RecordBatch.from_arrays([part.column(0), *columns], ["doc_id", "score", "best", "n_words", "passages"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(run, "doc_id long, score double, best double, n_words long, "
                                "passages array<struct<first: int, last: int, sum: double>>")


def _log_odds(texts: DataFrame) -> tuple[dict[str, float], dict[str, float]]:
    """Scores other than zero of words and of beginnings, from documents (``text``, ``toxic``)."""
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"([\p{L}\p{N}_]+)"), 1))
    counts = texts.select("toxic", F.explode(words).alias("unit")).groupBy("unit").agg(
        F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")).withColumn("size", F.lit(0)).checkpoint()
    total = counts.agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).first()
    if not total.toxic or not total.clean:
        return {}, {}
    cut = counts.withColumn("size", F.explode(F.array(*map(F.lit, PREFIXES)))).where(F.length("unit") >= F.col("size"))
    cut = cut.groupBy(F.expr("substring(unit, 1, size)").alias("unit"), "size").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    ours, theirs = F.col("toxic") + PRIOR, F.col("clean") + PRIOR
    odds = F.log(ours / total.toxic) - F.log(theirs / total.clean)
    # odds * (1 - (SHRINKAGE / z) ** 2), where z is odds over its standard error
    shrunk = odds - SHRINKAGE ** 2 * (1 / ours + 1 / theirs) / F.nullif(odds, F.lit(0.0))
    scored = counts.select("unit", "size", "toxic", "clean").unionAll(cut.select("unit", "size", "toxic", "clean")).select(
        "unit", "size", odds.alias("raw"), shrunk.alias("odds"))
    rows = scored.where(F.col("raw") * F.col("odds") > 0).collect()
    return {r.unit: r.odds for r in rows if not r.size}, {r.unit: r.odds for r in rows if r.size}


def _calibrate(model: ToxicityModel, best: np.ndarray, n_words: np.ndarray, toxic: np.ndarray) -> None:
    """Set the extreme-value law from clean documents and a logistic curve over its surprise."""
    clean = best[toxic == 0]
    if len(clean) and len(clean) < len(best):
        lengths = np.log(np.maximum(n_words[toxic == 0], 1))
        model.scale = max(float(clean.std()) * math.sqrt(6) / math.pi, 0.3)
        model.location = float(clean.mean() - 0.5772 * model.scale - model.scale * lengths.mean())
        x = np.array([model.surprise(b, int(n)) for b, n in zip(best, n_words)])
        weight = np.where(toxic == 1, 0.5 / toxic.sum(), 0.5 / (1 - toxic).sum())
        features, coefficients = np.stack([np.ones_like(x), x], axis=1), np.zeros(2)
        for _ in range(50):  # Newton steps, with a small ridge since the classes may be separable
            p = 1 / (1 + np.exp(-np.clip(features @ coefficients, -50, 50)))
            slope = features.T @ (weight * (p - toxic)) + 1e-3 * coefficients
            curve = (features * (weight * p * (1 - p))[:, None]).T @ features + 1e-3 * np.eye(2)
            coefficients -= np.linalg.solve(curve, slope)
        model.offset, model.slope = float(coefficients[0]), max(float(coefficients[1]), 0.0)


def train_toxicity_model(docs: DataFrame, labels: DataFrame, most_labelled: int = 40_000) -> ToxicityModel:
    """Learn from ``docs`` (``doc_id``, ``text``) with ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    At most ``most_labelled`` labels, chosen by a hash of their ids, are used;
    of equal texts one counts.  Labels that are null or have no text are left
    out.  Without labels of both kinds every document gets the lowest score.
    """
    sample = labels.where("toxic is not null and doc_id is not null").select("doc_id", F.col("toxic").cast("int")).orderBy(
        F.xxhash64("doc_id"), "doc_id").limit(most_labelled)
    texts = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(sample), "doc_id")
    # Copies would make their rare words look typical of their label.
    first = texts.groupBy(F.xxhash64(F.regexp_replace("text", r"\s+", " "))).agg(F.min("doc_id").alias("doc_id"))
    texts = texts.join(F.broadcast(first.select("doc_id").checkpoint()), "doc_id")
    model = ToxicityModel(*_log_odds(texts))
    if model.words or model.beginnings:
        found = passages(texts, model).join(F.broadcast(sample), "doc_id").select("best", "n_words", "toxic").toPandas()
        _calibrate(model, *(found[c].to_numpy(float) for c in ("best", "n_words", "toxic")))
    return model
