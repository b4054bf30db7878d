"""Language identification by averaged subword embeddings.

Each word is its letters and its n-grams, hashed into buckets; a text is the mean
of its buckets' embeddings, and a linear softmax over that mean gives the
language.  Training is stochastic gradient descent in numpy on a bounded sample.
The softmax only tells the known languages apart, so a text is rejected by the
score before it: subwords that no known language uses add little to it.  The
temperature and the scores that texts of each length reach are set on rows kept
from training.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"

_WORD = re.compile(r"[^\W\d_]+")

#: Characters of a text whose subwords are hashed at a time.
_PIECE_CHARS = 1 << 18

#: Longest n-gram of a word, its two border marks included.
_LONGEST = 4

#: The least score of a length is this part of a low quantile of right answers, so that clean text stays.
_REFUSED, _MARGIN = 0.005, 0.85

#: Right answers from which a least score is taken, if there are as many.
_ENOUGH = 200


def _pieces(text: str) -> Iterator[str]:
    """The words of ``text`` in lower case, each as ``<word>``, in pieces of bounded length."""
    marked = "".join(f"<{w}>" for w in _WORD.findall(text.lower()))
    start = 0
    while start < len(marked):
        end = marked.find("<", start + _PIECE_CHARS)
        end = len(marked) if end < 0 else end
        yield marked[start:end]
        start = end


def subwords(text: str, bits: int) -> Iterator[np.ndarray]:
    """Buckets (of ``2 ** bits``) of all words and their 1- to 4-grams, in arrays; none without letters."""
    for piece in _pieces(text):
        codes = np.frombuffer(piece.encode("utf-32-le", "replace"), np.uint32)
        opening = codes == ord("<")
        grams, inside = codes * np.uint32(0x9E3779B1), np.ones(len(codes), bool)
        words = np.zeros(len(codes), np.uint32)
        found = []
        for n in range(1, _LONGEST + 1):
            if n > 1:
                # A gram ends where the next word begins.
                inside = inside[:-1] & ~opening[n - 1:]
                grams = (grams[:-1] ^ (grams[:-1] >> np.uint32(15))) * np.uint32(0x85EBCA77) + codes[n - 1:]
            kept = np.where(inside, grams * np.uint32(0xC2B2AE3D), np.uint32(0))
            words[:len(kept)] += kept
            found.append(kept[inside])
        # A word is hashed as the sum of its grams.
        found.append(np.add.reduceat(words, np.flatnonzero(opening), dtype=np.uint32) * np.uint32(0x27D4EB2F))
        yield np.concatenate(found) >> np.uint32(32 - bits)


@dataclass
class LanguageModel:
    """A trained classifier; ``scores`` holds each bucket's share in the class scores.

    ``typical`` is the usual class score of each language's texts, and ``least`` the
    part of it that a text of 2 ** i subwords must reach.  Without rows to set them
    on, and with a single language, no text with letters is rejected.
    """

    languages: list[str]
    bits: int
    scores: np.ndarray
    temperature: float
    typical: np.ndarray
    least: np.ndarray

    def _mean_scores(self, text: str) -> tuple[np.ndarray, int]:
        """Class scores of a text and the number of its subwords."""
        total, n = np.zeros(len(self.languages)), 0
        if self.languages:
            for found in subwords(text, self.bits):
                total += np.ones(len(found), np.float32) @ self.scores.take(found, axis=0)
                n += len(found)
        return total / max(n, 1), n

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, score and whether it is accepted, for a whole text.

        A null text or one without letters is :data:`UNKNOWN` with score 0 and is
        rejected.
        """
        means, n = self._mean_scores(text or "")
        if not n or not any(c.isalpha() for c in text):  # fractions and the like are word characters too
            return UNKNOWN, 0.0, False
        best = int(means.argmax())
        least = self.least[min(n.bit_length(), len(self.least)) - 1] * self.typical[best]
        return self.languages[best], float(_softmax(means * self.temperature)[best]), bool(means[best] >= least)

    def calibrate(self, texts: list[str], labels: list[str]) -> None:
        """Set ``typical`` and ``least`` from the right answers for ``texts`` and for their beginnings."""
        right = []  # language, score, size, whole text or not
        for text, label in zip(texts, labels):
            words, truth = _WORD.findall(text), self.languages.index(label)
            for size in [*(1 << i for i in range((len(words) - 1).bit_length())), len(words)]:
                means, n = self._mean_scores(" ".join(words[:size]))
                if means.argmax() == truth:
                    right.append((truth, means[truth], n.bit_length() - 1, size == len(words)))
        if not right:
            return
        language, score, size, whole = map(np.array, zip(*right))
        for i in set(language[whole]):
            self.typical[i] = np.median(score[whole & (language == i)])
        known = self.typical[language] > 0
        part, size = score[known] / self.typical[language[known]], size[known]
        if len(part):
            least = []
            for i in range(size.max() + 1):
                away = np.abs(size - i)  # sizes with few texts borrow from the next ones
                least.append(_MARGIN * np.quantile(part[away <= np.sort(away)[:_ENOUGH][-1]], _REFUSED))
            self.least = np.array(least)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def _train(texts: list[str], labels: list[str], bits: int, width: int, epochs: int, seed: int) -> LanguageModel:
    languages = sorted(set(labels))
    if not languages:
        return LanguageModel([], bits, np.zeros((1 << bits, 0)), 1.0, np.zeros(0), np.zeros(1))
    rng = np.random.default_rng(seed)
    rows, used = [], []
    for text, label in zip(texts, labels):
        found = list(subwords(text, bits))
        if found:
            at, n = np.unique(np.concatenate(found), return_counts=True)
            rows.append((at, n / n.sum(), languages.index(label)))
            used.append((text, label))
    order = rng.permutation(len(rows))
    kept, training = order[: len(rows) // 5], order[len(rows) // 5:]
    embeddings = rng.normal(0, 0.1, (1 << bits, width))
    output = np.zeros((width, len(languages)))
    for epoch in range(epochs):
        rate = 20.0 * (1 - epoch / epochs)
        for i in rng.permutation(training):
            at, weight, label = rows[i]
            mean = weight @ embeddings[at]
            error = _softmax(mean @ output)
            error[label] -= 1
            back = output @ error
            output -= rate * 0.05 * np.outer(mean, error)
            embeddings[at] -= rate * np.outer(weight, back)
    scores = embeddings @ output
    model = LanguageModel(languages, bits, scores.astype(np.float32), 1.0, np.zeros(len(languages)), np.zeros(1))
    if len(kept):
        logits = np.array([rows[i][1] @ scores[rows[i][0]] for i in kept])
        truth = np.array([rows[i][2] for i in kept])
        at = np.arange(len(truth))
        model.temperature = min((0.25, 0.5, 1.0, 2.0, 4.0, 8.0),
                                key=lambda t: -np.log(_softmax(logits * t)[at, truth] + 1e-9).mean())
        model.calibrate(*zip(*(used[i] for i in kept)))
    return model


def train_language_model(labelled: DataFrame, per_language: int = 600, max_chars: int = 10_000, bits: int = 15,
                         width: int = 16, epochs: int = 6, seed: int = 7) -> LanguageModel:
    """Fit a classifier to ``labelled`` (``text``, ``lang``).

    At most ``per_language`` rows of each language, chosen by a hash of the text
    among those of up to ``max_chars`` characters, reach the driver; rows without
    letters or language are left out.  Without any usable row every prediction
    is :data:`UNKNOWN`.
    """
    usable = labelled.select("text", "lang", F.xxhash64("text", F.lit(seed)).alias("order")).where(
        F.col("lang").isNotNull() & (F.length("text") <= max_chars) & F.col("text").rlike(r"\p{L}"))
    slot = F.pmod("order", F.lit(per_language))
    picked = F.broadcast(usable.groupBy("lang", slot).agg(F.min("order").alias("order")).select("lang", "order"))
    rows = sorted(set(map(tuple, usable.join(picked, ["lang", "order"]).dropDuplicates(["lang", "order"]).select("text", "lang").collect())))
    return _train([text for text, _ in rows], [lang for _, lang in rows], bits, width, epochs, seed)


def predicted(model: LanguageModel, text: Column) -> Column:
    """A struct of ``lang``, ``score`` (0 to 1) and ``accepted`` for each whole text.

    Null and letterless texts give :data:`UNKNOWN`, 0 and false.
    """
    @F.pandas_udf("lang string, score double, accepted boolean")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([model.predict(t) for t in texts], columns=["lang", "score", "accepted"])

    return predict(text)
