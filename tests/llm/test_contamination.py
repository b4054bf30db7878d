"""Benchmark passages in documents, held against a search of every window."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from shoplane.llm import contamination

DOCS, ITEMS = "doc_id long, text string", "item_id long, text string"


def shingles(words):
    return [tuple(words[i:i + 5]) for i in range(len(words) - 4)]


def best_similarity(document, item):
    """The highest weighted Jaccard similarity of any passage as long as the item."""
    ours, theirs = shingles(document), shingles(item)
    best = 0.0
    for start in range(max(len(ours) - len(theirs), 0) + 1):
        window = ours[start:start + len(theirs)]
        shared = sum((Counter(window) & Counter(theirs)).values())
        best = max(best, shared / (len(window) + len(theirs) - shared))
    return best


def test_passages_near_the_threshold_are_found(spark):
    rng = random.Random(5)
    draw = lambda n: [f"w{rng.randrange(400)}" for _ in range(n)]
    items = {i: draw(rng.choice([30, 45, 60])) for i in range(30)}
    docs = {}
    for i in range(300):
        passage = list(items[i % 30])
        for _ in range(rng.randrange(3)):
            passage[rng.choice([rng.randrange(len(passage)), 0, -1])] = "changed"
        cut = rng.randrange(5)
        docs[i] = draw(rng.randrange(40)) + passage[cut:] + draw(rng.randrange(40))
    expected = {(d, i): best_similarity(words, items[i]) for d, words in docs.items() for i in [d % 30]}
    expected = {pair: similarity for pair, similarity in expected.items() if similarity >= 0.8}
    found = contamination.contaminated(spark.createDataFrame([(d, " ".join(w)) for d, w in docs.items()], DOCS),
                                       spark.createDataFrame([(i, " ".join(w)) for i, w in items.items()], ITEMS))
    found = {(r.doc_id, r.item_id): r.similarity for r in found.collect()}
    assert min(expected.values()) < 0.83 and 100 < len(expected) < 300
    assert set(found) <= set(expected) and len(found) >= 0.99 * len(expected)
    assert all(abs(found[pair] - expected[pair]) < 1e-9 for pair in found)


def test_few_windows_are_compared_with_few_items(spark):
    rng = random.Random(6)
    draw = lambda n: [f"w{rng.randrange(3000)}" for _ in range(n)]
    items = [draw(40) for _ in range(500)]
    # Half of the documents hold an item, the others only parts of several.
    docs = [draw(60) + item + draw(60) for item in items[:50]] + [sum((x[:12] for x in items[i:i + 12]), []) for i in range(50)]
    docs = spark.createDataFrame([(i, " ".join(d)) for i, d in enumerate(docs)], DOCS)
    benchmark = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)], ITEMS).select(
        "item_id", contamination._shingles(contamination._words(F.col("text")), 5).alias("window"))
    prints = contamination._with_simhash(benchmark).selectExpr("*", "item_id as item_row")
    windows = contamination._with_simhash(contamination._windows(docs, prints, 5, 0.8)).cache()
    assert {r.doc_id for r in windows.select("doc_id").distinct().collect()} == set(range(50))
    assert windows.count() < 50 * 10
    assert contamination._candidates(windows, prints).count() < 3 * windows.count()


def test_long_repetitive_texts_and_odd_rows(spark, monkeypatch):
    item = " ".join(f"w{i}" for i in range(40))
    docs = spark.createDataFrame([(1, f"{item} " * 500), (2, "w1 w2 w3 w4 w5 " * 4000), (None, item), (None, item), (3, None), (4, ""),
                                  (5, "none of it"), (5, f"x {item}")], DOCS)
    benchmark = spark.createDataFrame([(7, item), (7, item), (8, None), (None, "")], ITEMS)
    for most in (contamination.BROADCAST_STARTS, 0):
        monkeypatch.setattr(contamination, "BROADCAST_STARTS", most)
        found = contamination.contaminated(docs, benchmark).collect()
        assert sorted(((r.doc_id or 0), r.item_id, r.start, r.n_words, r.similarity) for r in found) == [
            (0, 7, 0, 40, 1.0), (1, 7, 0, 40, 1.0), (5, 7, 1, 40, 1.0)]
