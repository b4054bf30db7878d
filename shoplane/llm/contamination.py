"""Benchmark passages that occur in documents.

Windows of an item's size get a SimHash, a multi-index over bit blocks finds the
items whose SimHash lies within a Hamming radius, and the exact similarity of
the weighted word shingles decides.  Only windows that start at a shingle of some
item are looked at, since one of these always reaches the highest similarity, and
only those with enough shingles of items to be similar to one are hashed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplane.llm.columns import once
from shoplane.session import shared_dir

#: Differing bits up to which a window is compared with an item.  Texts of
#: similarity 0.8 differ in about 10 of 64 bits; beyond 20 the share is under 0.1 %.
RADIUS = 20

#: Shingles of items that are broadcast at once (12 bytes each); a larger set of
#: items is searched in several passes.
BROADCAST_SHINGLES = 1_000_000

#: Window starts up to which the documents that hold them are found by a broadcast
#: (4 bytes a start, and 10 starts' worth for each document and length).
BROADCAST_STARTS = 4_000_000

#: Bit counts are summed three to a long, 22 bits apart.
_LANES = (1 | 1 << 22 | 1 << 44)


def _words(text: Column) -> Column:
    """Lower-case words of letters and digits."""
    found = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+")
    return F.filter(found, lambda w: w != "")


def _shingles(words: Column, width: int) -> Column:
    """Hashes of all runs of ``width`` words, in order."""
    return once(words, lambda w: F.when(F.size(w) < width, F.array().cast("array<bigint>")).otherwise(F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(w) - (width - 1), F.lit(1))), lambda i: F.xxhash64(F.slice(w, i, width)))))


def _with_simhash(rows: DataFrame) -> DataFrame:
    """Adds ``print``, the SimHash of the shingle hashes in ``window``, each as often as it occurs."""
    sums = F.expr(f"""transform(sequence(0, 21), k ->
        aggregate(window, 0L, (total, h) -> total + (shiftrightunsigned(h, k) & {_LANES}L)))""")
    return rows.withColumn("print", once(sums, lambda s: F.aggregate(
        F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"), lambda bits, b: bits.bitwiseOR(F.when(
            2 * F.call_function("shiftrightunsigned", s[b % 22], 22 * F.floor(b / 22).cast("int")).bitwiseAND(
                F.lit((1 << 22) - 1)) > F.size("window"),
            F.call_function("shiftleft", F.lit(1).cast("long"), b)).otherwise(F.lit(0).cast("long"))))))


def _blocks(fingerprint: str) -> Column:
    """``RADIUS + 1`` blocks of bits: prints within the radius agree on at least one."""
    edges = [64 * i // (RADIUS + 1) for i in range(RADIUS + 2)]
    return F.array(*[F.shiftrightunsigned(fingerprint, a).bitwiseAND(F.lit((1 << b - a) - 1)) * 32 + i
                     for i, (a, b) in enumerate(zip(edges, edges[1:]))])


def _counted(hashes: str) -> Column:
    """The hashes as a set in which the n-th occurrence of a hash is an element of its own."""
    return once(F.sort_array(hashes), lambda s: F.transform(s, lambda h, i: F.xxhash64(h, i - F.array_position(s, h))))


def _windows(docs: DataFrame, items: DataFrame, width: int, threshold: float) -> DataFrame:
    """Windows of ``docs`` as long as an item that can reach ``threshold``: ``doc_id``, ``length``, ``window``, ``start``.

    A window of ``w`` shingles and an item of ``length`` need ``threshold * (w + length) / (1 + threshold)``
    shingles in common, so a window with fewer shingles of any such item is left out before its
    shingles are copied or hashed.  Of equal windows of a document the first one stays.
    """
    known = F.broadcast(items.select(F.explode_outer("window").alias("h"), F.size("window").alias("length")).distinct())
    texts = docs.select("doc_id", "text")
    hashes = _shingles(_words(F.col("text")), width)
    # The outer form keeps the optimizer from testing the array's size first, which would hash every text twice over.
    hits = texts.select("doc_id", hashes.alias("hashes")).select(
        "doc_id", F.size("hashes").alias("n"), F.posexplode_outer("hashes").alias("at", "h")).join(known, "h")
    places = hits.groupBy("doc_id", "n", "length").agg(F.sort_array(F.collect_set("at")).alias("places"))
    needed = F.ceil(threshold * (F.least("n", "length") + F.col("length")) / (1 + threshold) - 1e-9).cast("int")
    start = lambda at: F.greatest(F.least(at, F.col("n") - F.col("length")), F.lit(0))
    full = F.filter("places", lambda at, i: F.get("places", i + F.col("needed") - 1) < start(at) + F.col("length"))
    starts = places.withColumn("needed", needed).select(
        "doc_id", "length", F.array_distinct(F.transform(full, start)).alias("starts")).where(F.size("starts") > 0)
    found = starts.groupBy(F.col("doc_id").alias("found_id")).agg(
        F.collect_list(F.struct("length", "starts")).alias("found")).checkpoint()
    n_starts = found.agg(F.sum(F.aggregate("found", F.lit(0), lambda n, f: n + F.size(f.starts) + 10))).first()[0] or 0
    if n_starts <= BROADCAST_STARTS:
        found = F.broadcast(found)
    spots = texts.join(found, F.col("doc_id").eqNullSafe(F.col("found_id"))).select(
        "doc_id", hashes.alias("hashes"), "found").select("doc_id", "hashes", F.explode_outer("found").alias("found"))
    windows = spots.select("doc_id", "hashes", "found.length", F.explode_outer("found.starts").alias("start")).select(
        "doc_id", "length", "start", F.slice("hashes", F.col("start") + 1, F.col("length")).alias("window"))
    return windows.groupBy("doc_id", "length", "window").agg(F.min("start").alias("start"))


def _candidates(windows: DataFrame, items: DataFrame) -> DataFrame:
    """Pairs of ``windows`` and ``items`` of one length whose prints differ in at most ``RADIUS`` bits, each once."""
    index = F.broadcast(items.select("item_row", F.size("window").alias("length"), F.col("print").alias("item_print"),
                                     F.explode_outer(_blocks("print")).alias("block")))
    shared = windows.withColumn("block", F.explode_outer(_blocks("print"))).join(index, ["length", "block"])
    near = shared.where(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS)
    # A pair meets in every block that its prints share; the first one counts.
    return near.where(F.array_intersect(_blocks("print"), _blocks("item_print"))[0] == F.col("block")).drop("block")


def _matches(docs: DataFrame, items: DataFrame, width: int, threshold: float) -> DataFrame:
    """Windows of ``docs`` similar to ``items``, whose ``window`` holds shingles of ``width`` words."""
    items = _with_simhash(items).withColumn("item_row", F.monotonically_increasing_id()).checkpoint()
    # Few windows are left here; a table of them keeps the plans below apart from the scan.
    windows = _with_simhash(_windows(docs, items, width, threshold)).checkpoint()
    sets = F.broadcast(items.select("item_row", "item_id", _counted("window").alias("item_set")))
    scored = _candidates(windows, items).join(sets, "item_row").withColumn(
        "similarity", once(F.size(F.array_intersect(_counted("window"), "item_set")), lambda shared: shared / (
            F.size("window") + F.size("item_set") - shared)))
    return scored.where(F.col("similarity") >= threshold).select(
        "doc_id", "item_id", "start", (F.size("window") + width - 1).alias("n_words"), "similarity")


def contaminated(docs: DataFrame, benchmark: DataFrame, width: int = 5, threshold: float = 0.8) -> DataFrame:
    """Benchmark items (``item_id``, ``text``) found in documents (``doc_id``, ``text``).

    One row for each pair of a document and an item of which some passage has a
    similarity of at least ``threshold``: ``doc_id``, ``item_id``, the ``start``
    word and ``n_words`` of the best passage, and its ``similarity`` (weighted
    Jaccard of the shingles of ``width`` words, each weighted by its number of
    occurrences).  Case, punctuation and white space don't matter.  An item of
    fewer than ``width`` words is one shingle; null, empty and wordless texts
    match nothing.  Repeated documents give one row; other columns are ignored.
    """
    shared_dir(docs.sparkSession)
    worded = benchmark.select("item_id", _words(F.col("text")).alias("words")).where(F.size("words") > 0)
    worded = worded.withColumn("width", F.least(F.size("words"), F.lit(width)))
    sizes = worded.groupBy("width").agg(F.sum(F.size("words")).alias("n")).orderBy("width").collect()
    passes = []
    for size in sizes:
        items = worded.where(F.col("width") == size.width).select(
            "item_id", _shingles(F.col("words"), size.width).alias("window"))
        parts = -(-size.n // BROADCAST_SHINGLES)
        passes += [_matches(docs, items.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part), size.width, threshold)
                   for part in range(parts)]
    if not passes:
        return docs.select("doc_id").where("false").select(
            "doc_id", *[F.lit(None).cast(kind).alias(name) for name, kind in (
                ("item_id", "long"), ("start", "int"), ("n_words", "int"), ("similarity", "double"))])
    best = reduce(DataFrame.unionAll, passes).groupBy("doc_id", "item_id").agg(F.max(F.struct(
        "similarity", (-F.col("start")).alias("back"), "n_words")).alias("best"))
    return best.select("doc_id", "item_id", (-F.col("best.back")).alias("start"), "best.n_words", "best.similarity")
