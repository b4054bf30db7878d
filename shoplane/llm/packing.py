"""Packing tokenised documents into sequences of a fixed length.

The plan is minimum bin slack: take the longest piece left, find the fullest
feasible combination of other lengths for the rest of the sequence with a
bitset subset-sum program, remove it, and go on.  A combination is used as often
as the remaining counts allow, so the plan has at most about one entry for each
distinct length, however many pieces there are.  Spark then deals the pieces of
each length out to their places.
"""

from __future__ import annotations

import re
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplane.llm.batches import slices
from shoplane.session import shared_dir

#: Words whose ids a task remembers before it starts afresh.
_WORDS_KEPT = 600_000

#: Latin letters, then ASCII marks other than the apostrophe: the tokenizer
#: lower-cases the letters and takes the two parts on their own.
_LETTERS_AND_MARKS = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")

#: Characters that Python's ``split`` takes for white space and tokenizers don't.
_SEPARATORS = re.compile("[\x1c-\x1f]")



def _byte_characters() -> dict[int, str]:
    """The character that byte-level vocabularies write for each byte.

    Printable Latin-1 characters stand for themselves, the other bytes for the
    characters from U+0100 on.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = (b for b in range(256) if b not in printable)
    return {b: chr(b) for b in printable} | {b: chr(256 + n) for n, b in enumerate(others)}


class WordIds(dict):
    """Token ids by word, as little-endian unsigned 32-bit integers, found when first asked for.

    Only for tokenizers that lower-case, drop white space and never join text
    across it, as the one in ``word_bpe_49k.json``; a word's ids are then the
    same in any text.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer
        super().__init__()
        self._tokenizer = Tokenizer.from_str(definition)
        self._model = self._tokenizer.model
        self._characters = _byte_characters()

    def __missing__(self, word: str) -> bytes:
        parts = _LETTERS_AND_MARKS.fullmatch(word)
        if parts and (parts[2] or word != word.lower()):
            ids = self[parts[1].lower()] + (self[parts[2]] if parts[2] else b"")
        elif parts:  # lower-case letters need no normalising or splitting
            coded = self._model.tokenize(word.encode().decode("latin-1").translate(self._characters))
            ids = struct.pack(f"<{len(coded)}I", *[token.id for token in coded])
        else:
            coded = self._tokenizer.encode(word, add_special_tokens=False).ids
            ids = struct.pack(f"<{len(coded)}I", *coded)
        self[word] = ids
        return ids

    def of_text(self, text: str) -> bytes:
        """The ids of a whole text."""
        if len(self) > _WORDS_KEPT:
            self.clear()
        words = text.split(" ") if _SEPARATORS.search(text) else text.split()
        return b"".join([self[w] for w in words])


@lru_cache(maxsize=1)
def word_ids(definition: str) -> WordIds:
    """The tokenizer's ids by word, shared by the tasks that a worker process runs one after the other."""
    return WordIds(definition)


def pieces(docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int = 0) -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32)`` for ``docs`` (``doc_id``, ``text``).

    A document is its text's ids followed by ``end_id``.  Documents longer than
    ``capacity`` are cut into pieces of that length, the last one shorter.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")  # tasks may run where the file isn't

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_ids(definition)
        end, step = np.array([end_id], "<u4").tobytes(), 4 * capacity
        for batch in batches:
            for part in slices(batch):
                rows = []
                for doc_id, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    ids = encoder.of_text(text or "") + end
                    for number, at in enumerate(range(0, len(ids), step)):
                        cut = ids[at:at + step]
                        rows.append((doc_id, number, at // 4, len(cut) // 4, zlib.crc32(cut)))
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                    ["doc_id", "piece", "start", "length", "ids_crc32"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(run, "doc_id long, piece int, start long, length long, ids_crc32 long")


def fullest(counts: dict[int, int], room: int) -> list[int]:
    """Lengths, none used more often than ``counts`` has it, whose sum is the largest up to ``room``.

    Bit ``s`` of a bitset says that some combination of the lengths so far sums
    to ``s``; going back through the bitsets gives the combination.
    """
    full = (1 << room + 1) - 1
    sums, steps = 1, []
    for length in sorted((x for x in counts if x <= room and counts[x] > 0), reverse=True):
        left, take = min(counts[length], room // length), 1
        while left > 0:
            take = min(take, left)
            steps.append((length, take, sums))
            sums = (sums | sums << length * take) & full
            left -= take
            take *= 2
        if sums >> room & 1:
            break
    total, used = sums.bit_length() - 1, []
    for length, take, before in reversed(steps):
        if not before >> total & 1:
            total -= length * take
            used += [length] * take
    return used


def plan(counts: dict[int, int], capacity: int) -> list[tuple[list[int], int]]:
    """``(lengths, times)`` entries that use every counted length exactly as often as it occurs."""
    left, entries = dict(counts), []
    while left:
        longest = max(left)
        left[longest] -= 1
        used = [longest, *fullest(left, capacity - longest)]
        left[longest] += 1
        needs = {x: used.count(x) for x in set(used)}
        times = min(left[x] // n for x, n in needs.items())
        for x, n in needs.items():
            left[x] -= n * times
            if not left[x]:
                del left[x]
        entries.append((used, times))
    return entries


def _places(entries: list[tuple[list[int], int]]) -> list[tuple[int, int, int, int, int]]:
    """``(length, first, last, sequence, offset)``: where the pieces numbered first to last of a length go.

    The piece numbered ``first + i`` has its place in sequence ``sequence + i``.
    """
    rows, used, sequence = [], {}, 0
    for lengths, times in entries:
        for length, offset in zip(lengths, accumulate([0, *lengths])):
            first = used.get(length, 0)
            used[length] = first + times
            rows.append((length, first, first + times - 1, sequence, offset))
        sequence += times
    return rows


def _numbered(cut: DataFrame) -> DataFrame:
    """``cut`` with ``number``: 0, 1, ... among the pieces of the same length.

    Pieces are numbered within groups, and groups start where the counts of
    those before them end, so a frequent length is spread over all tasks.
    """
    groups = int(cut.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    grouped = cut.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = grouped.groupBy("length", "part").agg(F.count("*").alias("n")).select(
        "length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    within = Window.partitionBy("length", "part").orderBy("doc_id", "piece")
    return grouped.withColumn("within", F.row_number().over(within) - 1).join(starts, ["length", "part"]).withColumn(
        "number", F.col("before") + F.col("within")).drop("part", "within", "before")


def pack(docs: DataFrame, tokenizer_file: str, capacity: int = 2048) -> DataFrame:
    """Place every piece of ``docs`` (``doc_id``, ``text``) in a sequence of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``,
    ``sequence_id`` and ``offset``; offsets in a sequence run from 0 without gaps.
    A null or empty text is a document of one end token.  Repeated rows are
    packed each on their own; other columns are ignored; an empty table gives an
    empty result.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    cut = pieces(docs, tokenizer_file, capacity).checkpoint()
    # At most ``capacity`` rows reach the driver, whatever the number of pieces.
    counts = {r.length: r.n for r in cut.groupBy("length").agg(F.count("*").alias("n")).collect()}
    places = spark.createDataFrame(_places(plan(counts, capacity)),
                                   "length long, first long, last long, sequence long, at long")
    bands = places.groupBy("length").agg(F.sort_array(F.collect_list(
        F.struct("first", "last", "sequence", "at"))).alias("bands"))
    placed = _numbered(cut).join(F.broadcast(bands), "length").withColumn(
        "band", F.filter("bands", lambda b: (b.first <= F.col("number")) & (F.col("number") <= b.last))[0])
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32",
                         (F.col("band.sequence") + F.col("number") - F.col("band.first")).alias("sequence_id"),
                         F.col("band.at").alias("offset"))
