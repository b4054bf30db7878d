"""Token counts of whole texts by greedy longest match, without building tokens.

The vocabulary is a trie with failure links: where no child continues a match,
the link leads to the node for what is left once the longest pieces before it
are taken, and the number of pieces taken is stored with it.  Every character
is read once.
"""

from __future__ import annotations

import base64
from collections import deque
from collections.abc import Iterable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplane.llm.batches import slices

#: Words whose counts a task remembers before it starts afresh.
_WORDS_KEPT = 500_000


def read_ranks(path: str) -> list[bytes]:
    """The pieces of a rank file: one base64 piece and its rank on each line."""
    return [base64.b64decode(line.split()[0]) for line in Path(path).read_bytes().splitlines() if line.strip()]


class PieceCounter(dict):
    """Number of pieces by word, counted when first asked for.

    A word begins with a space, so pieces that begin with one match only at its
    start.  A word that the vocabulary can't spell counts as one piece.
    """

    def __init__(self, vocabulary: Iterable[bytes]):
        super().__init__()
        self._next: dict[int, int] = {}
        ends, nodes = set(), 1
        for piece in vocabulary:
            node = 0
            for byte in piece:
                key = node << 8 | byte
                if key not in self._next:
                    self._next[key] = nodes
                    nodes += 1
                node = self._next[key]
            if node:
                ends.add(node)
        self._link, self._taken = [-1] * nodes, [0] * nodes
        children: dict[int, list[tuple[int, int]]] = {}
        for key, node in self._next.items():
            children.setdefault(key >> 8, []).append((key & 255, node))
        queue = deque([0])
        while queue:
            parent = queue.popleft()
            for byte, node in children.get(parent, ()):
                queue.append(node)
                if node in ends:
                    self._link[node], self._taken[node] = 0, 1
                    continue
                taken, back = self._taken[parent], self._link[parent]
                while back >= 0 and back << 8 | byte not in self._next:
                    taken += self._taken[back]
                    back = self._link[back]
                if back >= 0:
                    self._link[node], self._taken[node] = self._next[back << 8 | byte], taken

    def __missing__(self, word: bytes) -> int:
        self[word] = count = self._count(b" " + word)
        return count

    def _count(self, word: bytes) -> int:
        following, link, taken = self._next, self._link, self._taken
        node = count = 0
        for byte in word:
            while (found := following.get(node << 8 | byte)) is None:
                if link[node] < 0:
                    return 1
                count += taken[node]
                node = link[node]
            node = found
        while node:
            if link[node] < 0:
                return 1
            count += taken[node]
            node = link[node]
        return count

    def of_text(self, text: bytes) -> tuple[int, int]:
        """Words and pieces of a whole UTF-8 text."""
        if len(self) > _WORDS_KEPT:
            self.clear()
        words = text.split()
        return len(words), sum([self[w] for w in words])


def token_counts(docs: DataFrame, vocabulary: list[bytes]) -> DataFrame:
    """``(doc_id, n_words, n_tokens)`` for every row of ``docs`` (``doc_id``, ``text``).

    Words are parted by ASCII white space.  Null, empty and blank texts count
    zero; repeated rows each get a row; other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PieceCounter(vocabulary)
        for batch in batches:
            for part in slices(batch):
                counts = [counter.of_text(t or b"") for t in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([w for w, _ in counts], pa.int64()),
                     pa.array([n for _, n in counts], pa.int64())], ["doc_id", "n_words", "n_tokens"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return rows.mapInArrow(run, "doc_id long, n_words long, n_tokens long")
