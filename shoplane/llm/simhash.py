"""Near-duplicate documents by SimHash.

A document's fingerprint is the bitwise majority over the XXH64 hashes of its
word shingles.  Links between fingerprints come from a range join in an
embedding: each pair of bits is a segment, a fingerprint maps to the 32
popcounts of its segments, and the Manhattan distance of two such vectors never
exceeds the Hamming distance of the fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplane.llm.batches import slices
from shoplane.llm.components import component_roots
from shoplane.session import shared_dir

HASH_SEED = 42

#: Low bit of each two-bit segment.
_LOW = 0x5555555555555555

#: Members of one grid cell that a task compares with each other; larger cells
#: are compared block by block in separate tasks.
CELL_BLOCK = 2048

#: Rows gathered before runs of equal cells are compared.
_CHUNK_ROWS = 200_000


def fingerprint(text: bytes | None, shingle: int) -> int:
    """The 64-bit fingerprint of one UTF-8 text; 0 if it has no word."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    width = min(shingle, len(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate(([0], ends[:-1]))[: len(words) - width + 1].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in zip(starts, (ends[width - 1:] - 1).tolist())],
                      np.uint64)
    counts = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[part:part + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.uint32)
    majority = np.packbits(2 * counts > len(hashes), bitorder="little")
    return int(majority.view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """``(doc_id, fp)`` for every row of ``docs`` (``doc_id`` of any type, ``text``), fp as a signed long."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                prints = [fingerprint(t, shingle) for t in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(prints, pa.int64())], ["doc_id", "fp"])

    rows = docs.select("doc_id", F.col("text").cast("binary"))
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, fp long")


def segment_counts(fp: Column) -> Column:
    """The popcount of every two-bit segment, in unary (00, 01, 11) and in place.

    In unary, the Manhattan distance of two vectors is the bit count of their XOR.
    """
    high = F.shiftrightunsigned(fp, 1)
    some = fp.bitwiseOR(high).bitwiseAND(F.lit(_LOW))
    both = fp.bitwiseAND(high).bitwiseAND(F.lit(_LOW))
    return some.bitwiseOR(F.shiftleft(both, 1))


def _cell_masks(max_bits: int) -> list[int]:
    """Masks of the grids: all choices of three of ``max_bits + 3`` coordinate groups.

    Vectors within Manhattan distance ``max_bits`` differ in at most that many
    groups, so they agree on three groups and share the cell of some grid.
    """
    groups = [sum(3 << 2 * int(s) for s in part) for part in np.array_split(np.arange(32), max_bits + 3)]
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    return [signed(a | b | c) for a, b, c in combinations(groups, 3)]


def close_pairs(cells: np.ndarray, vectors: np.ndarray, prints: np.ndarray,
                max_bits: int) -> tuple[list[int], list[int]]:
    """Links that connect, within each run of equal ``cells``, all prints within ``max_bits``.

    Rows are positions in the arrays.  A run's links form a forest: pairs that
    earlier links already connect are left out, so their number stays below the
    run's length.
    """
    parent = np.arange(len(cells))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    left, step, out = np.arange(len(cells)), 1, ([], [])
    while True:
        left = left[left + step < len(cells)]
        left = left[cells[left] == cells[left + step]]
        if not left.size:
            return out
        right = left + step
        near = np.bitwise_count(vectors[left] ^ vectors[right]) <= max_bits
        near &= parent[left] != parent[right]
        a, b = left[near], right[near]
        exact = np.bitwise_count(prints[a] ^ prints[b]) <= max_bits
        for i, j in zip(a[exact].tolist(), b[exact].tolist()):
            x, y = root(i), root(j)
            if x != y:
                parent[max(x, y)] = min(x, y)
                out[0].append(i)
                out[1].append(j)
        if exact.any():
            parent[left] = parent[parent[left]]
            parent[right] = parent[parent[right]]
        step += 1


def _cells(prints: DataFrame, max_bits: int) -> DataFrame:
    """``(fp, node, cell)``: every fingerprint in its cell of every grid.

    A cell with more than :data:`CELL_BLOCK` members is dealt out in blocks, one
    new cell for each pair of blocks, so that no task holds a whole large cell
    and every pair still meets.
    """
    vector = segment_counts(F.col("fp"))
    grids = F.array(*[F.xxhash64(F.lit(i), vector.bitwiseAND(F.lit(m))) for i, m in enumerate(_cell_masks(max_bits))])
    cells = prints.select("fp", "node", F.explode(grids).alias("cell"))
    large = cells.groupBy("cell").agg(F.ceil(F.count("*") / CELL_BLOCK).alias("blocks")).where("blocks > 1").checkpoint()
    if large.isEmpty():
        return cells
    own = F.pmod(F.xxhash64("fp"), F.coalesce("blocks", F.lit(1)))
    paired = cells.join(large, "cell", "left").withColumn("own", own).withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("blocks", F.lit(1)) - 1)))
    return paired.select("fp", "node", F.when(F.col("blocks").isNull(), F.col("cell")).otherwise(
        F.xxhash64("cell", F.least("own", "other"), F.greatest("own", "other"))).alias("cell"))


def links(prints: DataFrame, max_bits: int) -> DataFrame:
    """``(u, v)``: links connecting the distinct fingerprints ``(fp, node)`` within ``max_bits`` bits.

    Two nodes are connected by the links exactly if a chain of fingerprints, each
    within ``max_bits`` of the next, leads from one to the other.
    """
    def compare(table: pa.Table) -> pa.RecordBatch:
        cells, nodes, fps = (table.column(c).to_numpy() for c in ("cell", "node", "fp"))
        fps = fps.view(np.uint64)
        low, high = np.uint64(_LOW), fps >> np.uint64(1)
        vectors = ((fps | high) & low) | ((fps & high & low) << np.uint64(1))
        a, b = close_pairs(cells, vectors, fps, max_bits)
        return pa.RecordBatch.from_arrays([pa.array(nodes[a], pa.int64()), pa.array(nodes[b], pa.int64())], ["u", "v"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        rows = 0
        for batch in batches:
            held.append(batch)
            rows += batch.num_rows
            if rows >= _CHUNK_ROWS:
                table = pa.Table.from_batches(held).combine_chunks()
                cells = table.column("cell").to_numpy()
                whole = int(np.searchsorted(cells, cells[-1]))  # the last cell may go on
                yield compare(table.slice(0, whole))
                held = table.slice(whole).to_batches()
                rows = table.num_rows - whole
        if held:
            yield compare(pa.Table.from_batches(held))

    cells = _cells(prints, max_bits).repartition("cell").sortWithinPartitions("cell")
    return cells.mapInArrow(run, "u long, v long")


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs`` (``doc_id``, ``text``).

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked;
    ``component_id`` is the smallest ``doc_id`` that links lead to.  A null,
    empty or blank text has fingerprint zero and is linked like any other; a text
    of fewer than ``shingle`` words is one shingle.  Repeated rows each get a
    row.  Rows without ``doc_id`` take part in links and have a null
    ``component_id`` only if no linked row has an id.  Other columns are ignored.
    """
    shared_dir(docs.sparkSession)
    prints = fingerprints(docs, shingle).checkpoint()
    # Rows without an id still need a node of their own to link their fingerprint.
    distinct = prints.groupBy("fp").agg(F.min("doc_id").alias("first")).withColumn("node", F.col("fp")).checkpoint()
    roots = component_roots(links(distinct.select("fp", "node"), max_bits))
    grouped = distinct.join(roots, "node", "left").select("fp", "first", F.coalesce("root", "node").alias("root")).checkpoint()
    smallest = grouped.groupBy("root").agg(F.min("first").alias("component_id")).checkpoint()  # else a large group isn't split
    classes = grouped.join(smallest, "root").select("fp", "component_id")
    return prints.join(classes, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
