"""Token ids in binary files, with constant-time access by document.

A store is a folder.  Its shards hold nothing but ids, as little-endian unsigned
integers of 16 bits, or of 32 for larger vocabularies, in ascending order of the
documents' ids.  A minimal perfect hash a slot of its own among as many slots as there are documents; the slot holds the
place of the document's ids and a fingerprint of its key, which tells documents that
the store doesn't have.
"""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shoplane.llm.batches import slices
from shoplane.llm.packing import word_ids
from shoplane.llm.storage import open_storage

#: Documents that one file of the index holds at most, on average.
KEYS_PER_FILE = 1 << 20

#: Ids of a shard that one task reads, on average.
_READ_TOGETHER = 4 * 1024 * 1024

#: Bytes of ids that a task hands on at a time.
_BATCH_BYTES = 16 * 1024 * 1024

_SLOT = np.dtype([("fingerprint", "<u8"), ("shard", "<u4"), ("at", "<u8"), ("length", "<u8")])
_KEY = "doc_id long, copy long"
_PLACE = "shard int, at long, length long"


# --- minimal perfect hash --------------------------------------------------------

def _mixed(values: np.ndarray) -> np.ndarray:
    """Every 64-bit value as another one, near values far apart (the finaliser of SplitMix64)."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


class Keys:
    """Document keys: an id and the number of the row among those that repeat the id.

    Rows without an id count downwards from -1, so they can't meet an id.
    """

    def __init__(self, ids: np.ndarray, copies: np.ndarray):
        self.ids, self.copies = ids.astype("<i8").view("<u8"), copies.astype("<i8").view("<u8")

    @classmethod
    def from_arrow(cls, ids: pa.Array, copies: pa.Array) -> Keys:
        copies = copies.to_numpy(zero_copy_only=False)
        missing = ids.is_null().to_numpy(zero_copy_only=False)
        return cls(ids.fill_null(0).to_numpy(zero_copy_only=False), np.where(missing, -1 - copies, copies))

    def __len__(self) -> int:
        return len(self.ids)

    def __getitem__(self, chosen: np.ndarray) -> Keys:
        return Keys(self.ids[chosen], self.copies[chosen])

    def hashes(self, seed: int) -> np.ndarray:
        return _mixed(_mixed(self.ids + np.uint64(seed * 0x9E3779B97F4A7C15 % 2**64)) + self.copies)


def perfect_levels(keys: Keys) -> list[np.ndarray]:
    """Bit arrays that give every one of the distinct ``keys`` a slot of its own.

    A key takes the bit it hashes to if no other key does; the rest try again in
    the next, smaller array.  A key's slot is the number of set bits before its own.
    """
    levels = []
    while len(keys):
        size = 2 * len(keys) + 1
        at = (keys.hashes(len(levels)) % np.uint64(size)).astype(np.int64)
        alone = np.bincount(at, minlength=size) == 1
        levels.append(alone)
        keys = keys[~alone[at]]
    return levels


def slots(levels: list[np.ndarray], keys: Keys) -> np.ndarray:
    """The slot of every key; -1 for some of the keys that the levels weren't built from."""
    found, before = np.full(len(keys), -1, np.int64), 0
    for seed, level in enumerate(levels):
        at = (keys.hashes(seed) % np.uint64(len(level))).astype(np.int64)
        rank = np.cumsum(level)
        found = np.where((found < 0) & level[at], before + rank[at] - 1, found)
        before += int(rank[-1])
    return found


def _fingerprints(keys: Keys) -> np.ndarray:
    return keys.hashes(-1)


def pack_index(keys: Keys, shard: np.ndarray, at: np.ndarray, length: np.ndarray) -> bytes:
    """An index file of at least one key: the bit arrays, and the slots in order."""
    levels = perfect_levels(keys)
    table, own = np.zeros(len(keys), _SLOT), slots(levels, keys)
    table["fingerprint"][own] = _fingerprints(keys)
    table["shard"][own], table["at"][own], table["length"][own] = shard, at, length
    out = io.BytesIO()
    np.savez(out, sizes=np.array([len(x) for x in levels], np.int64), slots=table,
             bits=np.packbits(np.concatenate(levels)))
    return out.getvalue()


class IndexFile:
    """An index file held in memory."""

    def __init__(self, content: bytes):
        stored = np.load(io.BytesIO(content))
        ends = np.cumsum(stored["sizes"])
        self.levels = np.split(np.unpackbits(stored["bits"])[:ends[-1]].astype(bool), ends[:-1])
        self.slots = stored["slots"]

    def find(self, keys: Keys) -> tuple[np.ndarray, np.ndarray]:
        """Which of ``keys`` are stored, and the slots of those."""
        own = slots(self.levels, keys)
        held = self.slots[own]  # -1 reads some slot, which the fingerprint then rejects
        known = (own >= 0) & (held["fingerprint"] == _fingerprints(keys))
        return known, held[known]


# --- writing ------------------------------------------------------------------------

def _id_bytes(tokenizer_file: str, end_id: int) -> int:
    """Bytes that one id of the tokenizer takes in a store."""
    return 2 if max(Tokenizer.from_file(tokenizer_file).get_vocab_size() - 1, end_id) < 1 << 16 else 4


def _write_shards(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int) -> DataFrame:
    """Write ids in order of ``doc_id``; one row for each document, with its place.

    A repeated task writes a new file, and only files named in the result count.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")  # tasks may run where the file isn't
    stored = f"<u{_id_bytes(tokenizer_file, end_id)}"
    names = ["shard", "file", "doc_id", "copy", "at", "length"]
    kinds = [pa.int32(), pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.int64()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = word_ids(definition), np.array([end_id], "<u4").tobytes()
        shard, out = TaskContext.get().partitionId(), None
        at, copy, before = 0, 0, None
        for batch in batches:
            for part in slices(batch):
                if out is None:
                    storage, base = open_storage(folder)
                    storage.create_dir(base, recursive=True)
                    name = f"{uuid.uuid4().hex}.ids"
                    out = storage.open_output_stream(f"{base}/{name}", compression=None)
                rows = []
                for doc_id, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    ids = np.frombuffer(encoder.of_text(text or "") + end, "<u4").astype(stored)
                    copy = copy + 1 if at and doc_id == before else 0
                    before = doc_id
                    out.write(ids.data)
                    rows.append((shard, name, doc_id, copy, at, len(ids)))
                    at += len(ids)
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
        if out is not None:
            out.close()

    # The text's hash lets rows that repeat an id go to several tasks.
    order = [F.asc_nulls_first("doc_id"), F.xxhash64("text").asc()]
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "text").mapInArrow(
        run, f"shard int, file string, {_KEY}, at long, length long")


def _shards(places: DataFrame) -> DataFrame:
    """``(shard, file, start, first_id, carried)``: what lies before each shard.

    ``start`` ids are in the shards before it, and ``carried`` rows there have the
    id of its first row.  The driver sees one row for each shard.
    """
    ends = places.groupBy("shard", "file").agg(
        F.sum("length").alias("length"), F.min_by("doc_id", "at").alias("first_id"), F.max_by("doc_id", "at").alias("last_id"),
        (F.max_by("copy", "at") + 1).alias("copies")).orderBy("shard").collect()
    rows, start, copies, last = [], 0, 0, None
    for end in ends:
        carried = copies if end.first_id == last else 0
        rows.append((end.shard, end.file, start, end.first_id, carried))
        copies, last = end.copies + (carried if end.last_id == end.first_id else 0), end.last_id
        start += end.length
    return places.sparkSession.createDataFrame(rows, "shard int, file string, start long, first_id long, carried long")


def _file_number(files: int) -> Column:
    """The index file that holds a key."""
    return F.pmod(F.xxhash64("doc_id", "copy"), F.lit(files)).cast("int")


def _write_index(keys: DataFrame, folder: str, files: int) -> DataFrame:
    """Write index files for ``keys`` with their places; ``(number, index_file)`` of each."""
    def run(key: tuple[pa.Scalar], rows: pa.Table) -> pa.Table:
        storage, base = open_storage(folder)
        storage.create_dir(base, recursive=True)
        rows, name = rows.combine_chunks(), f"{uuid.uuid4().hex}.npz"
        column = lambda name: pa.concat_arrays(rows.column(name).chunks)
        content = pack_index(Keys.from_arrow(column("doc_id"), column("copy")),
                             *[column(c).to_numpy(zero_copy_only=False) for c in ("shard", "at", "length")])
        with storage.open_output_stream(f"{base}/{name}", compression=None) as out:
            out.write(content)
        return pa.table({"number": pa.array([key[0].as_py()], pa.int32()), "index_file": [name]})

    numbered = keys.select(_file_number(files).alias("number"), "doc_id", "copy", "shard", "at", "length")
    return numbered.groupBy("number").applyInArrow(run, "number int, index_file string")


def write_tokens(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int = 2) -> DataFrame:
    """Store the token ids of ``docs`` (``doc_id``, ``text``) in ``folder``; returns the keys of its documents.

    Every document is its text's ids and then ``end_id``; a null or empty text has
    that one id alone.  A key is ``doc_id`` and ``copy``, which is 0 except for rows
    that repeat an id: they are numbered 0, 1, ...  Rows without an id come first.
    Other columns are ignored; an empty table gives an empty store.
    """
    spark = docs.sparkSession
    _write_shards(docs, tokenizer_file, f"{folder}/ids", end_id).write.parquet(f"{folder}/places")
    places = spark.read.parquet(f"{folder}/places")
    _shards(places).withColumn("id_bytes", F.lit(_id_bytes(tokenizer_file, end_id))).write.parquet(f"{folder}/shards")
    shards = spark.read.parquet(f"{folder}/shards")
    carried = F.when(F.col("doc_id").eqNullSafe(F.col("first_id")), F.col("carried")).otherwise(0)
    keys = places.join(shards.select("shard", "first_id", "carried"), "shard").withColumn("copy", F.col("copy") + carried)
    files = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-places.count() // KEYS_PER_FILE))
    _write_index(keys, f"{folder}/index", files).withColumn("files", F.lit(files)).write.parquet(f"{folder}/index-list")
    return keys.select("doc_id", "copy")


# --- reading ------------------------------------------------------------------------

def find_documents(keys: DataFrame, folder: str) -> DataFrame:
    """Look ``keys`` (``doc_id``, ``copy``) up: ``shard``, and where in it the ids begin and how many they are.

    Keys that the store doesn't have are left out, but for a chance of 1 in 2**64 each.
    """
    index = keys.sparkSession.read.parquet(f"{folder}/index-list")
    stored = index.select("files").first()
    names = ["doc_id", "copy", "shard", "at", "length"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage, base = open_storage(f"{folder}/index")
        opened, index_file = None, None
        for batch in batches:
            files = batch.column("index_file").to_numpy(zero_copy_only=False)
            bounds = [0, *(np.flatnonzero(files[1:] != files[:-1]) + 1), len(files)]
            for first, last in zip(bounds, bounds[1:]):
                part = batch.slice(first, last - first)
                if files[first] != opened:
                    opened = files[first]
                    with storage.open_input_stream(f"{base}/{opened}", compression=None) as stream:
                        index_file = IndexFile(stream.read())
                known, found = index_file.find(Keys.from_arrow(part.column("doc_id"), part.column("copy")))
                part = part.filter(pa.array(known))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("copy"), pa.array(found["shard"].astype(np.int32)),
                     pa.array(found["at"].astype(np.int64)), pa.array(found["length"].astype(np.int64))], names)

    numbered = keys.select("doc_id", "copy", _file_number(stored.files if stored else 1).alias("number"))
    named = numbered.join(index.select("number", "index_file"), "number").select("doc_id", "copy", "index_file")
    return named.repartition("index_file").sortWithinPartitions("index_file").mapInArrow(run, f"{_KEY}, {_PLACE}")


def read_documents(found: DataFrame, folder: str) -> DataFrame:
    """The ids at the places in ``found``: ``doc_id``, ``copy``, ``start``, ``length`` and ``ids``.

    ``start`` is the number of ids of all documents before it; ``ids`` are little-endian
    unsigned 32-bit integers, whatever the store holds.
    """
    names = ["doc_id", "copy", "start", "length", "ids"]
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
    batch_of = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage, base = open_storage(f"{folder}/ids")
        opened, stream = None, None
        for batch in batches:
            rows, held = [], 0
            for doc_id, copy, file, id_bytes, start, at, length in zip(*(c.to_pylist() for c in batch.columns)):
                if file != opened:
                    opened, stream = file, storage.open_input_file(f"{base}/{file}")
                ids = np.frombuffer(stream.read_at(id_bytes * length, id_bytes * at), f"<u{id_bytes}").astype("<u4").tobytes()
                rows.append((doc_id, copy, start + at, length, ids))
                held += len(ids)
                if held > _BATCH_BYTES:
                    yield batch_of(rows)
                    rows, held = [], 0
            if rows:
                yield batch_of(rows)

    shards = found.sparkSession.read.parquet(f"{folder}/shards").select("shard", "file", "id_bytes", "start")
    placed = found.join(shards, "shard").select("doc_id", "copy", "file", "id_bytes", "start", "at", "length")
    # Neighbouring documents are read together; a long shard is read by several tasks.
    near = placed.repartition("file", F.floor(F.col("at") / _READ_TOGETHER)).sortWithinPartitions("file", "at")
    return near.mapInArrow(run, f"{_KEY}, start long, length long, ids binary")


def stored_documents(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int = 2) -> DataFrame:
    """Store ``docs``, then read every document back by its key."""
    return read_documents(find_documents(write_tokens(docs, tokenizer_file, folder, end_id), folder), folder)
