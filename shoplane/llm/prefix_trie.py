"""The tree of shared beginnings of conversations.

Conversations that begin with the same turns share the nodes of these turns, so a
model that caches prefixes reads them once.  Turns become positional columns, in
blocks of eight; one ROLLUP over a block's columns aggregates all prefixes that end
in it.  Longer conversations go on in further blocks, which are told apart by the
node that the block before them ends in, so all blocks are rolled up together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplane.llm.running import running_totals
from shoplane.session import shared_dir

#: Turns in one block of columns.
BLOCK = 8

#: Conversation ids that are joined to one text before hashing.
_IDS_TOGETHER = 4096

_TURNS = [f"t{n}" for n in range(1, BLOCK + 1)]
_NODE = "decimal(38,0)"


def _known(turns: DataFrame) -> DataFrame:
    """The turns of known conversations, missing roles and texts as empty."""
    return turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), "turn", *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")])


def numbered_turns(turns: DataFrame) -> DataFrame:
    """``turns`` with ``place`` 1, 2, ... within its conversation, in order of ``turn``, missing ones first.

    Missing roles and texts become empty, which also decide between equal turns, and
    rows without a ``conv_id`` are left out.
    """
    order = [F.asc_nulls_first("turn"), F.asc("role"), F.asc("text")]
    return running_totals(_known(turns), "conv_id", order, {"place": F.lit(1)})


def _turn_id(place: Column, content: Column) -> Column:
    """A number of 96 bits for a turn at its place; the sum over a prefix identifies the prefix."""
    digest = F.sha2(F.concat_ws(" ", place.cast("string"), content).cast("binary"), 256)
    high, low = (F.conv(F.substring(digest, at, 12), 16, 10).cast("decimal(15,0)") for at in (1, 13))
    return (high * F.lit(Decimal(2**48)) + low).cast(_NODE)


def _blocks(turns: DataFrame, size: Column) -> DataFrame:
    """``(conv_id, block, prior, total, t1, ..., t8)``: eight turns a row.

    Each turn is a struct of its id and size, null beyond the conversation's end;
    ``prior`` identifies the turns before the block and ``total`` those up to its end.
    """
    content = F.sha2(F.concat(F.octet_length("role").cast("string"), F.lit(" "), "role", "text").cast("binary"), 256)
    short = _known(turns).select("conv_id", "turn", content.alias("content"), size.cast("long").alias("size"))
    placed = running_totals(short, "conv_id", [F.asc_nulls_first("turn"), F.asc("content")], {"place": F.lit(1)})
    at = F.col("place") - 1
    turn = F.struct(_turn_id(F.col("place"), F.col("content")).alias("id"), "size")
    rows = placed.select("conv_id", F.floor(at / BLOCK).alias("block"), (at % BLOCK).alias("at"), turn.alias("turn"))
    rows = rows.groupBy("conv_id", "block").agg(
        *[F.max(F.when(F.col("at") == n, F.col("turn"))).alias(t) for n, t in enumerate(_TURNS)], F.sum("turn.id").alias("own"))
    summed = running_totals(rows, "conv_id", [F.asc("block")], {"total": F.col("own")})
    return summed.select("conv_id", "block", (F.col("total") - F.col("own")).cast(_NODE).alias("prior"),
                         F.col("total").cast(_NODE).alias("total"), *_TURNS)


def _rolled_up(blocks: DataFrame, totals: str) -> DataFrame:
    """``totals`` of every node: its ``node`` and ``parent``, ``depth`` and last turn's ``size``, and its block's columns."""
    columns = ", ".join(_TURNS)
    rows = blocks.sparkSession.sql(
        f"SELECT prior, block, {columns}, grouping_id() AS rolled, {totals} FROM {{blocks}} "
        f"GROUP BY prior, block, ROLLUP ({columns})", blocks=blocks)
    level = F.lit(BLOCK) - F.bit_count("rolled")
    last = F.get(F.array(*_TURNS), level - 1)
    # A block's start is the end of the one before it, but for the root; deeper levels than a conversation has are empty.
    rows = rows.withColumns({"level": level, "last": last}).where("last is not null or (level = 0 and block = 0)")
    ids = sum((F.coalesce(F.col(f"{t}.id"), F.lit(0)) for t in _TURNS), F.col("prior"))
    return rows.withColumns({
        "node": ids.cast(_NODE), "parent": (ids - F.col("last.id")).cast(_NODE), "depth": F.col("block") * BLOCK + F.col("level"),
        "size": F.coalesce("last.size", F.lit(0))}).drop("rolled", "level", "last")


def _subtree_totals(nodes: DataFrame, blocks: DataFrame) -> DataFrame:
    """``(node, saved_tokens, n_leaves)``: sums over each node and all below it.

    A node counts in its own block by the ROLLUP.  For the blocks above, it counts
    with its smallest conversation, which passes through all of them.
    """
    amounts = ["saved", "leaf"]
    owned = nodes.groupBy("conv_id", "block").agg(*[F.sum(a).alias(a) for a in amounts])
    passing = blocks.where(f"{_TURNS[-1]} is not null or block > 0").join(owned, ["conv_id", "block"], "left").fillna(0, amounts)
    below = running_totals(passing, "conv_id", [F.desc("block")], {f"{a}_below": F.col(a) for a in amounts})
    below = below.select("prior", "block", *_TURNS, *[(F.col(f"{a}_below") - F.col(a)).alias(a) for a in amounts])
    measures = nodes.select("prior", "block", *_TURNS, *amounts).unionByName(below.where("saved <> 0 or leaf <> 0"))
    return _rolled_up(measures, "sum(saved) AS saved_tokens, sum(leaf) AS n_leaves").select("node", "saved_tokens", "n_leaves")


def _end_digests(ends: DataFrame) -> DataFrame:
    """``(node, ends_sha256)``: the digest of the comma-joined ids of the conversations that end in a node.

    Ids are joined in runs first, so the task that hashes a node reads few rows, one at a time.
    """
    placed = running_totals(ends, "node", [F.asc("conv_id")], {"place": F.lit(1)})
    runs = placed.groupBy("node", F.floor((F.col("place") - 1) / _IDS_TOGETHER).alias("run")).agg(
        F.concat_ws(",", F.sort_array(F.collect_list("conv_id")).cast("array<string>")).alias("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            found = []
            for key, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if key == node:
                    digest.update(b"," + ids.encode())
                    continue
                if digest:
                    found.append((node, digest.hexdigest()))
                node, digest = key, hashlib.sha256(ids.encode())
            if found:
                yield digests(found)
        if digest:
            yield digests([(node, digest.hexdigest())])

    def digests(found: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(zip(*found), (pa.decimal128(38, 0), pa.string()))], ["node", "ends_sha256"])

    return runs.repartition("node").sortWithinPartitions("node", "run").select("node", "ids").mapInArrow(
        run, f"node {_NODE}, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, size: Column | None = None) -> DataFrame:
    """The nodes of the tree of prefixes of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    A node is a distinct sequence of first turns, equal in role and text; the root is
    the empty one.  Its members are the conversations that begin with it.  Columns:
    ``conv_id`` (its smallest member), ``depth``, ``parent_conv_id``, ``n_convs``
    (members), ``n_children``, ``n_leaves`` (childless nodes in its subtree, itself
    included), ``saved_tokens`` (over its subtree, each node's last turn's ``size``
    times the members beyond the first) and ``ends_sha256`` (of the comma-joined ids
    of members that end here, in ascending order).

    ``conversations`` (``conv_id``) may name conversations that have no turns; these
    are members of the root.  ``size`` defaults to the UTF-8 bytes of ``text``.
    Turns are ordered by ``turn``, missing ones first, equal ones by content; missing
    roles and texts are empty; rows without ``conv_id`` are left out, other columns
    ignored.  Without any conversation there is no node.
    """
    shared_dir(turns.sparkSession)
    blocks = _blocks(turns, F.octet_length("text") if size is None else size)
    if conversations is not None:
        ids = conversations.select(F.col("conv_id").cast("long")).where("conv_id is not null").distinct()
        silent = ids.join(blocks.where("block = 0").select("conv_id"), "conv_id", "left_anti")
        blocks = blocks.unionByName(silent.select("conv_id", F.lit(0).cast("long").alias("block"), *[
            F.lit(0).cast(_NODE).alias(c) for c in ("prior", "total")]), allowMissingColumns=True)
    blocks = blocks.checkpoint()
    nodes = _rolled_up(blocks, "min(conv_id) AS conv_id, count(*) AS n_convs").checkpoint()
    children = nodes.where("depth > 0").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, "node", "left").fillna(0, ["n_children"]).withColumns({
        "saved": (F.col("n_convs") - 1) * F.col("size"), "leaf": (F.col("n_children") == 0).cast("long")}).checkpoint()
    ends = blocks.groupBy("conv_id").agg(F.max_by("total", "block").alias("node"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    found = nodes.join(_subtree_totals(nodes, blocks), "node").join(_end_digests(ends), "node", "left").join(parents, "parent", "left")
    return found.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))
