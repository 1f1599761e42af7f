"""The trie of conversation beginnings, from vertical bitmaps.

Conversations with the same first turn lie side by side and are cut into
shards.  A shard keeps, for every turn at every position, the set of its
conversations that have it, as a bitmap.  Starting from all conversations, the
set of a node is intersected with the turns that may follow; every non-empty
result is a child, its bit count the number of members, and the members that
end there are the node's end list.

A node that many conversations share is found by several shards.  Each shard
reports what only it can know, and sums over the shards give the whole trie.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.llm.ordered_digests import joined_sha256
from kestrel.llm.staging import staged

SHARD_CONVERSATIONS = 2048
SHARD_TURNS = 50_000
NOTHING = hashlib.sha256(b"").hexdigest()

NODES = ("shard bigint, place int, parent_place int, node binary, depth int, conv_id {id}, members int, "
         "turn_bytes bigint, ended int, first_end {id}, ends string")


def shard_nodes(ids: list, paths: list[list[bytes]], sizes: list[list[int]]) -> Iterator[tuple]:
    """Every node of one shard, parents first.

    Yields ``place, parent_place, node, depth, conv_id, members, turn_bytes,
    ended, first_end, ends`` for conversations in ascending order of id within
    each first turn.  ``node`` is a digest of the turns that lead to it.
    """
    postings: dict[tuple[int, bytes], int] = {}
    ended: dict[int, int] = {}
    for i, path in enumerate(paths):
        for position, turn in enumerate(path):
            postings[position, turn] = postings.get((position, turn), 0) | 1 << i
        ended[len(path)] = ended.get(len(path), 0) | 1 << i

    def listed(members: int) -> Iterator[int]:
        while members:
            lowest = members & -members
            yield lowest.bit_length() - 1
            members ^= lowest

    place = 0
    stack = [(-1, b"", 0, (1 << len(ids)) - 1, 0)]
    while stack:
        parent, node, depth, members, turn_bytes = stack.pop()
        over = members & ended.get(depth, 0)
        ends = [ids[i] for i in listed(over)]
        first = ids[(members & -members).bit_length() - 1] if depth else min(ids)
        yield (place, parent, node, depth, first, members.bit_count(), turn_bytes, len(ends),
               ends[0] if ends else None, ",".join(map(str, ends)) if ends else None)
        left = members ^ over
        while left:
            i = (left & -left).bit_length() - 1
            turn = paths[i][depth]
            child = members & postings[depth, turn]
            left &= ~child
            stack.append((place, hashlib.blake2b(node + turn, digest_size=16).digest(), depth + 1, child, sizes[i][depth]))
        place += 1


def indexed(turns: DataFrame) -> DataFrame:
    """Cut ordered ``conv_id, turn_id, turn_bytes`` rows into shards and list each shard's nodes."""
    kind = turns.schema["conv_id"].dataType.simpleString()

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() << 32
        names = [f.split(" ")[0] for f in NODES.split(", ")]
        ids, paths, sizes, n_turns = [], [], [], 0

        def told() -> pa.RecordBatch:
            columns = list(zip(*((shard, *node) for node in shard_nodes(ids, paths, sizes))))
            types = [pa.int64(), pa.int32(), pa.int32(), pa.binary(), pa.int32(), of, pa.int32(), pa.int64(), pa.int32(),
                     of, pa.string()]
            return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names)

        for batch in batches:
            of = batch.schema.field(0).type
            for conv, turn, size in zip(*(c.to_pylist() for c in batch.columns)):
                if not ids or conv != ids[-1]:
                    if len(ids) >= SHARD_CONVERSATIONS or n_turns >= SHARD_TURNS:
                        yield told()
                        shard += 1
                        ids, paths, sizes, n_turns = [], [], [], 0
                    ids.append(conv)
                    paths.append([])
                    sizes.append([])
                if turn is not None:
                    paths[-1].append(turn)
                    sizes[-1].append(size)
                    n_turns += 1
        if ids:
            yield told()

    return turns.mapInArrow(walk, NODES.format(id=kind))


def subtree_sums(table: pa.Table) -> pa.Table:
    """What one shard adds to its nodes' children, leaves and saved bytes.

    A node that several shards have is counted by the one that owns it, so
    that sums over the shards count every node below once.
    """
    rows = sorted(table.to_pylist(), key=lambda r: r["place"])
    children, leaves, saved = ([0] * len(rows) for _ in range(3))
    for r in reversed(rows):
        i, parent = r["place"], r["parent_place"]
        if r["owned"]:
            leaves[i] += not r["continued"]
            saved[i] += (r["n_convs"] - 1) * r["turn_bytes"]
        if parent >= 0:
            children[parent] += r["owned"]
            leaves[parent] += leaves[i]
            saved[parent] += saved[i]
    above = [rows[r["parent_place"]]["conv_id"] if r["parent_place"] >= 0 else None for r in rows]
    of = table.schema.field("conv_id").type
    return pa.table({
        "node": pa.array([r["node"] for r in rows], pa.binary()),
        "conv_id": pa.array([r["conv_id"] for r in rows], of),
        "depth": pa.array([r["depth"] for r in rows], pa.int64()),
        "parent_conv_id": pa.array(above, of),
        "n_convs": pa.array([r["n_convs"] for r in rows], pa.int64()),
        "n_children": pa.array(children, pa.int64()),
        "n_leaves": pa.array(leaves, pa.int64()),
        "saved": pa.array(saved, pa.int64()),
    })


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for every distinct beginning of the conversations in ``turns``.

    ``turns`` has ``conv_id, turn, role, text``; turns go by number (null
    first), then role and text.  ``conversations`` may name further
    ``conv_id``s, for conversations without any turn.  Returns

    - ``node``: a digest of the turns that lead here (empty for the root),
    - ``conv_id``, ``n_convs``: the smallest and the number of the conversations that begin like this,
    - ``depth``, ``parent_conv_id``: the number of turns, and the parent's ``conv_id`` (null for the root),
    - ``n_children``, ``n_leaves``: nodes one turn further, and childless nodes from here on,
    - ``saved_bytes``: text that need not be read again from here on, if shared turns are read once,
    - ``ends_sha256``: SHA-256 of the conversations that end here, ascending and joined by commas.

    Null roles and texts count as empty.  Rows without a ``conv_id`` belong to
    no conversation.  Repeated rows are turns like any other.  No conversation
    gives no row.  A task holds 16 bytes for each turn of a conversation.
    """
    known = turns.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    turn_id = F.unhex(F.md5(F.concat(F.length("role").cast("string"), F.lit(" "), "role", "text").cast("binary")))
    numbered = known.withColumn("turn_id", turn_id).select(
        "conv_id", F.row_number().over(order).alias("position"), F.first("turn_id").over(order).alias("opening"),
        "turn_id", F.octet_length("text").cast("long").alias("turn_bytes"))
    if conversations is not None:
        silent = conversations.where("conv_id IS NOT NULL").select("conv_id").distinct().join(
            known.select("conv_id"), "conv_id", "left_anti")
        numbered = numbered.unionByName(silent, allowMissingColumns=True)
    dealt = numbered.repartitionByRange("opening", "conv_id").sortWithinPartitions("opening", "conv_id", "position")
    found = staged(indexed(dealt.select("conv_id", "turn_id", "turn_bytes")), "shard-nodes")

    everywhere = Window.partitionBy("node")
    whole = found.select(
        "shard", "place", "parent_place", "node", "depth", "turn_bytes",
        F.min("conv_id").over(everywhere).alias("conv_id"),
        F.sum("members").over(everywhere).alias("n_convs"),
        (F.min("shard").over(everywhere) == F.col("shard")).alias("owned"),
        (F.sum(F.col("members") - F.col("ended")).over(everywhere) > 0).alias("continued"))
    kind = found.schema["conv_id"].dataType.simpleString()
    parts = whole.groupBy("shard").applyInArrow(
        subtree_sums, f"node binary, conv_id {kind}, depth bigint, parent_conv_id {kind}, n_convs bigint, "
                      "n_children bigint, n_leaves bigint, saved bigint")
    nodes = parts.groupBy("node").agg(
        *(F.first(c).alias(c) for c in ("conv_id", "depth", "parent_conv_id", "n_convs")),
        *(F.sum(c).alias(c) for c in ("n_children", "n_leaves")), F.sum("saved").alias("saved_bytes"))
    ends = joined_sha256(found.where("ends IS NOT NULL"), "node", ["first_end"], "ends", ",")
    return nodes.join(ends.withColumnRenamed("sha256", "ends_sha256"), "node", "left").fillna(NOTHING, ["ends_sha256"])
