"""Prefix trie of conversations, from vertical bitmaps.

Every distinct beginning of a conversation is a node: the sequence of its first
turns, role and text alike.  Conversations are cut into shards of consecutive
ids.  A shard indexes each (position, turn) to the bitset of its conversations
with that turn there.  The trie is then walked depth first: a node's bitset
intersected with the postings of the next position gives its children, the
number of bits their conversations, and the bitset of conversations of just that
length the ones that end there.

Shards hold their own piece of the trie, so a beginning that a third of all
conversations share is one row a shard.  Nodes of several shards are joined by a
128-bit key of their turns; each belongs to the first shard that has it, so that
sums over subtrees are sums over shards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sandlake.llm.texts import written

#: A shard ends with the conversation that reaches one of these, so bitsets and the arrays of a task stay small.
SHARD_CONVERSATIONS, SHARD_TURNS = 4096, 100_000
PIECES = pa.schema([
    ("shard", pa.int64()), ("place", pa.int32()), ("last", pa.int32()), ("parent", pa.int32()), ("node", pa.binary()),
    ("depth", pa.int64()), ("words", pa.int64()), ("n_convs", pa.int64()), ("conv_id", pa.int64()), ("inner", pa.bool_()),
    ("ends", pa.list_(pa.int64()))])
PIECES_SQL = ("shard long, place int, last int, parent int, node binary, depth long, words long, n_convs long, conv_id long, "
              "inner boolean, ends array<long>")
SUMS_SQL = ("node binary, conv_id long, depth long, n_convs long, parent_conv_id long, n_children long, n_leaves long, "
            "saved_tokens long")


def bits(members: int) -> Iterator[int]:
    """Places of the set bits, lowest first."""
    for block, value in enumerate(members.to_bytes(-(-members.bit_length() // 8), "little")):
        while value:
            yield block * 8 + (value & -value).bit_length() - 1
            value &= value - 1


def shard_nodes(names: list[int], turns: list[list[tuple[bytes, int]]]) -> list[tuple]:
    """The nodes of one shard in depth-first order, as ``(last, parent, node, depth, words, n_convs, conv_id, inner, ends)``.

    ``names`` are the conversations' ids in ascending order and ``turns`` the key
    and word count of each of their turns.  ``last`` is the place of the last
    node of the subtree.
    """
    postings: dict[tuple[int, bytes], int] = {}
    ended: dict[int, int] = {}
    for i, own in enumerate(turns):
        ended[len(own)] = ended.get(len(own), 0) | 1 << i
        for at, (turn, _) in enumerate(own):
            postings[at, turn] = postings.get((at, turn), 0) | 1 << i
    nodes, todo = [], [((1 << len(names)) - 1, -1, b"", 0, 0)]
    while todo:
        members, parent, key, depth, words = todo.pop()
        own = len(nodes)
        ends = members & ended.get(depth, 0)
        rest = members ^ ends
        nodes.append([own, parent, key, depth, words, members.bit_count(), names[(members & -members).bit_length() - 1],
                      rest != 0, [names[i] for i in bits(ends)]])
        while rest:
            turn, count = turns[(rest & -rest).bit_length() - 1][depth]
            child = members & postings[depth, turn]
            todo.append((child, own, xxhash.xxh3_128_digest(key + turn), depth + 1, count))
            rest ^= child
    for own in range(len(nodes) - 1, 0, -1):
        above = nodes[nodes[own][1]]
        above[0] = max(above[0], nodes[own][0])
    return nodes


def walk_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of every shard of a partition, whose turns are sorted by conversation and place."""
    first, shards = TaskContext.get().partitionId() << 32, 0

    def walked(names, turns):
        nodes = shard_nodes(names, turns)
        columns = [[first + shards] * len(nodes), range(len(nodes)), *zip(*nodes)]
        for at in range(0, len(nodes), 10_000):
            yield pa.RecordBatch.from_arrays(
                [pa.array(c[at:at + 10_000], type=f.type) for c, f in zip(columns, PIECES)], schema=PIECES)

    names, turns, size = [], [], 0
    for batch in batches:
        for name, turn, words in zip(*(c.to_pylist() for c in batch.columns)):
            if not names or names[-1] != name:
                if len(names) >= SHARD_CONVERSATIONS or size >= SHARD_TURNS:
                    yield from walked(names, turns)
                    names, turns, size, shards = [], [], 0, shards + 1
                names.append(name)
                turns.append([])
            if turn is not None:
                turns[-1].append((turn, words))
                size += 1
    if names:
        yield from walked(names, turns)


def subtree_sums(shard: pa.Table) -> pa.Table:
    """Each node's part of the sums over its subtree, from the nodes that belong to this shard."""
    shard = shard.sort_by("place")
    col = {name: shard[name].to_numpy() for name in ("last", "parent", "owned", "inner", "n_convs", "words", "conv_id")}
    place, parent = np.arange(len(shard)), np.maximum(col["parent"], 0)

    def below(values):
        until = np.concatenate([[0], np.cumsum(np.where(col["owned"], values, 0), dtype=np.int64)])
        return until[col["last"] + 1] - until[place]

    children = np.bincount(parent[1:], weights=col["owned"][1:], minlength=len(shard)).astype(np.int64)
    return pa.table({
        "node": shard["node"], "conv_id": shard["conv_id"], "depth": shard["depth"], "n_convs": shard["n_convs"],
        "parent_conv_id": pa.array(col["conv_id"][parent], mask=place == 0), "n_children": children,
        "n_leaves": below(~col["inner"]), "saved_tokens": below((col["n_convs"] - 1) * col["words"])})


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The trie of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``), as its nodes and its end lists.

    Nodes have the key ``node``, the least ``conv_id`` of their conversations,
    ``depth``, the parent's ``parent_conv_id`` (null for the root), ``n_convs``,
    ``n_children``, ``n_leaves`` and ``saved_tokens``: the words that need not be
    processed again if each node of the subtree is processed once.  End lists
    have ``node``, ``shard`` and the ids ``ends`` of conversations that end at the
    node, ascending within a shard and from shard to shard.

    Turns go by ``turn``, null first; turns with the same number go by content,
    so repeated rows stay repeated turns.  A null role or text is an empty one.
    ``conversations`` may name conversations without turns: they end at the root.
    Rows without conv_id are left out; without any conversation there is no
    node.  A task holds the turns of its longest conversation as keys of 16
    bytes, never as texts.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    key = F.unhex(F.concat(F.lpad(F.hex(F.xxhash64(role, text)), 16, "0"), F.lpad(F.hex(F.xxhash64(F.lit(1), role, text)), 16, "0")))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", key.alias("key"),
                        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")), allowMissingColumns=True)
    ordered = rows.where("conv_id is not null").repartitionByRange("conv_id").sortWithinPartitions(
        "conv_id", F.asc_nulls_first("turn"), "key").select("conv_id", "key", "words")
    pieces = written(ordered.mapInArrow(walk_shards, PIECES_SQL), "trie_pieces")
    whole = pieces.groupBy("node").agg(F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id"),
                                       F.min("shard").alias("owner"), F.max("inner").alias("inner"))
    placed = pieces.select("node", "shard", "place", "last", "parent", "depth", "words").join(whole, "node").withColumn(
        "owned", F.col("owner") == F.col("shard"))
    nodes = placed.groupBy("shard").applyInArrow(subtree_sums, SUMS_SQL).groupBy("node").agg(
        *(F.max(c).alias(c) for c in ("conv_id", "depth", "parent_conv_id", "n_convs")),
        *(F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved_tokens")))
    return nodes, pieces.where(F.size("ends") > 0).select("node", "shard", "ends")


def end_digests(ends: DataFrame) -> DataFrame:
    """``node`` and ``ends_sha256``, of the ids of a node's end lists joined by commas.

    Lists pass one after the other, so a node at which very many conversations
    end needs no more memory than others.
    """
    def run(batches):
        node, digest = None, None
        for batch in batches:
            found = []
            for name, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if name != node:
                    found += [] if digest is None else [(node, digest.hexdigest())]
                    node, digest = name, hashlib.sha256()
                else:
                    digest.update(b",")
                digest.update(",".join(map(str, ids)).encode())
            yield rows(found)
        if digest is not None:
            yield rows([(node, digest.hexdigest())])

    def rows(found):
        return pa.RecordBatch.from_arrays([pa.array([f[0] for f in found], type=pa.binary()),
                                           pa.array([f[1] for f in found], type=pa.string())], ["node", "ends_sha256"])

    return ends.repartition("node").sortWithinPartitions("node", "shard").select("node", "ends").mapInArrow(
        run, "node binary, ends_sha256 string")


def trie_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie, its end list as a digest; see :func:`conversation_trie`."""
    nodes, ends = conversation_trie(turns, conversations)
    return nodes.join(end_digests(ends), "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
