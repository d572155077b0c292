"""Similarity join on n-gram sets with prefix trees.

A document is the set of its word n-grams, each a 64-bit hash, in one global
order.  Sets that may be alike meet in small groups, by bands of least hashes.
Within a group the sets are stored in a tree that shares common beginnings: a
set walks the tree, sums its overlap once per shared stretch, and leaves a
subtree as soon as the grams that remain cannot reach the wanted similarity or
all sets below are already linked to it.

Equal sets are one node of the join from the start, so copies never meet each
other, and the result is a class per document, not a list of pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sandlake.llm.texts import BASE, for_join, gram_hashes, with_text_columns, written
from sandlake.operators.graph import connected_components

#: 40 bands of 4 least hashes: two sets of similarity 0.75 miss each other in all of them once in four
#: million times, sets of 0.8 once in a billion.
BANDS, ROWS = 40, 4
#: Bands that suffice to join most near copies; the others then serve only groups that are still apart.
FIRST_BANDS = 6
#: Sets in one tree; larger groups are cut into blocks and joined block by block.
BLOCK = 2000
SEEDS = np.random.default_rng(5).integers(1, 2 ** 63, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def gram_set(text: str | None, n: int = 5) -> np.ndarray:
    """Sorted distinct hashes of the text's word n-grams; of all its words if they are fewer, none without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    ids = np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))
    return np.unique(gram_hashes(ids, min(n, len(ids)))) if len(ids) else np.zeros(0, dtype=np.uint64)


def short_grams(text: str | None, n: int = 5) -> bytes:
    """The set for comparison within a group, as sorted 32-bit numbers.

    Two different grams of a pair of ordinary texts share one in about 10,000 pairs, which moves their similarity by
    one gram.
    """
    return np.unique((gram_set(text, n) >> np.uint64(32)).astype(np.uint32)).tobytes()


def band_keys(grams: np.ndarray) -> list[int]:
    """One key per band, equal for two sets if their least hashes under the band's orders agree."""
    least = np.full(len(SEEDS), np.iinfo(np.uint64).max, dtype=np.uint64)
    for i in range(0, len(grams), 2048):
        np.minimum(least, np.multiply.outer(SEEDS, grams[i:i + 2048]).min(axis=1), out=least)
    key = np.arange(BANDS, dtype=np.uint64)
    for row in least.reshape(BANDS, ROWS).T:
        key = (key ^ row) * BASE
        key ^= key >> np.uint64(31)
    return key.view(np.int64).tolist()


class Node:
    """A stretch of grams shared by all sets below, with their sizes' range and one of them."""

    __slots__ = ("run", "below", "ends", "least", "most", "one")

    def __init__(self, run, below, ends, least, most, one):
        self.run, self.below, self.ends, self.least, self.most, self.one = run, below, ends, least, most, one


class SetTree:
    """Sets in a prefix tree, and which of them are linked so far."""

    def __init__(self, percent: int):
        self.percent, self.sets, self.parent = percent, [], []
        self.root = Node(np.zeros(0, dtype=np.uint32), {}, [], 1 << 62, 0, None)

    def find(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = i = self.parent[self.parent[i]]
        return i

    def linked(self, a: int, b: int) -> bool:
        return self.find(a) == self.find(b)

    def union(self, a: int, b: int) -> None:
        a, b = sorted((self.find(a), self.find(b)))
        self.parent[b] = a

    def add(self, grams: np.ndarray, alike: int | None = None) -> int:
        """Links the set to every similar one, directly or through others, then stores it.

        ``alike`` is an earlier set known to be linked to it.
        """
        own = len(self.sets)
        self.sets.append(grams)
        self.parent.append(own)
        if alike is not None:
            self.union(own, alike)
        self._search(own, grams)
        self._store(own, grams)
        return own

    def _search(self, own: int, x: np.ndarray) -> None:
        p, size = self.percent, len(x)
        todo = [(self.root, 0, 0, 0)]
        while todo:
            node, depth, overlap, at = todo.pop()
            if node.one is not None and self.linked(node.one, own):
                continue
            if 100 * node.most < p * size or p * node.least > 100 * size:
                continue
            if len(node.run):
                places = np.searchsorted(x, node.run)
                overlap += int((x[np.minimum(places, size - 1)] == node.run).sum())
                depth += len(node.run)
                at = int(places[-1])
            reachable = overlap + min(size - at, node.most - depth)
            if (100 + p) * reachable < p * (size + node.least):
                continue
            for other in node.ends:
                if 100 * overlap >= p * (size + len(self.sets[other]) - overlap):
                    self.union(own, other)
                    break
            nearest = node.below.get(int(x[depth])) if depth < size else None
            todo += [(child, depth, overlap, at) for child in node.below.values() if child is not nearest]
            if nearest is not None:  # the likeliest partner first: what it links need not be searched
                todo.append((nearest, depth, overlap, at))

    def _store(self, own: int, x: np.ndarray) -> None:
        node, at = self.root, 0
        while True:
            node.least, node.most = min(node.least, len(x)), max(node.most, len(x))
            if node is self.root and not self.sets[:-1]:
                node.one = own
            elif node.one is not None and not self.linked(node.one, own):
                node.one = None
            if at == len(x):
                node.ends.append(own)
                return
            child = node.below.get(int(x[at]))
            if child is None:
                node.below[int(x[at])] = Node(x[at:], {}, [own], len(x), len(x), own)
                return
            n = min(len(child.run), len(x) - at)
            differ = np.flatnonzero(child.run[:n] != x[at:at + n])
            shared = int(differ[0]) if len(differ) else n
            if shared < len(child.run):
                rest = Node(child.run[shared:], child.below, child.ends, child.least, child.most, child.one)
                child = Node(child.run[:shared], {int(rest.run[0]): rest}, [], rest.least, rest.most, rest.one)
                node.below[int(x[at])] = child
            node, at = child, at + shared


def join_blocks(rows: Iterator[tuple[int, int, int, bytes]], percent: int) -> Iterator[tuple[int, int]]:
    """Links ``(set, least set of its class)`` from ``(block, set, class so far, grams)``, sorted by block."""
    def links(ids: list[int], tree: SetTree) -> Iterator[tuple[int, int]]:
        least: dict[int, int] = {}
        for i, name in enumerate(ids):
            root = tree.find(i)
            least[root] = min(least.get(root, name), name)
        return ((name, top) for i, name in enumerate(ids) if (top := least[tree.find(i)]) != name)

    block, ids = None, []
    for key, name, known, grams in rows:
        if key != block:
            if len(ids) > 1:
                yield from links(ids, tree)
            block, ids, tree, first = key, [], SetTree(percent), {}
        ids.append(name)
        own = tree.add(np.frombuffer(grams, dtype=np.uint32), first.get(known))
        first.setdefault(known, own)
    if len(ids) > 1:
        yield from links(ids, tree)


def link_groups(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``(src, dst)`` links found among ``members`` (block, name, class), whose grams are in ``sets``."""
    def run(batches):
        rows = (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns)))
        found = list(join_blocks(rows, percent))
        yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], type=pa.int64()) for i in (0, 1)], ["src", "dst"])

    return sets.join(for_join(written(members, "blocks")), "name").select("block", "name", "class", "grams").repartition("block") \
        .sortWithinPartitions("block", "name").mapInArrow(run, "src long, dst long")


def similar_classes(docs: DataFrame, percent: int = 75, n: int = 5, text: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    Two documents are linked if their n-gram sets have a Jaccard similarity of
    at least ``percent`` hundredths; a component is all that links reach, named
    by its least doc_id.  A text without words has no n-grams and stays alone,
    as does a row without doc_id.
    """
    spark = docs.sparkSession

    def measure(texts):
        sets = [gram_set(t, n) for t in texts]
        return ([len(s) for s in sets], [xxhash.xxh3_128_hexdigest(s) if len(s) else None for s in sets],
                [band_keys(s) if len(s) else None for s in sets])

    measured = written(with_text_columns(docs, measure, "n_shingles bigint, same string, bands array<bigint>",
                                         ["doc_id"], text), "sets")
    classes = measured.where("doc_id is not null and same is not null").groupBy("same").agg(
        F.min("doc_id").alias("name"))
    filed = measured.join(classes, (measured["doc_id"] == classes["name"]) & (measured["same"] == classes["same"])).select(
        "name", F.posexplode("bands").alias("band", "key"))
    # Groups of the same members under several keys are joined once: their ids' hashes have the same sum.
    groups = filed.groupBy("band", "key").agg(
        F.count(F.lit(1)).alias("members"), F.sum(F.xxhash64("name").cast("decimal(20,0)")).alias("who")).where("members > 1") \
        .groupBy("members", "who").agg(F.min(F.struct("band", "key")).alias("at")).select("at.band", "at.key", "members")
    filed = written(filed.join(for_join(written(groups, "groups")), ["band", "key"]), "members")

    wanted = written(filed.select(F.col("name").alias("doc_id")).distinct(), "wanted")
    grams = with_text_columns(docs.join(for_join(wanted), "doc_id"), lambda texts: [[short_grams(t, n) for t in texts]],
                              "grams binary", ["doc_id"], text)
    sets = written(grams.withColumnRenamed("doc_id", "name"), "grams")

    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    near = filed.where(F.col("band") < FIRST_BANDS).select(
        F.xxhash64("band", "key", F.pmod(F.xxhash64("name", "band"), blocks)).alias("block"), "name",
        F.col("name").alias("class"))
    links = written(link_groups(near, sets, percent), "links")

    labels = connected_components(spark, links)
    placed = filed.join(labels, filed["name"] == labels["node"], "left").select(
        "band", "key", "members", "name", F.coalesce("component", "name").alias("class"))
    apart = placed.groupBy("band", "key").agg(F.min("class").alias("a"), F.max("class").alias("b")).where("a < b")
    own = F.pmod(F.xxhash64("name"), blocks).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), blocks - 1), lambda other: F.struct(
        F.least(own, other).alias("low"), F.greatest(own, other).alias("high")))
    rest = placed.join(apart.select("band", "key"), ["band", "key"]).select("*", F.explode(pairs).alias("pair")).select(
        F.xxhash64("band", "key", "pair.low", "pair.high").alias("block"), "name", "class")
    more = written(link_groups(rest, sets, percent), "links")

    labels = connected_components(spark, links.union(more)).withColumnRenamed("node", "name")
    named = classes.join(labels, "name", "left").select("same", F.coalesce("component", "name").alias("component_id"))
    return measured.join(named, "same", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))
