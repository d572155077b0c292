"""Near-duplicate detection with HyperMinHash sketches.

A document is the set of its word n-grams, each a 64-bit hash.  The range of
hashes is cut into 256 buckets; a register keeps the least hash of its bucket as
its number of leading zeros and the ten bits that follow, 16 bits in all.  Bands
of registers bring documents together that may be alike.  The share of equal
registers, corrected for those that are equal by chance, estimates the Jaccard
similarity and sorts out most pairs; the others are compared on their full sets.

Groups are compared in blocks, each with the group's least document, so that
large groups of copies hang together through it.  Where a few members remain
outside the largest class, only they are compared with every block.  A group
with many such members is filed again by a further band.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sandlake.llm.jaccard import gram_set
from sandlake.llm.texts import BASE, for_join, with_text_columns, written
from sandlake.operators.graph import connected_components

REGISTERS, MANTISSA = 256, 10
#: 36 bands of 7 registers: sets of similarity 0.85 miss each other in all of them once in a million times, sets of
#: 0.9 once in ten billion.
BANDS, ROWS = 36, 7
#: Bands that join most near copies; the others then serve only groups that are still in several classes.
FIRST_BANDS = 6
#: Documents in one block.
BLOCK = 500
#: Chance that the registers of two different least hashes are equal: 2^-MANTISSA for equal leading zeros, which a
#: third of them have.
BY_CHANCE = 2.0 ** -MANTISSA / 3
#: Standard deviations by which an estimate may fall short of the threshold before the full sets are left uncompared.
DOUBT = 6.0
#: For each register the order in which it looks for one that is not empty, itself first.
LENDERS = np.array([[i, *(j for j in np.random.default_rng(i).permutation(REGISTERS) if j != i)] for i in range(REGISTERS)])


def registers(grams: np.ndarray) -> np.ndarray:
    """The sketch of sorted hashes; 0 marks an empty bucket."""
    width = np.uint64(2 ** 64 // REGISTERS)
    starts = np.arange(REGISTERS, dtype=np.uint64) * width
    at = np.searchsorted(grams, starts)
    least = np.append(grams, np.uint64(0))[at] - starts  # the first hash from the start of a bucket on
    filled = (at < len(grams)) & (least < width)
    part, exponent = np.frexp(np.where(filled, least, 1).astype(np.float64) + 1.0)
    zeros = np.maximum(57 - exponent, 0)
    return np.where(filled, 1 + (zeros << MANTISSA) + ((2 * part - 1) * 2 ** MANTISSA).astype(np.int64), 0).astype(np.uint16)


def band_keys(sketch: np.ndarray) -> list[int]:
    """One key per band; an empty register takes the value of the first filled one in its own fixed order."""
    filled = sketch != 0
    empty = np.flatnonzero(~filled)
    dense = sketch.astype(np.uint64)
    dense[empty] = sketch[LENDERS[empty, filled[LENDERS[empty]].argmax(axis=1)]]
    key = np.arange(BANDS, dtype=np.uint64)
    for row in dense[:BANDS * ROWS].reshape(BANDS, ROWS).T:
        key = (key ^ row) * BASE
        key ^= key >> np.uint64(31)
    return key.view(np.int64).tolist()


def estimates(sketch: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimated Jaccard similarity of a sketch to each of ``others``, and the number of buckets it rests on."""
    used = np.maximum(((others | sketch) != 0).sum(axis=1), 1)
    equal = ((others == sketch) & (sketch != 0)).sum(axis=1)
    return np.maximum(equal / used - BY_CHANCE, 0) / (1 - BY_CHANCE), used


class Block:
    """Documents compared so far, and which of them are linked."""

    def __init__(self, percent: int):
        self.percent, self.sets, self.classes = percent, [], np.zeros(0, dtype=np.int64)
        self.sketches = np.zeros((0, REGISTERS), dtype=np.uint16)

    def add(self, grams: np.ndarray, known: int | None = None) -> None:
        """Links the set to every class that holds a similar one; ``known`` is a member it is linked to already."""
        own, count = len(self.sets), len(self.sets)
        if own == len(self.sketches):
            room = np.zeros((max(16, own), REGISTERS), dtype=np.uint16)
            self.sketches, self.classes = np.concatenate([self.sketches, room]), np.concatenate([self.classes, np.zeros(len(room), dtype=np.int64)])
        self.sets.append(grams)
        self.sketches[own], self.classes[own] = registers(grams), own
        if known is not None:
            self.classes[own] = self.classes[known]
        alike, used = estimates(self.sketches[own], self.sketches[:count])
        least = self.percent / 100
        likely = np.flatnonzero(alike >= least - DOUBT * np.sqrt(least * (1 - least) / used))
        for other in likely[np.argsort(-alike[likely], kind="stable")]:
            if self.classes[other] != self.classes[own] and self.similar(grams, self.sets[other]):
                old, new = self.classes[own], self.classes[other]
                self.classes[:own + 1][self.classes[:own + 1] == old] = new

    def similar(self, a: np.ndarray, b: np.ndarray) -> bool:
        if 100 * min(len(a), len(b)) < self.percent * max(len(a), len(b)):
            return False
        places = np.minimum(np.searchsorted(a, b), len(a) - 1)
        common = int((a[places] == b).sum())
        return 100 * common >= self.percent * (len(a) + len(b) - common)


def compare_blocks(rows: Iterator[tuple[int, int, int, bytes]], percent: int) -> Iterator[tuple[int, int]]:
    """Links ``(document, first of its class)`` from ``(block, document, class so far, set)``, sorted by block."""
    block, names = None, []

    def links():
        first: dict[int, int] = {}
        return [(name, first[c]) for name, c in zip(names, own.classes.tolist()) if first.setdefault(c, name) != name]

    for key, name, known, grams in rows:
        if key != block:
            yield from links() if names else ()
            block, names, own, members = key, [], Block(percent), {}
        own.add(np.frombuffer(grams, dtype=np.uint64), members.get(known))
        members.setdefault(known, len(names))
        names.append(name)
    yield from links() if names else ()


def groups_of(filed: DataFrame) -> DataFrame:
    """``filed`` (``name``, ``band``, ``key``) with each group's size and least member.

    Lone members are left out, and of groups with the same members all but the
    one of the lowest band.
    """
    groups = filed.groupBy("band", "key").agg(
        F.count(F.lit(1)).alias("members"), F.min("name").alias("least"), F.bit_xor(F.xxhash64("name")).alias("who")).where("members > 1")
    groups = groups.groupBy("members", "least", "who").agg(F.min(F.struct("band", "key")).alias("at")).select("at.*", "members", "least")
    return written(filed.join(for_join(written(groups, "groups")), ["band", "key"]), "grouped")


def with_class(members: DataFrame, labels: DataFrame) -> DataFrame:
    """``members`` with the ``class`` that ``labels`` (``node``, ``component``) gives each, by default its own name."""
    return members.join(for_join(labels), F.col("name") == F.col("node"), "left").withColumn(
        "class", F.coalesce("component", "name")).drop("node", "component")


def still_apart(grouped: DataFrame, labels: DataFrame) -> DataFrame:
    """The groups whose members are in more than one class, with the classes.

    ``others`` counts the members outside the group's largest class, ``other`` marks them.
    """
    placed = with_class(grouped, labels)
    classes = placed.groupBy("band", "key", "class").agg(F.count(F.lit(1)).alias("size"))
    apart = classes.groupBy("band", "key").agg(F.max(F.struct("size", "class")).alias("main"), F.sum("size").alias("all")).where(
        "main.size < all").select("band", "key", F.col("main.class").alias("main"), (F.col("all") - F.col("main.size")).alias("others"))
    return written(placed.join(for_join(written(apart, "apart")), ["band", "key"]).withColumn(
        "other", F.col("class") != F.col("main")).drop("main"), "still_apart")


def link_members(grouped: DataFrame, everywhere: Column, sets: DataFrame, percent: int) -> DataFrame:
    """``(src, dst)`` links among the members of each group, compared block by block.

    A member is in one block of its group, those marked ``everywhere`` are in all.
    """
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    own = F.array(F.pmod(F.xxhash64("name"), blocks).cast("int"))
    parts = F.when(everywhere, F.sequence(F.lit(0), blocks - 1)).otherwise(own)
    members = grouped.withColumn("part", F.explode(parts)).select(F.xxhash64("band", "key", "part").alias("block"), "name", "class")

    def run(batches):
        rows = (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns)))
        found = list(compare_blocks(rows, percent))
        yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], type=pa.int64()) for i in (0, 1)], ["src", "dst"])

    placed = sets.join(for_join(written(members, "blocks")), "name").select("block", "name", "class", "grams")
    return written(placed.repartition("block").sortWithinPartitions("block", "name").mapInArrow(run, "src long, dst long"), "links")


def near_duplicates(docs: DataFrame, percent: int = 85, n: int = 3, text: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` of every document.

    Documents are linked if their sets of word n-grams have a Jaccard similarity
    of at least ``percent`` hundredths; a component is all that links reach, named by its
    least doc_id, and ``kept`` marks that document.  A text of fewer words is one
    gram; one without words has none and stays alone.  A row without doc_id is in
    no component and kept.  Rows that share a doc_id share their component.
    """
    spark = docs.sparkSession

    def measure(texts):
        sets = [gram_set(t, n) for t in texts]
        return ([len(s) for s in sets], [xxhash.xxh3_128_digest(s) if len(s) else None for s in sets],
                [band_keys(registers(s)) if len(s) else None for s in sets])

    measured = written(with_text_columns(docs, measure, "n_shingles bigint, same binary, bands array<bigint>", ["doc_id"], text), "sketches")
    classes = measured.where("doc_id is not null and same is not null").groupBy("same").agg(F.min("doc_id").alias("name"))
    first = measured.join(classes, (measured["doc_id"] == classes["name"]) & (measured["same"] == classes["same"])).select("name", "bands")
    grouped = groups_of(first.select("name", F.posexplode("bands").alias("band", "key")))

    wanted = written(grouped.select(F.col("name").alias("doc_id")).distinct(), "wanted")
    sets = written(with_text_columns(docs.join(for_join(wanted), "doc_id"), lambda texts: [[gram_set(t, n).tobytes() for t in texts]],
                                     "grams binary", ["doc_id"], text).withColumnRenamed("doc_id", "name"), "grams")
    least = F.col("name") == F.col("least")
    links = link_members(grouped.where(F.col("band") < FIRST_BANDS).withColumn("class", F.col("name")), least, sets, percent)
    labels = connected_components(spark, links)
    rest = still_apart(grouped.where((F.col("band") >= FIRST_BANDS) | (F.col("members") > BLOCK)), labels)
    while not rest.isEmpty():
        # The largest class need not be compared with itself, so it is split and the few other members meet all of it.
        few = F.col("others") <= BLOCK
        links = links.unionByName(link_members(rest, F.when(few, F.col("other")).otherwise(least), sets, percent))
        labels = connected_components(spark, links)
        # Groups with many others are filed again by a further band each time, until their parts have few or are so
        # alike that all are linked to their least member.
        large = still_apart(rest.where(~few).select("name", "band", "key", "members", "least"), labels)
        parts = large.select("name", F.col("band").alias("last"), F.col("key").alias("whole")).join(first, "name").select(
            "name", "last", "whole", F.posexplode("bands").alias("band", "key")).where("band > last")
        rest = still_apart(groups_of(parts.select("name", "band", F.xxhash64("last", "whole", "key").alias("key"))), labels)

    named = classes.join(labels, F.col("name") == F.col("node"), "left").select("same", F.coalesce("component", "name").alias("component_id"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return measured.join(named, "same", "left").select("doc_id", "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
