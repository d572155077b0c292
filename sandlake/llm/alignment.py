"""Alignment of the tokens that two tokenizers make of the same text.

Both token lists cover the same bytes, so each is a sparse incidence matrix of
tokens and bytes.  The product of one with the transpose of the other has an
entry for every pair of tokens that overlap, and its value is the number of
bytes they share.  Where tokens of both lists end at the same byte the text is
cut into groups; the product of the two group incidence matrices links all tokens
that share a group.

Over the corpus, each overlapping pair of ids is counted by the documents that
hold it.  A link to the partner that an id has most often is a best link, which
shows where the vocabularies agree and what embeddings can be carried over.
"""

from __future__ import annotations

import functools
import hashlib
import json
import re
from collections.abc import Iterator
from itertools import chain, islice, pairwise
from typing import NamedTuple

import numpy as np
import sentencepiece
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sandlake.llm.texts import for_join, with_text_columns, written

#: Links of remembered units, before a Python worker's memory starts anew.
REMEMBERED = 2_000_000
#: How byte-level vocabularies split a text before they merge.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class Rows(NamedTuple):
    """A sparse matrix by rows: row ``i`` has the columns ``columns[starts[i]:starts[i + 1]]``."""

    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def incidence(cls, starts: np.ndarray, columns: np.ndarray) -> Rows:
        return cls(starts, columns, np.ones(len(columns), dtype=np.int64))

    def row_numbers(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))

    def transposed(self, width: int) -> Rows:
        order = np.argsort(self.columns, kind="stable")
        starts = np.concatenate([[0], np.cumsum(np.bincount(self.columns, minlength=width))])
        return Rows(starts, self.row_numbers()[order], self.values[order])

    def times(self, other: Rows, width: int) -> Rows:
        """The product row by row: every entry of a row adds the row of ``other`` that its column names."""
        first, sizes = other.starts[self.columns], np.diff(other.starts)[self.columns]
        taken = np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        cells = np.repeat(self.row_numbers(), sizes) * width + other.columns[taken]
        values = np.repeat(self.values, sizes) * other.values[taken]
        if (np.diff(cells) < 0).any():
            order = np.argsort(cells, kind="stable")
            cells, values = cells[order], values[order]
        new = np.flatnonzero(np.diff(cells, prepend=-1))
        rows, columns = np.divmod(cells[new], width)
        starts = np.searchsorted(rows, np.arange(len(self.starts)))
        return Rows(starts, columns, np.add.reduceat(values, new) if len(new) else values)


def byte_entries(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a byte-level vocabulary file, whose entries write each byte as one printable character."""
    with open(path, encoding="utf-8") as file:
        vocabulary = json.load(file)["model"]["vocab"]
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in shown]
    of_character = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    return {bytes(of_character[c] for c in token): i for token, i in vocabulary.items() if all(c in of_character for c in token)}


class Numbered(dict):
    """Numbers keys in the order in which they are first asked for."""

    def __missing__(self, key: str) -> int:
        self[key] = number = len(self)
        return number


class Aligner:
    """Encodes a text with a byte-level and a piece vocabulary and aligns the tokens."""

    def __init__(self, byte_file: str, piece_file: str):
        entries = byte_entries(byte_file)
        special = {i for token, i in entries.items() if token == b"<|endoftext|>"}
        ranks = {token: i for token, i in entries.items() if i not in special}
        self.bytes = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.pieces = sentencepiece.SentencePieceProcessor(model_file=piece_file)
        ids = range(self.pieces.get_piece_size())
        self.piece_bytes = [bytes([int(self.pieces.id_to_piece(i)[3:5], 16)]) if self.pieces.is_byte(i)
                            else self.pieces.id_to_piece(i).replace("▁", " ").encode() for i in ids]
        self.piece_sizes = np.array([len(b) for b in self.piece_bytes])
        self.byte_sizes = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
        for token, i in ranks.items():
            self.byte_sizes[i] = len(token)
        #: Every id as text with the separator that follows it.
        self.width = max(len(self.byte_sizes), len(self.piece_sizes))
        self.shown = np.array([f"{i}{mark}".encode() for mark in ",|;" for i in range(self.width)])
        across = any(re.search("[^▁]▁", self.pieces.id_to_piece(i)) for i in ids)
        self.cuts = re.compile(r"(?!)" if across else r"(?<=\S) (?=\S)")
        self.forget()

    def tokens(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids of both lists for the text with a space before it; none if a list does not spell that."""
        a, b = self.bytes.encode_ordinary(" " + text), self.pieces.encode(text, num_threads=1)
        if b"".join(map(self.piece_bytes.__getitem__, b)) != (" " + text).encode("utf-8", "surrogatepass"):
            a, b = [], []
        return np.array(a, dtype=np.int64), np.array(b, dtype=np.int64)

    def unit_tokens(self, units: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Ids of both lists and how many of each belong to every unit.

        Units are encoded together, with a space between them, unless one of them cannot be spelled.
        """
        a, b = self.tokens(" ".join(units))
        if len(a) or len(units) == 1:
            ends = np.cumsum([len(u.encode("utf-8", "surrogatepass")) + 1 for u in units]) if len(a) else np.zeros(1)
            sizes = (np.diff(np.searchsorted(np.cumsum(s[x]), ends, side="right"), prepend=0)
                     for s, x in ((self.byte_sizes, a), (self.piece_sizes, b)))
            yield a, b, *sizes
        else:
            yield from self.unit_tokens(units[:len(units) // 2])
            yield from self.unit_tokens(units[len(units) // 2:])

    def align_units(self, units: list[str]) -> None:
        """Align and remember new units.  Their matrices lie along the diagonal of one, so a few products serve them all."""
        # White space at the end of a unit would run into the space before the next.
        stops = [0, *(i for i, u in enumerate(units[:-1], start=1) if u[-1].isspace()), len(units)]
        found = chain.from_iterable(self.unit_tokens(units[i:j]) for i, j in pairwise(stops))
        a, b, a_sizes, b_sizes = map(np.concatenate, zip(*found))
        a_ends, b_ends = np.cumsum(self.byte_sizes[a]), np.cumsum(self.piece_sizes[b])
        a_unit = np.repeat(np.arange(len(units)), a_sizes)
        per_unit = lambda rows: np.bincount(a_unit[rows], minlength=len(units))

        places = np.arange(a_ends[-1] if len(a) else 0)
        of_a = Rows.incidence(np.concatenate([[0], a_ends]), places)
        of_b = Rows.incidence(np.concatenate([[0], b_ends]), places)
        links = of_a.times(of_b.transposed(len(places)), len(b))
        linked = links.row_numbers()

        cuts = np.intersect1d(a_ends, b_ends, assume_unique=True)
        a_group, b_group = np.searchsorted(cuts, a_ends), np.searchsorted(cuts, b_ends)
        a_groups = Rows.incidence(np.arange(len(a) + 1), a_group)
        b_groups = Rows.incidence(np.arange(len(b) + 1), b_group)
        shared = a_groups.times(b_groups.transposed(len(cuts)), len(b))
        ends_group = np.flatnonzero(np.diff(a_group, append=len(cuts)))

        self.counts.append(np.column_stack([a_sizes, b_sizes, per_unit(ends_group), per_unit(linked), per_unit(shared.row_numbers())]))
        self.links.append(a[linked] << 32 | b[links.columns])
        shown = self.listed(a, b, a_group, b_group, len(cuts))
        until = np.concatenate([[0], np.cumsum(np.char.str_len(shown))])[np.cumsum([0, *(a_sizes + b_sizes)])]
        whole = shown.tobytes().translate(None, b"\0")
        self.groups += [whole[i:j - 1] for i, j in pairwise(until.tolist())]

    def align(self, texts: list[str | None]) -> Iterator[tuple]:
        """``(n_a, n_b, n_groups, n_links, n_group_links, groups, pairs, times)`` of every text.

        Both lists end a token before a single space between other characters, so
        the units between such spaces are aligned one by one, and each only once.
        """
        if sum(map(len, self.links)) > REMEMBERED:
            self.forget()
        units = [list(map(self.known.__getitem__, self.cuts.split(t))) if t else [] for t in texts]
        if new := len(self.known) - len(self.groups):
            self.align_units(list(islice(reversed(self.known), new))[::-1])
            self.counts, self.links = [np.concatenate(self.counts)], [np.concatenate(self.links)]
            self.ends = np.cumsum(self.counts[0][:, 3])
        for at in units:
            counts = self.counts[0][at]
            if not at or not counts[:, 0].all():
                yield 0, 0, 0, 0, 0, None, [], []
                continue
            sizes = counts[:, 3]
            taken = np.repeat(self.ends[at] - np.cumsum(sizes), sizes) + np.arange(sizes.sum())
            yield *counts.sum(axis=0).tolist(), b";".join(map(self.groups.__getitem__, at)), *np.unique(self.links[0][taken], return_counts=True)

    def forget(self) -> None:
        """Start without remembered units."""
        self.known = Numbered()
        self.groups: list[bytes] = []
        self.counts, self.links = [np.zeros((0, 5), dtype=np.int64)], [np.zeros(0, dtype=np.int64)]

    def listed(self, a: np.ndarray, b: np.ndarray, a_group: np.ndarray, b_group: np.ndarray, groups: int) -> np.ndarray:
        """All ids group by group with the mark after each, so that they read ``a1,a2|b1;a3|b2,b3;``."""
        a_until, b_until = (np.cumsum(np.bincount(g, minlength=groups)) for g in (a_group, b_group))
        b_before = np.concatenate([[0], b_until])[:groups]
        codes = np.zeros(len(a) + len(b), dtype=np.int64)
        codes[np.arange(len(a)) + b_before[a_group]] = a
        codes[np.arange(len(b)) + a_until[b_group]] = b
        codes[a_until + b_until - 1] += 2 * self.width
        codes[a_until + b_before - 1] += self.width
        return self.shown[codes]


@functools.cache
def aligner(byte_file: str, piece_file: str) -> Aligner:
    """The aligner of two vocabulary files, built once per Python process."""
    return Aligner(byte_file, piece_file)


def small_lots(texts: list[str | None], characters: int = 400_000) -> Iterator[list[str | None]]:
    """The texts in lots of about that many characters, or a single longer text."""
    lot, size = [], 0
    for text in texts:
        if lot and size + len(text or "") > characters:
            yield lot
            lot, size = [], 0
        lot.append(text)
        size += len(text or "")
    if lot:
        yield lot


def align_tokens(docs: DataFrame, byte_file: str, piece_file: str, keep=("doc_id",), text: str = "text") -> DataFrame:
    """The columns ``keep`` of every document and how its two token lists lie on each other.

    ``n_a`` and ``n_b`` count tokens, ``n_groups`` the stretches between common
    ends, ``n_links`` overlapping pairs, ``n_group_links`` pairs in one group.
    ``n_best`` counts links to the id that most documents link the first id to, ties included, and
    ``count_sum`` adds the number of documents that hold each link's ids linked.
    ``groups_sha256`` is the digest of the ids by group.

    The vocabulary files are read on the driver and shipped to the executors.  A
    null or empty text has no tokens, nor has one that a vocabulary cannot spell
    exactly: all counts are zero and the digest is empty.  Copies and repeated
    rows count as documents of their own.
    """
    context = docs.sparkSession.sparkContext
    for path in (byte_file, piece_file):
        context.addFile(path)
    files = [path.rsplit("/", 1)[-1] for path in (byte_file, piece_file)]

    def make(texts):
        own = aligner(*map(SparkFiles.get, files))
        *counts, groups, pairs, times = zip(*chain.from_iterable(map(own.align, small_lots(texts))))
        return *counts, [hashlib.sha256(g).hexdigest() if g else "" for g in groups], pairs, times

    names = ["n_a", "n_b", "n_groups", "n_links", "n_group_links"]
    columns = ", ".join(f"{n} bigint" for n in names) + ", groups_sha256 string, _pairs array<bigint>, _times array<bigint>"
    keep = [c for c in keep if c.lower() not in {*names, "n_best", "count_sum", "groups_sha256"}]
    found = written(with_text_columns(docs, make, columns, keep, text).withColumn("_row", F.monotonically_increasing_id()), "alignment")

    counts = written(found.select(F.explode("_pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("held")), "pair_counts")
    most = counts.groupBy(F.shiftright("pair", 32).alias("id")).agg(F.max("held").alias("most"))
    counts = written(counts.join(most, F.shiftright("pair", 32) == F.col("id")).select(
        "pair", "held", (F.col("held") == F.col("most")).alias("best")), "pair_ranks")
    links = found.select("_row", F.explode(F.arrays_zip("_pairs", "_times")).alias("link")).select(
        "_row", F.col("link._pairs").alias("pair"), F.col("link._times").alias("times"))
    sums = links.join(for_join(counts), "pair").groupBy("_row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("held") * F.col("times")).alias("count_sum"))
    return found.join(sums, "_row", "left").select(
        *keep, *names, F.coalesce("n_best", F.lit(0)).cast("long").alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).cast("long").alias("count_sum"), "groups_sha256")
