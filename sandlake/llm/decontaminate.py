"""Benchmark decontamination by winnowing.

Texts are read as runs of lower-case words.  From every window of consecutive
k-gram hashes only the least is kept as a fingerprint, on both sides by the same
rule, so any shared span of ``span`` words leaves a common fingerprint.  Common
fingerprints are then extended word by word to the whole shared span.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sandlake.llm.texts import gram_hashes, with_text_columns

#: Bytes that separate words become spaces and A-Z become a-z; bytes of non-ASCII characters belong to words.
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(FOLD).split()


def winnow(hashes: np.ndarray, window: int) -> np.ndarray:
    """Positions of the least hash of each ``window`` consecutive ones, the last one among equals."""
    if len(hashes) <= window:
        return np.arange(len(hashes))
    views = np.lib.stride_tricks.sliding_window_view(hashes, window)[:, ::-1]
    return np.unique(np.arange(window - 1, len(hashes)) - views.argmin(axis=1))


class Benchmark:
    """Fingerprints of one block of benchmark items.

    Items shorter than ``span`` words match whole, so their single fingerprint is
    the hash of all their words and texts are probed at each such length.
    """

    def __init__(self, items: list[tuple[str, str | None]], span: int, k: int):
        self.span, self.k, self.names = span, k, []
        self.word_ids: dict[bytes, int] = {}
        self.items: list[np.ndarray] = []
        marks: dict[int, list[tuple[int, int, int]]] = {}
        for name, text in items:
            words = words_of(text)
            if not words:
                continue
            ids = np.array([self.word_ids.setdefault(w, len(self.word_ids) + 1) for w in words], dtype=np.int32)
            length = k if len(ids) >= span else len(ids)
            hashes = gram_hashes(ids, length)
            for at in winnow(hashes, span - k + 1) if len(ids) >= span else [0]:
                marks.setdefault(length if len(ids) < span else 0, []).append((int(hashes[at]), len(self.items), int(at)))
            self.names.append(name)
            self.items.append(ids)
        self.marks = {}
        for length, found in marks.items():
            found.sort()
            hashes = np.array([f[0] for f in found], dtype=np.uint64)
            self.marks[length] = (hashes, np.array([f[1:] for f in found], dtype=np.int64))

    def _hits(self, ids: np.ndarray, length: int) -> Iterator[tuple[int, int, int]]:
        """Text position, item and item position of every common fingerprint."""
        hashes = gram_hashes(ids, length or self.k)
        at = np.arange(len(hashes)) if length else winnow(hashes, self.span - self.k + 1)
        known, places = self.marks[length]
        first, last = np.searchsorted(known, hashes[at], "left"), np.searchsorted(known, hashes[at], "right")
        for i in np.flatnonzero(last > first):
            for item, q in places[first[i]:last[i]]:
                yield int(at[i]), int(item), int(q)

    def find(self, text: str | None) -> tuple[int, list[tuple[int, int]], list[str]]:
        """Number of words, hit spans (first word, past the last) and the items with a span in the text."""
        words = words_of(text)
        ids = np.fromiter(map(self.word_ids.get, words, [0] * len(words)), dtype=np.int32, count=len(words))
        spans, items = set(), set()
        for length in self.marks:
            reached: dict[tuple[int, int], int] = {}  # by item and alignment, the end of the last extended span
            for p, item, q in self._hits(ids, length):
                if reached.get((item, p - q), -1) > p:
                    continue
                own = self.items[item]
                back, ahead = min(p, q), min(len(ids) - p, len(own) - q)
                before = np.flatnonzero(ids[p - back:p] != own[q - back:q])
                after = np.flatnonzero(ids[p:p + ahead] != own[q:q + ahead])
                start = p - back + (int(before[-1]) + 1 if len(before) else 0)
                end = p + (int(after[0]) if len(after) else ahead)
                reached[item, p - q] = end
                if end - start >= (length or self.span):
                    spans.add((start, end))
                    items.add(self.names[item])
        return len(words), sorted(spans), sorted(items)


def blocks(benchmark: DataFrame, words_per_block: int) -> Iterator[list[tuple[str, str | None]]]:
    """The benchmark's items as ``(item_id as text, text)``, in blocks of about that many words."""
    block, size = [], 0
    for row in benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        block.append((row[0] or "", row[1]))
        size += len(row[1] or "") // 5 + 1
        if size >= words_per_block:
            yield block
            block, size = [], 0
    if block:
        yield block


#: Counts the words under the sorted spans, each packed as start * 2^32 + end.
COVERED = """aggregate(array_sort(flatten(array({spans}))), named_struct('n', 0L, 'last', 0L), (sum, s) -> named_struct(
    'n', sum.n + greatest(0L, (s & 4294967295L) - greatest(shiftright(s, 32), sum.last)),
    'last', greatest(sum.last, s & 4294967295L)), sum -> sum.n)"""


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, span: int = 10, k: int = 5, keep=None,
                        words_per_block: int = 5_000_000, text: str = "text") -> DataFrame:
    """``docs`` with the words they share with benchmark items in runs of at least ``span``.

    Adds ``n_words``, ``n_hit`` (words inside a shared run), ``n_items``,
    ``items_sha256`` (of the sorted item ids joined by commas) and
    ``contaminated``.  An item of fewer words counts where it occurs whole.  The
    benchmark is taken in blocks of about ``words_per_block``, each held by every
    worker while the documents stream past, so neither side is ever whole in one
    task.  Null texts have no words.
    """
    context = docs.sparkSession.sparkContext
    keep = [c for c in (docs.columns if keep is None else keep)
            if c not in ("n_words", "n_hit", "n_items", "items_sha256", "contaminated")]
    # A text that is kept is read where it stands, not carried along a second time.
    found, source = (docs.select(*keep), text) if text in keep else (docs.select(*keep, F.col(text).alias("_text")), "_text")
    shared_blocks = [context.broadcast(Benchmark(b, span, k)) for b in blocks(benchmark, words_per_block)]
    shared_blocks = shared_blocks or [context.broadcast(Benchmark([], span, k))]
    for i, shared in enumerate(shared_blocks):

        def make(texts, shared=shared):
            rows = [shared.value.find(t) for t in texts]
            return [r[0] for r in rows], [[a << 32 | b for a, b in r[1]] for r in rows], [r[2] for r in rows]

        kept = [c for c in found.columns if c != "_text" or shared is not shared_blocks[-1]]
        found = with_text_columns(found, make, f"n_words bigint, _spans{i} array<bigint>, _items{i} array<string>",
                                  kept, source)
    spans, items = (", ".join(f"{name}{i}" for i in range(len(shared_blocks))) for name in ("_spans", "_items"))
    return found.withColumn("_items", F.expr(f"array_sort(array_distinct(flatten(array({items}))))")).select(
        *keep, "n_words", F.expr(COVERED.format(spans=spans)).alias("n_hit"),
        F.size("_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("_items", ","), 256).alias("items_sha256"), (F.size("_items") > 0).alias("contaminated"))
