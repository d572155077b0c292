"""Near-duplicate classes on texts made up here, against a comparison of all pairs on sets of words."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from sandlake.llm import hyperminhash as H


def shingles(text: str | None) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 3]) for i in range(max(len(words) - 2, 1))} if words else set()


def plain_classes(texts: dict[int, str | None]) -> dict[int, tuple]:
    sets = {i: shingles(t) for i, t in texts.items()}
    label = {i: i for i in texts}
    for i in sorted(texts):
        for j in sorted(texts):
            common = len(sets[i] & sets[j])
            if i < j and label[i] != label[j] and common and 100 * common >= 85 * (len(sets[i]) + len(sets[j]) - common):
                low, high = sorted((label[i], label[j]))
                label = {k: low if c == high else c for k, c in label.items()}
    return {i: (len(sets[i]), label[i], label[i] == i) for i in texts}


def changed(text: str, rng: random.Random, edits: int) -> str:
    words = text.split(" ")
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"w{rng.random()}"
    return " ".join(words)


def documents() -> dict[int, str | None]:
    # Odd texts made up for the test, then groups of ever less similar copies and texts with a common half.
    rng = random.Random(7)
    texts = [None, "", " \t\r\n", "One", "one", "one two", "ONE\x0btwo", "É a", "é a", "#" * 5000, "x " * 3000]
    half = " ".join(f"h{rng.randrange(9999)}" for _ in range(150))
    for size in (8, 40, 300, 1500):
        base = " ".join(f"b{rng.randrange(9999)}" for _ in range(size))
        texts += [base, base.upper(), *(changed(base, rng, e * size // 100) for e in (1, 2, 3, 4, 5, 8) for _ in range(4))]
    texts += [half + " " + " ".join(f"o{rng.randrange(9999)}" for _ in range(150)) for _ in range(60)]
    rng.shuffle(texts)
    return dict(enumerate(texts, start=-5))


@pytest.mark.parametrize("block", [H.BLOCK, 5])
def test_classes_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(H, "BLOCK", block)
    texts = documents()
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in texts.items()], "doc_id long, text string, Kept int, name string")
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in H.near_duplicates(docs.repartition(3)).collect()}
    assert got == plain_classes(texts)


def test_odd_tables(spark):
    rows = [(None, "a b c d"), (1, "a b c d"), (1, "a b c d"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(str, H.near_duplicates(docs).collect())) == sorted(map(str, [
        *[spark.createDataFrame([(1, 2, 1, True)], "doc_id long, n_shingles long, component_id long, kept boolean").first()] * 2,
        *spark.createDataFrame([(None, 2, None, True), (None, 0, None, True)],
                               "doc_id long, n_shingles long, component_id long, kept boolean").collect()]))
    assert H.near_duplicates(docs.where("false")).count() == 0


@pytest.mark.parametrize("size", [30, 300, 5000])
def test_estimates_come_near_the_similarity(size):
    rng, found = np.random.default_rng(size), []
    for _ in range(60):
        pool = rng.integers(0, 2 ** 63, size, dtype=np.uint64) * np.uint64(2)
        a, b = np.sort(pool[:size * 9 // 10]), np.sort(pool[size // 10:])
        found.append(H.estimates(H.registers(a), H.registers(b)[None])[0][0])
    assert abs(np.mean(found) - 0.8) < 0.02
