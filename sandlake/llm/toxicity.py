"""Toxicity by multiple-instance learning: labels on documents, scores on sentences.

A sentence scores by its words and their beginnings; a document is toxic unless
every sentence is clean (noisy-or).  Training needs labels of documents only,
yet the sentence scores then show where the offence lies.
"""

from __future__ import annotations

import re
from array import array
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame

from sandlake.llm.texts import labelled_sample, with_text_columns

SENTENCE = re.compile(r"[^.!?\n]+")
WORD = re.compile(r"[^\W\d_]+")
#: Lengths of word beginnings that get weights of their own, for inflected and compound words.
STEMS = range(3, 9)
THRESHOLD = 0.3
SLOTS = 1 << 22
#: Words remembered per Python worker before the memory starts anew.
REMEMBERED = 200_000


def slot(feature: str) -> int:
    return crc32(feature.encode("utf-8")) % SLOTS


def features(word: str) -> list[str]:
    """The word itself and its beginnings, marked with a hyphen."""
    return [word] + [word[:k] + "-" for k in STEMS if k < len(word)]


class SentenceModel:
    """Feature weights and a bias; a sentence's probability is their logistic sum over its distinct words."""

    def __init__(self, weights: dict[str, float], bias: float):
        self.weights, self.bias = weights, bias
        self.remembered: dict[str, float] = {}

    def weigh(self, words: set[str]) -> dict[str, float]:
        """The words that have a weight, with it."""
        if len(self.remembered) > REMEMBERED:
            self.remembered = {}
        known, found = self.remembered, {}
        for w in words:
            weight = known.get(w)
            if weight is None:
                weight = known[w] = sum(self.weights.get(f, 0.0) for f in features(w))
            if weight:
                found[w] = weight
        return found

    def sentences(self, text: str | None) -> list[tuple[int, int, float]]:
        """Start, end and log odds of every sentence that has a word."""
        found = [(m.start(), m.end(), set(WORD.findall(m[0].lower()))) for m in SENTENCE.finditer(text or "")]
        weights = self.weigh(set().union(*(s[2] for s in found)))
        return [(a, b, self.bias + (sum(weights[w] for w in hits) if (hits := words & weights.keys()) else 0.0))
                for a, b, words in found if words]

    def judge(self, text: str | None, threshold: float = THRESHOLD) -> tuple[float, list[tuple[int, int]]]:
        """Noisy-or over the sentences, and those that alone reach ``threshold``; ``(0.0, [])`` without words."""
        found = self.sentences(text)
        odds = np.array([s[2] for s in found])
        least = np.log(threshold / (1 - threshold))
        return float(-np.expm1(-np.logaddexp(0, odds).sum())), [(a, b) for a, b, z in found if z >= least]


def fit(texts: list, labels: list, vocabulary: int = 1000, steps: int = 300, ridge: float = 0.001) -> SentenceModel:
    """Weights that maximise the likelihood of the document labels under the noisy-or.

    Only the ``vocabulary`` features whose presence differs most between toxic
    and other documents get a weight.
    """
    y = np.array(labels, dtype=float)
    if not len(y) or y.min() == y.max():
        return SentenceModel({}, 0.0 if len(y) and y.max() == 1 else -20.0)
    # Words are numbered once, so that the sample is held as arrays of numbers and each word's features are taken once.
    numbers: dict[str, int] = {}
    words, sizes, of_doc = array("i"), array("i"), array("i")
    for d, text in enumerate(texts):
        for sentence in SENTENCE.findall(text or ""):
            if found := dict.fromkeys(WORD.findall(sentence.lower())):
                words.extend([numbers.setdefault(w, len(numbers)) for w in found])
                sizes.append(len(found))
                of_doc.append(d)
    words, of_doc = np.array(words, dtype=np.int32), np.array(of_doc, dtype=np.int64)
    of_sentence = np.repeat(np.arange(len(sizes), dtype=np.int32), np.array(sizes, dtype=np.int32))
    slots = np.empty((len(numbers), 1 + len(STEMS)), dtype=np.int32)
    for i, word in enumerate(numbers):
        own = [slot(f) for f in features(word)]
        slots[i] = own + own[:1] * (len(STEMS) + 1 - len(own))

    # Features are counted in slots by their hash, so that the many rare ones take no memory of their own.
    counts = np.zeros((2, SLOTS), dtype=np.float32)
    ends = np.searchsorted(of_doc[of_sentence], np.arange(len(y) + 1))
    for d, label in enumerate(y.astype(int)):
        counts[label, np.unique(slots[np.unique(words[ends[d]:ends[d + 1]])])] += 1
    seen = np.flatnonzero(counts[0] + counts[1] >= 5)
    clean_docs, toxic_docs = counts[:, seen]
    del counts
    share = (clean_docs + toxic_docs) / len(y)
    apart = toxic_docs / (y == 1).sum() - clean_docs / (y == 0).sum()
    evidence = apart ** 2 / np.maximum(share * (1 - share), 1e-9)
    chosen = set(seen[np.argsort(-evidence, kind="stable")[:vocabulary]].tolist())
    telling = np.isin(slots, list(chosen)).any(axis=1)
    own = {i: [f for f in features(w) if slot(f) in chosen] for i, w in enumerate(numbers) if telling[i]}
    place = {f: k for k, f in enumerate(sorted({f for found in own.values() for f in found}))}

    places = np.full(slots.shape, -1, dtype=np.int32)
    for i, found in own.items():
        places[i, :len(found)] = [place[f] for f in found]
    at = np.flatnonzero(telling[words])
    hits = places[words[at]]
    of_sentence = np.repeat(of_sentence[at], (hits >= 0).sum(axis=1))
    hits = hits[hits >= 0]
    theta = np.zeros(len(place) + 1)
    theta[-1] = -8.0
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        z = theta[-1] + np.bincount(of_sentence, theta[hits], len(of_doc))
        clean = np.bincount(of_doc, np.logaddexp(0, z), len(y))  # minus the log chance that no sentence is toxic
        pull = np.where(y == 1, np.exp(-clean) / np.maximum(-np.expm1(-clean), 1e-9), -1.0)
        slope = pull[of_doc] / (1 + np.exp(-z)) / len(y)
        grad = np.append(np.bincount(hits, slope[of_sentence], len(place)), slope.sum())
        grad[:-1] -= ridge * theta[:-1] / len(place) ** 0.5
        mean, square = 0.9 * mean + 0.1 * grad, 0.99 * square + 0.01 * grad ** 2
        theta += 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return SentenceModel({f: float(theta[k]) for f, k in place.items() if abs(theta[k]) > 0.01}, float(theta[-1]))


def train(docs: DataFrame, labels: DataFrame, rows: int = 5000, **options) -> SentenceModel:
    """A sentence model from ``labels.toxic`` of at most about ``rows`` documents; only their texts are learned from."""
    sample = labelled_sample(docs.select("doc_id", "text"), labels, "toxic", rows).select("text", "_label").collect()
    return fit([r["text"] for r in sample], [r["_label"] for r in sample], **options)


def score_toxicity(docs: DataFrame, model: SentenceModel, keep=None, text: str = "text") -> DataFrame:
    """``docs`` with ``score``, ``predicted`` (1 from a score of 0.3) and ``offending``.

    ``offending`` lists ``start:end`` of the sentences that alone reach the
    threshold.  A null or empty text scores 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make(texts):
        judged = [shared.value.judge(t) for t in texts]
        return ([s for s, _ in judged], [int(s >= THRESHOLD) for s, _ in judged],
                [[f"{a}:{b}" for a, b in found] for _, found in judged])

    return with_text_columns(docs, make, "score double, predicted int, offending array<string>", keep, text)
