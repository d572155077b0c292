"""Document quality: text statistics, fixed base rules and gradient-boosted trees.

The trees are trained on a bounded sample of labelled documents and flattened
into numpy node arrays, which score a whole batch of documents at once.
Chosen statistics are constrained: more symbols, repeats or capitals can only
lower a score.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
from pyspark.sql import DataFrame

from sandlake.llm.texts import labelled_sample, with_text_columns

SPACE = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
CAPITALS = bytes(range(65, 91))
LETTERS = CAPITALS + bytes(range(97, 123)) + bytes(range(128, 256))
DIGITS = b"0123456789"

#: Statistics that the trees see, with the direction in which each may move the score (0: free).
FEATURES = {
    "log_words": 0, "word_length": 0, "symbols_per_word": -1, "duplicate_line_share": -1, "repeat_share": -1,
    "capital_share": -1, "digit_share": -1, "other_mark_share": -1, "words_per_line": 0, "distinct_share": 0,
}
MIN_WORDS = 50
BASE_COLUMNS = ("n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
                "base_failed boolean")


def count_of(data: bytes, chars: bytes) -> int:
    return len(data) - len(data.translate(None, chars))


def repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that occur at least twice, the first occurrence included."""
    windows = list(zip(words, words[1:], words[2:]))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    covered, last = 0, 0
    for i, window in enumerate(windows):
        if counts[window] > 1:
            covered += i + 3 - max(i, last)
            last = i + 3
    return covered


def statistics(text: str | None) -> tuple[tuple, list[float]]:
    """The base counts of :data:`BASE_COLUMNS` and the values of :data:`FEATURES` of one text."""
    text = text or ""
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()
    n = len(words)
    chars = len(text) - count_of(data, SPACE)
    symbols = count_of(data, SYMBOLS)
    lines = [x for x in data.split(b"\n") if x.strip(SPACE)]
    repeated_lines = len(lines) - len(set(lines))
    repeated = repeated_words(words)
    failed = n < MIN_WORDS or 100 * repeated > 50 * n
    size, per = max(len(data), 1), max(n, 1)
    digits, letters = count_of(data, DIGITS), count_of(data, LETTERS)
    marks = len(data) - letters - digits - count_of(data, SPACE)
    return (n, chars, symbols, repeated_lines, repeated, failed), [
        float(np.log1p(n)), chars / per, symbols / per, repeated_lines / max(len(lines), 1), repeated / per,
        count_of(data, CAPITALS) / size, digits / size, marks / size, n / max(len(lines), 1), len(set(words)) / per,
    ]


def measure(texts: list) -> list[list]:
    rows = [statistics(t) for t in texts]
    return [[r[0][i] for r in rows] for i in range(6)] + [[r[1][i] for r in rows] for i in range(len(FEATURES))]


class BoostedTrees:
    """Depth-limited trees in flat arrays: inner nodes by level, then one value per leaf."""

    def __init__(self, depth: int, start: float):
        self.depth, self.start = depth, start
        self.feature = np.zeros((0, 2 ** depth - 1), dtype=np.int32)
        self.cut = np.zeros((0, 2 ** depth - 1))
        self.leaf = np.zeros((0, 2 ** depth))

    def add(self, feature: np.ndarray, cut: np.ndarray, leaf: np.ndarray) -> None:
        self.feature = np.vstack([self.feature, feature])
        self.cut = np.vstack([self.cut, cut])
        self.leaf = np.vstack([self.leaf, leaf])

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of good quality for each row of statistics."""
        total, rows = np.full(len(x), self.start), np.arange(len(x))
        for feature, cut, leaf in zip(self.feature, self.cut, self.leaf):
            node = np.zeros(len(x), dtype=np.int64)
            for _ in range(self.depth):
                node = 2 * node + 1 + (x[rows, feature[node]] > cut[node])
            total += leaf[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def fit_trees(x: np.ndarray, y: np.ndarray, directions: list[int], trees: int = 60, depth: int = 3,
              rate: float = 0.2, bins: int = 32, ridge: float = 1.0) -> BoostedTrees:
    """Second-order boosting of the logistic loss over binned statistics.

    A split on a constrained statistic is taken only if its two values keep the
    wanted order, and their midpoint then bounds everything below each side, so
    the order holds for the whole tree and the sum of trees.
    """
    share = float(np.clip(y.mean() if len(y) else 0.5, 0.01, 0.99))
    model = BoostedTrees(depth, float(np.log(share / (1 - share))))
    if len(set(y.tolist())) < 2:
        return model
    cuts = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) for c in x.T]
    binned = np.stack([np.searchsorted(c, col, side="left") for c, col in zip(cuts, x.T)], axis=1)
    inner, score = 2 ** depth - 1, np.full(len(y), model.start)
    for _ in range(trees):
        p = 1 / (1 + np.exp(-score))
        grad, hess = y - p, p * (1 - p)
        feature, cut = np.zeros(inner, dtype=np.int32), np.full(inner, np.inf)
        value, low, high = np.zeros(2 * inner + 1), np.full(2 * inner + 1, -np.inf), np.full(2 * inner + 1, np.inf)
        value[0] = grad.sum() / (hess.sum() + ridge)
        at = np.zeros(len(y), dtype=np.int64)
        for node in range(inner):
            rows = np.flatnonzero(at == node)
            left, right, best = 2 * node + 1, 2 * node + 2, 1e-6
            value[left] = value[right] = value[node]
            low[left] = low[right] = low[node]
            high[left] = high[right] = high[node]
            for j, way in enumerate(directions):
                if not len(cuts[j]) or len(rows) < 20:
                    continue
                g = np.bincount(binned[rows, j], grad[rows], len(cuts[j]) + 1).cumsum()
                h = np.bincount(binned[rows, j], hess[rows], len(cuts[j]) + 1).cumsum()
                gl, hl, gr, hr = g[:-1], h[:-1], g[-1] - g[:-1], h[-1] - h[:-1]
                vl = np.clip(gl / (hl + ridge), low[node], high[node])
                vr = np.clip(gr / (hr + ridge), low[node], high[node])
                gain = (2 * gl * vl - (hl + ridge) * vl ** 2) + (2 * gr * vr - (hr + ridge) * vr ** 2)
                gain -= 2 * g[-1] * value[node] - (h[-1] + ridge) * value[node] ** 2
                gain[(hl < 1) | (hr < 1) | (way * (vr - vl) < 0)] = -np.inf
                k = int(gain.argmax())
                if gain[k] > best:
                    best, feature[node], cut[node] = gain[k], j, cuts[j][k]
                    value[left], value[right] = vl[k], vr[k]
                    middle = (vl[k] + vr[k]) / 2
                    low[left], high[left] = (middle, high[node]) if way < 0 else (low[node], middle if way else high[node])
                    low[right], high[right] = (low[node], middle) if way < 0 else (middle if way else low[node], high[node])
            at[rows] = 2 * node + 1 + (x[rows, feature[node]] > cut[node])
        leaf = rate * value[inner:]
        model.add(feature, cut, leaf)
        score += leaf[at - inner]
    return model


def train(docs: DataFrame, labels: DataFrame, rows: int = 6000) -> BoostedTrees:
    """Trees that tell ``labels.quality`` from text statistics, from at most about ``rows`` labelled documents."""
    names = ", ".join(f"{k} double" for k in FEATURES)
    sample = labelled_sample(docs.select("doc_id", "text"), labels, "quality", rows)
    data = with_text_columns(sample, lambda texts: measure(texts)[6:], names, ["_label"]).toPandas()
    return fit_trees(data[list(FEATURES)].to_numpy(float), data["_label"].to_numpy(float), list(FEATURES.values()))


def judge_quality(docs: DataFrame, model: BoostedTrees, threshold: float = 0.5, keep=None,
                  text: str = "text") -> DataFrame:
    """``docs`` with base counts, ``base_failed``, ``kept`` and the trees' ``quality_score``.

    A text under 50 words, or with over half its words in repeated three-word
    windows, fails the base rules and is not kept; every other text is kept if
    its score reaches ``threshold``.  A null text counts as empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make(texts):
        columns = measure(texts)
        x = np.array(columns[6:], dtype=float).reshape(len(FEATURES), -1).T
        score = shared.value.score(x)
        kept = (score >= threshold) & ~np.array(columns[5], dtype=bool)
        return [*columns[:6], kept.tolist(), score.tolist()]

    return with_text_columns(docs, make, BASE_COLUMNS + ", kept boolean, quality_score double", keep, text)
