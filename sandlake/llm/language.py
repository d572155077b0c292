"""Language identification by whole words first, backing off to shorter character n-grams.

Each known word scores every language by the log of its relative frequency
there.  A word that no language knows is scored by its longest character
n-grams that some language knows, then by shorter ones.  A text takes the
language with the best mean over its words.
"""

from __future__ import annotations

import numpy as np
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sandlake.llm.texts import with_text_columns

WORD = regex.compile(r"\p{L}[\p{L}\p{M}]*")
LONGEST_GRAM = 5
#: Log score of a word or n-gram in a language that lacks it.
UNSEEN = -16.0
#: Mean word scores become a confidence as if from this many independent words at most.
EVIDENCE = 8
#: Words remembered per Python worker before the memory starts anew.
REMEMBERED = 400_000


def train(docs: DataFrame, docs_per_language: int = 400, features_per_language: int = 20_000,
          lang: str = "lang", text: str = "text") -> dict:
    """Word and n-gram log frequencies per language, from a bounded sample of labelled documents.

    The sample holds about ``docs_per_language`` documents of each language and
    the model keeps the ``features_per_language`` commonest words and as many
    n-grams, so neither grows with the corpus.  Rows without text or language
    are ignored.
    """
    known = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(
        F.col(lang).alias("lang"), F.col(text).alias("text"))
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    sample = known.sampleBy("lang", {k: min(1.0, docs_per_language / n) for k, n in sizes.items()}, seed=7)
    words = (
        sample.select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}[\p{L}\p{M}]*)"), 1)).alias("gram"))
        .groupBy("lang", "gram").agg(F.count(F.lit(1)).alias("n"))
    )
    commonest = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    best = lambda df: df.withColumn("rank", F.row_number().over(commonest)).where(F.col("rank") <= features_per_language)
    top = best(words).drop("rank").toPandas()
    spark = docs.sparkSession
    grams = spark.createDataFrame(top, "lang string, gram string, n long") if len(top) else words.limit(0)
    grams = grams.select("lang", "n", F.expr(
        f"explode(flatten(transform(sequence(1, {LONGEST_GRAM}), k -> transform(sequence(1, greatest(length(gram) + 3 - k, 1)),"
        " i -> substring(concat(' ', gram, ' '), i, k)))))").alias("gram")).groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    return {"langs": sorted(sizes, key=lambda k: (-sizes[k], k)), "words": top,
            "grams": best(grams).drop("rank").toPandas()}


class Identifier:
    """Scores texts with a trained model; remembers the scores of words it has met."""

    def __init__(self, model: dict):
        self.langs = model["langs"]
        self.grams = self._table(model["grams"])
        self.known = self._table(model["words"])
        self._forget()

    def _table(self, counts) -> dict[str, np.ndarray]:
        place = {k: i for i, k in enumerate(self.langs)}
        totals = counts.groupby("lang")["n"].sum().to_dict()
        table: dict[str, np.ndarray] = {}
        for lang, gram, n in zip(counts["lang"], counts["gram"], counts["n"]):
            if gram not in table:
                table[gram] = np.full(len(self.langs), UNSEEN, dtype=np.float32)
            table[gram][place[lang]] = np.log(n / totals[lang])
        return table

    def _forget(self) -> None:
        self.row_of: dict[str, int] = {}
        self.rows = np.zeros((4096, len(self.langs)), dtype=np.float32)

    def word_scores(self, word: str) -> np.ndarray:
        """Log score per language; zeros if not even a letter of the word is known."""
        if word in self.known:
            return self.known[word]
        padded = f" {word} "
        for k in range(min(LONGEST_GRAM, len(padded)), 0, -1):
            found = [self.grams[g] for i in range(len(padded) - k + 1)
                     if (g := padded[i:i + k]) in self.grams and g != " "]
            if found:
                return np.mean(found, axis=0)
        return np.zeros(len(self.langs), dtype=np.float32)

    def _row(self, word: str) -> int:
        row = self.row_of[word] = len(self.row_of)
        if row == len(self.rows):
            self.rows = np.concatenate([self.rows, np.zeros_like(self.rows)])
        self.rows[row] = self.word_scores(word)
        return row

    def identify(self, text: str | None) -> tuple[str, float]:
        """The best language and its confidence; ``("und", 0.0)`` without a letter or a learned language."""
        words = WORD.findall(text.lower()) if text else []
        if not words or not self.langs:
            return "und", 0.0
        if len(self.row_of) > REMEMBERED:
            self._forget()
        get = self.row_of.get
        rows = [r if (r := get(w)) is not None else self._row(w) for w in words]
        mean = self.rows[rows].mean(axis=0, dtype=np.float64)
        best = int(mean.argmax())
        return self.langs[best], float(1 / np.exp((mean - mean[best]) * min(len(words), EVIDENCE)).sum())


def identify_languages(docs: DataFrame, model: dict, keep=None, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1) from the whole text of each row."""
    shared = docs.sparkSession.sparkContext.broadcast(Identifier(model))

    def make(texts):
        found = [shared.value.identify(t) for t in texts]
        return [f[0] for f in found], [f[1] for f in found]

    return with_text_columns(docs, make, "lang_pred string, score double", keep, text)
