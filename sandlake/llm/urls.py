"""URL rules that are looked up by their rarest word.

Every rule is a pattern with the whole words that any matching address must
hold.  Words are counted over the addresses themselves; each rule is filed under
its rarest word.  The words of an address fetch the rules filed under them, and
only those patterns run.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Verdict, host and path; a rule holds for its host and all subdomains, for paths that begin with its path.
SITE_RULES = (
    ("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"), ("block", "net", "/fr/"),
)
#: Words of a host or path that mark unwanted pages where no site rule holds.
UNWANTED_WORDS = (
    ("casino",), ("bets",), ("poker",), ("jackpot",), ("cheap", "pills"), ("viagra",), ("porn",), ("xxx",), ("escort",),
)


def address(url: str = "url") -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://`` or for a null."""
    host = F.regexp_extract(F.col(url), "(?s)^.*?://([^/?#]*)", 1)
    path = F.regexp_extract(F.col(url), "(?s)^.*?://[^/?#]*([^?#]*)", 1)
    return F.coalesce(F.translate(host, CAPITALS, SMALL), F.lit("")), F.coalesce(path, F.lit(""))


def words(text: Column) -> Column:
    """Distinct runs of ASCII letters and digits."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit("([A-Za-z0-9]+)"), 1))


def site_rule(verdict: str, host: str, path: str) -> tuple[str, str, str, list[str], int]:
    """Name, verdict, pattern over host and path, whole words and weight of one site rule.

    A last word that the path does not close may be the beginning of a longer
    one, so the rule is not filed under it.
    """
    name = host + path
    sure = re.findall("[A-Za-z0-9]+", host + (path if not path[-1:].isalnum() else re.sub("[A-Za-z0-9]+$", "", path)))
    return name, verdict, r"^(?:[^/]*\.)?\Q" + name + r"\E", sure, len(name)


def word_rule(unwanted: Sequence[str]) -> tuple[str | None, str, str, list[str], int]:
    """A rule, of the lowest weight, that blocks addresses holding these words side by side."""
    return None, "block", "(?<![A-Za-z0-9])" + "[^A-Za-z0-9]".join(unwanted) + "(?![A-Za-z0-9])", list(unwanted), 0


def rule_table(spark: SparkSession, sites=SITE_RULES, unwanted=UNWANTED_WORDS) -> DataFrame:
    rows = [site_rule(*s) for s in sites] + [word_rule(u) for u in unwanted]
    return spark.createDataFrame(rows, "rule string, verdict string, pattern string, words array<string>, weight int")


def judge_urls(pages: DataFrame, rules: DataFrame, key: str = "page_id", url: str = "url") -> DataFrame:
    """``key``, ``host``, ``path``, ``rule`` and ``verdict`` of each row.

    Of the rules that match, the longest decides; ``rule`` is null where only
    unwanted words or no rule at all decided, and addresses without a match are
    allowed.  Each distinct address is judged once, so repeated ones cost
    nothing more.
    """
    host, path = address(url)
    rows = pages.select(F.col(key), host.alias("host"), path.alias("path"))
    addresses = rows.select("host", "path").distinct().withColumn("word", F.explode(words(F.concat("host", "path"))))
    wanted = rules.withColumn("word", F.explode("words"))
    frequency = addresses.join(wanted.select("word").distinct(), "word", "left_semi").groupBy("word").count()
    filed = wanted.join(frequency, "word", "left").groupBy("pattern", "rule", "verdict", "weight").agg(
        F.min_by("word", F.struct(F.coalesce("count", F.lit(0)), "word")).alias("word"))
    judged = addresses.join(filed, "word").where(F.expr("rlike(concat(host, path), pattern)")).groupBy("host", "path").agg(
        F.max(F.struct("weight", "rule", "verdict")).alias("best"))
    return rows.join(judged, ["host", "path"], "left").select(
        key, "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit("allow")).alias("verdict"))
