"""Randomised checks of the base64 rule and the float grammar against Python's own parsers.

The strings are generated here from a fixed seed; they are made up for the test.
"""

from __future__ import annotations

import base64
import binascii
import math
import random

from pyspark.sql import functions as F

from sandlake.functions.encoding import decode_base64_lenient
from sandlake.functions.numbers import parse_float_text

_B64 = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"


def _python_b64(text: str):
    cleaned = "".join(c for c in text if c in _B64 + "=")
    try:
        return base64.b64decode(cleaned)
    except (binascii.Error, ValueError):
        return None


def _random_b64(rng: random.Random) -> str:
    raw = bytes(rng.randrange(256) for _ in range(rng.randrange(0, 12)))
    text = list(base64.b64encode(raw).decode("ascii"))
    for _ in range(rng.randrange(0, 3)):
        op = rng.random()
        pos = rng.randrange(len(text) + 1)
        if op < 0.3:
            text.insert(pos, rng.choice("=!* .-_\n"))
        elif op < 0.6 and text:
            del text[min(pos, len(text) - 1)]
        else:
            text.insert(pos, rng.choice(_B64))
    return "".join(text)


def test_lenient_base64_matches_python(spark):
    rng = random.Random(7)
    cases = list({_random_b64(rng) for _ in range(4000)})
    df = spark.createDataFrame([(c,) for c in cases], "t string")
    got = {r.t: (None if r.b is None else bytes(r.b)) for r in df.select("t", decode_base64_lenient(F.col("t")).alias("b")).collect()}
    bad = [(c, got[c], _python_b64(c)) for c in cases if got[c] != _python_b64(c)]
    assert not bad, bad[:10]


def _random_number_text(rng: random.Random) -> str:
    parts = []
    if rng.random() < 0.3:
        parts.append(rng.choice(" \t 　"))
    if rng.random() < 0.3:
        parts.append(rng.choice("+-"))
    kind = rng.random()
    if kind < 0.1:
        parts.append(rng.choice(["nan", "NaN", "inf", "Infinity", "INF", "infinit", "nana"]))
    else:
        digits = "".join(rng.choice("0123456789_") for _ in range(rng.randrange(0, 6)))
        parts.append(digits)
        if rng.random() < 0.4:
            parts.append("." + "".join(rng.choice("0123456789_") for _ in range(rng.randrange(0, 4))))
        if rng.random() < 0.3:
            parts.append(rng.choice("eE") + rng.choice(["", "+", "-"]) + "".join(
                rng.choice("0123456789") for _ in range(rng.randrange(0, 4))))
        if rng.random() < 0.05:
            parts.append(rng.choice(["d", "f", "x", "1e999", "0x1p3"]))
    if rng.random() < 0.3:
        parts.append(rng.choice(" \n"))
    return "".join(parts)


def _python_float(text: str):
    try:
        return float(text)
    except ValueError:
        return None


def test_float_grammar_matches_python(spark):
    rng = random.Random(11)
    cases = list({_random_number_text(rng) for _ in range(6000)})
    df = spark.createDataFrame([(c,) for c in cases], "t string")
    got = {r.t: r.v for r in df.select("t", parse_float_text(F.col("t")).alias("v")).collect()}

    def same(a, b):
        if a is None or b is None:
            return a is None and b is None
        return (math.isnan(a) and math.isnan(b)) or a == b

    bad = [(c, got[c], _python_float(c)) for c in cases if not same(got[c], _python_float(c))]
    assert not bad, bad[:10]


_SEEDS = [
    '{"IdPersona": "1", "Puntos": "21,922", "EquipoVoleyPlaya": "Norte"}',
    '{"a": [1, 2.5, null, true, {"b": "x\\"y"}], "c": -0.0, "d": 1e5}',
    '{"Puntos": NaN, "x": Infinity, "y": -Infinity}',
    '{"k": "caf\\u00e9", "k": "last", "n": 12345678901234567890}',
    '{}',
    '[1, 2]',
    '"text"',
]


def _mutate(rng: random.Random, text: str) -> str:
    t = list(text)
    for _ in range(rng.randrange(0, 3)):
        op = rng.random()
        pos = rng.randrange(len(t) + 1)
        if op < 0.35 and t:
            del t[min(pos, len(t) - 1)]
        elif op < 0.7:
            t.insert(pos, rng.choice(list(' ,:{}[]"x0\\\'\t') + ["NaN", "INF", "+1", chr(0xFEFF)]))
        else:
            t.extend(rng.choice(["", " ", "\n", " x", "}", "]", ",{}"]))
    return "".join(t)


def test_json_object_rule_matches_python(spark):
    import json

    from sandlake.functions import jsontext as J

    rng = random.Random(5)
    cases = list({_mutate(rng, rng.choice(_SEEDS)) for _ in range(5000)})
    df = spark.createDataFrame([(c,) for c in cases], "t string")
    parsed = J.with_object(df, "t")
    rendered = parsed.select("t", F.when(F.col("_obj").isNotNull(), J.render_object(F.col("_obj"), [], [])).alias("r"))
    got = {r.t: r.r for r in rendered.collect()}

    def python(text):
        try:
            v = json.loads(text)
        except ValueError:
            return None
        return v if isinstance(v, dict) else None

    def same(a, b):
        if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
            return True
        if isinstance(a, dict) and isinstance(b, dict):
            return a.keys() == b.keys() and all(same(a[k], b[k]) for k in a)
        if isinstance(a, list) and isinstance(b, list):
            return len(a) == len(b) and all(same(x, y) for x, y in zip(a, b))
        return type(a) is type(b) and a == b if not isinstance(a, (int, float)) or isinstance(a, bool) \
            else (not isinstance(b, bool) and isinstance(b, (int, float)) and a == b)

    bad = []
    for c in cases:
        want = python(c)
        have = None if got[c] is None else json.loads(got[c])
        if (want is None) != (have is None) or (want is not None and not same(want, have)):
            bad.append((c, got[c], want))
    assert not bad, bad[:10]
