"""Strict JSON-object parsing and lossless re-serialisation, as column expressions.

Spark's JSON reader hands back string values without their quotes, so ``"7"`` and
``7`` would look alike, and it rewrites numbers, so ``21.50`` would become ``21.5``.
To keep them apart and exact, every string token is first prefixed with a
private-use marker character, and every number is put into a string of its own
with another marker.  After parsing, each top-level entry's value is:

* a value starting with the string marker was a JSON string (its content follows);
* a value starting with the number marker was a number (its text follows);
* ``null`` was JSON null;
* any other value is the compact JSON text of a boolean, list or object, with
  the markers still inside.

A text counts as *exactly one JSON object* when ``[text]`` parses as a
one-element array of objects and ``{"v":text}`` parses too: trailing content
cannot close both.  Single quotes, comments, byte-order marks, control
characters and leading zeros are rejected; bare ``NaN``, ``Infinity`` and
``-Infinity`` are accepted, and duplicate keys keep their last value.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Private-use character inserted after the opening quote of every string token.
MARK = chr(0xE000)
# Private-use character before the text of a number.
NUMBER = chr(0xE001)

# One JSON string token (unrolled loop, possessive, so it runs in linear time).
STRING_TOKEN = r'(?s)"([^"\\]*+(?:\\.[^"\\]*+)*+)"'

# One number and all that stands between it and the number before: strings, signs without digits and other characters.
# A number before a colon is no value and stays as it is, so that the parser rejects it.
NUMBER_TOKEN = (r'(?s)\G((?:[^"0-9-]++|-(?![0-9])|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)'
                r'(-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+)(?!\s*+:)')

JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "true",
    "allowComments": "false",
    "allowUnquotedFieldNames": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
    "maxNumLen": "2147483647",
    "mode": "PERMISSIVE",
}

# Options for a syntax-only check: malformed text lands in the corrupt-record column.
CHECK_OPTIONS = dict(JSON_OPTIONS, columnNameOfCorruptRecord="_bad")
CHECK_SCHEMA = "struct<_bad:string>"

# Non-numeric tokens the parser would accept but the object grammar does not.
_EXTRA_NON_NUMERIC = r"[+-]INF|\+Infinity|\+NaN|-NaN"

# Non-numeric number tokens, as the parser re-serialises them (quoted).
_NON_NUMERIC_QUOTED = ['"NaN"', '"Infinity"', '"-Infinity"']


def marked(text: Column) -> Column:
    """``text`` with its markers: before the content of every string, and around every number."""
    strings = F.regexp_replace(text, STRING_TOKEN, '"' + MARK + "$1\"")
    return F.regexp_replace(strings, NUMBER_TOKEN, '$1"' + NUMBER + "$2\"")


def marked_key(name: str) -> str:
    """A top-level key as it appears in a parsed, marked object."""
    return MARK + name


def with_object(df: DataFrame, text: str, out: str = "_obj") -> DataFrame:
    """Add ``out``: marked entries of column ``text`` when it is exactly one JSON object, else null.

    The entries are ``array<struct<key,value>>`` in text order; of repeated
    keys only the last entry is kept.  Every intermediate is its own column,
    so each parse runs once per row.
    """
    t = F.col(text)
    bad_token = F.when(
        F.instr(t, "INF") + F.instr(t, "+Inf") + F.instr(t, "NaN") > 0,
        F.regexp_replace(t, STRING_TOKEN, '""').rlike(_EXTRA_NON_NUMERIC),
    ).otherwise(F.lit(False))
    d = df.withColumn("_jm", marked(t))
    d = d.withColumn(
        "_ja", F.from_json(F.concat(F.lit("["), F.col("_jm"), F.lit("]")), "array<map<string,string>>", JSON_OPTIONS)
    ).withColumn(
        "_jw", F.from_json(F.concat(F.lit('{"v":'), F.col("_jm"), F.lit("}")), CHECK_SCHEMA, CHECK_OPTIONS)["_bad"]
    )
    ok = (F.size(F.col("_ja")) == 1) & F.col("_jw").isNull() & ~bad_token
    d = d.withColumn("_je", F.when(ok, F.map_entries(F.try_element_at(F.col("_ja"), F.lit(1)))))
    return d.withColumn(out, pinned(last_entries(F.col("_je")))).drop("_jm", "_ja", "_jw", "_je")


def pinned(value: Column) -> Column:
    """``value``, computed once in the projection that defines it.

    Catalyst pushes a filter below the projections it references, replacing
    each derived column by its defining expression.  For a parsed payload that
    would copy the whole parse into every reference of the filter.  An
    always-true guard on the partition id marks the column as
    non-deterministic, which keeps filters on it (and on columns derived from
    it) above the projection that computes it; the value is unchanged.
    """
    return F.when(F.spark_partition_id() >= F.lit(0), value)


def last_entries(entries: Column) -> Column:
    """Entries with only the last of each repeated key (``entries`` should be a column reference)."""
    keys = F.transform(entries, lambda e: e["key"])
    dedup = F.filter(
        entries,
        lambda e, i: ~F.exists(F.slice(entries, i + 2, F.size(entries)), lambda x: x["key"] == e["key"]),
    )
    return F.when(F.size(F.array_distinct(keys)) == F.size(entries), entries).otherwise(dedup)


def has_key(obj: Column, name: str) -> Column:
    """True when the parsed object holds top-level key ``name`` (case-sensitive)."""
    return F.exists(obj, lambda e: e["key"] == F.lit(marked_key(name)))


def get_raw(obj: Column, name: str) -> Column:
    """Marked raw value of top-level key ``name``, or null when absent or JSON null.

    Materialise the result as a column before using it more than once.
    """
    return F.try_element_at(F.filter(obj, lambda e: e["key"] == F.lit(marked_key(name))), F.lit(-1))["value"]


def kind(raw: Column) -> Column:
    """JSON kind of a marked raw value: null, string, boolean, integer, number, object or array."""
    return (
        F.when(raw.isNull(), F.lit("null"))
        .when(raw.startswith(MARK), F.lit("string"))
        .when(raw.isin("true", "false"), F.lit("boolean"))
        .when(raw.startswith("{"), F.lit("object"))
        .when(raw.startswith("["), F.lit("array"))
        .when(raw.rlike(f"^{NUMBER}-?[0-9]+$"), F.lit("integer"))
        .otherwise(F.lit("number"))
    )


def quote(text: Column) -> Column:
    """``text`` as a JSON string literal.

    Text without quotes, backslashes or control characters needs no escaping
    and is wrapped in quotes directly; other text is serialised as a
    one-element JSON array whose brackets are trimmed (they enclose a quoted
    string, so exactly one of each is removed).
    """
    plain = F.concat(F.lit('"'), text, F.lit('"'))
    escaped = F.btrim(F.to_json(F.array(text)), F.lit("[]"))
    return F.when(text.rlike(r'["\\\x00-\x1f]'), escaped).otherwise(plain)


def unmark_nested(raw: Column) -> Column:
    """Plain JSON text of a marked list or object (markers removed, non-numeric tokens unquoted)."""
    unquoted = F.regexp_replace(raw, r'([\[{,:])"(NaN|Infinity|-Infinity)"', "$1$2")
    numbers = F.regexp_replace(unquoted, r'([\[{,:])"' + NUMBER + '([^"]*)"', "$1$2")
    return F.regexp_replace(numbers, r'([\[{,:])"' + MARK, '$1"')


def value_text(raw: Column) -> Column:
    """Text of a marked raw value: a string's content, a number's JSON text, booleans as
    ``true``/``false``, lists and objects as JSON text; null for JSON null."""
    return (
        F.when(raw.startswith(MARK) | raw.startswith(NUMBER), raw.substr(F.lit(2), F.length(raw)))
        .when(raw.isin(*_NON_NUMERIC_QUOTED), F.regexp_replace(raw, '"', ""))
        .when(raw.startswith("{") | raw.startswith("["), unmark_nested(raw))
        .otherwise(raw)
    )


def to_json_text(raw: Column) -> Column:
    """Plain JSON text of a marked raw value."""
    return (
        F.when(raw.isNull(), F.lit("null"))
        .when(raw.startswith(MARK), quote(raw.substr(F.lit(2), F.length(raw))))
        .when(raw.startswith(NUMBER), raw.substr(F.lit(2), F.length(raw)))
        .when(raw.isin(*_NON_NUMERIC_QUOTED), F.regexp_replace(raw, '"', ""))
        .when(raw.startswith("{") | raw.startswith("["), unmark_nested(raw))
        .otherwise(raw)
    )


def unmark_key(key: Column) -> Column:
    return key.substr(F.lit(2), F.length(key))


def render_object(obj: Column, drop: list[str], extra: list[tuple[str, Column]]) -> Column:
    """JSON text of the parsed object ``obj`` without the top-level keys in ``drop``,
    followed by ``extra`` entries whose values are given as JSON text (null skips the entry)."""
    dropped = [marked_key(k) for k in drop]
    kept = F.filter(obj, lambda e: ~e["key"].isin(*dropped))
    pieces = F.transform(
        kept,
        lambda e: F.concat(quote(unmark_key(e["key"])), F.lit(":"), to_json_text(e["value"])),
    )
    extras = [F.when(v.isNotNull(), F.concat(F.lit(quote_literal(k) + ":"), v)) for k, v in extra]
    all_pieces = F.concat(pieces, F.filter(F.array(*extras), lambda x: x.isNotNull())) if extras else pieces
    return F.concat(F.lit("{"), F.array_join(all_pieces, ","), F.lit("}"))


def quote_literal(name: str) -> str:
    """A Python string as a JSON string literal (for fixed key names)."""
    return json.dumps(name, ensure_ascii=False)


def with_field(df: DataFrame, obj: str, name: str, prefix: str) -> DataFrame:
    """Add ``<prefix>_has``, ``<prefix>_raw``, ``<prefix>_kind`` and ``<prefix>_text`` for key ``name``."""
    entry = F.try_element_at(F.filter(F.col(obj), lambda e: e["key"] == F.lit(marked_key(name))), F.lit(-1))
    d = df.withColumn(f"{prefix}_entry", entry)
    d = d.withColumn(f"{prefix}_raw", F.col(f"{prefix}_entry")["value"]).withColumn(
        f"{prefix}_has", F.col(f"{prefix}_entry").isNotNull() & F.col(obj).isNotNull()
    ).drop(f"{prefix}_entry")
    raw = F.col(f"{prefix}_raw")
    return d.withColumn(f"{prefix}_kind", kind(raw)).withColumn(f"{prefix}_text", value_text(raw))


def double_json(value: Column) -> Column:
    """JSON text of a double: a number, or NaN / Infinity / -Infinity as bare tokens."""
    return value.cast("string")
