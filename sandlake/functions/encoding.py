"""Lenient base64 and strict UTF-8, as column expressions.

Stream records carry their payload as base64 text.  Decoding follows the
lenient rule of the ingest transform: characters outside the base64 alphabet
are dropped first; a ``=`` seen after fewer than two characters of a quantum
is ignored; a complete pad (``==`` after two characters, ``=`` after three)
ends the data and anything after it is ignored; without such a pad the data
characters must fill whole quanta.  The decoded bytes must then be valid
UTF-8.

The rule is expressed as one anchored regular expression with possessive
quantifiers (linear time, no backtracking, no deep recursion on long
payloads), so decoding stays on the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_B64 = "[A-Za-z0-9+/]"

# One full quantum: ignorable '=' before the first and second characters, at
# most one '=' before the third, none before the fourth.
_QUANTUM = f"=*+{_B64}=*+{_B64}=?+{_B64}{_B64}"

# Accepted prefix: whole quanta, then either only ignorable '=' up to the end,
# or a partial quantum closed by its pad (the rest of the text is ignored).
ACCEPTED_PREFIX = f"^((?:{_QUANTUM})*+(?:=*+$|=*+{_B64}=*+{_B64}(?:==|=?{_B64}=)))"


def clean_base64(text: Column) -> Column:
    """Drop every character outside the base64 alphabet and the pad character."""
    return F.regexp_replace(text, "[^A-Za-z0-9+/=]", "")


def decode_base64_lenient(text: Column) -> Column:
    """Decoded bytes of ``text`` under the lenient rule, or null when it is not valid base64.

    Canonical text (alphabet characters, at most two trailing pads, whole
    quanta) is decoded directly; only other text goes through the cleaning
    and the full rule.
    """
    canonical = text.rlike("^[A-Za-z0-9+/]*={0,2}$") & (F.length(text) % 4 == 0)
    return F.when(canonical, F.try_to_binary(text, F.lit("base64"))).otherwise(_decode_irregular(text))


def _decode_irregular(text: Column) -> Column:
    cleaned = clean_base64(text)
    ok = cleaned.rlike(ACCEPTED_PREFIX)
    data = F.regexp_replace(F.regexp_extract(cleaned, ACCEPTED_PREFIX, 1), "=", "")
    rem = F.length(data) % 4
    padded = F.concat(data, F.when(rem == 2, F.lit("==")).when(rem == 3, F.lit("=")).otherwise(F.lit("")))
    return F.when(ok, F.try_to_binary(padded, F.lit("base64")))


def utf8_text(raw: Column) -> Column:
    """The bytes as text when they are valid UTF-8, else null."""
    return F.try_validate_utf8(raw.cast("string"))


def encode_base64(text: Column) -> Column:
    """Standard, padded base64 of the UTF-8 bytes of ``text``, with no line breaks."""
    return F.regexp_replace(F.base64(F.encode(text, "UTF-8")), "[\r\n]", "")
