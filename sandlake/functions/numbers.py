"""Column expressions that turn points text into doubles.

Two grammars are needed:

* ``parse_float_text`` follows the float-literal grammar of the ingest
  transform: an optional sign, digits with single underscores between them,
  an optional fraction and exponent, or ``nan`` / ``inf`` / ``infinity`` in
  any case, with surrounding white space.  Overflow gives infinity.
* ``parse_decimal_text`` follows the plain cast the batch jobs apply to raw
  points: a decimal literal or signed ``NaN`` / ``Infinity``; anything else,
  including text with thousands commas, is null.

Both are pure JVM expressions (``rlike`` guards in front of ``try_cast``), so
they stay inside whole-stage code generation and never raise, whatever the
session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space that the float grammar strips at both ends: ASCII white space,
# the information separators and the Unicode space characters.
_WS = r"[\s\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"

# Possessive, so that a long run of digits neither recurses nor is tried again in parts.
_DIGITS = r"[0-9]++(?:_[0-9]++)*+"

# Float literal: sign, digits (underscores only between digits), fraction,
# exponent; or nan / inf / infinity in any case.
FLOAT_LITERAL = (
    rf"^{_WS}*[+-]?(?:(?i:nan|inf|infinity)|"
    rf"(?:{_DIGITS}(?:\.(?:{_DIGITS})?)?|\.{_DIGITS})(?:[eE][+-]?{_DIGITS})?){_WS}*$"
)

# Plain decimal literal or signed NaN / Infinity, after trimming white space.
DECIMAL_LITERAL = r"^\s*(?:[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?|[+-]?(?:NaN|Infinity))\s*$"


def _strip_ws(text: Column) -> Column:
    return F.regexp_replace(text, rf"^{_WS}+|{_WS}+$", "")


def parse_float_text(text: Column) -> Column:
    """Double value of ``text`` under the float-literal grammar, else null.

    The grammar guard admits only forms the double cast reads the same way
    (``inf`` and ``infinity`` with any case and sign included); a signed
    ``nan``, which the cast does not read, is NaN as well.
    """
    core = F.regexp_replace(_strip_ws(text), "_", "")
    signed_nan = F.lower(core).isin("+nan", "-nan")
    value = F.when(signed_nan, F.lit(float("nan"))).otherwise(core.try_cast("double"))
    return F.when(text.rlike(FLOAT_LITERAL), value)


def normalize_points_text(text: Column) -> Column:
    """Delete every comma, then parse as a float literal; a comma is never a decimal mark."""
    return parse_float_text(F.replace(text, F.lit(","), F.lit("")))


def parse_decimal_text(text: Column) -> Column:
    """Double value of ``text`` when it is a plain decimal literal or signed NaN/Infinity."""
    return F.when(text.rlike(DECIMAL_LITERAL), F.regexp_replace(text, r"^\s+|\s+$", "").try_cast("double"))


def round_half_away(value: Column, scale: int = 2) -> Column:
    """Round to ``scale`` decimals, half away from zero; NaN and infinity pass through."""
    return F.round(value, scale)


def grouped_text(value: Column) -> Column:
    """``value`` as plain decimal text with a comma between groups of three whole digits, such as ``1,234.5``.

    It has the fewest decimals that still read back as the same double.  NaN and
    infinity keep their names, and zero has no sign.
    """
    size = F.abs(value)
    text = size.cast("string")  # 1234.5 or 1.2345E10
    mantissa = F.substring_index(text, "E", 1)
    fraction = F.regexp_replace(F.substring_index(mantissa, ".", -1), "0+$", "")
    digits = F.concat(F.substring_index(mantissa, ".", 1), fraction).try_cast("bigint").cast("string")
    exponent = F.when(text.contains("E"), F.substring_index(text, "E", -1).try_cast("int")).otherwise(0) - F.length(fraction)
    # The runtime sometimes prints one digit more than the double needs.
    fewer = digits.substr(F.lit(1), F.length(digits) - 1).try_cast("bigint")
    same = lambda n: F.concat_ws("E", n.cast("string"), (exponent + 1).cast("string")).try_cast("double") == size
    shorter = F.when(same(fewer), fewer).when(same(fewer + 1), fewer + 1)
    parts = F.struct(F.coalesce(shorter.cast("string"), digits).alias("digits"),
                     F.when(shorter.isNotNull(), exponent + 1).otherwise(exponent).alias("exponent"))

    def plain(p: Column) -> Column:
        places = F.length(p["digits"]) + p["exponent"]
        whole = F.when(places > 0, F.rpad(p["digits"].substr(F.lit(1), places), places, F.lit("0"))).otherwise("0")
        decimals = F.when(places > 0, F.right(p["digits"], -p["exponent"])).otherwise(F.lpad(p["digits"], -p["exponent"], F.lit("0")))
        return F.concat(F.when(value < 0, "-").otherwise(""), F.regexp_replace(whole, r"(?<=\d)(?=(?:\d{3})+$)", ","),
                        F.when(p["exponent"] < 0, F.concat(F.lit("."), decimals)).otherwise(""))

    finite = F.transform(F.array(parts), plain)[0]
    return F.when(F.isnan(value) | (size == float("inf")), value.cast("string")).when(value.isNotNull(), finite)
