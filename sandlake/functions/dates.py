"""UTC calendar helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_MINUTE = 60_000_000
_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, as a DATE."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp as ``YYYY-MM-DD`` text."""
    return utc_date(ts).cast("string")


def _truncate(ts: Column, micros: int) -> Column:
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(micros)) * F.lit(micros))


def utc_minute(ts: Column) -> Column:
    """Start of the whole UTC minute holding ``ts``."""
    return _truncate(ts, _MICROS_PER_MINUTE)


def utc_hour(ts: Column) -> Column:
    """Start of the whole UTC hour holding ``ts``."""
    return _truncate(ts, _MICROS_PER_HOUR)


def day_text_is_valid(text: Column) -> Column:
    """True when ``text`` is a valid ``YYYY-MM-DD`` calendar date."""
    parsed = F.try_to_date(text, "yyyy-MM-dd")
    return text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & parsed.isNotNull() & (parsed.cast("string") == text)
