"""Points tiers: the first descending bound that the points reach names the tier."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tier bounds, highest first, and the label for points below every bound.
DEFAULT_TIERS: tuple[tuple[float, str], ...] = ((10000.0, "Platino"), (1000.0, "Oro"), (100.0, "Plata"))
DEFAULT_LABEL = "Bronce"
TIER_LABELS = tuple(label for _, label in DEFAULT_TIERS) + (DEFAULT_LABEL,)


def classify(points: Column, tiers: Sequence[tuple[float, str]] = DEFAULT_TIERS,
             default: str = DEFAULT_LABEL) -> Column:
    """Tier label of ``points``; bounds are inclusive below and checked highest first.

    Null and points below every bound get ``default``.  NaN compares above every
    number in Spark, so NaN and infinity land in the top tier.
    """
    ordered = sorted(tiers, key=lambda t: t[0], reverse=True)
    expr = None
    for bound, label in ordered:
        cond = points >= F.lit(float(bound))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))
