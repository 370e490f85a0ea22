"""Clipping, rounding and the three risk states."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SAFE, UNCERTAIN, HIGH_RISK = "safe", "uncertain", "high_risk"


def clip_count(pred: Column, capacity: Column) -> Column:
    """Clip a predicted count to [0, capacity]; only the lower bound when capacity is null.

    A null prediction stays null (``greatest``/``least`` alone would skip it).
    """
    lower = F.greatest(pred, F.lit(0.0))
    clipped = F.when(capacity.isNull(), lower).otherwise(F.least(lower, capacity.cast("double")))
    return F.when(pred.isNull(), F.lit(None).cast("double")).otherwise(clipped)


def clip_probability(p: Column, lo: float = 0.001, hi: float = 0.999) -> Column:
    return F.when(p.isNull(), F.lit(None).cast("double")).otherwise(
        F.least(F.greatest(p, F.lit(lo)), F.lit(hi)))


def risk_state(p: Column, low_cut: Column, high_cut: Column, closed: str) -> Column:
    """Three-level risk state of a probability.

    ``closed="left"`` (serving): a p equal to a cut goes to the higher state,
    ``high_risk`` when p >= high, ``uncertain`` when p >= low, else ``safe``.
    ``closed="right"`` (evaluation): a p equal to a cut goes to the lower state,
    ``safe`` when p <= low, ``uncertain`` when p <= high, else ``high_risk``.
    """
    if closed == "left":
        return (F.when(p.isNull(), F.lit(None).cast("string"))
                .when(p >= high_cut, HIGH_RISK).when(p >= low_cut, UNCERTAIN).otherwise(SAFE))
    if closed == "right":
        return (F.when(p.isNull(), F.lit(None).cast("string"))
                .when(p <= low_cut, SAFE).when(p <= high_cut, UNCERTAIN).otherwise(HIGH_RISK))
    raise ValueError(f"closed must be 'left' or 'right', not {closed!r}")


def round_half_even(x: Column, digits: int) -> Column:
    return F.bround(x, digits)
