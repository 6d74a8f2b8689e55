"""Numeric helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(col: "Column | str", digits: int) -> Column:
    """Scale by 10**digits, round half to even, unscale (NumPy-style rounding).

    This is deliberately not ``bround``: scaling first means 1.015 (stored as
    1.01499999...) becomes 1.01, as array libraries print it.
    """
    c = F.col(col) if isinstance(col, str) else col
    scale = float(10**digits)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def nan_to_null(col: "Column | str") -> Column:
    """Double column with NaN turned into null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nanvl(c.cast("double"), F.lit(None).cast("double"))


def number_from_text(col: "Column | str") -> Column:
    """Text that is written as a decimal number, as a double; other text, ``nan`` and ``4d`` among it, is null."""
    c = (F.col(col) if isinstance(col, str) else col).cast("string")
    return F.when(c.rlike(r"\A\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]{1,2})?\s*\z"), c.try_cast("double"))
