"""Rounding as the reports define it."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_up(col: Column | str, places: int) -> Column:
    """Take the value to 12 decimal places, then round half away from zero.

    Going through a decimal keeps ``1.005`` at 1.01 where a binary double
    would round down, and agrees with SQL engines that round ``numeric``.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.round(c.cast("decimal(38,12)"), places).cast("double")


def pct(numerator: Column, denominator: Column, places: int) -> Column:
    """100 * numerator / denominator rounded; null on a zero denominator."""
    share = F.try_divide(numerator.cast("double") * F.lit(100.0), denominator.cast("double"))
    return round_half_up(F.when(denominator != 0, share), places)
