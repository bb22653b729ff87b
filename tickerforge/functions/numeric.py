"""Numeric helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round2_half_even(x: Column) -> Column:
    """Round a double to 2 decimals with exact halves to even, on the double's value.

    ``round`` rounds halves up and ``bround`` works on the decimal expansion; the
    warehouse rounds the binary product ``x * 100`` to the nearest integer,
    ties to even, which is ``rint``.
    """
    return F.rint(x * F.lit(100.0)) / F.lit(100.0)


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den, NULL when den is NULL or 0."""
    return F.when(den.isNull() | (den == 0), F.lit(None).cast("double")).otherwise(num / den)


def exact_mean(x: Column, whole: bool = False) -> Column:
    """Mean of a double or integer column, independent of summation order for all usual values.

    Values are summed as decimals (exact for the shortest decimal form of each
    double), so the mean does not change with partitioning, batch boundaries or
    replays; the sum is divided as a double.  ``whole`` is for integers, whose
    sums may then have 38 digits instead of 20.  A group whose values or sum
    don't fit, or that holds NaN, gets the ordinary mean of its doubles.
    """
    exact = x.try_cast("decimal(38,0)" if whole else "decimal(38,18)")
    total = F.try_sum(exact)
    return F.when((F.count(exact) == F.count(x)) & total.isNotNull(), total.cast("double") / F.count(x)).otherwise(F.avg(x))
