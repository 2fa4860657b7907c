"""Numeric column helpers shared by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_away(col: Column | str, digits: int) -> Column:
    """Round to ``digits`` decimals, halves away from zero, on the scaled double.

    ``round(x * 10^d) / 10^d`` with the multiplication done in floating point,
    which is how SQL engines round doubles (1.005 becomes 1.0, 0.125 becomes
    0.13).  Spark's ``F.round`` on the unscaled value would give 1.01.
    """
    col = F.col(col) if isinstance(col, str) else col
    scale = float(10 ** digits)
    return F.round(col * F.lit(scale), 0) / F.lit(scale)


def nan_to_null(col: Column | str) -> Column:
    """NaN becomes NULL, so aggregates and predicates treat it as missing."""
    col = F.col(col) if isinstance(col, str) else col
    return F.when(~F.isnan(col), col)


def is_missing(col: Column | str) -> Column:
    """True when a value is NULL or NaN."""
    col = F.col(col) if isinstance(col, str) else col
    return col.isNull() | F.isnan(col)


def is_finite(col: Column | str) -> Column:
    """True for a non-null value that is neither NaN nor infinite."""
    col = F.col(col) if isinstance(col, str) else col
    value = col.cast("double")
    return F.coalesce(
        ~F.isnan(value) & (value != F.lit(float("inf"))) & (value != F.lit(float("-inf"))),
        F.lit(False),
    )


def ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as a double, NULL when the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
