"""Strict numeric parsing and the usable-close predicate."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain decimal number text: optional sign, digits with an optional point,
# optional exponent.  No spaces, no thousands separators, no NaN/Infinity words.
DECIMAL_TEXT_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def parse_decimal_text(text: Column) -> Column:
    """Double value of plain decimal number text, else null ('12' equals '12.0')."""
    return F.when(text.rlike(DECIMAL_TEXT_PATTERN), text.try_cast("double"))


def is_usable_close(close: Column) -> Column:
    """True for a finite close above zero.

    ``NaN > 0`` is true in Spark, so NaN is excluded explicitly; an exponent
    that overflows to infinity is excluded as well.
    """
    return (
        close.isNotNull()
        & ~F.isnan(close)
        & (close > F.lit(0.0))
        & (close < F.lit(float("inf")))
    )
