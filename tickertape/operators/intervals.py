"""Dates matched to the periods that contain them, as plain equi-joins.

Comparing all dates with all periods of a ticker grows with the product of
both.  Instead every period is cut into aligned blocks of 1, 2, 4, ... days, at most
two of each length, and every date names the one block of each length that holds
it.  A date lies in a period exactly when they share one block, and then only one,
so the join makes matching pairs and nothing else.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertape.operators.joins import skew_join

# Blocks of 2^21 days are longer than the years 1 to 9999 need.
MAX_LEVEL = 21


def blocks_of_period(low: str, high: str) -> Column:
    """Aligned blocks (level, block) that make up the whole numbers from column ``low`` to ``high``, each number once."""
    first, last = f"(-shiftright(-{low}, k))", f"(shiftright({high} + 1, k) - 1)"
    # A block goes up to the next level unless it lacks its other half there.
    alone = f"array_distinct(array_compact(array(if({first} % 2 <> 0, {first}, null), if({last} % 2 = 0, {last}, null))))"
    return F.expr(
        f"flatten(transform(sequence(0, {MAX_LEVEL}), k -> if({first} <= {last},"
        f" transform({alone}, b -> struct(k as level, b as block)), array())))"
    )


def blocks_of_day(day: str) -> Column:
    """The block (level, block) of each level that holds the number in column ``day``."""
    return F.expr(f"transform(sequence(0, {MAX_LEVEL}), k -> struct(k as level, shiftright({day}, k) as block))")


def dates_in_periods(periods: DataFrame, dates: DataFrame, key: str, low: str, high: str, at: str) -> DataFrame:
    """Every row of ``periods`` with every row of ``dates`` of its ``key`` whose date ``at`` lies in ``[low, high]``.

    Other columns of both pass through and must differ in name.  Null dates match nothing,
    and neither do periods that end before they start.
    """
    pieces = periods.withColumn("_low", F.unix_date(low)).withColumn("_high", F.unix_date(high)).where("_low <= _high")
    pieces = pieces.select(*periods.columns, F.inline(blocks_of_period("_low", "_high")))
    places = dates.where(F.col(at).isNotNull()).withColumn("_at", F.unix_date(at)).select(*dates.columns, F.inline(blocks_of_day("_at")))
    return skew_join(pieces, places, [key, "level", "block"], [low, high]).drop("level", "block")
