"""Deterministic top-k over a whole table.

Ties are broken by ticker text (code point order), then by week, so that input
order and partitioning never change the rows.  Sorting next to the limit lets
Spark plan ``TakeOrderedAndProject``: each task keeps its own k best rows and
only those reach the final merge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, order: list[Column], n: int) -> DataFrame:
    """The first ``n`` rows of ``df`` by ``order`` with ``rank`` 1..n first.

    The rank window runs over at most ``n`` rows that the limit already chose.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    best = df.orderBy(*order).limit(n)
    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select("rank", *[c for c in df.columns])


def top_relative_gains(gains: DataFrame, n: int = 10) -> DataFrame:
    return top_n(gains, [F.col("relative_gain").desc(), F.col("requested_symbol").asc()], n)


def top_monthly_cagr(cagr: DataFrame, n: int = 10) -> DataFrame:
    return top_n(cagr, [F.col("monthly_cagr").desc(), F.col("requested_symbol").asc()], n)


def worst_weekly_returns(returns: DataFrame, n: int = 10) -> DataFrame:
    return top_n(
        returns,
        [
            F.col("weekly_return").asc(),
            F.col("requested_symbol").asc(),
            F.col("week_start").asc(),
        ],
        n,
    )
