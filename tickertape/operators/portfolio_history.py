"""The value of a portfolio on every trading day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickertape.functions.money import UNITS_TYPE, money_from_units, money_units
from tickertape.operators.series import KEY


def daily_value(prices: DataFrame, positions: DataFrame) -> DataFrame:
    """``trade_date, tickers, invested, market_value`` for every day with prices.

    ``positions`` has the columns of ``portfolio.reinvest_positions``.  A ticker is
    held from its first day on and keeps its latest close on days without one.
    Every price row becomes the change it makes to the portfolio's value; the
    changes are summed by day, then added up over the days.  Only that last step
    runs in one task, on one row per calendar day.
    """
    history = Window.partitionBy(KEY).orderBy("trade_date")
    units = prices.select(KEY, "trade_date", money_units(F.col("close_price")).alias("units"))
    before = units.withColumn("before", F.lag("units").over(history))
    shares = (F.col("base") + F.col("extra")).cast(UNITS_TYPE)
    held = before.join(positions.select(KEY, "p", shares.alias("shares")), KEY, "left")
    first = F.col("before").isNull() & F.col("shares").isNotNull()
    days = held.groupBy("trade_date").agg(
        F.count_if(first).alias("tickers"),
        F.sum(F.when(first, F.col("shares") * F.col("p"))).alias("invested"),
        F.sum(F.col("shares") * (F.col("units") - F.coalesce("before", F.lit(0)))).alias("market_value"),
    )
    so_far = Window.orderBy("trade_date").rowsBetween(Window.unboundedPreceding, 0)
    total = lambda name: F.coalesce(F.sum(name).over(so_far), F.lit(0))
    return days.select(
        "trade_date", total("tickers").alias("tickers"),
        *[money_from_units(total(c)).alias(c) for c in ("invested", "market_value")],
    )
