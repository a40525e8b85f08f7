"""The price feed itself: when prices landed, and how closes were corrected.

Everything runs on bars decoded from landed payloads: ``symbol, landed_at,
trade_date, close_price``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickertape.functions.numbers import is_usable_close

SILENCE_HOURS = 168
MICROS_PER_HOUR = 3_600_000_000


def usable_bars(bars: DataFrame) -> DataFrame:
    """Bars of a real day with a finite close above zero."""
    return bars.where(is_usable_close(F.col("close_price")) & F.col("trade_date").isNotNull())


def feed_sessions(bars: DataFrame, silence_hours: int = SILENCE_HOURS) -> DataFrame:
    """Stretches in which a ticker's prices kept landing, and the silence before each.

    A landing is a distinct ``(symbol, landed_at)`` with a usable bar.  A session ends
    when nothing lands for ``silence_hours``, which must be 24 or more.  Columns:
    ``symbol, session_start, session_end, landings, silence_hours``; the first session
    of a ticker has no silence before it.
    """
    # Landings of one day belong together, so a ticker polled all day has one row per day.
    day = F.floor(F.unix_seconds("landed_at") / 86_400)
    days = (
        usable_bars(bars).select("symbol", "landed_at").distinct()
        .groupBy("symbol", day.alias("day"))
        .agg(F.min("landed_at").alias("first"), F.max("landed_at").alias("last"), F.count(F.lit(1)).alias("landings"))
    )
    # Session windows that touch are one, so they stay open for a microsecond less.
    open_for = F.unix_micros("last") - F.unix_micros("first") + F.lit(silence_hours * MICROS_PER_HOUR - 1)
    sessions = days.groupBy("symbol", F.session_window("first", F.concat(open_for.cast("string"), F.lit(" microseconds")))).agg(
        F.min("first").alias("session_start"), F.max("last").alias("session_end"), F.sum("landings").alias("landings")
    )
    before = F.lag("session_end").over(Window.partitionBy("symbol").orderBy("session_start"))
    silence = (F.unix_micros("session_start") - F.unix_micros(before)) / F.lit(float(MICROS_PER_HOUR))
    return sessions.select("symbol", "session_start", "session_end", "landings", silence.alias("silence_hours"))


def close_revisions(bars: DataFrame) -> DataFrame:
    """Which close each ticker had for a day, from when until when.

    One row per stretch of landings with equal closes: ``symbol, trade_date,
    close_price, known_from, known_until, landings``.  ``known_until`` is when another
    close landed, null for the close that still holds.  Of several closes landed
    at once the highest counts.
    """
    day = ["symbol", "trade_date"]
    in_order = Window.partitionBy(*day).orderBy("landed_at")
    # Partitioned by ticker and day once, for the copies, the order and the stretches alike.
    landed = usable_bars(bars).repartition(*day).groupBy(*day, "landed_at").agg(F.max("close_price").alias("close_price"))
    numbered = landed.select(
        *day, "landed_at", "close_price",
        F.row_number().over(in_order).alias("place"),
        F.count(F.lit(1)).over(Window.partitionBy(*day)).alias("total"),
        F.lag("close_price").over(in_order).alias("before"),
    )
    starts = numbered.where("before is null or before <> close_price")
    following = F.coalesce(F.lead("place").over(in_order), F.col("total") + 1)
    return starts.select(
        *day, "close_price", F.col("landed_at").alias("known_from"), F.lead("landed_at").over(in_order).alias("known_until"),
        (following - F.col("place")).alias("landings"),
    )
