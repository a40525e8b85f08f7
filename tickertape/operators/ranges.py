"""Per-ticker answers over many date ranges at once.

Report requests each name a date range.  Filtering the price history once per
range would copy every price row once per range that covers it.  Instead,
each answer over ``[start, end]`` is built from lookups that are plain
equi-joins:

* **Endpoints.**  A *calendar* table has one row per ticker and calendar day
  between its first and last trade, holding the first trade on or after that
  day and the last trade on or before it.  The first and last trade inside a
  range are then two lookups, after clamping the range to the ticker's span.
* **Worst week.**  A week's return inside a range equals its full-history
  return for every week strictly between the range's first and last observed
  weeks.  The first observed week has no predecessor inside the range and
  gives no return; the last observed week ends at the range's last trade, so
  its return is recomputed with that close.  The minimum over the inner weeks
  comes from *dyadic blocks*: for each level ``k`` the minimum over aligned
  runs of ``2^k`` week numbers.  Any run of weeks is the union of at most two
  blocks per level.

Every table here is keyed by ticker and day, week or block, so a popular
ticker spreads over many partitions, and the work grows with the number of
distinct ``(ticker, range)`` pairs rather than with pairs times history.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickertape.functions.dates import week_index, week_start
from tickertape.operators.joins import materialize
from tickertape.operators.returns import (
    CAGR_END,
    CAGR_MONTHS,
    CAGR_START,
    cagr_expr,
    gain_expr,
    weekly_return_rows,
)
from tickertape.operators.series import KEY, DateLike

RANGE_KEYS = [KEY, "range_start", "range_end"]

# Dyadic levels 0..19 cover runs of up to 1,048,575 weeks, more than the years 1 to 9999 have.
MAX_LEVEL = 19

_WEEK_FIELDS = ["week_start", "week_end", "previous_week_close", "week_close", "weekly_return"]


def _as_date(value: DateLike) -> dt.date:
    return dt.date.fromisoformat(value) if isinstance(value, str) else value


def price_calendar(prices: DataFrame) -> DataFrame:
    """One row per ticker and calendar day from its first to its last trade.

    Columns: ``requested_symbol, day, next_date, next_close`` (first trade on or
    after the day) and ``prev_date, prev_close`` (last trade on or before it).
    Built from consecutive trades of a ticker: the days after one trade up to
    the next one.
    """
    ordered = Window.partitionBy(KEY).orderBy("trade_date")
    pairs = prices.select(
        KEY,
        "trade_date",
        "close_price",
        F.lag("trade_date").over(ordered).alias("before_date"),
        F.lag("close_price").over(ordered).alias("before_close"),
    )
    first_day = F.coalesce(F.date_add("before_date", 1), F.col("trade_date"))
    days = pairs.withColumn(
        "day", F.explode(F.sequence(first_day, F.col("trade_date")))
    )
    on_trade = F.col("day") == F.col("trade_date")
    return days.select(
        KEY,
        "day",
        F.col("trade_date").alias("next_date"),
        F.col("close_price").alias("next_close"),
        F.when(on_trade, F.col("trade_date")).otherwise(F.col("before_date")).alias("prev_date"),
        F.when(on_trade, F.col("close_price")).otherwise(F.col("before_close")).alias("prev_close"),
    )


def dyadic_week_blocks(returns: DataFrame, max_level: int = MAX_LEVEL) -> DataFrame:
    """Lowest weekly return of each ticker in each aligned run of week numbers.

    Columns: ``requested_symbol, level, block, week`` where ``week`` is the row
    (as a struct) with the lowest return, the earliest week among ties, over
    week numbers ``block * 2^level`` to ``(block + 1) * 2^level - 1``.
    """
    week = F.struct(*_WEEK_FIELDS)
    return (
        returns.withColumn("wi", week_index(F.col("week_start")))
        .withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(max_level))))
        .withColumn("block", F.expr("shiftright(wi, level)"))
        .groupBy(KEY, "level", "block")
        .agg(F.min_by(week, F.struct("weekly_return", "week_start")).alias("week"))
    )


@dataclass(frozen=True)
class RangeLookups:
    """What ranges are answered from: each ticker's first and last day, its calendar and its week blocks."""

    spans: DataFrame
    calendar: DataFrame
    blocks: DataFrame


def range_lookups(prices: DataFrame) -> RangeLookups:
    """The lookup tables of a clean price table."""
    return RangeLookups(
        prices.groupBy(KEY).agg(
            F.min("trade_date").alias("first_day"), F.max("trade_date").alias("last_day")
        ),
        price_calendar(prices),
        dyadic_week_blocks(weekly_return_rows(prices)),
    )


def materialized_lookups(prices: DataFrame) -> RangeLookups:
    """:func:`range_lookups` written once, for callers that answer ranges again and again."""
    lookups = range_lookups(prices)
    return RangeLookups(
        materialize(lookups.spans), materialize(lookups.calendar), materialize(lookups.blocks)
    )


def _endpoint_lookups(ranges: DataFrame, spans: DataFrame, cagr_start, cagr_end) -> DataFrame:
    """Lookup days of each range: its clamped ends and its clamped CAGR ends."""
    cs = F.lit(cagr_start)
    ce = F.lit(cagr_end)
    clamped = ranges.join(spans, KEY, "inner").select(
        *RANGE_KEYS,
        F.greatest("range_start", "first_day").alias("lo"),
        F.least("range_end", "last_day").alias("hi"),
        F.greatest("range_start", "first_day", cs).alias("cagr_lo"),
        F.least("range_end", "last_day", ce).alias("cagr_hi"),
    )
    lookups = F.array(
        F.struct(F.lit("lo").alias("kind"), F.col("lo").alias("day")),
        F.struct(F.lit("hi").alias("kind"), F.col("hi").alias("day")),
        F.struct(F.lit("cagr_lo").alias("kind"), F.col("cagr_lo").alias("day")),
        F.struct(F.lit("cagr_hi").alias("kind"), F.col("cagr_hi").alias("day")),
    )
    return (
        clamped.where(F.col("lo") <= F.col("hi"))
        .select(*RANGE_KEYS, F.inline(lookups))
        .where(F.col("day").isNotNull())
    )


def ranged_endpoints(
    prices: DataFrame | RangeLookups,
    ranges: DataFrame,
    cagr_start: DateLike = CAGR_START,
    cagr_end: DateLike = CAGR_END,
) -> DataFrame:
    """First and last trade of each ``(ticker, range)`` and of its CAGR window.

    ``ranges`` has ``requested_symbol, range_start, range_end`` (dates).  Pairs
    without a trade in the range get no row; the CAGR columns are null when
    the range has no trade inside the CAGR window.
    """
    cagr_start, cagr_end = _as_date(cagr_start), _as_date(cagr_end)
    lookups = prices if isinstance(prices, RangeLookups) else range_lookups(prices)
    looked = _endpoint_lookups(ranges, lookups.spans, cagr_start, cagr_end).join(
        lookups.calendar, [KEY, "day"], "inner"
    )

    def pick(kind: str, column: str):
        return F.max(F.when(F.col("kind") == kind, F.col(column)))

    ends = looked.groupBy(*RANGE_KEYS).agg(
        pick("lo", "next_date").alias("start_date"),
        pick("lo", "next_close").alias("start_close"),
        pick("hi", "prev_date").alias("end_date"),
        pick("hi", "prev_close").alias("end_close"),
        pick("cagr_lo", "next_date").alias("cagr_start_date"),
        pick("cagr_lo", "next_close").alias("cagr_start_close"),
        pick("cagr_hi", "prev_date").alias("cagr_end_date"),
        pick("cagr_hi", "prev_close").alias("cagr_end_close"),
    )
    has_cagr = (
        F.col("cagr_start_date").isNotNull()
        & F.col("cagr_end_date").isNotNull()
        & (F.col("cagr_start_date") <= F.col("cagr_end_date"))
    )
    cagr_cols = ["cagr_start_date", "cagr_start_close", "cagr_end_date", "cagr_end_close"]
    return ends.where(F.col("start_date") <= F.col("end_date")).select(
        *RANGE_KEYS,
        "start_date",
        "start_close",
        "end_date",
        "end_close",
        *[F.when(has_cagr, F.col(c)).alias(c) for c in cagr_cols],
    )


def _block_lookups(ends: DataFrame, max_level: int) -> DataFrame:
    """Dyadic blocks covering the inner weeks of each range, plus its last week.

    The last week is looked up as its level-0 block and flagged ``last``.
    """
    first_wi = week_index(week_start(F.col("start_date")))
    last_wi = week_index(week_start(F.col("end_date")))
    spanned = ends.select(
        *RANGE_KEYS, "end_date", "end_close",
        first_wi.alias("first_wi"), last_wi.alias("last_wi"),
    ).where(F.col("last_wi") > F.col("first_wi"))
    # Week numbers strictly between the first and last observed weeks.
    bounds = spanned.withColumn("lo_wi", F.col("first_wi") + 1).withColumn(
        "hi_wi", F.col("last_wi") - 1
    )

    def inside_lo(k: str) -> str:
        return f"shiftright(lo_wi + shiftleft(1L, {k}) - 1, {k})"

    def inside_hi(k: str) -> str:
        return f"(shiftright(hi_wi + 1, {k}) - 1)"

    canonical = (
        f"block >= {inside_lo('level')} AND block <= {inside_hi('level')} AND NOT ("
        f"shiftright(block, 1) >= {inside_lo('level + 1')} AND "
        f"shiftright(block, 1) <= {inside_hi('level + 1')})"
    )
    inner = (
        bounds.where(F.col("lo_wi") <= F.col("hi_wi"))
        .withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(max_level))))
        .withColumn(
            "block",
            F.explode(
                F.expr(f"array_distinct(array({inside_lo('level')}, {inside_hi('level')}))")
            ),
        )
        .where(F.expr(canonical))
        .select(*RANGE_KEYS, "level", "block", F.lit(False).alias("last"),
                "end_date", "end_close")
    )
    last = spanned.select(
        *RANGE_KEYS,
        F.lit(0).alias("level"),
        F.col("last_wi").alias("block"),
        F.lit(True).alias("last"),
        "end_date",
        "end_close",
    )
    return inner.unionByName(last)


def ranged_worst_week(
    ends: DataFrame, blocks: DataFrame, max_level: int = MAX_LEVEL
) -> DataFrame:
    """Worst weekly return inside each range of :func:`ranged_endpoints` rows.

    Columns: the range keys and ``worst_week`` (struct of the week's row);
    ranges with fewer than two observed weeks get no row.
    """
    looked = _block_lookups(ends, max_level).join(
        blocks, [KEY, "level", "block"], "inner"
    )
    # The last week ends at the range's last trade: recompute its return.
    prev = F.col("week.previous_week_close")
    last_week = F.struct(
        F.col("week.week_start").alias("week_start"),
        F.col("end_date").alias("week_end"),
        prev.alias("previous_week_close"),
        F.col("end_close").alias("week_close"),
        ((F.col("end_close") - prev) / prev).alias("weekly_return"),
    )
    candidate = F.when(F.col("last"), last_week).otherwise(F.col("week"))
    return (
        looked.withColumn("cand", candidate)
        .groupBy(*RANGE_KEYS)
        .agg(
            F.min_by(
                F.col("cand"), F.struct("cand.weekly_return", "cand.week_start")
            ).alias("worst_week")
        )
    )


def ranged_summary(
    prices: DataFrame | RangeLookups,
    ranges: DataFrame,
    cagr_start: DateLike = CAGR_START,
    cagr_end: DateLike = CAGR_END,
    months: int = CAGR_MONTHS,
) -> DataFrame:
    """The columns of :func:`~tickertape.operators.returns.ticker_summary` per range.

    ``prices`` is the clean price table, or its lookup tables built before.
    One row per ``(requested_symbol, range_start, range_end)`` of ``ranges``
    that has a trade inside the range.  Equal to computing the summary on the
    prices filtered to each range.
    """
    lookups = prices if isinstance(prices, RangeLookups) else range_lookups(prices)
    ranges = ranges.select(*RANGE_KEYS).distinct()
    ends = ranged_endpoints(lookups, ranges, cagr_start, cagr_end)
    worst = ranged_worst_week(ends, lookups.blocks)
    return (
        ends.join(worst, RANGE_KEYS, "left")
        .withColumn("relative_gain", gain_expr(F.col("start_close"), F.col("end_close")))
        .withColumn(
            "monthly_cagr",
            cagr_expr(F.col("cagr_start_close"), F.col("cagr_end_close"), months),
        )
    )
