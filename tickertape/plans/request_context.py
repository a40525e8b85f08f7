"""What stands behind the answers to report requests: prices known then, and actions left out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertape.functions.dates import week_start
from tickertape.operators.as_of import highest_known
from tickertape.operators.corporate_actions import usable_actions
from tickertape.operators.feed import usable_bars
from tickertape.operators.intervals import dates_in_periods
from tickertape.operators.joins import materialize, materialize_counted, skew_join
from tickertape.operators.ranges import RANGE_KEYS, ranged_endpoints
from tickertape.plans.requests import REQUEST
from tickertape.sources.payloads import latest_of_bars
from tickertape.sources.renames import rename_map

KEY = "requested_symbol"


def requested_tickers(accepted: DataFrame, entries: DataFrame) -> DataFrame:
    """Every accepted request with every ticker of its list."""
    entries, rows = materialize_counted(entries)
    return skew_join(accepted, entries, ["list_id"], [REQUEST], dims_rows=rows)


def closes_known_at_request(accepted: DataFrame, entries: DataFrame, ticker_renames: DataFrame, bars: DataFrame) -> DataFrame:
    """The latest close of every requested ticker that had landed when the report was asked for.

    ``accepted`` comes from ``accepted_requests``, ``entries`` from ``list_entries`` and
    ``bars`` are decoded landed bars, best materialised.  ``known_close`` is the
    latest landing's close of the latest day known then, whatever the request's
    range; ``current_close`` is what that day's close is now.  A ticker without a known
    bar keeps its row, with nulls.
    """
    renames, rows = materialize_counted(rename_map(ticker_renames).withColumnRenamed("old_symbol", KEY))
    vendor = skew_join(entries.select("list_id", KEY), renames, [KEY], ["list_id"], how="left", dims_rows=rows)
    vendor = vendor.select("list_id", KEY, F.coalesce("new_symbol", KEY).alias("symbol"))
    tickers = materialize(requested_tickers(accepted.select(REQUEST, "list_id", F.col("requested_at").alias("at")), vendor))

    # A later day is worth more than a later landing, and that more than a higher close.
    landed = usable_bars(bars).groupBy("symbol", "landed_at").agg(F.max(F.struct("trade_date", "close_price")).alias("top"))
    current = latest_of_bars(bars).select("symbol", "trade_date", F.col("close_price").alias("current_close"))
    facts = landed.select("symbol", "landed_at", "top.*").join(current, ["symbol", "trade_date"]).select(
        "symbol", F.col("landed_at").alias("at"), F.struct("trade_date", "landed_at", "close_price", "current_close").alias("value")
    )
    known = highest_known(facts, tickers, "symbol")
    return tickers.join(known, ["symbol", "at"], "left").select(
        REQUEST, KEY, "value.trade_date", F.col("value.close_price").alias("known_close"), "value.landed_at", "value.current_close"
    )


def actions_per_request(accepted: DataFrame, entries: DataFrame, prices: DataFrame, actions: DataFrame) -> DataFrame:
    """Splits and dividends inside the holding period of each requested ticker.

    The period runs from the ticker's first to its last trading day in the request's
    range; an action counts after the first day and up to the last one, if it
    belongs to the vendor ticker of that last price.  ``week_start`` is the Monday of
    the week whose return the action distorts.
    """
    tickers = materialize(requested_tickers(accepted.select(REQUEST, "list_id", "range_start", "range_end"), entries.select("list_id", KEY)))
    # Requests with one range share their periods.
    ends = ranged_endpoints(prices, tickers.select(*RANGE_KEYS).distinct()).select(*RANGE_KEYS, "start_date", "end_date")
    last = prices.select(KEY, F.col("trade_date").alias("end_date"), "symbol")
    periods = ends.join(last, [KEY, "end_date"]).withColumn("_after_start", F.date_add("start_date", 1))
    dated = usable_actions(actions).select("symbol", "action_id", "action_type", "ex_date")
    found, rows = materialize_counted(dates_in_periods(periods, dated, "symbol", "_after_start", "end_date", "ex_date"))
    return skew_join(tickers, found, RANGE_KEYS, [REQUEST], dims_rows=rows).select(
        REQUEST, KEY, "action_id", "action_type", "ex_date", week_start(F.col("ex_date")).alias("week_start"), "start_date", "end_date"
    )
