"""Building and refreshing the daily price table from landed vendor payloads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertape.operators.series import DateLike, filter_period
from tickertape.sources.payloads import bars_of, latest_of_bars, parse_payloads
from tickertape.sources.prices import PRICE_COLUMNS
from tickertape.sources.renames import normalize_symbols

# The download run covers calendar 2025 by default.
DOWNLOAD_START = dt.date(2025, 1, 1)
DOWNLOAD_END = dt.date(2025, 12, 31)

PRICE_KEYS = ["requested_symbol", "trade_date"]


def decoded_payloads(payloads: DataFrame) -> DataFrame:
    """Parsed landed rows without their bodies: ``symbol, landed_at, reason, bars``.

    Materialise it when both the quarantine and the bars are needed, so the
    JSON is parsed once.
    """
    return parse_payloads(payloads).select("symbol", "landed_at", "reason", "bars")


def quarantine(decoded: DataFrame) -> DataFrame:
    """Rejected landed rows of :func:`decoded_payloads`: ``symbol, landed_at, reason``."""
    return decoded.where(F.col("reason").isNotNull()).select("symbol", "landed_at", "reason")


def price_table_from_bars(
    latest: DataFrame,
    company_lists: DataFrame,
    ticker_renames: DataFrame,
    start: DateLike = DOWNLOAD_START,
    end: DateLike = DOWNLOAD_END,
) -> DataFrame:
    """Daily prices of every listed ticker from the latest bar per vendor ticker and day.

    Each listed ticker is mapped to its vendor ticker (one rename hop) and gets
    that ticker's bars inside ``[start, end]``, tagged with both tickers.  Two
    listed tickers with one vendor ticker each get the bars; bars no list asks
    for are left out.
    """
    wanted = normalize_symbols(company_lists, ticker_renames)
    bars = filter_period(latest, start, end).select("symbol", "trade_date", "close_price")
    return bars.join(wanted, "symbol", "inner").select(*PRICE_COLUMNS)


def build_price_table(
    payloads: DataFrame,
    company_lists: DataFrame,
    ticker_renames: DataFrame,
    start: DateLike = DOWNLOAD_START,
    end: DateLike = DOWNLOAD_END,
) -> DataFrame:
    """The price table of every listed ticker built from landed payloads."""
    latest = latest_of_bars(bars_of(parse_payloads(payloads)))
    return price_table_from_bars(latest, company_lists, ticker_renames, start, end)


def price_differences(cached: DataFrame, landed: DataFrame) -> DataFrame:
    """Ticker-days on which two clean price tables disagree.

    ``difference`` is ``only_cached``, ``only_landed`` or ``different_close``; a
    different vendor ticker alone is none.
    """
    sides = [
        table.select(*PRICE_KEYS, F.col("close_price").alias(f"{name}_close"))
        for name, table in (("cached", cached), ("landed", landed))
    ]
    difference = (
        F.when(F.col("landed_close").isNull(), "only_cached")
        .when(F.col("cached_close").isNull(), "only_landed")
        .when(F.col("cached_close") != F.col("landed_close"), "different_close")
    )
    return (
        sides[0].join(sides[1], PRICE_KEYS, "full")
        .select(*PRICE_KEYS, difference.alias("difference"), "cached_close", "landed_close")
        .where("difference is not null")
    )


def upsert_prices(target: DataFrame, source: DataFrame) -> DataFrame:
    """``target`` with every day that ``source`` covers replaced by the source row.

    Both are clean price tables keyed by ``requested_symbol, trade_date``.  The
    result holds all source rows and the target rows whose key the source
    lacks, so applying the same source again changes nothing.
    """
    source = source.select(*PRICE_COLUMNS)
    kept = target.select(*PRICE_COLUMNS).join(
        source.select(*PRICE_KEYS), PRICE_KEYS, "left_anti"
    )
    return source.unionByName(kept)
