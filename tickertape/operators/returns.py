"""Return metrics per ticker: relative gain, monthly CAGR, weekly returns.

Values are unrounded doubles; rounding belongs to the report rows.  Closes are
used as given: splits are not adjusted, so a split shows as a loss.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertape.operators.series import (
    KEY,
    DateLike,
    endpoint_aggregates,
    filter_period,
    period_endpoints,
    weekly_closes,
    weekly_returns,
    worst_week_per_ticker,
    yearly_endpoints,
)

# The growth window of the headline CAGR question: January to June 2025.
CAGR_START = dt.date(2025, 1, 1)
CAGR_END = dt.date(2025, 6, 30)
CAGR_MONTHS = 6


def gain_expr(start_close: Column, end_close: Column) -> Column:
    """``(end - start) / start``; clean closes are above zero."""
    return (end_close - start_close) / start_close


def cagr_expr(start_close: Column, end_close: Column, months: int) -> Column:
    """``(end / start) ^ (1 / months) - 1``; ``months`` is given, never inferred."""
    if months <= 0:
        raise ValueError("months must be positive")
    return F.pow(end_close / start_close, F.lit(1.0 / months)) - F.lit(1.0)


def with_names(df: DataFrame, names: DataFrame | None) -> DataFrame:
    """Adds ``company_name`` by exact ticker text; unlisted tickers get null.

    ``names`` has one row per ticker, so the join never multiplies rows; it
    runs after the price history is reduced to per-ticker rows.
    """
    if names is None:
        return df.withColumn("company_name", F.lit(None).cast("string"))
    return df.join(names.select(KEY, "company_name"), KEY, "left")


def relative_gain(prices: DataFrame, names: DataFrame | None = None) -> DataFrame:
    """Endpoints of each priced ticker with its company name and relative gain."""
    ends = period_endpoints(prices)
    return with_names(ends, names).select(
        KEY,
        "company_name",
        "start_date",
        "start_close",
        "end_date",
        "end_close",
        gain_expr(F.col("start_close"), F.col("end_close")).alias("relative_gain"),
    )


def period_endpoints_named(prices: DataFrame, names: DataFrame | None) -> DataFrame:
    """Endpoints of each priced ticker with its company name."""
    return with_names(period_endpoints(prices), names).select(
        KEY, "company_name", "start_date", "start_close", "end_date", "end_close"
    )


def relative_gain_by_year(prices: DataFrame) -> DataFrame:
    """Relative gain of each ticker within each calendar year it traded."""
    return yearly_endpoints(prices).select(
        KEY,
        F.col("trade_year").cast("int").alias("trade_year"),
        "start_date",
        "start_close",
        "end_date",
        "end_close",
        gain_expr(F.col("start_close"), F.col("end_close")).alias("relative_gain"),
    )


def monthly_cagr(
    prices: DataFrame,
    names: DataFrame | None = None,
    start: DateLike = CAGR_START,
    end: DateLike = CAGR_END,
    months: int = CAGR_MONTHS,
) -> DataFrame:
    """Compound monthly growth between each ticker's first and last close in a window.

    Tickers without a price in ``[start, end]`` get no row; one price gives 0.
    """
    ends = period_endpoints(filter_period(prices, start, end))
    return with_names(ends, names).select(
        KEY,
        "company_name",
        "start_date",
        "start_close",
        "end_date",
        "end_close",
        cagr_expr(F.col("start_close"), F.col("end_close"), months).alias("monthly_cagr"),
    )


def weekly_return_rows(prices: DataFrame) -> DataFrame:
    """Every ticker's weekly returns (see :func:`weekly_returns`)."""
    return weekly_returns(weekly_closes(prices))


def ticker_summary(
    prices: DataFrame,
    cagr_start: DateLike = CAGR_START,
    cagr_end: DateLike = CAGR_END,
    months: int = CAGR_MONTHS,
) -> DataFrame:
    """Everything the report needs about each priced ticker, one row per ticker.

    Columns: ``requested_symbol``; ``start_date, start_close, end_date,
    end_close, relative_gain`` over all rows; ``cagr_start_date,
    cagr_start_close, cagr_end_date, cagr_end_close, monthly_cagr`` over the
    window (null without prices in it); ``worst_week`` (null with fewer than
    two observed weeks).  The endpoints of both periods come from a single
    aggregate pass; the weekly branch reduces to weekly rows before its window.
    """
    start = F.lit(dt.date.fromisoformat(cagr_start) if isinstance(cagr_start, str) else cagr_start)
    end = F.lit(dt.date.fromisoformat(cagr_end) if isinstance(cagr_end, str) else cagr_end)
    in_window = F.col("trade_date").between(start, end)
    window_date = F.when(in_window, F.col("trade_date"))
    ends = prices.groupBy(KEY).agg(
        *endpoint_aggregates(),
        *endpoint_aggregates(date=window_date, prefix="cagr_"),
    )
    ends = ends.withColumn(
        "relative_gain", gain_expr(F.col("start_close"), F.col("end_close"))
    ).withColumn(
        "monthly_cagr",
        cagr_expr(F.col("cagr_start_close"), F.col("cagr_end_close"), months),
    )
    worst = worst_week_per_ticker(weekly_return_rows(prices))
    return ends.join(worst, KEY, "left")
