"""The four-question report, for one universe of tickers or for many at once.

Result rows have the columns ``metric, symbol, company_name, value,
start_date, end_date, details``:

``max_relative_gain``                 ticker with the highest gain, first to last close
``equal_weight_portfolio_end_value``  whole-share portfolio value (no ticker, no dates)
``max_monthly_cagr_jan_to_jun``       ticker with the highest monthly CAGR in the window
``max_single_week_drop``              ticker and week with the lowest weekly return

Ranked rows round the metric to 6 places and closes in the details to 4;
money in the portfolio details to 2 (half up, plain digits).  Ties go to the
ticker first by text, then the earlier week.  With no prices only the
portfolio row remains, with value 0.0.

The per-group form answers every group (a company list, a report request) in
a single aggregate over ``(group, ticker)`` rows: the three ranked answers are
``min_by`` aggregates and the portfolio is gathered by the same aggregate and
folded inside the group's row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertape.functions.text import plain_number
from tickertape.operators.joins import materialize_counted
from tickertape.operators.portfolio import (
    DEFAULT_ALLOCATION,
    MAXIMIZE_UTILIZATION,
    allocate,
    check_strategy,
    portfolios_with_totals,
)
from tickertape.operators.ranking import top_monthly_cagr, top_relative_gains, worst_weekly_returns
from tickertape.operators.returns import (
    CAGR_END,
    CAGR_MONTHS,
    CAGR_START,
    monthly_cagr,
    relative_gain,
    weekly_return_rows,
    with_names,
)
from tickertape.operators.series import DateLike, period_endpoints
from tickertape.schemas import RESULT_COLUMNS

KEY = "requested_symbol"

METRIC_GAIN = "max_relative_gain"
METRIC_PORTFOLIO = "equal_weight_portfolio_end_value"
METRIC_CAGR = "max_monthly_cagr_jan_to_jun"
METRIC_DROP = "max_single_week_drop"
METRICS = (METRIC_GAIN, METRIC_PORTFOLIO, METRIC_CAGR, METRIC_DROP)


def metric_order(metric: Column) -> Column:
    """Position of a metric in the report: gain, portfolio, CAGR, drop."""
    order = F.lit(None).cast("int")
    for position, name in reversed(list(enumerate(METRICS))):
        order = F.when(metric == name, F.lit(position)).otherwise(order)
    return order


def answer_aggregates() -> list[Column]:
    """Aggregates of the three ranked answers over per-ticker summary rows.

    Rows need the columns of ``ticker_summary`` plus ``company_name``; rows of
    tickers without prices (null gain) take no part.
    """
    gain = F.col("relative_gain")
    cagr = F.col("monthly_cagr")
    week_return = F.col("worst_week.weekly_return")
    best_gain = F.min_by(
        F.struct(KEY, "company_name", "start_date", "start_close", "end_date",
                 "end_close", "relative_gain"),
        F.when(gain.isNotNull(), F.struct((-gain).alias("neg"), F.col(KEY))),
    )
    best_cagr = F.min_by(
        F.struct(KEY, "company_name", "cagr_start_date", "cagr_start_close",
                 "cagr_end_date", "cagr_end_close", "monthly_cagr"),
        F.when(cagr.isNotNull(), F.struct((-cagr).alias("neg"), F.col(KEY))),
    )
    worst = F.min_by(
        F.struct(KEY, "company_name", "worst_week"),
        F.when(
            week_return.isNotNull(),
            F.struct(week_return.alias("r"), F.col(KEY), F.col("worst_week.week_start")),
        ),
    )
    return [best_gain.alias("best_gain"), best_cagr.alias("best_cagr"), worst.alias("worst")]


def _details(*parts: Column) -> Column:
    return F.concat_ws(" | ", *parts)


def _kv(name: str, value: Column) -> Column:
    return F.concat(F.lit(f"{name}="), value)


def _date_text(day: Column) -> Column:
    return F.date_format(day, "yyyy-MM-dd")


def gain_result(g: Column) -> Column:
    """Result row of a gain struct (``requested_symbol, company_name, start_date,
    start_close, end_date, end_close, relative_gain``); null for a null struct."""
    return F.when(
        g.isNotNull(),
        F.struct(
            F.lit(METRIC_GAIN).alias("metric"),
            g[KEY].alias("symbol"),
            g["company_name"].alias("company_name"),
            F.round(g["relative_gain"], 6).alias("value"),
            _date_text(g["start_date"]).alias("start_date"),
            _date_text(g["end_date"]).alias("end_date"),
            _details(
                _kv("start_close", plain_number(g["start_close"], 4)),
                _kv("end_close", plain_number(g["end_close"], 4)),
            ).alias("details"),
        ),
    )


def cagr_result(c: Column, months: int = CAGR_MONTHS) -> Column:
    """Result row of a CAGR struct (``requested_symbol, company_name,
    cagr_start_date, cagr_start_close, cagr_end_date, cagr_end_close,
    monthly_cagr``); null for a null struct."""
    return F.when(
        c.isNotNull(),
        F.struct(
            F.lit(METRIC_CAGR).alias("metric"),
            c[KEY].alias("symbol"),
            c["company_name"].alias("company_name"),
            F.round(c["monthly_cagr"], 6).alias("value"),
            _date_text(c["cagr_start_date"]).alias("start_date"),
            _date_text(c["cagr_end_date"]).alias("end_date"),
            _details(
                _kv("start_close", plain_number(c["cagr_start_close"], 4)),
                _kv("end_close", plain_number(c["cagr_end_close"], 4)),
                F.lit(f"months={months}"),
            ).alias("details"),
        ),
    )


def drop_result(worst: Column) -> Column:
    """Result row of a worst-week struct (``requested_symbol, company_name,
    worst_week``); null when it has no week."""
    w = worst["worst_week"]
    return F.when(
        w.isNotNull(),
        F.struct(
            F.lit(METRIC_DROP).alias("metric"),
            worst[KEY].alias("symbol"),
            worst["company_name"].alias("company_name"),
            F.round(w["weekly_return"], 6).alias("value"),
            _date_text(w["week_start"]).alias("start_date"),
            _date_text(w["week_end"]).alias("end_date"),
            _details(
                _kv("previous_week_close", plain_number(w["previous_week_close"], 4)),
                _kv("week_close", plain_number(w["week_close"], 4)),
            ).alias("details"),
        ),
    )


def portfolio_result(strategy: Column) -> Column:
    """Result row of the portfolio totals columns of the current row."""
    return F.struct(
        F.lit(METRIC_PORTFOLIO).alias("metric"),
        F.lit(None).cast("string").alias("symbol"),
        F.lit(None).cast("string").alias("company_name"),
        F.round(F.col("end_value"), 6).cast("double").alias("value"),
        F.lit(None).cast("string").alias("start_date"),
        F.lit(None).cast("string").alias("end_date"),
        _details(
            _kv("total_invested", plain_number(F.col("total_invested"), 2)),
            _kv("cash_remaining", plain_number(F.col("cash_remaining"), 2)),
            _kv("total_shares", F.col("total_shares").cast("string")),
            _kv("extra_share_strategy", strategy),
            _kv("extra_share_buys", F.col("extra_share_buys")),
        ).alias("details"),
    )


def _rows_of(df: DataFrame, group_cols: Sequence[str], rows: list[Column]) -> DataFrame:
    return (
        df.select(*group_cols, F.explode(F.array(*rows)).alias("row"))
        .where(F.col("row").isNotNull())
        .select(*group_cols, *[F.col(f"row.{name}").alias(name) for name in RESULT_COLUMNS])
    )


def result_rows(answers: DataFrame, group_cols: Sequence[str], strategy: Column,
                months: int = CAGR_MONTHS) -> DataFrame:
    """Result rows of answer rows (one per group) from :func:`answer_groups`."""
    rows = [
        gain_result(F.col("best_gain")),
        portfolio_result(strategy),
        cagr_result(F.col("best_cagr"), months),
        drop_result(F.col("worst")),
    ]
    return _rows_of(answers, group_cols, rows)


def answer_groups(
    rows: DataFrame,
    group_cols: Sequence[str],
    allocation: float | Column,
    strategy: str | Column,
    max_size: int | None = None,
) -> DataFrame:
    """One row per group with the three ranked answers and the portfolio totals.

    ``rows`` has one row per group and ticker with the summary columns and
    ``company_name``; a single aggregate (one shuffle by group) gathers the
    answers and the positions of every portfolio within the fold limit.
    """
    return portfolios_with_totals(
        allocate(rows, allocation), group_cols, strategy, answer_aggregates(), max_size=max_size
    )


def report(
    summary: DataFrame,
    names: DataFrame | None,
    allocation: float = DEFAULT_ALLOCATION,
    strategy: str = MAXIMIZE_UTILIZATION,
    months: int = CAGR_MONTHS,
) -> DataFrame:
    """The four result rows over every ticker of ``summary``, in report order.

    ``summary`` is ``ticker_summary`` of the clean prices; ``names`` is the
    company dimension (one name per ticker) or None.
    """
    check_strategy(strategy)
    summary, tickers = materialize_counted(summary)
    answers = answer_groups(with_names(summary, names), [], allocation, strategy, max_size=tickers)
    rows = result_rows(answers, [], F.lit(strategy), months)
    return rows.orderBy(metric_order(F.col("metric"))).select(*RESULT_COLUMNS)


def grouped_report(
    rows: DataFrame,
    group_cols: Sequence[str],
    allocation: float | Column = DEFAULT_ALLOCATION,
    strategy: str | Column = MAXIMIZE_UTILIZATION,
    months: int = CAGR_MONTHS,
    max_size: int | None = None,
) -> DataFrame:
    """Result rows of every group, keyed by ``group_cols`` and ``metric``.

    ``rows`` has one row per group and member ticker: the summary columns
    (null for a member without prices) and ``company_name``.  A group whose
    members have no prices gets only the portfolio row with zeros.
    """
    if isinstance(strategy, str):
        check_strategy(strategy)
        strategy = F.lit(strategy)
    answers = answer_groups(rows, group_cols, allocation, strategy, max_size)
    return result_rows(answers, group_cols, strategy, months)


def max_relative_gain(prices: DataFrame, names: DataFrame | None = None) -> DataFrame:
    """The result row of the highest relative gain (none without prices)."""
    gains = relative_gain(prices, names)
    best = top_relative_gains(gains, 1)
    return _rows_of(best, [], [gain_result(F.struct(*gains.columns))])


def max_monthly_cagr(
    prices: DataFrame,
    names: DataFrame | None = None,
    start: DateLike = CAGR_START,
    end: DateLike = CAGR_END,
    months: int = CAGR_MONTHS,
) -> DataFrame:
    """The result row of the highest monthly CAGR in the window (none without prices in it)."""
    best = top_monthly_cagr(monthly_cagr(prices, names, start, end, months), 1)
    window = F.struct(
        KEY,
        "company_name",
        F.col("start_date").alias("cagr_start_date"),
        F.col("start_close").alias("cagr_start_close"),
        F.col("end_date").alias("cagr_end_date"),
        F.col("end_close").alias("cagr_end_close"),
        "monthly_cagr",
    )
    return _rows_of(best, [], [cagr_result(window, months)])


def max_weekly_drop(prices: DataFrame, names: DataFrame | None = None) -> DataFrame:
    """The result row of the lowest weekly return (none with fewer than two weeks)."""
    worst = with_names(worst_weekly_returns(weekly_return_rows(prices), 1), names)
    week = F.struct(
        "week_start", "week_end", "previous_week_close", "week_close", "weekly_return"
    )
    row = F.struct(F.col(KEY), F.col("company_name"), week.alias("worst_week"))
    return _rows_of(worst, [], [drop_result(row)])


def equal_weight_portfolio(
    prices: DataFrame,
    allocation: float = DEFAULT_ALLOCATION,
    strategy: str = MAXIMIZE_UTILIZATION,
) -> DataFrame:
    """The portfolio result row of every priced ticker; value 0.0 without prices."""
    check_strategy(strategy)
    ends, tickers = materialize_counted(period_endpoints(prices))
    totals = portfolios_with_totals(allocate(ends, allocation), [], strategy, max_size=tickers)
    return _rows_of(totals, [], [portfolio_result(F.lit(strategy))])


def combine_results(*results: DataFrame) -> DataFrame:
    """Result rows of several frames stacked by column name, duplicates kept."""
    if not results:
        raise ValueError("combine_results needs at least one frame")
    combined = results[0].select(*RESULT_COLUMNS)
    for more in results[1:]:
        combined = combined.unionByName(more.select(*RESULT_COLUMNS))
    return combined
