"""Reports and portfolios for every company list in one job.

Each list is answered on its own tickers that have prices.  Per-ticker facts
are computed once from the whole price history, then joined to the list
entries with :func:`~tickertape.operators.joins.skew_join` (a ticker can sit in
a tenth of all entries), and every list is answered by one aggregate keyed by
``list_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertape.operators.joins import materialize_counted, skew_join
from tickertape.operators.portfolio import (
    DEFAULT_ALLOCATION,
    EXPENSIVE_FIRST,
    MAX_FOLD_TICKERS,
    MAXIMIZE_UTILIZATION,
    allocate,
    check_strategy,
    portfolios_with_totals,
)
from tickertape.plans.report import grouped_report
from tickertape.sources.company_lists import one_per_member

KEY = "requested_symbol"
LIST = "list_id"

TOTAL_COLUMNS = ["tickers", "total_shares", "total_invested", "cash_remaining", "end_value"]


def _rows_and_bound(entries: DataFrame, summary: DataFrame) -> tuple[DataFrame, int]:
    """:func:`list_rows`, and a bound on the positions of any list's portfolio."""
    facts, tickers = materialize_counted(summary)
    rows = skew_join(one_per_member(entries), facts, [KEY], [LIST], how="left", dims_rows=tickers)
    # No list holds more priced tickers than there are; counting is for very many.
    return rows, tickers if tickers <= MAX_FOLD_TICKERS else longest_list(entries)


def list_rows(entries: DataFrame, summary: DataFrame) -> DataFrame:
    """Every list member with its ticker's summary (null when it has no prices).

    ``entries`` comes from ``member_rows`` or ``list_members`` (with the list's own
    names, and a null ticker for a list without tickers); repeated entries count
    once.  ``summary`` comes from ``ticker_summary``; it is materialised so that its
    size can be checked before choosing the join.  Members are gathered by list before
    they meet the summaries, so a broadcast summary is not shuffled with every member.
    """
    return _rows_and_bound(entries, summary)[0]


def longest_list(entries: DataFrame) -> int:
    """Entries of the longest list: a bound on any list portfolio's size."""
    longest = entries.groupBy(LIST).count().agg(F.max("count")).first()[0]
    return int(longest or 0)


def report_per_list(entries: DataFrame, summary: DataFrame) -> DataFrame:
    """The four result rows of every list: ``list_id`` plus the result columns."""
    rows, most = _rows_and_bound(entries, summary)
    return grouped_report(rows, [LIST], max_size=most)


def report_per_list_strategies(entries: DataFrame, summary: DataFrame) -> DataFrame:
    """:func:`report_per_list` for both leftover strategies, with ``leftover_strategy`` as a key."""
    both = F.explode(F.array(F.lit(MAXIMIZE_UTILIZATION), F.lit(EXPENSIVE_FIRST)))
    rows, most = _rows_and_bound(entries, summary)
    keys = [LIST, "leftover_strategy"]
    return grouped_report(rows.withColumn("leftover_strategy", both), keys, strategy=F.col("leftover_strategy"), max_size=most)


def list_portfolios(
    rows: DataFrame,
    allocation: float = DEFAULT_ALLOCATION,
    strategy: str = MAXIMIZE_UTILIZATION,
    max_size: int | None = None,
) -> DataFrame:
    """Portfolio totals of every list of ``rows`` (from :func:`list_rows`).

    Columns: ``list_id, tickers, total_shares, total_invested,
    cash_remaining, end_value``; a list without priced tickers gets zeros and
    ``total_invested + cash_remaining = allocation * tickers`` holds.
    """
    check_strategy(strategy)
    return portfolios_with_totals(
        allocate(rows, allocation), [LIST], strategy, max_size=max_size
    ).select(LIST, *TOTAL_COLUMNS)


def portfolio_per_list(
    entries: DataFrame,
    summary: DataFrame,
    allocation: float = DEFAULT_ALLOCATION,
    strategy: str = MAXIMIZE_UTILIZATION,
) -> DataFrame:
    """Equal-weight whole-share portfolio of every list, reinvested."""
    rows, most = _rows_and_bound(entries, summary)
    return list_portfolios(rows, allocation, strategy, most)


def strategy_comparison(
    entries: DataFrame, summary: DataFrame, allocation: float = DEFAULT_ALLOCATION
) -> DataFrame:
    """End value and idle cash of both leftover strategies for every list."""
    rows, most = _rows_and_bound(entries, summary)
    cheap = list_portfolios(rows, allocation, MAXIMIZE_UTILIZATION, most).select(
        LIST,
        F.col("end_value").alias("cheapest_value"),
        F.col("cash_remaining").alias("cheapest_cash"),
    )
    dear = list_portfolios(rows, allocation, EXPENSIVE_FIRST, most).select(
        LIST,
        F.col("end_value").alias("dearest_value"),
        F.col("cash_remaining").alias("dearest_cash"),
    )
    return cheap.join(dear, LIST, "inner")
