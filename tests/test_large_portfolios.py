"""The distributed phases give exactly the fold's purchases.

A tiny fold limit sends almost every portfolio down the distributed path, so
portfolios span several range partitions and every phase runs as aggregates.
"""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tickertape.operators import portfolio as pf
from tickertape.operators.returns import ticker_summary
from tickertape.plans.lists import list_rows
from tickertape.sources.company_lists import list_members
from tickertape.sources.prices import clean_prices
from tickertape.sources.tables import read_table

from conftest import data_dir
from test_portfolio_properties import UNITS, naive, portfolio


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def test_whole_universe_both_paths(spark):
    folder = data_dir("odd")
    prices = clean_prices(read_table(spark, folder, "price_history"))
    allocated = pf.allocate(ticker_summary(prices))
    for strategy in pf.STRATEGIES:
        folded = pf.reinvest_positions(allocated, (), strategy)
        spread = pf.reinvest_positions(allocated, (), strategy, limit=1)
        assert _sorted(spread) == _sorted(folded)


def test_per_list_totals_both_paths(spark):
    folder = data_dir("odd")
    prices = clean_prices(read_table(spark, folder, "price_history"))
    entries = list_members(read_table(spark, folder, "company_lists"))
    allocated = pf.allocate(list_rows(entries, ticker_summary(prices)), 10_000.0)
    for strategy in pf.STRATEGIES:
        columns = ["list_id", *pf.TOTAL_COLUMNS]
        folded = pf.portfolios_with_totals(allocated, ["list_id"], strategy).select(*columns)
        mixed = pf.portfolios_with_totals(allocated, ["list_id"], strategy, limit=4).select(*columns)
        assert _sorted(mixed) == _sorted(folded)


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(
    portfolios=st.lists(portfolio, min_size=1, max_size=12),
    strategy=st.sampled_from(pf.STRATEGIES),
)
def test_distributed_equals_naive_loop(spark, portfolios, strategy):
    rows = [
        (g, sym, p / UNITS, p / UNITS)
        for g, prices in enumerate(portfolios)
        for sym, p in prices.items()
    ]
    ends = spark.createDataFrame(
        rows, "g int, requested_symbol string, start_close double, end_close double"
    )
    allocated = pf.allocate(ends, 1000.0)
    got = {}
    for r in pf.reinvest_positions(allocated, ["g"], strategy, limit=2).collect():
        got.setdefault(r.g, ({}, r.cash_units))[0][r.requested_symbol] = r.extra
    for g, prices in enumerate(portfolios):
        if not prices:
            continue
        _, extra, cash = naive(prices, 1000 * UNITS, strategy)
        assert got[g][0] == extra
        assert got[g][1] == cash
