"""The phase fold buys exactly what a one-share-at-a-time loop buys.

Many random portfolios are folded in one Spark job (one portfolio per group)
and compared with a plain Python loop over the same whole-unit prices.
"""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tickertape.operators import portfolio as pf

UNITS = 10_000


def naive(prices: dict[str, int], allocation_units: int, strategy: str):
    base = {s: allocation_units // p for s, p in prices.items()}
    cash = sum(allocation_units - base[s] * p for s, p in prices.items())
    order = sorted(prices, key=lambda s: (prices[s], s))
    if strategy == pf.EXPENSIVE_FIRST:
        order = sorted(prices, key=lambda s: (-prices[s], s))
    extra = dict.fromkeys(prices, 0)
    while True:
        bought = False
        for s in order:
            if cash >= prices[s]:
                extra[s] += 1
                cash -= prices[s]
                bought = True
        if not bought:
            return base, extra, cash


price_units = st.one_of(
    st.integers(min_value=1, max_value=50 * UNITS),
    st.sampled_from([7 * UNITS, 35 * UNITS, 60 * UNITS, 1, 3, 20_000 * UNITS]),
)
portfolio = st.dictionaries(
    st.sampled_from([f"T{i:02d}" for i in range(40)] + ["0700", "ABC.B", "abc"]),
    price_units,
    min_size=0,
    max_size=25,
)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(
    portfolios=st.lists(portfolio, min_size=1, max_size=30),
    allocation=st.sampled_from([100.0, 1000.0, 10_000.0, 7.5, 0.0]),
    strategy=st.sampled_from(pf.STRATEGIES),
)
def test_fold_equals_naive_loop(spark, portfolios, allocation, strategy):
    rows = [
        (g, sym, p / UNITS, p / UNITS * 1.5)
        for g, prices in enumerate(portfolios)
        for sym, p in prices.items()
    ]
    ends = spark.createDataFrame(
        rows, "g int, requested_symbol string, start_close double, end_close double"
    )
    folded = pf.reinvest(pf.whole_share_allocation(ends, allocation), ["g"], strategy)
    got: dict[int, tuple] = {}
    for r in pf.explode_positions(folded, ["g"]).collect():
        base, extra, _ = got.setdefault(r.g, ({}, {}, r.cash_remaining))
        base[r.requested_symbol] = r.base_shares
        extra[r.requested_symbol] = r.extra_shares
    alloc_units = round(allocation * UNITS)
    for g, prices in enumerate(portfolios):
        if not prices:
            assert g not in got
            continue
        base, extra, cash = naive(prices, alloc_units, strategy)
        got_base, got_extra, got_cash = got[g]
        assert got_base == base
        assert got_extra == extra
        assert round(float(got_cash) * UNITS) == cash
        # Cash is conserved and the idle rest buys nothing more.
        invested = sum((base[s] + extra[s]) * p for s, p in prices.items())
        assert invested + cash == alloc_units * len(prices)
        assert cash < min(prices.values())
