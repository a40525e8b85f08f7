"""Splits, dividends and correlations on a few rows worked out by hand."""

from __future__ import annotations

import datetime as dt
import itertools

import numpy as np
import pytest
from tickertape.operators.diversification import list_pair_correlations

DAY = dt.date(2024, 3, 4)
PRICES = "symbol string, requested_symbol string, trade_date date, close_price double"
ACTIONS = "action_id long, symbol string, action_type string, ex_date date, split_from long, split_to long, cash_amount double"


def day(n: int) -> dt.date:
    return DAY + dt.timedelta(n)


@pytest.fixture(scope="module")
def actions(spark):
    rows = [
        (1, "NEW", "split", day(1), 1, 10, None),
        (1, "NEW", "split", day(1), 1, 10, None),
        (2, "NEW", "dividend", day(1), None, None, 3.0),
        (3, "NEW", "dividend", day(2), None, None, 0.5),
        (4, "NEW", "dividend", day(0), None, None, 9.0),
        (5, "NEW", "split", None, 1, 2, None),
        (6, "NEW", "split", day(2), 1, 0, None),
        (7, "NEW", "Split", day(2), 1, 2, None),
        (8, "NEW", "dividend", day(2), None, None, float("nan")),
        (9, "OLD", "split", day(1), 1, 3, None),
    ]
    return spark.createDataFrame(rows, ACTIONS)


def test_pair_correlations(spark):
    returns = {"A": [0.1, 0.2, 0.3], "B": [-0.1, -0.2, -0.3, 5.0], "FLAT": [0.1, 0.1, 0.1], "ONE": [0.4]}
    weekly = [(k, day(7 * i), r) for k, v in returns.items() for i, r in enumerate(v)] + [("LATE", day(700), 0.1)]
    members = [(1, "A"), (1, "B"), (1, "FLAT"), (1, "LATE"), (1, "UNPRICED"), (2, "B"), (2, "A"), (2, "ONE")]
    pairs = list_pair_correlations(
        spark.createDataFrame(members, "list_id long, requested_symbol string"),
        spark.createDataFrame(weekly, "requested_symbol string, week_start date, weekly_return double"),
    )
    rows = {(r.symbol_a, r.symbol_b): (r.lists, r.weeks, r.correlation and round(r.correlation, 9)) for r in pairs.collect()}
    assert rows == {("A", "B"): (2, 3, -1.0), ("A", "FLAT"): (1, 3, None), ("B", "FLAT"): (1, 3, None), ("A", "ONE"): (1, 1, None), ("B", "ONE"): (1, 1, None)}


def test_pair_correlations_of_many_blocks(spark):
    """Returns of 70 tickers, some with few weeks in common, travel by block and not with each pair."""
    rng = np.random.default_rng(5)
    returns = {f"T{i:02}": {int(w): float(rng.normal(1e-3, 0.05)) for w in rng.choice(60, 2 + i % 40, replace=False)} for i in range(70)}
    members = [(i, name) for i in range(3) for k, name in enumerate(returns) if k % (i + 1) == 0]
    found = list_pair_correlations(
        spark.createDataFrame(members, "list_id long, requested_symbol string"),
        spark.createDataFrame([(k, day(7 * w), r) for k, v in returns.items() for w, r in v.items()], "requested_symbol string, week_start date, weekly_return double"),
    )
    rows = {(r.symbol_a, r.symbol_b): (r.lists, r.weeks, r.correlation) for r in found.collect()}
    for (i, a), (j, b) in itertools.combinations(enumerate(returns), 2):
        weeks = sorted(returns[a].keys() & returns[b].keys())
        if not weeks:
            assert (a, b) not in rows
            continue
        lists, n, correlation = rows.pop((a, b))
        assert (lists, n) == (sum(i % k == j % k == 0 for k in (1, 2, 3)), len(weeks))
        if n == 1:
            assert correlation is None
        else:
            assert correlation == pytest.approx(np.corrcoef([returns[a][w] for w in weeks], [returns[b][w] for w in weeks])[0, 1], abs=1e-10)
    assert not rows
    joined = [line for line in found._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join" in line]
    assert joined and not any("symbol_" in line for line in joined)
