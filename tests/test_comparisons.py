"""Quantiles from merged summaries against the returns themselves."""

from __future__ import annotations

import datetime as dt
import random
from bisect import bisect_left, bisect_right

import pytest

from tickertape.operators.returns import ticker_summary
from tickertape.plans import comparisons, lists
from tickertape.sources.company_lists import member_rows
from tickertape.plans.comparisons import return_quantiles, return_summaries


def within_one_percent(value: float, q: float, returns: list[float]) -> bool:
    returns = sorted(returns)
    n = len(returns)
    return bisect_left(returns, value) <= (q + 0.01) * n and bisect_right(returns, value) >= (q - 0.01) * n


def test_quantiles_at_every_level(spark):
    r = random.Random(9)
    returns = {f"T{i}": [round(r.gauss(0, i / 10 + 0.01), 2) for _ in range(r.choice([1, 2, 90, 4000]))] for i in range(40)}
    members = [(k, f"T{r.randrange(45)}") for k in range(12) for _ in range(k + 1)]
    rows = spark.createDataFrame([(t, x) for t, v in returns.items() for x in v], "requested_symbol string, weekly_return double").repartition(7)
    entries = spark.createDataFrame(sorted(set(members)), "list_id long, requested_symbol string")
    got = {(x["level"], x["list_id"], x["requested_symbol"]): x for x in return_quantiles(entries, return_summaries(rows)).collect()}
    want = {("ticker", None, t): v for t, v in returns.items()} | {("market", None, None): [x for v in returns.values() for x in v]}
    for k in range(12):
        held = [x for t in {t for n, t in members if n == k} for x in returns.get(t, [])]
        if held:
            want["list", k, None] = held
    assert got.keys() == want.keys()
    for key, values in want.items():
        assert got[key]["weeks"] == len(values)
        assert all(within_one_percent(got[key][name], q, values) for name, q in (("p05", 0.05), ("p50", 0.5), ("p95", 0.95))), key


def test_no_returns(spark):
    none = spark.createDataFrame([], "requested_symbol string, weekly_return double")
    entries = spark.createDataFrame([(1, "A")], "list_id long, requested_symbol string")
    assert return_quantiles(entries, return_summaries(none)).count() == 0


def test_same_quantiles_again_and_summaries_stay_small(spark, monkeypatch):
    r = random.Random(3)
    rows = spark.createDataFrame([(f"T{i}", r.gauss(0, 1)) for i in range(60) for _ in range(340)], "requested_symbol string, weekly_return double")
    entries = spark.createDataFrame([(k, f"T{i}") for k in range(3) for i in range(k, 60)], "list_id long, requested_symbol string")
    answers = lambda parts: sorted(map(str, return_quantiles(entries, return_summaries(rows.repartition(parts))).collect()))
    first = answers(3)
    assert answers(5) == first
    # A list entry stands for a few numbers, not for all weeks of its ticker.
    assert return_summaries(rows).selectExpr("max(size(points))").first()[0] < 60
    # Summaries that are too many to broadcast give the same answers.
    monkeypatch.setattr(comparisons, "BROADCAST_SUMMARIES", 10)
    assert answers(3) == first


def test_years_of_gains_are_not_shuffled_with_the_entries(spark):
    """Every ticker has 40 years, and still each list entry moves only by itself."""
    gains = spark.createDataFrame([(t, y, float(y % 7)) for t in "AB" for y in range(1980, 2020)], "requested_symbol string, trade_year int, relative_gain double")
    entries = spark.createDataFrame([(k, t) for k in range(9) for t in ("AB" if k % 2 else "B")], "list_id long, requested_symbol string")
    found = comparisons.gains_by_list_and_year(entries, gains)
    rows = {(x["level"], x["list_id"], x["trade_year"]): x for x in found.collect()}
    assert len(rows) == 9 * 40 + 9 + 40 + 1
    assert rows["all", None, None][3:5] == (13 * 40, 2) and rows["year", None, 1981][3:] == (13, 2, 0.0, 0.0, "A")
    assert rows["list", 1, None][3:5] == (80, 2) and rows["list", 2, None][3:5] == (40, 1) and rows["list", 2, None][6:] == (6.0, "B")
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "Expand" not in plan


@pytest.mark.parametrize("report", [lists.report_per_list_strategies, lists.report_per_list])
def test_summaries_are_not_shuffled_with_the_list_members(spark, report):
    prices = spark.createDataFrame([("A", dt.date(2025, 1, 2 + i), 5.0 + i) for i in range(20)], "requested_symbol string, trade_date date, close_price double")
    members = spark.createDataFrame([(1, "A", "A Ltd"), (2, "A", None)], "list_id long, requested_symbol string, company_name string")
    plan = report(members, ticker_summary(prices))._jdf.queryExecution().executedPlan().toString()
    # A plan names its last step first.
    assert 0 < plan.index("BroadcastHashJoin") < plan.index("Exchange hashpartitioning(list_id")


@pytest.mark.parametrize("report", [lists.report_per_list_strategies, lists.report_per_list, lists.portfolio_per_list])
def test_list_entries_are_shuffled_once(spark, report):
    """Repeated entries count once, and dropping them takes no shuffle of its own."""
    prices = spark.createDataFrame([("A", dt.date(2025, 1, 2 + i), 5.0 + i) for i in range(20)], "requested_symbol string, trade_date date, close_price double")
    stored = spark.createDataFrame([(1, "A Ltd", "A"), (1, None, "A"), (2, None, "A")], "list_id long, company_name string, symbol string")
    answers = report(member_rows(stored), ticker_summary(prices))
    assert answers.where("list_id = 1").count() == answers.where("list_id = 2").count()
    plan = answers._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(list_id") == 1
