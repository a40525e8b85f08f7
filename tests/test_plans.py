"""Physical plan checks: built-in expressions only, pushdown, top-k, laziness."""

from __future__ import annotations

from tickertape import jobs
from tickertape.operators import ranking, returns
from tickertape.sources.prices import clean_prices
from tickertape.sources.tables import read_table

from conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_jobs_stay_in_the_jvm(spark):
    folder = data_dir("sf0.001")
    for name in [
        "load_prices", "latest_bars", "relative_gain", "monthly_cagr", "weekly_returns",
        "top_relative_gains", "worst_weekly_returns", "portfolio_positions",
        "validate_report_requests", "normalize_symbols", "load_company_list",
    ]:
        plan = _plan(getattr(jobs, name)(spark, folder))
        assert not any(node in plan for node in PYTHON_NODES), name


def test_scan_prunes_and_pushes(spark):
    folder = data_dir("sf0.001")
    prices = clean_prices(read_table(spark, folder, "price_history"))
    plan = _plan(returns.relative_gain(prices))
    assert "PushedFilters: [IsNotNull(requested_symbol)]" in plan
    names = _plan(jobs.company_names(spark, folder))
    assert "ReadSchema: struct<company_name:string,symbol:string>" in names


def test_top_k_is_planned_as_take_ordered(spark):
    folder = data_dir("sf0.001")
    prices = clean_prices(read_table(spark, folder, "price_history"))
    ranked = ranking.top_relative_gains(returns.relative_gain(prices), 10)
    assert "TakeOrderedAndProject" in _plan(ranked)


def test_summary_cleans_prices_once(spark):
    folder = data_dir("sf0.001")
    summary = returns.ticker_summary(clean_prices(read_table(spark, folder, "price_history")))
    summary.collect()
    plan = _plan(summary)
    # The endpoint and weekly branches share the cleaning shuffle.
    assert "ReusedExchange" in plan
