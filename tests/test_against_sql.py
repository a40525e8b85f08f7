"""Every job with reference SQL returns exactly the rows DuckDB computes from it.

The SQL uses different constructs from the Spark plans (``row_number`` for
endpoints, a recursive CTE that buys one share per step for reinvestment),
over the stored tables with repeated rows, nulls and dirty text (``odd``)
and over a larger clean scale.
"""

from __future__ import annotations

import pytest

from tickertape import jobs
from tickertape.jobs import context, feed, ingest, metrics, portfolios, reports, streams

from conftest import assert_same_rows, data_dir, duckdb_rows

CASES = {
    "load_company_list": (jobs.load_company_list, ingest.LOAD_COMPANY_LIST_SQL),
    "company_names": (jobs.company_names, ingest.COMPANY_NAMES_SQL),
    "load_prices": (jobs.load_prices, ingest.LOAD_PRICES_SQL),
    "normalize_symbols": (jobs.normalize_symbols, ingest.NORMALIZE_SYMBOLS_SQL),
    "filter_period": (jobs.filter_period, metrics.FILTER_PERIOD_SQL),
    "period_endpoints": (jobs.period_endpoints, metrics.PERIOD_ENDPOINTS_SQL),
    "relative_gain": (jobs.relative_gain, metrics.RELATIVE_GAIN_SQL),
    "relative_gain_by_year": (jobs.relative_gain_by_year, metrics.RELATIVE_GAIN_BY_YEAR_SQL),
    "monthly_cagr": (jobs.monthly_cagr, metrics.MONTHLY_CAGR_SQL),
    "weekly_closes": (jobs.weekly_closes, metrics.WEEKLY_CLOSES_SQL),
    "weekly_returns": (jobs.weekly_returns, metrics.WEEKLY_RETURNS_SQL),
    "top_relative_gains": (jobs.top_relative_gains, metrics.TOP_RELATIVE_GAINS_SQL),
    "top_monthly_cagr": (jobs.top_monthly_cagr, metrics.TOP_MONTHLY_CAGR_SQL),
    "split_adjusted_prices": (jobs.split_adjusted_prices, metrics.SPLIT_ADJUSTED_PRICES_SQL),
    "total_return": (jobs.total_return, metrics.TOTAL_RETURN_SQL),
    "list_pair_correlations": (jobs.list_pair_correlations, metrics.LIST_PAIR_CORRELATIONS_SQL),
    "reconcile_prices": (jobs.reconcile_prices, ingest.RECONCILE_PRICES_SQL),
    "portfolio_daily_value": (jobs.portfolio_daily_value, portfolios.PORTFOLIO_DAILY_VALUE_SQL),
    "report_for_download_range": (jobs.report_for_download_range, reports.REPORT_FOR_DOWNLOAD_RANGE_SQL),
    "report_split_adjusted": (jobs.report_split_adjusted, reports.REPORT_SPLIT_ADJUSTED_SQL),
    "feed_sessions": (jobs.feed_sessions, feed.FEED_SESSIONS_SQL),
    "close_revisions": (jobs.close_revisions, feed.CLOSE_REVISIONS_SQL),
    "closes_known_at_request": (jobs.closes_known_at_request, context.CLOSES_KNOWN_AT_REQUEST_SQL),
    "actions_per_request": (jobs.actions_per_request, context.ACTIONS_PER_REQUEST_SQL),
    "stream_price_ranges": (jobs.stream_price_ranges, streams.STREAM_PRICE_RANGES_SQL),
    "rolling_volatility": (jobs.rolling_volatility, metrics.ROLLING_VOLATILITY_SQL),
    "gains_by_list_and_year": (jobs.gains_by_list_and_year, metrics.GAINS_BY_LIST_AND_YEAR_SQL),
    "worst_weekly_returns": (jobs.worst_weekly_returns, metrics.WORST_WEEKLY_RETURNS_SQL),
}


def _optional(module, name):
    return getattr(module, name, None)


for _job, _module, _const in [
    ("whole_share_allocation", portfolios, "WHOLE_SHARE_ALLOCATION_SQL"),
    ("reinvest_cheapest_first", portfolios, "REINVEST_CHEAPEST_FIRST_SQL"),
    ("reinvest_expensive_first", portfolios, "REINVEST_EXPENSIVE_FIRST_SQL"),
    ("portfolio_positions", portfolios, "PORTFOLIO_POSITIONS_SQL"),
    ("validate_report_requests", reports, "VALIDATE_REPORT_REQUESTS_SQL"),
    ("report_from_cached_prices", reports, "REPORT_FROM_CACHED_PRICES_SQL"),
    ("validate_payloads", ingest, "VALIDATE_PAYLOADS_SQL"),
    ("decode_daily_bars", ingest, "DECODE_DAILY_BARS_SQL"),
    ("latest_bars", ingest, "LATEST_BARS_SQL"),
    ("build_price_table", ingest, "BUILD_PRICE_TABLE_SQL"),
    ("upsert_payload_bars", ingest, "UPSERT_PAYLOAD_BARS_SQL"),
    ("report_from_payloads", reports, "REPORT_FROM_PAYLOADS_SQL"),
    ("portfolio_per_list", portfolios, "PORTFOLIO_PER_LIST_SQL"),
    ("strategy_comparison", portfolios, "STRATEGY_COMPARISON_SQL"),
    ("max_relative_gain", reports, "MAX_RELATIVE_GAIN_SQL"),
    ("max_monthly_cagr", reports, "MAX_MONTHLY_CAGR_SQL"),
    ("max_weekly_drop", reports, "MAX_WEEKLY_DROP_SQL"),
    ("equal_weight_portfolio", reports, "EQUAL_WEIGHT_PORTFOLIO_SQL"),
]:
    if _optional(_module, _const) is not None:
        CASES[_job] = (getattr(jobs, _job), getattr(_module, _const))


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, name, scale):
    folder = data_dir(scale)
    job, sql = CASES[name]
    columns, rows = duckdb_rows(folder, sql)
    assert_same_rows(job(spark, folder), columns, rows)
