"""Ready-made jobs: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the stored tables, one Parquet file per table:
``company_lists``, ``ticker_renames``, ``price_history``, ``bar_payloads``,
``report_requests`` and ``corporate_actions``.
"""

from tickertape.jobs.context import actions_per_request, closes_known_at_request
from tickertape.jobs.feed import close_revisions, feed_sessions
from tickertape.jobs.ingest import (
    build_price_table,
    company_names,
    decode_daily_bars,
    latest_bars,
    load_company_list,
    load_prices,
    normalize_symbols,
    reconcile_prices,
    upsert_payload_bars,
    validate_payloads,
)
from tickertape.jobs.metrics import (
    filter_period,
    gains_by_list_and_year,
    list_pair_correlations,
    monthly_cagr,
    period_endpoints,
    relative_gain,
    relative_gain_by_year,
    return_quantiles,
    rolling_drawdown,
    rolling_volatility,
    split_adjusted_prices,
    top_monthly_cagr,
    top_relative_gains,
    total_return,
    weekly_closes,
    weekly_returns,
    worst_weekly_returns,
)
from tickertape.jobs.portfolios import (
    portfolio_daily_value,
    portfolio_per_list,
    portfolio_positions,
    reinvest_cheapest_first,
    reinvest_expensive_first,
    strategy_comparison,
    whole_share_allocation,
)
from tickertape.jobs.reports import (
    equal_weight_portfolio,
    max_monthly_cagr,
    max_relative_gain,
    max_weekly_drop,
    report_for_download_range,
    report_from_cached_prices,
    report_from_csv_files,
    report_from_payloads,
    report_per_list,
    report_per_list_strategies,
    report_per_request,
    report_split_adjusted,
    validate_report_requests,
)
from tickertape.jobs.streams import (
    stream_drawdown_alerts,
    stream_ingest_payloads,
    stream_price_ranges,
    stream_report_requests,
    stream_weekly_closes,
)

__all__ = [
    "actions_per_request",
    "build_price_table",
    "close_revisions",
    "closes_known_at_request",
    "company_names",
    "decode_daily_bars",
    "equal_weight_portfolio",
    "feed_sessions",
    "filter_period",
    "gains_by_list_and_year",
    "latest_bars",
    "list_pair_correlations",
    "load_company_list",
    "load_prices",
    "max_monthly_cagr",
    "max_relative_gain",
    "max_weekly_drop",
    "monthly_cagr",
    "normalize_symbols",
    "period_endpoints",
    "portfolio_daily_value",
    "portfolio_per_list",
    "portfolio_positions",
    "reconcile_prices",
    "reinvest_cheapest_first",
    "reinvest_expensive_first",
    "relative_gain",
    "relative_gain_by_year",
    "report_for_download_range",
    "report_from_cached_prices",
    "report_from_csv_files",
    "report_from_payloads",
    "report_per_list",
    "report_per_list_strategies",
    "report_per_request",
    "report_split_adjusted",
    "return_quantiles",
    "rolling_drawdown",
    "rolling_volatility",
    "split_adjusted_prices",
    "strategy_comparison",
    "stream_drawdown_alerts",
    "stream_ingest_payloads",
    "stream_price_ranges",
    "stream_report_requests",
    "stream_weekly_closes",
    "top_monthly_cagr",
    "top_relative_gains",
    "total_return",
    "upsert_payload_bars",
    "validate_payloads",
    "validate_report_requests",
    "weekly_closes",
    "weekly_returns",
    "whole_share_allocation",
    "worst_weekly_returns",
]
