"""Jobs on what stands behind the answers to report requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickertape.jobs.feed import USABLE_BARS_CTE
from tickertape.jobs.ingest import NORMALIZE_SYMBOLS_SQL, UPSERT_PAYLOAD_BARS_SQL, merged_prices
from tickertape.jobs.reports import VALIDATE_REPORT_REQUESTS_SQL
from tickertape.operators.joins import materialize
from tickertape.plans import request_context
from tickertape.plans.requests import accepted_requests, checked_requests
from tickertape.session import job_dir
from tickertape.sources.company_lists import list_entries
from tickertape.sources.payloads import decode_daily_bars
from tickertape.sources.tables import read_table, spread


def _accepted(spark: SparkSession, data_dir: str) -> DataFrame:
    return accepted_requests(checked_requests(read_table(spark, data_dir, "report_requests"), read_table(spark, data_dir, "company_lists")))


def closes_known_at_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per accepted request and listed ticker the latest close that had landed when it was asked."""
    bars = materialize(decode_daily_bars(spread(read_table(spark, data_dir, "bar_payloads"))))
    entries = list_entries(read_table(spark, data_dir, "company_lists"))
    return request_context.closes_known_at_request(_accepted(spark, data_dir), entries, read_table(spark, data_dir, "ticker_renames"), bars)


def actions_per_request(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Splits and dividends inside the holding periods behind each accepted request.

    Prices are those that answer the requests: the cached history merged with the
    landed bars.  Rejected payloads go to ``<output_dir>/rejected_payloads``.
    """
    output_dir = output_dir or job_dir(spark, "actions_per_request", data_dir)
    prices = materialize(merged_prices(spark, data_dir, output_dir))
    entries = list_entries(read_table(spark, data_dir, "company_lists"))
    return request_context.actions_per_request(_accepted(spark, data_dir), entries, prices, read_table(spark, data_dir, "corporate_actions"))


# Reference SQL (DuckDB) stating what the jobs above return.

_ACCEPTED_CTE = f"""
accepted AS (
  SELECT DISTINCT request_id, list_id, CAST(requested_at AS TIMESTAMP) AS requested_at,
         coalesce(CAST(start_date AS DATE), DATE '2025-01-01') AS range_start,
         coalesce(CAST(end_date AS DATE), DATE '2025-12-31') AS range_end
  FROM report_requests
  WHERE request_id NOT IN (SELECT request_id FROM ({VALIDATE_REPORT_REQUESTS_SQL}) rejected)),
tickers AS (
  SELECT DISTINCT a.*, l.symbol AS requested_symbol
  FROM accepted a JOIN company_lists l USING (list_id) WHERE l.symbol IS NOT NULL)
"""

CLOSES_KNOWN_AT_REQUEST_SQL = f"""
WITH {USABLE_BARS_CTE}, {_ACCEPTED_CTE}, vendor AS ({NORMALIZE_SYMBOLS_SQL}),
latest AS (
  SELECT symbol, trade_date, arg_max(close_price, (landed_at, close_price)) AS current_close
  FROM usable GROUP BY symbol, trade_date),
known AS (
  SELECT t.request_id, t.requested_symbol, v.symbol,
         max({{'day': b.trade_date, 'at': b.landed_at, 'close': b.close_price}}) AS bar
  FROM tickers t JOIN vendor v USING (requested_symbol)
  LEFT JOIN usable b ON b.symbol = v.symbol AND b.landed_at <= t.requested_at
  GROUP BY ALL)
SELECT k.request_id, k.requested_symbol, k.bar.day AS trade_date, k.bar.close AS known_close,
       k.bar.at AS landed_at, l.current_close
FROM known k LEFT JOIN latest l ON l.symbol = k.symbol AND l.trade_date = k.bar.day
"""

ACTIONS_PER_REQUEST_SQL = f"""
WITH {_ACCEPTED_CTE}, prices AS ({UPSERT_PAYLOAD_BARS_SQL}),
ranges AS (SELECT DISTINCT requested_symbol, range_start, range_end FROM tickers),
periods AS (
  SELECT r.*, min(p.trade_date) AS first_day, max(p.trade_date) AS last_day, arg_max(p.symbol, p.trade_date) AS symbol
  FROM ranges r JOIN prices p ON p.requested_symbol = r.requested_symbol
       AND p.trade_date BETWEEN r.range_start AND r.range_end
  GROUP BY ALL),
usable AS (
  SELECT DISTINCT action_id, symbol, action_type, ex_date FROM corporate_actions
  WHERE (action_type = 'split' AND split_from > 0 AND split_to > 0)
     OR (action_type = 'dividend' AND isfinite(cash_amount) AND cash_amount > 0))
SELECT t.request_id, t.requested_symbol, a.action_id, a.action_type, a.ex_date,
       CAST(date_trunc('week', a.ex_date) AS DATE) AS week_start, p.first_day AS start_date, p.last_day AS end_date
FROM tickers t JOIN periods p USING (requested_symbol, range_start, range_end)
JOIN usable a ON a.symbol = p.symbol AND a.ex_date > p.first_day AND a.ex_date <= p.last_day
"""
