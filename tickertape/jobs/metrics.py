"""Per-ticker metric jobs over the clean cached prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickertape.jobs.ingest import CLEAN_PRICES_CTE, COMPANY_NAMES_CTE, LOAD_COMPANY_LIST_SQL
from tickertape.operators import corporate_actions, diversification, ranking, returns, series
from tickertape.operators.joins import materialize
from tickertape.operators.returns import CAGR_END, CAGR_MONTHS, CAGR_START
from tickertape.plans import comparisons
from tickertape.sources.company_lists import company_names, list_entries, list_members
from tickertape.sources.prices import clean_prices
from tickertape.sources.tables import read_table


def _prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_prices(read_table(spark, data_dir, "price_history"))


def _names(spark: SparkSession, data_dir: str) -> DataFrame:
    return company_names(read_table(spark, data_dir, "company_lists"))


def filter_period(
    spark: SparkSession, data_dir: str, start=CAGR_START, end=CAGR_END
) -> DataFrame:
    """Clean prices with ``start <= trade_date <= end`` (default January to June 2025)."""
    return series.filter_period(_prices(spark, data_dir), start, end)


def period_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last day and close of every priced ticker, with its name."""
    return returns.period_endpoints_named(_prices(spark, data_dir), _names(spark, data_dir))


def relative_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relative gain of every priced ticker, first close to last close."""
    return returns.relative_gain(_prices(spark, data_dir), _names(spark, data_dir))


def relative_gain_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relative gain of every ticker within each calendar year it traded."""
    return returns.relative_gain_by_year(_prices(spark, data_dir))


def monthly_cagr(
    spark: SparkSession,
    data_dir: str,
    start=CAGR_START,
    end=CAGR_END,
    months: int = CAGR_MONTHS,
) -> DataFrame:
    """Monthly CAGR of every ticker with prices inside the window."""
    return returns.monthly_cagr(
        _prices(spark, data_dir), _names(spark, data_dir), start, end, months
    )


def rolling_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest peak-to-trough fall of every ticker's close."""
    return series.largest_drawdown(_prices(spark, data_dir))


def split_adjusted_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean prices with the close restated in shares after all known splits."""
    return corporate_actions.split_adjusted_prices(_prices(spark, data_dir), read_table(spark, data_dir, "corporate_actions"))


def total_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return of one share of every ticker with splits and cash dividends counted."""
    return corporate_actions.total_return(_prices(spark, data_dir), read_table(spark, data_dir, "corporate_actions"))


def list_pair_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of split-adjusted weekly returns for every two tickers on one list."""
    adjusted = corporate_actions.with_adjusted_closes(_prices(spark, data_dir), read_table(spark, data_dir, "corporate_actions"))
    members = list_members(read_table(spark, data_dir, "company_lists"))
    return diversification.list_pair_correlations(members, returns.weekly_return_rows(adjusted))


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average split-adjusted close and volatility over the 30 days up to each price."""
    return series.rolling_volatility(corporate_actions.with_adjusted_closes(_prices(spark, data_dir), read_table(spark, data_dir, "corporate_actions")))


def gains_by_list_and_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average and best yearly gain per list and year, per list, per year and overall."""
    entries = list_entries(read_table(spark, data_dir, "company_lists"))
    return comparisons.gains_by_list_and_year(entries, relative_gain_by_year(spark, data_dir))


def return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """How rough a week can get for each ticker, each list and the whole market."""
    entries = list_entries(read_table(spark, data_dir, "company_lists"))
    return comparisons.return_quantiles(entries, materialize(comparisons.return_summaries(weekly_returns(spark, data_dir))))


def weekly_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last close of every ticker in each Monday-to-Sunday week it traded."""
    return series.weekly_closes(_prices(spark, data_dir))


def weekly_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Week-over-week return of every ticker against its previous observed week."""
    return returns.weekly_return_rows(_prices(spark, data_dir))


def top_relative_gains(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` highest relative gains, ranked."""
    return ranking.top_relative_gains(relative_gain(spark, data_dir), n)


def top_monthly_cagr(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` highest monthly CAGRs in the January-to-June window, ranked."""
    return ranking.top_monthly_cagr(monthly_cagr(spark, data_dir), n)


def worst_weekly_returns(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` lowest weekly returns over all tickers and weeks, ranked, with names."""
    ranked = ranking.worst_weekly_returns(weekly_returns(spark, data_dir), n)
    named = returns.with_names(ranked, _names(spark, data_dir))
    return named.select(
        "rank",
        "requested_symbol",
        "company_name",
        "week_start",
        "week_end",
        "previous_week_close",
        "week_close",
        "weekly_return",
    )


# Reference SQL (DuckDB) stating what the jobs above return.

_CLEAN_AND_NAMES = f"WITH {CLEAN_PRICES_CTE}, {COMPANY_NAMES_CTE}"

_ENDPOINTS_CTE = """
ends AS (
  SELECT f.requested_symbol, f.trade_date AS start_date, f.close_price AS start_close,
         l.trade_date AS end_date, l.close_price AS end_close
  FROM (SELECT *, row_number() OVER (PARTITION BY requested_symbol ORDER BY trade_date) AS rn
        FROM {source}) f
  JOIN (SELECT *, row_number() OVER (PARTITION BY requested_symbol ORDER BY trade_date DESC) AS rn
        FROM {source}) l
    ON f.requested_symbol = l.requested_symbol AND f.rn = 1 AND l.rn = 1)
"""

_WEEKLY_CTE = """
weekly AS (
  SELECT requested_symbol, week_start, trade_date AS week_end, close_price AS week_close FROM (
    SELECT *, CAST(date_trunc('week', trade_date) AS DATE) AS week_start,
           row_number() OVER (PARTITION BY requested_symbol, date_trunc('week', trade_date)
                              ORDER BY trade_date DESC) AS rn
    FROM clean) w WHERE rn = 1),
weekly_returns AS (
  SELECT requested_symbol, week_start, week_end, previous_week_close, week_close,
         (week_close - previous_week_close) / previous_week_close AS weekly_return
  FROM (SELECT *, lag(week_close) OVER (PARTITION BY requested_symbol ORDER BY week_start)
                  AS previous_week_close FROM weekly) x
  WHERE previous_week_close IS NOT NULL)
"""

FILTER_PERIOD_SQL = f"""
WITH {CLEAN_PRICES_CTE}
SELECT * FROM clean WHERE trade_date BETWEEN DATE '2025-01-01' AND DATE '2025-06-30'
"""

PERIOD_ENDPOINTS_SQL = f"""
{_CLEAN_AND_NAMES}, {_ENDPOINTS_CTE.format(source="clean")}
SELECT e.requested_symbol, n.company_name, start_date, start_close, end_date, end_close
FROM ends e LEFT JOIN names n USING (requested_symbol)
"""

RELATIVE_GAIN_SQL = f"""
{_CLEAN_AND_NAMES}, {_ENDPOINTS_CTE.format(source="clean")}
SELECT e.requested_symbol, n.company_name, start_date, start_close, end_date, end_close,
       (end_close - start_close) / start_close AS relative_gain
FROM ends e LEFT JOIN names n USING (requested_symbol)
"""

RELATIVE_GAIN_BY_YEAR_SQL = f"""
WITH {CLEAN_PRICES_CTE},
yearly AS (
  SELECT *, CAST(year(trade_date) AS INTEGER) AS trade_year,
         row_number() OVER (PARTITION BY requested_symbol, year(trade_date) ORDER BY trade_date) AS up,
         row_number() OVER (PARTITION BY requested_symbol, year(trade_date) ORDER BY trade_date DESC) AS down
  FROM clean)
SELECT f.requested_symbol, f.trade_year, f.trade_date AS start_date, f.close_price AS start_close,
       l.trade_date AS end_date, l.close_price AS end_close,
       (l.close_price - f.close_price) / f.close_price AS relative_gain
FROM yearly f JOIN yearly l
  ON f.requested_symbol = l.requested_symbol AND f.trade_year = l.trade_year
 AND f.up = 1 AND l.down = 1
"""

MONTHLY_CAGR_SQL = f"""
{_CLEAN_AND_NAMES},
windowed AS (SELECT * FROM clean
             WHERE trade_date BETWEEN DATE '2025-01-01' AND DATE '2025-06-30'),
{_ENDPOINTS_CTE.format(source="windowed")}
SELECT e.requested_symbol, n.company_name, start_date, start_close, end_date, end_close,
       pow(end_close / start_close, 1.0 / 6) - 1 AS monthly_cagr
FROM ends e LEFT JOIN names n USING (requested_symbol)
"""

WEEKLY_CLOSES_SQL = f"WITH {CLEAN_PRICES_CTE}, {_WEEKLY_CTE} SELECT * FROM weekly"

WEEKLY_RETURNS_SQL = f"WITH {CLEAN_PRICES_CTE}, {_WEEKLY_CTE} SELECT * FROM weekly_returns"

TOP_RELATIVE_GAINS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY relative_gain DESC, requested_symbol) AS INTEGER) AS rank, *
FROM ({RELATIVE_GAIN_SQL}) g
ORDER BY relative_gain DESC, requested_symbol LIMIT 10
"""

TOP_MONTHLY_CAGR_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY monthly_cagr DESC, requested_symbol) AS INTEGER) AS rank, *
FROM ({MONTHLY_CAGR_SQL}) g
ORDER BY monthly_cagr DESC, requested_symbol LIMIT 10
"""

WORST_WEEKLY_RETURNS_SQL = f"""
{_CLEAN_AND_NAMES}, {_WEEKLY_CTE}
SELECT CAST(row_number() OVER (ORDER BY weekly_return, requested_symbol, week_start) AS INTEGER)
         AS rank,
       w.requested_symbol, n.company_name, week_start, week_end, previous_week_close,
       week_close, weekly_return
FROM weekly_returns w LEFT JOIN names n USING (requested_symbol)
ORDER BY weekly_return, requested_symbol, week_start LIMIT 10
"""

_SPLITS_CTE = """
splits AS (
  SELECT DISTINCT action_id, symbol, ex_date, split_from, split_to FROM corporate_actions
  WHERE action_type = 'split' AND ex_date IS NOT NULL AND split_from > 0 AND split_to > 0)
"""

_SPLIT_ADJUSTED_SELECT = """
SELECT * FROM (
  SELECT p.symbol, p.requested_symbol, p.trade_date, p.close_price,
         CASE WHEN count(s.action_id) = 0 THEN p.close_price
              ELSE round(p.close_price * product(s.split_from) / product(s.split_to), 8) END
           AS adjusted_close
  FROM clean p LEFT JOIN splits s ON s.symbol = p.symbol AND s.ex_date > p.trade_date
  GROUP BY p.symbol, p.requested_symbol, p.trade_date, p.close_price) a
WHERE adjusted_close > 0
"""

SPLIT_ADJUSTED_PRICES_SQL = f"WITH {CLEAN_PRICES_CTE}, {_SPLITS_CTE} {_SPLIT_ADJUSTED_SELECT}"

# Split-adjusted prices as a CTE named ``clean``, for SQL that runs on clean prices.
ADJUSTED_PRICES_CTE = f"""
clean AS (
  SELECT symbol, requested_symbol, trade_date, adjusted_close AS close_price
  FROM ({SPLIT_ADJUSTED_PRICES_SQL}) adjusted)
"""

TOTAL_RETURN_SQL = f"""
WITH {CLEAN_PRICES_CTE}, {_SPLITS_CTE}, {_ENDPOINTS_CTE.format(source="clean")},
held AS (
  SELECT e.*, (SELECT arg_max(c.symbol, c.trade_date) FROM clean c
               WHERE c.requested_symbol = e.requested_symbol) AS symbol FROM ends e),
grown AS (
  SELECT h.requested_symbol, coalesce(product(s.split_to / s.split_from), 1.0) AS end_shares
  FROM held h LEFT JOIN splits s
    ON s.symbol = h.symbol AND s.ex_date > h.start_date AND s.ex_date <= h.end_date
  GROUP BY h.requested_symbol),
dividends AS (
  SELECT DISTINCT action_id, symbol, ex_date, cash_amount FROM corporate_actions
  WHERE action_type = 'dividend' AND isfinite(cash_amount) AND cash_amount > 0),
payments AS (
  SELECT h.requested_symbol, d.action_id,
         any_value(d.cash_amount) * coalesce(product(s.split_to / s.split_from), 1.0) AS cash
  FROM held h JOIN dividends d
    ON d.symbol = h.symbol AND d.ex_date > h.start_date AND d.ex_date <= h.end_date
  LEFT JOIN splits s
    ON s.symbol = h.symbol AND s.ex_date > h.start_date AND s.ex_date < d.ex_date
  GROUP BY h.requested_symbol, d.action_id),
paid AS (SELECT requested_symbol, sum(cash) AS dividends FROM payments GROUP BY requested_symbol)
SELECT requested_symbol, start_date, start_close, end_date, end_close, end_shares,
       coalesce(dividends, 0.0) AS dividends,
       (end_shares * end_close + coalesce(dividends, 0.0) - start_close) / start_close AS total_return
FROM held JOIN grown USING (requested_symbol) LEFT JOIN paid USING (requested_symbol)
"""

LIST_PAIR_CORRELATIONS_SQL = f"""
WITH {ADJUSTED_PRICES_CTE}, {_WEEKLY_CTE},
members AS (SELECT DISTINCT list_id, symbol FROM company_lists WHERE symbol IS NOT NULL),
pairs AS (
  SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS lists
  FROM members a JOIN members b ON a.list_id = b.list_id AND a.symbol < b.symbol GROUP BY ALL)
SELECT symbol_a, symbol_b, lists, count(*) AS weeks,
       CASE WHEN count(*) > 1 AND min(a.weekly_return) < max(a.weekly_return)
                 AND min(b.weekly_return) < max(b.weekly_return)
            THEN corr(a.weekly_return, b.weekly_return) END AS correlation
FROM pairs JOIN weekly_returns a ON a.requested_symbol = symbol_a
JOIN weekly_returns b ON b.requested_symbol = symbol_b AND b.week_start = a.week_start
GROUP BY symbol_a, symbol_b, lists
"""

ROLLING_VOLATILITY_SQL = f"""
WITH {ADJUSTED_PRICES_CTE},
returns AS (
  SELECT *, close_price / lag(close_price) OVER (PARTITION BY requested_symbol ORDER BY trade_date) - 1 AS daily_return
  FROM clean)
SELECT p.requested_symbol, p.trade_date, count(*) AS days, avg(r.close_price) AS average_close,
       stddev_samp(r.daily_return) AS volatility
FROM clean p JOIN returns r ON r.requested_symbol = p.requested_symbol
     AND r.trade_date BETWEEN p.trade_date - 29 AND p.trade_date
GROUP BY p.requested_symbol, p.trade_date
"""

GAINS_BY_LIST_AND_YEAR_SQL = f"""
WITH held AS (
  SELECT l.list_id, l.requested_symbol, g.trade_year, g.relative_gain
  FROM ({LOAD_COMPANY_LIST_SQL}) l JOIN ({RELATIVE_GAIN_BY_YEAR_SQL}) g USING (requested_symbol)),
best AS (
  SELECT *, row_number() OVER (ORDER BY relative_gain DESC, encode(requested_symbol)) AS place FROM held)
SELECT CASE grouping(list_id, trade_year) WHEN 0 THEN 'list_year' WHEN 1 THEN 'list' WHEN 2 THEN 'year' ELSE 'all' END AS level,
       list_id, trade_year, count(*) AS entries, count(DISTINCT requested_symbol) AS tickers,
       avg(relative_gain) AS average_gain, max(relative_gain) AS best_gain, arg_min(requested_symbol, place) AS best_symbol
FROM best GROUP BY CUBE (list_id, trade_year)
"""
