"""Portfolio jobs: one portfolio of every priced ticker, or one per company list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickertape.jobs.ingest import CLEAN_PRICES_CTE, COMPANY_NAMES_CTE
from tickertape.operators import portfolio as pf
from tickertape.operators.joins import materialize, materialize_counted
from tickertape.operators.portfolio_history import daily_value
from tickertape.operators.returns import with_names
from tickertape.operators.series import period_endpoints
from tickertape.plans import lists as per_list
from tickertape.sources.company_lists import company_names, member_rows
from tickertape.sources.prices import clean_prices
from tickertape.sources.tables import read_table


def _prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_prices(read_table(spark, data_dir, "price_history"))


def _allocated(prices: DataFrame, allocation: float) -> tuple[DataFrame, int]:
    ends, tickers = materialize_counted(period_endpoints(prices))
    return pf.whole_share_allocation(ends, allocation), tickers


def whole_share_allocation(
    spark: SparkSession, data_dir: str, allocation: float = pf.DEFAULT_ALLOCATION
) -> DataFrame:
    """Whole shares of every priced ticker bought with an equal allocation."""
    return pf.allocation_columns(_allocated(_prices(spark, data_dir), allocation)[0])


def _positions(prices: DataFrame, strategy: str, allocation: float) -> DataFrame:
    pf.check_strategy(strategy)
    allocated, tickers = _allocated(prices, allocation)
    return pf.reinvest_positions(allocated, (), strategy, max_size=tickers)


def _reinvested(
    spark: SparkSession, data_dir: str, strategy: str, allocation: float
) -> DataFrame:
    return pf.position_rows(_positions(_prices(spark, data_dir), strategy, allocation))


def reinvest_cheapest_first(
    spark: SparkSession, data_dir: str, allocation: float = pf.DEFAULT_ALLOCATION
) -> DataFrame:
    """Extra shares bought with the pooled leftovers, cheapest ticker first."""
    return _reinvested(spark, data_dir, pf.MAXIMIZE_UTILIZATION, allocation).select(
        "requested_symbol", "extra_shares", "cash_remaining"
    )


def reinvest_expensive_first(
    spark: SparkSession, data_dir: str, allocation: float = pf.DEFAULT_ALLOCATION
) -> DataFrame:
    """Extra shares bought with the pooled leftovers, dearest ticker first."""
    return _reinvested(spark, data_dir, pf.EXPENSIVE_FIRST, allocation).select(
        "requested_symbol", "extra_shares", "cash_remaining"
    )


def portfolio_positions(
    spark: SparkSession,
    data_dir: str,
    strategy: str = pf.MAXIMIZE_UTILIZATION,
    allocation: float = pf.DEFAULT_ALLOCATION,
) -> DataFrame:
    """Holdings of the equal-weight portfolio after reinvestment, with names."""
    positions = _reinvested(spark, data_dir, strategy, allocation)
    names = company_names(read_table(spark, data_dir, "company_lists"))
    return with_names(positions, names).select(
        "requested_symbol",
        "company_name",
        "base_shares",
        "extra_shares",
        "shares",
        "invested",
        "end_value",
    )


def portfolio_daily_value(
    spark: SparkSession,
    data_dir: str,
    strategy: str = pf.MAXIMIZE_UTILIZATION,
    allocation: float = pf.DEFAULT_ALLOCATION,
) -> DataFrame:
    """Cost and value of the reinvested equal-weight portfolio on every trading day."""
    prices = materialize(_prices(spark, data_dir))
    return daily_value(prices, _positions(prices, strategy, allocation))


def _list_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    members = member_rows(read_table(spark, data_dir, "company_lists"))
    return members, period_endpoints(_prices(spark, data_dir))


def portfolio_per_list(
    spark: SparkSession, data_dir: str, allocation: float = pf.DEFAULT_ALLOCATION
) -> DataFrame:
    """Equal-weight reinvested portfolio of every company list."""
    entries, summary = _list_inputs(spark, data_dir)
    return per_list.portfolio_per_list(entries, summary, allocation)


def strategy_comparison(
    spark: SparkSession, data_dir: str, allocation: float = pf.DEFAULT_ALLOCATION
) -> DataFrame:
    """End value and idle cash of both leftover strategies for every list."""
    entries, summary = _list_inputs(spark, data_dir)
    return per_list.strategy_comparison(entries, summary, allocation)


__all__ = [
    "portfolio_daily_value",
    "portfolio_per_list",
    "portfolio_positions",
    "reinvest_cheapest_first",
    "reinvest_expensive_first",
    "strategy_comparison",
    "whole_share_allocation",
]


# Reference SQL (DuckDB) stating what the jobs above return.  Money is held in
# whole units of 0.0001; reinvestment buys one share per recursion step: the
# first affordable ticker after the last one bought, wrapping to the top.

_ALLOCATION_CTE = """
ends AS (
  SELECT f.requested_symbol, f.close_price AS start_close, l.close_price AS end_close
  FROM (SELECT *, row_number() OVER (PARTITION BY requested_symbol ORDER BY trade_date) AS rn
        FROM clean) f
  JOIN (SELECT *, row_number() OVER (PARTITION BY requested_symbol ORDER BY trade_date DESC) AS rn
        FROM clean) l
    ON f.requested_symbol = l.requested_symbol AND f.rn = 1 AND l.rn = 1),
alloc AS (
  SELECT requested_symbol,
         CAST(round(start_close * 10000) AS BIGINT) AS p_units,
         CAST(round(end_close * 10000) AS BIGINT) AS e_units,
         CAST(100000000 // CAST(round(start_close * 10000) AS BIGINT) AS BIGINT) AS base_shares
  FROM ends WHERE round(start_close * 10000) > 0),
alloc_left AS (SELECT *, 100000000 - base_shares * p_units AS leftover_units FROM alloc)
"""

WHOLE_SHARE_ALLOCATION_SQL = f"""
WITH {CLEAN_PRICES_CTE}, {_ALLOCATION_CTE}
SELECT requested_symbol,
       CAST(p_units / 10000 AS DECIMAL(38,4)) AS start_close,
       CAST(e_units / 10000 AS DECIMAL(38,4)) AS end_close,
       base_shares,
       CAST(leftover_units / 10000 AS DECIMAL(38,4)) AS leftover
FROM alloc_left
"""


def reinvest_sql(price_order: str) -> str:
    """Reference SQL prefix of a one-share-per-step reinvestment, ``ASC`` or ``DESC`` by price."""
    return f"""
WITH RECURSIVE {CLEAN_PRICES_CTE}, {_ALLOCATION_CTE},
ranked AS (
  SELECT *, row_number() OVER (ORDER BY p_units {price_order}, requested_symbol) AS rk
  FROM alloc_left),
buys(step, cash, rk) AS (
  SELECT 0, (SELECT CAST(coalesce(sum(leftover_units), 0) AS BIGINT) FROM alloc_left), CAST(0 AS BIGINT)
  UNION ALL
  SELECT b.step + 1, b.cash - r.p_units, r.rk
  FROM buys b JOIN ranked r ON r.rk = (
    SELECT coalesce(min(x.rk) FILTER (WHERE x.rk > b.rk AND x.p_units <= b.cash),
                    min(x.rk) FILTER (WHERE x.p_units <= b.cash))
    FROM ranked x)),
extra AS (
  SELECT r.requested_symbol, r.p_units, r.e_units, r.base_shares,
         CAST(count(b.step) AS BIGINT) AS extra_shares
  FROM ranked r LEFT JOIN buys b ON b.rk = r.rk AND b.step > 0
  GROUP BY ALL),
final_cash AS (SELECT cash FROM buys ORDER BY step DESC LIMIT 1)
"""


REINVEST_CHEAPEST_FIRST_SQL = (
    reinvest_sql("ASC")
    + """
SELECT requested_symbol, extra_shares,
       CAST((SELECT cash FROM final_cash) / 10000 AS DECIMAL(38,4)) AS cash_remaining
FROM extra
"""
)

REINVEST_EXPENSIVE_FIRST_SQL = (
    reinvest_sql("DESC")
    + """
SELECT requested_symbol, extra_shares,
       CAST((SELECT cash FROM final_cash) / 10000 AS DECIMAL(38,4)) AS cash_remaining
FROM extra
"""
)

PORTFOLIO_POSITIONS_SQL = (
    reinvest_sql("ASC").replace("WITH RECURSIVE ", f"WITH RECURSIVE {COMPANY_NAMES_CTE}, ", 1)
    + """
SELECT e.requested_symbol, n.company_name, base_shares, extra_shares,
       base_shares + extra_shares AS shares,
       CAST((base_shares + extra_shares) * p_units / 10000 AS DECIMAL(38,4)) AS invested,
       CAST((base_shares + extra_shares) * e_units / 10000 AS DECIMAL(38,4)) AS end_value
FROM extra e LEFT JOIN names n USING (requested_symbol)
"""
)


PORTFOLIO_DAILY_VALUE_SQL = (
    reinvest_sql("ASC")
    + """,
days AS (SELECT DISTINCT trade_date FROM clean),
held AS (
  SELECT requested_symbol, base_shares + extra_shares AS shares, p_units, start_date
  FROM extra JOIN (SELECT requested_symbol, min(trade_date) AS start_date FROM clean GROUP BY ALL) f
    USING (requested_symbol)),
valued AS (
  SELECT d.trade_date, h.shares, h.p_units,
         (SELECT CAST(round(arg_max(c.close_price, c.trade_date) * 10000) AS BIGINT) FROM clean c
          WHERE c.requested_symbol = h.requested_symbol AND c.trade_date <= d.trade_date) AS units
  FROM days d LEFT JOIN held h ON h.start_date <= d.trade_date)
SELECT trade_date, count(shares) AS tickers,
       CAST(coalesce(sum(shares * p_units), 0) / 10000 AS DECIMAL(38,4)) AS invested,
       CAST(coalesce(sum(shares * units), 0) / 10000 AS DECIMAL(38,4)) AS market_value
FROM valued GROUP BY trade_date
"""
)


def _per_list_sql(price_order: str) -> str:
    """Reference SQL of every list's portfolio totals, one share per step per list."""
    return f"""
WITH RECURSIVE {CLEAN_PRICES_CTE}, {_ALLOCATION_CTE},
lists AS (SELECT DISTINCT list_id FROM company_lists),
members AS (SELECT DISTINCT list_id, symbol AS requested_symbol FROM company_lists
            WHERE symbol IS NOT NULL),
held AS (SELECT m.list_id, a.* FROM members m JOIN alloc_left a USING (requested_symbol)),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY list_id
                               ORDER BY p_units {price_order}, requested_symbol) AS rk
  FROM held),
buys(list_id, step, cash, rk) AS (
  SELECT list_id, 0, CAST(sum(leftover_units) AS BIGINT), CAST(0 AS BIGINT)
  FROM held GROUP BY list_id
  UNION ALL
  SELECT b.list_id, b.step + 1, b.cash - r.p_units, r.rk
  FROM buys b JOIN ranked r ON r.list_id = b.list_id AND r.rk = (
    SELECT coalesce(min(x.rk) FILTER (WHERE x.rk > b.rk AND x.p_units <= b.cash),
                    min(x.rk) FILTER (WHERE x.p_units <= b.cash))
    FROM ranked x WHERE x.list_id = b.list_id)),
extra AS (
  SELECT r.list_id, r.p_units, r.e_units, r.base_shares + count(b.step) AS shares
  FROM ranked r LEFT JOIN buys b ON b.list_id = r.list_id AND b.rk = r.rk AND b.step > 0
  GROUP BY r.list_id, r.requested_symbol, r.p_units, r.e_units, r.base_shares),
totals AS (
  SELECT list_id, count(*) AS tickers, sum(shares) AS shares,
         sum(shares * p_units) AS invested, sum(shares * e_units) AS value
  FROM extra GROUP BY list_id),
final_cash AS (SELECT list_id, arg_max(cash, step) AS cash FROM buys GROUP BY list_id)
SELECT l.list_id,
       CAST(coalesce(t.tickers, 0) AS BIGINT) AS tickers,
       CAST(coalesce(t.shares, 0) AS BIGINT) AS total_shares,
       CAST(coalesce(t.invested, 0) / 10000 AS DECIMAL(38,4)) AS total_invested,
       CAST(coalesce(f.cash, 0) / 10000 AS DECIMAL(38,4)) AS cash_remaining,
       CAST(coalesce(t.value, 0) / 10000 AS DECIMAL(38,4)) AS end_value
FROM lists l LEFT JOIN totals t USING (list_id) LEFT JOIN final_cash f USING (list_id)
"""


PORTFOLIO_PER_LIST_SQL = _per_list_sql("ASC")

STRATEGY_COMPARISON_SQL = f"""
SELECT c.list_id, c.end_value AS cheapest_value, c.cash_remaining AS cheapest_cash,
       d.end_value AS dearest_value, d.cash_remaining AS dearest_cash
FROM ({_per_list_sql("ASC")}) c JOIN ({_per_list_sql("DESC")}) d USING (list_id)
"""
