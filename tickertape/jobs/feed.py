"""Jobs on the price feed itself: outages and the history of corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickertape.jobs.ingest import PAYLOADS_CTE
from tickertape.operators import feed
from tickertape.sources.payloads import decode_daily_bars
from tickertape.sources.tables import read_table, spread


def _bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_daily_bars(spread(read_table(spark, data_dir, "bar_payloads")))


def feed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches in which each vendor ticker's prices kept landing, with the silence before each."""
    return feed.feed_sessions(_bars(spark, data_dir))


def close_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which close each vendor ticker had for a day, from when until when."""
    return feed.close_revisions(_bars(spark, data_dir))


# Reference SQL (DuckDB) stating what the jobs above return.

USABLE_BARS_CTE = f"""
{PAYLOADS_CTE},
usable AS (SELECT * FROM bars WHERE close_price > 0 AND NOT isnan(close_price) AND isfinite(close_price))
"""

FEED_SESSIONS_SQL = f"""
WITH {USABLE_BARS_CTE},
landings AS (SELECT DISTINCT symbol, landed_at FROM usable),
gaps AS (
  SELECT *, lag(landed_at) OVER (PARTITION BY symbol ORDER BY landed_at) AS before FROM landings),
marked AS (
  SELECT *, sum(CASE WHEN before IS NULL OR landed_at - before >= INTERVAL 168 HOURS THEN 1 ELSE 0 END)
              OVER (PARTITION BY symbol ORDER BY landed_at) AS session FROM gaps)
SELECT symbol, min(landed_at) AS session_start, max(landed_at) AS session_end, count(*) AS landings,
       (epoch_us(min(landed_at)) - epoch_us(min(before))) / 3600000000.0 AS silence_hours
FROM (SELECT symbol, session, landed_at,
             CASE WHEN row_number() OVER (PARTITION BY symbol, session ORDER BY landed_at) = 1 THEN before END AS before
      FROM marked) m
GROUP BY symbol, session
"""

CLOSE_REVISIONS_SQL = f"""
WITH {USABLE_BARS_CTE},
landed AS (
  SELECT symbol, trade_date, landed_at, max(close_price) AS close_price FROM usable GROUP BY ALL),
numbered AS (
  SELECT *, row_number() OVER day - row_number() OVER same AS stretch
  FROM landed
  WINDOW day AS (PARTITION BY symbol, trade_date ORDER BY landed_at),
         same AS (PARTITION BY symbol, trade_date, close_price ORDER BY landed_at)),
stretches AS (
  SELECT symbol, trade_date, close_price, min(landed_at) AS known_from, count(*) AS landings
  FROM numbered GROUP BY symbol, trade_date, close_price, stretch)
SELECT symbol, trade_date, close_price, known_from,
       lead(known_from) OVER (PARTITION BY symbol, trade_date ORDER BY known_from) AS known_until, landings
FROM stretches
"""
