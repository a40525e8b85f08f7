"""Streaming jobs over the stored tables.

Each job streams one stored table as if its files had just landed, runs the
stream until everything available is processed, and returns the table the
stream keeps.  The checkpoints live under the job's output folder, so running
the job again resumes where it stopped instead of starting over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickertape.jobs.feed import USABLE_BARS_CTE
from tickertape.jobs.ingest import merged_prices
from tickertape.operators.joins import materialize
from tickertape.session import job_dir
from tickertape.sources.tables import read_table, stream_path
from tickertape.streaming import alerts, price_ranges
from tickertape.streaming import payloads as payload_streams
from tickertape.streaming import requests as request_streams


def _await(*queries) -> None:
    for query in queries:
        query.awaitTermination()


def stream_ingest_payloads(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Streams the landed payloads into the latest close per vendor ticker and day.

    One query parses each micro-batch once: rejected payloads go to
    ``<output_dir>/rejected_payloads``, the kept table lives under
    ``<output_dir>/latest_bars``.
    """
    output_dir = output_dir or job_dir(spark, "stream_ingest_payloads", data_dir)
    table_dir = f"{output_dir}/latest_bars"
    source = payload_streams.payload_stream(spark, stream_path(data_dir, "bar_payloads"))
    payload_streams.start_payload_ingest(
        source,
        f"{output_dir}/_checkpoints/ingest",
        latest_dir=table_dir,
        quarantine_dir=f"{output_dir}/rejected_payloads",
    ).awaitTermination()
    return payload_streams.read_latest_closes(spark, table_dir)


def stream_weekly_closes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Streams the landed payloads into each vendor ticker's weekly last close."""
    output_dir = output_dir or job_dir(spark, "stream_weekly_closes", data_dir)
    table_dir = f"{output_dir}/weekly_closes"
    source = payload_streams.payload_stream(spark, stream_path(data_dir, "bar_payloads"))
    payload_streams.start_payload_ingest(
        source, f"{output_dir}/_checkpoints/weekly", weekly_dir=table_dir
    ).awaitTermination()
    return payload_streams.read_weekly_closes(spark, table_dir)


def stream_report_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Streams the stored report requests and answers each once.

    Prices (cached history merged with the landed 2025 bars) and lists are
    materialised once and held fixed while the stream runs.
    """
    output_dir = output_dir or job_dir(spark, "stream_report_requests", data_dir)
    prices = materialize(merged_prices(spark, data_dir, output_dir))
    company_lists = materialize(read_table(spark, data_dir, "company_lists"))
    source = request_streams.request_stream(spark, stream_path(data_dir, "report_requests"))
    _await(
        request_streams.start_request_answers(
            source,
            company_lists,
            prices,
            f"{output_dir}/requests",
            f"{output_dir}/_checkpoints/requests",
        )
    )
    return request_streams.read_answers(spark, f"{output_dir}/requests")


def stream_price_ranges(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Streams the landed payloads into the price range of every sliding week, with late bars counted."""
    output_dir = output_dir or job_dir(spark, "stream_price_ranges", data_dir)
    source = payload_streams.payload_stream(spark, stream_path(data_dir, "bar_payloads"))
    _await(*price_ranges.start_price_ranges(source, f"{output_dir}/price_ranges", f"{output_dir}/_checkpoints"))
    return price_ranges.read_price_ranges(spark, f"{output_dir}/price_ranges")


def stream_drawdown_alerts(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Streams the landed payloads into one alert for each fall of a fifth below a ticker's peak."""
    output_dir = output_dir or job_dir(spark, "stream_drawdown_alerts", data_dir)
    source = payload_streams.payload_stream(spark, stream_path(data_dir, "bar_payloads"))
    _await(alerts.start_drawdown_alerts(source, f"{output_dir}/alerts", f"{output_dir}/_checkpoints"))
    return alerts.read_alerts(spark, f"{output_dir}/alerts")


# Reference SQL (DuckDB) stating what the jobs above return.

STREAM_PRICE_RANGES_SQL = f"""
WITH {USABLE_BARS_CTE},
placed AS (
  SELECT *, trade_date - CAST(unnest(range(7)) AS INTEGER) AS window_start FROM usable),
timed AS (SELECT *, landed_at < window_start + INTERVAL 10 DAYS AS in_time FROM placed)
SELECT symbol, window_start, min(close_price) FILTER (in_time) AS low_close, max(close_price) FILTER (in_time) AS high_close,
       count(*) FILTER (in_time) AS bars, count(*) FILTER (NOT in_time) AS late_bars
FROM timed GROUP BY symbol, window_start
"""
