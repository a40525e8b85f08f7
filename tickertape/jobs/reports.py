"""Report jobs: the offline run, the download run, every list, every stored request."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tickertape.jobs.ingest import (
    BUILD_PRICE_TABLE_CTE,
    CLEAN_PRICES_CTE,
    COMPANY_NAMES_CTE,
    ingest_payloads,
    merged_prices,
)
from tickertape.jobs.metrics import ADJUSTED_PRICES_CTE, MONTHLY_CAGR_SQL, RELATIVE_GAIN_SQL, WORST_WEEKLY_RETURNS_SQL
from tickertape.jobs.portfolios import reinvest_sql
from tickertape.operators.corporate_actions import with_adjusted_closes
from tickertape.operators.joins import materialize
from tickertape.operators.portfolio import DEFAULT_ALLOCATION, MAXIMIZE_UTILIZATION
from tickertape.operators.returns import ticker_summary
from tickertape.operators.series import DateLike
from tickertape.plans import ingest as ingest_plan
from tickertape.plans import lists as per_list
from tickertape.plans import requests as per_request
from tickertape.plans import report as single
from tickertape.plans.report import metric_order, report
from tickertape.schemas import RESULT_COLUMNS, RESULT_SCHEMA
from tickertape.session import job_dir
from tickertape.sources.company_lists import (
    company_names,
    list_entries,
    member_rows,
    read_company_list_csv,
)
from tickertape.sources.csv_io import OWN_READ_OPTIONS, write_csv
from tickertape.sources.prices import (
    clean_prices,
    read_price_csv,
    read_written_prices,
    write_prices,
)
from tickertape.sources.tables import read_table


def read_results(spark: SparkSession, path: str) -> DataFrame:
    """A result CSV folder written by these jobs, read back with the result types.

    The folder is this library's own output, so its column order is known and
    the text schema is given instead of read from the header.
    """
    text = StructType([StructField(name, StringType()) for name in RESULT_COLUMNS])
    raw = spark.read.options(**OWN_READ_OPTIONS).schema(text).csv(path)
    return raw.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in RESULT_SCHEMA.fields]
    )


def _report_and_write(
    spark: SparkSession,
    prices: DataFrame,
    company_lists: DataFrame,
    path: str,
    allocation: float,
    strategy: str,
) -> DataFrame:
    results = report(ticker_summary(prices), company_names(company_lists), allocation, strategy)
    write_csv(results, path, single_file=True)
    return read_results(spark, path).orderBy(metric_order(F.col("metric")))


def report_from_cached_prices(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    allocation: float = DEFAULT_ALLOCATION,
    strategy: str = MAXIMIZE_UTILIZATION,
) -> DataFrame:
    """The offline run: all lists as one company list, the cached price file.

    Writes the four result rows to ``<output_dir>/results`` (a CSV folder
    with a header, replacing earlier output) and returns them as read back.
    """
    output_dir = output_dir or job_dir(spark, "report_from_cached_prices", data_dir)
    prices = clean_prices(read_table(spark, data_dir, "price_history"))
    return _report_and_write(
        spark,
        prices,
        read_table(spark, data_dir, "company_lists"),
        f"{output_dir}/results",
        allocation,
        strategy,
    )


def report_from_csv_files(
    spark: SparkSession,
    list_path: str,
    prices_path: str,
    output_dir: str,
    allocation: float = DEFAULT_ALLOCATION,
    strategy: str = MAXIMIZE_UTILIZATION,
    multi_line_prices: bool = False,
) -> DataFrame:
    """The everyday run on two CSV files: a company list and cached prices.

    Both have a header; columns are bound by name and read as text.  Names may
    hold line breaks, and so may tickers with ``multi_line_prices``, which reads each
    price file in one task.  Writes and returns results as
    :func:`report_from_cached_prices` does.
    """
    companies = read_company_list_csv(spark, list_path, multi_line=True)
    prices = read_price_csv(spark, prices_path, multi_line_prices)
    return _report_and_write(spark, prices, companies, f"{output_dir}/results", allocation, strategy)


def report_from_payloads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    allocation: float = DEFAULT_ALLOCATION,
    strategy: str = MAXIMIZE_UTILIZATION,
    start: DateLike = ingest_plan.DOWNLOAD_START,
    end: DateLike = ingest_plan.DOWNLOAD_END,
) -> DataFrame:
    """The download run: landed payloads to a price table, then the report.

    Rejected payloads go to ``<output_dir>/rejected_payloads``; the price
    table of ``[start, end]`` is written to ``<output_dir>/daily_prices`` (CSV) before the
    analysis, which then reads it back, so a rerun from the written table
    gives the same results.  Results go to ``<output_dir>/results``.
    """
    output_dir = output_dir or job_dir(spark, "report_from_payloads", data_dir)
    company_lists = read_table(spark, data_dir, "company_lists")
    latest = ingest_payloads(spark, data_dir, output_dir)
    table = ingest_plan.price_table_from_bars(
        latest, company_lists, read_table(spark, data_dir, "ticker_renames"), start, end
    )
    prices_path = f"{output_dir}/daily_prices"
    write_prices(table, prices_path)
    prices = read_written_prices(spark, prices_path)
    return _report_and_write(
        spark, prices, company_lists, f"{output_dir}/results", allocation, strategy
    )


def report_for_download_range(
    spark: SparkSession,
    data_dir: str,
    start: DateLike = "2025-04-02",
    end: DateLike = "2025-09-30",
    output_dir: str | None = None,
) -> DataFrame:
    """The download run of chosen days; the default covers the second and third quarter of 2025.

    Nothing outside the range counts: first closes and first weeks are those inside it.
    """
    output_dir = output_dir or job_dir(spark, f"report_for_download_range/{start}_{end}", data_dir)
    return report_from_payloads(spark, data_dir, output_dir, start=start, end=end)


def report_split_adjusted(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    allocation: float = DEFAULT_ALLOCATION,
    strategy: str = MAXIMIZE_UTILIZATION,
) -> DataFrame:
    """The offline run on split-adjusted closes, so that a split is no loss.

    Written and returned as by :func:`report_from_cached_prices`.
    """
    output_dir = output_dir or job_dir(spark, "report_split_adjusted", data_dir)
    prices = clean_prices(read_table(spark, data_dir, "price_history"))
    adjusted = with_adjusted_closes(prices, read_table(spark, data_dir, "corporate_actions"))
    company_lists = read_table(spark, data_dir, "company_lists")
    return _report_and_write(spark, adjusted, company_lists, f"{output_dir}/results", allocation, strategy)


def report_per_list(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """The four answers of every company list, on that list's tickers alone.

    Writes all lists' result rows, sorted by list, to ``<output_dir>/results``
    (Parquet, replacing earlier output) and returns them as read back.
    """
    output_dir = output_dir or job_dir(spark, "report_per_list", data_dir)
    prices = clean_prices(read_table(spark, data_dir, "price_history"))
    members = member_rows(read_table(spark, data_dir, "company_lists"))
    results = per_list.report_per_list(members, ticker_summary(prices))
    path = f"{output_dir}/results"
    # The aggregate leaves rows hash-partitioned by list; sorting inside each
    # partition keeps a list's rows together without another shuffle.
    results.sortWithinPartitions("list_id", "metric").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select("list_id", *RESULT_COLUMNS)


def report_per_list_strategies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """The four answers of every company list under both leftover strategies.

    Written and returned as by :func:`report_per_list`, keyed by ``list_id`` and
    ``leftover_strategy``; each list is gathered once.
    """
    output_dir = output_dir or job_dir(spark, "report_per_list_strategies", data_dir)
    prices = clean_prices(read_table(spark, data_dir, "price_history"))
    members = member_rows(read_table(spark, data_dir, "company_lists"))
    results = per_list.report_per_list_strategies(members, ticker_summary(prices))
    path = f"{output_dir}/results"
    results.sortWithinPartitions("list_id", "leftover_strategy").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select("list_id", "leftover_strategy", *RESULT_COLUMNS)


def validate_report_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored report requests the command line would refuse, with the first reason."""
    checked = per_request.checked_requests(
        read_table(spark, data_dir, "report_requests"),
        read_table(spark, data_dir, "company_lists"),
    )
    return per_request.rejected_requests(checked)


def answered_ids(spark: SparkSession, answers_path: str) -> DataFrame | None:
    """Request ids already answered under ``answers_path``, or None if nothing is."""
    try:
        return spark.read.parquet(answers_path).select("request_id").distinct()
    except AnalysisException as err:
        if err.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def answer_requests(
    spark: SparkSession,
    requests: DataFrame,
    company_lists: DataFrame,
    prices: DataFrame,
    answers_path: str,
    rejected_path: str,
    skip: DataFrame | None = None,
    mode: str = "append",
) -> None:
    """Answers ``requests`` not in ``skip`` and writes answers and rejections."""
    checked = per_request.checked_requests(requests, company_lists)
    per_request.rejected_requests(checked).write.mode("overwrite").parquet(rejected_path)
    accepted = per_request.accepted_requests(checked)
    if skip is not None:
        accepted = accepted.join(skip, "request_id", "left_anti")
    answers = per_request.report_per_request(accepted, list_entries(company_lists), prices)
    answers.write.mode(mode).parquet(answers_path)


def report_per_request(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Serves every stored report request once.

    Prices are the cached history merged with the landed 2025 bars.  Answers
    are appended to ``<output_dir>/answers`` (Parquet, keyed by request id and
    metric); a rerun skips requests already answered there.  Rejected
    requests go to ``<output_dir>/rejected_requests``.
    """
    output_dir = output_dir or job_dir(spark, "report_per_request", data_dir)
    answers_path = f"{output_dir}/answers"
    company_lists = read_table(spark, data_dir, "company_lists")
    prices = materialize(merged_prices(spark, data_dir, output_dir))
    answer_requests(
        spark,
        read_table(spark, data_dir, "report_requests"),
        company_lists,
        prices,
        answers_path,
        f"{output_dir}/rejected_requests",
        skip=answered_ids(spark, answers_path),
    )
    return spark.read.parquet(answers_path).select("request_id", *RESULT_COLUMNS)



def _cached(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    prices = clean_prices(read_table(spark, data_dir, "price_history"))
    names = company_names(read_table(spark, data_dir, "company_lists"))
    return prices, names


def max_relative_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """The result row of the highest relative gain over the cached prices."""
    return single.max_relative_gain(*_cached(spark, data_dir))


def max_monthly_cagr(spark: SparkSession, data_dir: str) -> DataFrame:
    """The result row of the highest January-to-June monthly CAGR over the cached prices."""
    return single.max_monthly_cagr(*_cached(spark, data_dir))


def max_weekly_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """The result row of the worst week-over-week return over the cached prices."""
    return single.max_weekly_drop(*_cached(spark, data_dir))


def equal_weight_portfolio(
    spark: SparkSession,
    data_dir: str,
    allocation: float = DEFAULT_ALLOCATION,
    strategy: str = MAXIMIZE_UTILIZATION,
) -> DataFrame:
    """The portfolio result row over every ticker with cached prices."""
    prices, _ = _cached(spark, data_dir)
    return single.equal_weight_portfolio(prices, allocation, strategy)


# Reference SQL (DuckDB) stating what the jobs above return.

VALIDATE_REPORT_REQUESTS_SQL = """
WITH requests AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id) AS copy
                 FROM report_requests) r WHERE copy = 1),
lists AS (SELECT DISTINCT list_id FROM company_lists),
typed AS (
  SELECT r.*, l.list_id IS NOT NULL AS known,
         CASE WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(start_date, '%Y-%m-%d') AS DATE) END AS s,
         CASE WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(end_date, '%Y-%m-%d') AS DATE) END AS e
  FROM requests r LEFT JOIN lists l ON r.list_id = l.list_id),
reasons AS (
  SELECT request_id, CASE
    WHEN NOT known THEN 'unknown_list'
    WHEN (start_date IS NOT NULL AND s IS NULL) OR (end_date IS NOT NULL AND e IS NULL)
      THEN 'bad_date'
    WHEN coalesce(s, DATE '2025-01-01') > coalesce(e, DATE '2025-12-31') THEN 'empty_range'
    WHEN allocation_per_stock IS NOT NULL AND (isnan(allocation_per_stock)
         OR allocation_per_stock < 0 OR NOT isfinite(allocation_per_stock))
      THEN 'bad_allocation'
    WHEN leftover_strategy IS NOT NULL
         AND leftover_strategy NOT IN ('maximize_utilization', 'expensive_first')
      THEN 'unknown_strategy'
  END AS reason FROM typed)
SELECT request_id, reason FROM reasons WHERE reason IS NOT NULL
"""


def _plain(value: str, places: int) -> str:
    """DuckDB text of ``value`` rounded to ``places``, zeros trimmed, one decimal kept."""
    text = f"CAST(CAST({value} AS DECIMAL(38,{places})) AS VARCHAR)"
    return f"regexp_replace(regexp_replace({text}, '0+$', ''), '[.]$', '.0')"


REPORT_FROM_CACHED_PRICES_SQL = (
    reinvest_sql("ASC").replace("WITH RECURSIVE ", f"WITH RECURSIVE {COMPANY_NAMES_CTE}, ", 1)
    + f""",
gains AS ({RELATIVE_GAIN_SQL}),
cagrs AS ({MONTHLY_CAGR_SQL}),
drops AS ({WORST_WEEKLY_RETURNS_SQL}),
totals AS (
  SELECT coalesce(sum((base_shares + extra_shares) * p_units), 0) AS invested,
         coalesce(sum((base_shares + extra_shares) * e_units), 0) AS value_units,
         coalesce(sum(base_shares + extra_shares), 0) AS shares,
         coalesce(string_agg(CASE WHEN extra_shares > 0
                                  THEN requested_symbol || ':' || extra_shares END, ';'
                             ORDER BY requested_symbol), 'none') AS buys
  FROM extra)
SELECT metric, symbol, company_name, value, start_date, end_date, details FROM (
  SELECT 1 AS ord, 'max_relative_gain' AS metric, requested_symbol AS symbol, company_name,
         round(relative_gain, 6) AS value, strftime(start_date, '%Y-%m-%d') AS start_date,
         strftime(end_date, '%Y-%m-%d') AS end_date,
         'start_close=' || {_plain("start_close", 4)} || ' | end_close=' || {_plain("end_close", 4)}
           AS details
  FROM (SELECT * FROM gains ORDER BY relative_gain DESC, requested_symbol LIMIT 1) g
  UNION ALL
  SELECT 2, 'equal_weight_portfolio_end_value', NULL, NULL,
         CAST(value_units AS DOUBLE) / 10000, NULL, NULL,
         'total_invested=' || {_plain("invested / 10000", 2)}
         || ' | cash_remaining=' || {_plain("(SELECT cash FROM final_cash) / 10000", 2)}
         || ' | total_shares=' || CAST(shares AS VARCHAR)
         || ' | extra_share_strategy=maximize_utilization | extra_share_buys=' || buys
  FROM totals
  UNION ALL
  SELECT 3, 'max_monthly_cagr_jan_to_jun', requested_symbol, company_name,
         round(monthly_cagr, 6), strftime(start_date, '%Y-%m-%d'), strftime(end_date, '%Y-%m-%d'),
         'start_close=' || {_plain("start_close", 4)} || ' | end_close=' || {_plain("end_close", 4)}
           || ' | months=6'
  FROM (SELECT * FROM cagrs ORDER BY monthly_cagr DESC, requested_symbol LIMIT 1) c
  UNION ALL
  SELECT 4, 'max_single_week_drop', requested_symbol, company_name,
         round(weekly_return, 6), strftime(week_start, '%Y-%m-%d'), strftime(week_end, '%Y-%m-%d'),
         'previous_week_close=' || {_plain("previous_week_close", 4)}
           || ' | week_close=' || {_plain("week_close", 4)}
  FROM drops WHERE rank = 1
) report ORDER BY ord
"""
)

REPORT_FROM_PAYLOADS_SQL = REPORT_FROM_CACHED_PRICES_SQL.replace(
    CLEAN_PRICES_CTE, BUILD_PRICE_TABLE_CTE
)

REPORT_FOR_DOWNLOAD_RANGE_SQL = REPORT_FROM_CACHED_PRICES_SQL.replace(
    CLEAN_PRICES_CTE,
    BUILD_PRICE_TABLE_CTE.replace("DATE '2025-01-01' AND DATE '2025-12-31'", "DATE '2025-04-02' AND DATE '2025-09-30'"),
)

REPORT_SPLIT_ADJUSTED_SQL = REPORT_FROM_CACHED_PRICES_SQL.replace(CLEAN_PRICES_CTE, ADJUSTED_PRICES_CTE)


def _one_metric(metric: str) -> str:
    return (
        "SELECT * FROM (" + REPORT_FROM_CACHED_PRICES_SQL + f") report WHERE metric = '{metric}'"
    )


MAX_RELATIVE_GAIN_SQL = _one_metric("max_relative_gain")
MAX_MONTHLY_CAGR_SQL = _one_metric("max_monthly_cagr_jan_to_jun")
MAX_WEEKLY_DROP_SQL = _one_metric("max_single_week_drop")
EQUAL_WEIGHT_PORTFOLIO_SQL = _one_metric("equal_weight_portfolio_end_value")
