"""Stored report requests: validation and answering every request in one job.

A request names a company list, a date range, an allocation per ticker and a
leftover strategy; nulls mean the defaults (2025-01-01, 2025-12-31, 10000,
``maximize_utilization``).  A request is answered on the prices of its list's
tickers inside its range.  Ranges differ per request, so the per-ticker facts
come from :func:`~tickertape.operators.ranges.ranged_summary`, computed once
per distinct ``(ticker, range)``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertape.functions.dates import parse_iso_date
from tickertape.operators.joins import materialize_counted, skew_join
from tickertape.operators.portfolio import DEFAULT_ALLOCATION, MAXIMIZE_UTILIZATION, STRATEGIES
from tickertape.operators.ranges import RANGE_KEYS, RangeLookups, ranged_summary
from tickertape.plans.report import grouped_report

DEFAULT_START = dt.date(2025, 1, 1)
DEFAULT_END = dt.date(2025, 12, 31)

# List ids alone take some 20 bytes each, so this keeps a broadcast below 100 MB.
BROADCAST_LISTS = 3_000_000

REQUEST = "request_id"
GROUP_COLS = [REQUEST, "allocation_per_stock", "leftover_strategy"]


def checked_requests(report_requests: DataFrame, company_lists: DataFrame) -> DataFrame:
    """One row per request id with typed options and ``reason`` (null if accepted).

    Checks, first failure wins: ``unknown_list``, ``bad_date``,
    ``empty_range``, ``bad_allocation``, ``unknown_strategy``.
    """
    requests = report_requests.dropDuplicates([REQUEST])
    lists = company_lists.select("list_id").distinct().withColumn("_known", F.lit(True))
    start_text, end_text = F.col("start_date"), F.col("end_date")
    start = parse_iso_date(start_text)
    end = parse_iso_date(end_text)
    bad_date = (start_text.isNotNull() & start.isNull()) | (end_text.isNotNull() & end.isNull())
    range_start = F.coalesce(start, F.lit(DEFAULT_START))
    range_end = F.coalesce(end, F.lit(DEFAULT_END))
    allocation = F.col("allocation_per_stock")
    bad_allocation = allocation.isNotNull() & (
        F.isnan(allocation) | (allocation < 0) | (allocation == F.lit(float("inf")))
    )
    strategy = F.col("leftover_strategy")
    unknown_strategy = strategy.isNotNull() & ~strategy.isin(*STRATEGIES)
    reason = (
        F.when(F.col("_known").isNull(), F.lit("unknown_list"))
        .when(bad_date, F.lit("bad_date"))
        .when(range_start > range_end, F.lit("empty_range"))
        .when(bad_allocation, F.lit("bad_allocation"))
        .when(unknown_strategy, F.lit("unknown_strategy"))
    )
    return requests.join(lists, "list_id", "left").select(
        REQUEST,
        "list_id",
        "requested_at",
        reason.alias("reason"),
        range_start.alias("range_start"),
        range_end.alias("range_end"),
        F.coalesce(allocation, F.lit(DEFAULT_ALLOCATION)).alias("allocation_per_stock"),
        F.coalesce(strategy, F.lit(MAXIMIZE_UTILIZATION)).alias("leftover_strategy"),
    )


def rejected_requests(checked: DataFrame) -> DataFrame:
    """``request_id, reason`` of the rejected requests."""
    return checked.where(F.col("reason").isNotNull()).select(REQUEST, "reason")


def accepted_requests(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("reason").isNull()).drop("reason")


def requested_entries(accepted: DataFrame, entries: DataFrame) -> tuple[DataFrame, int]:
    """The ``entries`` of lists that ``accepted`` requests name, written once, and their number.

    Most lists are not asked for.  Their entries are left out before anything is shuffled.
    """
    asked, lists = materialize_counted(accepted.select("list_id").distinct())
    if lists <= BROADCAST_LISTS:
        asked = F.broadcast(asked)
    return materialize_counted(entries.join(asked, "list_id", "left_semi"))


def report_per_request(
    accepted: DataFrame,
    entries: DataFrame,
    prices: DataFrame | RangeLookups,
) -> DataFrame:
    """The four result rows of every accepted request, keyed by ``request_id``.

    ``accepted`` comes from :func:`accepted_requests`, ``entries`` from
    ``list_entries`` and ``prices`` is the clean price table or its lookup tables.
    """
    entries, entries_rows = requested_entries(accepted, entries)
    longest = int(entries.groupBy("list_id").count().agg(F.max("count")).first()[0] or 0)
    # A left join keeps a request whose list has no usable ticker: it still
    # gets its portfolio row, with zeros.  A list many requests name is split
    # over salt buckets by request id.
    members = skew_join(
        accepted, entries, ["list_id"], [REQUEST], how="left", dims_rows=entries_rows
    ).select(*GROUP_COLS, "range_start", "range_end", "requested_symbol", "company_name")
    ranges = members.where(F.col("requested_symbol").isNotNull()).select(*RANGE_KEYS)
    summary, summary_rows = materialize_counted(ranged_summary(prices, ranges))
    rows = skew_join(members, summary, RANGE_KEYS, [REQUEST], how="left", dims_rows=summary_rows)
    answered = grouped_report(
        rows,
        GROUP_COLS,
        allocation=F.col("allocation_per_stock"),
        strategy=F.col("leftover_strategy"),
        max_size=longest,
    )
    return answered.drop("allocation_per_stock", "leftover_strategy")
