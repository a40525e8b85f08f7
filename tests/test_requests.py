"""Report requests: validation reasons and per-request answers on built rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tickertape.operators.returns import ticker_summary
from tickertape.plans import requests as per_request
from tickertape.plans.report import report
from tickertape.sources.company_lists import company_names, list_entries
from tickertape.sources.prices import clean_prices

T = dt.datetime(2025, 3, 1, 12, 0, 0)


def _prices(spark):
    rows = []
    start = dt.date(2024, 11, 1)
    for i in range(0, 420, 1):
        day = start + dt.timedelta(days=i)
        if day.weekday() >= 5:
            continue
        rows.append(("AAA", "AAA", str(day), str(10 + (i % 37) * 0.25)))
        rows.append(("BBB", "BBB", str(day), str(200 - (i % 23) * 1.5)))
        if i % 3 == 0:
            rows.append(("CCC", "CCC", str(day), str(3.1 + (i % 11))))
    return clean_prices(
        spark.createDataFrame(
            rows, "symbol string, requested_symbol string, trade_date string, close_price string"
        )
    )


def _lists(spark):
    return spark.createDataFrame(
        [(1, "Alpha", "AAA"), (1, "Beta", "BBB"), (1, "Gamma", "CCC"),
         (2, "Alpha too", "AAA"), (3, "Nobody", "ZZZ")],
        "list_id bigint, company_name string, symbol string",
    )


REQUESTS = [
    (1, 1, "2025-01-01", "2025-12-31", 10000.0, "maximize_utilization"),
    (2, 1, "2025-02-05", "2025-05-14", 2500.0, "expensive_first"),
    (3, 2, None, None, None, None),
    (4, 3, "2025-01-01", "2025-12-31", 10000.0, "maximize_utilization"),
    (5, 1, "2024-11-06", "2024-11-06", 10000.0, None),
    (6, 9, "2025-01-01", "2025-12-31", 10000.0, "maximize_utilization"),
    (7, 1, "2025-02-30", None, 10000.0, "maximize_utilization"),
    (8, 1, "2025-09-30", "2025-03-31", 10000.0, "maximize_utilization"),
    (9, 1, "2025-01-01", None, -500.0, "maximize_utilization"),
    (10, 1, "2025-01-01", None, float("nan"), "maximize_utilization"),
    (11, 1, "2025-01-01", None, 10000.0, "Expensive_First"),
    (12, 1, "2025-01-01", None, 10000.0, ""),
    (1, 1, "2025-01-01", "2025-12-31", 10000.0, "maximize_utilization"),
]


def _requests(spark):
    return spark.createDataFrame(
        [(rid, lid, T, s, e, a, st) for rid, lid, s, e, a, st in REQUESTS],
        "request_id bigint, list_id bigint, requested_at timestamp, start_date string, "
        "end_date string, allocation_per_stock double, leftover_strategy string",
    )


def test_rejections(spark):
    checked = per_request.checked_requests(_requests(spark), _lists(spark))
    got = dict(tuple(r) for r in per_request.rejected_requests(checked).collect())
    assert got == {
        6: "unknown_list",
        7: "bad_date",
        8: "empty_range",
        9: "bad_allocation",
        10: "bad_allocation",
        11: "unknown_strategy",
        12: "unknown_strategy",
    }


def test_huge_allocation_is_answered_beside_a_usual_one(spark):
    """Each ticker gets 1e15: more 0.0001 units than a long holds."""
    prices = clean_prices(
        spark.createDataFrame(
            [("AAA", "AAA", "2025-01-02", "8.0"), ("AAA", "AAA", "2025-03-03", "16.0")],
            "symbol string, requested_symbol string, trade_date string, close_price string",
        )
    )
    requests = spark.createDataFrame(
        [(1, 2, T, None, None, 1e15, None), (2, 2, T, None, None, 100.0, None)], _requests(spark).schema
    )
    lists = _lists(spark)
    accepted = per_request.accepted_requests(per_request.checked_requests(requests, lists))
    answers = per_request.report_per_request(accepted, list_entries(lists), prices)
    values = answers.where("metric = 'equal_weight_portfolio_end_value'").select("request_id", "value")
    assert dict(map(tuple, values.collect())) == {1: 2e15, 2: 192.0}


def test_each_request_equals_its_own_report(spark):
    prices = _prices(spark).cache()
    lists = _lists(spark)
    checked = per_request.checked_requests(_requests(spark), lists)
    accepted = per_request.accepted_requests(checked)
    answers = per_request.report_per_request(accepted, list_entries(lists), prices).cache()
    assert answers.groupBy("request_id", "metric").count().where("count > 1").count() == 0
    for r in accepted.collect():
        members = lists.where(F.col("list_id") == r.list_id)
        inside = prices.join(
            members.select(F.col("symbol").alias("requested_symbol")).distinct(),
            "requested_symbol",
        ).where(F.col("trade_date").between(F.lit(r.range_start), F.lit(r.range_end)))
        want = report(
            ticker_summary(inside),
            company_names(members),
            r.allocation_per_stock,
            r.leftover_strategy,
        ).collect()
        got = (
            answers.where(F.col("request_id") == r.request_id)
            .drop("request_id")
            .collect()
        )
        assert sorted(map(tuple, got), key=str) == sorted(map(tuple, want), key=str), r


def test_entries_of_lists_nobody_asked_for_are_left_out(spark):
    """They go before entries are shuffled to drop repeats."""
    lists = spark.createDataFrame([(k, "A Ltd", "A") for k in (1, 1, 2, 3, 4)], "list_id long, company_name string, symbol string")
    accepted = spark.createDataFrame([(7, 1), (8, 1), (9, 3)], "request_id long, list_id long")
    entries, rows = per_request.requested_entries(accepted, list_entries(lists))
    assert rows == 2 and sorted(r.list_id for r in entries.collect()) == [1, 3]
    plan = list_entries(lists).join(F.broadcast(accepted), "list_id", "left_semi")._jdf.queryExecution().optimizedPlan().toString()
    # A plan names its last step first.
    assert plan.index("Aggregate") < plan.index("Join LeftSemi")
