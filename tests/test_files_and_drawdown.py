"""The report from two CSV files, strict payloads, linear reinvestment and drawdowns."""

from __future__ import annotations

import csv
import datetime as dt
import time

import pytest
from pyspark.sql import functions as F

from tickertape import jobs
from tickertape.operators import portfolio as pf
from tickertape.sources.payloads import latest_bars, parse_payloads


def test_report_from_csv_files(spark, tmp_path):
    name = 'Quoted "Q" \\ Works,\nsecond line'
    with open(tmp_path / "list.csv", "w", newline="", encoding="utf-8") as f:
        csv.writer(f).writerows([["note", "symbol", "company_name"], ["x", "0700", name], ["y", "", "No ticker"]])
    with open(tmp_path / "prices.csv", "w", newline="", encoding="utf-8") as f:
        csv.writer(f).writerows(
            [["close_price", "trade_date", "requested_symbol", "symbol"], ["10", "2025-01-06", "0700", "0700"], ["15", "2025-01-13", "0700", "0700"], ["", "2025-01-14", "0700", "0700"]]
        )
    files = [str(tmp_path / x) for x in ("list.csv", "prices.csv", "out")]
    rows = jobs.report_from_csv_files(spark, *files).collect()
    assert [(r.symbol, r.company_name, r.value) for r in rows if r.metric == "max_relative_gain"] == [("0700", name, 0.5)]
    assert len(rows) == 4


def test_strict_payloads(spark):
    """The bodies are made up: complete objects, and objects followed by other text."""
    bar = '{"results":[{"t":1735862399999,"c":2}]}'
    good = [bar, f" {bar}\n", '{"a":"}]} x"}', "{}"]
    bad = [bar + bar, f"{bar}\n{bar}", bar + " }", bar + "]} {}", bar + ",{}", bar + "} {}", f"[{bar}]", "{", "", "null"]
    at = dt.datetime(2025, 1, 3)
    rows = [(str(i), at, b) for i, b in enumerate(good + bad)]
    parsed = parse_payloads(spark.createDataFrame(rows, "symbol string, landed_at timestamp, body string")).collect()
    assert {int(r.symbol): r.reason for r in parsed} == {i: None if i < len(good) else "not_json" for i in range(len(rows))}


def test_a_time_outside_the_calendar_stops_nothing(spark):
    body = '{"results":[{"t":1735862399999000000,"c":2},{"t":1735862399999,"c":3}]}'
    rows = spark.createDataFrame([("A", dt.datetime(2025, 1, 3), body)], "symbol string, landed_at timestamp, body string")
    assert [(r.trade_date, r.close_price) for r in latest_bars(rows).collect()] == [(dt.date(2025, 1, 2), 3.0)]


@pytest.mark.parametrize("strategy", [pf.MAXIMIZE_UTILIZATION, pf.EXPENSIVE_FIRST])
def test_reinvestment_is_linear(spark, strategy):
    ends = spark.range(20_000).select(
        F.col("id").cast("string").alias("requested_symbol"), (F.col("id") % 900 + 7.5).alias("start_close"), F.lit(10.0).alias("end_close")
    )
    start = time.perf_counter()
    rows = pf.reinvest_positions(pf.whole_share_allocation(ends, 10_000.0), (), strategy).select("requested_symbol", "extra").collect()
    assert len(rows) == 20_000 and time.perf_counter() - start < 60
