"""Unusual text survives: empty tickers and names, line breaks, and JSON objects that repeat a key."""

from __future__ import annotations

import datetime as dt

from tickertape import jobs
from tickertape.sources.payloads import decode_daily_bars, validate_payloads

NOON = dt.datetime(2025, 3, 4, 12)
ODD_TICKERS = ["", "A\nB", "C\r\nD", ' "E" ', "F,G"]


def test_odd_tickers_and_names_through_csv(spark, tmp_path):
    """The price table and the result file keep every ticker and name as it is."""
    bars = '{"results": [{"t": 1741064400000, "c": %s}, {"t": 1741150800000, "c": %s}]}'
    payloads = [(s, NOON, bars % (10, 11 + i)) for i, s in enumerate(ODD_TICKERS)]
    spark.createDataFrame(payloads, "symbol string, landed_at timestamp, body string").write.parquet(f"{tmp_path}/bar_payloads.parquet")
    spark.createDataFrame([(1, "", s) for s in ODD_TICKERS] + [(1, None, "Z")], "list_id long, company_name string, symbol string").write.parquet(f"{tmp_path}/company_lists.parquet")
    spark.createDataFrame([("x", "y")], "old_symbol string, new_symbol string").write.parquet(f"{tmp_path}/ticker_renames.parquet")
    table = jobs.build_price_table(spark, str(tmp_path), f"{tmp_path}/out").collect()
    assert sorted((x["symbol"], x["requested_symbol"]) for x in table) == sorted((s, s) for s in ODD_TICKERS for _ in range(2))
    best = jobs.report_from_payloads(spark, str(tmp_path), f"{tmp_path}/report").where("metric = 'max_relative_gain'").first()
    assert (best["symbol"], best["company_name"]) == ("F,G", "")


def test_repeated_json_keys(spark):
    bodies = ['{"status": "OK", "status": "OK", "results": [{"t": 1741064400000, "c": 1, "c": 2}]}', '{"results": [], "results"}']
    payloads = spark.createDataFrame([(str(i), NOON, b) for i, b in enumerate(bodies)], "symbol string, landed_at timestamp, body string")
    assert [(x["symbol"], x["close_price"]) for x in decode_daily_bars(payloads).collect()] == [("0", 2.0)]
    assert [(x["symbol"], x["reason"]) for x in validate_payloads(payloads).collect()] == [("1", "not_json")]
