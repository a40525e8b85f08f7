"""Payload decoding, renames, the price table and CSV round trips on built rows."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from tickertape.plans.ingest import build_price_table, upsert_prices
from tickertape.sources.company_lists import list_entries, read_company_list_csv
from tickertape.sources.csv_io import write_csv
from tickertape.sources.payloads import decode_daily_bars, latest_bars, validate_payloads
from tickertape.sources.prices import clean_prices, read_price_csv, write_prices
from tickertape.sources.renames import normalize_symbols

D = dt.date
T0 = dt.datetime(2025, 1, 2, 22, 0, 0)
T1 = dt.datetime(2025, 1, 3, 22, 0, 0)


def _payloads(spark, rows):
    return spark.createDataFrame(rows, "symbol string, landed_at timestamp, body string")


def _lists(spark, rows):
    return spark.createDataFrame(rows, "list_id bigint, company_name string, symbol string")


def _renames(spark, rows):
    return spark.createDataFrame(rows, "old_symbol string, new_symbol string")


# Vendor responses below are made up for the test, some deliberately broken.
GOOD = '{"ticker":"META","status":"OK","results":[{"v":1,"o":9,"c":10,"h":11,"l":8,"t":1735794000000}]}'
PRETTY = '{\n  "results": [\n    {"t": 1735862399999, "c": 12.5}\n  ]\n}\n'
BAD_ROWS = [
    ("TRUNC", '{"results":[{"t":1735794000000,'),
    ("ARRAY", '[{"t":1735794000000,"c":1}]'),
    ("TRAIL", '{"results":[]} extra'),
    ("NOC", '{"results":[{"t":1735794000000}]}'),
    ("STRC", '{"results":[{"t":1735794000000,"c":"10"}]}'),
    ("NULLC", '{"results":[{"t":1735794000000,"c":null}]}'),
    ("NOTARR", '{"results":{"t":1735794000000,"c":1}}'),
]


def test_validate_and_decode(spark):
    rows = [
        ("META", T0, GOOD),
        ("META", T0, GOOD),
        ("PRTY", T0, PRETTY),
        ("ERR", T0, '{"status":"ERROR","error":"boom"}'),
        ("EMPTY", T0, '{"status":"OK","resultsCount":0,"results":[]}'),
    ] + [(sym, T0, body) for sym, body in BAD_ROWS]
    payloads = _payloads(spark, rows)
    rejected = sorted((r.symbol, r.reason) for r in validate_payloads(payloads).collect())
    assert rejected == sorted(
        [("TRUNC", "not_json"), ("ARRAY", "not_json"), ("TRAIL", "not_json"),
         ("NOC", "bad_bar"), ("STRC", "bad_bar"), ("NULLC", "bad_bar"), ("NOTARR", "bad_bar")]
    )
    bars = sorted(tuple(r) for r in decode_daily_bars(payloads).collect())
    assert bars == [
        ("META", T0, D(2025, 1, 2), 10.0),
        ("META", T0, D(2025, 1, 2), 10.0),
        ("PRTY", T0, D(2025, 1, 2), 12.5),
    ]


def test_trade_date_ignores_session_zone(spark):
    payloads = _payloads(spark, [("Z", T0, PRETTY)])
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ["America/New_York", "Asia/Tokyo", "UTC"]:
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert decode_daily_bars(payloads).first().trade_date == D(2025, 1, 2)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_latest_landing_wins(spark):
    late = '{"results":[{"t":1735794000000,"c":11}]}'
    bad_close = '{"results":[{"t":1735880400000,"c":0}]}'
    rows = [
        ("META", T1, late),  # corrected close, landed later
        ("META", T0, GOOD),  # earlier landing arriving after it
        ("META", T0, '{"results":[{"t":1735794000000,"c":9}]}'),  # same landing, lower
        ("META", T1, bad_close),
    ]
    got = [tuple(r) for r in latest_bars(_payloads(spark, rows)).collect()]
    assert got == [("META", D(2025, 1, 2), 11.0, T1)]


def test_renames_take_one_hop(spark):
    lists = _lists(spark, [(1, "Meta", "FB"), (1, "Meta", "META"), (2, "X", "OLD"), (2, "Y", "fb")])
    renames = _renames(spark, [("FB", "META"), ("FB", "META"), ("OLD", "MID"), ("MID", "NEW")])
    got = dict(tuple(r) for r in normalize_symbols(lists, renames).collect())
    assert got == {"FB": "META", "META": "META", "OLD": "MID", "fb": "fb"}


def test_price_table_from_payloads(spark):
    lists = _lists(spark, [(1, "Meta", "FB"), (2, "Meta", "META"), (2, "Nobody", "NOPE")])
    renames = _renames(spark, [("FB", "META")])
    payloads = _payloads(
        spark,
        [
            ("META", T0, GOOD),
            ("OTHER", T0, GOOD.replace("META", "OTHER")),
            ("META", T0, '{"results":[{"t":1704153600000,"c":3}]}'),  # 2024: out of range
        ],
    )
    got = sorted(tuple(r) for r in build_price_table(payloads, lists, renames).collect())
    assert got == [("META", "FB", D(2025, 1, 2), 10.0), ("META", "META", D(2025, 1, 2), 10.0)]


def test_upsert_replaces_covered_days(spark):
    schema = "symbol string, requested_symbol string, trade_date date, close_price double"
    target = spark.createDataFrame(
        [("A", "A", D(2025, 1, 2), 5.0), ("A", "A", D(2025, 1, 3), 6.0)], schema
    )
    source = spark.createDataFrame([("A", "A", D(2025, 1, 3), 4.0)], schema)
    once = upsert_prices(target, source)
    twice = upsert_prices(once, source)
    want = [("A", "A", D(2025, 1, 2), 5.0), ("A", "A", D(2025, 1, 3), 4.0)]
    assert sorted(tuple(r) for r in once.collect()) == want
    assert sorted(tuple(r) for r in twice.collect()) == want


def test_csv_round_trips(spark):
    folder = tempfile.mkdtemp(prefix="tickertape-csv-")
    company_csv = os.path.join(folder, "companies.csv")
    with open(company_csv, "w", encoding="utf-8", newline="") as handle:
        handle.write('symbol,company_name\r\n0700,"Tencent, ""Holdings"" Ltd"\r\nABC ,Spaced\r\n')
    entries = list_entries(read_company_list_csv(spark, company_csv, list_id=7))
    got = sorted(tuple(r) for r in entries.collect())
    assert got == [(7, "0700", 'Tencent, "Holdings" Ltd'), (7, "ABC ", "Spaced")]

    prices = clean_prices(
        spark.createDataFrame(
            [("0700", "0700", "2025-01-02", "10"), (" X", "X ", "2025-01-03", "0.0001")],
            "symbol string, requested_symbol string, trade_date string, close_price string",
        )
    )
    path = os.path.join(folder, "prices")
    write_prices(prices, path)
    assert sorted(map(tuple, read_price_csv(spark, path).collect())) == sorted(
        map(tuple, prices.collect())
    )
    report_path = os.path.join(folder, "report")
    write_csv(entries.select("requested_symbol", "company_name"), report_path, single_file=True)
    part = [f for f in os.listdir(report_path) if f.startswith("part-")]
    text = open(os.path.join(report_path, part[0]), encoding="utf-8", newline="").read()
    assert '"Tencent, ""Holdings"" Ltd"' in text
    assert "\r\n" in text
