"""Price ranges and alerts over several files, with a stop between, against plain computations."""

from __future__ import annotations

import datetime as dt
import json
import os
import random
import tempfile
from collections import defaultdict
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tickertape.jobs import streams
from tickertape.streaming import alerts, price_ranges
from tickertape.streaming.payloads import payload_stream

FIRST = dt.datetime(2025, 1, 6, tzinfo=dt.timezone.utc)


def body(bars: list[tuple[dt.date, float]]) -> str:
    millis = lambda day: int(dt.datetime(day.year, day.month, day.day, 5, tzinfo=dt.timezone.utc).timestamp() * 1000)
    return json.dumps({"results": [{"t": millis(day), "c": close} for day, close in bars]})


def made_up_landings(days: int) -> list[tuple[str, dt.datetime, list[tuple[dt.date, float]]]]:
    """Random walks that land twice a day with up to three days each, some of them late or ahead of their time."""
    r = random.Random(4)
    rows = []
    for symbol in ("A", "B", "C"):
        close = 100.0
        for hour in range(0, 24 * days, 12):
            close = round(max(0.01, close * r.choice([0.7, 0.9, 1.05, 1.2, 1.3])), 2)
            at = FIRST + dt.timedelta(hours=hour, microseconds=r.randrange(9))
            back = r.choice([0, 0, 0, 1, 5, 12, 40, -30]) if symbol == "B" else 0
            bars = [(at.date() - dt.timedelta(back + i), round(close + i, 2)) for i in range(r.randrange(4))]
            rows.append((symbol, at, bars))
    rows.sort(key=lambda row: row[1])
    # A much later landing closes all weeks before it.
    return rows + [("END", FIRST + dt.timedelta(days=days + 30), [(FIRST.date(), 1.0)])]


def run_in_parts(spark, rows, start) -> str:
    """Lands the rows in four files and runs the stream after the second and after the last."""
    work = tempfile.mkdtemp(prefix="tickertape-market-")
    os.makedirs(f"{work}/landed")
    cuts = [len(rows) * i // 4 for i in range(5)]
    for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
        # The second file repeats the last row of the first.
        part = rows[a - (i == 1) : b]
        table = pa.table({"symbol": [s for s, _, _ in part], "landed_at": pa.array([t for _, t, _ in part], pa.timestamp("us", "UTC")), "body": [body(x) for _, _, x in part]})
        pq.write_table(table, f"{work}/landed/{i}.parquet")
        os.utime(f"{work}/landed/{i}.parquet", (1_700_000_000 + i, 1_700_000_000 + i))
        if i % 2:
            for query in start(payload_stream(spark, f"{work}/landed", max_files_per_trigger=1), f"{work}/out", f"{work}/ck"):
                query.awaitTermination()
    return f"{work}/out"


def test_price_ranges(spark):
    rows = made_up_landings(60)
    out = run_in_parts(spark, rows, price_ranges.start_price_ranges)
    plain = defaultdict(lambda: ([], []))
    for symbol, at, bars in rows + [rows[len(rows) // 4 - 1]]:
        for day, close in bars:
            for back in range(7):
                start = day - dt.timedelta(back)
                late = at.replace(tzinfo=None) >= dt.datetime.combine(start, dt.time()) + dt.timedelta(10)
                plain[symbol, start][late].append(close)
    want = {key: (min(good, default=None), max(good, default=None), len(good), len(late)) for key, (good, late) in plain.items()}
    got = [tuple(x) for x in price_ranges.read_price_ranges(spark, out).collect()]
    found = {x[:2]: x[2:] for x in got}
    assert {k: (v, found.get(k)) for k, v in want.items() if found.get(k) != v} == {}
    assert len(got) == len(want)
    assert any(x[5] for x in got) and any(x[2] is None for x in got)


def test_alerts(spark):
    rows = made_up_landings(120)
    out = run_in_parts(spark, rows, lambda *args: [alerts.start_drawdown_alerts(*args)])
    want, state = [], {}
    for symbol, at, bars in rows:
        if not bars:
            continue
        day, close = max(bars)
        last, peak, alerted = state.get(symbol, (day, 0.0, True))
        if day < last:
            continue
        if close > peak:
            peak, alerted = close, False
        elif not alerted and Decimal(str(close)) * 10 <= Decimal(str(peak)) * 8:
            want.append((symbol, at.replace(tzinfo=None), day, close, peak))
            alerted = True
        state[symbol] = day, peak, alerted
    got = sorted((x["symbol"], x["alerted_at"], x["trade_date"], x["close_price"], x["peak_close"]) for x in alerts.read_alerts(spark, out).collect())
    assert got == sorted(want) and len(got) > 5


def test_falls_are_decided_on_decimal_numbers():
    close, peak = np.array([0.56, 0.57, 80.0, 80.01, 0.24]), np.array([0.7, 0.7, 100.0, 100.0, 0.3])
    assert alerts.is_fallen(close, peak).tolist() == [True, False, True, False, True]


@pytest.mark.parametrize("job, rows", [
    (streams.stream_drawdown_alerts, 1),
    (streams.stream_ingest_payloads, 2),
    (streams.stream_price_ranges, 7),
    (streams.stream_report_requests, 4),
    (streams.stream_weekly_closes, 2),
])
def test_stored_table_as_file_and_as_folder(spark, job, rows):
    """A table streams whether it is stored as one file or as a folder of part files."""
    # The later landing closes the weeks of the first one.
    landed = pa.array([FIRST, FIRST + dt.timedelta(30)], pa.timestamp("us", "UTC"))
    payloads = {"symbol": ["A", "A"], "landed_at": landed, "body": [body([(FIRST.date(), 2.0)]), body([(FIRST.date() + dt.timedelta(28), 1.0)])]}
    request = {"request_id": [1], "list_id": [1], "requested_at": pa.array([FIRST], pa.timestamp("us", "UTC"))}
    request |= {name: pa.array([None], kind) for name, kind in (("start_date", pa.string()), ("end_date", pa.string()), ("allocation_per_stock", pa.float64()), ("leftover_strategy", pa.string()))}
    prices = {"symbol": ["A"], "requested_symbol": ["A"], "trade_date": ["2025-01-03"], "close_price": ["2"]}
    lists = {"list_id": [1], "company_name": ["A Ltd"], "symbol": ["A"]}
    renames = {"old_symbol": ["X"], "new_symbol": ["Y"]}
    tables = {"bar_payloads": payloads, "report_requests": request, "price_history": prices, "company_lists": lists, "ticker_renames": renames}
    as_file, as_folder = tempfile.mkdtemp(prefix="tickertape-file-"), tempfile.mkdtemp(prefix="tickertape-folder-")
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), f"{as_file}/{name}.parquet")
        os.makedirs(f"{as_folder}/{name}.parquet")
        pq.write_table(pa.table(columns), f"{as_folder}/{name}.parquet/part-0.parquet")
    found = [sorted(map(str, job(spark, folder).collect())) for folder in (as_file, as_folder)]
    assert found[0] == found[1] and len(found[0]) == rows
