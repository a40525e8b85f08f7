"""Streaming jobs end equal to the batch jobs, across several files and a restart."""

from __future__ import annotations

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tickertape.plans import requests as per_request
from tickertape.sources.company_lists import list_entries
from tickertape.sources.payloads import latest_bars, validate_payloads
from tickertape.sources.prices import clean_prices
from tickertape.sources.tables import read_table, table_path
from tickertape.streaming import payloads as payload_streams
from tickertape.streaming import requests as request_streams

from conftest import data_dir, normalized

CHUNKS = 4


def _chunks(name: str, folder: str) -> list[pa.Table]:
    table = pq.read_table(table_path(folder, name))
    size = -(-table.num_rows // CHUNKS)
    return [table.slice(i * size, size) for i in range(CHUNKS)]


def _land(chunk: pa.Table, source: str, index: int) -> None:
    pq.write_table(chunk, os.path.join(source, f"landing-{index:03d}.parquet"))


def _rows(df):
    return normalized(tuple(r) for r in df.collect())


def test_stream_ingest_equals_batch_after_restart(spark):
    folder = data_dir("odd")
    work = tempfile.mkdtemp(prefix="tickertape-stream-")
    source = os.path.join(work, "landed")
    os.makedirs(source)
    chunks = _chunks("bar_payloads", folder)
    # The second chunk lands last: its landings arrive after newer ones.
    order = [0, 2, 1, 3]
    for i in order[:3]:
        _land(chunks[i], source, i)

    def run():
        stream = payload_streams.payload_stream(spark, source, max_files_per_trigger=1)
        for query in [
            payload_streams.start_latest_closes(stream, f"{work}/latest", f"{work}/ck/latest"),
            payload_streams.start_weekly_closes(stream, f"{work}/weekly", f"{work}/ck/weekly"),
            payload_streams.start_quarantine(stream, f"{work}/rejected", f"{work}/ck/rejected"),
        ]:
            query.awaitTermination()

    run()
    landed = spark.read.parquet(source)
    assert _rows(payload_streams.read_latest_closes(spark, f"{work}/latest")) == _rows(
        latest_bars(landed)
    )
    payload_streams.compact(
        spark, f"{work}/latest", payload_streams.LATEST_KEYS, payload_streams.LATEST_VALUE
    )
    _land(chunks[order[3]], source, order[3])
    run()  # resumes from the checkpoints and reads only the new file
    whole = read_table(spark, folder, "bar_payloads")
    latest = latest_bars(whole)
    assert _rows(payload_streams.read_latest_closes(spark, f"{work}/latest")) == _rows(latest)
    assert _rows(spark.read.parquet(f"{work}/rejected")) == _rows(validate_payloads(whole))
    weekly_batch = (
        latest.withColumn("week_start", F.trunc("trade_date", "week"))
        .groupBy("symbol", "week_start")
        .agg(F.max("trade_date").alias("week_end"),
             F.max_by("close_price", "trade_date").alias("week_close"))
    )
    assert _rows(payload_streams.read_weekly_closes(spark, f"{work}/weekly")) == _rows(
        weekly_batch
    )


def test_stream_requests_answers_each_once(spark):
    folder = data_dir("odd")
    work = tempfile.mkdtemp(prefix="tickertape-requests-")
    source = os.path.join(work, "requests")
    os.makedirs(source)
    chunks = _chunks("report_requests", folder)
    company_lists = read_table(spark, folder, "company_lists")
    prices = clean_prices(read_table(spark, folder, "price_history"))

    def run():
        stream = request_streams.request_stream(spark, source, max_files_per_trigger=2)
        request_streams.start_request_answers(
            stream, company_lists, prices, f"{work}/out", f"{work}/ck"
        ).awaitTermination()

    for i, chunk in enumerate(chunks[:2]):
        _land(chunk, source, i)
    run()
    # After the stop, the rest lands, and one request of the first half is
    # delivered again; the restarted query must not answer it twice.
    for i, chunk in enumerate(chunks[2:], start=2):
        _land(chunk, source, i)
    _land(chunks[0].slice(0, 1), source, 99)
    run()
    answers = request_streams.read_answers(spark, f"{work}/out")
    per_metric = answers.groupBy("request_id", "metric").count()
    assert per_metric.where("count > 1").count() == 0
    checked = per_request.checked_requests(read_table(spark, folder, "report_requests"),
                                           company_lists)
    batch = per_request.report_per_request(
        per_request.accepted_requests(checked), list_entries(company_lists), prices
    )
    assert _rows(answers.select(*batch.columns)) == _rows(batch)


def test_single_pass_ingest_equals_batch_after_restart(spark):
    folder = data_dir("odd")
    work = tempfile.mkdtemp(prefix="tickertape-ingest-")
    source = os.path.join(work, "landed")
    os.makedirs(source)
    chunks = _chunks("bar_payloads", folder)
    order = [3, 0, 2, 1]

    def run():
        stream = payload_streams.payload_stream(spark, source, max_files_per_trigger=1)
        payload_streams.start_payload_ingest(
            stream, f"{work}/ck", latest_dir=f"{work}/latest", weekly_dir=f"{work}/weekly",
            quarantine_dir=f"{work}/rejected",
        ).awaitTermination()

    for i in order[:2]:
        _land(chunks[i], source, i)
    run()
    for i in order[2:]:
        _land(chunks[i], source, i)
    run()
    whole = read_table(spark, folder, "bar_payloads")
    latest = latest_bars(whole)
    assert _rows(payload_streams.read_latest_closes(spark, f"{work}/latest")) == _rows(latest)
    assert _rows(payload_streams.read_quarantine(spark, f"{work}/rejected")) == _rows(
        validate_payloads(whole)
    )
    weekly_batch = (
        latest.withColumn("week_start", F.trunc("trade_date", "week"))
        .groupBy("symbol", "week_start")
        .agg(F.max("trade_date").alias("week_end"),
             F.max_by("close_price", "trade_date").alias("week_close"))
    )
    assert _rows(payload_streams.read_weekly_closes(spark, f"{work}/weekly")) == _rows(
        weekly_batch
    )
