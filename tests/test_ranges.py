"""Per-range answers from lookups equal the answers on prices filtered to each range."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tickertape.operators.ranges import RANGE_KEYS, ranged_summary
from tickertape.operators.returns import ticker_summary
from tickertape.sources.prices import clean_prices
from tickertape.sources.tables import read_table

from conftest import data_dir, normalized

COLUMNS = [
    "start_date", "start_close", "end_date", "end_close", "relative_gain",
    "cagr_start_date", "cagr_start_close", "cagr_end_date", "cagr_end_close",
    "monthly_cagr", "worst_week",
]

# Ranges that start or end inside a week, cover one day, one week, nothing,
# a trading halt, the whole history, and the usual calendar year.
EDGE_RANGES = [
    ("2025-01-01", "2025-12-31"),
    ("2019-01-01", "2026-01-01"),
    ("2024-12-31", "2025-01-08"),
    ("2025-03-05", "2025-03-05"),
    ("2025-03-05", "2025-03-12"),
    ("2023-06-14", "2024-02-21"),
    ("2018-01-01", "2018-12-31"),
    ("2025-07-01", "2025-12-31"),
    ("2022-01-05", "2025-04-02"),
]


def _by_filtering(prices, ranges):
    """The summary of each range computed on the prices inside it."""
    inside = prices.join(ranges, "requested_symbol").where(
        F.col("trade_date").between(F.col("range_start"), F.col("range_end"))
    )
    keyed = inside.withColumn(
        "requested_symbol",
        F.concat_ws("|", "requested_symbol", F.col("range_start").cast("string"),
                    F.col("range_end").cast("string")),
    ).drop("range_start", "range_end")
    return ticker_summary(keyed).select("requested_symbol", *COLUMNS)


def test_ranged_summary_equals_filtering(spark):
    folder = data_dir("odd")
    prices = clean_prices(read_table(spark, folder, "price_history")).cache()
    tickers = prices.select("requested_symbol").distinct()
    edges = spark.createDataFrame(
        [(dt.date.fromisoformat(a), dt.date.fromisoformat(b)) for a, b in EDGE_RANGES],
        "range_start date, range_end date",
    )
    requested = (
        read_table(spark, folder, "report_requests")
        .select(
            F.try_to_date("start_date", "yyyy-MM-dd").alias("range_start"),
            F.try_to_date("end_date", "yyyy-MM-dd").alias("range_end"),
        )
        .where("range_start IS NOT NULL AND range_end IS NOT NULL AND range_start <= range_end")
    )
    ranges = tickers.crossJoin(edges.unionByName(requested).distinct())
    got = ranged_summary(prices, ranges).select(
        F.concat_ws("|", "requested_symbol", F.col("range_start").cast("string"),
                    F.col("range_end").cast("string")).alias("requested_symbol"),
        *COLUMNS,
    )
    want = _by_filtering(prices, ranges)
    got_rows = normalized(tuple(r) for r in got.collect())
    want_rows = normalized(tuple(r) for r in want.collect())
    assert len(got_rows) == len(want_rows)
    assert got_rows == want_rows
    assert got.select(*RANGE_KEYS[:1]).count() > 100
