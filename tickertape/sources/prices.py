"""The daily price table: cleaning cached text rows, and the price CSV sink.

Clean prices have one row per requested ticker and trading day with the
columns ``symbol, requested_symbol, trade_date (date), close_price (double)``.
Every metric runs on this table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertape.functions.dates import parse_iso_date
from tickertape.functions.numbers import is_usable_close, parse_decimal_text
from tickertape.schemas import PRICE_TEXT_SCHEMA
from tickertape.sources.csv_io import OWN_READ_OPTIONS, read_text_csv, write_csv

PRICE_COLUMNS = ["symbol", "requested_symbol", "trade_date", "close_price"]


def typed_price_rows(raw_prices: DataFrame) -> DataFrame:
    """Price rows typed from text, unusable rows dropped, duplicates kept.

    A row is dropped when the requested ticker is null, the date is not
    ``YYYY-MM-DD`` naming a real day, or the close is not plain decimal text
    of a finite number above zero.
    """
    typed = raw_prices.select(
        F.col("symbol").cast("string").alias("symbol"),
        F.col("requested_symbol").cast("string").alias("requested_symbol"),
        parse_iso_date(F.col("trade_date").cast("string")).alias("trade_date"),
        parse_decimal_text(F.col("close_price").cast("string")).alias("close_price"),
    )
    return typed.where(
        F.col("requested_symbol").isNotNull()
        & F.col("trade_date").isNotNull()
        & is_usable_close(F.col("close_price"))
    )


def one_close_per_day(prices: DataFrame) -> DataFrame:
    """One row per ``(requested_symbol, trade_date)``: the highest close wins.

    Among rows with that close, the least vendor ticker is kept.  Typed rows
    go in; the aggregate is partial before the shuffle.
    """
    best = F.min(
        F.struct(
            (-F.col("close_price")).alias("neg_close"),
            F.col("symbol").alias("symbol"),
        )
    )
    return (
        prices.groupBy("requested_symbol", "trade_date")
        .agg(best.alias("best"))
        .select(
            F.col("best.symbol").alias("symbol"),
            "requested_symbol",
            "trade_date",
            (-F.col("best.neg_close")).alias("close_price"),
        )
    )


def clean_prices(raw_prices: DataFrame) -> DataFrame:
    """Clean daily prices from text price rows (stored table or CSV)."""
    return one_close_per_day(typed_price_rows(raw_prices))


def read_price_csv(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Clean prices from a price CSV file or folder, read as text by header name.

    ``multi_line`` allows tickers with line breaks; each file is then read in one task.
    """
    raw = read_text_csv(spark, path, multi_line)
    return clean_prices(raw.select(*PRICE_COLUMNS))


def read_written_prices(spark: SparkSession, path: str) -> DataFrame:
    """Clean prices from a folder written by :func:`write_prices`.

    The folder is this library's own output, so its columns are known and no
    pass over the header is needed; other CSVs go through :func:`read_price_csv`.
    Tickers may hold line breaks, so every part file is read in one task.
    """
    raw = spark.read.options(**OWN_READ_OPTIONS).schema(PRICE_TEXT_SCHEMA).csv(path)
    return clean_prices(raw)


def write_prices(prices: DataFrame, path: str) -> None:
    """Overwrite ``path`` with a four-column price CSV folder.

    Dates print as ``yyyy-MM-dd``; closes print as Spark prints doubles and
    read back to the same value.
    """
    write_csv(
        prices.select(
            "symbol",
            "requested_symbol",
            F.date_format("trade_date", "yyyy-MM-dd").alias("trade_date"),
            F.col("close_price").cast("string").alias("close_price"),
        ),
        path,
    )
