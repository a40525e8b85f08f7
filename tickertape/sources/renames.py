"""Ticker renames: the vendor serves a renamed company under its new ticker."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertape.sources.company_lists import listed_symbols


def rename_map(ticker_renames: DataFrame) -> DataFrame:
    """Distinct ``old_symbol -> new_symbol`` pairs (copies of a rename count once)."""
    return (
        ticker_renames.select(
            F.col("old_symbol").cast("string").alias("old_symbol"),
            F.col("new_symbol").cast("string").alias("new_symbol"),
        )
        .where(F.col("old_symbol").isNotNull() & F.col("new_symbol").isNotNull())
        .groupBy("old_symbol")
        .agg(F.min("new_symbol").alias("new_symbol"))
    )


def normalize_requested(requested: DataFrame, ticker_renames: DataFrame) -> DataFrame:
    """Vendor ticker of each row of ``requested`` (a ``requested_symbol`` column).

    Adds ``symbol``: the new ticker of the rename whose old ticker equals the
    requested text exactly, else the requested ticker itself.  Exactly one hop
    is taken; a new ticker that was itself renamed later is not followed.
    """
    renames = rename_map(ticker_renames)
    return (
        requested.join(
            renames, requested["requested_symbol"] == renames["old_symbol"], "left"
        )
        .withColumn("symbol", F.coalesce(F.col("new_symbol"), F.col("requested_symbol")))
        .drop("old_symbol", "new_symbol")
    )


def normalize_symbols(company_lists: DataFrame, ticker_renames: DataFrame) -> DataFrame:
    """One row per listed ticker: ``requested_symbol, symbol`` (vendor ticker)."""
    return normalize_requested(listed_symbols(company_lists), ticker_renames).select(
        "requested_symbol", "symbol"
    )
