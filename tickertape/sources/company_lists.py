"""Company lists (watchlists): entries per list and the company dimension.

Tickers are text exactly as typed: case, white space and leading zeros are
kept, so ``'abc'``, ``'ABC'`` and ``'ABC '`` are three tickers and ``0700``
stays ``0700``.  Columns bind by name, never by position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertape.sources.csv_io import read_text_csv


def member_rows(company_lists: DataFrame) -> DataFrame:
    """The rows of ``company_lists`` as stored, repeats too: ``list_id, requested_symbol, company_name``."""
    return company_lists.select(
        F.col("list_id").cast("long").alias("list_id"),
        F.col("symbol").cast("string").alias("requested_symbol"),
        F.col("company_name").cast("string").alias("company_name"),
    )


def one_per_member(rows: DataFrame) -> DataFrame:
    """One row per list and ticker of ``rows``, with the least name, gathered by list.

    Rows are shuffled by list alone, so that what is then done per list needs no
    further shuffle.
    """
    return (
        rows.repartition("list_id")
        .groupBy("list_id", "requested_symbol")
        .agg(F.min("company_name").alias("company_name"))
    )


def list_members(company_lists: DataFrame) -> DataFrame:
    """Like :func:`list_entries`, but a list's rows without a ticker stay as one
    member with a null ticker.

    Every list of the table therefore has at least one row, so per-list
    answers cover lists whose entries all lack a ticker; the null member joins
    no prices and takes no part in any answer.
    """
    return one_per_member(member_rows(company_lists))


def list_entries(company_lists: DataFrame) -> DataFrame:
    """One row per list and requested ticker: ``list_id, requested_symbol, company_name``.

    Rows without a ticker are dropped and repeated rows count once.  The name
    is the least non-null name the list gives the ticker, by code point order
    as stored (Spark compares strings by UTF-8 bytes, which is that order).
    """
    return (
        company_lists.select(
            F.col("list_id").cast("long").alias("list_id"),
            F.col("symbol").cast("string").alias("requested_symbol"),
            F.col("company_name").cast("string").alias("company_name"),
        )
        .where(F.col("requested_symbol").isNotNull())
        .groupBy("list_id", "requested_symbol")
        .agg(F.min("company_name").alias("company_name"))
    )


def company_names(company_lists: DataFrame) -> DataFrame:
    """One display name per requested ticker over all lists together.

    The least non-null name among every entry of the ticker; null if the
    ticker is only ever listed without a name.  A ticker in many lists is
    reduced map-side before the shuffle, so a very popular ticker costs one
    row per input partition.
    """
    return (
        company_lists.select(
            F.col("symbol").cast("string").alias("requested_symbol"),
            F.col("company_name").cast("string").alias("company_name"),
        )
        .where(F.col("requested_symbol").isNotNull())
        .groupBy("requested_symbol")
        .agg(F.min("company_name").alias("company_name"))
    )


def listed_symbols(company_lists: DataFrame) -> DataFrame:
    """Distinct non-null requested tickers of all lists: ``requested_symbol``."""
    return (
        company_lists.select(F.col("symbol").cast("string").alias("requested_symbol"))
        .where(F.col("requested_symbol").isNotNull())
        .distinct()
    )


def read_company_list_csv(
    spark: SparkSession, path: str, list_id: int | None = None, multi_line: bool = False
) -> DataFrame:
    """A company list CSV with a header, read as text and bound by column name.

    A file with a ``list_id`` column keeps it; a single-list file without one
    gets ``list_id`` (null when not given).  The result has the columns of the
    ``company_lists`` table and feeds :func:`list_entries` or
    :func:`company_names`.  ``multi_line`` allows names with line breaks.
    """
    raw = read_text_csv(spark, path, multi_line)
    list_col = (
        F.col("list_id").cast("long")
        if "list_id" in raw.columns
        else F.lit(list_id).cast("long")
    )
    return raw.select(
        list_col.alias("list_id"),
        F.col("company_name"),
        F.col("symbol"),
    )
