"""Schemas of the stored tables and of the result rows."""

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

COMPANY_LIST_SCHEMA = StructType(
    [
        StructField("list_id", LongType()),
        StructField("company_name", StringType()),
        StructField("symbol", StringType()),
    ]
)

TICKER_RENAME_SCHEMA = StructType(
    [StructField("old_symbol", StringType()), StructField("new_symbol", StringType())]
)

# Cached daily price file: every column is text until it is cleaned.
PRICE_TEXT_SCHEMA = StructType(
    [
        StructField("symbol", StringType()),
        StructField("requested_symbol", StringType()),
        StructField("trade_date", StringType()),
        StructField("close_price", StringType()),
    ]
)

BAR_PAYLOAD_SCHEMA = StructType(
    [
        StructField("symbol", StringType()),
        StructField("landed_at", TimestampType()),
        StructField("body", StringType()),
    ]
)

REPORT_REQUEST_SCHEMA = StructType(
    [
        StructField("request_id", LongType()),
        StructField("list_id", LongType()),
        StructField("requested_at", TimestampType()),
        StructField("start_date", StringType()),
        StructField("end_date", StringType()),
        StructField("allocation_per_stock", DoubleType()),
        StructField("leftover_strategy", StringType()),
    ]
)

# Decoding view of a payload body.  Bars are read as text so that a missing,
# null or non-numeric ``t`` or ``c`` can be told apart from a number.
PAYLOAD_ENVELOPE_SCHEMA = StructType(
    [StructField("results", StringType())]
)
PAYLOAD_BARS_SCHEMA = ArrayType(
    StructType([StructField("t", StringType()), StructField("c", StringType())])
)

RESULT_COLUMNS = [
    "metric",
    "symbol",
    "company_name",
    "value",
    "start_date",
    "end_date",
    "details",
]

RESULT_SCHEMA = StructType(
    [
        StructField("metric", StringType()),
        StructField("symbol", StringType()),
        StructField("company_name", StringType()),
        StructField("value", DoubleType()),
        StructField("start_date", StringType()),
        StructField("end_date", StringType()),
        StructField("details", StringType()),
    ]
)
