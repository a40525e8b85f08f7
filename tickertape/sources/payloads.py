"""Landed vendor responses: validation, bar decoding and the latest bar per day.

A landed row holds the vendor ticker the request was for, when the response
landed, and the JSON body.  A body is accepted when it is one complete JSON
object whose ``results`` field, if present, is an array of bars that each
carry a numeric ``t`` (epoch milliseconds) and ``c`` (close).  Rejected rows
go to a quarantine with their reason instead of stopping the run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertape.functions.dates import epoch_millis_to_date
from tickertape.functions.numbers import is_usable_close

ALLOW_REPEATED_KEYS = "spark.sql.variant.allowDuplicateKeys"

REASON_NOT_JSON = "not_json"
REASON_BAD_BAR = "bad_bar"

# Variant type names of JSON numbers.
NUMERIC_VARIANT_TYPE = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(.*\))$"


def _is_number(field: str) -> str:
    return (
        f"coalesce(schema_of_variant(variant_get(bar, '$.{field}')) "
        f"rlike '{NUMERIC_VARIANT_TYPE}', false)"
    )


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """Landed rows with ``reason`` (null when accepted) and decoded ``bars``.

    ``bars`` is an array of ``struct<t: double, c: double>``; it is empty for
    a body without ``results`` or with an empty array, and null for a
    rejected body.  The JSON text is parsed once, on the executors.  Of a repeated
    key the last value counts; the session is set to allow that.
    """
    payloads.sparkSession.conf.set(ALLOW_REPEATED_KEYS, "true")
    # The parser ignores text after a complete value.  Inside an array that text
    # becomes a second element or an error, unless it closes the array itself;
    # no text can close both the array and the object of the second check.
    body = F.col("body")
    parsed = payloads.withColumn(
        "_docs",
        F.try_variant_get(
            F.try_parse_json(F.concat(F.lit('{"d":['), body, F.lit("]}"))), "$.d", "array<variant>"
        ),
    ).withColumn("_doc", F.expr("get(_docs, 0)"))
    closes_early = body.rlike(r"\}\s*\]\s*\}\s*\S")
    whole = F.try_parse_json(F.concat(F.lit('{"d":'), body, F.lit("}"))).isNotNull()
    is_object = F.coalesce(
        body.rlike(r"^\s*\{") & (F.size("_docs") == 1) & (~closes_early | whole), F.lit(False)
    )
    # Each lookup into the document runs once per row.
    looked = parsed.withColumn(
        "_has_results", F.expr("variant_get(_doc, '$.results')").isNotNull()
    ).withColumn("_results", F.expr("try_variant_get(_doc, '$.results', 'array<variant>')"))
    bars_ok = F.expr(
        f"forall(_results, bar -> {_is_number('t')} and {_is_number('c')})"
    )
    reason = (
        F.when(~is_object, F.lit(REASON_NOT_JSON))
        .when(~F.col("_has_results"), F.lit(None).cast("string"))
        .when(F.col("_results").isNull() | ~bars_ok, F.lit(REASON_BAD_BAR))
    )
    bars = F.expr(
        "transform(coalesce(_results, array()), bar -> named_struct("
        "'t', variant_get(bar, '$.t', 'double'), "
        "'c', variant_get(bar, '$.c', 'double')))"
    )
    return (
        looked.withColumn("reason", reason)
        .withColumn("bars", F.when(F.col("reason").isNull(), bars))
        .drop("_docs", "_doc", "_has_results", "_results")
    )


def validate_payloads(payloads: DataFrame) -> DataFrame:
    """Rejected landed rows: ``symbol, landed_at, reason``; repeats stay repeated."""
    return (
        parse_payloads(payloads)
        .where(F.col("reason").isNotNull())
        .select("symbol", "landed_at", "reason")
    )


def bars_of(parsed: DataFrame) -> DataFrame:
    """One row per bar of the accepted rows of :func:`parse_payloads`."""
    return (
        parsed.where(F.col("reason").isNull())
        .select("symbol", "landed_at", F.explode("bars").alias("bar"))
        .select(
            "symbol",
            "landed_at",
            epoch_millis_to_date(F.col("bar.t")).alias("trade_date"),
            F.col("bar.c").alias("close_price"),
        )
    )


def decode_daily_bars(payloads: DataFrame) -> DataFrame:
    """Every bar of every accepted landed row: ``symbol, landed_at, trade_date, close_price``.

    Nothing is deduplicated and closes are not filtered here.
    """
    return bars_of(parse_payloads(payloads))


def latest_of_bars(bars: DataFrame) -> DataFrame:
    """One close per vendor ticker and day from decoded bars.

    Unusable closes are dropped; then the bar of the latest ``landed_at``
    wins, the highest close among bars of that same landing.  Landing time,
    not arrival order, decides, so a late-arriving older landing replaces
    nothing newer.  The aggregate is partial, so a ticker polled all day is
    reduced on the map side first.
    """
    latest = F.max(F.struct("landed_at", "close_price"))
    return (
        bars.where(is_usable_close(F.col("close_price")) & F.col("trade_date").isNotNull())
        .groupBy("symbol", "trade_date")
        .agg(latest.alias("latest"))
        .select(
            "symbol",
            "trade_date",
            F.col("latest.close_price").alias("close_price"),
            F.col("latest.landed_at").alias("landed_at"),
        )
    )


def latest_bars(payloads: DataFrame) -> DataFrame:
    """``symbol, trade_date, close_price, landed_at``: the latest landed close per day."""
    return latest_of_bars(decode_daily_bars(payloads))
