"""Price ranges of sliding weeks, published once each when they can no longer change.

A week starts on every day and closes ``CLOSES_AFTER`` days later, at 00:00 UTC.  Bars
that land before that are in time.  Since a bar lands on its trading day or
later, the weeks it is in time for are sliding windows over the landing time, so a
plain windowed aggregate with a watermark publishes each week after its deadline and
then forgets it.

Bars that landed too late, or before their week began, fall into no such window.
A second, stateless query counts them.  Both write one folder per micro-batch and
overwrite it when a batch is replayed, so a stop loses and doubles nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickertape.operators.feed import usable_bars
from tickertape.sources.payloads import decode_daily_bars

WEEK_DAYS = 7
CLOSES_AFTER = 10
PUBLISHED, OTHERS = "published", "others"
WEEK = ["symbol", "window_start"]
SECONDS_PER_DAY = 86_400


def _utc_day(at: Column) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(at) / SECONDS_PER_DAY).cast("int"))


def _range(in_time: Column) -> list[Column]:
    close = F.when(in_time, F.col("close_price"))
    return [
        F.min(close).alias("low_close"), F.max(close).alias("high_close"),
        F.count(close).alias("bars"), F.count(F.when(~in_time, F.lit(1))).alias("late_bars"),
    ]


def _start(rows: DataFrame, path: str, checkpoint_dir: str, available_now: bool, summarise=lambda batch: batch) -> StreamingQuery:
    def write(batch: DataFrame, batch_id: int) -> None:
        summarise(batch).write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    writer = rows.writeStream.outputMode("append").option("checkpointLocation", checkpoint_dir).foreachBatch(write)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def start_price_ranges(
    payloads: DataFrame, table_dir: str, checkpoint_dir: str, disorder: str = "1 day", available_now: bool = True
) -> list[StreamingQuery]:
    """Starts both queries that keep the price ranges of streamed ``payloads`` under ``table_dir``.

    ``disorder`` is how far payloads may arrive behind newer ones.  A week is
    published once a payload with bars has landed that much after its deadline; bars
    that arrive later still are dropped by the watermark and counted in the
    query's progress.
    """
    bars = usable_bars(decode_daily_bars(payloads.withWatermark("landed_at", disorder)))
    landed = F.window("landed_at", f"{CLOSES_AFTER} days", "1 day")
    weeks = (
        bars.withColumn("landed", landed).withColumn("window_start", _utc_day(F.col("landed.start")))
        .where(F.datediff("trade_date", "window_start").between(0, WEEK_DAYS - 1))
        .groupBy("symbol", "landed").agg(*_range(F.lit(True)))
        .select("symbol", _utc_day(F.col("landed.start")).alias("window_start"), "low_close", "high_close", "bars", "late_bars")
    )

    after = F.datediff(_utc_day(F.col("landed_at")), "window_start")
    others = (
        usable_bars(decode_daily_bars(payloads))
        .withColumn("window_start", F.explode(F.sequence(F.date_sub("trade_date", WEEK_DAYS - 1), F.col("trade_date"))))
        .withColumn("in_time", after < CLOSES_AFTER)
        .where(~after.between(0, CLOSES_AFTER - 1))
    )
    return [
        _start(weeks, f"{table_dir}/{PUBLISHED}", f"{checkpoint_dir}/{PUBLISHED}", available_now),
        _start(
            others, f"{table_dir}/{OTHERS}", f"{checkpoint_dir}/{OTHERS}", available_now,
            lambda batch: batch.groupBy(*WEEK).agg(*_range(F.col("in_time"))),
        ),
    ]


def read_price_ranges(spark: SparkSession, table_dir: str) -> DataFrame:
    """``symbol, window_start, low_close, high_close, bars, late_bars`` of every published week.

    A week that only late bars belong to has no range.
    """
    parts = [spark.read.parquet(f"{table_dir}/{name}").drop("batch_id") for name in (PUBLISHED, OTHERS)]
    return parts[0].unionByName(parts[1]).groupBy(*WEEK).agg(
        F.min("low_close").alias("low_close"), F.max("high_close").alias("high_close"),
        F.sum("bars").alias("bars"), F.sum("late_bars").alias("late_bars"),
    )
