"""Continuous ingestion of landed vendor payloads with Structured Streaming.

Landed payload files are read as a file stream.  Decoding is stateless; the
latest close per vendor ticker and day, and the weekly last close, are
streaming aggregations whose state lives in the query's checkpoint.  Both
keep ``max(struct(...))`` of monotone keys (landing time, then close; or
trade day, then landing time, then close), so a landing that arrives late
counts by its landing time and never replaces anything newer.

Each micro-batch emits the keys it changed (update mode) and ``foreachBatch``
writes them to ``<table>/updates/batch_id=<n>``, overwriting that batch's
folder, so a batch replayed after a failure writes the same files once.  The
current table is the latest update per key (:func:`read_latest_closes`,
:func:`read_weekly_closes`).  :func:`compact` writes the table as of a batch
to ``<table>/snapshots/upto=<n>``; readers then combine the newest snapshot
with the updates of later batches only.  Rejected payloads stream to a Parquet
file sink, which is exactly-once by its own log.  State is never expired: a
correction may land any number of days late.

:func:`start_payload_ingest` keeps the same tables with one stateless query:
each micro-batch is parsed once and writes its quarantine rows and its own
latest rows per key; since readers take the latest row per key over all
batches, the tables are the same.  The jobs use it.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickertape.functions.dates import week_start
from tickertape.functions.numbers import is_usable_close
from tickertape.schemas import BAR_PAYLOAD_SCHEMA
from tickertape.sources.payloads import bars_of, parse_payloads

UPDATES = "updates"
SNAPSHOTS = "snapshots"

# Key and kept value of each streaming table kept by this module.
LATEST_KEYS, LATEST_VALUE = ["symbol", "trade_date"], "latest"
WEEKLY_KEYS, WEEKLY_VALUE = ["symbol", "week_start"], "last"


def payload_stream(
    spark: SparkSession,
    source_dir: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A file stream of landed payload rows (Parquet) from ``source_dir``.

    ``file_glob`` keeps only matching file names, for a folder that holds
    other tables too.
    """
    reader = spark.readStream.schema(BAR_PAYLOAD_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def _usable_bars(payloads: DataFrame) -> DataFrame:
    return bars_of(parse_payloads(payloads)).where(is_usable_close(F.col("close_price")))


def _write_updates(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/{UPDATES}/batch_id={batch_id}")

    return write


def _start(
    frame: DataFrame, table_dir: str, checkpoint_dir: str, available_now: bool
) -> StreamingQuery:
    writer = (
        frame.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(_write_updates(table_dir))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_quarantine(
    payloads: DataFrame, quarantine_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Streams rejected payload rows (``symbol, landed_at, reason``) to Parquet."""
    rejected = (
        parse_payloads(payloads)
        .where(F.col("reason").isNotNull())
        .select("symbol", "landed_at", "reason")
    )
    writer = (
        rejected.writeStream.format("parquet")
        .outputMode("append")
        .option("path", quarantine_dir)
        .option("checkpointLocation", checkpoint_dir)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_latest_closes(
    payloads: DataFrame, table_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Keeps the latest landed close per vendor ticker and day under ``table_dir``."""
    latest = (
        _usable_bars(payloads)
        .groupBy("symbol", "trade_date")
        .agg(F.max(F.struct("landed_at", "close_price")).alias("latest"))
    )
    return _start(latest, table_dir, checkpoint_dir, available_now)


def start_weekly_closes(
    payloads: DataFrame, table_dir: str, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Keeps each vendor ticker's weekly last close under ``table_dir``.

    The week's row is the bar of its latest trading day, from that day's
    latest landing, so a late or corrected landing updates its week.
    """
    weekly = (
        _usable_bars(payloads)
        .withColumn("week_start", week_start(F.col("trade_date")))
        .groupBy("symbol", "week_start")
        .agg(F.max(F.struct("trade_date", "landed_at", "close_price")).alias("last"))
    )
    return _start(weekly, table_dir, checkpoint_dir, available_now)


def start_payload_ingest(
    payloads: DataFrame,
    checkpoint_dir: str,
    latest_dir: str | None = None,
    weekly_dir: str | None = None,
    quarantine_dir: str | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """One query that parses each micro-batch once and keeps every table given.

    For each batch, the rejected rows go to ``<quarantine_dir>/batch_id=<n>``
    and the batch's own latest close per ticker and day (and last close per
    ticker and week) to the tables' update folders.  Readers take the latest
    row per key over all batches, so this equals the stateful queries above
    without keeping streaming state, and the JSON is parsed once for all
    outputs.  Every write overwrites its batch's folder, so a replayed batch
    writes the same files once.
    """

    def ingest(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_payloads(batch).select("symbol", "landed_at", "reason", "bars").persist()
        try:
            if quarantine_dir:
                parsed.where(F.col("reason").isNotNull()).select(
                    "symbol", "landed_at", "reason"
                ).write.mode("overwrite").parquet(f"{quarantine_dir}/batch_id={batch_id}")
            usable = bars_of(parsed).where(is_usable_close(F.col("close_price")))
            if latest_dir:
                usable.groupBy(*LATEST_KEYS).agg(
                    F.max(F.struct("landed_at", "close_price")).alias(LATEST_VALUE)
                ).write.mode("overwrite").parquet(f"{latest_dir}/{UPDATES}/batch_id={batch_id}")
            if weekly_dir:
                usable.withColumn("week_start", week_start(F.col("trade_date"))).groupBy(
                    *WEEKLY_KEYS
                ).agg(
                    F.max(F.struct("trade_date", "landed_at", "close_price")).alias(WEEKLY_VALUE)
                ).write.mode("overwrite").parquet(f"{weekly_dir}/{UPDATES}/batch_id={batch_id}")
        finally:
            parsed.unpersist()

    writer = payloads.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(ingest)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_quarantine(spark: SparkSession, quarantine_dir: str) -> DataFrame:
    """Rejected rows written by :func:`start_payload_ingest`: ``symbol, landed_at, reason``."""
    return spark.read.parquet(quarantine_dir).select("symbol", "landed_at", "reason")


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).limit(0).collect()
        return True
    except AnalysisException as err:
        if err.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return False
        raise


def _current(spark: SparkSession, table_dir: str, keys: list[str], value: str) -> DataFrame:
    """The latest ``value`` per key: newest snapshot plus the updates after it."""
    updates = spark.read.parquet(f"{table_dir}/{UPDATES}")
    snapshots_path = f"{table_dir}/{SNAPSHOTS}"
    if _exists(spark, snapshots_path):
        snapshots = spark.read.parquet(snapshots_path)
        upto = snapshots.agg(F.max("upto")).first()[0]
        rows = (
            snapshots.where(F.col("upto") == upto)
            .select(*keys, value)
            .unionByName(updates.where(F.col("batch_id") > upto).select(*keys, value))
        )
    else:
        rows = updates.select(*keys, value)
    return rows.groupBy(*keys).agg(F.max(value).alias(value))


def compact(spark: SparkSession, table_dir: str, keys: list[str], value: str) -> int:
    """Writes the table as of its last batch to a new snapshot; returns that batch id.

    Earlier snapshots and updates are left in place; readers stop reading them.
    """
    updates = spark.read.parquet(f"{table_dir}/{UPDATES}")
    upto = updates.agg(F.max("batch_id")).first()[0]
    current = _current(spark, table_dir, keys, value)
    current.write.mode("overwrite").parquet(f"{table_dir}/{SNAPSHOTS}/upto={upto}")
    return int(upto)


def read_latest_closes(spark: SparkSession, table_dir: str) -> DataFrame:
    """The table kept by :func:`start_latest_closes`: ``symbol, trade_date, close_price, landed_at``."""
    return _current(spark, table_dir, LATEST_KEYS, LATEST_VALUE).select(
        "symbol",
        "trade_date",
        F.col("latest.close_price").alias("close_price"),
        F.col("latest.landed_at").alias("landed_at"),
    )


def read_weekly_closes(spark: SparkSession, table_dir: str) -> DataFrame:
    """The table kept by :func:`start_weekly_closes`: ``symbol, week_start, week_end, week_close``."""
    return _current(spark, table_dir, WEEKLY_KEYS, WEEKLY_VALUE).select(
        "symbol",
        "week_start",
        F.col("last.trade_date").alias("week_end"),
        F.col("last.close_price").alias("week_close"),
    )
