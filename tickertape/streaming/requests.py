"""Answering report requests continuously as they arrive.

Requests are read as a file stream; the price table and the company lists
are held fixed (materialised once before the stream starts).  A streaming
``dropDuplicates`` on the request id lets each id through once, in the first
micro-batch that sees it; its state (the ids seen) lives in the query's
checkpoint.  Each micro-batch checks its requests, answers the accepted ones
and writes them to ``answers/batch_id=<n>``; the rejections go to
``rejected/batch_id=<n>``.  Both folders are overwritten when a batch is
replayed, and a replayed batch sees the same ids, so a restart after a stop
neither loses nor doubles an answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickertape.operators.joins import materialize
from tickertape.operators.ranges import materialized_lookups
from tickertape.plans import requests as per_request
from tickertape.schemas import REPORT_REQUEST_SCHEMA
from tickertape.sources.company_lists import list_entries

ANSWERS = "answers"
REJECTED = "rejected"


def request_stream(
    spark: SparkSession,
    source_dir: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A file stream of report request rows (Parquet) from ``source_dir``."""
    reader = spark.readStream.schema(REPORT_REQUEST_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def start_request_answers(
    requests: DataFrame,
    company_lists: DataFrame,
    prices: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Starts answering streamed ``requests`` into ``out_dir``.

    ``company_lists`` and ``prices`` (clean price table) should be
    materialised.  What every micro-batch looks up in them is built once, here.
    """
    entries = materialize(list_entries(company_lists))
    lookups = materialized_lookups(prices)

    def answer(batch: DataFrame, batch_id: int) -> None:
        # Written once, as the source and the ids seen would be read again for each use.
        checked = materialize(per_request.checked_requests(batch, company_lists))
        per_request.rejected_requests(checked).write.mode("overwrite").parquet(
            f"{out_dir}/{REJECTED}/batch_id={batch_id}"
        )
        answers = per_request.report_per_request(
            per_request.accepted_requests(checked), entries, lookups
        )
        answers.write.mode("overwrite").parquet(f"{out_dir}/{ANSWERS}/batch_id={batch_id}")

    first_delivery = requests.dropDuplicates(["request_id"])
    writer = (
        first_delivery.writeStream.option("checkpointLocation", checkpoint_dir)
        .foreachBatch(answer)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_answers(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every answer written by :func:`start_request_answers`."""
    return spark.read.parquet(f"{out_dir}/{ANSWERS}").drop("batch_id")
