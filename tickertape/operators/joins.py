"""Joins of a large, skewed fact side with a per-key dimension side.

List entries join per-ticker facts on the ticker, and one ticker can sit in a
tenth of all entries.  A plain shuffle join would send that tenth to one task.
:func:`skew_join` therefore

* broadcasts the dimension side when its row count, measured on a
  materialised copy, is below ``broadcast_rows``; otherwise
* finds the hot keys of the fact side (more than ``rows_per_task`` rows; there
  are at most ``fact rows / rows_per_task`` of them, so their table is small
  and is broadcast), splits each hot key's fact rows over
  ``ceil(rows / rows_per_task)`` salt buckets by a hash of ``salt_cols``, and
  copies the matching dimension rows once per bucket.  Cold keys keep one
  bucket.  The salt is a hash, not a random number, so a recomputed task gets
  the same rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tickertape.session import shared_dir

# A per-ticker summary row with its worst-week struct is about 200 bytes, so
# this keeps a broadcast near 100 MB per executor.
BROADCAST_ROWS = 500_000
# Fact rows one salt bucket of a hot key should hold.
ROWS_PER_TASK = 2_000_000

SALT = "_salt"
BUCKETS = "_buckets"


def materialize_counted(df: DataFrame) -> tuple[DataFrame, int]:
    """``df`` written once as Parquet under the shared folder, read back, and its row count.

    This cuts the lineage: a lost executor re-reads the written files instead
    of recomputing the plan.  Unlike an RDD checkpoint, the plan runs once
    (no second pass to write the checkpoint) and later reads prune columns.
    The rows are counted by the writing job itself and the files are read
    back with the known schema, so the whole step is one Spark job.  Each call
    writes a new folder.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/materialized/{uuid.uuid4().hex}"
    rows = Observation()
    df.observe(rows, F.count(F.lit(1)).alias("rows")).write.parquet(path)
    return spark.read.schema(df.schema).parquet(path), int(rows.get["rows"])


def materialize(df: DataFrame) -> DataFrame:
    """``df`` written once and read back; see :func:`materialize_counted`."""
    return materialize_counted(df)[0]


def skew_join(
    facts: DataFrame,
    dims: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
    broadcast_rows: int = BROADCAST_ROWS,
    rows_per_task: int = ROWS_PER_TASK,
    dims_rows: int | None = None,
) -> DataFrame:
    """``facts`` joined with ``dims`` on ``keys`` (``inner`` or ``left``).

    ``dims`` should have few rows per key (one per ticker, or a list's
    entries): they are copied once per salt bucket of a hot key.  Its row
    count decides the broadcast; pass ``dims_rows`` (an upper bound) when it
    is known, otherwise ``dims`` is counted and should be materialised (see
    :func:`materialize`).
    """
    if how not in ("inner", "left"):
        raise ValueError("skew_join supports inner and left joins")
    keys = list(keys)
    size = dims.count() if dims_rows is None else dims_rows
    if size <= broadcast_rows:
        return facts.join(F.broadcast(dims), keys, how)

    hot = (
        facts.groupBy(*keys)
        .count()
        .where(F.col("count") > rows_per_task)
        .select(*keys, F.ceil(F.col("count") / rows_per_task).cast("int").alias(BUCKETS))
    )
    hot, hot_keys = materialize_counted(hot)
    if hot_keys == 0:
        return facts.join(dims, keys, how)
    hot = F.broadcast(hot)
    buckets = F.coalesce(F.col(BUCKETS), F.lit(1))
    salted_facts = (
        facts.join(hot, keys, "left")
        .withColumn(SALT, F.pmod(F.xxhash64(*salt_cols), buckets.cast("long")).cast("int"))
        .drop(BUCKETS)
    )
    salted_dims = (
        dims.join(hot, keys, "left")
        .withColumn(SALT, F.explode(F.sequence(F.lit(0), buckets - 1)))
        .drop(BUCKETS)
    )
    return salted_facts.join(salted_dims, keys + [SALT], how).drop(SALT)
