"""Row numbers over a whole table without sorting it in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickertape.operators.joins import materialize


def numbered(df: DataFrame, order: Sequence[Column], name: str) -> DataFrame:
    """``df`` with a long column ``name``: 0, 1, 2, ... in the given order.

    Rows are range-partitioned and sorted inside each partition; a row's number
    is its place there plus the sizes of the partitions before it.  Only those
    sizes, one row per partition, meet in one task.  Rows that tie in ``order``
    are numbered in any order.
    """
    place = F.monotonically_increasing_id()
    parts = materialize(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.shiftright(place, 33))
        .withColumn("_place", place.bitwiseAND(F.lit((1 << 33) - 1)))
    )
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = parts.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    starts = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start"))
    return (
        parts.join(F.broadcast(starts), "_part")
        .withColumn(name, F.col("_start") + F.col("_place"))
        .drop("_part", "_place", "_start")
    )
