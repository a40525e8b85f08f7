"""Comparing rows that share a key, in blocks of bounded size.

Comparing all rows of a key takes one task per pair of blocks, so neither a
task's memory nor its time follows the size of the largest key.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertape.operators.joins import materialize

BLOCK_ROWS = 4_000


def in_blocks(rows: DataFrame, key: str, block_by: str, stays: str = "true", block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``rows`` sorted by ``key`` and ``part``, marked as visitors and as residents.

    Every row visits, and rows that meet the condition ``stays`` are residents;
    columns ``visits`` and ``stays`` say which of both a row is in its part.  Every
    visitor shares exactly one part with every resident of its key.  Keys with more than ``block_rows`` rows
    are cut into blocks by a hash of ``block_by``; there is at most one such key
    for each ``block_rows`` rows, so their table is small.
    """
    crowded = materialize(
        rows.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > block_rows)
        .select(key, F.ceil(F.col("n") / block_rows).cast("int").alias("blocks"))
    )
    cut = rows.join(F.broadcast(crowded), key, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    mine, blocks = F.pmod(F.xxhash64(block_by), F.col("blocks")).cast("int"), F.col("blocks")
    every = F.sequence(F.lit(0), blocks - 1)
    resident = F.expr(stays)

    def place(part: Column, visits: Column, stays: Column) -> Column:
        return F.struct(part.alias("part"), visits.alias("visits"), stays.alias("stays"))

    # A row meets its own block once, as both.
    visited = F.transform(every, lambda k: place(mine * blocks + k, F.lit(True), resident & (k == mine)))
    lived_in = F.transform(F.filter(every, lambda k: resident & (k != mine)), lambda k: place(k * blocks + mine, F.lit(False), F.lit(True)))
    placed = cut.withColumn("place", F.explode(F.concat(visited, lived_in)))
    return placed.select(*rows.columns, "place.*").repartition(key, "part").sortWithinPartitions(key, "part")


def sorted_groups(batches: Iterator[pa.RecordBatch], *keys: str) -> Iterator[pa.Table]:
    """Consecutive rows with equal integer ``keys``, as one table for each group of two or more."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        if rest is not None:
            table = pa.concat_tables([rest, table])
        new = np.zeros(max(len(table) - 1, 0), dtype=bool)
        for key in keys:
            values = table[key].to_numpy()
            new |= values[1:] != values[:-1]
        start = 0
        for end in np.flatnonzero(new) + 1:
            if end - start > 1:
                yield table.slice(start, end - start)
            start = int(end)
        rest = table.slice(start)
    if rest is not None and len(rest) > 1:
        yield rest
