"""The exact key at a given rank of a large table, without sorting the table.

Keys are pairs (``score``, ``doc_id``), highest scores first and smaller ids first
among equal scores.  Each step reads the keys that can still be the wanted one
in blocks of bounded size.  Every block sends its median and its size to the
driver, and the median of these medians, weighted by the sizes, is the next
pivot: at least a quarter of the remaining keys lies on either side of it, so
each step discards a fixed fraction until the wanted key itself is the pivot.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_KEYS = 1_000_000
# So few keys are sorted at once.
FEW_KEYS = 1_000

Key = tuple[int, int]
NAMES = ["before", "before_fall", "before_id", "same", "after", "after_fall", "after_id"]


def _sides(pivot: Key, block_keys: int):
    """Arrow function: for each block the number and the median of the keys before and after ``pivot``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, rows = [], 0
        for batch in batches:
            waiting.append(batch)
            rows += batch.num_rows
            if rows >= block_keys:
                yield summary(waiting)
                waiting, rows = [], 0
        if rows:
            yield summary(waiting)

    def summary(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(parts)
        fall, ids = table["fall"].to_numpy(), table["doc_id"].to_numpy()
        before = (fall < pivot[0]) | ((fall == pivot[0]) & (ids < pivot[1]))
        same = (fall == pivot[0]) & (ids == pivot[1])

        def side(chosen: np.ndarray) -> list[int | None]:
            if not chosen.any():
                return [0, None, None]
            order = np.lexsort((ids[chosen], fall[chosen]))
            middle = order[len(order) // 2]
            return [len(order), int(fall[chosen][middle]), int(ids[chosen][middle])]

        row = [*side(before), int(same.sum()), *side(~before & ~same)]
        return pa.RecordBatch.from_arrays([pa.array([x], pa.int64()) for x in row], NAMES)

    return run


def _middle(medians: list[tuple[Key, int]]) -> Key:
    """The weighted median of (key, size) pairs."""
    medians = sorted(medians)
    sums = np.cumsum([size for _, size in medians])
    return medians[int(np.searchsorted(sums, (sums[-1] + 1) // 2))][0]


def _ahead(pivot: Key) -> Column:
    return (F.col("fall") < pivot[0]) | ((F.col("fall") == pivot[0]) & (F.col("doc_id") < pivot[1]))


def _behind(pivot: Key) -> Column:
    return (F.col("fall") > pivot[0]) | ((F.col("fall") == pivot[0]) & (F.col("doc_id") > pivot[1]))


def key_at(keys: DataFrame, rank: int, block_keys: int = BLOCK_KEYS, few_keys: int = FEW_KEYS) -> Key | None:
    """``(score, doc_id)`` of row number ``rank``, from 1, of ``keys`` (longs ``score`` and ``doc_id``, no nulls).

    ``keys`` is read once a step and should be materialised.  None if there are
    fewer rows.  Repeated rows count one by one.
    """
    left = keys.select((-F.col("score")).alias("fall"), "doc_id")
    first = left.first()
    if first is None or rank < 1:
        return None
    pivot, size = (first["fall"], first["doc_id"]), None
    while size is None or size > few_keys:
        blocks = left.mapInArrow(_sides(pivot, block_keys), ", ".join(f"{name} long" for name in NAMES)).collect()
        before, same = (sum(row[c] for row in blocks) for c in ("before", "same"))
        if before < rank <= before + same:
            return -pivot[0], pivot[1]
        side = "before" if rank <= before else "after"
        medians = [((row[f"{side}_fall"], row[f"{side}_id"]), row[side]) for row in blocks if row[side]]
        if not medians:
            return None
        left = left.where(_behind(pivot) if side == "after" else _ahead(pivot))
        rank -= 0 if side == "before" else before + same
        pivot, size = _middle(medians), sum(n for _, n in medians)
    rest = left.orderBy("fall", "doc_id").limit(rank).collect()
    return (-rest[-1]["fall"], rest[-1]["doc_id"]) if len(rest) == rank else None
