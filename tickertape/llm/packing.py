"""Length buckets with least padding, and token-budget batches inside them.

All sequences of a batch are padded to the upper length of their bucket.  The
bucket boundaries come from dynamic programming over the histogram of all
lengths, which is exact for its bins: a bin is one length up to ``fine`` and
then 1/``fine`` of a doubling, so their number grows with the logarithm of the
longest length only.  Documents are numbered inside each bucket from counts of
hashed shares, so a bucket that holds most documents is still split over tasks.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickertape.llm.text import count_words
from tickertape.operators.joins import materialize

BUCKETS = 16
TOKEN_BUDGET = 32_768
FINE = 256
SHARE_ROWS = 50_000


def length_bin(length: Column, fine: int = FINE) -> Column:
    """The length up to which ``length`` is counted in the histogram, at most ``1 / fine`` above it."""
    step = F.pow(F.lit(2.0), F.floor(F.log2(F.greatest(length, F.lit(1)) / F.lit(float(fine)))))
    return F.when(length <= fine, length).otherwise(F.ceil(length / step) * step).cast("long")


def best_boundaries(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """Upper lengths of at most ``buckets`` buckets that pad the fewest tokens in total.

    ``lengths`` ascend.  The cost of a bucket is its count times its upper
    length; the best cost of the first ``j`` bins with one more bucket follows
    from all shorter starts.
    """
    n = len(lengths)
    total = np.concatenate([[0.0], np.cumsum(counts, dtype=np.float64)])
    best = np.where(np.arange(n + 1) == 0, 0.0, np.inf)
    cuts = []
    for _ in range(min(buckets, n)):
        costs = np.full(n + 1, np.inf)
        cut = np.zeros(n + 1, dtype=np.int64)
        costs[0] = 0.0
        for j in range(1, n + 1):
            ways = best[:j] + (total[j] - total[:j]) * lengths[j - 1]
            cut[j] = np.argmin(ways)
            costs[j] = ways[cut[j]]
        best = costs
        cuts.append(cut)
    found, j = [], n
    for cut in reversed(cuts):
        if j:
            found.append(int(lengths[j - 1]))
            j = int(cut[j])
    return sorted(found)


def pack(
    docs: DataFrame,
    length: Column | None = None,
    buckets: int = BUCKETS,
    token_budget: int = TOKEN_BUDGET,
    fine: int = FINE,
    share_rows: int = SHARE_ROWS,
) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_tokens, bucket_length, batch, slot.

    ``length`` counts a row's tokens (its words by default).  ``bucket_length``
    is the padded length; ``batch`` numbers the batches of a bucket from 0 and
    ``slot`` the rows of a batch.  A batch holds ``token_budget //
    bucket_length`` rows, at least one, so a row longer than the budget is
    alone; only the last batch of a bucket can be short.  Rows without tokens
    need no place: their bucket, batch and slot are null.  Repeated rows are
    packed as often as they occur.
    """
    length = count_words(F.col("text")) if length is None else F.coalesce(length.cast("long"), F.lit(0))
    sized = materialize(docs.select("doc_id", length.alias("n_tokens")).withColumn("_bin", length_bin(F.col("n_tokens"), fine)))
    filled = sized.where("n_tokens > 0")
    histogram = np.array(
        [(r["_bin"], r["n"]) for r in filled.groupBy("_bin").agg(F.count(F.lit(1)).alias("n")).orderBy("_bin").collect()],
        dtype=np.int64,
    ).reshape(-1, 2)
    bounds = best_boundaries(histogram[:, 0], histogram[:, 1], buckets)
    bucket = F.coalesce(*[F.when(F.col("_bin") <= b, F.lit(b).cast("long")) for b in bounds], F.lit(None).cast("long"))
    filled = filled.select("doc_id", "n_tokens", bucket.alias("bucket_length"))

    rows = int(histogram[:, 1].sum())
    shares = max(1, -(-rows // share_rows))
    share = F.pmod(F.xxhash64("doc_id", F.spark_partition_id()), F.lit(shares)).cast("int")
    filled = materialize(filled.withColumn("_share", share))
    sizes = filled.groupBy("bucket_length", "_share").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("bucket_length").orderBy("_share").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("bucket_length", "_share", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    inside = Window.partitionBy("bucket_length", "_share").orderBy("doc_id", "n_tokens")
    place = F.col("_start") + F.row_number().over(inside) - 1
    room = F.greatest(F.floor(F.lit(token_budget) / F.col("bucket_length")), F.lit(1))
    packed = (
        filled.join(starts, ["bucket_length", "_share"])
        .withColumn("_place", place)
        .select(
            "doc_id", "n_tokens", "bucket_length",
            F.floor(F.col("_place") / room).alias("batch"),
            (F.col("_place") % room).cast("int").alias("slot"),
        )
    )
    none = [F.lit(None).cast(t).alias(c) for c, t in (("bucket_length", "long"), ("batch", "long"), ("slot", "int"))]
    return packed.unionByName(sized.where("n_tokens = 0").select("doc_id", "n_tokens", *none))
