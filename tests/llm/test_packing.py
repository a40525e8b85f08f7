"""Length buckets and token-budget batches."""

from collections import defaultdict
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from tickertape.llm.packing import best_boundaries, length_bin, pack


def test_boundaries_pad_least():
    random = np.random.default_rng(1)
    for _ in range(20):
        lengths = np.unique(random.integers(1, 60, 9))
        counts = random.integers(1, 20, len(lengths))

        def padded(bounds):
            return sum(c * min(b for b in bounds if b >= x) for x, c in zip(lengths, counts))

        found = best_boundaries(lengths, counts, 3)
        ways = [(*w, lengths[-1]) for k in range(3) for w in combinations(lengths[:-1], k)]
        assert padded(found) == min(map(padded, ways)) and len(found) <= 3


def test_bins_are_close_and_never_short(spark):
    rows = spark.range(100_000).select("id", length_bin(F.col("id")).alias("bin")).collect()
    assert all(r["id"] <= r["bin"] <= r["id"] * (1 + 1 / 128) for r in rows)


def test_every_row_has_one_place(spark):
    texts = ["w " * (i * i % 700) for i in range(2000)] + [None, "", " \t", "long " * 5000, "same", "same"]
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)] + [(2004, "same", 7), (None, "a b", 7)], "doc_id long, text string, batch int")
    out = pack(docs, buckets=5, token_budget=2048, share_rows=300).collect()
    assert len(out) == docs.count()
    batches = defaultdict(list)
    for r in out:
        if r["n_tokens"] == 0:
            assert r["bucket_length"] is r["batch"] is r["slot"] is None
            continue
        assert r["n_tokens"] <= r["bucket_length"]
        batches[r["bucket_length"], r["batch"]].append(r["slot"])
    last = {b: max(n for x, n in batches if x == b) for b, _ in batches}
    for (length, number), slots in batches.items():
        room = max(1, 2048 // length)
        assert sorted(slots) == list(range(len(slots)))
        assert len(slots) == room or number == last[length] and len(slots) < room
    assert len(last) <= 5


def test_empty_table(spark):
    assert pack(spark.createDataFrame([], "doc_id long, text string")).count() == 0
