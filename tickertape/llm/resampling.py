"""Importance resampling: the documents that look most like a target, with some luck.

Words and runs of words fall into hash buckets.  A bucket's gain is the log of
how much likelier it is in the target texts than in the corpus, and a document's
weight is the sum over its features, read from one array of gains.  The weight
plus noise of a fixed distribution, drawn from a hash of the id, ranks the
documents: taking the highest scores is a draw without replacement in
proportion to the likelihood ratios, and a rerun takes the same ones.

The corpus is read twice, to count and to score.  What leaves a task are counts by
bucket and one short row per document; the lowest score that is drawn comes from
:func:`~tickertape.llm.selection.key_at`, and only drawn documents are sorted.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertape.llm.numbering import numbered
from tickertape.llm.selection import key_at
from tickertape.llm.words import PUNCTUATION, chunks, find_words, lower_case
from tickertape.operators.joins import materialize

BUCKETS = 10_000
LONGEST = 1
LEAST_WORDS = 20
PERCENT = 10
SEED = 2024

# Checksums are linear in the bytes: each byte adds a value that depends on how many follow it.
TABLED = 64
NO_ID = (1 << 63) - 1


def _checksum_tables() -> tuple[np.ndarray, np.ndarray]:
    blank = np.array([zlib.crc32(bytes(n)) for n in range(TABLED + 1)], dtype=np.uint32)
    by_byte = [[zlib.crc32(bytes([b]) + bytes(n)) for b in range(256)] for n in range(TABLED)]
    return np.array(by_byte, dtype=np.uint32) ^ blank[1:, None], blank


def checksums(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The CRC-32 of each non-empty slice ``data[start:end]``."""
    table, blank = _checksum_tables()
    out = np.zeros(len(start), dtype=np.uint32)
    size = end - start
    short = size <= TABLED
    for i in np.flatnonzero(~short):
        out[i] = zlib.crc32(data[start[i] : end[i]].tobytes())
    if short.any():
        size, until = size[short], end[short]
        first = np.cumsum(size) - size
        follow = np.repeat(first + size - 1, size) - np.arange(size.sum())
        out[short] = np.bitwise_xor.reduceat(table[follow, data[np.repeat(until - 1, size) - follow]], first) ^ blank[size]
    return out


def feature_buckets(texts: pa.Array, longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text index and bucket of every feature, and the number of words of each text.

    Features are all runs of 1 to ``longest`` words, joined by one space.  Words are
    runs of letters, digits and non-ASCII characters, with A-Z in lower case.
    """
    found = find_words(texts, PUNCTUATION)
    data, start, end = found.joined()
    data = lower_case(data)
    counts = np.diff(found.first)
    text = np.repeat(np.arange(len(texts)), counts)
    texts_of, buckets_of = [], []
    for n in range(1, longest + 1):
        begins = np.flatnonzero(text[: len(text) - n + 1] == text[n - 1 :])
        texts_of.append(text[begins])
        buckets_of.append(checksums(data, start[begins], end[begins + n - 1]) % buckets)
    return np.concatenate(texts_of), np.concatenate(buckets_of), counts


def count_buckets(docs: DataFrame, longest: int = LONGEST, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for part in chunks(batches):
            total += np.bincount(feature_buckets(part["text"], longest, buckets)[1], minlength=buckets)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["bucket", "n"])

    out = np.zeros(buckets)
    for row in docs.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row["bucket"]] = row["n"]
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target and in the corpus, smoothed by one."""
    n = len(corpus)
    return np.floor(1000 * np.log((target + 1) * (corpus.sum() + n) / ((corpus + 1) * (target.sum() + n))))


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = PERCENT,
    least_words: int = LEAST_WORDS,
    longest: int = LONGEST,
    buckets: int = BUCKETS,
    seed: int = SEED,
) -> DataFrame:
    """``doc_id, n_features, weight, score, rank`` of every row of ``docs`` (doc_id, text).

    ``target`` holds the texts to resemble in its column ``text``.  ``percent`` of
    the documents with ``least_words`` or more words are drawn; ``rank`` numbers
    them from 1 by falling score, then rising id, and is null for all others.  A
    null or empty text has no features and weighs 0.  Rows without id share one
    noise and come last among ties; rows that repeat an id and its text may swap ranks.
    """
    gains = bucket_gains(count_buckets(docs, longest, buckets), count_buckets(target, longest, buckets))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches):
            text, bucket, words = feature_buckets(part["text"], longest, buckets)
            weight = np.bincount(text, gains[bucket], len(part)).astype(np.int64)
            columns = [part["doc_id"].cast(pa.int64()), pa.array(words), pa.array(np.bincount(text, minlength=len(part))), pa.array(weight)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_features", "weight"])

    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.log(-F.log((drawn.cast("double") + 0.5) / F.lit(4294967296.0))))
    scored = materialize(
        docs.select("doc_id", "text").mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")
        .withColumn("score", F.col("weight") + noise)
    )
    out = ["doc_id", "n_features", "weight", "score"]
    eligible = F.col("n_words") >= least_words
    keys = scored.where(eligible).select("score", F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"))
    wanted = percent * keys.count() // 100
    last = key_at(keys, wanted)
    if last is None:
        return scored.select(*out, F.lit(None).cast("long").alias("rank"))
    score, doc_id = last
    taken = eligible & ((F.col("score") > score) | ((F.col("score") == score) & (F.coalesce("doc_id", F.lit(NO_ID)) <= doc_id)))
    ranked = numbered(scored.where(taken).select(out), [F.col("score").desc(), F.col("doc_id").asc_nulls_last()], "rank")
    # Repeated rows can tie with the last one drawn.
    rank = F.when(F.col("rank") < wanted, F.col("rank") + 1)
    return ranked.select(*out, rank.alias("rank")).unionByName(scored.where(~taken).select(*out, F.lit(None).cast("long").alias("rank")))
