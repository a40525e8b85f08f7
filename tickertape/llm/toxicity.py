"""Severity of toxic language by cumulative-link ordinal regression.

A text has a sparse vector of the words and word beginnings it contains, so an
insult is known in all its endings.  One weight for each gives a score; ordered thresholds cut the score into grades, so all grades share the
same weights: ``P(grade <= k) = sigmoid(threshold[k] - score)``.  The model is
fitted on a bounded sample of labelled documents and then reads every text
whole.  Words are lower-cased letters and digits without punctuation.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StructField, StructType

from tickertape.llm.sampling import labelled_sample
from tickertape.llm.words import PUNCTUATION, chunks, find_words, lower_case, ranges_hash
from tickertape.operators.joins import materialize

LABELLED_SAMPLE = 10_000
FEATURES = 512
# Lengths in bytes of the word beginnings that count as features.
BEGINNINGS = (4, 5, 6, 7)
# Likelihood ratio statistic by which a feature must tell toxic texts apart to get a weight.
LEAST_EVIDENCE = 24.0
REJECT_ABOVE = 0.5


@dataclass(frozen=True)
class SeverityModel:
    """Word hashes in ascending order with their weights, and the ordered thresholds."""

    words: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, score: np.ndarray) -> np.ndarray:
        """P(grade > k) for each score (rows) and threshold (columns)."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - score[:, None], -500, 500)))


def _present(texts: pa.Array, vocabulary: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs of text index and feature hash (or place in ``vocabulary``)."""
    found = find_words(texts, PUNCTUATION)
    owner = np.repeat(np.arange(len(texts)), np.diff(found.first))
    longer = [found.end - found.start > n for n in BEGINNINGS]
    start = np.concatenate([found.start, *[found.start[x] for x in longer]])
    end = np.concatenate([found.end, *[found.start[x] + n for x, n in zip(longer, BEGINNINGS)]])
    hashes = ranges_hash(lower_case(found.data).astype(np.uint64) + np.uint64(1), start, end)
    text = np.concatenate([owner, *[owner[x] for x in longer]])
    if vocabulary is not None:
        at = np.minimum(np.searchsorted(vocabulary, hashes), max(len(vocabulary) - 1, 0))
        known = vocabulary[at] == hashes if len(vocabulary) else np.zeros(len(hashes), dtype=bool)
        text, hashes = text[known], at[known].astype(np.uint64)
    order = np.lexsort((hashes, text))
    text, hashes = text[order], hashes[order]
    new = np.ones(len(text), dtype=bool)
    new[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
    return text[new], hashes[new]


def fit_ordinal(x: np.ndarray, grades: np.ndarray, penalty: float = 1e-5, steps: int = 600) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ordered thresholds that maximise the likelihood of ``grades`` (0, 1, ...).

    Thresholds are the first one plus positive gaps, so they stay in order.
    Full-batch steps with momentum and per-parameter scaling.
    """
    top, n = int(grades.max()), len(grades)
    shares = np.clip(np.array([(grades <= k).mean() for k in range(top)]), 1e-6, 1 - 1e-6)
    cuts = np.log(shares / (1 - shares))
    params = np.concatenate([np.zeros(x.shape[1]), cuts[:1], np.log(np.maximum(np.diff(cuts), 1e-3))])
    first, second = np.zeros_like(params), np.zeros_like(params)
    for step in range(1, steps + 1):
        w, gaps = params[: x.shape[1]], np.exp(params[x.shape[1] + 1 :])
        cuts = params[x.shape[1]] + np.concatenate([[0.0], np.cumsum(gaps)])
        below = np.concatenate([[-np.inf], cuts, [np.inf]])
        score = x @ w
        upper, lower = (1 / (1 + np.exp(-np.clip(below[grades + k] - score, -500, 500))) for k in (1, 0))
        chance = np.maximum(upper - lower, 1e-12)
        up, low = upper * (1 - upper) / chance, lower * (1 - lower) / chance
        by_cut = (np.bincount(grades, low, top + 1)[1:] - np.bincount(grades, up, top + 1)[:-1]) / n
        slope = np.concatenate(
            [x.T @ (up - low) / n + penalty * w, [by_cut.sum()], gaps * np.cumsum(by_cut[::-1])[::-1][1:]]
        )
        first = 0.9 * first + 0.1 * slope
        second = 0.99 * second + 0.01 * slope**2
        params = params - 0.05 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    cuts = params[x.shape[1]] + np.concatenate([[0.0], np.cumsum(np.exp(params[x.shape[1] + 1 :]))])
    return params[: x.shape[1]], cuts


def fit_severity(docs: DataFrame, grades: DataFrame, sample: int = LABELLED_SAMPLE) -> SeverityModel:
    """The model fitted on at most ``sample`` rows of ``grades`` (doc_id, grade from 0).

    Null grades are ignored.  Without labelled documents of two grades the model
    finds nothing toxic.
    """
    rows = labelled_sample(docs, grades.where("grade is not null").select("doc_id", "grade"), sample)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches):
            text, hashes = _present(part["text"])
            first = np.searchsorted(text, np.arange(len(part) + 1)).astype(np.int32)
            words = pa.ListArray.from_arrays(pa.array(first), pa.array(hashes.view(np.int64)))
            yield pa.RecordBatch.from_arrays([part["grade"].cast(pa.int32()), words], ["grade", "words"])

    # Copies of one text say no more than the text itself.
    bags = materialize(rows.mapInArrow(features, "grade int, words array<long>").distinct())
    texts, toxic, grades_seen = bags.agg(F.count(F.lit(1)), F.count_if(F.col("grade") > 0), F.count_distinct("grade")).first()
    if grades_seen < 2:
        return SeverityModel(np.zeros(0, np.uint64), np.zeros(0), np.full(1, np.inf))
    # Only the features with most evidence reach the driver.
    counts = bags.select(F.explode("words").alias("word"), (F.col("grade") > 0).alias("toxic")).groupBy("word").agg(
        F.count(F.lit(1)).alias("seen"), F.count_if("toxic").alias("in_toxic")
    )
    evidence = sum(
        2 * n * F.log(F.greatest(n, F.lit(1)) / (F.col("seen") * F.lit(max(share, 1 / texts))))
        for n, share in ((F.col("in_toxic"), toxic / texts), (F.col("seen") - F.col("in_toxic"), 1 - toxic / texts))
    )
    best = counts.select("word", evidence.alias("evidence")).where(F.col("evidence") >= LEAST_EVIDENCE).orderBy(F.col("evidence").desc(), "word").limit(FEATURES)
    chosen = [row["word"] for row in best.collect()]
    vocabulary = np.sort(np.array(chosen, dtype=np.int64).view(np.uint64))
    # The order makes reruns agree.
    known = F.array_sort(F.array_intersect("words", F.array(*map(F.lit, chosen)).cast("array<long>")))
    table = bags.select("grade", known.alias("words")).orderBy("grade", "words").toArrow()
    found = [np.array(words, dtype=np.int64).view(np.uint64) for words in table["words"].to_pylist()]
    x = np.zeros((len(found), len(vocabulary)))
    x[np.repeat(np.arange(len(found)), [len(words) for words in found]), np.searchsorted(vocabulary, np.concatenate(found))] = 1
    weights, thresholds = fit_ordinal(x, table["grade"].to_numpy().astype(np.int64))
    return SeverityModel(vocabulary, weights, thresholds)


def score_toxicity(docs: DataFrame, model: SeverityModel, reject_above: float = REJECT_ABOVE) -> DataFrame:
    """``docs`` with ``_severity`` (expected grade) and ``_toxic`` (likely above grade 0).

    Other columns pass through; columns with these two names are replaced.  A
    null or empty text scores as one without known words.
    """
    added = ["_severity", "_toxic"]
    kept = [c for c in docs.columns if c not in added]
    schema = StructType(
        [docs.schema[c] for c in kept] + [StructField(added[0], DoubleType()), StructField(added[1], BooleanType())]
    )

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches):
            text, words = _present(part["text"], model.words)
            total = np.bincount(text, model.weights[words.astype(np.int64)], len(part)) if len(text) else np.zeros(len(part))
            above = model.above(total)
            yield pa.RecordBatch.from_arrays(
                [*part.columns, pa.array(above.sum(axis=1)), pa.array(above[:, 0] > reject_above)], [*kept, *added]
            )

    return docs.select(kept).mapInArrow(score, schema)
