"""Document quality: base text measures and a log-likelihood ratio of hashed n-grams.

Two multinomials over hashed word n-grams are estimated, one from trusted
documents and one from the whole corpus.  A document's score is the mean log
ratio of its n-grams under the two, so long and short texts compare; documents
below a fixed threshold are rejected.  Everything is built from Spark's own
functions: texts stay in the JVM and only n-gram counts (one row per hash
bucket) and one row per document are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertape.llm.text import words
from tickertape.operators.joins import materialize

HASH_BUCKETS = 65_536
# Longest n-gram in words.  Single words already tell unlike texts apart; each further length adds their cost again.
LONGEST = 1
TRUSTED_SAMPLE = 20_000
# Mean log ratio below which a text looks unlike the trusted corpus.
LEAST_SCORE = -0.7
SYMBOLS = "#*$%&|<>"
SPACE_CHARACTERS = " \t\n\x0b\x0c\r"


def _repeated_places(hashes: str, bits: str) -> str:
    """SQL: places of 3-word windows that occur at least twice in the text, ascending.

    ``hashes`` holds one sortable number per window, its hash above its place
    in the lowest ``bits`` bits, ascending.  Neighbours with equal hashes are
    repeats.
    """
    same = "shiftrightunsigned(x, {b}) = shiftrightunsigned(get({h}, i {d} 1), {b})"
    before, after = (same.format(b=bits, h=hashes, d=d) for d in "-+")
    return (
        f"sort_array(transform(filter({hashes}, (x, i) -> coalesce({before}, false) or coalesce({after}, false)),"
        f" x -> x & (shiftleft(1L, {bits}) - 1L)))"
    )


def text_measures(docs: DataFrame) -> DataFrame:
    """doc_id, the text's words ``_words`` and the base measures of every row.

    A null text counts as empty.  ``n_dup_lines`` counts lines with a word that
    equal an earlier line; ``n_repeat_words`` counts words inside 3-word windows
    found twice or more, the first included.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, SPACE_CHARACTERS, "")) > 0)
    split = docs.select(
        "doc_id",
        words(F.col("text")).alias("_words"),
        F.length(F.translate(text, SPACE_CHARACTERS, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        lines.alias("_lines"),
    )
    hashed = split.select(
        "doc_id", "_words", "word_chars", "n_symbols",
        F.size("_words").cast("long").alias("n_words"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.length(F.bin(F.size("_words"))).alias("_bits"),
        F.expr(
            "slice(transform(_words, (w, i) -> xxhash64(w, get(_words, i + 1), get(_words, i + 2))), 1, greatest(size(_words) - 2, 0))"
        ).alias("_windows"),
    )
    # Only texts that repeat a window need its places.
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    packed = F.expr("sort_array(transform(_windows, (h, i) -> shiftleft(h, _bits) | cast(i as bigint)))")
    placed = hashed.withColumn("_sorted", F.when(repeats, packed)).withColumn(
        "_places", F.when(F.col("_sorted").isNotNull(), F.expr(_repeated_places("_sorted", "_bits")))
    )
    covered = F.expr("aggregate(transform(_places, (p, i) -> least(3L, coalesce(get(_places, i + 1) - p, 3L))), 0L, (a, b) -> a + b)")
    return placed.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0))).drop("_windows", "_sorted", "_places", "_bits")


def ngram_buckets(words_column: str, longest: int = LONGEST, buckets: int = HASH_BUCKETS) -> Column:
    """Hash buckets of all runs of 1 to ``longest`` words of an array column, in one array."""
    runs = []
    for n in range(1, longest + 1):
        following = "".join(f", get({words_column}, i + {k})" for k in range(1, n))
        runs.append(f"transform({words_column}, (w, i) -> cast(pmod(xxhash64(w{following}), {buckets}) as int))")
    return F.expr(f"concat({', '.join(runs)})" if longest > 1 else runs[0])


def score_quality(
    docs: DataFrame,
    trusted: DataFrame,
    least_score: float = LEAST_SCORE,
    longest: int = LONGEST,
    buckets: int = HASH_BUCKETS,
    trusted_sample: int = TRUSTED_SAMPLE,
) -> DataFrame:
    """One row per row of ``docs``: base measures, ``score``, ``base_failed`` and ``kept``.

    ``trusted`` has the ``doc_id`` of trusted documents; at most
    ``trusted_sample`` of them, chosen by a hash, define the trusted model.  The
    corpus model counts every document.  Texts under 50 words, or with more
    than half their words in repeated 3-word windows, fail the base rules.  A
    text without words has a null score.
    """
    ids = materialize(
        trusted.where("doc_id is not null").select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(trusted_sample)
    ).withColumn("_trusted", F.lit(1))
    grams = (
        docs.select("doc_id", words(F.col("text")).alias("_words"))
        .join(F.broadcast(ids), "doc_id", "left")
        .select("_trusted", F.explode(ngram_buckets("_words", longest, buckets)).alias("_bucket"))
    )
    counts = materialize(grams.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_all"), F.count("_trusted").alias("_good")))
    n_all, n_good = counts.agg(F.sum("_all"), F.sum("_good")).first()
    ratio = F.log((F.col("_good") + 1.0) / F.lit(float((n_good or 0) + buckets))) - F.log(
        (F.col("_all") + 1.0) / F.lit(float((n_all or 0) + buckets))
    )
    weights = counts.select("_bucket", ratio.alias("_ratio"))

    row = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    measured = text_measures(docs).withColumn("_row", F.monotonically_increasing_id())
    scored = (
        measured.select(*row, "_row", F.explode_outer(ngram_buckets("_words", longest, buckets)).alias("_bucket"))
        .join(F.broadcast(weights), "_bucket", "left")
        .groupBy(*row, "_row")
        .agg(F.avg("_ratio").alias("score"))
    )
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return scored.select(
        *row, "score", failed.alias("base_failed"),
        (~failed & (F.coalesce(F.col("score"), F.lit(0.0)) >= least_score)).alias("kept"),
    )
