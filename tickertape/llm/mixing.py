"""Mixing documents of several sources to target weights.

Every source has a weight and gets that share of all words, up to
``max_repeats`` times its own words; what a capped source leaves is shared
again among the others by weight.  A source's repetition rate is its target
over its size.  Each document is taken ``floor(rate)`` times, and once more
with the remaining fraction as probability, decided by a hash of its id and a
seed, so a rerun takes the same copies.

Only one row per source is ever gathered.  Documents meet their source's rate
by a broadcast of checked size, or by a join that splits large sources.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertape.llm.numbering import numbered
from tickertape.llm.text import count_words
from tickertape.operators.joins import materialize, skew_join

WEIGHTS = (1, 2, 3)
MAX_REPEATS = 3


def _key(source: Column) -> Column:
    """A text that tells sources apart, the missing source included."""
    return F.coalesce(F.concat(F.lit("="), source), F.lit(""))


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS
) -> DataFrame:
    """``sizes`` (source, source_size) with each source's ``target`` in words.

    Sources in order of code points, a null source last, weigh ``weights`` in
    turn.  The targets sum to the total size.  The common level ``target =
    weight * level`` rises as capped sources give up their excess, until no
    source is above its cap; each step reads the source table once.
    """
    ranked = numbered(sizes, [F.col("source").asc_nulls_last()], "_rank")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("_rank") % len(weights) + 1).cast("int"))
    ranked = materialize(
        ranked.select("source", "source_size", weight.alias("_weight"), (F.col("source_size") * max_repeats).alias("_cap"))
    )
    level = 0.0
    while True:
        capped = F.col("_cap") <= F.col("_weight") * level
        total, full, free = ranked.agg(
            F.sum("source_size"), F.sum(F.when(capped, F.col("_cap"))), F.sum(F.when(~capped, F.col("_weight")))
        ).first()
        if not total or not free:
            break
        higher = (total - (full or 0)) / free
        if higher <= level:
            break
        level = higher
    target = F.least(F.col("_cap").cast("double"), F.col("_weight") * F.lit(level))
    return ranked.select("source", "source_size", target.alias("target"))


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    max_repeats: int = MAX_REPEATS,
    seed: int = 0,
) -> DataFrame:
    """Each row of ``docs`` with ``_size``, ``_source_size``, ``_target`` and ``_copies``.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; its other columns pass
    through.  A null or empty text has size 0, and a source without words gets
    0 copies.  Rows that repeat an id get the same number of copies.  An empty
    table gives an empty table.
    """
    sized = docs.withColumn("_size", count_words(F.col("text"))).withColumn("__mix_key", _key(F.col("source")))
    sizes = materialize(sized.groupBy("source").agg(F.sum("_size").alias("source_size")))
    rates = materialize(
        source_targets(sizes, weights, max_repeats).select(
            _key(F.col("source")).alias("__mix_key"),
            F.col("source_size").alias("_source_size"),
            F.col("target").alias("_target"),
            F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(float(max_repeats))))
            .otherwise(0.0)
            .alias("_rate"),
        )
    )
    chance = F.shiftrightunsigned(F.xxhash64(F.lit(seed).cast("long"), F.col("doc_id")), 11) / F.lit(float(1 << 53))
    whole = F.floor("_rate")
    return (
        skew_join(sized, rates, ["__mix_key"], ["doc_id"])
        .withColumn("_copies", (whole + (chance < F.col("_rate") - whole).cast("long")).cast("int"))
        .drop("__mix_key", "_rate")
    )


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: every document as often as :func:`mix_sources` takes it."""
    taken = mix_sources(docs, **options).where(F.col("_copies") > 0)
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(docs.columns)
