"""Reinvestment for portfolios too large to fold inside one row.

The same phases as :mod:`tickertape.operators.portfolio`, run as distributed
aggregates over one row per position:

1. *Ranks and running sums.*  Positions are range-partitioned by portfolio and
   strategy order and sorted within each partition; a pandas pass over each
   partition's Arrow batches numbers the positions and sums their prices,
   carrying the running values from batch to batch.  The per-partition totals
   (at most one row per partition and portfolio) give each partition its
   offsets, so every position gets its rank and the sum of the prices up to
   and including it in the portfolio's order.
2. *Phases.*  With ``C`` the portfolio's cash, the tickers a dearest-first pass
   cannot afford are exactly the first ``m`` in its order (cheapest first, none
   come first).  The phase's run ends at the last rank ``L > m`` whose running
   sum, less the sum over the first ``m``, is at most ``C``; each position
   ranked in ``(m, L]`` gets ``C div T`` shares and ``C`` becomes ``C mod T``.
   Each phase is two aggregates over the positions joined with the
   portfolios' state; there are at most 64 phases.
3. *Extra shares.*  Each position sums the shares of the phases whose run
   covers its rank; a portfolio has at most 64 phases, held in one small array.

Only portfolios above the fold limit come here, so the per-portfolio tables
(state, phases, partition offsets) have at most ``rows / limit`` entries plus
one per partition, and are broadcast with that bound.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tickertape.operators.joins import materialize
from tickertape.operators.portfolio import EXPENSIVE_FIRST, KEY, MAX_PHASES

GROUP = "_portfolio"
PID = "_pid"


def _group_key(group_cols: Sequence[str]) -> Column:
    """One exact text key per portfolio (no hashing, so no collisions)."""
    if not group_cols:
        return F.lit("")
    return F.to_json(F.struct(*[F.col(c) for c in group_cols]))


def _running(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Numbers each portfolio's positions and sums their prices, in input order."""
    carry_group, carry_rank, carry_sum = None, 0, 0
    for pdf in batches:
        if pdf.empty:
            continue
        groups = pdf[GROUP]
        starts = groups.ne(groups.shift())
        runs = starts.cumsum()
        rank = pdf.groupby(runs).cumcount().astype("int64") + 1
        total = pdf.groupby(runs)["p"].cumsum().astype("int64")
        if groups.iloc[0] == carry_group:
            first = runs == 1
            rank = rank.where(~first, rank + carry_rank)
            total = total.where(~first, total + carry_sum)
        pdf = pdf.assign(_lrank=rank, _lsum=total)
        carry_group = groups.iloc[-1]
        carry_rank = int(rank.iloc[-1])
        carry_sum = int(total.iloc[-1])
        yield pdf


def ranked_positions(positions: DataFrame, partitions: int) -> DataFrame:
    """Positions with ``rank`` and ``running`` (price sum up to it) per portfolio.

    ``positions`` has ``_portfolio``, ``k1``, ``k2`` (the strategy order) and
    ``p``; other columns pass through.
    """
    order = [GROUP, "k1", "k2"]
    spread = (
        positions.repartitionByRange(partitions, *order)
        .sortWithinPartitions(*order)
        .withColumn(PID, F.spark_partition_id())
    )
    schema = StructType(
        spread.schema.fields
        + [StructField("_lrank", LongType()), StructField("_lsum", LongType())]
    )
    local = materialize(spread.mapInPandas(_running, schema))
    totals = local.groupBy(PID, GROUP).agg(
        F.max("_lrank").alias("_n"), F.max("_lsum").alias("_s")
    )
    before = Window.partitionBy(GROUP).orderBy(PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        PID,
        GROUP,
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_rank_off"),
        F.coalesce(F.sum("_s").over(before), F.lit(0)).alias("_sum_off"),
    )
    return (
        local.join(F.broadcast(offsets), [PID, GROUP])
        .withColumn("rank", F.col("_lrank") + F.col("_rank_off"))
        .withColumn("running", F.col("_lsum") + F.col("_sum_off"))
        .drop(PID, "_lrank", "_lsum", "_rank_off", "_sum_off")
    )


def _phases(ranked: DataFrame, state: DataFrame) -> DataFrame:
    """Runs the phases; returns ``_portfolio, phases (array), cash``."""
    records = []
    for phase in range(MAX_PHASES):
        active = state.where(~F.col("done"))
        if active.isEmpty():
            break
        live = F.broadcast(active.select(GROUP, "cash"))
        joined = ranked.join(live, GROUP)
        out_of_reach = F.col("dearest") & (F.col("p") > F.col("cash"))
        skipped = joined.groupBy(GROUP).agg(
            F.coalesce(F.max(F.when(out_of_reach, F.col("running"))), F.lit(0)).alias("skip_sum"),
            F.coalesce(F.max(F.when(out_of_reach, F.col("rank"))), F.lit(0)).alias("m"),
        )
        bounds = F.broadcast(active.join(skipped, GROUP))
        fits = (F.col("rank") > F.col("m")) & (
            F.col("running") - F.col("skip_sum") <= F.col("cash")
        )
        run = (
            ranked.join(bounds.select(GROUP, "cash", "skip_sum", "m"), GROUP)
            .where(fits)
            .groupBy(GROUP)
            .agg(F.max("rank").alias("last"), F.max("running").alias("top"))
        )
        step = active.join(skipped, GROUP).join(run, GROUP, "left")
        total = F.col("top") - F.col("skip_sum")
        step = materialize(
            step.select(
                GROUP,
                "dearest",
                F.col("cash").alias("cash_before"),
                F.when(F.col("last").isNull(), F.col("cash"))
                .otherwise(F.col("cash") % total)
                .alias("cash"),
                F.col("last").isNull().alias("done"),
                F.lit(phase).alias("phase"),
                "m",
                "last",
                F.when(F.col("last").isNotNull(), F.expr("cash div (top - skip_sum)")).alias("q"),
            )
        )
        records.append(step.where(~F.col("done")).select(GROUP, "phase", "m", "last", "q"))
        state = materialize(
            state.where(F.col("done")).unionByName(step.select(GROUP, "cash", "dearest", "done"))
        )
    final = state.select(GROUP, "cash")
    if not records:
        return final.withColumn("phases", F.lit(None).cast("array<struct<m:bigint,last:bigint,q:bigint>>"))
    phases = records[0]
    for more in records[1:]:
        phases = phases.unionByName(more)
    gathered = phases.groupBy(GROUP).agg(
        F.collect_list(F.struct("m", "last", "q")).alias("phases")
    )
    return final.join(gathered, GROUP, "left")


def distributed_reinvest(
    allocated: DataFrame,
    group_cols: Sequence[str],
    strategy: str | Column,
    partitions: int | None = None,
) -> DataFrame:
    """Position rows of every portfolio of ``allocated`` after reinvestment.

    ``allocated`` comes from ``allocate`` with the portfolio key columns
    ``group_cols``.  Returns ``group_cols``, ``requested_symbol``, ``p``,
    ``e``, ``base``, ``extra`` and ``cash_units`` per position.
    """
    strategy = F.lit(strategy) if isinstance(strategy, str) else strategy
    dearest = strategy == F.lit(EXPENSIVE_FIRST)
    positions = allocated.where(F.col("p_units").isNotNull()).select(
        *group_cols,
        _group_key(group_cols).alias(GROUP),
        F.when(dearest, -F.col("p_units")).otherwise(F.col("p_units")).alias("k1"),
        F.col(KEY).alias("k2"),
        F.col("p_units").alias("p"),
        F.col("e_units").alias("e"),
        F.col("base_shares").alias("base"),
        F.col("leftover_units").alias("leftover"),
        dearest.alias("dearest"),
    )
    if partitions is None:
        partitions = int(positions.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranked = materialize(ranked_positions(positions, partitions))
    state = materialize(
        ranked.groupBy(GROUP).agg(
            F.sum("leftover").cast("long").alias("cash"),
            F.first("dearest").alias("dearest"),
        ).withColumn("done", F.lit(False))
    )
    outcome = F.broadcast(_phases(ranked, state))
    extra = F.expr(
        "aggregate(coalesce(phases, array()), 0L, "
        "(t, ph) -> t + IF(rank > ph.m AND rank <= ph.last, ph.q, 0L))"
    )
    return ranked.join(outcome, GROUP).select(
        *group_cols,
        F.col("k2").alias(KEY),
        "p",
        "e",
        "base",
        extra.alias("extra"),
        F.col("cash").alias("cash_units"),
    )
