"""Comparing company lists with each other, with years and with the whole market."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickertape.llm.numbering import numbered
from tickertape.operators.joins import materialize_counted, skew_join
from tickertape.operators.series import KEY

LIST, YEAR = "list_id", "trade_year"

# A ticker's gain in one year takes some 50 bytes, so this keeps a broadcast near 100 MB.
BROADCAST_GAINS = 2_000_000
# Rank error of a ticker's summary, in thousandths of its returns.  It then keeps at most 111 returns.
RANK_ERROR = 9
# Summaries take about half a kilobyte each, so this keeps a broadcast near 100 MB.
BROADCAST_SUMMARIES = 200_000
# Tickers merged at once for the market, and the returns kept of them; this adds 0.05% to the rank error.
BLOCK_TICKERS = 5_000
BLOCK_POINTS = 1_000
QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def gains_by_list_and_year(entries: DataFrame, yearly_gains: DataFrame) -> DataFrame:
    """Average and best yearly gain per list and year, per list, per year and overall.

    ``entries`` comes from ``list_entries`` and ``yearly_gains`` from
    ``relative_gain_by_year``.  A list's ticker in one year is one entry, so a ticker on
    many lists weighs more.  ``level`` says what a row groups by; columns it
    does not group by are null.
    """
    entries = entries.select(LIST, KEY)
    # A ticker counts once over all its years: in its first.
    first = (F.col(YEAR) == F.min(YEAR).over(Window.partitionBy(KEY))).cast("long")
    # The place among all gains stands for gain and ticker, so that the best of a group is a minimum of numbers.
    ranked = numbered(yearly_gains.select(KEY, YEAR, "relative_gain", first.alias("first")), [F.desc("relative_gain"), F.col(KEY)], "place")
    gains, rows = materialize_counted(ranked)

    def totals(held: DataFrame, level: str, keys: list[str], lists: Column, tickers: Column) -> DataFrame:
        found = held.groupBy(*keys).agg(
            F.sum(lists).alias("entries"), F.sum(tickers).alias("tickers"),
            (F.sum(F.col("relative_gain") * lists) / F.sum(lists)).alias("average_gain"), F.min("place").alias("place"),
        )
        group = [F.col(name) if name in keys else F.lit(None).cast(kind).alias(name) for name, kind in ((LIST, "long"), (YEAR, "int"))]
        # An empty table still has its total.
        return found.where("entries > 0").select(F.lit(level).alias("level"), *group, "entries", "tickers", "average_gain", "place")

    # Entries are gathered by list before they meet the years of their tickers, so no year is shuffled.
    by_list = skew_join(entries.repartition(LIST), gains, [KEY], [LIST], broadcast_rows=BROADCAST_GAINS, dims_rows=rows)
    by_ticker = gains.join(entries.groupBy(KEY).agg(F.count(F.lit(1)).alias("lists")), KEY)
    one, lists, first = F.lit(1), F.col("lists"), F.col("first")
    together = (
        totals(by_list, "list_year", [LIST, YEAR], one, one)
        .unionByName(totals(by_list, "list", [LIST], one, first))
        .unionByName(totals(by_ticker, "year", [YEAR], lists, one))
        .unionByName(totals(by_ticker, "all", [], lists, first))
    )
    best = gains.select("place", F.col("relative_gain").alias("best_gain"), F.col(KEY).alias("best_symbol"))
    return skew_join(together, best, ["place"], [LIST, YEAR], broadcast_rows=BROADCAST_GAINS, dims_rows=rows).drop("place")


def return_summaries(weekly_returns: DataFrame) -> DataFrame:
    """One small summary of weekly returns per ticker: ``requested_symbol, weeks, points``.

    The sorted returns are cut into runs of equal length, of which the middle return is
    kept.  Summaries merge, so lists and the market are answered without reading prices again.
    """
    returns = weekly_returns.groupBy(KEY).agg(F.array_sort(F.collect_list("weekly_return")).alias("returns"))
    counted = returns.select(KEY, F.size("returns").cast("long").alias("weeks"), "returns").where("weeks > 0")
    half = f"(weeks * {RANK_ERROR} div 1000)"
    middles = F.expr(f"transform(sequence(0L, (weeks - 1) div (2 * {half} + 1)), i -> returns[int(least(i * (2 * {half} + 1) + {half}, weeks - 1))])")
    return counted.select(KEY, "weeks", middles.alias("points"))


def _quantiles(ranks: Sequence[float]):
    """For ``mapInArrow``: the quantiles of each group's merged summaries.

    Rows are ``group, weeks, points``; those of one group follow each other.
    """
    def answer(parts: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(parts).combine_chunks()
        if not rows.num_rows:
            return
        group, weeks = rows.column(0).to_numpy(), rows.column(1).to_numpy()
        points = rows.column(2).combine_chunks()
        sizes, values = points.value_lengths().to_numpy(), points.flatten().to_numpy()
        run = 2 * (weeks * RANK_ERROR // 1000) + 1
        weights = np.repeat(run, sizes)
        weights[np.cumsum(sizes) - 1] = weeks - run * (sizes - 1)
        first = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
        total = np.add.reduceat(weeks, first)
        owner = np.repeat(np.repeat(np.arange(len(first)), np.diff(np.append(first, len(group)))), sizes)
        order = np.lexsort((values, owner))
        wanted = (np.cumsum(total) - total)[:, None] + total[:, None] * np.array(ranks)
        found = values[order][np.searchsorted(np.cumsum(weights[order]), wanted)]
        lists = pa.ListArray.from_arrays(np.arange(len(first) + 1, dtype=np.int32) * len(ranks), found.ravel())
        yield pa.RecordBatch.from_arrays([pa.array(group[first]), pa.array(total), lists], ["group", "weeks", "quantiles"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, last = [], None
        for batch in batches:
            if not batch.num_rows:
                continue
            group = batch.column(0).to_numpy()
            starts = np.flatnonzero(np.append(last is None or group[0] != last, group[1:] != group[:-1]))
            # The last group may go on in the next batch.
            if len(starts):
                yield from answer([*held, batch.slice(0, starts[-1])])
                held = []
            held.append(batch.slice(starts[-1] if len(starts) else 0))
            last = group[-1]
        if held:
            yield from answer(held)

    return run


GROUP_QUANTILES = "group long, weeks long, quantiles array<double>"


def _list_quantiles(entries: DataFrame, summaries: DataFrame, tickers: int) -> DataFrame:
    """Quantiles of each list's returns.

    Only tickers are gathered by list; the summaries then reach them by broadcast, so
    that no list entry carries a summary through a shuffle.  Summaries too many to
    broadcast do travel with the entries.
    """
    summary = ["weeks", "points"]
    if tickers <= BROADCAST_SUMMARIES:
        members = entries.groupBy(LIST).agg(F.collect_list(KEY).alias("members")).select(LIST, F.explode("members").alias(KEY))
        held = members.join(F.broadcast(summaries), KEY).select(LIST, *summary)
    else:
        joined = skew_join(entries.select(LIST, KEY), summaries, [KEY], [LIST], dims_rows=tickers, broadcast_rows=BROADCAST_SUMMARIES)
        held = joined.select(LIST, *summary).repartition(LIST).sortWithinPartitions(LIST)
    return held.mapInArrow(_quantiles(list(QUANTILES.values())), GROUP_QUANTILES)


def _market_quantiles(summaries: DataFrame, tickers: int) -> DataFrame:
    """Quantiles of all returns, from one finer summary per ``BLOCK_TICKERS`` tickers."""
    block = F.pmod(F.xxhash64(KEY), F.lit(1 + tickers // BLOCK_TICKERS)).alias("block")
    blocks = summaries.select(block, "weeks", "points").repartition("block").sortWithinPartitions("block")
    ranks = [(i + 0.5) / BLOCK_POINTS for i in range(BLOCK_POINTS)]
    merged = blocks.mapInArrow(_quantiles(ranks), GROUP_QUANTILES)
    points = merged.select("weeks", F.posexplode("quantiles").alias("i", "point"))
    return points.agg(
        F.sum(F.when(F.col("i") == 0, F.col("weeks"))).alias("weeks"),
        F.percentile("point", F.array(*map(F.lit, QUANTILES.values())), F.col("weeks")).alias("quantiles"),
    ).where("weeks > 0")


def return_quantiles(entries: DataFrame, summaries: DataFrame) -> DataFrame:
    """Low, middle and high weekly returns of each ticker, each list and the whole market.

    ``summaries`` comes from :func:`return_summaries` and should be materialised.  A list
    counts each of its tickers once, the market every ticker once.  Quantiles are
    off by at most 1% of the returns in rank and the same in every run; ``weeks`` is exact.
    """
    tickers = summaries.count()
    no_list, no_ticker = F.lit(None).cast("long").alias(LIST), F.lit(None).cast("string").alias(KEY)
    run = f"(2 * (weeks * {RANK_ERROR} div 1000) + 1)"
    own = F.array(*[F.expr(f"points[int(ceil({q}D * weeks / {run})) - 1]") for q in QUANTILES.values()])
    levels = [
        summaries.select(F.lit("ticker").alias("level"), no_list, KEY, "weeks", own.alias("quantiles")),
        _list_quantiles(entries, summaries, tickers).select(F.lit("list").alias("level"), F.col("group").alias(LIST), no_ticker, "weeks", "quantiles"),
        _market_quantiles(summaries, tickers).select(F.lit("market").alias("level"), no_list, no_ticker, "weeks", "quantiles"),
    ]
    together = levels[0].unionByName(levels[1]).unionByName(levels[2])
    return together.select("level", LIST, KEY, "weeks", *[F.col("quantiles")[i].alias(name) for i, name in enumerate(QUANTILES)])
