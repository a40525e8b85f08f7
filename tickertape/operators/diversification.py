"""How alike the tickers of a company list move."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertape.llm.numbering import numbered
from tickertape.operators.joins import materialize_counted, skew_join
from tickertape.operators.series import KEY

# Tickers are compared in blocks.  Two blocks of this size meet in one task, with some 100 MB.
MOST_PER_BLOCK = 2_000
LEAST_PER_BLOCK = 32
# Few tickers still make this many blocks, so that all cores have work.
BLOCKS = 24
# Tickers compared at once with a whole block, and pairs compared at once one by one.
SLAB = 256
PAIRS_AT_ONCE = 2_000
# Pairs are compared one by one where fewer than one in this many of a slab are wanted.
SPARSE = 16
# Sums of squares lose digits where the spread is a smaller share of them than this.
LEAST_SPREAD = 1e-4

COMPARED = "symbol_a string, symbol_b string, lists long, weeks long, correlation double"


def _one_by_one(returns: np.ndarray, seen: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Common weeks and correlation of the rows ``a`` and ``b``; NaN where a side never changes."""
    weeks, found = np.zeros(len(a)), np.full(len(a), np.nan)
    for at in range(0, len(a), PAIRS_AT_ONCE):
        now = slice(at, at + PAIRS_AT_ONCE)
        both = (seen[a[now]] * seen[b[now]]).astype(bool)
        weeks[now] = n = both.sum(axis=1)
        off, changes = [], n > 1
        for side in (a[now], b[now]):
            x = returns[side]
            changes &= np.where(both, x, -np.inf).max(axis=1, initial=-np.inf) > np.where(both, x, np.inf).min(axis=1, initial=np.inf)
            mean = np.where(both, x, 0).sum(axis=1) / np.maximum(n, 1)
            off.append(np.where(both, x - mean[:, None], 0))
        x, y = off
        value = (x * y).sum(axis=1) / np.sqrt((x * x).sum(axis=1) * (y * y).sum(axis=1))
        found[now] = np.where(changes, value, np.nan)
    return weeks, found


def _all_at_once(returns: np.ndarray, seen: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Like :func:`_one_by_one`, by matrix products over all rows that ``a`` and ``b`` span."""
    rows, columns = slice(a.min(), a.max() + 1), slice(b.min(), b.max() + 1)
    at = a - rows.start, b - columns.start
    mean = returns.sum(axis=1) / np.maximum(seen.sum(axis=1), 1)

    def parts(some: slice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        x = (returns[some] - mean[some, None]) * seen[some]
        return seen[some], x, x * x

    (one_a, x, xx), (one_b, y, yy) = parts(rows), parts(columns)
    n, sx, sy, sxx, syy, sxy = ((p @ q.T)[at] for p, q in ((one_a, one_b), (x, one_b), (one_a, y), (xx, one_b), (one_a, yy), (x, y)))
    spread_x, spread_y = sxx - sx * sx / n, syy - sy * sy / n
    found = (sxy - sx * sy / n) / np.sqrt(spread_x * spread_y)
    unsure = ~((spread_x > LEAST_SPREAD * sxx) & (spread_y > LEAST_SPREAD * syy)) & (n > 0)
    found[unsure] = _one_by_one(returns, seen, a[unsure], b[unsure])[1]
    return n, found


def _compare(pairs: pa.Table, series: pa.Table) -> pa.Table:
    """The rows of ``COMPARED`` for ``pairs`` of tickers whose weekly returns are in ``series``."""
    pairs, series = pairs.sort_by("a"), series.sort_by("id").combine_chunks()
    ids, names = series["id"].to_numpy(), series[KEY]
    a, b = (np.searchsorted(ids, pairs[side].to_numpy()) for side in "ab")
    weeks, values = (series[name].combine_chunks() for name in ("weeks", "returns"))
    owner = np.repeat(np.arange(len(ids)), weeks.value_lengths().to_numpy(zero_copy_only=False))
    known, week = np.unique(weeks.flatten().to_numpy(), return_inverse=True)
    returns, seen = np.zeros((len(ids), len(known))), np.zeros((len(ids), len(known)))
    returns[owner, week], seen[owner, week] = values.flatten().to_numpy(), 1

    n, found = np.zeros(len(a)), np.full(len(a), np.nan)
    slabs = np.searchsorted(a, np.arange(0, len(ids) + SLAB, SLAB))
    with np.errstate(all="ignore"):
        for start, end in zip(slabs, slabs[1:]):
            if start < end:
                x, y = a[start:end], b[start:end]
                cells = (np.ptp(x) + 1) * (np.ptp(y) + 1)
                n[start:end], found[start:end] = (_one_by_one if SPARSE * len(x) < cells else _all_at_once)(returns, seen, x, y)
    columns = [names.take(pa.array(a)), names.take(pa.array(b)), pairs["lists"], pa.array(n.astype(np.int64)), pa.array(found, from_pandas=True)]
    return pa.table(columns, names=["symbol_a", "symbol_b", "lists", "weeks", "correlation"]).filter(pa.array(n > 0))


def list_pair_correlations(members: DataFrame, returns: DataFrame) -> DataFrame:
    """Correlation of the weekly returns of every two tickers that some list holds together.

    ``members`` has one row per ``list_id`` and ticker, ``returns`` one per ticker
    and ``week_start``.  ``lists`` counts the lists that hold both and ``weeks`` the
    weeks in which both have a return; pairs without such a week get no row.  The
    correlation is null for one week or if either ticker's returns never change.
    Each pair is compared once, however many lists hold it.  Returns travel once for
    every two blocks of tickers, not with every pair.
    """
    week = F.struct(F.unix_date("week_start").alias("week"), "weekly_return")
    gathered = (
        returns.groupBy(KEY).agg(F.array_sort(F.collect_list(week)).alias("s"))
        .select(KEY, F.col("s.week").alias("weeks"), F.col("s.weekly_return").alias("returns"))
    )
    series, tickers = materialize_counted(numbered(gathered, [F.col(KEY)], "id"))
    size = min(max(-(-tickers // BLOCKS), LEAST_PER_BLOCK), MOST_PER_BLOCK)
    blocks = tickers // size + 1

    held = skew_join(members.select("list_id", KEY), series.select(KEY, "id"), [KEY], ["list_id"], dims_rows=tickers)
    one, other = (held.select("list_id", F.col("id").alias(side)) for side in "ab")
    # Numbers follow the order of the tickers, so the lesser ticker is in the lesser block.
    pairs = one.join(other, "list_id").where("a < b").groupBy("a", "b").agg(F.count(F.lit(1)).alias("lists"))
    pairs = pairs.withColumn("part", F.expr(f"a div {size} * {blocks} + b div {size}"))
    met = F.expr(f"transform(sequence(0L, {blocks - 1}L), k -> least(k, id div {size}) * {blocks} + greatest(k, id div {size}))")
    sent = series.withColumn("part", F.explode(met))
    return pairs.groupBy("part").cogroup(sent.groupBy("part")).applyInArrow(_compare, COMPARED)
