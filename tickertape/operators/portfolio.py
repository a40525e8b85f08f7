"""Equal-weight whole-share portfolios with leftover cash reinvested.

Money is exact: prices and allocations are rounded half up to 4 places and the
arithmetic runs on whole units of 0.0001.  Prices and pooled cash are ``long``
columns; allocations and portfolio totals are wide decimals.

Reinvestment spends a pooled cash amount ``C`` on extra shares, one share per
affordable ticker per pass over the tickers in strategy order, until a pass
buys nothing.  Buying share by share could take millions of steps, so the same
purchases are made in *phases*:

1. keep the tickers whose price is at most ``C``; stop if there are none;
2. take the longest run from the front of those whose prices sum to at most
   ``C``; call the sum ``T``;
3. give each ticker of the run ``C div T`` extra shares, set ``C`` to
   ``C mod T`` and repeat.

Cheapest first, a pass buys exactly that run and repeats while ``C >= T``.
Dearest first, a pass either buys the whole affordable list (and repeats the
same way) or stops at a ticker it cannot afford; then ``C div T`` is 1 and the
tickers before it stay out of reach, so starting again from the top equals
continuing the pass.  ``C mod T < C / 2``, so there are at most 63 phases for a
``long`` amount.

Each portfolio's tickers are folded inside one row with Spark's higher-order
functions; portfolios (lists, requests) are independent rows processed in
parallel.  A portfolio with more tickers than ``MAX_FOLD_TICKERS`` runs the
same phases as distributed aggregates instead
(:mod:`tickertape.operators.large_portfolios`); :func:`oversized` finds them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertape.functions.money import UNITS_TYPE, money, money_from_units, money_units, wide_money_units

MAXIMIZE_UTILIZATION = "maximize_utilization"
EXPENSIVE_FIRST = "expensive_first"
STRATEGIES = (MAXIMIZE_UTILIZATION, EXPENSIVE_FIRST)

DEFAULT_ALLOCATION = 10_000.0

# Most phases a long amount can need, plus the final phase that buys nothing.
MAX_PHASES = 64

# Largest portfolio folded inside one row (about 8 MB of positions).
MAX_FOLD_TICKERS = 200_000

KEY = "requested_symbol"


def check_strategy(strategy: str) -> str:
    if strategy not in STRATEGIES:
        raise ValueError(
            f"unknown leftover strategy {strategy!r}; expected one of {STRATEGIES}"
        )
    return strategy


def check_allocation(allocation: float) -> float:
    if allocation != allocation or allocation < 0 or allocation == float("inf"):
        raise ValueError("allocation per stock must be a finite amount of at least 0")
    return allocation


def _amount(value: float | Column) -> Column:
    return value if isinstance(value, Column) else F.lit(float(value))


def allocate(endpoints: DataFrame, allocation: float | Column = DEFAULT_ALLOCATION) -> DataFrame:
    """Adds the whole-share purchase columns without dropping any row.

    Adds ``p_units``, ``e_units``, ``alloc_units``, ``base_shares`` and
    ``leftover_units``; they are null where ``start_close`` is null or rounds
    to 0 at 4 places, so such rows (for example list entries without prices)
    take no part in a portfolio.
    """
    if not isinstance(allocation, Column):
        check_allocation(float(allocation))
    p_units = money_units(F.col("start_close"))
    usable = p_units > 0
    return (
        endpoints.withColumn("p_units", F.when(usable, p_units))
        .withColumn("e_units", F.when(usable, money_units(F.col("end_close"))))
        .withColumn("alloc_units", wide_money_units(_amount(allocation)))
        .withColumn("base_shares", F.expr("alloc_units div p_units").cast("long"))
        # Less than one share's price, so it fits a long whatever the allocation.
        .withColumn("leftover_units", (F.col("alloc_units") % F.col("p_units")).cast("long"))
    )


def whole_share_allocation(
    endpoints: DataFrame,
    allocation: float | Column = DEFAULT_ALLOCATION,
) -> DataFrame:
    """Whole shares bought with ``allocation`` at each ticker's first close.

    ``endpoints`` has ``start_close`` and ``end_close``; every other column
    passes through.  ``allocation`` is a number or a column (one amount per
    row, for example per request).  A price that rounds to 0 at 4 places is
    left out; a price above the allocation buys 0 shares and leaves the whole
    allocation over.  See :func:`allocate` for the added columns.
    """
    return allocate(endpoints, allocation).where(F.col("p_units").isNotNull())


def allocation_columns(allocated: DataFrame) -> DataFrame:
    """The public columns of :func:`whole_share_allocation` for one portfolio."""
    return allocated.select(
        KEY,
        money(F.col("start_close")).alias("start_close"),
        money(F.col("end_close")).alias("end_close"),
        "base_shares",
        money_from_units(F.col("leftover_units")).alias("leftover"),
    )


_PHASE_TYPE = "array<struct<cash:bigint,k1:bigint,k2:string,q:bigint>>"

# One phase: the affordable tickers, the run from their front that fits the
# cash, then the new state.  ``acc`` is the fold state, ``x`` a position.
_PHASE_STEP = f"""
(acc, i) -> IF(acc.done, acc,
  aggregate(
    filter(items, x -> x.p <= acc.cash),
    named_struct('total', 0L, 'k1', 0L, 'k2', '', 'stop', false),
    (s, x) -> IF(s.stop OR s.total + x.p > acc.cash,
                 named_struct('total', s.total, 'k1', s.k1, 'k2', s.k2, 'stop', true),
                 named_struct('total', s.total + x.p, 'k1', x.k1, 'k2', x.k2, 'stop', false)),
    s -> IF(s.total = 0,
            named_struct('cash', acc.cash, 'done', true, 'phases', acc.phases),
            named_struct('cash', acc.cash % s.total, 'done', false,
                         'phases', concat(acc.phases, array(named_struct(
                             'cash', acc.cash, 'k1', s.k1, 'k2', s.k2,
                             'q', acc.cash div s.total)))))))
"""

_FOLD = f"""
aggregate(sequence(1, {MAX_PHASES}),
          named_struct('cash', pool, 'done', false, 'phases', cast(array() AS {_PHASE_TYPE})),
          {_PHASE_STEP})
"""

# Extra shares of position x: the phases whose affordable run reached it.
_EXTRA = """
aggregate(fold.phases, 0L,
          (t, ph) -> t + IF(x.p <= ph.cash
                            AND (x.k1 < ph.k1 OR (x.k1 = ph.k1 AND x.k2 <= ph.k2)),
                            ph.q, 0L))
"""

_WITH_EXTRA = f"""
transform(items, x -> named_struct(
  'requested_symbol', x.k2, 'p', x.p, 'e', x.e, 'base', x.base, 'extra', {_EXTRA}))
"""


def portfolio_aggregates(strategy: str | Column = MAXIMIZE_UTILIZATION) -> list[Column]:
    """Aggregates that gather one portfolio's positions from :func:`allocate` rows.

    ``items`` (positions sorted in strategy order), ``pool`` (pooled leftover
    units) and ``tickers``.  Rows without a usable price are skipped.  Use them
    in a ``groupBy(portfolio keys).agg(...)`` next to other aggregates, then
    :func:`fold_portfolios`.  ``strategy`` is a name or a column that is
    constant within a portfolio.
    """
    if isinstance(strategy, str):
        check_strategy(strategy)
        strategy = F.lit(strategy)
    dearest_first = strategy == F.lit(EXPENSIVE_FIRST)
    usable = F.col("p_units").isNotNull()
    item = F.struct(
        F.when(dearest_first, -F.col("p_units")).otherwise(F.col("p_units")).alias("k1"),
        F.col(KEY).alias("k2"),
        F.col("p_units").alias("p"),
        F.col("e_units").alias("e"),
        F.col("base_shares").alias("base"),
    )
    return [
        F.array_sort(F.collect_list(F.when(usable, item))).alias("items"),
        F.coalesce(F.sum(F.when(usable, F.col("leftover_units"))), F.lit(0))
        .cast("long")
        .alias("pool"),
        F.count(F.when(usable, F.lit(1))).alias("tickers"),
    ]


def fold_portfolios(grouped: DataFrame) -> DataFrame:
    """Runs the reinvestment fold on rows holding ``items``, ``pool`` and ``tickers``.

    Replaces ``items`` and ``pool`` with ``positions`` (array of
    ``requested_symbol, p, e, base, extra``) and ``cash_units`` (the final
    pool); other columns pass through.  Callers route portfolios above
    ``MAX_FOLD_TICKERS`` elsewhere (see :func:`oversized`).
    """
    folded = grouped.withColumn("fold", F.expr(_FOLD))
    return (
        folded.withColumn("positions", F.expr(_WITH_EXTRA))
        .withColumn("cash_units", F.col("fold.cash"))
        .drop("items", "pool", "fold")
    )


def reinvest(
    allocated: DataFrame,
    group_cols: Sequence[str] = (),
    strategy: str | Column = MAXIMIZE_UTILIZATION,
) -> DataFrame:
    """Folds each portfolio's pooled leftovers into extra shares, one row each.

    ``allocated`` is the output of :func:`allocate` or
    :func:`whole_share_allocation` with the portfolio key columns
    ``group_cols`` (none: one portfolio of every row).  Returns one row per
    portfolio: ``group_cols``, ``tickers``, ``positions`` and ``cash_units``.
    Use it for portfolios within ``MAX_FOLD_TICKERS``; :func:`reinvest_positions`
    handles any size.
    """
    grouped = allocated.groupBy(*group_cols).agg(*portfolio_aggregates(strategy))
    return fold_portfolios(grouped)


def oversized(
    allocated: DataFrame, group_cols: Sequence[str], limit: int = MAX_FOLD_TICKERS
) -> DataFrame | None:
    """Keys of the portfolios with more than ``limit`` priced positions, or None.

    The keys are materialised; there are at most ``rows / limit`` of them, so
    they can be broadcast.
    """
    from tickertape.operators.joins import materialize_counted

    sizes = (
        allocated.where(F.col("p_units").isNotNull())
        .groupBy(*group_cols)
        .agg(F.count(F.lit(1)).alias("_size"))
        .where(F.col("_size") > limit)
    )
    keys, found = materialize_counted(sizes.select(*group_cols, F.lit(True).alias("_oversized")))
    return None if found == 0 else keys


def mark_oversized(allocated: DataFrame, group_cols: Sequence[str], keys: DataFrame) -> DataFrame:
    """Adds ``_oversized`` (true for rows of the portfolios in ``keys``)."""
    if not group_cols:
        return allocated.withColumn("_oversized", F.lit(True))
    return allocated.join(F.broadcast(keys), list(group_cols), "left").withColumn(
        "_oversized", F.coalesce(F.col("_oversized"), F.lit(False))
    )


def _find_oversized(
    allocated: DataFrame, group_cols: Sequence[str], limit: int, max_size: int | None
) -> DataFrame | None:
    if max_size is not None and max_size <= limit:
        return None
    return oversized(allocated, group_cols, limit)


def reinvest_positions(
    allocated: DataFrame,
    group_cols: Sequence[str] = (),
    strategy: str | Column = MAXIMIZE_UTILIZATION,
    limit: int = MAX_FOLD_TICKERS,
    max_size: int | None = None,
) -> DataFrame:
    """One row per position after reinvestment, for portfolios of any size.

    Columns: ``group_cols``, ``requested_symbol``, ``p``, ``e``, ``base``,
    ``extra`` (units and share counts) and ``cash_units``.  Portfolios within
    ``limit`` are folded in one row each; larger ones run distributed.
    ``max_size``, an upper bound on any portfolio's positions known to the
    caller, skips the search for oversized portfolios when it is within
    ``limit``.
    """
    from tickertape.operators.large_portfolios import distributed_reinvest

    def unfolded(df: DataFrame) -> DataFrame:
        # Positions are opened with the finished fold beside them; computed inside
        # an array of positions, Spark would run the fold again for each one.
        grouped = df.groupBy(*group_cols).agg(*portfolio_aggregates(strategy))
        opened = grouped.withColumn("fold", F.expr(_FOLD)).select(
            *group_cols, "fold", F.explode("items").alias("x")
        )
        return opened.select(
            *group_cols, F.col("x.k2").alias(KEY), "x.p", "x.e", "x.base",
            F.expr(_EXTRA).alias("extra"), F.col("fold.cash").alias("cash_units"),
        )

    keys = _find_oversized(allocated, group_cols, limit, max_size)
    if keys is None:
        return unfolded(allocated)
    marked = mark_oversized(allocated, group_cols, keys)
    large = distributed_reinvest(
        marked.where(F.col("_oversized")).drop("_oversized"), group_cols, strategy
    )
    if not group_cols:
        return large
    small = unfolded(marked.where(~F.col("_oversized")).drop("_oversized"))
    return small.unionByName(large)


def position_rows(positions: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Money and share columns of :func:`reinvest_positions` rows.

    ``requested_symbol``, ``start_close``, ``end_close`` (4-place decimals),
    ``base_shares``, ``extra_shares``, ``shares``, ``invested``,
    ``end_value`` and ``cash_remaining``.
    """
    shares = F.col("base") + F.col("extra")
    return positions.select(
        *group_cols,
        KEY,
        money_from_units(F.col("p")).alias("start_close"),
        money_from_units(F.col("e")).alias("end_close"),
        F.col("base").alias("base_shares"),
        F.col("extra").alias("extra_shares"),
        shares.alias("shares"),
        money_from_units(shares.cast(UNITS_TYPE) * F.col("p")).alias("invested"),
        money_from_units(shares.cast(UNITS_TYPE) * F.col("e")).alias("end_value"),
        money_from_units(F.col("cash_units")).alias("cash_remaining"),
    )


def totals_of_positions(positions: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Portfolio totals from :func:`reinvest_positions` rows, one row per portfolio.

    The extra-buy list is one text per portfolio by definition; it is built
    from the positions that bought extra shares only.
    """
    shares = F.col("base") + F.col("extra")
    buys = F.array_join(
        F.transform(
            F.array_sort(
                F.collect_list(
                    F.when(F.col("extra") > 0, F.struct(F.col(KEY).alias("s"), F.col("extra").alias("n")))
                )
            ),
            lambda x: F.concat(x["s"], F.lit(":"), x["n"].cast("string")),
        ),
        ";",
    )
    return positions.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("tickers"),
        F.sum(shares).cast("long").alias("total_shares"),
        money_from_units(F.sum(shares.cast(UNITS_TYPE) * F.col("p"))).alias("total_invested"),
        money_from_units(F.first("cash_units")).alias("cash_remaining"),
        money_from_units(F.sum(shares.cast(UNITS_TYPE) * F.col("e"))).alias("end_value"),
        F.when(buys == "", F.lit("none")).otherwise(buys).alias("extra_share_buys"),
    )


def explode_positions(portfolios: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """One row per position of :func:`reinvest` output.

    Columns: ``group_cols``, ``requested_symbol``, ``start_close``,
    ``end_close`` (4-place decimals), ``base_shares``, ``extra_shares``,
    ``shares``, ``invested``, ``end_value`` and ``cash_remaining``.
    """
    pos = portfolios.select(
        *group_cols, F.explode("positions").alias("pos"), "cash_units"
    )
    shares = F.col("pos.base") + F.col("pos.extra")
    return pos.select(
        *group_cols,
        F.col("pos.requested_symbol").alias(KEY),
        money_from_units(F.col("pos.p")).alias("start_close"),
        money_from_units(F.col("pos.e")).alias("end_close"),
        F.col("pos.base").alias("base_shares"),
        F.col("pos.extra").alias("extra_shares"),
        shares.alias("shares"),
        money_from_units(shares.cast(UNITS_TYPE) * F.col("pos.p")).alias("invested"),
        money_from_units(shares.cast(UNITS_TYPE) * F.col("pos.e")).alias("end_value"),
        money_from_units(F.col("cash_units")).alias("cash_remaining"),
    )


_WIDE_TOTAL = (
    "aggregate(positions, CAST(0 AS DECIMAL(38,0)), "
    "(t, x) -> CAST(t + CAST(x.base + x.extra AS DECIMAL(38,0)) * x.{} AS DECIMAL(38,0)))"
)

_TOTALS = {
    "total_shares": "aggregate(positions, 0L, (t, x) -> t + x.base + x.extra)",
    "invested_units": _WIDE_TOTAL.format("p"),
    "value_units": _WIDE_TOTAL.format("e"),
    "buys": (
        "array_join(transform(array_sort(filter(transform(positions, "
        "x -> named_struct('s', x.requested_symbol, 'n', x.extra)), y -> y.n > 0)), "
        "z -> concat(z.s, ':', cast(z.n AS string))), ';')"
    ),
}


def with_totals(folded: DataFrame) -> DataFrame:
    """Adds portfolio totals to rows of ``fold_portfolios`` output.

    ``total_shares``, ``total_invested``, ``cash_remaining``, ``end_value``
    (idle cash excluded) and ``extra_share_buys`` (``SYM:n`` by ticker, or
    ``none``).
    """
    out = folded
    for name, expr in _TOTALS.items():
        out = out.withColumn(name, F.expr(expr))
    return (
        out.withColumn("total_invested", money_from_units(F.col("invested_units")))
        .withColumn("cash_remaining", money_from_units(F.col("cash_units")))
        .withColumn("end_value", money_from_units(F.col("value_units")))
        .withColumn(
            "extra_share_buys",
            F.when(F.col("buys") == "", F.lit("none")).otherwise(F.col("buys")),
        )
        .drop("invested_units", "value_units", "buys")
    )


TOTAL_COLUMNS = [
    "tickers",
    "total_shares",
    "total_invested",
    "cash_remaining",
    "end_value",
    "extra_share_buys",
]


def portfolios_with_totals(
    allocated: DataFrame,
    group_cols: Sequence[str],
    strategy: str | Column = MAXIMIZE_UTILIZATION,
    extra_aggs: Sequence[Column] = (),
    limit: int = MAX_FOLD_TICKERS,
    max_size: int | None = None,
) -> DataFrame:
    """One row per portfolio with its totals and ``extra_aggs``, for any size.

    Portfolios within ``limit`` positions are gathered by one aggregate (with
    ``extra_aggs``) and folded in their row.  The positions of larger ones
    are left out of that aggregate and reinvested by the distributed phases;
    their totals then replace the empty ones of the fold.  ``max_size`` is as
    in :func:`reinvest_positions`.
    """
    from tickertape.operators.large_portfolios import distributed_reinvest

    keys = _find_oversized(allocated, group_cols, limit, max_size)
    if keys is None:
        grouped = allocated.groupBy(*group_cols).agg(*portfolio_aggregates(strategy), *extra_aggs)
        return with_totals(fold_portfolios(grouped))
    marked = mark_oversized(allocated, group_cols, keys)
    small_only = marked.withColumn(
        "p_units", F.when(~F.col("_oversized"), F.col("p_units"))
    ).drop("_oversized")
    grouped = small_only.groupBy(*group_cols).agg(*portfolio_aggregates(strategy), *extra_aggs)
    folded = with_totals(fold_portfolios(grouped))
    large_rows = marked.where(F.col("_oversized")).drop("_oversized")
    large = totals_of_positions(
        distributed_reinvest(large_rows, group_cols, strategy), group_cols
    ).select(*group_cols, *[F.col(c).alias(f"_large_{c}") for c in TOTAL_COLUMNS])
    keys_cols = list(group_cols) or ["_all"]
    if not group_cols:
        folded = folded.withColumn("_all", F.lit(0))
        large = large.withColumn("_all", F.lit(0))
    joined = folded.join(large, keys_cols, "left")
    for c in TOTAL_COLUMNS:
        joined = joined.withColumn(c, F.coalesce(F.col(f"_large_{c}"), F.col(c)))
    return joined.drop(*[f"_large_{c}" for c in TOTAL_COLUMNS], "_all")
