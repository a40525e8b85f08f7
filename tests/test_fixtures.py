"""Exact values on small tables built by the tests, including odd rows."""

from __future__ import annotations

import datetime as dt

import pytest

from tickertape.operators import portfolio as pf
from tickertape.operators.returns import monthly_cagr, relative_gain, ticker_summary
from tickertape.plans.report import report
from tickertape.sources.company_lists import company_names
from tickertape.sources.prices import clean_prices

D = dt.date

# Two invented companies over 2025; both tickers columns agree.
TWO_TICKER_ROWS = [
    ("2025-01-06", 20.0, 55.0),
    ("2025-01-24", 21.0, 60.0),
    ("2025-03-14", 18.0, 66.0),
    ("2025-06-27", 32.0, 77.0),
    ("2025-08-08", 40.0, 63.0),
    ("2025-08-15", 30.0, 66.0),
    ("2025-11-28", 36.0, 44.0),
]


def _prices(spark, rows):
    return spark.createDataFrame(
        rows, "symbol string, requested_symbol string, trade_date string, close_price string"
    )


def _lists(spark, rows):
    return spark.createDataFrame(rows, "list_id bigint, company_name string, symbol string")


@pytest.fixture()
def two_tickers(spark):
    rows = []
    for day, a, b in TWO_TICKER_ROWS:
        rows.append(("QUIN", "QUIN", day, str(a)))
        rows.append(("VOLT", "VOLT", day, str(b)))
    prices = clean_prices(_prices(spark, rows))
    names = company_names(_lists(spark, [(1, "Quince Works", "QUIN"), (1, "Voltaic Mills", "VOLT")]))
    return prices, names


def test_report_of_two_tickers(spark, two_tickers):
    prices, names = two_tickers
    rows = [tuple(r) for r in report(ticker_summary(prices), names).collect()]
    assert rows == [
        ("max_relative_gain", "QUIN", "Quince Works", 0.8, "2025-01-06", "2025-11-28",
         "start_close=20.0 | end_close=36.0"),
        # 500 and 181 shares leave 45, which buys two more of the cheaper one.
        ("equal_weight_portfolio_end_value", None, None, 26036.0, None, None,
         "total_invested=19995.0 | cash_remaining=5.0 | total_shares=683 | "
         "extra_share_strategy=maximize_utilization | extra_share_buys=QUIN:2"),
        ("max_monthly_cagr_jan_to_jun", "QUIN", "Quince Works", 0.081484, "2025-01-06", "2025-06-27",
         "start_close=20.0 | end_close=32.0 | months=6"),
        ("max_single_week_drop", "VOLT", "Voltaic Mills", -0.333333, "2025-11-24", "2025-11-28",
         "previous_week_close=66.0 | week_close=44.0"),
    ]


def _allocation(spark, prices, allocation=100.0):
    ends = spark.createDataFrame(
        [(sym, float(p), float(e)) for sym, p, e in prices],
        "requested_symbol string, start_close double, end_close double",
    )
    return pf.whole_share_allocation(ends, allocation)


REINVEST_PRICES = [("A", 7, 8), ("B", 35, 33), ("C", 60, 66), ("D", 130, 150)]


@pytest.mark.parametrize(
    "strategy, extra, shares, value, buys",
    [
        (pf.MAXIMIZE_UTILIZATION, {"A": 6, "B": 2, "C": 1, "D": 0}, 26, 424, "A:6;B:2;C:1"),
        (pf.EXPENSIVE_FIRST, {"A": 1, "B": 1, "C": 0, "D": 1}, 20, 435, "A:1;B:1;D:1"),
    ],
)
def test_reinvestment(spark, strategy, extra, shares, value, buys):
    allocated = _allocation(spark, REINVEST_PRICES)
    leftovers = {r.requested_symbol: float(r.leftover) for r in pf.allocation_columns(allocated).collect()}
    assert leftovers == {"A": 2.0, "B": 30.0, "C": 40.0, "D": 100.0}
    folded = pf.reinvest(allocated, (), strategy)
    got = {r.requested_symbol: r.extra_shares for r in pf.explode_positions(folded).collect()}
    assert got == extra
    totals = pf.with_totals(folded).first()
    assert totals.total_shares == shares
    assert float(totals.total_invested) == 400
    assert float(totals.cash_remaining) == 0
    assert float(totals.end_value) == value
    assert totals.extra_share_buys == buys


def test_exact_money(spark):
    allocated = _allocation(spark, [("PENNY", 0.07, 0.08)], allocation=7000.0)
    row = pf.allocation_columns(allocated).first()
    assert row.base_shares == 100_000
    assert float(row.leftover) == 0.0


def test_price_above_allocation_and_zero_price(spark):
    allocated = _allocation(spark, [("HIGH", 20000.0, 21000.0), ("ZERO", 0.00001, 1.0)], 10000.0)
    rows = {r.requested_symbol: r for r in pf.allocation_columns(allocated).collect()}
    assert set(rows) == {"HIGH"}
    assert rows["HIGH"].base_shares == 0
    assert float(rows["HIGH"].leftover) == 10000.0


def test_unknown_strategy_and_negative_allocation(spark):
    with pytest.raises(ValueError):
        pf.check_strategy("Expensive_First")
    with pytest.raises(ValueError):
        _allocation(spark, REINVEST_PRICES, allocation=-1.0)


def test_cleaning_rules(spark):
    rows = [
        ("X", "X", "2025-01-02", "12"),
        ("X", "X", "2025-01-02", "12.5"),  # same day, higher close wins
        ("Y", "X", "2025-01-03", "11"),
        ("W", "X", "2025-01-03", "11.0"),  # tie on close: least vendor ticker
        ("X", "X", "2025-02-30", "10"),  # impossible day
        ("X", "X", "20250104", "10"),  # unseparated date
        ("X", "X", None, "10"),
        ("X", "X", "2025-01-06", None),
        ("X", "X", "2025-01-07", "NaN"),
        ("X", "X", "2025-01-08", "0"),
        ("X", "X", "2025-01-09", "-3.5"),
        ("X", "X", "2025-01-10", " 12"),  # not plain number text
        ("X", "X", "2025-01-15", "12\n"),
        ("X", "X", "2025-01-16", "12\r"),
        ("X", "X", "2025-01-17\n", "12"),
        ("X", "X", "2025-01-13", "1.5e1"),
        ("X", None, "2025-01-14", "10"),
        ("0700", "0700", "2025-01-02", "5"),
    ]
    got = sorted(tuple(r) for r in clean_prices(_prices(spark, rows)).collect())
    assert got == [
        ("0700", "0700", D(2025, 1, 2), 5.0),
        ("W", "X", D(2025, 1, 3), 11.0),
        ("X", "X", D(2025, 1, 2), 12.5),
        ("X", "X", D(2025, 1, 13), 15.0),
    ]


def test_empty_prices_give_only_the_portfolio(spark):
    prices = clean_prices(_prices(spark, []))
    rows = [tuple(r) for r in report(ticker_summary(prices), None).collect()]
    assert rows == [
        ("equal_weight_portfolio_end_value", None, None, 0.0, None, None,
         "total_invested=0.0 | cash_remaining=0.0 | total_shares=0 | "
         "extra_share_strategy=maximize_utilization | extra_share_buys=none"),
    ]


def test_company_names_keep_exact_text(spark):
    rows = [
        (1, "Zeta Corp.", "ABC"),
        (2, "ZETA CORP", "ABC"),
        (3, None, "ABC"),
        (4, "lower", "abc"),
        (5, "Spaced", "ABC "),
        (6, None, "NONAME"),
        (7, "Dropped", None),
    ]
    got = dict(tuple(r) for r in company_names(_lists(spark, rows)).collect())
    assert got == {"ABC": "ZETA CORP", "abc": "lower", "ABC ": "Spaced", "NONAME": None}


def test_single_answers_combine_to_the_report(spark, two_tickers):
    from tickertape.plans import report as single

    prices, names = two_tickers
    combined = single.combine_results(
        single.max_relative_gain(prices, names),
        single.equal_weight_portfolio(prices),
        single.max_monthly_cagr(prices, names),
        single.max_weekly_drop(prices, names),
    )
    assert sorted(map(tuple, combined.collect()), key=str) == sorted(
        map(tuple, report(ticker_summary(prices), names).collect()), key=str
    )
    empty = clean_prices(_prices(spark, []))
    assert single.max_relative_gain(empty).count() == 0
    assert single.max_weekly_drop(empty).count() == 0
    assert single.equal_weight_portfolio(empty).first().value == 0.0
