"""Per-list reports and portfolios equal a plain Python computation of every list."""

from __future__ import annotations

from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import datetime as dt

from tickertape.operators.returns import ticker_summary
from tickertape.plans import lists as per_list
from tickertape.sources.company_lists import list_entries, list_members
from tickertape.sources.prices import clean_prices
from tickertape.sources.tables import read_table

from conftest import data_dir

UNIT = Decimal("0.0001")


def plain(value, places: int) -> str:
    text = str(Decimal(repr(value)).quantize(Decimal(1).scaleb(-places), ROUND_HALF_UP))
    text = text.rstrip("0")
    return text + "0" if text.endswith(".") else text


def units(value) -> int:
    return int(Decimal(repr(value)).quantize(UNIT, ROUND_HALF_UP) / UNIT)


def ticker_facts(price_rows):
    series = defaultdict(list)
    for r in price_rows:
        series[r.requested_symbol].append((r.trade_date, r.close_price))
    facts = {}
    for sym, rows in series.items():
        rows.sort()
        (d0, c0), (d1, c1) = rows[0], rows[-1]
        window = [x for x in rows if dt.date(2025, 1, 1) <= x[0] <= dt.date(2025, 6, 30)]
        weeks = {}
        for d, c in rows:
            weeks[d - dt.timedelta(days=d.weekday())] = (d, c)
        ordered = sorted(weeks.items())
        worst = None
        for (_, (_, prev)), (monday, (d, c)) in zip(ordered, ordered[1:]):
            ret = (c - prev) / prev
            if worst is None or (ret, monday) < (worst[0], worst[1]):
                worst = (ret, monday, d, prev, c)
        cagr = None
        if window:
            (w0, v0), (w1, v1) = window[0], window[-1]
            cagr = ((v1 / v0) ** (1 / 6) - 1, w0, w1, v0, v1)
        facts[sym] = ((c1 - c0) / c0, d0, d1, c0, c1, cagr, worst)
    return facts


def naive_portfolio(prices: dict[str, tuple[int, int]], alloc: int):
    base = {s: alloc // p for s, (p, _) in prices.items()}
    cash = sum(alloc - base[s] * p for s, (p, _) in prices.items())
    extra = dict.fromkeys(prices, 0)
    order = sorted(prices, key=lambda s: (prices[s][0], s))
    bought = True
    while bought:
        bought = False
        for s in order:
            if cash >= prices[s][0]:
                extra[s] += 1
                cash -= prices[s][0]
                bought = True
    shares = {s: base[s] + extra[s] for s in prices}
    invested = sum(shares[s] * p for s, (p, _) in prices.items())
    value = sum(shares[s] * e for s, (_, e) in prices.items())
    buys = ";".join(f"{s}:{extra[s]}" for s in sorted(prices) if extra[s] > 0) or "none"
    return sum(shares.values()), invested, cash, value, buys


def expected_rows(entries, facts, list_ids):
    by_list = {list_id: {} for list_id in list_ids}
    for r in entries:
        by_list[r.list_id][r.requested_symbol] = r.company_name
    out = set()
    for list_id, members in by_list.items():
        priced = {s: facts[s] for s in members if s in facts}
        if priced:
            s = min(priced, key=lambda k: (-priced[k][0], k))
            g, d0, d1, c0, c1, _, _ = priced[s]
            out.add((list_id, "max_relative_gain", s, members[s], round(g, 6), str(d0), str(d1),
                     f"start_close={plain(c0, 4)} | end_close={plain(c1, 4)}"))
            with_cagr = {k: v[5] for k, v in priced.items() if v[5] is not None}
            if with_cagr:
                s = min(with_cagr, key=lambda k: (-with_cagr[k][0], k))
                c, w0, w1, v0, v1 = with_cagr[s]
                out.add((list_id, "max_monthly_cagr_jan_to_jun", s, members[s], round(c, 6),
                         str(w0), str(w1),
                         f"start_close={plain(v0, 4)} | end_close={plain(v1, 4)} | months=6"))
            with_week = {k: v[6] for k, v in priced.items() if v[6] is not None}
            if with_week:
                s = min(with_week, key=lambda k: (with_week[k][0], k, with_week[k][1]))
                ret, monday, d, prev, c = with_week[s]
                out.add((list_id, "max_single_week_drop", s, members[s], round(ret, 6),
                         str(monday), str(d),
                         f"previous_week_close={plain(prev, 4)} | week_close={plain(c, 4)}"))
        money = {s: (units(v[3]), units(v[4])) for s, v in priced.items() if units(v[3]) > 0}
        shares, invested, cash, value, buys = naive_portfolio(money, 10_000 * 10_000)
        details = (
            f"total_invested={plain(float(Decimal(invested) * UNIT), 2)} | "
            f"cash_remaining={plain(float(Decimal(cash) * UNIT), 2)} | total_shares={shares} | "
            f"extra_share_strategy=maximize_utilization | extra_share_buys={buys}"
        )
        out.add((list_id, "equal_weight_portfolio_end_value", None, None,
                 float(Decimal(value) * UNIT), None, None, details))
    return out


def test_report_per_list_equals_plain_python(spark):
    folder = data_dir("odd")
    prices = clean_prices(read_table(spark, folder, "price_history"))
    lists = read_table(spark, folder, "company_lists")
    members = list_members(lists)
    got = {tuple(r) for r in per_list.report_per_list(members, ticker_summary(prices)).collect()}
    list_ids = [r.list_id for r in lists.select("list_id").distinct().collect()]
    want = expected_rows(list_entries(lists).collect(), ticker_facts(prices.collect()), list_ids)
    assert len(got) == len(want)
    assert got == want


def test_portfolio_laws_per_list(spark):
    folder = data_dir("odd")
    prices = clean_prices(read_table(spark, folder, "price_history"))
    lists = read_table(spark, folder, "company_lists")
    entries = list_members(lists)
    summary = ticker_summary(prices)
    rows = per_list.portfolio_per_list(entries, summary).collect()
    assert len(rows) == lists.select("list_id").distinct().count()
    for r in rows:
        assert r.total_invested + r.cash_remaining == Decimal(10_000) * r.tickers
    compared = per_list.strategy_comparison(entries, summary).collect()
    assert len(compared) == len(rows)
    assert all(r.dearest_cash >= 0 and r.cheapest_cash >= 0 for r in compared)
