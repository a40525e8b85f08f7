"""Point-in-time and period joins against plain comparisons of all pairs; sessions and revisions by hand."""

from __future__ import annotations

import datetime as dt
import random

from tickertape.operators.as_of import highest_known
from tickertape.operators.feed import close_revisions, feed_sessions
from tickertape.operators.intervals import dates_in_periods

START = dt.datetime(2025, 3, 3, 12, 0, 0, 5)
BARS = "symbol string, landed_at timestamp, trade_date date, close_price double"


def hours(n: float) -> dt.datetime:
    return START + dt.timedelta(hours=n)


def test_highest_known_equals_all_comparisons(spark):
    r = random.Random(1)
    facts = [(r.choice("abc"), hours(r.randrange(400)), r.randrange(50)) for _ in range(300)] + [("a", hours(7), None), (None, hours(1), 99), ("b", None, 99)]
    asked = [(r.choice("abcd"), hours(r.randrange(-40, 500))) for _ in range(200)] + [("a", hours(90))] * 2
    got = highest_known(
        spark.createDataFrame(facts, "name string, at timestamp, value long"), spark.createDataFrame(asked, "name string, at timestamp"), "name"
    )
    plain = {(k, t, max((v for n, at, v in facts if n == k and at and at <= t and v is not None), default=None)) for k, t in asked}
    rows = [tuple(x) for x in got.collect()]
    assert len(rows) == len(plain) and set(rows) == plain


def test_dates_in_periods_equal_all_comparisons(spark):
    r = random.Random(2)
    day = lambda n: dt.date(1970, 1, 1) + dt.timedelta(n)
    periods = [(r.choice("ab"), i, day(s := r.randrange(-60, 90)), day(s + r.choice([-1, 0, 1, 2, 7, 40, 300]))) for i in range(150)]
    dates = [(r.choice("abc"), i, day(r.randrange(-70, 400))) for i in range(120)] + [("a", 900, None)]
    got = dates_in_periods(
        spark.createDataFrame(periods, "k string, period long, low date, high date"), spark.createDataFrame(dates, "k string, id long, at date"), "k", "low", "high", "at"
    )
    plain = sorted((p, i) for k, p, low, high in periods for n, i, at in dates if n == k and at and low <= at <= high)
    assert sorted((x["period"], x["id"]) for x in got.collect()) == plain


def test_sessions_end_after_a_week_of_silence(spark):
    """A gap of exactly 168 hours parts two sessions, one microsecond less does not."""
    day = START.date()
    almost = hours(30 + 168) - dt.timedelta(microseconds=1)
    landed = [hours(0), hours(0), hours(3), hours(30), almost, almost + dt.timedelta(hours=168), hours(800)]
    rows = [("A", t, day, 5.0) for t in landed] + [("B", hours(1), day, 5.0), ("A", hours(500), day, float("nan")), ("C", hours(1), None, 5.0)]
    got = sorted(tuple(x) for x in feed_sessions(spark.createDataFrame(rows, BARS)).collect())
    second = almost + dt.timedelta(hours=168)
    assert got[0] == ("A", hours(0), almost, 4, None)
    assert got[1] == ("A", second, second, 1, 168.0)
    assert got[2][:4] == ("A", hours(800), hours(800), 1) and abs(got[2][4] - (800 - 366)) < 1e-6
    assert got[3] == ("B", hours(1), hours(1), 1, None) and len(got) == 4


def test_a_close_that_comes_back_starts_a_new_stretch(spark):
    day = START.date()
    closes = [10.0, 10.0, 11.0, 10.0, -1.0]
    rows = [("A", hours(i), day, c) for i, c in enumerate(closes)] + [("A", hours(2), day, 9.0), ("A", hours(0), day, 10.0), ("B", hours(9), day, 7.0)]
    got = sorted(tuple(x)[2:] for x in close_revisions(spark.createDataFrame(rows, BARS)).collect())
    assert got == [(7.0, hours(9), None, 1), (10.0, hours(0), hours(2), 2), (10.0, hours(3), None, 1), (11.0, hours(2), hours(3), 1)]
