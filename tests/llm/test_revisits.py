"""Revisits against a plain search for the latest earlier response."""

import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from tickertape.llm.revisits import canonical_url, resolve_revisits

SCHEMA = "capture_id long, url string, captured_at timestamp, revisit boolean, headers map<string,string>, found string"


def test_canonical_url(spark):
    same = ["http://www.Example.com/a/?b=2&a=1#x", "https://example.com:443/a?a=1&b=2", "//user@example.com/a/?a=1&&b=2"]
    other = ["http://example.com/A?a=1&b=2", "example.com/a", "https://example.com/a?a=1", ""]
    rows = spark.createDataFrame([(u,) for u in same + other], "u string").select(canonical_url(F.col("u"))).collect()
    assert {r[0] for r in rows[:3]} == {"example.com/a?a=1&b=2"}
    assert len({r[0] for r in rows}) == 5


def test_equals_plain_search(spark):
    r = random.Random(1)
    start = datetime(2024, 1, 1)
    rows = []
    for i in range(3000):
        url = "http://hot.example/" if r.random() < 0.4 else f"http://h.example/{r.randrange(60)}"
        headers = {"ETag": r.choice(["a", 'W/"b"', '"b"']), "Server": str(i), "DATE": str(i)} if r.random() < 0.8 else {"Last-Modified": r.choice("xy")}
        rows.append((i, url, start + timedelta(minutes=r.randrange(5000)), r.random() < 0.5, headers, "x"))
    rows += [(5000, None, start, True, None, "x"), (5001, "http://h.example/1", None, True, {}, "x"), (5002, "http://new.example", start, True, None, "x"), (5003, "http://h.example/1", start, None, None, "x")]
    out = {x["capture_id"]: x for x in resolve_revisits(spark.createDataFrame(rows, SCHEMA)).collect()}
    lower = lambda h: {k.lower(): v for k, v in (h or {}).items()}
    assert len(out) == sum(bool(x[3]) for x in rows)
    for i, url, at, revisit, headers, _ in rows:
        if not revisit:
            continue
        earlier = [(x[2], x[0], lower(x[4])) for x in rows if not x[3] and x[1] == url and url and at and x[2] < at]
        mine, got = lower(headers), out[i]
        if not earlier:
            assert got["outcome"] == "missing" and got["headers"] == mine
            continue
        _, source, stored = max(earlier, key=lambda x: x[:2])
        if "etag" in mine and "etag" in stored:
            changed = mine["etag"].removeprefix("W/") != stored["etag"].removeprefix("W/")
        else:
            changed = "last-modified" in mine and "last-modified" in stored and mine["last-modified"] != stored["last-modified"]
        assert got["outcome"] == ("changed" if changed else "resolved")
        assert got["response_id"] == (None if changed else source)
        assert got["headers"] == (mine if changed else stored | {k: v for k, v in mine.items() if k != "server"})


def test_empty_table(spark):
    assert resolve_revisits(spark.createDataFrame([], SCHEMA)).count() == 0
