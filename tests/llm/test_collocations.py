"""Collocations against a plain count, and summaries that lose no frequent key."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tickertape.llm import collocations as module
from tickertape.llm.collocations import Summary, collocations, frequent_runs


def plain_collocations(rows, longest, least, top, percent):
    seen, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = lang or "und"
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            seen[lang].update(tuple(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1))
    out = []
    for lang, count in seen.items():
        frequent = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        kept = []
        for p, a in frequent.items():
            longer = [b for q, b in frequent.items() if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q)))]
            if any(100 * b >= percent * a for b in longer):
                continue
            score, _, l, r = min((10**6 * a * a // (count[p[:k]] * count[p[k:]]), k, count[p[:k]], count[p[k:]]) for k in range(1, len(p)))
            kept.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i, p.decode(), -a, l, r, totals[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(kept)[:top], 1)]
    return sorted(out)


def made_up_texts():
    r = random.Random(8)
    words = ["New", "york", "CITY", "ähre", "Ähre", "𝛼", "of", "the", "a#b", "x"]
    rows = [(None, "en"), ("", None), (" .\n,", "en"), ("one", None)]
    for i in range(500):
        text = "".join(r.choices(words, range(1, 11))[0] + r.choice([" ", " ", "  ", "\t", ". ", "\n", ""]) for _ in range(r.randrange(60)))
        rows.append((text.replace("of", "of the state"), r.choice(["en", "en", "en", "de", None, "und"])))
    return rows


@pytest.mark.parametrize(("longest", "least", "top", "percent"), [(3, 10, 40, 50), (4, 3, 10_000, 30), (2, 2, 10_000, 50)])
def test_equals_a_plain_count(spark, longest, least, top, percent):
    rows = made_up_texts()
    docs = spark.createDataFrame([(t, l, 1) for t, l in rows], "text string, lang string, phrase int").repartition(6)
    got = collocations(docs, longest, least, top, percent)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, got.collect())) == plain_collocations(rows, longest, least, top, percent)


def test_nothing_frequent(spark):
    assert collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
    assert collocations(spark.createDataFrame([("a b c", "en"), (None, None)], "text string, lang string")).count() == 0


def test_summary_keeps_every_frequent_key():
    r = np.random.default_rng(1)
    keys = np.concatenate([r.integers(0, 5000, 40_000), np.repeat(np.arange(50) - 100, 10)])
    r.shuffle(keys)
    summary = Summary(len(keys) // 10 + 1)
    small = Summary(len(keys) // 40 + 1)
    for part in np.array_split(keys, 100):
        summary.merge(*np.unique(part, return_counts=True))
        small.merge(*np.unique(part, return_counts=True))
    distinct, n = np.unique(keys, return_counts=True)
    assert set(distinct[n >= 10]) <= set(summary.frequent(10))
    assert set(distinct[n >= 40]) <= set(small.frequent(40))
    assert 0 < small.error < 40 and len(small.keys) <= small.capacity


def test_runs_spread_over_tasks_and_partitions(spark, monkeypatch):
    """No task sees a run often; the summaries of many small hash partitions still find it."""
    monkeypatch.setattr(module, "HELD_RUNS", 5)
    monkeypatch.setattr(module, "MERGED", 3)
    texts = [(f"alpha beta u{i} v{i} w{i}", "en") for i in range(40)]
    docs = spark.createDataFrame(texts, "text string, lang string").repartition(20)
    found = {x["run"] for x in frequent_runs(docs, 7, range(1, 3)).collect()}
    assert found == {x["run"] for x in frequent_runs(docs.coalesce(1), 7, range(1, 3)).collect()}
    assert len(found) == 3


def test_tasks_send_few_bytes_for_each_phrase():
    """What is shuffled stays small beside the texts, and adds up to exact counts."""
    r = random.Random(3)
    syllables = ["the", "er", "on", "ti", "sh", "an", "re", "ly", "ou", "ble"]
    # Made-up words of four syllables, so that most pairs are rare.
    tasks = [" ".join("".join(r.choices(syllables, k=4)) for _ in range(60_000)) for _ in range(2)]
    sent = [x for text in tasks for x in module._count_phrases(range(1, 3), 4, None)(iter([pa.record_batch({"text": [text], "lang": ["en"]})]))]
    seen = [Counter(words) + Counter(zip(words, words[1:])) for words in map(str.split, tasks)]
    assert sum(x.nbytes for x in sent) < 8 * sum(map(len, seen))
    found = pa.Table.from_batches(module._merge_phrases(10)(iter(sorted(sent, key=lambda x: x["part"][0].as_py())))).to_pylist()
    want = {(w if isinstance(w, str) else " ".join(w)): n for w, n in (seen[0] + seen[1]).items() if n >= 10}
    assert {x["phrase"]: x["n"] for x in found} == want | {None: 120_000}
