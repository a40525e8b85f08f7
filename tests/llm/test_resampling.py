"""The draw against a plain computation over small texts."""

import math
import random
import re
import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from tickertape.llm.resampling import checksums, resample
from tickertape.llm.selection import key_at

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text, longest):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = WORD.findall(lower)
    return len(words), [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def plain_draw(rows, target, percent, least_words, longest, buckets, seed):
    bucket = lambda f: zlib.crc32(f.encode()) % buckets
    corpus = Counter(bucket(f) for _, t in rows for f in features(t, longest)[1])
    wanted = Counter(bucket(f) for t in target for f in features(t, longest)[1])
    s, t = sum(corpus.values()), sum(wanted.values())
    out, enough = [], []
    for i, text in rows:
        n, found = features(text, longest)
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * (s + buckets) / ((corpus[b] + 1) * (t + buckets)))) for b in map(bucket, found))
        h = int(sha256(f"{seed}:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out.append((i, len(found), weight, score))
        if n >= least_words:
            enough.append((-score, i))
    ranks = {i: r for r, (_, i) in enumerate(sorted(enough)[: percent * len(enough) // 100], 1)}
    return sorted((*row, ranks.get(row[0])) for row in out)


def made_up_texts(count):
    r = random.Random(4)
    words = ["Alpha", "beta", "ÄRGER", "𝛼x", "b2b", "it's", "x" * 90, "...", "gamma"]
    texts = [None, "", " ,\n", "x"] + [r.choice([" ", "-", "\n"]).join(r.choices(words, k=r.randrange(60))) for _ in range(count)]
    return list(enumerate(texts))


@pytest.mark.parametrize(("longest", "percent"), [(1, 10), (3, 45)])
def test_draw(spark, longest, percent):
    rows, target = made_up_texts(400), ["alpha alpha beta", None, "gamma Ärger"]
    docs = spark.createDataFrame([(i, t, 0.5) for i, t in rows], "doc_id long, text string, score double").repartition(5)
    got = resample(docs, spark.createDataFrame([(t,) for t in target], "text string"), percent, 20, longest, 50, 7)
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert sorted(map(tuple, got.collect())) == plain_draw(rows, target, percent, 20, longest, 50, 7)


def test_repeated_and_missing_ids(spark):
    rows = [(1, "a " * 30)] * 10 + [(None, "a " * 30)] * 10
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = resample(docs, docs.limit(0), percent=50).collect()
    assert len(got) == 20
    assert sorted(r["rank"] for r in got if r["rank"]) == list(range(1, 11))


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, "a " * 30)], "doc_id long, text string")
    assert resample(none, some).count() == 0
    assert [r["rank"] for r in resample(some, none).collect()] == [None]


def test_key_at_every_kind_of_rank(spark):
    r = random.Random(2)
    rows = [(r.randrange(-9, 9), r.randrange(40)) for _ in range(700)]
    keys = spark.createDataFrame(rows, "score long, doc_id long").repartition(3).persist()
    order = sorted(rows, key=lambda x: (-x[0], x[1]))
    for rank in (1, 2, 350, 699, 700):
        assert key_at(keys, rank, block_keys=50, few_keys=1) == order[rank - 1]
    assert key_at(keys, 701, few_keys=1) is None
    assert key_at(keys, 0) is None


def test_checksums_of_slices():
    data = np.frombuffer(random.Random(1).randbytes(3000), dtype=np.uint8)
    start = np.array([0, 5, 5, 100, 2999])
    end = np.array([1, 9, 69, 1000, 3000])
    assert checksums(data, start, end).tolist() == [zlib.crc32(data[a:b].tobytes()) for a, b in zip(start, end)]
