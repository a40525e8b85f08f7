"""The byte network: slopes against differences, chunks that cover the text, held-out accuracy."""

import random

import numpy as np
import pytest

from tickertape.llm.quality_network import CHUNK, STEP, Network, chunk_starts, cut, fit_network, score_texts


@pytest.mark.parametrize("size", [0, 1, CHUNK, CHUNK + 1, CHUNK + STEP, 5000])
def test_chunks_cover_the_text(size):
    text = np.random.default_rng(size).integers(0, 256, size).astype(np.uint8)
    starts, codes = chunk_starts(size), cut(text.tobytes())
    assert np.all(np.diff(starts) <= STEP) and np.all(np.diff(starts) > 0) and codes.shape == (len(starts), CHUNK)
    back = np.full(max(size, CHUNK), -1)
    for start, row in zip(starts, codes):
        back[start : start + CHUNK] = row
    assert np.array_equal(back[:size], text) and np.all(back[size:] == 256)


def test_slopes_are_those_of_the_loss():
    r = np.random.default_rng(5)
    net = Network.fresh(r)
    net.weights = {name: w.astype(float) for name, w in net.weights.items()}
    texts, labels = [r.integers(0, 257, (n, CHUNK)) for n in (1, 3, 2)], np.array([1.0, 0.0, 1.0])

    def loss():
        p = net.probability(texts)
        return -np.mean(labels * np.log(p) + (1 - labels) * np.log(1 - p))

    slopes = net.slopes(texts, labels)
    for name, w in net.weights.items():
        for at in r.integers(0, w.size, 6):
            here = w.flat[at]
            w.flat[at] = here + 1e-6
            up = loss()
            w.flat[at] = here - 1e-6
            assert slopes[name].flat[at] == pytest.approx((up - loss()) / 2e-6, abs=1e-6)
            w.flat[at] = here


def made_up_texts(n):
    """Random words; every third text has, from somewhere on, bars between words or one word again and again."""
    r = random.Random(6)
    rows = []
    for i in range(n):
        words = ["".join(r.choices("aeioulnrst", k=r.randrange(2, 9))) for _ in range(r.randrange(20, 900))]
        good = int(i % 3 > 0)
        if not good:
            half = len(words) // r.choice([2, 3, 50])
            words[half:] = r.choice([[w + " |" for w in words[half:]], [words[0]] * (len(words) - half)])
        rows.append((i, " ".join(words), good))
    return rows


def test_held_out_documents(spark):
    rows = made_up_texts(1500)
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows] + [(None, None, "x"), (-1, "", "x")], "doc_id long, text string, _quality string")
    labels = spark.createDataFrame([(i, g) for i, _, g in rows[:1000]] + [(5, None), (None, 1)], "doc_id long, quality int")
    out = score_texts(docs, fit_network(docs, labels)).collect()
    assert len(out) == 1502 and all(0 <= x["_quality"] <= 1 for x in out)
    score = {x["doc_id"]: x["_quality"] for x in out}
    assert np.mean([(score[i] > 0.5) == g for i, _, g in rows[1000:]]) > 0.96


def test_without_labels(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert fit_network(docs, none) is None
    assert [x["_quality"] for x in score_texts(docs, None).collect()] == [0.5]
    assert score_texts(docs.limit(0), None).count() == 0
