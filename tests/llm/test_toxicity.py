"""The ordinal model: recovered parameters and held-out accuracy."""

import random

import numpy as np
import pytest

from tickertape.llm.toxicity import fit_ordinal, fit_severity, score_toxicity


def test_recovers_weights_and_ordered_thresholds():
    r = np.random.default_rng(0)
    x = (r.random((20_000, 4)) < 0.4).astype(float)
    score = x @ [2.0, -1.0, 0.5, 0.0] + r.logistic(size=len(x))
    weights, cuts = fit_ordinal(x, (score > 0.5).astype(int) + (score > 2), penalty=0)
    assert weights == pytest.approx([2.0, -1.0, 0.5, 0.0], abs=0.12)
    assert cuts == pytest.approx([0.5, 2.0], abs=0.12)


def made_up_texts(n):
    """Random words; every fifth text holds an invented insult, in one of many endings, in worse texts two."""
    r = random.Random(1)
    rows = []
    for i in range(n):
        words = [f"w{r.randrange(4000)}" for _ in range(r.randrange(3, 200))]
        grade = 0 if i % 5 else r.choice([1, 2])
        for k in range(grade):
            words.insert(r.randrange(len(words)), r.choice(["Grobian", "lump"]) + "," if not k else f"schuft{r.randrange(500)}")
        rows.append((i, " ".join(words), grade, "x"))
    return rows


def test_held_out_documents(spark):
    rows = made_up_texts(3000)
    docs = spark.createDataFrame([(i, t, s) for i, t, _, s in rows] + [(None, None, "x"), (-1, "", "x")], "doc_id long, text string, _toxic string")
    grades = spark.createDataFrame([(i, g) for i, _, g, _ in rows[:1500]] + [(5, None), (None, 1)], "doc_id long, grade int")
    out = score_toxicity(docs, fit_severity(docs, grades)).collect()
    assert len(out) == 3002
    held = {x["doc_id"]: x for x in out if (x["doc_id"] or 0) >= 1500}
    assert np.mean([held[i]["_toxic"] == (g > 0) for i, _, g, _ in rows[1500:]]) > 0.99
    severity = [np.mean([held[i]["_severity"] for i, _, g, _ in rows[1500:] if g == k]) for k in range(3)]
    assert severity[0] < 0.2 < 0.8 < severity[1] < severity[2]
    assert not any(x["_toxic"] for x in out if not x["text"])


def test_without_labels_nothing_is_toxic(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, grade int")
    assert [x["_toxic"] for x in score_toxicity(docs, fit_severity(docs, none)).collect()] == [False]
