"""Removal of repeated passages against looking up every window."""

import random

import pytest

from tickertape.llm.repeats import remove_repeats

SCHEMA = "doc_id long, text string, n_words string"


def made_up_texts():
    """Passages of 49 words and more inside random text, whole copies, and periodic texts."""
    r = random.Random(6)
    passages = [[f"p{k}_{i}" for i in range(n)] for k, n in enumerate([49, 50, 51, 80, 300])]
    texts = [None, "", "short", "a " * 49, "a " * 50, "a " * 130, "a b\n" * 60, "b\ta " * 60]
    for _ in range(120):
        words = []
        for _ in range(r.randrange(1, 5)):
            words += [f"w{r.randrange(3000)}" for _ in range(r.randrange(40))]
            if r.random() < 0.6:
                words += r.choice(passages)[r.randrange(3) :]
        texts.append(r.choice([" ", "\n", " \x0b "]).join(words))
    return texts + texts[8:30] + ["é " * 60, "é " * 70]


@pytest.mark.parametrize("subtree_rows", [10_000, 12])
def test_equals_every_window(spark, subtree_rows):
    texts = made_up_texts()
    ids = [(11 * i) % 997 for i in range(len(texts))]
    words = {i: (t or "").encode().split() for i, t in zip(ids, texts)}
    first = {}
    for i in sorted(words):
        for k in range(len(words[i]) - 49):
            first.setdefault(tuple(words[i][k : k + 50]), i)
    rows = [(i, t, "x") for i, t in zip(ids, texts)] + [(None, texts[20], "x")]
    out = remove_repeats(spark.createDataFrame(rows, SCHEMA).repartition(3), subtree_rows=subtree_rows).collect()
    assert len(out) == len(rows)
    total = 0
    for row in out:
        if row["doc_id"] is None:
            assert row["n_removed"] == 0 and row["text"] == " ".join(texts[20].split())
            continue
        own = words[row["doc_id"]]
        gone = {k + x for k in range(len(own) - 49) if first[tuple(own[k : k + 50])] < row["doc_id"] for x in range(50)}
        assert (row["n_words"], row["n_removed"]) == (len(own), len(gone))
        assert row["text"].encode() == b" ".join(w for k, w in enumerate(own) if k not in gone)
        assert {k for s in row["repeats"] for k in range(s["start"], s["end"])} == gone
        total += len(gone)
    assert total > 5000


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], SCHEMA)).count() == 0
