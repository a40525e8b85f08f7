"""Set similarity join against comparing all pairs."""

import random
import re

import numpy as np
import pytest

from tickertape.llm import similar_sets as module
from tickertape.llm.similar_sets import signatures, similar_documents

SCHEMA = "doc_id long, text string, component_id string"


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def made_up_texts():
    """Copies with a few changed words, some of them just below the threshold, and odd texts."""
    r = random.Random(4)
    texts = [None, "", " \n", "one", "ONE", "É one", "é one", "a b c", "A\tB\vC", "a b c d e", "a b c d e f"]
    passage = [f"p{i}" for i in range(30)]
    for size in [6, 9, 14, 20, 30, 45, 70, 120, 400, 1500]:
        base = [f"w{r.randrange(500)}" for _ in range(size)]
        for _ in range(14):
            copy = list(base)
            for _ in range(r.randrange(0, size // 60 + 2)):
                copy[r.randrange(len(copy))] = f"x{r.randrange(99)}"
            if r.random() < 0.3:
                copy += [f"y{r.randrange(9)}" for _ in range(size // 8)]
            texts.append(r.choice([" ", "\n"]).join(copy))
        texts.append(" ".join(passage + [f"w{r.randrange(10**6)}" for _ in range(size)]))
    return texts


@pytest.mark.parametrize("block_rows", [4000, 5])
def test_equals_all_pairs(spark, block_rows):
    texts = made_up_texts()
    ids = [7 * i % 1009 for i in range(len(texts))]
    sets = dict(zip(ids, map(shingles, texts)))
    least = {i: i for i in ids}
    links = [(a, b) for a in ids for b in ids if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    for _ in range(20):
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    rows = [(i, t, "x") for i, t in zip(ids, texts)] + [(None, "a b c", "x")]
    out = similar_documents(spark.createDataFrame(rows, SCHEMA).repartition(3), block_rows=block_rows).collect()
    assert len(out) == len(rows) and len(links) > 200
    for row in out:
        if row["doc_id"] is None:
            assert row["n_shingles"] is row["component_id"] is None
        else:
            assert (row["n_shingles"], row["component_id"]) == (len(sets[row["doc_id"]]), least[row["doc_id"]])


def test_similar_sets_always_share_a_signature():
    r = np.random.default_rng(0)
    for size in [*range(1, 40), *range(40, 3000, 97)]:
        a = np.unique(r.integers(0, 2**63, size).astype(np.uint64) * np.uint64(2))
        changed = max(0, (len(a) * 20) // 180)
        kept = r.permutation(a)[: len(a) - changed]
        for b in (kept, np.concatenate([kept, r.integers(0, 2**63, changed).astype(np.uint64)])):
            if len(b) and 100 * len(np.intersect1d(a, b)) >= 80 * len(np.union1d(a, b)):
                assert len(np.intersect1d(signatures(a), signatures(np.unique(b))))


def test_copies_are_compared_once(spark, monkeypatch):
    """Many copies of two texts just below the threshold need one comparison, not one for every two copies."""
    compared = []

    def in_blocks(rows, *args, **options):
        compared.append({x["doc_id"] for x in rows.collect()})
        return blocks(rows, *args, **options)

    blocks = module.in_blocks
    monkeypatch.setattr(module, "in_blocks", in_blocks)
    words = [f"w{i}" for i in range(200)]
    other = words[:90] + [f"x{i}" for i in range(18)] + words[108:]
    docs = spark.createDataFrame([(i, " ".join(other if i % 2 else words), "x") for i in range(60)], SCHEMA).repartition(3)
    assert {tuple(x) for x in similar_documents(docs).collect()} == {(i, 196, i % 2) for i in range(60)}
    assert compared == [{0, 1}]


def test_empty_table(spark):
    assert similar_documents(spark.createDataFrame([], SCHEMA)).count() == 0
