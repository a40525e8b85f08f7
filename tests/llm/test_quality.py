"""Base measures against a plain computation, and the likelihood ratio."""

import random
import re
from collections import Counter

import pytest

from tickertape.llm.quality import score_quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def measures(text):
    text = text or ""
    words = WORD.findall(text)
    seen, copies = set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            copies += line in seen
            seen.add(line)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), copies, len(covered)


def made_up_texts():
    """Random words, repeated lines, odd spaces and letters outside the basic plane."""
    r = random.Random(3)
    words = ["a", "b", "ä", "𝛼", "c#", "<d>", "e f", " "]
    texts = [None, "", " \x0b\r\n", "a", "a b", "a b c", "a b c a b c", "a a a a", "x\n\nx\n x\nx"]
    texts += ["".join(r.choice(words) + r.choice([" ", "  ", "\n", "\t", "\r\n"]) for _ in range(n)) for n in range(5, 300, 7)]
    return texts + [" ".join(f"w{r.randrange(900)}" for _ in range(30_000))]


def test_measures(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, 0.5) for i, t in enumerate(texts)] + [(3, "a", 0.5)], "doc_id long, text string, score double")
    out = score_quality(docs, docs.limit(0)).collect()
    assert len(out) == len(texts) + 1
    for r in out:
        got = (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"])
        assert got == measures(texts[r["doc_id"]]), texts[r["doc_id"]]
        assert r["base_failed"] == (got[0] < 50 or 100 * got[4] > 50 * got[0])
        assert not (r["base_failed"] and r["kept"])


@pytest.mark.parametrize("longest", [1, 2])
def test_texts_unlike_the_trusted_ones_are_rejected(spark, longest):
    r = random.Random(5)
    good = [" ".join(r.choices([f"good{i}" for i in range(200)], k=120)) for _ in range(300)]
    bad = [" ".join(r.choices([f"bad{i}" for i in range(200)], k=120)) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(good + bad)), "doc_id long, text string")
    out = {x["doc_id"]: x for x in score_quality(docs, docs.where("doc_id < 200"), longest=longest).collect()}
    assert all(out[i]["kept"] for i in range(300))
    assert not any(out[i]["kept"] for i in range(300, 360))


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert score_quality(docs, docs).count() == 0
