"""Mixing sources to target weights."""

import pytest

from tickertape.llm.mixing import mix_sources, mixed_documents

SCHEMA = "doc_id long, text string, source string, _key string"


def water_levels(sizes, weights, most):
    """Targets by handing out the excess of capped sources again and again."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, open_, left = {}, set(order), sum(sizes.values())
    while open_:
        share = {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
        over = {s for s in open_ if share[s] >= most * sizes[s]}
        if not over:
            return target | share
        for s in over:
            target[s] = most * sizes[s]
            left -= target[s]
        open_ -= over
    return target


def made_up_rows():
    """Texts of known lengths; source a is large, null and accented sources are small."""
    rows = [(i, "w " * (i % 40 + 1), "a", "x") for i in range(3000)]
    rows += [(5000 + i, "one two\tthree\nfour", s, None) for i, s in enumerate(["b", "c", None, "é", "Z"] * 30)]
    return rows + [(9000, None, "a", None), (9001, "", None, None), (9002, "", "only empty", None), (None, "x y", "b", None)]


def test_targets_sizes_and_copies(spark):
    rows = made_up_rows()
    out = mix_sources(spark.createDataFrame(rows, SCHEMA).drop("_key")).collect()
    assert len(out) == len(rows)
    sizes = {}
    for _, text, source, _ in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    want = water_levels(sizes, (1, 2, 3), 3)
    taken = {}
    for r in out:
        assert r["_size"] == len((r["text"] or "").split())
        assert r["_source_size"] == sizes[r["source"]]
        assert r["_target"] == pytest.approx(want[r["source"]])
        assert 0 <= r["_copies"] <= 3
        taken[r["source"]] = taken.get(r["source"], 0) + r["_copies"] * r["_size"]
    for source, target in want.items():
        assert taken[source] == pytest.approx(target, rel=0.05, abs=30)


def test_rerun_takes_the_same_copies_and_keeps_columns(spark):
    docs = spark.createDataFrame(made_up_rows(), SCHEMA).drop("_key")
    first, again = (sorted(map(str, mixed_documents(d).collect())) for d in (docs, docs.repartition(7)))
    assert first == again
    assert mixed_documents(docs).columns == docs.columns


def test_empty_table(spark):
    assert mix_sources(spark.createDataFrame([], SCHEMA).drop("_key")).count() == 0
