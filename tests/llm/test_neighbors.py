"""Lattice hashing against comparing all pairs, and connected components."""

import math

import numpy as np
import pytest

from tickertape.llm.components import connected_components
from tickertape.llm.neighbors import PROBES, TABLES, cells, lattice_roots, near_duplicates, nearest_lattice_point, unit_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, n_links string"


def components(ids, pairs):
    least = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least


def made_up_vectors():
    """Two dense groups, a chain of links, scaled copies, and unusable vectors."""
    r = np.random.default_rng(2)
    rows = []
    for spread, n in ((0.09, 150), (0.12, 80)):
        middle = r.normal(size=32)
        middle /= np.linalg.norm(middle)
        rows += [(middle + r.normal(size=32) * spread / 32**0.5, k % 2) for k in range(n)]
    turn = [(math.cos(0.15 * k), math.sin(0.15 * k)) for k in range(12)]
    rows += [(np.array([a, b] + [0.0] * 30) * (k + 1), 5) for k, (a, b) in enumerate(turn)]
    rows += [(r.normal(size=32), 1) for _ in range(200)]
    rows = [(1000 - i, [float(x) for x in v], label, "x") for i, (v, label) in enumerate(rows)]
    ones = [1.0] * 32
    odd = [None, [], [0.0] * 32, [None] + ones[1:], [math.nan] + ones[1:], [math.inf] + ones[1:], ones, ones[:20]]
    return rows + [(2000 + i, v, 5, "x") for i, v in enumerate(odd)] + [(3000, ones, None, "x"), (3001, ones, None, "x")]


@pytest.mark.parametrize("block_rows", [4000, 40])
def test_equals_all_pairs(spark, block_rows):
    rows = made_up_vectors()
    good = {}
    for i, v, label, _ in rows:
        if v and label is not None and None not in v and np.isfinite(v).all() and any(v):
            v = np.array(v, dtype=np.float32).astype(float)
            good[i] = (v / np.linalg.norm(v), label)
    pairs = [
        (a, b) for a in good for b in good
        if a < b and good[a][1] == good[b][1] and len(good[a][0]) == len(good[b][0]) and good[a][0] @ good[b][0] >= 0.98
    ]
    least = components([r[0] for r in rows], pairs)
    out = near_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(3), block_rows=block_rows).collect()
    assert len(out) == len(rows) and len(pairs) > 1000
    for r in out:
        i = r["vec_id"]
        assert r["n_links"] == sum(i in p for p in pairs)
        assert r["component_id"] == least[i] and r["kept"] == (least[i] == i)


def test_lattice_points_are_nearest():
    x = np.random.default_rng(0).uniform(-3, 3, (2000, 8))
    point = nearest_lattice_point(x)
    roots = lattice_roots()
    assert len(np.unique(roots, axis=0)) == 240 and ((roots**2).sum(axis=1) == 2).all()
    own = ((x - point) ** 2).sum(axis=1)
    others = ((x[:, None] - point[:, None] - roots) ** 2).sum(axis=2)
    assert (own[:, None] <= others + 1e-9).all()


def found_cells(unit):
    return np.concatenate([cells(part, np.zeros(len(part), dtype=np.int64), 0.98, TABLES, PROBES) for part in np.array_split(unit, 20)])


@pytest.mark.parametrize("size", [32, 64, 256])
def test_pairs_at_the_least_cosine_meet(size):
    r = np.random.default_rng(3)
    one = unit_vectors(r.normal(size=(5000, size)))
    across = r.normal(size=one.shape)
    across = unit_vectors(across - (across * one).sum(axis=1, keepdims=True) * one)
    a, b = found_cells(one), found_cells(0.9801 * one + math.sqrt(1 - 0.9801**2) * across)
    meet = (a == b[:, :, :1]).any(axis=2) | (b == a[:, :, :1]).any(axis=2)
    assert meet.any(axis=1).mean() >= 0.99


def test_unrelated_vectors_are_rarely_compared():
    """Four times the vectors bring few more comparisons for each."""
    found = found_cells(unit_vectors(np.random.default_rng(4).normal(size=(40_000, 64))))

    def others(n):
        total = 0
        for table in range(TABLES):
            own, residents = np.unique(found[:n, table, 0], return_counts=True)
            visited, visitors = np.unique(found[:n, table], return_counts=True)
            total += (residents * visitors[np.searchsorted(visited, own)]).sum()
        return total / n - TABLES

    assert others(10_000) < 2 and others(40_000) < 6


def test_components_of_long_chains_and_stars(spark):
    pairs = [(i, i + 1) for i in range(300)] + [(1000, 1000 + i) for i in range(1, 200)] + [(5000, 4000), (7, 7)]
    pairs += [(2000 + (i * 37) % 101, 2000 + (i * 37 + 37) % 101) for i in range(101)]
    want = components({x for p in pairs for x in p}, pairs)
    got = {r["id"]: r["component"] for r in connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert got == want


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
