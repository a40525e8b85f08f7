"""Near-duplicate vectors by lattice hashing.

Each table projects the unit vectors to three groups of eight random directions,
shifts them and rounds each group to the nearest point of the E8 lattice, the
densest packing of eight dimensions.  The three points together name a cell, so
that unrelated vectors rarely share one.  A vector also visits the cells behind
its nearest cell walls.  Vectors that meet in a cell are compared by exact cosine.

First only the cells' names are grouped.  A vector itself travels to those cells
alone in which it has company, so one without near neighbours hardly moves.

A pair that meets more than once counts at its first meeting only, which both
sides can tell from their cells, so links are counted without listing pairs.
Each compared block passes on one count and one link per vector.  A cell with
many vectors is cut into blocks of bounded size that are compared in separate
tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from tickertape.llm.blocks import BLOCK_ROWS, in_blocks, sorted_groups
from tickertape.llm.components import connected_components
from tickertape.llm.words import ranges_hash
from tickertape.operators.joins import materialize, skew_join

LEAST_COSINE = 0.98
TABLES = 5
PROBES = 3
# Lattice points that name a cell together.
POINTS = 3
# Cell size in units of the largest distance of a pair.
CELL = 4.5


@cache
def lattice_roots() -> np.ndarray:
    """The 240 shortest vectors of E8; each is normal to one wall of a cell."""
    pairs = [(i, j, a, b) for i in range(8) for j in range(i) for a in (1, -1) for b in (1, -1)]
    whole = np.zeros((len(pairs), 8))
    for row, (i, j, a, b) in enumerate(pairs):
        whole[row, i], whole[row, j] = a, b
    signs = 0.5 - (np.arange(256)[:, None] >> np.arange(8) & 1)
    return np.concatenate([whole, signs[signs.sum(axis=1) % 2 == 0]])


def _even_integers(x: np.ndarray) -> np.ndarray:
    """The nearest integer points whose coordinates sum to an even number."""
    near = np.rint(x)
    odd = np.flatnonzero(near.sum(axis=1) % 2)
    worst = np.abs(x - near)[odd].argmax(axis=1)
    near[odd, worst] += np.where(x[odd, worst] >= near[odd, worst], 1, -1)
    return near


def nearest_lattice_point(x: np.ndarray) -> np.ndarray:
    """The nearest E8 point of each row: integers with an even sum, or those plus one half."""
    whole, half = _even_integers(x), _even_integers(x - 0.5) + 0.5
    closer = ((x - whole) ** 2).sum(axis=1) <= ((x - half) ** 2).sum(axis=1)
    return np.where(closer[:, None], whole, half)


def cells(unit: np.ndarray, labels: np.ndarray, least_cosine: float, tables: int, probes: int) -> np.ndarray:
    """Hashed cells of each unit vector: (row, table, own cell first, then the nearest others)."""
    n, size = unit.shape
    random = np.random.default_rng(size)
    roots = lattice_roots()
    out = np.empty((n, tables, probes + 1), dtype=np.int64)
    for table in range(tables):
        key = np.empty((n, probes + 1, 8 * POINTS + 3), dtype=np.int64)
        key[..., -3], key[..., -2], key[..., -1] = labels[:, None], table, size
        nearness = np.empty((n, POINTS, len(roots)))
        for k in range(POINTS):
            directions = random.normal(0, 8**-0.5, (size, 8)) / (CELL * np.sqrt(2 - 2 * least_cosine))
            x = unit @ directions + random.uniform(0, 1, 8)
            own = nearest_lattice_point(x)
            nearness[:, k] = (x - own) @ roots.T
            key[..., 8 * k : 8 * k + 8] = 2 * own[:, None]
        # Each probe crosses one wall of one of the points.
        walls = np.argsort(-nearness.reshape(n, -1), axis=1, kind="stable")[:, :probes]
        for probe in range(probes):
            point, root = np.divmod(walls[:, probe], len(roots))
            key[np.arange(n)[:, None], probe + 1, 8 * point[:, None] + np.arange(8)] += (2 * roots[root]).astype(np.int64)
        start = np.arange(n * (probes + 1)) * key.shape[2]
        out[:, table] = ranges_hash(key.reshape(-1).astype(np.uint64), start, start + key.shape[2]).view(np.int64).reshape(n, -1)
    return out


def unit_vectors(vectors: np.ndarray) -> np.ndarray:
    """The rows in double precision and with length 1; not finite where a row has no direction."""
    vectors = vectors.astype(float)
    with np.errstate(all="ignore"):
        unit = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        return unit / np.linalg.norm(unit, axis=1, keepdims=True)


def _located(least_cosine: float, tables: int, probes: int):
    """Arrow function: each usable vector as bytes, with all its cells."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), 500):
                batch = whole.slice(at, 500)
                sizes = pc.list_value_length(batch["embedding"]).fill_null(0).to_numpy(zero_copy_only=False)
                values = batch["embedding"].flatten().to_numpy(zero_copy_only=False)
                starts = np.cumsum(sizes) - sizes
                for size in set(sizes.tolist()) - {0}:
                    index = np.flatnonzero(sizes == size)
                    vectors = values[starts[index][:, None] + np.arange(size)]
                    unit = unit_vectors(vectors)
                    good = np.isfinite(unit).all(axis=1)
                    if not good.any():
                        continue
                    index = index[good]
                    labels = batch["label"].to_numpy(zero_copy_only=False)[index].astype(np.int64)
                    found = cells(unit[good], labels, least_cosine, tables, probes).reshape(len(index), -1)
                    yield pa.RecordBatch.from_arrays(
                        [
                            batch["vec_id"].cast(pa.int64()).take(pa.array(index)),
                            pa.array([v.tobytes() for v in vectors[good]], pa.binary()),
                            pa.ListArray.from_arrays(np.arange(len(index) + 1, dtype=np.int32) * found.shape[1], found.reshape(-1)),
                        ],
                        ["vec_id", "vector", "cells"],
                    )

    return run


def cells_with_company(visits: DataFrame, probes: int) -> DataFrame:
    """Cells of ``visits`` (cell, place, vec_id) that are some vector's own and that another one visits."""
    home = F.max(F.col("place") % (probes + 1) == 0)
    met = visits.groupBy("cell").agg(F.min("vec_id").alias("low"), F.max("vec_id").alias("high"), home.alias("home"))
    return met.where("home and low < high").select("cell")


def _links(cell_table: int, seek: tuple, stay: tuple, least_cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs (visitor, resident) of one block that are links and meet here first."""
    (ids_a, unit_a, cells_a), (ids_b, unit_b, cells_b) = seek, stay
    a, b = np.nonzero(unit_a @ unit_b.T >= least_cosine)
    other = ids_a[a] != ids_b[b]
    a, b = a[other], b[other]
    for table in range(cell_table + 1):
        there = (cells_a[a, table] == cells_b[b, table, :1]).any(axis=1)
        back = (cells_b[b, table] == cells_a[a, table, :1]).any(axis=1)
        new = ~(there | back) if table < cell_table else ~back | (ids_a[a] < ids_b[b])
        a, b = a[new], b[new]
    return a, b


def _compare(least_cosine: float, tables: int, probes: int, number: str):
    """Arrow function over rows sorted by block: link counts, and a link to the block's least linked id."""

    def unpack(part: pa.Table) -> tuple:
        n = len(part)
        if not n:
            return (np.zeros(0, dtype=np.int64),)
        return (
            part["vec_id"].to_numpy(),
            unit_vectors(np.frombuffer(b"".join(part["vector"].to_pylist()), dtype=number).reshape(n, -1)),
            part["cells"].combine_chunks().flatten().to_numpy().reshape(n, tables, probes + 1),
        )

    def block(part: pa.Table) -> pa.RecordBatch | None:
        seek, stay = (unpack(part.filter(part[flag])) for flag in ("visits", "stays"))
        if not len(seek[0]) or not len(stay[0]):
            return None
        a, b = _links(part["table"][0].as_py(), seek, stay, least_cosine)
        if not len(a):
            return None
        ids, place = np.unique(np.concatenate([seek[0][a], stay[0][b]]), return_inverse=True)
        a, b = place[: len(a)], place[len(a) :]
        least = np.arange(len(ids))
        while True:
            low = least.copy()
            np.minimum.at(low, a, least[b])
            np.minimum.at(low, b, low[a])
            if (low == least).all():
                break
            least = low
        return pa.RecordBatch.from_arrays([pa.array(ids), pa.array(np.bincount(place)), pa.array(ids[least])], ["vec_id", "n", "mate"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in sorted_groups(batches, "cell", "part"):
            if (out := block(part)) is not None:
                yield out

    return run


def near_duplicates(
    vectors: DataFrame, least_cosine: float = LEAST_COSINE, tables: int = TABLES, probes: int = PROBES, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row of ``vectors``.

    ``vectors`` has a long ``vec_id``, an array ``embedding`` and an integer
    ``label``.  Two vectors link when their labels are equal and their cosine is
    at least ``least_cosine``.  Vectors that are null, empty or zero, or hold a
    null or non-finite component, and vectors without label or id, link with
    nothing.  Each component keeps its smallest id.  When an id is repeated, its
    rows don't link with each other, and each counts as a partner of others.
    """
    usable = vectors.select("vec_id", "embedding", "label").where("vec_id is not null and label is not null")
    number = "f4" if vectors.schema["embedding"].dataType.elementType == FloatType() else "f8"
    located = usable.withColumn("embedding", F.col("embedding").cast("array<float>" if number == "f4" else "array<double>")).mapInArrow(
        _located(least_cosine, tables, probes), "vec_id long, vector binary, cells array<long>"
    )
    # Ids may repeat, so rows get a number, which is written with them and stays.
    located = materialize(located.withColumn("row", F.monotonically_increasing_id()))
    visits = located.select("row", "vec_id", F.posexplode("cells").alias("place", "cell"))
    met = skew_join(visits.drop("vec_id"), materialize(cells_with_company(visits, probes)), ["cell"], ["row"])
    seen = materialize(
        met.join(located, "row").select(
            "cell", F.floor(F.col("place") / (probes + 1)).cast("int").alias("table"), (F.col("place") % (probes + 1) == 0).alias("home"),
            "vec_id", "vector", "cells",
        )
    )
    found = materialize(
        in_blocks(seen, "cell", "vec_id", "home", block_rows).mapInArrow(
            _compare(least_cosine, tables, probes, number), "vec_id long, n long, mate long"
        )
    )
    counts = found.groupBy("vec_id").agg(F.sum("n").alias("n_links"))
    groups = connected_components(found.select(F.col("vec_id").alias("a"), F.col("mate").alias("b")))
    linked = counts.join(groups.withColumnRenamed("id", "vec_id"), "vec_id")
    component = F.coalesce("component", "vec_id")
    return vectors.select("vec_id").join(linked, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept")
    )
