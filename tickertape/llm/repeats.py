"""Passages repeated across documents: a prefix-partitioned, depth-limited suffix tree.

A passage repeats when ``window`` consecutive words occur in two documents.  In
the suffix tree of all texts that is an internal node at a depth of ``window``
words.  The tree is never built whole:

* Suffixes are sorted into subtrees by a prefix that every copy of a passage
  agrees on: the smallest hashed run of ``prefix`` words in the window.  One
  prefix serves many consecutive suffixes, which travel together.
* A prefix that only one document has leads to leaves only; its subtree is
  dropped before any suffix is sent.
* A prefix with too many suffixes for one task is lengthened to the whole
  window, so each of its subtrees is one node.  A node needs only its smallest
  document, which Spark combines before the shuffle.

Suffixes are compared by 64-bit hashes of the whole path to the node, within
subtrees that have another 64-bit hash in common.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertape.llm.words import chunks, find_words, grams
from tickertape.operators.joins import materialize

WINDOW = 50
PREFIX = 10
# Runs of suffixes that one task may hold for one prefix, about 200 bytes each.
SUBTREE_ROWS = 10_000
# Runs of suffixes that are compared at once.
SORTED_ROWS = 50_000


def window_prefixes(words: np.ndarray, window: int, prefix: int) -> np.ndarray:
    """The prefix of each window of ``words`` (hashes): its smallest ``prefix``-word hash."""
    low = grams(words, prefix).view(np.int64)
    width, reach = window - prefix + 1, 1
    if len(low) < width:
        return low[:0]
    while 2 * reach <= width:
        low = np.minimum(low[:-reach], low[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(low[: len(low) - rest], low[rest:])


def _runs(part: pa.RecordBatch, window: int, prefix: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Per text with a window: its index, word hashes, and the start and prefix of each run of windows."""
    found = find_words(part["text"])
    words = found.hashes()
    for i in np.flatnonzero(np.diff(found.first) >= window):
        own = words[found.first[i] : found.first[i + 1]]
        prefixes = window_prefixes(own, window, prefix)
        starts = np.flatnonzero(np.append(True, prefixes[1:] != prefixes[:-1]))
        yield i, own, np.append(starts, len(prefixes)), prefixes[starts]


def _prefixes(window: int, prefix: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches):
            rows = [(i, np.unique(p)) for i, _, _, p in _runs(part, window, prefix)]
            if rows:
                index = np.repeat([i for i, _ in rows], [len(p) for _, p in rows])
                ids = [part[c].take(pa.array(index)) for c in ("doc_id", "tag")]
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([p for _, p in rows])), *ids], ["prefix", "doc_id", "tag"])

    return run


def _suffixes(window: int, prefix: int):
    """Arrow function: the suffixes of each text below its listed prefixes, one row per run."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(iter([batch.filter(batch["prefixes"].is_valid())])):
                rows = []
                wanted = part["prefixes"]
                for i, words, starts, prefixes in _runs(part, window, prefix):
                    paths = grams(words, window)
                    for k in np.flatnonzero(np.isin(prefixes, wanted[int(i)].values.to_numpy())):
                        rows.append((prefixes[k], i, starts[k], paths[starts[k] : starts[k + 1]].tobytes()))
                if rows:
                    prefixes, index, starts, paths = zip(*rows)
                    ids = [part[c].take(pa.array(index)) for c in ("doc_id", "tag")]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(prefixes, pa.int64()), *ids, pa.array(starts, pa.int32()), pa.array(paths, pa.binary())],
                        ["prefix", "doc_id", "tag", "start", "paths"],
                    )

    return run


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Suffixes that share a node with a smaller document; input is sorted by prefix."""

    def nodes(table: pa.Table) -> pa.RecordBatch:
        paths = table["paths"].to_pylist()
        sizes = np.array([len(p) // 8 for p in paths])
        row = np.repeat(np.arange(len(table)), sizes)
        path = np.frombuffer(b"".join(paths), dtype=np.int64)
        prefix, doc = table["prefix"].to_numpy()[row], table["doc_id"].to_numpy()[row]
        order = np.lexsort((doc, path, prefix))
        same = np.zeros(len(order), dtype=bool)
        same[1:] = (path[order][1:] == path[order][:-1]) & (prefix[order][1:] == prefix[order][:-1])
        begins = np.flatnonzero(~same)
        least = np.repeat(doc[order][begins], np.diff(np.append(begins, len(order))))
        late = np.sort(order[doc[order] > least])
        offset = late - (np.cumsum(sizes) - sizes)[row[late]]
        index, counts = np.unique(row[late], return_counts=True)
        starts = (table["start"].to_numpy()[row[late]] + offset).astype(np.int32)
        cuts = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
        chosen = table.select(["doc_id", "tag"]).take(pa.array(index)).combine_chunks()
        ids = [c.chunk(0) if c.num_chunks else pa.array([], pa.int64()) for c in chosen.columns]
        return pa.RecordBatch.from_arrays([*ids, pa.ListArray.from_arrays(pa.array(cuts), pa.array(starts))], ["doc_id", "tag", "starts"])

    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        rest = table if rest is None else pa.concat_tables([rest, table])
        if len(rest) >= SORTED_ROWS:
            prefix = rest["prefix"].to_numpy()
            end = int(np.searchsorted(prefix, prefix[-1]))
            if end:
                yield nodes(rest.slice(0, end))
                rest = rest.slice(end)
    if rest is not None and len(rest):
        yield nodes(rest)


def _remove(window: int):
    """Arrow function: each text without the words of its repeated windows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spans_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        for part in chunks(batches):
            texts, counts, removed, spans = [], [], [], []
            for text, lists in zip(part["text"], part["starts"]):
                # Without an argument, bytes split at exactly the space and tab to carriage return.
                words = (text.as_py() or "").encode().split()
                counts.append(len(words))
                found = []
                if lists.is_valid and len(lists):
                    starts = np.unique(lists.values.flatten().to_numpy())
                    breaks = np.flatnonzero(np.diff(starts) > window)
                    found = list(zip(starts[np.append(0, breaks + 1)].tolist(), (starts[np.append(breaks, len(starts) - 1)] + window).tolist()))
                removed.append(sum(b - a for a, b in found))
                for a, b in reversed(found):
                    del words[a:b]
                texts.append(b" ".join(words))
                spans.append([{"start": a, "end": b} for a, b in found])
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.array(texts, pa.binary()).cast(pa.string()), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(spans, spans_type)],
                ["doc_id", "text", "n_words", "n_removed", "repeats"],
            )

    return run


def remove_repeats(docs: DataFrame, window: int = WINDOW, prefix: int = PREFIX, subtree_rows: int = SUBTREE_ROWS) -> DataFrame:
    """Every row of ``docs`` (doc_id, text) without passages of documents with a smaller id.

    A word goes when a window of ``window`` words around it also occurs in a
    document with a smaller ``doc_id``; windows are judged on the given texts.
    Returns ``doc_id``, the ``text`` that is left (words joined by one space),
    ``n_words``, ``n_removed`` and the removed spans ``repeats`` (in words).  A null
    text has no words.  Rows without id, and rows that repeat an id, are not
    compared with each other; a row without id keeps its text whole.
    """
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("tag"))
    known = texts.where("doc_id is not null")
    found = materialize(known.mapInArrow(_prefixes(window, prefix), "prefix long, doc_id long, tag long"))
    shared = (
        found.groupBy("prefix").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.count(F.lit(1)).alias("rows"))
        .where("low < high").select("prefix", (F.col("rows") > subtree_rows).alias("crowded"))
    )
    shared = materialize(found.join(shared, "prefix"))

    def suffixes(rows: DataFrame) -> DataFrame:
        listed = rows.groupBy("doc_id", "tag").agg(F.collect_list("prefix").alias("prefixes"))
        return texts.join(listed, ["doc_id", "tag"], "left").mapInArrow(
            _suffixes(window, prefix), "prefix long, doc_id long, tag long, start int, paths binary"
        )

    repeated = (
        suffixes(shared.where("not crowded")).repartition("prefix").sortWithinPartitions("prefix")
        .mapInArrow(_repeated, "doc_id long, tag long, starts array<int>")
    )
    crowded = shared.where("crowded")
    if not crowded.isEmpty():
        leaves = materialize(
            suffixes(crowded).select(
                "prefix", "doc_id", "tag", "start", F.posexplode(F.expr("transform(sequence(1, length(paths), 8), i -> substring(paths, i, 8))")).alias("at", "path")
            )
        )
        nodes = leaves.groupBy("prefix", "path").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most")).where("least < most")
        late = leaves.join(nodes.drop("most"), ["prefix", "path"]).where("doc_id > least")
        repeated = repeated.unionByName(late.groupBy("doc_id", "tag").agg(F.collect_list((F.col("start") + F.col("at")).cast("int")).alias("starts")))
    repeated = repeated.groupBy("doc_id", "tag").agg(F.collect_list("starts").alias("starts"))
    return texts.join(repeated, ["doc_id", "tag"], "left").mapInArrow(
        _remove(window), "doc_id long, text string, n_words long, n_removed long, repeats array<struct<start:int,end:int>>"
    )
