"""Near-duplicate documents: an exact similarity join of word-shingle sets.

Two sets whose Jaccard similarity reaches the threshold differ in a bounded
number of features.  For each band of set sizes the feature domain is cut into
more parts than that bound, so two similar sets agree on at least one whole
part.  A set's signatures are the hashes of its parts; similar sets always share
one, whatever the data.  A set also signs for the band of its smallest possible
partner.

Documents that share a signature are candidates.  Those with equal sets link at
once, and only the first of them goes on: it shares all their signatures and all
their links.  Every document left is compared with the earliest document of most of its signatures, which joins
nearly all near copies with one comparison each.  Only where a signature still joins
several components are all of its documents compared, in blocks, by parity
sketches: sets differ in at least as many features as their sketches in bits.
What passes is decided on the whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertape.llm.blocks import BLOCK_ROWS, in_blocks, sorted_groups
from tickertape.llm.components import connected_components
from tickertape.llm.words import chunks, find_words, grams, mix, ranges_sum
from tickertape.operators.joins import materialize

SHINGLE = 5
PERCENT = 80
BAND = 1.5
# Bits that mark documents to compare again: 4 MB.
MARKS = 1 << 25


def shingle_sets(texts: pa.Array, shingle: int = SHINGLE) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's lower-cased word shingles.

    A text with fewer words is one shingle, one without words has none.
    """
    found = find_words(texts)
    words = found.hashes(lower=True)
    return [np.unique(grams(words[a:b], min(shingle, b - a))) if b > a else words[:0] for a, b in zip(found.first, found.first[1:])]


def most_differences(a: int, b: int, percent: int) -> int:
    """Most features in which similar sets of sizes ``a`` and ``b`` can differ."""
    return (100 - percent) * (a + b) // (100 + percent)


@cache
def band_starts(beyond: int) -> np.ndarray:
    """First sizes of the size bands, the last one above ``beyond``."""
    starts = [1]
    while starts[-1] <= beyond:
        starts.append(max(starts[-1] + 1, int(starts[-1] * BAND)))
    return np.array(starts)


@cache
def domain_parts(largest: int, percent: int) -> np.ndarray:
    """First hash of each part of the domain, for pairs whose smaller set has up to ``largest`` features."""
    parts = most_differences(largest, largest * 100 // percent, percent)
    parts += 1 + parts // 20
    return np.array([(k << 64) // parts for k in range(parts)], dtype=np.uint64)


def signatures(features: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """Hashes that two sets share if they are at least ``percent`` similar.

    Parts without features are skipped when the set has more filled parts than a
    partner can differ in: one of those must then agree.
    """
    size = len(features)
    if not size:
        return np.zeros(0, dtype=np.uint64)
    starts = band_starts(1 << size.bit_length())
    own = int(np.searchsorted(starts, size, side="right"))
    low = int(np.searchsorted(starts, -(-size * percent // 100), side="right"))
    mixed = mix(features)
    out = []
    for band in range(low, own + 1):
        last = int(starts[band]) - 1
        cut = np.append(np.searchsorted(features, domain_parts(last, percent)), size)
        used = np.flatnonzero(cut[1:] > cut[:-1])
        if len(used) <= most_differences(size, size * 100 // percent if band == own else last, percent):
            used = np.arange(len(cut) - 1)
        content = ranges_sum(mixed, cut[used], cut[used + 1])
        out.append(mix(content + mix(np.uint64(band << 32) + used.astype(np.uint64))))
    return np.concatenate(out)


def set_names(sets: list[np.ndarray]) -> np.ndarray:
    """A 64-bit hash of each whole set."""
    return mix(np.array([mix(s).sum() for s in sets], dtype=np.uint64)).view(np.int64)


def parity_sketch(features: np.ndarray) -> bytes:
    """One bit for each residue of the hashes: whether an odd number of features has it.

    There are at least four residues for each feature, so few differences cancel out.
    """
    bits = 1 << max(8, len(features).bit_length() + 2)
    return np.packbits(np.bincount((features % np.uint64(bits)).astype(np.int64), minlength=bits) % 2 == 1, bitorder="little").tobytes()


def _folded(sketches: list[bytes], words: int) -> np.ndarray:
    """Sketches as rows of ``words`` 64-bit numbers; longer ones are folded, which keeps the bound."""
    return np.stack([np.bitwise_xor.reduce(np.frombuffer(s, dtype=np.uint64).reshape(-1, words), axis=0) for s in sketches])


def _planes(values: np.ndarray, keep: int = 8) -> bytes:
    """The lowest ``keep`` bytes of 64-bit values, all first bytes first, so equal high bytes compress."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8)[:, :keep].T).tobytes()


def _values(planes: bytes, keep: int = 8) -> np.ndarray:
    out = np.zeros((len(planes) // keep, 8), dtype=np.uint8)
    out[:, :keep] = np.frombuffer(planes, dtype=np.uint8).reshape(keep, -1).T
    return out.reshape(-1).view(np.int64)


def _sign(buckets: int, percent: int, shingle: int):
    """Arrow function: packed signatures with their documents by bucket, and the sizes and names of the sets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches):
            ids = part["doc_id"].to_numpy()
            sets = shingle_sets(part["text"], shingle)
            signed = [signatures(s, percent) for s in sets]
            found, owner = np.concatenate(signed), np.repeat(ids, [len(s) for s in signed])
            bucket = (found >> np.uint64(48)).astype(np.int64) * buckets >> 16
            order = np.argsort(bucket, kind="stable")
            found, owner, bucket = found[order], owner[order], bucket[order]
            cuts = np.flatnonzero(np.diff(bucket, prepend=-1, append=-1)) if len(bucket) else np.zeros(1, dtype=int)
            rows = [(int(bucket[a]), _planes(found[a:b], 6), _planes(owner[a:b]), None, None) for a, b in zip(cuts, cuts[1:])]
            rows.append((int(ids[0]) % buckets, None, _planes(ids), _planes(np.array([len(s) for s in sets])), _planes(set_names(sets))))
            columns = list(zip(*rows))
            types = [pa.int32(), *[pa.binary()] * 4]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["bucket", "signatures", "ids", "sizes", "names"])

    return run


def _share(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Groups of documents that share a signature, with their first document; sizes and names of sets pass through.

    Copies share many signatures.  Signatures with the same documents become one
    group, named by a hash of its documents, with their number ``n``.
    """
    names = ["shared", "doc_id", "first", "n", "size", "name"]

    def groups(found: list[np.ndarray], owner: list[np.ndarray]) -> pa.RecordBatch:
        signature, ids = np.concatenate(found), np.concatenate(owner)
        order = np.lexsort((ids, signature))
        signature, ids = signature[order], ids[order]
        begins = np.flatnonzero(np.diff(signature, prepend=-1))
        ends = np.append(begins[1:], len(signature))
        several = ids[ends - 1] > ids[begins]
        begins, ends = begins[several], ends[several]
        members = ranges_sum(mix(ids.view(np.uint64)), begins, ends).view(np.int64)
        members, one, n = np.unique(members, return_index=True, return_counts=True)
        begins, sizes = begins[one], (ends - begins)[one]
        at = np.repeat(begins - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
        columns = [np.repeat(members, sizes), ids[at], np.repeat(ids[begins], sizes), np.repeat(n, sizes)]
        return pa.RecordBatch.from_arrays([*map(pa.array, columns), *[pa.nulls(len(at), pa.int64())] * 2], names)

    now, found, owner = None, [], []
    for batch in batches:
        for row in batch.to_pylist():
            ids = _values(row["ids"])
            if row["sizes"] is not None:
                none = pa.nulls(len(ids), pa.int64())
                yield pa.RecordBatch.from_arrays([none, pa.array(ids), none, none, *(pa.array(_values(row[c])) for c in ("sizes", "names"))], names)
                continue
            if found and row["bucket"] != now:
                yield groups(found, owner)
                found, owner = [], []
            now = row["bucket"]
            found.append(_values(row["signatures"], 6))
            owner.append(ids)
    if found:
        yield groups(found, owner)


def _sketch(shingle: int):
    """Arrow function: sketches of the texts whose set is named in their row's ``names``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches):
            sets = shingle_sets(part["text"], shingle)
            named = [name in names for name, names in zip(set_names(sets).tolist(), part["names"].to_pylist())]
            part = part.filter(pa.array(named, pa.bool_()))
            sketches = [parity_sketch(s) for s, is_named in zip(sets, named) if is_named]
            kept = ["doc_id", "text", "partner", "leads"]
            yield pa.RecordBatch.from_arrays([*(part[c] for c in kept), pa.array(sketches, pa.binary())], [*kept, "sketch"])

    return run


def _verify(percent: int, shingle: int):
    """Arrow function: the pairs of texts that are similar."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches, "text_a"):
            linked = []
            for a, b in zip(shingle_sets(part["text_a"], shingle), shingle_sets(part["text_b"], shingle)):
                common = len(a) + len(b) - len(np.unique(np.concatenate([a, b])))
                linked.append(common > 0 and 100 * common >= percent * (len(a) + len(b) - common))
            yield part.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return run


def _compare(percent: int):
    """Arrow function over blocks of one group: pairs of different components whose sketches are close."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in sorted_groups(batches, "shared", "part"):
            visits, stays = block["visits"].to_numpy(), block["stays"].to_numpy()
            ids, group, size = (block[c].to_numpy() for c in ("doc_id", "component", "size"))
            sketches = block["sketch"].to_pylist()
            words = min(map(len, sketches)) // 8
            bits = _folded(sketches, words)
            there = np.flatnonzero(stays)
            for at in np.flatnonzero(visits):
                other = there[(ids[there] > ids[at]) & (group[there] != group[at])]
                most = (100 - percent) * (size[other] + size[at]) // (100 + percent)
                other = other[np.bitwise_count(bits[other] ^ bits[at]).sum(axis=1) <= most]
                if len(other):
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(other), ids[at])), pa.array(ids[other])], ["a", "b"])

    return run


def _mark(name: str) -> Column:
    return F.pmod(F.xxhash64(name), F.lit(MARKS)) + 1


def _paired(texts: DataFrame, pairs: DataFrame) -> DataFrame:
    """``texts`` less nearly all documents that no pair (a, b) names.

    The documents of the pairs are marked in a bit table of fixed size, which is
    broadcast, so other texts are not moved.  A document whose bit another one set
    stays and finds no partner later.
    """
    marks = (
        pairs.select(F.explode(F.array("a", "b")).alias("id")).select(_mark("id").alias("mark"))
        .groupBy(F.expr("bitmap_bucket_number(mark)").alias("bucket")).agg(F.expr("bitmap_construct_agg(bitmap_bit_position(mark))").alias("marks"))
    )
    marked = texts.withColumn("mark", _mark("doc_id")).withColumn("bucket", F.expr("bitmap_bucket_number(mark)"))
    byte = "conv(hex(substring(marks, cast(bitmap_bit_position(mark) div 8 as int) + 1, 1)), 16, 10)"
    is_set = F.expr(f"getbit(cast({byte} as int), cast(bitmap_bit_position(mark) % 8 as int)) = 1")
    return marked.join(F.broadcast(marks), "bucket").where(is_set).select(texts.columns)


def similar_documents(docs: DataFrame, percent: int = PERCENT, shingle: int = SHINGLE, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every row of ``docs`` (doc_id, text).

    Documents link when their sets of ``shingle``-word shingles are at least
    ``percent`` similar (intersection over union); a component is what links
    reach, named by its smallest id.  Texts are lower-cased in A-Z only.  A null
    text or one without words links with nothing.  Rows without id have a null
    size and component.  Rows that repeat an id count as one document with all
    their links.
    """
    spark = docs.sparkSession
    # As many buckets as keep one bucket well below a shuffle partition.
    buckets = min(8 * int(spark.conf.get("spark.sql.shuffle.partitions")), 1 << 15)
    texts = docs.select("doc_id", "text").where("doc_id is not null")
    shared = materialize(
        texts.mapInArrow(_sign(buckets, percent, shingle), "bucket int, signatures binary, ids binary, sizes binary, names binary")
        .repartition("bucket").sortWithinPartitions("bucket")
        .mapInArrow(_share, "shared long, doc_id long, first long, n long, size long, name long")
        .groupBy("shared", "doc_id", "first", "name").agg(F.sum("n").alias("n"), F.max("size").alias("size"))
    )
    sets = shared.where("shared is null").select("doc_id", "size", "name")
    sizes = sets.groupBy("doc_id").agg(F.max("size").alias("size"))
    shared = shared.where("shared is not null").drop("size", "name")
    # Equal sets have the same signatures and links, so the first document of each set stands for all of them.
    sets = sets.where("size > 0").select("doc_id", "name")
    sets = materialize(sets.join(sets.groupBy("name").agg(F.min("doc_id").alias("original")), "name"))
    copies = sets.where("doc_id <> original").select(F.col("doc_id").alias("a"), F.col("original").alias("b"))
    originals = sets.where("doc_id = original").groupBy("doc_id").agg(F.collect_set("name").alias("names"))
    # Each document's likely partner travels with its text, so only texts that are one move again to be compared.
    follows = F.col("doc_id") != F.col("first")
    partners = (
        shared.groupBy("doc_id", "first").agg(F.sum("n").alias("n"))
        .groupBy("doc_id").agg(
            F.max_by(F.when(follows, F.col("first")), F.struct(follows, "n", -F.col("first"))).alias("partner"), F.max(~follows).alias("leads")
        )
    )
    candidates = materialize(
        texts.join(partners.join(originals, "doc_id"), "doc_id").select("doc_id", "text", "partner", "leads", "names")
        .mapInArrow(_sketch(shingle), "doc_id long, text string, partner long, leads boolean, sketch binary")
    )

    def verified(pairs: DataFrame) -> DataFrame:
        return materialize(pairs.select("a", "b", "text_a", "text_b").mapInArrow(_verify(percent, shingle), "a long, b long"))

    following = candidates.where("partner is not null").select(F.col("doc_id").alias("a"), F.col("partner").alias("b"), F.col("text").alias("text_a"))
    leading = candidates.where("leads").select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    links = verified(following.join(leading, "b")).unionByName(copies)
    groups = materialize(connected_components(links))
    named = shared.join(groups.withColumnRenamed("id", "doc_id"), "doc_id", "left").select(
        "shared", "doc_id", F.coalesce("component", "doc_id").alias("component")
    )
    mixed = named.groupBy("shared").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("shared")
    open_ = materialize(
        named.join(mixed, "shared", "left_semi")
        .join(candidates.select("doc_id", "sketch"), "doc_id").join(sizes, "doc_id")
    )
    close = in_blocks(open_, "shared", "doc_id", block_rows=block_rows).mapInArrow(_compare(percent), "a long, b long").distinct()
    close = materialize(close)
    again = _paired(candidates.select("doc_id", "text"), close)
    left, right = (again.select(F.col("doc_id").alias(x), F.col("text").alias(f"text_{x}")) for x in "ab")
    groups = connected_components(links.unionByName(verified(close.join(left, "a").join(right, "b"))))
    return (
        docs.select("doc_id").join(sizes, "doc_id", "left").join(groups.withColumnRenamed("id", "doc_id"), "doc_id", "left")
        .select("doc_id", F.col("size").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id"))
    )
