"""Phrases whose words keep company: frequent word runs that chance does not explain.

A phrase is frequent from ``least`` occurrences on.  Words and pairs are counted at
once, by text: each task adds up the runs of its texts and sends them in compressed
blocks, one for each hash partition, where the blocks are added up in turn.  What is
sent follows the size of the corpus, not the number of frequent phrases.

Most longer runs are rare, and their frequent ones are found first, by hashes, among
the runs whose shorter parts are all frequent.
Each task counts the runs of its texts, and its counts are merged by hash partition
in a Misra-Gries summary: when it holds more counters than its capacity, all of
them fall by the largest one too many, and those at zero leave.  All falls
together stay below the partition's mass divided by the capacity, and the capacity
exceeds mass divided by ``least``, so no frequent run can leave.  A last reading of
the texts counts the survivors exactly, by text.

The summaries are made from the sorted 32-bit hashes of distinct runs, with
counts.  The survivors reach later readings as a bit table of fixed size.
Runs that share a hash or a bit only cause more runs to be counted there.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickertape.llm.words import chunks, find_words, lower_case, mix, ranges_hash
from tickertape.operators.joins import BROADCAST_ROWS, materialize, materialize_counted, skew_join

LONGEST = 3
LEAST = 10
TOP = 2_000
# A shorter phrase goes if a longer one makes up this share of its occurrences.
ABSORBED_PERCENT = 50
UNKNOWN = "und"

STOPS = np.array([chr(b) in ".,;:!?\n\x0b\x0c\r" for b in range(256)])
SEPARATORS = STOPS | np.array([chr(b) in " \t" for b in range(256)])

# Distinct runs that a task keeps before it sends them.
HELD_RUNS = 4_000_000
# Counters merged at once, at least.
MERGED = 100_000
# Most hash partitions.
MOST_PARTS = 1 << 15
# Bits that mark the hashes of frequent runs: 16 MB.
MARKS = 1 << 27
# Bits of one row of Spark's bitmap functions.
BITMAP = 1 << 15
# Occurrences fit a decimal that can still be squared and scaled exactly.
COUNT_TYPE = "decimal(16,0)"

Counts = tuple[np.ndarray, np.ndarray]
# Phrases of one hash partition: those of each language up to its end.
BLOCKS = pa.schema([("part", pa.int64()), ("langs", pa.list_(pa.string())), ("ends", pa.list_(pa.int32())), ("phrases", pa.binary()), ("counts", pa.binary())])


def summed(keys: np.ndarray, counts: np.ndarray) -> Counts:
    """Distinct ``keys`` in ascending order with the sums of their counts."""
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.diff(keys, prepend=keys[:1] ^ 1)) if len(keys) else np.zeros(0, dtype=np.int64)
    return keys[first], np.add.reduceat(counts, first) if len(keys) else counts


class Summary:
    """Misra-Gries counters of one hash partition; ``error`` bounds what any count has lost."""

    def __init__(self, capacity: int) -> None:
        self.capacity, self.error = capacity, 0
        self.keys, self.counts = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)

    def merge(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.keys, self.counts = summed(np.concatenate([self.keys, keys]), np.concatenate([self.counts, counts]))
        extra = len(self.counts) - self.capacity
        if extra > 0:
            fall = np.partition(self.counts, extra - 1)[extra - 1]
            stays = self.counts > fall
            self.keys, self.counts, self.error = self.keys[stays], self.counts[stays] - fall, self.error + int(fall)

    def frequent(self, least: int) -> np.ndarray:
        """Keys that may have been seen ``least`` times; none that was is missing."""
        return self.keys[self.counts + self.error >= least]


def _place(hashes: np.ndarray, parts: int) -> np.ndarray:
    """The hash partition of each run (remainder by ``parts``) and its 32-bit key there (quotient), in one number."""
    low, high = hashes & np.int64(0xFFFFFFFF), (hashes >> 32) & np.int64(0xFFFFFFFF)
    return high * parts + low % parts


def _marked(marks: np.ndarray, places: np.ndarray) -> np.ndarray:
    bit = places & (MARKS - 1)
    return (marks[bit >> 3] >> (bit & 7).astype(np.uint8) & 1).astype(bool)


class Runs:
    """The words of some texts, and the runs of words within a piece."""

    def __init__(self, part: pa.RecordBatch) -> None:
        found = find_words(part["text"], SEPARATORS)
        data, self.start, self.end = found.joined()
        self.data = lower_case(data)
        self.values = self.data.astype(np.uint64) + np.uint64(1)
        self.words = np.diff(found.first)
        self.text = np.repeat(np.arange(len(part)), self.words)
        piece = np.concatenate([[0], np.cumsum(STOPS[found.data])])[found.start]
        # Words of one piece have consecutive places, words of two pieces never do.
        self.at = np.arange(len(piece)) + np.cumsum((np.diff(self.text, prepend=0) != 0) | (np.diff(piece, prepend=0) != 0))
        language = part["lang"].cast(pa.string()).fill_null(UNKNOWN).dictionary_encode()
        seeds = [int.from_bytes(blake2b(x.encode(), digest_size=8).digest(), "little") for x in language.dictionary.to_pylist()]
        self.seed = np.array(seeds, dtype=np.uint64)[language.indices.to_numpy()][self.text]

    def hashes(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of every run of ``n`` words with its language, and its first word."""
        first = np.flatnonzero(self.at[n - 1 :] - self.at[: len(self.at) - n + 1] == n - 1)
        return mix(ranges_hash(self.values, self.start[first], self.end[first + n - 1]) ^ self.seed[first]).view(np.int64), first

    def likely(self, n: int, marks: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
        """Like :meth:`hashes`, but only runs whose two longest parts are marked as frequent."""
        shorter, at = self.hashes(n - 1)
        marked = np.zeros(len(self.at) + 1, dtype=bool)
        marked[at] = _marked(marks, _place(shorter, parts))
        hashes, first = self.hashes(n)
        both = marked[first] & marked[first + 1]
        return hashes[both], first[both]


def _pack(numbers: np.ndarray) -> bytes:
    """Small numbers compressed, all first bytes first."""
    return zlib.compress(numbers.astype(">i8").view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def _unpack(packed: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(packed), dtype=np.uint8).reshape(8, -1).T.copy().view(">i8")[:, 0].astype(np.int64)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Each row by itself, as its blocks may be large."""
    return (row for batch in batches for at in range(batch.num_rows) for row in batch.slice(at, 1).to_pylist())


def _release() -> None:
    """Gives freed memory back, as an idle worker would keep it from the others."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def _count_runs(lengths: range, least: int, parts: int, marks: np.ndarray | None):
    """Arrow function: for each hash partition the keys of its runs with their counts, and the sum of these counts.

    A run seen more than ``least`` times in one task counts as seen ``least`` times.
    """

    def send(places: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        part, counts = places % parts, np.minimum(counts, least)
        order = np.argsort(part, kind="stable")
        places, counts, part = places[order] // parts, counts[order], part[order]
        first = np.flatnonzero(np.diff(part, prepend=-1))
        blocks = list(zip(first, [*first[1:], len(part)]))
        columns = [
            pa.array(np.concatenate([part[first], part[first]]).astype(np.int32)),
            pa.array([*(int(counts[a:b].sum()) for a, b in blocks), *[None] * len(blocks)], pa.int64()),
            pa.array([*[None] * len(blocks), *(_pack(np.diff(places[a:b], prepend=0)) for a, b in blocks)], pa.binary()),
            pa.array([*[None] * len(blocks), *(_pack(counts[a:b]) for a, b in blocks)], pa.binary()),
        ]
        return pa.RecordBatch.from_arrays(columns, ["part", "mass", "runs", "counts"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for part in chunks(batches):
            runs = Runs(part)
            found = [runs.hashes(n)[0] if marks is None else runs.likely(n, marks, parts)[0] for n in lengths]
            found = _place(np.concatenate(found), parts)
            held.append(summed(found, np.ones(len(found), dtype=np.int64)))
            size += len(held[-1][0])
            if size > HELD_RUNS:
                held = [summed(*map(np.concatenate, zip(*held)))]
                size = len(held[0][0])
                if size > HELD_RUNS // 2:
                    yield send(*held[0])
                    held, size = [], 0
        if held:
            yield send(*summed(*map(np.concatenate, zip(*held))))
        del held
        _release()

    return count


def _merge_summaries(least: int, parts: int):
    """Arrow function over rows sorted by ``part``, those with a ``mass`` first: places of runs that may be frequent."""

    def settled(part: int, summary: Summary, waiting: list[Counts]) -> Iterator[pa.RecordBatch]:
        if waiting:
            summary.merge(*map(np.concatenate, zip(*waiting)))
        yield pa.RecordBatch.from_arrays([pa.array(summary.frequent(least) * parts + part)], ["run"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, mass, summary, waiting, rows = None, 0, None, [], 0
        for row in _rows(batches):
            if row["part"] != now:
                if summary:
                    yield from settled(now, summary, waiting)
                now, mass, summary, waiting, rows = row["part"], 0, None, [], 0
            if row["mass"] is not None:
                mass += row["mass"]
                continue
            summary = summary or Summary(mass // least + 1)
            waiting.append((np.cumsum(_unpack(row["runs"])), _unpack(row["counts"])))
            rows += len(waiting[-1][0])
            if rows > max(summary.capacity, MERGED):
                summary.merge(*map(np.concatenate, zip(*waiting)))
                waiting, rows = [], 0
        if summary:
            yield from settled(now, summary, waiting)

    return merge


def frequent_runs(docs: DataFrame, parts: int, lengths: range, least: int = LEAST, marks: np.ndarray | None = None) -> DataFrame:
    """Places ``run`` of every run of ``lengths`` words seen ``least`` times in one language, and of few others.

    Runs are spread over ``parts`` hash partitions.  ``marks`` are those of frequent shorter runs; without them all runs are counted.
    """
    counted = docs.select("text", "lang").mapInArrow(_count_runs(lengths, least, parts, marks), "part int, mass long, runs binary, counts binary")
    return counted.repartition("part").sortWithinPartitions("part", F.col("mass").asc_nulls_last()).mapInArrow(_merge_summaries(least, parts), "run long")


def _marks(runs: DataFrame) -> np.ndarray:
    """A bit for each value of the lowest bits of ``run``, as bytes."""
    mark = F.col("run").bitwiseAND(F.lit(MARKS - 1)) + 1
    rows = (
        runs.select(mark.alias("mark")).groupBy(F.expr("bitmap_bucket_number(mark)").alias("at"))
        .agg(F.expr("bitmap_construct_agg(bitmap_bit_position(mark))").alias("bits")).toLocalIterator()
    )
    out = np.zeros(MARKS // 8, dtype=np.uint8)
    for row in rows:
        out[(row["at"] - 1) * BITMAP // 8 :][: BITMAP // 8] = np.frombuffer(row["bits"], dtype=np.uint8)
    return out


def _slices(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.StringArray:
    """The texts ``data[start:end]``."""
    offsets = np.concatenate([[0], np.cumsum(end - start)]).astype(np.int32)
    at = np.repeat(start.astype(np.int32) - offsets[:-1], end - start)
    at += np.arange(len(at), dtype=np.int32)
    return pa.StringArray.from_buffers(len(start), pa.py_buffer(offsets), pa.py_buffer(data[at]))


def _joined(phrases: pa.StringArray) -> pa.Buffer:
    """All phrases in a row with a line end between them, which none contains."""
    return pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(phrases)], pa.int32()), phrases), "\n")[0].as_buffer()


def _split(joined: bytes) -> pa.StringArray:
    return pc.split_pattern(pa.array([joined], pa.string()), "\n").flatten()


def _added_up(tables: list[pa.Table]) -> pa.Table:
    """Distinct phrases of each language with the sums of their counts."""
    names = ["lang", "phrase"]
    return pa.concat_tables(tables).group_by(names, use_threads=False).aggregate([("n", "sum")]).rename_columns([*names, "n"])


def _count_phrases(lengths: range, parts: int, marks: np.ndarray | None):
    """Arrow function: for each hash partition blocks of its phrases, sorted, with their counts.

    The empty phrase stands for all words of a language.
    """

    def tally(batch: pa.RecordBatch) -> pa.Table:
        """Phrases of some texts in the order of their partitions."""
        runs, found = Runs(batch), []
        if 1 in lengths:
            none = np.zeros(len(batch), dtype=np.int64)
            found.append((none, np.arange(len(batch)), none, none, runs.words))
        for words in lengths:
            hashes, first = runs.hashes(words) if marks is None else runs.likely(words, marks, parts)
            if marks is not None:
                known = _marked(marks, _place(hashes, parts))
                hashes, first = hashes[known], first[known]
            hashes, one, n = np.unique(hashes, return_index=True, return_counts=True)
            first = first[one]
            found.append((_place(hashes, parts) % parts, runs.text[first], runs.start[first], runs.end[first + words - 1], n))
        columns = [np.concatenate(x) for x in zip(*found)]
        order = np.argsort(columns[0], kind="stable")
        part, text, start, end, n = (x[order] for x in columns)
        language = batch["lang"].cast(pa.string()).fill_null(UNKNOWN)
        return pa.table([part.astype(np.int16), language.take(pa.array(text)), _slices(runs.data, start, end), n], ["part", "lang", "phrase", "n"])

    def by_part(held: list[pa.Table]) -> Iterator[tuple[int, pa.Table]]:
        edges = [np.searchsorted(x["part"].to_numpy(), np.arange(parts + 1)).tolist() for x in held]
        for part in range(parts):
            own = [x.slice(at[part], at[part + 1] - at[part]) for x, at in zip(held, edges) if at[part] < at[part + 1]]
            if own:
                yield part, _added_up(own)

    def send(held: list[pa.Table]) -> Iterator[pa.RecordBatch]:
        for part, phrases in by_part(held):
            phrases = phrases.sort_by([("lang", "ascending"), ("phrase", "ascending")]).combine_chunks()
            languages = pc.run_end_encode(phrases["lang"].combine_chunks())
            row = {
                "part": part, "langs": languages.values.to_pylist(), "ends": languages.run_ends.to_pylist(),
                "phrases": zlib.compress(_joined(phrases["phrase"].combine_chunks()), 1), "counts": _pack(phrases["n"].to_numpy()),
            }
            yield pa.RecordBatch.from_pylist([row], BLOCKS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in chunks(batches):
            held.append(tally(batch))
            if sum(map(len, held)) > HELD_RUNS:
                held = [pa.concat_tables([x.append_column("part", pa.array(np.full(len(x), part, dtype=np.int16))) for part, x in by_part(held)]).combine_chunks()]
                if len(held[0]) > HELD_RUNS // 2:
                    yield from send(held)
                    held = []
        yield from send(held)
        del held
        _release()

    return count


def _merge_phrases(least: int):
    """Arrow function over blocks sorted by ``part``: phrases seen ``least`` times, and the words of each language."""

    def settled(waiting: list[pa.Table]) -> list[pa.RecordBatch]:
        found = _added_up(waiting)
        every = pc.equal(found["phrase"], "")
        found = found.filter(pc.or_(every, pc.greater_equal(found["n"], least)))
        every = pc.equal(found["phrase"], "")
        words = pc.if_else(every, 0, pc.add(pc.count_substring(found["phrase"], " "), 1))
        phrase = pc.if_else(every, pa.scalar(None, pa.string()), found["phrase"])
        return pa.table([found["lang"], phrase, words.cast(pa.int32()), found["n"]], ["lang", "phrase", "words", "n"]).to_batches()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, waiting, rows = None, [], 0
        for row in _rows(batches):
            if row["part"] != now:
                if waiting:
                    yield from settled(waiting)
                now, waiting, rows = row["part"], [], 0
            phrases = _split(zlib.decompress(row["phrases"]))
            language = pa.array(row["langs"], pa.string()).take(pa.array(np.repeat(np.arange(len(row["ends"])), np.diff(row["ends"], prepend=0))))
            waiting.append(pa.table([language, phrases, _unpack(row["counts"])], ["lang", "phrase", "n"]))
            rows += len(phrases)
            # Added up again when as many rows wait as were left the last time.
            if rows > max(len(waiting[0]), MERGED):
                waiting, rows = [_added_up(waiting)], 0
        if waiting:
            yield from settled(waiting)
        del waiting
        _release()

    return merge


def _frequent_phrases(docs: DataFrame, parts: int, lengths: range, least: int, marks: np.ndarray | None = None) -> DataFrame:
    """Phrases of ``lengths`` words seen ``least`` times in their language; with ``marks`` only runs marked there are counted."""
    blocks = docs.select("text", "lang").mapInArrow(_count_phrases(lengths, parts, marks), "part long, langs array<string>, ends array<int>, phrases binary, counts binary")
    return blocks.repartition("part").sortWithinPartitions("part").mapInArrow(_merge_phrases(least), "lang string, phrase string, words int, n long")


def phrase_counts(docs: DataFrame, longest: int = LONGEST, least: int = LEAST) -> DataFrame:
    """``lang, phrase, words, n``: every run of 1 to ``longest`` words seen ``least`` times in its language.

    A row with a null phrase holds the number of all words of a language.  The rows are stored.
    """
    # As many hash partitions as keep one well below a shuffle partition.
    parts = min(8 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), MOST_PARTS)
    counts = materialize(_frequent_phrases(docs, parts, range(1, min(longest, 2) + 1), least))
    if longest < 3:
        return counts
    pairs = counts.where("words = 2").select(F.col("phrase").alias("text"), "lang")
    marks = _marks(frequent_runs(pairs, parts, range(2, 3), 1))
    for words in range(3, longest + 1):
        marks |= _marks(frequent_runs(docs, parts, range(words, words + 1), least, marks))
    return counts.unionByName(materialize(_frequent_phrases(docs, parts, range(3, longest + 1), least, marks)))


def _parts(words: Column, longest: int) -> Column:
    """All shorter phrases of two or more words that stand in ``words``."""
    spans = [(at, n) for n in range(2, longest) for at in range(1, longest - n + 2)]
    inside = [F.when((F.size(words) > n) & (F.size(words) >= at + n - 1), F.array_join(F.slice(words, at, n), " ")) for at, n in spans]
    return F.array_compact(F.array(*inside).cast("array<string>"))


def collocations(
    docs: DataFrame, longest: int = LONGEST, least: int = LEAST, top: int = TOP, absorbed_percent: int = ABSORBED_PERCENT
) -> DataFrame:
    """The ``top`` phrases of 2 to ``longest`` words of each language: ``lang, rank, phrase, a, l, r, n, score``.

    ``docs`` has ``text`` and ``lang``; a null text is empty, a null language is
    ``und``.  Texts are lower-cased in A-Z and cut into pieces at punctuation and line
    ends; phrases stay within a piece.  ``a`` counts the phrase and ``n`` all words of
    the language.  Cut in two after any word, the phrase has parts that occur ``l``
    and ``r`` times; the score is ``1000000 * a * a / (l * r)``, rounded down, at its
    lowest cut.  A phrase goes if a longer frequent one around it has
    ``absorbed_percent`` of its occurrences.  Repeated rows count each time; an
    empty table gives no rows.
    """
    counts = phrase_counts(docs, longest, least)
    phrases = counts.where("phrase is not null").select("lang", "phrase", "words", F.split("phrase", " ").alias("split"), F.col("n").alias("a"))
    inner, rows = materialize_counted(
        phrases.where("words > 2").select("lang", F.explode(_parts(F.col("split"), longest)).alias("phrase"), "a")
        .groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    )
    phrases = phrases.join(F.broadcast(inner) if rows <= BROADCAST_ROWS else inner, ["lang", "phrase"], "left")
    absorbed = 100 * F.coalesce("longer", F.lit(0)) >= absorbed_percent * F.col("a")
    # Only single words and phrases inside longer ones are ever a part of a cut.
    halves, rows = materialize_counted(phrases.where("words = 1 or longer is not null").select("lang", F.col("phrase").alias("half"), F.col("a").alias("count")))

    cut = F.posexplode(F.transform(F.sequence(F.lit(1), F.size("split") - 1), lambda k: F.struct(
        F.array_join(F.slice("split", F.lit(1), k), " ").alias("left"), F.array_join(F.slice("split", k + 1, F.size("split")), " ").alias("right")
    ))).alias("cut", "halves")
    cuts = phrases.where("words > 1").where(~absorbed).select("lang", "phrase", "a", cut).select("lang", "phrase", "a", "cut", "halves.*")
    # A common word begins or ends very many phrases.
    for half, count in (("left", "l"), ("right", "r")):
        if rows > BROADCAST_ROWS:  # written first, as the join then reads its rows twice
            cuts = materialize(cuts)
        cuts = skew_join(cuts, halves.toDF("lang", half, count), ["lang", half], ["phrase"], dims_rows=rows).drop(half)
    a, l, r = (F.col(c).cast(COUNT_TYPE) for c in "alr")
    scored = cuts.withColumn("numerator", a * a * F.lit(1_000_000)).withColumn("denominator", l * r).withColumn("score", F.expr("numerator div denominator"))
    weakest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("at"))
    order = Window.partitionBy("lang").orderBy(F.col("at.score").desc(), F.col("a").desc(), "phrase")
    best = weakest.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    totals = counts.where("phrase is null").select("lang", F.col("n"))
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "at.l", "at.r", "n", "at.score")
