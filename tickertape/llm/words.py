"""Words of many texts at once, as byte positions and 64-bit hashes.

A word is a run of characters other than the space and the ASCII controls
from tab to carriage return.  These bytes never occur inside another UTF-8
character, so words are found on the raw bytes of an Arrow string column and
nothing is decoded.  Hashes are polynomial in the bytes, mixed at the end;
equal words always get equal hashes on every executor.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text is hashed in pieces of about this many bytes; one text is never split.
CHUNK_BYTES = 2_000_000
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)

SPACES = np.zeros(256, dtype=bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True
# Everything in ASCII but letters and digits, for words without punctuation.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for ``i`` below ``n``."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        steps = np.full(max(n, CHUNK_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        have = _powers[base] = np.multiply.accumulate(steps)
    return have[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Each 64-bit value scrambled one to one, so that all its bits depend on all others."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def lower_case(data: np.ndarray) -> np.ndarray:
    """UTF-8 bytes with A-Z as a-z."""
    return _LOWER[data]


def ranges_sum(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The sum modulo 2**64 of each slice ``values[start:end]``."""
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values, out=sums[1:])
    return sums[end] - sums[start]


def ranges_hash(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each slice ``values[start:end]``."""
    return mix(ranges_sum(values * powers(BASE, len(values)), start, end) * powers(INVERSE, len(values) + 1)[start])


def grams(words: np.ndarray, n: int) -> np.ndarray:
    """A 64-bit hash of every ``n`` consecutive values of ``words``."""
    if len(words) < n:
        return np.zeros(0, dtype=np.uint64)
    start = np.arange(len(words) - n + 1)
    return ranges_hash(words, start, start + n)


@dataclass
class Words:
    """Words of some texts: byte ranges in ``data``, and for each text its first word."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def hashes(self, lower: bool = False) -> np.ndarray:
        """One 64-bit hash per word; ``lower`` reads A-Z as a-z."""
        data = lower_case(self.data) if lower else self.data
        return ranges_hash(data.astype(np.uint64) + np.uint64(1), self.start, self.end)

    def joined(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The bytes of all words with one space after each, and where each word starts and ends there.

        Every run of words is one slice of these bytes.
        """
        size = self.end - self.start
        until = np.cumsum(size + 1) - 1
        edges = np.zeros(len(self.data) + 1, dtype=np.int8)
        edges[self.start] += 1
        edges[self.end] -= 1
        out = np.full(int((size + 1).sum()), ord(" "), dtype=np.uint8)
        letters = np.ones(len(out), dtype=bool)
        letters[until] = False
        out[letters] = self.data[np.cumsum(edges[:-1], dtype=np.int8) > 0]
        return out, until - size, until


def find_words(texts: pa.Array, separators: np.ndarray = SPACES) -> Words:
    """The words of each text, between bytes marked in ``separators``; a null text has none."""
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    low, high = int(offsets[0]), int(offsets[-1])
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)[low:high]
    offsets = offsets - low
    inside = np.zeros(len(data) + 1, dtype=bool)
    np.logical_not(separators[data], out=inside[:-1])
    begins = inside[:-1].copy()
    begins[1:] &= ~inside[:-2]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    begins[edges] |= inside[edges]
    ends = inside[:-1] & ~inside[1:]
    ends[edges - 1] |= inside[edges - 1]
    start = np.flatnonzero(begins)
    return Words(data, start, np.flatnonzero(ends) + 1, np.searchsorted(start, offsets))


def chunks(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """The rows again in slices whose ``column`` holds about ``CHUNK_BYTES`` (or one longer text)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        total = np.concatenate([[0], np.cumsum(sizes)])
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(total, total[at] + CHUNK_BYTES, side="right")) - 1)
            yield batch.slice(at, to - at)
            at = to
