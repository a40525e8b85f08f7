"""Credentials in text: fixed rules, and a character network for what they miss.

Three rules find assigned passwords and tokens, access key ids and long
hexadecimal strings.  Every other string of 12 or more characters is a
candidate: a small convolutional network reads its characters and those around
it, in overlapping windows of which the highest output counts.  The
network is trained on a bounded number of the rules' findings in all documents
against other long strings, and on keys drawn at random, short ones and ones
without a digit too; its output is calibrated on held-out ones, and the threshold is the
highest one that keeps the wanted recall there for findings, long keys and short keys alike.
"""

from __future__ import annotations

import heapq
import random
import re
import string
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from tickertape.llm.words import chunks
from tickertape.operators.joins import materialize

KINDS = ("assign", "access", "hex", "network")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ASSIGN_HINTS = ("passw", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
# Runs are taken whole, so asking for 16 characters equals dropping shorter runs.
HEX = re.compile(r"[0-9a-f]{16,}")
LEAST_LENGTH = 12
LONG = re.compile(r"[A-Za-z0-9+/_.=-]{%d,}" % LEAST_LENGTH)
NAME = re.compile(r"password|passwd|secret|token|api_?key", re.IGNORECASE | re.ASCII)

SAMPLE_FINDINGS = 4_000
# Bytes of the hash that chooses examples.
HASHED = 8
# Characters of a longer string, its last ones, that serve for training.
TRAINED = 400
# Keys up to this length are short: half of those drawn at random.
SHORT = 15
# Kinds of training strings; all but the first are secrets.
HARMLESS, FINDING, LONG_KEY, SHORT_KEY = range(4)
# Where a table has no finding, keys are taught in this place.
PLACE = "password = {}"
# Few findings are shown again, with other names and keys, up to this number.
LESSONS = 2_000
RECALL = 0.97
BEFORE, INSIDE, AFTER = 24, 40, 8
# Codes of one character; those around a candidate have codes of their own.
CODES = 97
WIDTH, EMBEDDED, FILTERS = 5, 8, 16
REMOVED = "[secret removed]"

Span = tuple[int, int, int]


def rule_spans(text: str) -> list[Span]:
    """Findings of the rules as (start, kind, end) in code points, in order."""
    spans = []
    lower = text.lower()
    if any(hint in lower for hint in ASSIGN_HINTS):
        spans += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= LEAST_LENGTH]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 18]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(spans)


def candidates(text: str, spans: list[Span]) -> Iterator[tuple[int, int]]:
    """Every string of ``LEAST_LENGTH`` or more characters between ``spans``, which are in order."""
    at = 0
    for start, _, end in [*spans, (len(text), 0, len(text))]:
        if start > at:
            yield from (m.span() for m in LONG.finditer(text, at, start))
        at = max(at, end)


def windows(text: str, start: int, end: int) -> Iterator[str]:
    """What the network reads of a candidate: stretches of ``INSIDE`` characters and those around them.

    Each overlaps the one before by half or more; the last one ends with the candidate.
    """
    last = max(start, end - INSIDE)
    for at in [*range(start, last, INSIDE // 2), last]:
        to = min(end, at + INSIDE)
        left, right = text[max(0, at - BEFORE) : at], text[to : to + AFTER]
        yield left.rjust(BEFORE, "\0") + text[at:to].ljust(INSIDE, "\0") + right.ljust(AFTER, "\0")


def encode(frames: list[str]) -> np.ndarray:
    """Character codes of windows, one row each: 0 outside the text, 1 for controls and non-ASCII."""
    codes = np.frombuffer("".join(frames).encode("ascii", "replace"), dtype=np.uint8).reshape(len(frames), -1).astype(np.int64)
    codes = np.where((codes >= 32) & (codes < 127), codes - 30, codes > 0)
    codes[:, :BEFORE] += CODES
    codes[:, BEFORE + INSIDE :] += CODES
    return codes


def excerpt(text: str, start: int, end: int) -> str:
    """A string between ``BEFORE`` and ``AFTER`` characters of its surroundings."""
    start = max(start, end - TRAINED)
    return text[max(0, start - BEFORE) : start].rjust(BEFORE, "\0") + text[start:end] + text[end : end + AFTER].ljust(AFTER, "\0")


def lessons(secrets: list[str], others: list[str]) -> list[tuple[int, int, list[str]]]:
    """Group, kind and windows of each training string, from excerpts of findings and of harmless strings.

    The network judges only strings whose names the rules do not know, so names
    are replaced.  In the place of each finding stand the finding itself, a
    random key (short ones and ones without a digit among them) and a harmless
    string, so that only the value tells them apart.  All uses of one finding form a
    group, and so do each key and the harmless string beside it.
    """
    draw = random.Random(0)
    if not secrets:
        text = PLACE.format("".join(draw.choices(string.ascii_letters, k=INSIDE)))
        secrets = [excerpt(text, len(text) - INSIDE, len(text))]
    # Capitals alone make no secret.
    harmless = lambda: draw.choice((str, str.upper))(draw.choice(others)[BEFORE:-AFTER])
    found = [(i, HARMLESS, list(windows(x, BEFORE, len(x) - AFTER))) for i, x in enumerate(others)]
    for at, (i, x) in enumerate(list(enumerate(secrets)) * -(-LESSONS // len(secrets))):
        name = "_".join(harmless()[: draw.randrange(3, INSIDE + BEFORE)] for _ in range(draw.choice((1, 1, 2, 6))))
        before = NAME.sub(lambda _: name, x[:BEFORE])
        letters = string.ascii_letters + draw.choice(["", string.digits])
        kind, length = draw.choice([(SHORT_KEY, draw.randint(LEAST_LENGTH, SHORT)), (LONG_KEY, draw.randint(SHORT + 1, INSIDE))])
        key = "".join(draw.choices(letters, k=length))
        beside = len(others) + len(secrets) + at
        for group, kind, value in ((len(others) + i, FINDING, x[BEFORE:-AFTER]), (beside, kind, key), (beside, HARMLESS, harmless())):
            text = before + value + x[-AFTER:]
            found += [(group, kind, list(windows(text, s, e))) for s, e in candidates(text, []) if s <= len(before) < e]
    return found


@dataclass
class Network:
    """Embedding, one convolution, the largest response of each filter, one output; then calibration."""

    embedding: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    output: np.ndarray
    offset: float = 0.0
    scale: float = 1.0
    shift: float = 0.0
    threshold: float = 2.0

    def layers(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        embedded = self.embedding[codes]
        steps = codes.shape[1] - WIDTH + 1
        windows = np.concatenate([embedded[:, k : k + steps] for k in range(WIDTH)], axis=2)
        responses = windows @ self.filters + self.bias
        best = responses.argmax(axis=1)
        return windows, best, np.maximum(np.take_along_axis(responses, best[:, None], axis=1)[:, 0], 0)

    def logits(self, codes: np.ndarray) -> np.ndarray:
        return self.layers(codes)[2] @ self.output + self.offset

    def probability(self, codes: np.ndarray) -> np.ndarray:
        return _sigmoid(self.scale * self.logits(codes) + self.shift)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def train_network(examples: list[tuple[int, int, list[str]]], epochs: int = 30, rate: float = 0.05) -> Network:
    """Train by gradient steps on four fifths of the groups; calibrate and set the threshold on the rest.

    ``examples`` are (group, kind, windows).  A secret stands at the end of its
    string, so its last window teaches; on held-out strings the highest output counts.
    """
    random = np.random.default_rng(0)
    groups = random.permutation(1 + max(g for g, _, _ in examples))
    aside = set(groups[: len(groups) // 5].tolist())
    held = [(y, w) for g, y, w in examples if g in aside]
    taught = [(y, x) for g, y, w in examples if g not in aside for x in (w[-1:] if y else w)]
    codes, labels = encode([x for _, x in taught]), np.array([y != HARMLESS for y, _ in taught], dtype=float)
    net = Network(
        random.normal(0, 0.3, (2 * CODES, EMBEDDED)), random.normal(0, 0.2, (WIDTH * EMBEDDED, FILTERS)), np.zeros(FILTERS), random.normal(0, 0.2, FILTERS)
    )
    weight = np.where(labels == 1, 0.5 / max(labels.mean(), 1e-6), 0.5 / max(1 - labels.mean(), 1e-6))
    for _ in range(epochs):
        for part in np.array_split(random.permutation(len(labels)), max(1, len(labels) // 64)):
            windows, best, pooled = net.layers(codes[part])
            wrong = (_sigmoid(pooled @ net.output + net.offset) - labels[part]) * weight[part] / len(part)
            back = wrong[:, None] * net.output * (pooled > 0)
            used = np.take_along_axis(windows, best[:, :, None], axis=1)
            into = (back[:, :, None] * net.filters.T).reshape(len(part), FILTERS, WIDTH, EMBEDDED)
            at = codes[part][np.arange(len(part))[:, None, None], best[:, :, None] + np.arange(WIDTH)]
            net.output -= rate * 4 * (wrong @ pooled)
            net.offset -= rate * 4 * wrong.sum()
            net.filters -= rate * 4 * np.einsum("nfd,nf->df", used, back)
            net.bias -= rate * 4 * back.sum(axis=0)
            np.subtract.at(net.embedding, at, rate * 4 * into)
    kinds = np.array([y for y, _ in held])
    truth = (kinds != HARMLESS).astype(float)
    first = np.cumsum([0] + [len(w) for _, w in held])[:-1]
    logits = np.maximum.reduceat(net.logits(encode([x for _, w in held for x in w])), first)
    for _ in range(500):
        wrong = _sigmoid(net.scale * logits + net.shift) - truth
        net.scale -= 0.1 * float((wrong * logits).mean())
        net.shift -= 0.1 * float(wrong.mean())
    sure = _sigmoid(net.scale * logits + net.shift)
    net.threshold = min(float(np.quantile(sure[kinds == k], 1 - RECALL, method="lower")) for k in set(kinds.tolist()) - {HARMLESS})
    return net


def fit_network(docs: DataFrame, findings: int = SAMPLE_FINDINGS) -> Network | None:
    """A network trained on findings from all of ``docs``.

    Every document is read, so rare credentials count in a table of any size.
    At most ``findings`` distinct rule findings and as many other long strings,
    chosen by a hash from whole texts, are used for training; each task sends no more than that.
    Purely numeric findings teach nothing about credentials and are left out.
    See :func:`lessons` for what is made of them; without any finding random keys
    alone are taught.  None if no text has another long string, as there is
    nothing to judge then.
    """

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Excerpts behind their hash, so that the least ones are a sample which no order of rows changes.
        kept: list[set[bytes]] = [set(), set()]
        for part in chunks(batches):
            for text in filter(None, part["text"].to_pylist()):
                spans = rule_spans(text)
                secret = {ASSIGN.match(text, s).span(2) if k == 0 else (s, e) for s, k, e in spans}
                secret = [(s, e) for s, e in secret if not text[s:e].isdigit()]
                for label, places in enumerate((candidates(text, spans), secret)):
                    rows = [excerpt(text, s, e).encode() for s, e in places]
                    kept[label].update(blake2b(x, digest_size=HASHED).digest() + x for x in rows)
            kept = [set(heapq.nsmallest(findings, x)) if len(x) > 2 * findings else x for x in kept]
        for label, rows in enumerate(kept):
            rows = heapq.nsmallest(findings, rows)
            yield pa.RecordBatch.from_arrays([pa.array([label] * len(rows), pa.int32()), pa.array(rows, pa.binary())], ["label", "example"])

    found = materialize(docs.select("text").mapInArrow(examples, "label int, example binary"))
    table = [found.where(f"label = {x}").select("example").distinct().orderBy("example").limit(findings).toArrow() for x in (1, 0)]
    if not len(table[1]):
        return None
    return train_network(lessons(*[[x[HASHED:].decode() for x in part["example"].to_pylist()] for part in table]))


def scan_secrets(docs: DataFrame, network: Network | None, redact: bool = False) -> DataFrame:
    """``docs`` with ``_secrets``: an array of (kind, start, end) by start, then kind.

    Positions are code points, the end exclusive.  With ``redact`` the text has
    every finding replaced by a fixed mark.  A null text has no findings and
    stays null; other columns pass through, one named ``_secrets`` is replaced.
    """
    kept = [c for c in docs.columns if c != "_secrets"]
    found_type = ArrayType(StructType().add("kind", StringType()).add("start", IntegerType()).add("end", IntegerType()))
    schema = StructType([docs.schema[c] if c != "text" else StructField("text", StringType()) for c in kept] + [StructField("_secrets", found_type)])
    arrow_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches):
            texts = part["text"].to_pylist()
            spans = [rule_spans(t or "") for t in texts]
            if network:
                read = ((i, s, e, x) for i, t in enumerate(texts) if t for s, e in candidates(t, spans[i]) for x in windows(t, s, e))
                more = set()
                for some in batched(read, 2048):
                    sure = network.probability(encode([x for _, _, _, x in some]))
                    more.update((i, s, e) for (i, s, e, _), p in zip(some, sure) if p >= network.threshold)
                for i, s, e in more:
                    spans[i].append((s, 3, e))
            spans = [sorted(x) for x in spans]
            if redact:
                texts = [_redacted(t, x) if x else t for t, x in zip(texts, spans)]
            rows = [[{"kind": KINDS[k], "start": s, "end": e} for s, k, e in x] for x in spans]
            columns = {c: part[c] for c in kept} | {"text": pa.array(texts, pa.string()), "_secrets": pa.array(rows, arrow_type)}
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return docs.select(kept).mapInArrow(scan, schema)


def _redacted(text: str, spans: list[Span]) -> str:
    """``text`` with each run of touching findings replaced by one mark."""
    out, at = [], 0
    for start, _, end in spans:
        if start > at or not out:
            out += [text[at:start], REMOVED]
        at = max(at, end)
    return "".join(out) + text[at:]


def joined_spans(found: Column) -> Column:
    """``kind:start:end`` of each finding, comma-joined."""
    return F.concat_ws(",", F.transform(found, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])))
