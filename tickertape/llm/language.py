"""Language of web pages by Bayesian fusion of four kinds of evidence.

For each language the log probabilities of independent clues are added: the
page's character trigrams, the language its markup declares, the suffix of its
host name, and a prior from the other pages of its host.  The trigram model is
fitted on labelled documents.  The other tables come from grouped sums of the
pages' own text probabilities, so they need no labels; host priors shrink towards
the registered domain and that towards all pages.  A page's own share is taken
out of its host's and domain's sums before they are used for it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertape.llm.sampling import labelled_sample
from tickertape.llm.words import chunks, find_words, grams, mix
from tickertape.operators.joins import materialize, skew_join

TRIGRAM_BUCKETS = 1 << 14
LABELLED_SAMPLE = 20_000
# Trigrams overlap and repeat, so each counts as this share of an independent clue.
TRIGRAM_WEIGHT = 0.2
# Pages' worth of belief that the wider group adds to a smaller one.
SHRINK = 5.0
# What a reader of the page does not see.  Like in a browser, whatever is left open hides the rest of the page;
# so each part of a page is read once, however many tags and comments stay open.
HIDDEN = r"(?is)<(script|style)\b.*?(?:</\1\s*+>|\z)|<!--.*?(?:-->|\z)|</?+[a-z!?][^>]*+(?:>|\z)|&[a-z]++;"


def _trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text index and hash bucket of every byte trigram, letters in lower case."""
    found = find_words(texts, np.zeros(256, dtype=bool))
    data = np.where((found.data >= 65) & (found.data <= 90), found.data + 32, found.data).astype(np.int64)
    bucket = mix((data[:-2] << 16 | data[1:-1] << 8 | data[2:]).astype(np.uint64)) % np.uint64(TRIGRAM_BUCKETS)
    size = found.end - found.start
    keep = size > 2
    start, count = found.start[keep], size[keep] - 2
    text = np.flatnonzero(np.diff(found.first))[keep]
    at = np.repeat(start - (np.cumsum(count) - count), count) + np.arange(count.sum())
    return np.repeat(text, count), bucket[at].astype(np.int64)


def fit_trigrams(docs: DataFrame, labels: DataFrame, sample: int = LABELLED_SAMPLE) -> tuple[list[str], np.ndarray]:
    """Languages in order, and log probabilities by language and trigram bucket.

    ``labels`` (doc_id, lang) name the language of documents; at most ``sample``
    of them, chosen by a hash, are read.
    """
    rows = labelled_sample(docs, labels.where("lang is not null").select("doc_id", "lang"), sample)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches):
            text, bucket = _trigrams(part["text"])
            langs = np.array(part["lang"].to_pylist(), dtype=object)
            for lang in sorted(set(langs)):
                counts = np.bincount(bucket[(langs == lang)[text]], minlength=TRIGRAM_BUCKETS)
                used = np.flatnonzero(counts)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used), pa.string()), pa.array(used), pa.array(counts[used])], ["lang", "bucket", "n"])

    table = rows.mapInArrow(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    langs = sorted(set(table["lang"].to_pylist()))
    counts = np.full((len(langs), TRIGRAM_BUCKETS), 0.5)
    counts[[langs.index(x) for x in table["lang"].to_pylist()], table["bucket"].to_numpy()] += table["n"].to_numpy()
    return langs, np.log(counts / counts.sum(axis=1, keepdims=True))


def _softmax(scores: list[Column]) -> list[Column]:
    top = F.greatest(*scores) if len(scores) > 1 else scores[0]
    powers = [F.exp(s - top) for s in scores]
    return [p / sum(powers[1:], powers[0]) for p in powers]


def identify_languages(pages: DataFrame, langs: list[str], model: np.ndarray) -> DataFrame:
    """One row per row of ``pages`` (page_id, url, html): ``lang``, its ``confidence``, and the clues.

    Without readable text, markup language or host the remaining clues decide;
    a page without any gets the most common language.  With no known languages
    ``lang`` is null.  Each row is judged, so repeated rows and rows without id
    come back as often as they came; a page's own share is taken out of its host's
    once per row.  Pages of any length are read whole, in time that grows with it.
    """
    html = F.coalesce("html", F.lit(""))
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^(?:[A-Za-z][\w+.-]*+:)?//(?:[^/?#@]*+@)?([^/?#:]*+)", 1))
    attributes = F.regexp_extract(html, r"(?i)<html\b([^>]*+)", 1)
    clues = pages.select(
        "page_id",
        F.regexp_replace(html, HIDDEN, " ").alias("text"),
        F.lower(F.regexp_extract(attributes, r"""(?i)\slang\s*+=\s*+["']?([a-z]{2,3})""", 1)).alias("markup"),
        host.alias("host"),
        F.when(F.contains(host, F.lit(".")), F.substring_index(host, ".", -2)).otherwise("").alias("domain"),
        F.substring_index(host, ".", -1).alias("suffix"),
    )
    if not langs:
        return clues.select("page_id", F.lit(None).cast("string").alias("lang"), F.lit(None).cast("double").alias("confidence"), "markup", "host")
    kept = ["page_id", "markup", "host", "domain", "suffix"]
    names = [f"text_{i}" for i in range(len(langs))]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches):
            text, bucket = _trigrams(part["text"])
            scores = [TRIGRAM_WEIGHT * np.bincount(text, m[bucket], len(part)).astype(float) for m in model]
            yield pa.RecordBatch.from_arrays([*[part[c] for c in kept], *map(pa.array, scores)], [*kept, *names])

    page_type = clues.schema["page_id"].dataType.simpleString()
    scored = clues.mapInArrow(score, ", ".join([f"page_id {page_type}", *[f"{c} string" for c in kept[1:]], *[f"{n} double" for n in names]]))
    shares = [f"p_{i}" for i in range(len(langs))]
    scored = scored.select("*", *[p.alias(n) for p, n in zip(_softmax([F.col(n) for n in names]), shares)])
    scored = materialize(scored)
    total = [s or 0.0 for s in scored.agg(*[F.sum(p) for p in shares]).first()]
    common = [(t + 1) / (sum(total) + len(langs)) for t in total]

    joined = scored
    for clue in ("markup", "suffix", "domain", "host"):
        sums = scored.where(f"{clue} <> ''").groupBy(clue).agg(*[F.sum(p).alias(f"{clue}_{i}") for i, p in enumerate(shares)])
        joined = skew_join(joined, materialize(sums), [clue], ["page_id"], "left")

    def belief(clue: str, wider: list) -> list[Column]:
        """Shares of the languages in a group without this page, shrunk towards the wider group."""
        others = [F.greatest(F.coalesce(f"{clue}_{i}", p) - F.col(p), F.lit(0.0)) for i, p in enumerate(shares)]
        pages_there = sum(others[1:], others[0])
        return [(o + SHRINK * w) / (pages_there + SHRINK) for o, w in zip(others, wider)]

    base = [F.lit(c) for c in common]
    prior = belief("host", belief("domain", base))
    # P(clue | language) is P(language | clue) / P(language), up to a factor that all languages share.
    clue_weight = [F.log(m / b) + F.log(s / b) for m, s, b in zip(belief("markup", base), belief("suffix", base), base)]
    chances = _softmax([F.col(n) + c + F.log(p) for n, c, p in zip(names, clue_weight, prior)])
    best = F.greatest(*[F.struct(c.alias("confidence"), F.lit(x).alias("lang")) for c, x in zip(chances, langs)]) if len(langs) > 1 else F.struct(
        chances[0].alias("confidence"), F.lit(langs[0]).alias("lang")
    )
    return joined.select("page_id", best.alias("best"), "markup", "host").select("page_id", "best.lang", "best.confidence", "markup", "host")
