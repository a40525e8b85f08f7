"""Text quality from raw bytes, by a small convolutional network.

A text is read whole, in overlapping chunks of bytes.  Learned filters slide over
the bytes of a chunk and the largest response of each is kept; a hidden layer
reads these responses, and its mean over all chunks gives one probability for
the text.  So long texts count by the share of bad chunks, not by their number.
The network is trained on a bounded sample of labelled documents, of which it sees
a bounded number of chunks spread over the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType

from tickertape.llm.sampling import labelled_sample
from tickertape.llm.words import chunks

LABELLED_SAMPLE = 4_000
# Chunks of one text that serve for training.
TRAINED_CHUNKS = 8
CHUNK, STEP = 256, 192
WIDTH, EMBEDDED, FILTERS, HIDDEN = 6, 8, 24, 12
# Chunks that pass the network at once.
AT_ONCE = 64
BLANK = 256


def chunk_starts(size: int) -> np.ndarray:
    """Where the chunks of a text of ``size`` bytes begin; the last one ends with the text."""
    last = max(0, size - CHUNK)
    return np.append(np.arange(0, last, STEP), last)


def cut(text: bytes) -> np.ndarray:
    """Byte codes of all chunks of a text, one row each; short texts are filled up with ``BLANK``."""
    codes = np.full(max(CHUNK, len(text)), BLANK, dtype=np.int16)
    codes[: len(text)] = np.frombuffer(text, dtype=np.uint8)
    return np.lib.stride_tricks.sliding_window_view(codes, CHUNK)[chunk_starts(len(text))]


@dataclass
class Network:
    """Byte embedding, filters over ``WIDTH`` bytes, hidden layer and output; all in single precision."""

    weights: dict[str, np.ndarray]

    @classmethod
    def fresh(cls, random: np.random.Generator) -> Network:
        def draw(scale: float, *shape: int) -> np.ndarray:
            return random.normal(0, scale, shape).astype(np.float32)

        return cls({
            "embedding": draw(0.5, BLANK + 1, EMBEDDED), "filters": draw(0.2, WIDTH * EMBEDDED, FILTERS), "bias": draw(0, FILTERS),
            "hidden": draw(0.3, FILTERS, HIDDEN), "hidden_bias": draw(0.1, HIDDEN), "output": draw(0.3, HIDDEN), "offset": draw(0, 1),
        })

    def layers(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each chunk: where each filter responds most, that response, and the hidden layer."""
        w = self.weights
        embedded = w["embedding"][codes].reshape(len(codes), -1)
        windows = np.lib.stride_tricks.sliding_window_view(embedded, WIDTH * EMBEDDED, axis=1)[:, ::EMBEDDED]
        responses = np.ascontiguousarray(windows) @ w["filters"]
        best = responses.argmax(axis=1)
        pooled = np.maximum(np.take_along_axis(responses, best[:, None], axis=1)[:, 0] + w["bias"], 0)
        return best, pooled, np.maximum(pooled @ w["hidden"] + w["hidden_bias"], 0)

    def probability(self, texts: list[np.ndarray]) -> np.ndarray:
        """Probability of good quality for each text, given as its chunks."""
        codes = np.concatenate(texts)
        hidden = np.concatenate([self.layers(codes[i : i + AT_ONCE])[2] for i in range(0, len(codes), AT_ONCE)]).astype(float)
        size = np.array([len(t) for t in texts])
        mean = np.add.reduceat(hidden, np.cumsum(size) - size) / size[:, None]
        return _sigmoid(mean @ self.weights["output"] + self.weights["offset"])

    def slopes(self, texts: list[np.ndarray], labels: np.ndarray) -> dict[str, np.ndarray]:
        """The gradient of the mean log loss over ``texts``."""
        w, codes = self.weights, np.concatenate(texts)
        size = np.array([len(t) for t in texts])
        best, pooled, hidden = self.layers(codes)
        mean = np.add.reduceat(hidden, np.cumsum(size) - size) / size[:, None]
        wrong = (_sigmoid(mean @ w["output"] + w["offset"]) - labels) / len(labels)
        into_hidden = np.repeat(wrong / size, size)[:, None] * w["output"] * (hidden > 0)
        into_pooled = into_hidden @ w["hidden"].T * (pooled > 0)
        # Only the bytes under each filter's largest response pass anything back.
        at = codes[np.arange(len(codes))[:, None, None], best[:, :, None] + np.arange(WIDTH)]
        used = w["embedding"][at].reshape(len(codes), FILTERS, -1)
        into_bytes = (into_pooled[:, :, None] * w["filters"].T).reshape(-1, EMBEDDED)
        embedding = np.stack([np.bincount(at.ravel(), into_bytes[:, e], BLANK + 1) for e in range(EMBEDDED)], axis=1)
        return {
            "embedding": embedding, "filters": np.einsum("nfd,nf->df", used, into_pooled), "bias": into_pooled.sum(axis=0),
            "hidden": pooled.T @ into_hidden, "hidden_bias": into_hidden.sum(axis=0), "output": wrong @ mean, "offset": wrong.sum(keepdims=True),
        }


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def train(texts: list[np.ndarray], labels: np.ndarray, epochs: int = 8, rate: float = 0.01, batch: int = 32) -> Network:
    """A network fitted to texts, given as their chunks, with labels 0 and 1."""
    random = np.random.default_rng(0)
    net = Network.fresh(random)
    first, second = ({name: np.zeros(w.shape) for name, w in net.weights.items()} for _ in range(2))
    step, steps = 0, epochs * -(-len(texts) // batch)
    for _ in range(epochs):
        order = random.permutation(len(texts))
        for part in np.array_split(order, -(-len(order) // batch)):
            step += 1
            for name, slope in net.slopes([texts[i] for i in part], labels[part]).items():
                first[name] = 0.9 * first[name] + 0.1 * slope
                second[name] = 0.99 * second[name] + 0.01 * slope**2
                move = first[name] / (1 - 0.9**step) / (np.sqrt(second[name] / (1 - 0.99**step)) + 1e-8)
                net.weights[name] -= (rate * (1 - step / (steps + 1)) * move).astype(np.float32)
    return net


def fit_network(docs: DataFrame, labels: DataFrame, sample: int = LABELLED_SAMPLE) -> Network | None:
    """A network fitted on at most ``sample`` rows of ``labels`` (doc_id, quality 0 or 1).

    The rows are chosen by a hash; null labels are ignored.  None without labelled
    documents of both kinds.
    """
    rows = labelled_sample(docs, labels.where("quality is not null").select("doc_id", "quality"), sample)

    def excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches):
            seen = []
            for text in part["text"].cast(pa.binary()).to_pylist():
                codes = cut(text or b"")
                spread = np.linspace(0, len(codes) - 1, min(len(codes), TRAINED_CHUNKS)).astype(int)
                seen.append(codes[spread].tobytes())
            yield pa.RecordBatch.from_arrays([part["quality"].cast(pa.int32()), pa.array(seen, pa.binary())], ["quality", "codes"])

    # Copies of one text say no more than the text itself; the order makes reruns agree.
    table = rows.mapInArrow(excerpts, "quality int, codes binary").distinct().orderBy("codes", "quality").toArrow()
    labels_seen = table["quality"].to_numpy().astype(float)
    if len(np.unique(labels_seen)) < 2:
        return None
    return train([np.frombuffer(x, dtype=np.int16).reshape(-1, CHUNK) for x in table["codes"].to_pylist()], labels_seen)


def score_texts(docs: DataFrame, network: Network | None) -> DataFrame:
    """``docs`` with ``_quality``, the probability that a text is of good quality.

    Only the text is read.  A null text counts as empty, and an empty one is scored
    like any other.  Without a network every text gets 0.5.  Other columns pass
    through; one named ``_quality`` is replaced.
    """
    kept = [c for c in docs.columns if c != "_quality"]
    schema = StructType([docs.schema[c] for c in kept] + [StructField("_quality", DoubleType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chunks(batches):
            texts = [cut(text or b"") for text in part["text"].cast(pa.binary()).to_pylist()]
            found = network.probability(texts) if network else np.full(len(texts), 0.5)
            yield pa.RecordBatch.from_arrays([*(part[c] for c in kept), pa.array(found)], [*kept, "_quality"])

    return docs.select(kept).mapInArrow(score, schema)
