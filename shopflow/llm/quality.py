"""Document quality from raw bytes: a small convolutional network in numpy.

A document is cut into overlapping chunks of ``WIDTH`` bytes, one every
``STRIDE``, that cover it from the first byte to the last.  Learned filters
answer to every chunk; each filter's largest answer over the whole document
enters a logistic output.  Because the input of a filter is one of 256 byte
values per place, a filter is a table of ``WIDTH`` x 256 weights and its answer
is a sum of ``WIDTH`` looked-up values.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopflow.llm.text import append_columns, labelled_sample, read_table, slices

WIDTH, STRIDE, FILTERS = 8, 4, 16
#: Most rows per label to learn from, and the longest text (in characters) among them.
SAMPLE_ROWS, SAMPLE_CHARS = 1500, 20_000
#: A document counts as good from this score on.
GOOD = 0.3


def _chunks(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes with short rows padded, where every chunk begins, and each row's first chunk."""
    lengths = np.diff(bounds)
    if (lengths < WIDTH).any():
        room = np.maximum(lengths, WIDTH)
        at = np.concatenate([[0], np.cumsum(room)])
        padded = np.zeros(at[-1], np.uint8)
        padded[np.arange(len(data)) + np.repeat(at[:-1] - bounds[:-1], lengths)] = data
        data, bounds, lengths = padded, at, room
    counts = -(-(lengths - WIDTH) // STRIDE) + 1
    first = np.concatenate([[0], np.cumsum(counts)])
    place = (np.arange(first[-1]) - np.repeat(first[:-1], counts)) * STRIDE
    return data, np.repeat(bounds[:-1], counts) + np.minimum(place, np.repeat(lengths - WIDTH, counts)), first[:-1]


class ByteConvNet:
    """Filters (place, byte, filter), their biases and the logistic output layer."""

    def __init__(self, seed: int = 1):
        rng = np.random.default_rng(seed)
        self.parts = {"filters": rng.normal(0, 0.1, (WIDTH, 256, FILTERS)).astype(np.float32),
                      "bias": np.zeros(FILTERS, np.float32),
                      "out": rng.normal(0, 0.3, FILTERS).astype(np.float32), "shift": np.zeros(1, np.float32)}

    def _answers(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        filters = self.parts["filters"]
        total = np.take(filters[0], data[starts], axis=0)
        for k in range(1, WIDTH):
            total += np.take(filters[k], data[starts + k], axis=0)
        return total

    def _pooled(self, data: np.ndarray, starts: np.ndarray, first: np.ndarray, block: int = 1 << 16) -> np.ndarray:
        if len(starts) <= block:
            return np.maximum.reduceat(self._answers(data, starts), first, axis=0)
        best = np.full((len(first), FILTERS), -np.inf, np.float32)
        for i in range(0, len(starts), block):
            lo = np.searchsorted(first, i, "right") - 1
            hi = np.searchsorted(first, i + block)
            begins = np.maximum(first[lo:hi] - i, 0)
            part = np.maximum.reduceat(self._answers(data, starts[i:i + block]), begins, axis=0)
            np.maximum(best[lo:hi], part, out=best[lo:hi])
        return best

    def scores(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        pooled = self._pooled(*_chunks(data, bounds))
        hidden = np.maximum(pooled + self.parts["bias"], 0)
        return 1 / (1 + np.exp(-(hidden @ self.parts["out"] + self.parts["shift"][0]).astype(np.float64)))

    def fit(self, texts: list[bytes], labels: np.ndarray, epochs: int = 12, batch: int = 32,
            rate: float = 0.01, seed: int = 2) -> ByteConvNet:
        """Adam on the log loss; a filter's gradient reaches only its best chunk of each document."""
        rng = np.random.default_rng(seed)
        moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.parts.items()}
        step = 0
        for epoch in range(epochs):
            order = rng.permutation(len(texts))
            for i in range(0, len(order), batch):
                rows = order[i:i + batch]
                lengths = [len(texts[r]) for r in rows]
                data, starts, first = _chunks(np.frombuffer(b"".join(texts[r] for r in rows), np.uint8),
                                              np.concatenate([[0], np.cumsum(lengths)]))
                answers = self._answers(data, starts)
                ends = np.append(first[1:], len(starts))
                best = np.stack([f + answers[f:e].argmax(axis=0) for f, e in zip(first, ends)])
                pooled = np.take_along_axis(answers, best, axis=0)
                hidden = np.maximum(pooled + self.parts["bias"], 0)
                p = 1 / (1 + np.exp(-(hidden @ self.parts["out"] + self.parts["shift"][0])))
                error = ((p - labels[rows]) / len(rows)).astype(np.float32)
                back = error[:, None] * self.parts["out"] * (hidden > 0)
                filters = np.zeros_like(self.parts["filters"])
                column = np.broadcast_to(np.arange(FILTERS), best.shape)
                for k in range(WIDTH):
                    np.add.at(filters[k], (data[starts[best] + k], column), back)
                grads = {"filters": filters, "bias": back.sum(0), "out": hidden.T @ error,
                         "shift": error.sum(keepdims=True)}
                step += 1
                for k, g in grads.items():
                    m, v = moments[k]
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    self.parts[k] -= (rate * (1 - epoch / epochs) * (m / (1 - 0.9 ** step))
                                      / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)).astype(np.float32)
        return self


def learn_quality(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS, chars: int = SAMPLE_CHARS) -> ByteConvNet:
    """Fit on a bounded sample of the documents with a label, 1 for good and 0 for bad (see ``labelled_sample``).

    Without any such document the network stays as initialised.
    """
    return ByteConvNet().fit(*labelled_sample(docs, labels, rows, chars))


def score_quality(docs: DataFrame, model: ByteConvNet, column: str = "text", name: str = "score") -> DataFrame:
    """Add the probability that a document is good, from its whole text (null: as empty)."""
    def make():
        return lambda texts: [np.concatenate([np.zeros(0), *[model.scores(*s) for s in slices(texts)]])]
    return append_columns(docs, column, {name: T.DoubleType()}, make)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from labelled documents outside the held-out fifth.

    Returns doc_id, held_out (crc32 of the id mod 5 is 0), score, predicted.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = read_table(spark, data_dir, "labels").filter(~held_out).select("doc_id", F.col("quality").alias("label"))
    model = learn_quality(docs, labels)
    return score_quality(docs, model).select("doc_id", held_out.alias("held_out"), "score",
                                             (F.col("score") >= GOOD).cast("int").alias("predicted"))
