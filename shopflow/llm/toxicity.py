"""Toxicity grades by cumulative-link ordinal regression over sparse words.

One weight per hashed word or word stem is shared by all grade boundaries; each boundary has
a threshold of its own.  The chance of a grade above boundary k is
``sigmoid(w . x - t_k)``, and their sum over k is the expected severity.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopflow.llm.text import PUNCTUATION, append_columns, labelled_sample, read_table, slices, word_hashes

BUCKETS = 1 << 18
#: Leading bytes of a word that also count by themselves, so that inflected forms share a weight.
STEMS = (4, 5)
#: Most documents per label, and the longest text (in characters) among them, to learn from.
SAMPLE_ROWS, SAMPLE_CHARS = 3000, 20_000
#: A word needs to stand in so many documents of the sample to get a weight.
LEAST_DOCS = 3
#: From this expected severity on a document counts as toxic.
TOXIC = 0.5


def words_of(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows and hash buckets of all words and word stems, apart from case and punctuation."""
    found = []
    for longest in (0, *STEMS):
        hashes, rows = word_hashes(data, bounds, PUNCTUATION, longest)
        found.append(((hashes + np.uint64(longest)) % np.uint64(BUCKETS)).astype(np.int64))
    return np.tile(np.repeat(np.arange(len(rows) - 1), np.diff(rows)), len(found)), np.concatenate(found)


class OrdinalRegression:
    """Weights shared by ordered thresholds; most weights are exactly 0."""

    def __init__(self):
        self.weights = np.zeros(BUCKETS, np.float32)
        self.thresholds = np.zeros(1)

    def fit(self, texts: list[bytes], grades: np.ndarray, steps: int = 150, rate: float = 0.1,
            shrink: float = 0.5, among: np.ndarray | None = None) -> OrdinalRegression:
        """Proximal Adam on the summed log loss of all boundaries; the L1 step leaves only telling words.

        ``shrink`` is the weight of the L1 step, in documents.
        ``among`` limits the words to buckets that an earlier fit gave a weight.
        """
        rows = [np.unique(words_of(np.frombuffer(t, np.uint8), np.array([0, len(t)]))[1]) for t in texts]
        spread = np.bincount(np.concatenate(rows), minlength=BUCKETS) if rows else np.zeros(BUCKETS, int)
        usable = (spread >= LEAST_DOCS) & (True if among is None else among)
        rows = [r[usable[r]] for r in rows]
        of, word = np.repeat(np.arange(len(rows)), [len(r) for r in rows]), np.concatenate(rows)
        used, word = np.unique(word, return_inverse=True)
        boundaries = np.arange(max(1, int(grades.max())))
        above = (grades[:, None] > boundaries).astype(float)
        share = np.clip(above.mean(axis=0), 1e-3, 1 - 1e-3)
        t, w = -np.log(share / (1 - share)), np.zeros(len(used))
        mean, square = np.zeros(len(used)), np.zeros(len(used))
        for step in range(1, steps + 1):
            value = np.bincount(of, w[word], len(rows))
            error = (1 / (1 + np.exp(-np.clip(value[:, None] - t, -30, 30))) - above) / len(rows)
            grad = np.bincount(word, error.sum(axis=1)[of], len(used))
            mean += 0.1 * (grad - mean)
            square += 0.001 * (grad * grad - square)
            pace = rate / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-4)
            w -= pace * mean / (1 - 0.9 ** step)
            w = np.sign(w) * np.maximum(np.abs(w) - pace * shrink / len(rows), 0)
            t = np.sort(t + 5 * error.sum(axis=0))
        self.weights = np.zeros(BUCKETS, np.float32)
        self.weights[used] = w
        self.thresholds = t
        return self

    def values(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The weights of each row's distinct words, summed."""
        of, words = words_of(data, bounds)
        hits = np.flatnonzero(self.weights[words])
        pairs = np.unique(of[hits] * BUCKETS + words[hits])
        return np.bincount(pairs // BUCKETS, self.weights[pairs % BUCKETS], len(bounds) - 1)

    def severity(self, values: np.ndarray) -> np.ndarray:
        return (1 / (1 + np.exp(-np.clip(values[:, None] - self.thresholds, -30, 30)))).sum(axis=1)


def learn_toxicity(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS,
                   chars: int = SAMPLE_CHARS) -> OrdinalRegression:
    """Fit on a bounded sample of the documents labelled toxic (1) or not (0) (see ``labelled_sample``)."""
    return fit_grades(*labelled_sample(docs, labels, rows, chars))


def fit_grades(texts: list[bytes], toxic: np.ndarray) -> OrdinalRegression:
    """Fit grades although the labels only tell toxic texts from others.

    A first fit with one boundary orders the toxic texts, and their thirds
    become the grades 1 to 3 of the final fit.  Without any toxic text nothing
    is toxic.
    """
    model = OrdinalRegression()
    if not toxic.any():
        model.thresholds = np.full(1, 30.0)
        return model
    model.fit(texts, toxic)
    values = np.array([model.values(np.frombuffer(t, np.uint8), np.array([0, len(t)]))[0] for t in texts])
    cuts = np.quantile(values[toxic == 1], [1 / 3, 2 / 3])
    return model.fit(texts, np.where(toxic == 1, 1 + np.searchsorted(cuts, values), 0), among=model.weights != 0)


def grade_toxicity(docs: DataFrame, model: OrdinalRegression, column: str = "text") -> DataFrame:
    """Add ``severity`` (0 to the number of grades) and ``toxic`` from the whole text (null: as empty)."""
    def compute(texts):
        found = [model.severity(model.values(*s)) for s in slices(texts)]
        severity = np.concatenate([np.zeros(0), *found])
        return severity, severity >= TOXIC
    return append_columns(docs, column, {"severity": T.DoubleType(), "toxic": T.BooleanType()}, lambda: compute)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected severity of every document, 0 (harmless) to 3, and whether it counts as toxic."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").select("doc_id", F.col("toxic").alias("label"))
    return grade_toxicity(docs, learn_toxicity(docs, labels)).select("doc_id", "severity", "toxic")
