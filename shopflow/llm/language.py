"""Language identification by error-correcting output codes.

Every language gets a codeword of bits that differs from the others in many
places.  One binary classifier per bit reads the text's byte trigrams; the
language whose codeword loses least against all the bits' margins wins, so a
few wrong bits do no harm.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopflow.llm.text import LOWER, PUNCTUATION, append_columns, read_table, slices

BUCKETS = 1 << 13
#: Most documents per language, and the longest text (in characters) among them, to learn from.
SAMPLE_ROWS, SAMPLE_CHARS = 500, 20_000
#: The result for a text without any letter.
UNDETERMINED = "und"
#: A text is ambiguous if the best two codewords' shares differ by less than this.
MARGIN = 0.1

#: Letters become lower case; digits, punctuation and white space all become a space.
_FOLD = np.where(PUNCTUATION | ((np.arange(256) >= 48) & (np.arange(256) <= 57)), 32, LOWER).astype(np.uint8)


def codewords(classes: int, seed: int = 5) -> np.ndarray:
    """A row of -1 and 1 per class: all distinct splits of up to six classes, else well separated random rows."""
    if classes <= 6:
        splits = range(1, max(2, 1 << (classes - 1)))
        return np.array([[1 if (s >> c) & 1 else -1 for s in splits] for c in range(classes)], np.float32)
    rng = np.random.default_rng(seed)
    bits = 15 + 8 * int(np.ceil(np.log2(classes)))
    tries = [rng.choice(np.array([-1, 1], np.float32), (classes, bits)) for _ in range(50)]
    return max(tries, key=lambda c: (bits - (c @ c.T - 2 * bits * np.eye(classes))).min())


def trigrams(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all byte trigrams of the rows, each row set between two spaces, and where each row begins."""
    lengths = np.diff(bounds)
    starts = bounds[:-1] + 2 * np.arange(len(lengths))
    spaced = np.full(len(data) + 2 * len(lengths) + 2, 32, np.uint32)
    spaced[np.arange(len(data)) + np.repeat(2 * np.arange(len(lengths)) + 1, lengths)] = _FOLD[data]
    code = spaced[:-2] * np.uint32(0x9E3779B1) + spaced[1:-1] * np.uint32(0x85EBCA77) + spaced[2:] * np.uint32(0xC2B2AE3D)
    return (code ^ (code >> np.uint32(15))) % np.uint32(BUCKETS), starts


class CodeClassifier:
    """One logistic classifier per codeword bit over the shares of trigram buckets in a text."""

    def __init__(self, languages: list[str]):
        self.languages = languages
        self.codes = codewords(max(1, len(languages)))
        self.weights = np.zeros((BUCKETS, self.codes.shape[1]), np.float32)
        self.shift = np.zeros(self.codes.shape[1], np.float32)

    def margins(self, data: np.ndarray, bounds: np.ndarray, block: int = 1 << 17) -> np.ndarray:
        grams, starts = trigrams(data, bounds)
        sizes = np.diff(np.append(starts, len(grams)))
        total = np.zeros((len(starts), self.weights.shape[1]))
        for i in range(0, len(grams), block):
            lo, hi = np.searchsorted(starts, i, "right") - 1, np.searchsorted(starts, i + block)
            found = np.take(self.weights, grams[i:i + block], axis=0)
            total[lo:hi] += np.add.reduceat(found, np.maximum(starts[lo:hi] - i, 0), axis=0)
        return total / sizes[:, None] + self.shift

    def fit(self, texts: list[bytes], labels: list[str], epochs: int = 15, batch: int = 64,
            rate: float = 3.0, seed: int = 3) -> CodeClassifier:
        rng = np.random.default_rng(seed)
        targets = self.codes[[self.languages.index(x) for x in labels]]
        rows = []
        for text in texts:
            grams, _ = trigrams(np.frombuffer(text, np.uint8), np.array([0, len(text)]))
            found, counts = np.unique(grams, return_counts=True)
            rows.append((found, (counts / len(grams)).astype(np.float32)))
        squares = np.full_like(self.weights, 1e-8)
        for epoch in range(epochs):
            order = rng.permutation(len(rows))
            for i in range(0, len(order), batch):
                part = order[i:i + batch]
                x = np.zeros((len(part), BUCKETS), np.float32)
                for k, r in enumerate(part):
                    x[k, rows[r][0]] = rows[r][1]
                y = targets[part]
                error = -y / (1 + np.exp(np.clip(y * (x @ self.weights + self.shift), -30, 30))) / len(part)
                grad = x.T @ error
                squares += grad * grad
                self.weights -= rate * grad / np.sqrt(squares)
                self.shift -= 0.1 * error.sum(0)
        return self

    def decode(self, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The codeword with the least summed logistic loss, its share among all, and its lead on the second."""
        loss = np.stack([np.logaddexp(0, -margins * code).mean(axis=1) for code in self.codes], axis=1)
        share = np.exp(-4 * (loss - loss.min(axis=1, keepdims=True)))
        share /= share.sum(axis=1, keepdims=True)
        top = np.sort(share, axis=1)
        lead = top[:, -1] - (top[:, -2] if share.shape[1] > 1 else 0)
        return loss.argmin(axis=1), top[:, -1], lead


def learn_languages(labelled: DataFrame, rows: int = SAMPLE_ROWS, chars: int = SAMPLE_CHARS) -> CodeClassifier:
    """Fit on a bounded sample of ``labelled`` (doc_id, text, lang).

    Per language at most ``rows`` documents of up to ``chars`` characters, those
    with the smallest hash of their id.  Null texts and languages are not used.
    """
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    usable = labelled.filter(F.col("text").isNotNull() & F.col("lang").isNotNull() & F.col("doc_id").isNotNull()
                             & (F.length("text") <= chars))
    chosen = usable.select("doc_id", "lang").withColumn("_rank", F.row_number().over(order)).filter(F.col("_rank") <= rows)
    found = (usable.join(F.broadcast(chosen.select("doc_id").distinct()), "doc_id", "left_semi")
                   .select("text", "lang").collect())
    found.sort(key=lambda r: (r.lang, r.text))
    model = CodeClassifier(sorted({r.lang for r in found}) or [UNDETERMINED])
    return model.fit([r.text.encode() for r in found], [r.lang for r in found]) if found else model


def identify_languages(docs: DataFrame, model: CodeClassifier, column: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``ambiguous``, from the whole text.

    A null text, an empty one and one without any letter get "und", score 0,
    and count as ambiguous.
    """
    letters = np.zeros(256, bool)
    letters[65:91] = letters[97:123] = True

    def compute(texts):
        lang, score, ambiguous, row = [], [], [], 0
        for data, bounds in slices(texts):
            best, share, lead = model.decode(model.margins(data, bounds))
            seen = np.concatenate([[0], np.cumsum(letters[data])])
            lettered = seen[bounds[1:]] > seen[bounds[:-1]]
            for i in np.flatnonzero(~lettered):
                lettered[i] = any(map(str.isalpha, texts[row + int(i)].as_py() or ""))
            lang += [model.languages[b] if x else UNDETERMINED for b, x in zip(best, lettered)]
            score.append(np.where(lettered, share, 0.0))
            ambiguous.append((lead < MARGIN) | ~lettered)
            row += len(best)
        return lang, np.concatenate([np.zeros(0), *score]), np.concatenate([np.zeros(0, bool), *ambiguous])

    fields = {"lang_pred": T.StringType(), "score": T.DoubleType(), "ambiguous": T.BooleanType()}
    return append_columns(docs, column, fields, lambda: compute)


def held_out_third() -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from the documents outside the held-out third.

    Returns doc_id, held_out (crc32 of the id mod 3 is 1), lang_pred, score, ambiguous.
    """
    docs = read_table(spark, data_dir, "documents")
    model = learn_languages(docs.filter(~held_out_third()))
    return (identify_languages(docs.select("doc_id", "text"), model)
            .select("doc_id", held_out_third().alias("held_out"), "lang_pred", "score", "ambiguous"))
