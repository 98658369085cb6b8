"""Shared text plumbing: Arrow buffers to numpy, rolling word hashes, shingles.

Texts reach Python tasks as Arrow batches.  The helpers here work on the UTF-8
bytes of many rows at once, so per-row Python stays out of the hot path, and
they go through a batch in slices of bounded size, so memory does not depend
on how long the texts are (a single longer text is one slice).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

SLICE_BYTES = 1 << 20

#: The six ASCII white-space bytes: tab, line feed, vertical tab, form feed, carriage return, space.
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[9, 10, 11, 12, 13, 32]] = True
#: Every ASCII byte that is neither a letter nor a digit; bytes of other scripts belong to words.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)[LOWER]
_PLACES = np.random.default_rng(12).integers(1, 1 << 63, 16, dtype=np.uint64) | np.uint64(1)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes and row bounds of an Arrow string array; a null row is empty."""
    if strings.null_count:
        strings = strings.fill_null("")
    width = np.int64 if pa.types.is_large_string(strings.type) else np.int32
    _, bounds, data = strings.buffers()
    if not len(strings):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    bounds = np.frombuffer(bounds, width)[strings.offset:strings.offset + len(strings) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), bounds


def slices(strings: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The rows in order, as runs of at most ``size`` bytes (or one longer row): bytes and row bounds."""
    data, bounds = buffers(strings)
    row = 0
    while row < len(bounds) - 1:
        end = max(row + 1, int(np.searchsorted(bounds, bounds[row] + size, "right")) - 1)
        yield data[bounds[row]:bounds[end]], bounds[row:end + 1] - bounds[row]
        row = end


def append_columns(df: DataFrame, column: str, fields: dict[str, T.DataType],
                   make: Callable[[], Callable[[pa.Array], list]]) -> DataFrame:
    """Add columns computed in Python from one text column, batch by batch.

    ``make`` runs once per task and returns the function from an Arrow string
    array to one array per entry of ``fields``.  Columns of ``df`` that have
    the name of a new one are replaced.
    """
    kept = [f for f in df.schema.fields if f.name not in fields]
    types = [to_arrow_type(t) for t in fields.values()]
    unused = "_text" + "_" * max(len(c) for c in df.columns)
    source = df.select(F.coalesce(F.col(column).cast("string"), F.lit("")).alias(unused),
                       *[F.col(f"`{f.name}`") for f in kept])

    def run(batches):
        compute = make()
        for batch in batches:
            made = compute(batch.column(0))
            new = [x if isinstance(x, pa.Array) else pa.array(x, t) for x, t in zip(made, types)]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], *new],
                                             names=[*batch.schema.names[1:], *fields])

    schema = T.StructType([*kept, *[T.StructField(n, t) for n, t in fields.items()]])
    return source.mapInArrow(run, schema)


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int, chars: int) -> tuple[list[bytes], np.ndarray]:
    """A bounded sample to learn from: texts in UTF-8 and their labels, 0 or 1.

    Takes docs (doc_id, text) and labels (doc_id, label).  Of each label come
    the ``rows`` documents with the smallest hash of their id among those of up
    to ``chars`` characters.  They are chosen by id alone, and only the chosen
    texts are read out.  Null ids, texts and other labels are not used.
    """
    short = docs.filter(F.length("text") <= chars).select("doc_id").distinct()
    usable = short.join(labels.filter(F.col("label").isin(0, 1)), "doc_id").select(
        "doc_id", F.col("label").cast("int").alias("label"), F.xxhash64("doc_id").alias("_order")).distinct()
    chosen = [r for label in (0, 1)
              for r in usable.filter(F.col("label") == label).orderBy("_order", "doc_id").limit(rows).collect()]
    ids = docs.sparkSession.createDataFrame([(r.doc_id, r.label, n) for n, r in enumerate(chosen)],
                                            "doc_id long, label int, _order long")
    found = docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id").filter(F.length("text") <= chars).collect()
    found.sort(key=lambda r: (r["_order"], r.text))
    return [r.text.encode() for r in found], np.array([r.label for r in found], int)


def mix(h: np.ndarray) -> np.ndarray:
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    return (np.cumprod(np.full(n, _BASE, np.uint64)), np.cumprod(np.full(n, _INVERSE, np.uint64)))


def word_hashes(data: np.ndarray, bounds: np.ndarray,
                separators: np.ndarray = WHITE_SPACE, longest: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words of the rows, A-Z taken as a-z, and where each row's words begin.

    Words are the runs of bytes that are not separators.  Each hash is a
    difference of two prefix sums of a polynomial over the bytes, so equal
    words have equal hashes wherever they stand.  With ``longest`` only the
    first so many bytes of a word count.
    """
    inside = ~separators[data]
    edge = np.empty(len(data) + 1, bool)
    edge[0] = edge[-1] = True
    np.not_equal(inside[1:], inside[:-1], out=edge[1:-1])
    edge[bounds] = True
    cuts = np.flatnonzero(edge)
    word = inside[cuts[:-1]] if len(data) else np.zeros(0, bool)
    starts, ends = cuts[:-1][word], cuts[1:][word]
    if longest:
        ends = np.minimum(ends, starts + longest)
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        base = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, base + SLICE_BYTES, "right")))
        n = int(ends[j - 1] - base)
        up, down = _powers(max(SLICE_BYTES, n))
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data[base:base + n]] * up[:n], out=sums[1:])
        out[i:j] = (sums[ends[i:j] - base] - sums[starts[i:j] - base]) * down[starts[i:j] - base]
        i = j
    return mix(out), np.searchsorted(starts, bounds)


def shingles(words: np.ndarray, rows: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``k`` words within a row; a row with fewer words has one, of all of them."""
    counts = np.diff(rows)
    padded = np.concatenate([words, np.zeros(k, np.uint64)])
    out = padded[:len(words)] * _PLACES[0]
    for j in range(1, k):
        out += padded[j:len(words) + j] * _PLACES[j]
    short = np.flatnonzero((counts > 0) & (counts < k))
    if len(short):
        total = np.zeros(len(short), np.uint64)
        for j in range(k - 1):
            total += np.where(j < counts[short], padded[rows[short] + j] * _PLACES[j], np.uint64(0))
        out[rows[short]] = total
    made = np.where(counts >= k, counts - k + 1, np.minimum(counts, 1))
    place = np.arange(len(words)) - np.repeat(rows[:-1], counts)
    return mix(out[place < np.repeat(made, counts)]), np.concatenate([[0], np.cumsum(made)])
