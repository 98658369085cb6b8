"""Benchmark items that stand in documents: SimHash of item-sized windows.

A document is compared with an item through windows of the item's length in
words.  A window can only be similar enough if it shares a shingle with the
item, so windows are laid where a shared shingle says that the item would
begin.  Each window's weighted SimHash is looked up in a multi-index of byte
blocks that finds every item within the Hamming radius, and what it finds is
confirmed by the exact similarity of the weighted shingles.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.text import PUNCTUATION, read_table, shingles, slices, word_hashes
from shopflow.session import materialize

SHINGLE, SIMILAR = 5, 0.8
RADIUS, BLOCKS = 20, 8
#: Characters of items that one pass over the documents looks for.
PASS_CHARS = 20_000_000
_FILTER_BITS = 20


def simhash(words: np.ndarray) -> int:
    """64 signed votes of the words' hashes; a word votes once per occurrence."""
    bits = np.unpackbits(words.view(np.uint8).reshape(-1, 8), axis=1)
    return int.from_bytes(np.packbits(2 * bits.sum(axis=0, dtype=np.int64) > len(words)).tobytes(), "little")


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Shared weight over joint weight; a shingle weighs as often as it occurs."""
    x, y = Counter(a.tolist()), Counter(b.tolist())
    shared = (x & y).total()
    return shared / (len(a) + len(b) - shared)


class ItemIndex:
    """Shingles, fingerprints and Hamming blocks of benchmark items."""

    def __init__(self, ids: list, texts: list[str]):
        words = [word_hashes(np.frombuffer(t.encode(), np.uint8), np.array([0, len(t.encode())]), PUNCTUATION)[0]
                 for t in texts]
        kept = [i for i, w in enumerate(words) if len(w)]
        self.ids = [ids[i] for i in kept]
        words = [words[i] for i in kept]
        self.sizes = np.array([len(w) for w in words], np.int64)
        self.k = np.minimum(self.sizes, SHINGLE)
        self.shingles = [shingles(w, np.array([0, len(w)]), int(k))[0] for w, k in zip(words, self.k)]
        self.prints = np.array([simhash(w) for w in words], np.uint64)
        self.by_k = {}
        for k in np.unique(self.k):
            of = np.flatnonzero(self.k == k)
            value = np.concatenate([self.shingles[i] for i in of])
            item = np.repeat(of, [len(self.shingles[i]) for i in of])
            place = np.concatenate([np.arange(len(self.shingles[i])) for i in of])
            order = np.argsort(value, kind="stable")
            seen = np.zeros(1 << _FILTER_BITS, bool)
            seen[value & np.uint64((1 << _FILTER_BITS) - 1)] = True
            self.by_k[int(k)] = value[order], item[order], place[order], seen
        # Two fingerprints within RADIUS differ in at most RADIUS // BLOCKS bits in one byte at least.
        near = np.bitwise_count(np.arange(256)[:, None] ^ np.arange(256)) <= RADIUS // BLOCKS
        blocks = self.prints.view(np.uint8).reshape(-1, BLOCKS)
        self.tables = [np.packbits(near[:, blocks[:, b]], axis=1) for b in range(BLOCKS)]

    def within_radius(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All pairs of a given fingerprint and an item's that differ in at most RADIUS bits."""
        blocks = prints.view(np.uint8).reshape(-1, BLOCKS)
        found = self.tables[0][blocks[:, 0]]
        for b in range(1, BLOCKS):
            found |= self.tables[b][blocks[:, b]]
        window, item = np.nonzero(np.unpackbits(found, axis=1, count=len(self.ids)))
        near = np.bitwise_count(prints[window] ^ self.prints[item]) <= RADIUS
        return window[near], item[near]

    def windows(self, words: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Row, first word and size of every window that a shared shingle suggests."""
        found = []
        for k, (value, item, place, seen) in self.by_k.items():
            here, starts = shingles(words, rows, k)
            at = np.flatnonzero(seen[here & np.uint64((1 << _FILTER_BITS) - 1)])
            lo, hi = np.searchsorted(value, here[at]), np.searchsorted(value, here[at], "right")
            at, lo, n = at[hi > lo], lo[hi > lo], (hi - lo)[hi > lo]
            pick = np.repeat(lo - np.concatenate([[0], np.cumsum(n)[:-1]]), n) + np.arange(n.sum()) if len(n) else lo
            at = np.repeat(at, n)
            row = np.searchsorted(starts, at, "right") - 1
            first = np.maximum(at - starts[row] - place[pick], 0)
            found.append(np.stack([row, first, self.sizes[item[pick]]], axis=1))
        return np.unique(np.concatenate(found), axis=0)

    def leaks(self, words: np.ndarray, rows: np.ndarray) -> Iterator[tuple[int, int, float, int, int]]:
        """Row, item, similarity, first word and size of each item's best window in each row."""
        spots = self.windows(words, rows)
        best: dict[tuple[int, int], tuple[float, int, int]] = {}  # similarity, -first word, size
        for i in range(0, len(spots), 4096):
            part = spots[i:i + 4096]
            begins = rows[part[:, 0]] + part[:, 1]
            ends = np.minimum(begins + part[:, 2], rows[part[:, 0] + 1])
            window, item = self.within_radius(np.array([simhash(words[a:b]) for a, b in zip(begins, ends)], np.uint64))
            sized = part[window, 2] == self.sizes[item]
            for w, j in zip(window[sized], item[sized]):
                text = words[begins[w]:ends[w]]
                alike = similarity(shingles(text, np.array([0, len(text)]), int(self.k[j]))[0], self.shingles[j])
                row, first, size = part[w].tolist()
                if alike >= SIMILAR:
                    best[row, int(j)] = max(best.get((row, int(j)), (0.0, 0, 0)), (alike, -first, size))
        for (row, j), (alike, first, size) in sorted(best.items()):
            yield row, j, alike, -first, size


def find_items(docs: DataFrame, index: ItemIndex) -> DataFrame:
    """Pairs of a document and an item that stands in it (see ``benchmark_leaks``)."""
    def run(batches):
        for batch in batches:
            out, base = ([], [], [], [], []), 0
            ids = batch.column(0)
            for data, bounds in slices(batch.column(1)):
                for row, j, alike, first, size in index.leaks(*word_hashes(data, bounds, PUNCTUATION)):
                    for column, value in zip(out, (ids[base + row].as_py(), index.ids[j], alike, first, size)):
                        column.append(value)
                base += len(bounds) - 1
            types = pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.int64()
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(out, types)],
                                             names=["doc_id", "item_id", "similarity", "first_word", "n_words"])

    return docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        run, "doc_id long, item_id long, similarity double, first_word long, n_words long")


def benchmark_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Every benchmark item that stands in a document, exactly or nearly.

    Takes documents (doc_id, text) and items (item_id, text); nulls are empty
    texts, and items without a word are never found.  Returns doc_id, item_id,
    similarity (0.8 to 1, of weighted five-word shingles), first_word and
    n_words of the best window.  Items with fewer than five words are compared
    as one shingle.  Items are looked for in passes of bounded size, so their
    number is not limited by the driver's memory.
    """
    passes, ids, texts, chars = [], [], [], 0
    for item in items.select(F.col("item_id").cast("long"), F.coalesce("text", F.lit(""))).toLocalIterator():
        if texts and chars + len(item[1]) > PASS_CHARS:
            passes.append(materialize(find_items(docs, ItemIndex(ids, texts))))
            ids, texts, chars = [], [], 0
        ids.append(item[0])
        texts.append(item[1])
        chars += len(item[1])
    index = ItemIndex(ids, texts) if texts else None
    if index is None or not index.ids:
        index = ItemIndex([None], ["no item"])
        last = find_items(docs.limit(0), index)
    else:
        last = find_items(docs, index)
    for found in passes:
        last = last.union(found)
    return last


def document_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in the documents."""
    return benchmark_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
