"""Near-duplicate documents by MinHash, verified on their full shingle sets.

1. Each whole text becomes its set of distinct word shingles.  Texts with equal
   sets are one text from here on, so thousands of copies cost one row.
2. Universal hash minima of each set are cut into bands; texts that share a
   band are candidates and are linked to the smallest id of that band.
   Candidates form clusters (connected components).
3. Inside a cluster every pair is compared on the full sets.  A large cluster
   is cut into parts, and each pair of parts is one bounded group.  Only links
   that join something new are emitted, never all pairs.
4. The verified links' connected components are the groups of near duplicates.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.components import connected_components
from shopflow.llm.text import read_table, shingles, slices, word_hashes
from shopflow.session import materialize

HASHES = 256
#: Chance at most that a pair just at the threshold shares no band.
MISSED = 1e-4
#: Shingles and texts of one part of a cluster, on average.
PART_SHINGLES, PART_TEXTS = 500_000, 500


def band_rows(threshold: float, hashes: int = HASHES) -> int:
    """The most minima per band that still find pairs at ``threshold``."""
    fits = [r for r in range(1, 17) if (1 - threshold ** r) ** (hashes // r) <= MISSED]
    return max(fits, default=1)


def _multipliers(hashes: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(21)
    return (rng.integers(0, 1 << 32, hashes, dtype=np.uint32) | np.uint32(1),
            rng.integers(0, 1 << 32, hashes, dtype=np.uint32))


def shingle_sets(texts: pa.Array, words: int):
    """The sorted distinct shingle hashes of each whole text; empty without words."""
    for data, bounds in slices(texts):
        values, rows = shingles(*word_hashes(data, bounds), words)
        for lo, hi in zip(rows[:-1], rows[1:]):
            yield np.unique(values[lo:hi])


def signatures(sets: list[np.ndarray], hashes: int = HASHES) -> np.ndarray:
    """The minimum of every universal hash function over each set (none empty)."""
    a, b = _multipliers(hashes)
    out = np.empty((len(sets), hashes), np.uint32)
    i = 0
    while i < len(sets):
        j, size = i + 1, len(sets[i])
        while j < len(sets) and size + len(sets[j]) <= 1 << 14:
            size += len(sets[j])
            j += 1
        x = (np.concatenate(sets[i:j]) >> np.uint64(32)).astype(np.uint32)
        starts = np.concatenate([[0], np.cumsum([len(s) for s in sets[i:j - 1]])]).astype(np.int64)
        y = np.empty_like(x)
        for h in range(hashes):
            np.multiply(x, a[h], out=y)
            y += b[h]
            out[i:j, h] = np.minimum.reduceat(y, starts)
        i = j
    return out


def sketch(docs: DataFrame, words: int, threshold: float) -> DataFrame:
    """Per document: doc_id, n_shingles, a digest of the set, and its band keys (null without words)."""
    per_band = band_rows(threshold)
    bands = HASHES // per_band
    places = np.random.default_rng(22).integers(1, 1 << 63, (bands, per_band), dtype=np.uint64) | np.uint64(1)

    def run(batches):
        for batch in batches:
            sets = list(shingle_sets(batch.column(1), words))
            full = [s for s in sets if len(s)]
            keys = np.zeros((len(full), bands), np.int64)
            for i in range(0, len(full), 1024):
                minima = signatures(full[i:i + 1024])[:, :bands * per_band].reshape(-1, bands, per_band)
                mixed = (minima.astype(np.uint64) * places).sum(axis=2)
                keys[i:i + 1024] = ((mixed >> np.uint64(6)) * np.uint64(bands) + np.arange(bands, dtype=np.uint64)).view(np.int64)
            keys = iter(keys)
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array([len(s) for s in sets], pa.int64()),
                pa.array([blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                pa.array([next(keys) if len(s) else None for s in sets], pa.list_(pa.int64())),
            ], names=["doc_id", "n_shingles", "digest", "bands"])

    return docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        run, "doc_id long, n_shingles long, digest binary, bands array<long>")


def link_sets(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect all of the sets which pairs with a Jaccard similarity of ``percent`` connect.

    Sizes of all intersections are counted at once, as products of 0/1 matrices
    over the shingles that more than one set has.
    """
    n = len(sets)
    sizes = np.array([len(s) for s in sets])
    values, column, spread = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(n), sizes)
    shared = spread > 1
    column = np.where(shared, np.cumsum(shared) - 1, -1)[column]
    row, column = row[column >= 0], column[column >= 0]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((n, n), np.float32)
    width = 2048
    for lo in range(0, int(shared.sum()), width):
        a, b = np.searchsorted(column, [lo, lo + width])
        has = np.zeros((n, width), np.float32)
        has[row[a:b], column[a:b] - lo] = 1
        common += has @ has.T
    near = 100 * common.astype(np.float64) >= percent * (sizes[:, None] + sizes - common)
    links, left = [], np.ones(n, bool)
    for start in range(n):
        if left[start]:
            left[start], reached = False, [start]
            while reached:
                found = np.flatnonzero(near[reached.pop()] & left)
                left[found] = False
                links += [(int(ids[k]), int(ids[start])) for k in found]
                reached += found.tolist()
    return links


def near_duplicate_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least ``percent`` / 100.

    Takes doc_id and text; other columns play no part.  Rows with a null id are
    left out, and of several rows with one id a single one counts.  Returns doc_id, n_shingles, component_id (the smallest doc_id
    reachable over links) and kept (whether it is that one).  Texts without a
    word have an empty set and stand alone.
    """
    docs = docs.filter(F.col("doc_id").isNotNull()).select("doc_id", "text")
    sketches = sketch(docs, words, percent / 100).groupBy("doc_id").agg(
        F.min(F.struct("digest", "n_shingles", "bands")).alias("sketch"))
    sketches = materialize(sketches.select("doc_id", "sketch.*"))
    texts = (sketches.filter(F.col("digest").isNotNull()).groupBy("digest")
                     .agg(F.min("doc_id").alias("text_id")))
    texts = materialize(sketches.join(texts, "digest").select("doc_id", "text_id", "n_shingles", "bands"))
    distinct = texts.filter(F.col("doc_id") == F.col("text_id"))

    banded = distinct.select("doc_id", F.explode("bands").alias("band"))
    shared = (banded.groupBy("band").agg(F.min("doc_id").alias("least"), F.count(F.lit(1)).alias("n"))
                    .filter("n > 1").select("band", "least"))
    clusters = materialize(connected_components(banded.join(shared, "band").select("doc_id", "least")))

    member = clusters.join(distinct.select(F.col("doc_id").alias("node"), "n_shingles"), "node")
    parts = member.groupBy("component").agg(
        F.ceil(F.greatest(F.sum("n_shingles") / PART_SHINGLES, F.count(F.lit(1)) / PART_TEXTS)).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    units = (clusters.join(parts, "component").withColumn("part", part)
                     .select(F.col("node").alias("doc_id"), "component", "part",
                             F.explode(F.sequence(F.lit(0), F.greatest(F.col("parts") - 1, F.lit(0)))).alias("other"))
                     .select("doc_id", "component", F.least("part", "other").alias("a"), F.greatest("part", "other").alias("b")))

    def sets(batches):
        for batch in batches:
            found = [s.tobytes() for s in shingle_sets(batch.column(1), words)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], names=["doc_id", "shingles"])

    full = (docs.join(clusters.select(F.col("node").alias("doc_id")), "doc_id", "left_semi")
                .select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
                .mapInArrow(sets, "doc_id long, shingles binary"))

    def link(group: pa.Table) -> pa.Table:
        ids = group.column("doc_id").to_numpy()
        found = link_sets(ids, [np.frombuffer(s.as_py(), np.uint64) for s in group.column("shingles")], percent)
        return pa.table({"x": pa.array([a for a, _ in found], pa.int64()), "y": pa.array([b for _, b in found], pa.int64())})

    links = full.join(units, "doc_id").groupBy("component", "a", "b").applyInArrow(link, "x long, y long")
    groups = connected_components(links).select(F.col("node").alias("text_id"), F.col("component").alias("component_id"))
    found = texts.join(groups, "text_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "text_id").alias("component_id"))
    empty = sketches.filter(F.col("digest").isNull()).select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return found.union(empty).withColumn("kept", F.col("doc_id") == F.col("component_id"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their distinct three-word shingles."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"), words=3, percent=85)
