"""Exact similarity join of documents on their sets of word n-grams, by prefix trees.

1. Each whole text becomes its set of distinct n-grams; equal sets are one text
   from here on.
2. Two sets within the threshold differ in few n-grams.  The range of n-gram
   hashes is cut into more parts than that, so the two agree on a whole part.
   Texts that share a part's hash are candidates; their connected components
   are clusters.  No link is missed, whatever the texts.
3. A cluster's sets, in one order of their n-grams, form a prefix tree.  All
   texts go down the tree together: what they share with a branch is counted
   once for all sets on it, and a branch is left where the n-grams still to
   come cannot lift any of its sets to the threshold.
4. A large cluster is joined in parts, which meet through a few common texts.
   Only if that leaves the cluster apart are the parts joined with each other.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.llm.components import connected_components
from shopflow.llm.near_duplicates import shingle_sets
from shopflow.llm.text import mix, read_table
from shopflow.session import materialize

#: n-grams and texts of one part of a cluster, on average.
PART_NGRAMS, PART_TEXTS = 200_000, 250
#: Texts of a large cluster that all of its parts see.
COMMON = 8
#: Most ids that are sent to every executor to pick their texts; beyond that the texts are shuffled.
BROADCAST_IDS = 4_000_000
#: Ratio of the largest to the smallest set that are compared on the same parts.
CLASS_RATIO = 1.25
#: A part of fewer n-grams says little; it is used only by texts that have many such parts.
THIN = 3


def size_classes(percent: int, largest: int = 1 << 40) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The largest size of each class, how many thin parts it spares, and its number of parts.

    Sets of up to ``r`` n-grams within the threshold differ in at most
    2 r (100 - percent) / (100 + percent).  With ``spare`` + 1 parts more than
    that, they agree on more parts than are spared.
    """
    tops = [1]
    while tops[-1] < largest:
        tops.append(max(tops[-1] + 1, int(tops[-1] * CLASS_RATIO)))
    tops = np.array(tops)
    differ = 2 * tops * (100 - percent) // (100 + percent)
    spare = np.where(differ > 0, 1 + differ // 16, 0)
    return tops, spare, differ + spare + 1


def part_keys(ngrams: np.ndarray, percent: int, classes: tuple[np.ndarray, np.ndarray, np.ndarray]) -> np.ndarray:
    """Keys of a sorted set of which any other set within the threshold has one."""
    tops, spares, numbers = classes
    size = len(ngrams)
    own = int(np.searchsorted(tops, size))
    totals = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(ngrams))])
    keys = []
    # A larger partner may belong to the next class.
    for c in range(own, int(np.searchsorted(tops, size * 100 // percent)) + 1):
        number = int(numbers[c])
        inner = np.arange(1, number, dtype=np.uint64) * np.uint64(((1 << 64) - 1) // number)
        bounds = np.concatenate([[0], np.searchsorted(ngrams, inner), [size]])
        thick = np.diff(bounds) >= THIN
        made = mix((totals[bounds[1:]] - totals[bounds[:-1]]) + np.arange(number, dtype=np.uint64) * np.uint64(2 * c + 1))
        keys.append(made[thick] if number - thick.sum() <= spares[c] else made)
    return np.concatenate(keys).view(np.int64)


def linked_sets(sets: list[np.ndarray], labels: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links between sets of different labels that join all groups which pairs within the threshold join.

    ``sets`` are sorted and not empty.  Pairs that are already joined, by their labels or
    by links found before, are not looked at.
    """
    sizes = np.array([len(s) for s in sets])
    _, token, spread = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # The most common n-grams come first, so that sets share long branches; those of one set only play no part.
    rank = np.empty(len(spread), np.int64)
    rank[np.argsort(-spread, kind="stable")] = np.arange(len(spread))
    shared = int((spread > 1).sum())
    paths = [np.sort(r[r < shared]) for r in np.split(rank[token], np.cumsum(sizes)[:-1])]
    order = sorted(range(len(sets)), key=lambda i: paths[i].astype(">u4").tobytes())
    paths, sizes, labels = [paths[i] for i in order], sizes[order], labels[order].copy()
    lengths = np.array([len(p) for p in paths])
    has = np.zeros((shared, len(sets)), bool)
    has[np.concatenate(paths), np.repeat(np.arange(len(sets)), lengths)] = True
    common = np.zeros(len(sets), np.int64)
    for i in range(1, len(sets)):
        n = min(lengths[i - 1], lengths[i])
        apart = np.flatnonzero(paths[i - 1][:n] != paths[i][:n])
        common[i] = apart[0] if len(apart) else n
    # (100 + percent) * overlap >= percent * (both sizes) is the threshold; this is what a set can still bring in.
    room = (100 + percent) * lengths - percent * sizes

    links = []
    branches = [(0, len(sets), 0, np.arange(len(sets)), np.zeros(len(sets), np.int64))]
    while branches:
        first, end, depth, texts, overlap = branches.pop()
        below = labels[first:end]
        wanted = texts > first
        if (below == below[0]).all():
            wanted &= labels[texts] != below[0]
        texts, overlap = texts[wanted], overlap[wanted]
        if not len(texts):
            continue
        down = int(common[first + 1:end].min()) if end - first > 1 else int(lengths[first])
        overlap = overlap + np.count_nonzero(has[paths[first][depth:down]][:, texts], axis=0)
        near = (100 + percent) * (overlap - down) + room[first:end].max() >= percent * sizes[texts]
        texts, overlap = texts[near], overlap[near]
        while first < end and lengths[first] == down:
            for text in texts[(100 + percent) * overlap >= percent * (sizes[texts] + sizes[first])]:
                if text > first and labels[text] != labels[first]:
                    links.append((order[text], order[first]))
                    labels[labels == labels[text]] = labels[first]
            first += 1
        if first < end:
            cuts = [first, *(np.flatnonzero(common[first + 1:end] == down) + first + 1).tolist(), end]
            branches += [(a, b, down, texts, overlap) for a, b in zip(cuts[-2::-1], cuts[:0:-1])]
    return links


def _digest(ngrams: np.ndarray) -> bytes | None:
    return blake2b(ngrams.tobytes(), digest_size=16).digest() if len(ngrams) else None


def _shared(ids: np.ndarray, keys: list[np.ndarray]) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Leave each key to the least id that has it; the others get that id instead."""
    owner = np.repeat(np.arange(len(ids)), [len(k) for k in keys])
    key = np.concatenate([*keys, np.zeros(0, np.int64)])
    order = np.lexsort((ids[owner], key))
    owner, key = owner[order], key[order]
    first = np.flatnonzero(np.append(True, key[1:] != key[:-1])[:len(key)])
    least = np.repeat(owner[first], np.diff(np.append(first, len(key))))
    kept = [key[first][np.argsort(owner[first], kind="stable")], np.cumsum(np.bincount(owner[first], minlength=len(ids)))]
    met = np.unique(np.stack([owner, least])[:, owner != least], axis=1)
    return (np.split(kept[0], kept[1][:-1]) if len(ids) else [],
            np.split(ids[met[1]], np.cumsum(np.bincount(met[0], minlength=len(ids)))[:-1]) if len(ids) else [])


def _sketch(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Per document: doc_id, n_shingles, a digest of the set (null without words), part keys, and candidates.

    A key that several texts of a batch have stays with one of them, and the
    others name it as their candidate.  So however common a key is, few rows with it are shuffled.
    """
    def run(batches):
        classes = size_classes(percent)
        for batch in batches:
            sets = list(shingle_sets(batch.column(1), words))
            none = np.zeros(0, np.int64)
            keys, near = _shared(batch.column(0).to_numpy(), [part_keys(s, percent, classes) if len(s) else none for s in sets])
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array(map(_digest, sets), pa.binary()),
                pa.array(keys, pa.list_(pa.int64())), pa.array(near, pa.list_(pa.int64())),
            ], names=["doc_id", "n_shingles", "digest", "parts", "near"])

    return docs.mapInArrow(run, "doc_id long, n_shingles long, digest binary, parts array<long>, near array<long>")


def _joined(docs: DataFrame, placed: DataFrame, keys: list[str], words: int, percent: int) -> DataFrame:
    """Links (x, y) within each group of ``placed``: doc_id, digest, label and the columns ``keys`` that make the groups."""
    def sets(batches):
        for batch in batches:
            found = list(shingle_sets(batch.column(1), words))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(map(_digest, found), pa.binary()),
                                              pa.array([s.tobytes() for s in found], pa.binary())], names=["doc_id", "digest", "ngrams"])

    def link(group: pa.Table) -> pa.Table:
        ids = group.column("doc_id").to_pylist()
        found = linked_sets([np.frombuffer(s.as_py(), np.uint64) for s in group.column("ngrams")],
                            group.column("label").to_numpy(), percent)
        return pa.table({"x": pa.array([ids[a] for a, _ in found], pa.int64()), "y": pa.array([ids[b] for _, b in found], pa.int64())})

    ids = materialize(placed.select("doc_id").distinct())
    ids = F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids
    full = docs.join(ids, "doc_id", "left_semi").mapInArrow(sets, "doc_id long, digest binary, ngrams binary")
    return full.join(placed, ["doc_id", "digest"]).groupBy(*keys).applyInArrow(link, "x long, y long")


def similar_documents(docs: DataFrame, words: int = 3, percent: int = 90) -> DataFrame:
    """Connect all documents whose n-gram sets have a Jaccard similarity of at least ``percent`` / 100.

    Takes doc_id and text; other columns play no part.  Rows with a null id are
    left out, and of several rows with one id the one with the least set digest counts.
    Returns doc_id, n_shingles (the size of the set) and component_id, the
    smallest doc_id reachable over links.  Texts without a word have an empty
    set and stand alone.
    """
    docs = docs.filter(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    sketches = materialize(_sketch(docs, words, percent))
    sets = sketches.groupBy("doc_id").agg(F.min(F.struct("digest", "n_shingles")).alias("set")).select("doc_id", "set.*")
    texts = sets.filter("digest is not null").groupBy("digest").agg(F.min("doc_id").alias("text_id"))
    sets = materialize(sets.join(texts, "digest", "left"))

    keyed = sketches.select("doc_id", F.explode("parts").alias("part"))
    met = keyed.withColumn("near", F.min("doc_id").over(Window.partitionBy("part"))).select("doc_id", "near").filter("doc_id != near")
    met = met.union(sketches.select("doc_id", F.explode("near"))).distinct()
    # Equal sets are one text.
    for end in ("doc_id", "near"):
        met = met.join(sets.select(F.col("doc_id").alias(end), "text_id"), end).drop(end).withColumnRenamed("text_id", f"text_{end}")
    members = connected_components(met).withColumnRenamed("node", "doc_id").join(sets.select("doc_id", "digest", "n_shingles"), "doc_id")
    members = materialize(members)
    sizes = members.groupBy("component").agg(F.ceil(F.greatest(
        F.sum("n_shingles") / PART_NGRAMS, F.count(F.lit(1)) / PART_TEXTS)).cast("int").alias("n_parts"))
    members = materialize(members.join(sizes, "component").withColumn("part", F.pmod(F.xxhash64("doc_id"), "n_parts").cast("int")))

    every = F.explode(F.sequence(F.lit(0), F.col("n_parts") - 1))
    common = members.filter("n_parts > 1").groupBy("component", "n_parts", F.pmod(F.xxhash64(F.lit(1), "doc_id"), F.lit(COMMON))).agg(
        F.min(F.struct("doc_id", "digest")).alias("text")).select("text.*", "component", every.alias("part"))
    placed = members.select("doc_id", "digest", "component", "part").union(common).distinct().withColumn("label", F.col("doc_id"))
    links = materialize(_joined(docs, placed, ["component", "part"], words, percent))
    groups = connected_components(links)

    large = members.filter("n_parts > 1").join(groups.select(F.col("node").alias("doc_id"), F.col("component").alias("label")), "doc_id", "left")
    large = large.withColumn("label", F.coalesce("label", "doc_id"))
    apart = large.groupBy("component").agg(F.min("label").alias("a"), F.max("label").alias("b")).filter("a < b").select("component")
    apart = materialize(large.join(apart, "component", "left_semi"))
    if not apart.isEmpty():
        pairs = apart.withColumn("other", every).filter("part != other").select(
            "doc_id", "digest", "component", "label", F.least("part", "other").alias("a"), F.greatest("part", "other").alias("b"))
        groups = connected_components(links.union(_joined(docs, pairs, ["component", "a", "b"], words, percent)))

    groups = groups.select(F.col("node").alias("text_id"), F.col("component").alias("component_id"))
    return sets.join(groups, "text_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "text_id", "doc_id").alias("component_id"))


def document_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that are linked by sharing 90 % of their distinct three-word n-grams."""
    return similar_documents(read_table(spark, data_dir, "documents"), words=3, percent=90)
