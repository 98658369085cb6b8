"""Merkle manifest of a dataset: one hash for all of it, and a proof for every row.

Every row is hashed; eight neighbouring hashes at a time become one, level by
level, until one is left per tree, and in the same way over all trees.  Only
every fourth level is written.  A proof needs the siblings of all levels: they
are worked out again, one aligned subtree of 4096 hashes at a time, from the
written level below, and dropped as soon as the proofs are out.
"""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.llm.text import read_table
from shopflow.session import materialize

RUN = 8
LEVELS = 4
SUBTREE = RUN ** LEVELS

_PATH = "array<struct<before:string,after:string>>"


def row_hash(columns: list[Column]) -> Column:
    """SHA-256, in hex, of the values: each as its UTF-8 byte count, a colon and itself, or ``-`` if null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _parents(hashes: list[str]) -> list[str]:
    return [sha256("".join(hashes[i:i + RUN]).encode()).hexdigest() for i in range(0, len(hashes), RUN)]


def subtree_levels(hashes: list[str], alone: bool) -> list[list[str]]:
    """The hashes of an aligned subtree, level by level, from the lowest up to its top.

    A subtree that is the whole tree (``alone``) ends where one hash is left;
    others are always LEVELS high.
    """
    levels = [hashes]
    while len(levels) <= LEVELS and not (alone and len(levels[-1]) == 1):
        levels.append(_parents(levels[-1]))
    return levels


def _subtree(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("block", F.floor(F.col("place") / SUBTREE))


def _tops(nodes: DataFrame) -> DataFrame:
    """The next written level: each subtree's top, in its tree of ``size`` nodes."""
    def top(group: pa.Table) -> pa.Table:
        group = group.sort_by("place")
        size = group.column("size")[0].as_py()
        levels = subtree_levels(group.column("hash").to_pylist(), size <= SUBTREE)
        return pa.table({"tree": group.column("tree")[:1], "place": group.column("block")[:1], "hash": levels[-1],
                         "size": pa.array([-(-size // SUBTREE)], pa.int64())})

    return (_subtree(nodes).select("tree", "block", "place", "size", "hash").groupBy("tree", "block")
            .applyInArrow(top, "tree long, place long, hash string, size long"))


@dataclass
class Forest:
    """Written levels of many trees: (tree, place, hash, size) from the rows, ``levels[0]``, up to one top per tree."""

    levels: list[DataFrame]

    @property
    def tops(self) -> DataFrame:
        return self.levels[-1].select("tree", "hash")


def grow(nodes: DataFrame) -> Forest:
    """Build the trees over nodes (tree, place from 0, hash, size: nodes in the tree); further columns stay on the lowest level."""
    levels = [nodes, materialize(_tops(nodes))]
    while levels[-1].filter("size > 1").limit(1).count():
        levels.append(materialize(_tops(levels[-1])))
    return Forest(levels)


def prove(forest: Forest, above: DataFrame) -> DataFrame:
    """Add the ``top`` of every lowest node's tree, and its ``path``: its siblings before and behind it, level by level.

    ``above`` (tree, path) holds what follows over the tops of the trees.
    """
    paths = forest.levels[-1].select("tree", "place", F.col("hash").alias("top")).join(above, "tree")
    for nodes in reversed(forest.levels[:-1]):
        nodes = _subtree(nodes)
        fields = [f for f in nodes.schema.fields if f.name != "block"]

        def siblings(group: pa.Table, top: pa.Table) -> pa.Table:
            group = group.sort_by("place")
            levels = subtree_levels(group.column("hash").to_pylist(), group.column("size")[0].as_py() <= SUBTREE)
            # Nodes of one run have the same path above it, so it is made once for each node of the level above.
            paths = [top.column("path")[0].as_py()]
            for level in reversed(levels[:-1]):
                runs = [level[i:i + RUN] for i in range(0, len(level), RUN)]
                paths = [[{"before": "".join(run[:k]), "after": "".join(run[k + 1:])}, *path]
                         for run, path in zip(runs, paths) for k in range(len(run))]
            path = pa.array(paths, top.schema.field("path").type)
            return (group.select([f.name for f in fields]).append_column("top", pa.repeat(top.column("top")[0], len(group)))
                         .append_column("path", path))

        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
        paths = (nodes.groupBy("tree", "block").cogroup(paths.withColumnRenamed("place", "block").groupBy("tree", "block"))
                      .applyInArrow(siblings, f"{schema}, top string, path {_PATH}"))
    return paths


def fold(leaf: Column, path: Column) -> Column:
    """The root that a row's hash and its path lead to."""
    return F.aggregate(path, leaf, lambda below, run: F.sha2(F.concat(run["before"], below, run["after"]), 256))


def numbered(rows: DataFrame, *order: str) -> DataFrame:
    """Number all rows from 0 in the given order (null first), as ``number``.

    The rows are dealt by ranges of the order and written once.  A row's
    number is its place in its partition behind the sizes of the earlier ones.
    """
    keys = [F.col(c).asc_nulls_first() for c in order]
    rows = materialize(rows.repartitionByRange(*keys).sortWithinPartitions(*keys)).withColumn("number", F.monotonically_increasing_id())
    part = F.shiftright("number", 33)
    sizes = rows.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy().orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    return rows.withColumn("part", part).join(starts, "part").withColumn(
        "number", F.col("start") + F.col("number").bitwiseAND((1 << 33) - 1)).drop("part", "start")


def inclusion_proofs(rows: DataFrame, tree: str = "lang", order: str = "doc_id", leaf: str = "leaf") -> DataFrame:
    """Build the manifest over hashed rows and give every row its proof.

    There is one tree for each value of the string column ``tree`` (null
    first, then by UTF-8 bytes), with its rows by the whole number ``order``
    (null first, equal ones by hash).  Returns the rows with all their columns
    in a struct ``row``, and subroot, root and path; ``fold`` leads from the
    row's hash over the path to the root.  Repeated rows are rows of their own.
    Without rows there is no root, and nothing is returned.
    """
    rows = numbered(rows.select(F.struct(F.col(tree).alias("name")).alias("group"), F.col(order).cast("long").alias("order"),
                                F.col(leaf).alias("hash"), F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row")),
                    "group", "order", "hash")
    trees = numbered(rows.groupBy("group").agg(F.min("number").alias("first"), F.count(F.lit(1)).alias("size")), "group")
    trees = materialize(trees.withColumnRenamed("number", "tree"))
    forest = grow(materialize(rows.join(trees, "group").select("tree", (F.col("number") - F.col("first")).alias("place"), "hash", "size", "row")))

    one = F.lit(0).cast("long").alias("tree")
    over = grow(forest.tops.select(one, F.col("tree").alias("place"), "hash", F.lit(trees.count()).cast("long").alias("size")))
    root = over.tops.first()
    above = prove(over, over.tops.select("tree", F.array().cast(_PATH).alias("path")))
    proofs = prove(forest, above.select(F.col("place").alias("tree"), "path"))
    return proofs.select("row", F.col("top").alias("subroot"), F.lit(root and root.hash).cast("string").alias("root"), "path")


def document_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The manifest of all documents, with every proof checked; every third document is checked with its text in lower case.

    Such a document must fail, unless it has no capital letter.
    """
    docs = read_table(spark, data_dir, "documents")
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    altered = F.when(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, F.translate("text", capitals, capitals.lower())).otherwise(F.col("text"))
    fields = ["doc_id", "source", "lang", "n_chars"]
    hashed = docs.select("doc_id", "lang", row_hash([F.col(c) for c in [*fields, "text"]]).alias("leaf"),
                         row_hash([*map(F.col, fields), altered]).alias("shown"))
    proofs = inclusion_proofs(hashed)
    siblings = F.array_join(F.transform("path", lambda run: F.concat(run["before"], run["after"])), "")
    return proofs.select("row.doc_id", "row.leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
                         fold(F.col("row.shown"), F.col("path")).alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))
