"""Merkle proofs against a plain build of the whole tree."""

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from shopflow.llm import manifest

SCHEMA = "doc_id long, lang string, text string, number int, place string, hash string, tree long"


def sha(text):
    return sha256(text.encode()).hexdigest()


def climb(nodes):
    """The last hash over ``nodes``, and for each of them the siblings on the way."""
    ways, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i:i + 8] for i in range(0, len(nodes), 8)]
        for way, at in zip(ways, places):
            way.append("".join(runs[at // 8][:at % 8] + runs[at // 8][at % 8 + 1:]))
        places = [at // 8 for at in places]
        nodes = [sha("".join(run)) for run in runs]
    return nodes[0], ways


def expected(rows):
    """(leaf, subroot, root, siblings) of every row."""
    def leaf(row):
        return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:3]))

    first = lambda v: (v is not None, v if v is not None else 0)
    names = sorted({r[1] for r in rows}, key=lambda n: (n is not None, (n or "").encode()))
    trees = [[leaf(r) for r in sorted((r for r in rows if r[1] == n), key=lambda r: (first(r[0]), leaf(r)))] for n in names]
    grown = [climb(t) for t in trees]
    root, over = climb([top for top, _ in grown])
    return sorted((x, top, root, "".join(way + above)) for t, (top, ways), above in zip(trees, grown, over) for x, way in zip(t, ways))


def proofs(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    leaf = manifest.row_hash([F.col(c) for c in ("doc_id", "lang", "text")])
    return manifest.inclusion_proofs(docs.withColumn("leaf", leaf)).withColumn("folded", manifest.fold(F.col("row.leaf"), F.col("path")))


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 1, "de": 1}, {"en": 8, None: 9, "é": 1}, {"en": 5000, "de": 4096, None: 65, "": 2, "z": 1, "a": 7, "b": 3, "c": 3, "d": 3}])
def test_proofs_equal_a_plain_build(spark, sizes):
    rng = random.Random(2)
    rows = [(rng.randrange(-10**6, 10**12), name, rng.choice([None, "", "Text", "é" * 9]), 5, "own", None, 7) for name, n in sizes.items() for _ in range(n)]
    rows[-1] = (None, *rows[-1][1:])
    rows += rows[:1]
    rng.shuffle(rows)
    found = proofs(spark, rows).collect()
    assert sorted((r.row.leaf, r.subroot, r.root, "".join(s.before + s.after for s in r.path)) for r in found) == expected(rows)
    assert all(r.folded == r.root for r in found)
    assert all(r.row.place == "own" and r.row.number == 5 for r in found)


def test_changed_row_fails(spark):
    found = proofs(spark, [(i, "en", "text", 1, "", "", 1) for i in range(20)])
    changed = found.select(manifest.fold(F.sha2(F.col("row.leaf"), 256), F.col("path")).alias("folded"), "root")
    assert changed.filter("folded = root").count() == 0


def test_no_rows(spark):
    assert proofs(spark, []).count() == 0
