"""Exactly-once outputs of micro-batches, and state kept as changes.

A batch writes all its outputs under one new attempt and then commits that
attempt with a single marker file.  Readers take committed attempts only, so a
batch that stopped half-way and runs again counts once, and nothing is ever
overwritten or deleted.  State tables hold what each batch changed, never the
whole state, so a batch writes as much as it has rows, however much came before.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class BatchStore:
    """Tables under ``root``, written per micro-batch: ``<root>/<table>/[<column>=.../]attempt=<id>``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _path(self, name: str):
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), path

    def exists(self, name: str) -> bool:
        fs, path = self._path(name)
        return fs.exists(path)

    def committed(self, batch_id: int) -> bool:
        return self.exists(f"_commits/batch={batch_id}")

    def write(self, df: DataFrame, table: str, attempt: str, by: str | None = None) -> None:
        """Append rows as part of an attempt; with ``by`` the table can be read by that column's values."""
        df.withColumn("attempt", F.lit(attempt)).write.mode("append").partitionBy(
            *([by] if by else []), "attempt").parquet(f"{self.root}/{table}")

    def commit(self, batch_id: int, attempt: str) -> None:
        """Make the attempt visible; only one attempt of a batch can create the marker."""
        fs, path = self._path(f"_commits/batch={batch_id}/{attempt}")
        fs.mkdirs(path)

    def attempts(self) -> list[str]:
        """Committed attempts, one name per batch."""
        fs, path = self._path("_commits")
        if not fs.exists(path):
            return []
        return sorted(a.getPath().getName() for b in fs.listStatus(path) for a in fs.listStatus(b.getPath())[:1])

    def read(self, table: str, schema: str, only: dict[str, list] | None = None) -> DataFrame:
        """Committed rows; ``only`` limits a partition column to some values, whose folders alone are listed.

        An attempt is a folder, so the rows of others are left out before any file is opened.
        """
        paths = [f"{table}/{c}={v}" for c, values in (only or {}).items() for v in values] or [table]
        paths = [f"{self.root}/{p}" for p in paths if self.exists(p)]
        names = T.StructType.fromDDL(schema).names
        committed = self.attempts()
        if not paths or not committed:
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.option("basePath", f"{self.root}/{table}").schema(f"{schema}, attempt string").parquet(*paths)
        return rows.filter(F.col("attempt").isin(committed)).select(*names)


def new_attempt() -> str:
    return f"a-{uuid.uuid4().hex}"


def without_copies(store: BatchStore, batch: DataFrame, parse: Callable[[DataFrame], DataFrame], day: F.Column,
                   attempt: str) -> DataFrame:
    """Parsed rows whose ``value`` no earlier row had, in this batch or before it, however long ago.

    Copies within the batch go before ``parse``, so only texts are shuffled and
    each is parsed once.  A copy has the same text and so the same event ``day``:
    digests of all values are kept by that day, and a batch is compared with the
    days it touches.  Rows without a day are kept together.  The result is
    cached; the caller unpersists it.
    """
    texts = batch.withColumn("digest", F.sha2(F.col("value").cast("binary"), 256)).dropDuplicates(["digest"])
    marked = parse(texts).withColumn("day", F.coalesce(day.cast("string"), F.lit("none"))).persist()
    days = [r.day for r in marked.select("day").distinct().collect()]
    seen = store.read("_seen", "digest string, day string", {"day": days})
    # Joined by the digest alone, as the rows are already dealt out.
    fresh = marked.join(seen.select("digest"), "digest", "left_anti").persist()
    store.write(fresh.select("digest", "day"), "_seen", attempt, by="day")
    marked.unpersist()
    return fresh


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def complete(spark: SparkSession, folder: str) -> bool:
    fs, path = _fs(spark, f"{folder}/_SUCCESS")
    return fs.exists(path)


def latest_state_version(spark: SparkSession, state_root: str, before: int) -> str | None:
    fs, root = _fs(spark, state_root)
    if not fs.exists(root):
        return None
    best = None
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith("v=") and complete(spark, f"{state_root}/{name}"):
            version = int(name[2:])
            if version < before and (best is None or version > best):
                best = version
    return None if best is None else f"{state_root}/v={best}"
