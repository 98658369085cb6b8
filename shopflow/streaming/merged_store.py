"""State and outputs of micro-batches, kept as changes that are merged by level.

Each batch writes what it changed as one run per table.  Eight runs of a level
become one of the next, so after a thousand batches a table is still read from
a few dozen runs, and a row is rewritten once per level.  One small manifest per
batch names the runs that count.  It appears in one step, after everything it
names is written: a batch or a merge that stops half-way changes nothing, and a
batch that runs again counts once.  Runs that no manifest names any more are left.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shopflow.sinks.folders import names_in, put_in_place, read_text, write_text

#: Runs of one level that are merged into one of the next.
FANOUT = 8
#: Manifests per folder, so that finding the last one lists few names.
PER_FOLDER = 1000


@dataclass(frozen=True)
class Table:
    """A table's columns, and how rows of several runs combine: ``merge`` must give the same in any order and grouping."""

    schema: str
    merge: Callable[[DataFrame], DataFrame] = lambda rows: rows


def summed(keys: list[str], value: str) -> Callable[[DataFrame], DataFrame]:
    return lambda rows: rows.groupBy(*keys).agg(F.sum(value).alias(value))


class MergedStore:
    """Tables under ``root``; ``notes`` are a few plain values that the last batch left for the next."""

    def __init__(self, spark: SparkSession, root: str, tables: dict[str, Table]):
        self.spark, self.root, self.tables = spark, root.rstrip("/"), tables
        self.reload()

    def reload(self) -> None:
        """Take the state as of the last batch that was finished."""
        self.batch, self.runs, self.notes = -1, {name: [] for name in self.tables}, {}
        folders = [f for f in names_in(self.spark, f"{self.root}/_manifests") if not f.startswith("_")]
        if folders:
            last = names_in(self.spark, f"{self.root}/_manifests/{folders[-1]}")[-1]
            found = json.loads(read_text(self.spark, f"{self.root}/_manifests/{folders[-1]}/{last}"))
            self.batch, self.runs, self.notes = found["batch"], self.runs | found["runs"], found["notes"]

    def _scan(self, name: str, runs: list[str]) -> DataFrame:
        if not runs:
            return self.spark.createDataFrame([], self.tables[name].schema)
        return self.spark.read.schema(self.tables[name].schema).parquet(*[f"{self.root}/{name}/{run}" for run in runs])

    def read(self, name: str, where: F.Column | None = None) -> DataFrame:
        """The table as of the last finished batch; ``where`` is applied to the stored rows, before they are merged."""
        rows = self._scan(name, [run for _, run in self.runs[name]])
        return self.tables[name].merge(rows if where is None else rows.filter(where))

    def _write(self, name: str, rows: DataFrame) -> str:
        run = f"run-{uuid4().hex}"
        rows.select(*T.StructType.fromDDL(self.tables[name].schema).names).write.parquet(f"{self.root}/{name}/{run}")
        return run

    def finish(self, batch: int, changes: dict[str, DataFrame], notes: dict | None = None) -> None:
        """Add a batch's changes, merge full levels, and make all of it count at once."""
        runs = {name: list(found) for name, found in self.runs.items()}
        for name, rows in changes.items():
            runs[name].append([0, self._write(name, rows)])
            level = 0
            while len(full := [run for at, run in runs[name] if at == level]) >= FANOUT:
                merged = self._write(name, self.tables[name].merge(self._scan(name, full)))
                runs[name] = [entry for entry in runs[name] if entry[0] != level] + [[level + 1, merged]]
                level += 1
        written = f"{self.root}/_manifests/_{uuid4().hex}"
        write_text(self.spark, written, json.dumps({"batch": batch, "runs": runs, "notes": self.notes | (notes or {})}))
        put_in_place(self.spark, written, f"{self.root}/_manifests/{batch // PER_FOLDER:012d}/{batch:015d}.json")
        self.reload()


def start_batches(stream: DataFrame, process: Callable[[DataFrame, int, MergedStore], None], root: str, tables: dict[str, Table],
                  checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Run ``process`` for every micro-batch that the store under ``root`` does not have yet."""
    def run(batch: DataFrame, batch_id: int) -> None:
        store = MergedStore(batch.sparkSession, root, tables)
        if batch_id > store.batch:
            process(batch, batch_id, store)

    trigger = partial(stream.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint).trigger)
    return (trigger(availableNow=True) if available_now else trigger(processingTime="5 seconds")).start()
