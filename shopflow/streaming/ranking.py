"""Ranking of sliding windows as rows arrive, however late they come.

The state is one count per pane of time and key, kept as mergeable changes.
A batch ranks only the windows that it closes or, if they were closed before,
changes; nothing is dropped for coming late.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.functions.time import MICROS_PER_SECOND, micros
from shopflow.operators.ranking import contender_counts, rank_in_window
from shopflow.operators.windows import pane_width, sliding_count
from shopflow.streaming.merged_store import MergedStore, Table, summed


@dataclass(frozen=True)
class WindowRanking:
    """Top ``n`` values of ``key`` per window of ``size_s``, one starting every ``slide_s`` seconds.

    Rows may say in ``skip`` how many of their earliest windows they came too late for.
    """

    key: str
    key_type: str
    size_s: int
    slide_s: int
    n: int = 3

    @property
    def table(self) -> Table:
        return Table(f"pane timestamp, {self.key} {self.key_type}, skip long, cnt long", summed(["pane", self.key, "skip"], "cnt"))

    def panes(self, rows: DataFrame, ts: str) -> DataFrame:
        """Count rows per pane and key."""
        width = pane_width(self.size_s, self.slide_s)
        pane = F.timestamp_micros(F.floor(micros(ts) / width) * width)
        skip = F.col("skip") if "skip" in rows.columns else F.lit(0).cast("long")
        return rows.groupBy(pane.alias("pane"), self.key, skip.alias("skip")).agg(F.count(F.lit(1)).alias("cnt"))

    @property
    def _skip(self) -> dict[str, str]:
        return {"skip_col": "skip"} if self.size_s // self.slide_s > 12 else {}

    def counts(self, panes: DataFrame) -> DataFrame:
        """Rows per window and key, for all keys that can be among the top ``n`` of a window."""
        return contender_counts(panes, "pane", self.key, self.size_s, self.slide_s, self.n, weight="cnt", **self._skip)

    def ranked(self, counts: DataFrame) -> DataFrame:
        return rank_in_window(counts, self.key, n=self.n).select("window_end", self.key, "cnt", F.col("row_num").cast("int"))

    def standing(self, store: MergedStore) -> DataFrame:
        """Every window's ranking as of now, open windows included."""
        return self.ranked(self.counts(store.read("panes")))

    def still_open(self, store: MergedStore) -> DataFrame:
        """Rankings as of now of the windows that no batch has closed, and so none has published."""
        closed = store.notes.get("closed", 0)
        since = F.timestamp_micros(F.lit(closed - self.size_s * MICROS_PER_SECOND))
        return self.ranked(self.counts(store.read("panes", F.col("pane") >= since)).filter(micros("window_end") > closed))

    def due(self, store: MergedStore, changes: DataFrame, closed_before: int | None, closed: int) -> DataFrame:
        """Rankings of the windows that end by ``closed`` and either end after ``closed_before`` or are changed.

        Both are event times in microseconds; null before the first batch.
        """
        first = changes.agg(F.unix_micros(F.min("pane"))).first()[0]
        since = min((t for t in (first, closed_before) if t is not None), default=closed) - self.size_s * MICROS_PER_SECOND
        panes = store.read("panes", F.col("pane") >= F.timestamp_micros(F.lit(since))).unionByName(changes)
        panes = panes.filter(F.col("pane") < F.timestamp_micros(F.lit(closed)))
        counts = self.counts(panes).filter(micros("window_end") <= closed)
        if closed_before is not None:
            changed = (sliding_count(changes, "pane", [], self.size_s, self.slide_s, weight=F.col("cnt"), **self._skip)
                       .select("window_end", F.lit(True).alias("changed")))
            counts = counts.join(changed, "window_end", "left").filter((micros("window_end") > closed_before) | F.col("changed"))
        return self.ranked(counts)
