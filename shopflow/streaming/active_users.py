"""Visitors of any span of days from small stored summaries instead of the events.

Each hour of page views leaves one HyperLogLog sketch of its visitors, of a
fixed size however many they are.  Sketches of several hours, or of rows that
came later, unite into that of all their visitors, so a day, a week or a month
is answered from a few hundred sketches.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopflow.functions.time import event_time
from shopflow.session import subfolder, use_utc
from shopflow.sources.tables import stream_table
from shopflow.streaming.merged_store import MergedStore, Table, start_batches

#: A sketch has 2^14 registers: 16 KB at most, and a standard error below 1 %.
PRECISION = 14
SPANS = {"users_1d": 1, "users_7d": 7, "users_30d": 30}


def _united(rows: DataFrame) -> DataFrame:
    return rows.groupBy("hour").agg(F.hll_union_agg("visitors").alias("visitors"))


TABLES = {"hours": Table("hour timestamp, visitors binary", _united)}


def hourly_visitors(events: DataFrame) -> DataFrame:
    """One sketch per hour of the users with a page view (user_id, behavior, ts)."""
    views = events.filter(F.col("behavior") == "pv")
    return views.groupBy(F.date_trunc("hour", event_time("ts")).alias("hour")).agg(
        F.hll_sketch_agg("user_id", F.lit(PRECISION)).alias("visitors"))


def active_users(hours: DataFrame) -> DataFrame:
    """Visitors of each day and of the 7 and 30 days that end with it, for days that have any."""
    days = hours.groupBy(F.to_date("hour").alias("on")).agg(F.hll_union_agg("visitors").alias("visitors"))
    longest = max(SPANS.values())
    # A day's visitors count for every day of the longest span that begins with it.
    spread = days.select("on", "visitors", F.explode(F.sequence("on", F.date_add("on", longest - 1))).alias("day"))
    age = F.date_diff("day", "on")
    counts = [F.hll_sketch_estimate(F.hll_union_agg(F.when(age < n, F.col("visitors")))).alias(name) for name, n in SPANS.items()]
    return spread.join(days.select(F.col("on").alias("day")), "day", "left_semi").groupBy("day").agg(*counts)


def start_hourly_visitors(events: DataFrame, store: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Keep the hourly sketches of a stream of behaviour records under ``store``."""
    def process(batch: DataFrame, batch_id: int, stored: MergedStore) -> None:
        stored.finish(batch_id, {"hours": hourly_visitors(batch)})

    return start_batches(events, process, store, TABLES, checkpoint, available_now)


def stored_active_users(spark: SparkSession, data_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Summarise the stored ``behavior_log`` once and answer all days from the summaries."""
    use_utc(spark)
    root = subfolder(spark, f"active-users-{uuid4()}")
    events = stream_table(spark, data_dir, "behavior_log", files_per_trigger)
    start_hourly_visitors(events, f"{root}/hours", f"{root}/checkpoint", available_now=True).awaitTermination()
    return active_users(MergedStore(spark, f"{root}/hours", TABLES).read("hours"))
