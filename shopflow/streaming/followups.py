"""Readings passed on as they arrive, with one follow-up per sensor and time ten seconds later.

A follow-up is due once the event time of any sensor has reached it, so a
sensor that sends nothing more gets its last one too.  Readings that share
their sensor and time have one follow-up, however far apart they are read.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopflow.functions.time import event_time
from shopflow.session import subfolder, use_utc
from shopflow.sinks.topics import as_message, write_topic_batch
from shopflow.sources.tables import stream_table
from shopflow.streaming.merged_store import MergedStore, Table, start_batches

AFTER_S = 10
TABLES = {
    "readings": Table("id string, ts long, temperature double"),
    "times": Table("id string, ts long", lambda rows: rows.distinct()),
}


def _events(readings: DataFrame) -> DataFrame:
    return readings.select("id", F.lit("event").alias("kind"), event_time("ts").alias("ts"), "temperature")


def _followups(times: DataFrame) -> DataFrame:
    return times.select("id", F.lit("followup").alias("kind"), event_time(F.col("ts") + AFTER_S).alias("ts"),
                        F.lit(None).cast("double").alias("temperature"))


def start_followups(readings: DataFrame, out_root: str, checkpoint: str, servers: str | None = None,
                    available_now: bool = False) -> StreamingQuery:
    """Send a stream of readings (id, ts, temperature) and their follow-ups to the topic ``sent``."""
    def process(batch: DataFrame, batch_id: int, store: MergedStore) -> None:
        batch = batch.select("id", "ts", "temperature").persist()
        first, last = batch.agg(F.min("ts"), F.max("ts")).first()
        before = store.notes.get("now")
        now = max((t for t in (before, last) if t is not None), default=0)
        known = store.read("times", F.col("ts").between(first, last))
        new = batch.select("id", "ts").distinct().join(known, ["id", "ts"], "left_anti").persist()
        waiting = store.read("times", F.col("ts") + AFTER_S > (now if before is None else before))
        due = waiting.unionByName(new).filter(F.col("ts") + AFTER_S <= now)
        write_topic_batch(as_message(_events(batch).unionByName(_followups(due)), "id"), "sent" if servers else f"{out_root}/sent",
                          batch_id, servers)
        store.finish(batch_id, {"readings": batch, "times": new}, {"now": now})
        new.unpersist()
        batch.unpersist()

    return start_batches(readings, process, f"{out_root}/state", TABLES, checkpoint, available_now)


def stored_followups(spark: SparkSession, data_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Stream the whole stored ``sensor_reading`` through the job; return what is sent once every follow-up is due."""
    use_utc(spark)
    root = subfolder(spark, f"followups-{uuid4()}")
    readings = stream_table(spark, data_dir, "sensor_reading", files_per_trigger)
    start_followups(readings, f"{root}/out", f"{root}/checkpoint", available_now=True).awaitTermination()
    store = MergedStore(spark, f"{root}/out/state", TABLES)
    return _events(store.read("readings")).unionByName(_followups(store.read("times")))
