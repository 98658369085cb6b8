"""Hot items as a continuous job: topic in, ranked rows out to a topic.

Behaviour records arrive as CSV text messages (``user_id,item_id,category_id,
behavior,ts``).  Each micro-batch adds its counts to the stored ones and
publishes the top ``n`` items of every window that the watermark has now
passed.  A record that comes later still counts: the windows that it changes
are ranked and published again, and the last message of a key holds.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopflow.functions.time import MICROS_PER_SECOND, event_time
from shopflow.session import subfolder, use_utc
from shopflow.sinks.topics import as_message, read_topic, read_topic_batch, write_topic_batch
from shopflow.sources.tables import TABLE_SCHEMAS, stream_table
from shopflow.streaming.merged_store import MergedStore, start_batches
from shopflow.streaming.ranking import WindowRanking

BEHAVIOR_CSV_SCHEMA = TABLE_SCHEMAS["behavior_log"]
RANKED_SCHEMA = "window_end timestamp, item_id bigint, cnt bigint, row_num int"
#: The watermark stays this far behind the latest event.
DELAY_S = 1


def item_ranking(n: int = 3) -> WindowRanking:
    return WindowRanking("item_id", "long", size_s=3600, slide_s=300, n=n)


def behavior_records(messages: DataFrame, delay: str = "1 second") -> DataFrame:
    """Parse CSV behaviour messages; add ``event_ts`` with a bounded-delay watermark."""
    rows = messages.select(F.from_csv("value", BEHAVIOR_CSV_SCHEMA).alias("r")).select("r.*")
    return rows.withColumn("event_ts", event_time("ts")).withWatermark("event_ts", delay)


def start_ranking(records: DataFrame, sink_topic: str, store: str, checkpoint: str, n: int = 3,
                  servers: str | None = None, available_now: bool = False) -> StreamingQuery:
    """Rank a stream of behaviour records; the counts are kept under ``store``."""
    ranking = item_ranking(n)

    def process(batch: DataFrame, batch_id: int, stored: MergedStore) -> None:
        batch = batch.select("item_id", "behavior", "ts").persist()
        changes = ranking.panes(batch.filter(F.col("behavior") == "pv").withColumn("event_ts", event_time("ts")), "event_ts").persist()
        before = stored.notes.get("closed")
        newest = batch.agg(F.max("ts")).first()[0]
        closed = max(t for t in (before, newest and (newest - DELAY_S) * MICROS_PER_SECOND, 0) if t is not None)
        ranked = ranking.due(stored, changes, before, closed)
        key = F.concat_ws("/", F.col("window_end").cast("string"), F.col("row_num").cast("string"))
        write_topic_batch(as_message(ranked.withColumn("batch", F.lit(batch_id)), key), sink_topic, batch_id, servers)
        stored.finish(batch_id, {"panes": changes}, {"closed": closed})
        changes.unpersist()
        batch.unpersist()

    return start_batches(records, process, store, {"panes": ranking.table}, checkpoint, available_now)


def start_hot_items(spark: SparkSession, source_topic: str, sink_topic: str, checkpoint: str,
                    n: int = 3, servers: str | None = None, available_now: bool = False,
                    files_per_trigger: int | None = None) -> StreamingQuery:
    """Run hot items from ``source_topic`` to ``sink_topic``; the counts are kept beside the checkpoint."""
    use_utc(spark)
    messages = read_topic(spark, source_topic, servers, files_per_trigger=files_per_trigger)
    return start_ranking(behavior_records(messages), sink_topic, f"{checkpoint.rstrip('/')}-counts", checkpoint, n, servers, available_now)


def read_ranked(spark: SparkSession, sink_topic: str) -> DataFrame:
    """The last published ranking of every window in a folder topic."""
    rows = read_topic_batch(spark, sink_topic).select("key", F.from_json("value", f"{RANKED_SCHEMA}, batch long").alias("r"))
    return rows.groupBy("key").agg(F.max_by("r", "r.batch").alias("r")).select("r.*").drop("batch")


def stored_hot_items(spark: SparkSession, data_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Stream the whole stored ``behavior_log`` through the ranking and return each window's last one."""
    use_utc(spark)
    root = subfolder(spark, f"hot-items-{uuid4()}")
    records = stream_table(spark, data_dir, "behavior_log", files_per_trigger)
    start_ranking(records, f"{root}/topic", f"{root}/counts", f"{root}/checkpoint", available_now=True).awaitTermination()
    ranking = item_ranking()
    still_open = ranking.still_open(MergedStore(spark, f"{root}/counts", {"panes": ranking.table}))
    return read_ranked(spark, f"{root}/topic").unionByName(still_open)
