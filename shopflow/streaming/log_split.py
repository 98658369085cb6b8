"""The application-log split as a checkpointed stream.

Raw messages stream in (a folder of ``ingest_ts``/``value`` Parquet files, or a
topic).  Each micro-batch

* drops values that were delivered before, however long ago, and keeps all
  others, however late they come;
* sends invalid values to ``quarantine``;
* repairs ``is_new`` against the first new-visitor day remembered per device;
* writes start, page and display records, one folder for each.

All outputs of a batch become visible at once (see ``commits``), so a batch
that is run again after a failure or restart causes neither loss nor duplicates.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopflow.functions.time import event_time
from shopflow.plans.warehouse import split_logs
from shopflow.session import subfolder, use_utc
from shopflow.sources.app_log import first_new_days, flatten_messages, parse_app_messages, repair_new_visitor
from shopflow.sources.tables import table_path
from shopflow.streaming.commits import BatchStore, new_attempt, without_copies

RAW_SCHEMA = "ingest_ts timestamp, value string"
RECORD_SCHEMA = ("mid string, ts timestamp, is_new string, page_id string, last_page_id string, "
                 "item string, item_type string, stream string")
DAYS_SCHEMA = "mid string, first_new_day date"


def process_batch(batch: DataFrame, batch_id: int, out_root: str) -> None:
    """Quarantine, repair and split one micro-batch of raw messages."""
    store = BatchStore(batch.sparkSession, out_root)
    if store.committed(batch_id):
        return
    attempt = new_attempt()
    day = F.to_date(event_time(F.col("m")["ts"], "ms"))
    parsed = without_copies(store, batch, parse_app_messages, day, attempt)
    try:
        store.write(parsed.filter(~F.col("valid")).select("ingest_ts", "value"), "quarantine", attempt)
        msgs = flatten_messages(parsed)
        known = store.read("_first_new_day", DAYS_SCHEMA).withColumnRenamed("first_new_day", "known")
        days = (first_new_days(msgs).join(known, "mid", "left")
                                    .groupBy("mid", "first_new_day").agg(F.min("known").alias("known")).persist())
        changed = F.col("known").isNull() | (F.col("first_new_day") < F.col("known"))
        store.write(days.filter(changed).select("mid", "first_new_day"), "_first_new_day", attempt)
        current = days.select("mid", F.least("known", "first_new_day").alias("first_new_day"))
        store.write(split_logs(repair_new_visitor(msgs, current)), "records", attempt, by="stream")
        days.unpersist()
        store.commit(batch_id, attempt)
    finally:
        parsed.unpersist()


def start_log_split(spark: SparkSession, source: str, out_root: str, checkpoint: str,
                    available_now: bool = False,
                    files_per_trigger: int | None = None) -> StreamingQuery:
    """Run the split from a folder of raw message files until stopped (or, with ``available_now``, drained)."""
    reader = spark.readStream.schema(RAW_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    writer = (reader.parquet(source).writeStream.foreachBatch(lambda df, bid: process_batch(df, bid, out_root))
                 .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")
    return writer.start()


def read_records(spark: SparkSession, out_root: str) -> DataFrame:
    """All records written so far, with their ``stream`` name.

    A record's ``is_new`` was repaired with the messages known then.  Since the
    first new-visitor day of a device can only move back, repairing it again
    with what is known now gives the same records in whatever order they came.
    """
    store = BatchStore(spark, out_root)
    days = store.read("_first_new_day", DAYS_SCHEMA).groupBy("mid").agg(F.min("first_new_day").alias("first_new_day"))
    records = store.read("records", RECORD_SCHEMA).withColumn("day", F.to_date("ts"))
    return repair_new_visitor(records, days).select(
        "stream", "mid", "ts", "is_new", "page_id", "last_page_id", "item", "item_type")


def split_stored_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the whole stored ``app_log`` through the split and return its records."""
    use_utc(spark)
    root = subfolder(spark, f"log-split-{uuid4()}")
    # The pattern lets a stream read the table whether it is one file or a folder of files.
    start_log_split(spark, f"{table_path(data_dir, 'app_log')}*", f"{root}/out", f"{root}/checkpoint",
                    available_now=True).awaitTermination()
    return read_records(spark, f"{root}/out")
