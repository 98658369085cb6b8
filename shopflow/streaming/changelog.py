"""A continuously updated count per key, delivered as a changelog to a keyed sink.

Spark keeps the running count per key in its state store and, in update
mode, emits the keys whose count changed in each micro-batch.  Each batch
turns those rows into changelog messages: ``+I`` for a key seen for the first
time, else ``-U`` with the previous count and ``+U`` with the new one.  The
previous counts come from a small versioned table of published counts, and
messages are keyed by the key and the count they carry, so a consumer that
upserts by key ends with the final counts even if a batch is replayed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopflow.sinks.topics import write_topic_batch
from shopflow.streaming.commits import complete, latest_state_version


def changelog_rows(changed: DataFrame, previous: DataFrame | None, key: str) -> DataFrame:
    """Changelog rows ``key, op, cnt`` from new counts and the counts published before."""
    if previous is None:
        joined = changed.withColumn("_old", F.lit(None).cast("long"))
    else:
        joined = changed.join(previous.select(key, F.col("cnt").alias("_old")), key, "left")
    ops = F.when(F.col("_old").isNull(), F.array(F.struct(F.lit("+I").alias("op"), F.col("cnt").alias("cnt")))) \
           .otherwise(F.array(F.struct(F.lit("-U").alias("op"), F.col("_old").alias("cnt")),
                              F.struct(F.lit("+U").alias("op"), F.col("cnt").alias("cnt"))))
    return (joined.filter(F.col("_old").isNull() | (F.col("_old") != F.col("cnt")))
                  .select(key, F.explode(ops).alias("c")).select(key, "c.op", "c.cnt"))


def start_count_changelog(events: DataFrame, key: str, out_root: str, checkpoint: str,
                          available_now: bool = False) -> StreamingQuery:
    counts = events.groupBy(key).agg(F.count(F.lit(1)).alias("cnt"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        state_root = f"{out_root}/_state/counts"
        current = f"{state_root}/v={batch_id}"
        previous_path = latest_state_version(spark, state_root, batch_id)
        previous = spark.read.parquet(previous_path) if previous_path else None
        target = f"{out_root}/changelog/batch={batch_id}"
        if not complete(spark, target):
            rows = changelog_rows(batch, previous, key)
            msgs = rows.select(F.concat_ws("/", F.col(key).cast("string"), F.col("cnt").cast("string")).alias("key"),
                               F.to_json(F.struct(key, "op", "cnt")).alias("value"))
            write_topic_batch(msgs, f"{out_root}/changelog", batch_id)
        if not complete(spark, current):
            merged = batch if previous is None else (
                previous.join(batch.select(key), key, "left_anti").unionByName(batch))
            merged.write.mode("append").parquet(current)

    writer = (counts.writeStream.outputMode("update").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    return writer.start()
