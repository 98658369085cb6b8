"""Live traffic board as a stream: pv and uv per 5 s window sliding by 1 s.

Counts are kept in Spark's state store and emitted in update mode, so a
window's document is refreshed while the window is open and its final values
are written once the watermark passes.  Streams reject exact distinct counts,
so ``uv`` is the size of the window's user set; a five-second window holds few
users, which keeps that set small.  Each micro-batch upserts its windows into a
search index (document id = window end, rejected documents kept aside) and
pushes them to a live dashboard channel.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopflow.sinks.stores import publish_results, write_documents


def board_counts(records: DataFrame, size: str = "5 seconds", slide: str = "1 second") -> DataFrame:
    """``records`` carry ``event_ts`` with a watermark and ``user_id``."""
    return (records.groupBy(F.window("event_ts", size, slide))
                   .agg(F.count(F.lit(1)).alias("pv"), F.size(F.collect_set("user_id")).cast("long").alias("uv"))
                   .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                           "pv", "uv"))


def start_board(records: DataFrame, index: str, index_client: Callable[[], object],
                channel_client: Callable[[], object], rejects_path: str, checkpoint: str,
                available_now: bool = False) -> StreamingQuery:
    def publish(batch: DataFrame, batch_id: int) -> None:
        write_documents(batch, index, "window_end", index_client, rejects_path=f"{rejects_path}/batch={batch_id}")
        publish_results(batch, channel_client)

    writer = (board_counts(records).writeStream.outputMode("update").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    return writer.start()
