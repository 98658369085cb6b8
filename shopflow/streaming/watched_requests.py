"""Requests for the URL that operators watch, while they switch it: two streams in one continuous job.

A control row sets the watched URL from its time on.  Lines and controls are
kept for good and count by their times, however late they are read.  A new
control changes only the lines between its time and that of the next one, so a
batch judges its own lines and looks again at those.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopflow.operators.sequence import prefix_aggregate
from shopflow.plans.weblog import PARSE_ACCESS_LOG_SQL, parse_access_lines
from shopflow.session import subfolder, use_utc
from shopflow.sinks.topics import as_message, write_topic_batch
from shopflow.sources.tables import TABLE_SCHEMAS, stream_table
from shopflow.streaming.merged_store import MergedStore, Table, start_batches, summed

LINE = ["ingest_ts", "ts", "ip", "user_id", "method", "url"]
LINE_SCHEMA = "ingest_ts timestamp, ts timestamp, ip string, user_id string, method string, url string"
BUCKET_S = 60
TABLES = {
    "lines": Table(LINE_SCHEMA),
    "controls": Table(TABLE_SCHEMAS["url_control"], lambda rows: rows.distinct()),
    # A line counts as passed as often as it was passed and not withdrawn.
    "passed": Table(f"{LINE_SCHEMA}, control_id long, n long", summed([*LINE, "control_id"], "n")),
}


def watched(lines: DataFrame, controls: DataFrame) -> DataFrame:
    """Lines whose url is the one watched at their time, with the control_id in force.

    Before the first control the empty url is watched, and after a null url
    none.  Of controls sent at one time the largest control_id holds.  The
    control in force is a running maximum over time, so no task needs all lines.
    """
    sent = F.struct("ts", "control_id", "url")
    merged = lines.select(F.struct(*LINE).alias("line"), F.unix_timestamp("ts").alias("at")).unionByName(
        controls.filter("ts is not null").select(sent.alias("control"), F.col("ts").alias("at")), allowMissingColumns=True)
    judged = prefix_aggregate(merged, [], "at", F.floor(F.col("at") / BUCKET_S), {"in_force": ("max", F.col("control"))}, cut=True)
    url = F.when(F.col("in_force").isNull(), F.lit("")).otherwise(F.col("in_force.url"))
    return judged.filter(F.col("line").isNotNull() & (F.col("line.url") == url)).select("line.*", "in_force.control_id")


def start_watching(lines: DataFrame, controls: DataFrame, out_root: str, checkpoint: str, servers: str | None = None,
                   available_now: bool = False) -> StreamingQuery:
    """Send passing lines to the topic ``watched``, and take back those that a late control no longer passes.

    ``lines`` streams ingest_ts and line, ``controls`` control_id, ts (epoch seconds) and url.
    """
    both = lines.select("ingest_ts", "line").unionByName(
        controls.select(F.struct("control_id", "ts", "url").alias("control")), allowMissingColumns=True)

    def process(batch: DataFrame, batch_id: int, store: MergedStore) -> None:
        batch = batch.persist()
        new = parse_access_lines(batch.filter("control is null")).filter("valid").select(*LINE)
        switched = batch.filter("control.ts is not null").select("control.*").distinct()
        first, last = switched.agg(F.min("ts"), F.max("ts")).first()
        controls = store.read("controls").persist()
        until = controls.filter(F.col("ts") > F.lit(last)).agg(F.min("ts")).first()[0]
        span = F.col("ts") >= F.timestamp_seconds(F.lit(first))
        if until is not None:
            span &= F.col("ts") < F.timestamp_seconds(F.lit(until))
        again = store.read("lines", span)

        after = watched(again.unionByName(new), controls.unionByName(switched)).withColumn("n", F.lit(1).cast("long"))
        before = watched(again, controls).withColumn("n", F.lit(-1).cast("long"))
        changes = summed([*LINE, "control_id"], "n")(after.unionByName(before)).filter("n != 0").persist()
        message = as_message(changes.withColumn("kind", F.when(F.col("n") > 0, "passed").otherwise("withdrawn")), "ip")
        write_topic_batch(message, "watched" if servers else f"{out_root}/watched", batch_id, servers)
        store.finish(batch_id, {"lines": new, "controls": switched, "passed": changes})
        for rows in (changes, controls, batch):
            rows.unpersist()

    return start_batches(both, process, f"{out_root}/state", TABLES, checkpoint, available_now)


def passed_lines(store: MergedStore) -> DataFrame:
    """All lines that stand as passed, copies included."""
    return (store.read("passed").filter("n > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("n"))))
                 .select(*LINE, "control_id"))


def stored_watched_requests(spark: SparkSession, data_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Stream the whole stored ``access_log`` and ``url_control`` through the job and return the lines that pass."""
    use_utc(spark)
    root = subfolder(spark, f"watched-{uuid4()}")
    lines, controls = (stream_table(spark, data_dir, name, files_per_trigger) for name in ("access_log", "url_control"))
    start_watching(lines, controls, f"{root}/out", f"{root}/checkpoint", available_now=True).awaitTermination()
    return passed_lines(MergedStore(spark, f"{root}/out/state", TABLES))


WATCHED_FROM_SWITCH_SQL = f"""
WITH c AS (SELECT * FROM url_control QUALIFY row_number() OVER (PARTITION BY ts ORDER BY control_id DESC) = 1)
SELECT v.ingest_ts, v.ts, v.ip, v.user_id, v.method, v.url, c.control_id
FROM ({PARSE_ACCESS_LOG_SQL}) v ASOF LEFT JOIN c ON epoch(v.ts) >= c.ts
WHERE v.valid AND v.url = CASE WHEN c.ts IS NULL THEN '' ELSE c.url END
"""
