"""The alert for two adjacent failed logins as a continuous job that takes late attempts.

Attempts are kept for good, so one that is read late takes its place by time.
An alert depends on nothing but the attempts of the two seconds before it, so a
batch looks again only at the minutes around its own attempts.  Alerts that
arise there are raised, and those that a late attempt has come between are
withdrawn.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopflow.plans.logins import failure_pairs
from shopflow.session import subfolder, use_utc
from shopflow.sinks.topics import as_message, write_topic_batch
from shopflow.sources.tables import TABLE_SCHEMAS, stream_table
from shopflow.streaming.merged_store import MergedStore, Table, start_batches, summed

#: Seconds of one user's history that are looked at together; more than the two failures may lie apart.
SPAN_S = 60
PAIR = ["user_id", "first_fail_ts", "last_fail_ts"]
TABLES = {
    "attempts": Table(TABLE_SCHEMAS["login_log"], lambda rows: rows.distinct()),
    # An alert stands as often as it was raised and not withdrawn.
    "alerts": Table("user_id long, first_fail_ts timestamp, last_fail_ts timestamp, n long", summed(PAIR, "n")),
}


def _spans(attempts: DataFrame, *steps: int) -> DataFrame:
    """The spans of time that hold the attempts, moved by each of ``steps``."""
    return attempts.select("user_id", F.explode(F.array(*[F.floor(F.col("ts") / SPAN_S) + s for s in steps])).alias("span")).distinct()


def _within(rows: DataFrame, ts: str, spans: DataFrame) -> DataFrame:
    return rows.withColumn("span", F.floor(F.col(ts).cast("long") / SPAN_S)).join(spans, ["user_id", "span"], "left_semi").drop("span")


def start_login_pairs(attempts: DataFrame, out_root: str, checkpoint: str, within_s: int = 2, servers: str | None = None,
                      available_now: bool = False) -> StreamingQuery:
    """Raise and withdraw alerts in the topic ``alerts`` for a stream of login attempts (user_id, ip, login_state, ts)."""
    def process(batch: DataFrame, batch_id: int, store: MergedStore) -> None:
        sent = batch.filter(F.col("login_state").isNotNull()).select("user_id", "ip", "login_state", "ts").distinct().persist()
        first, last = sent.agg(F.min("ts"), F.max("ts")).first()
        if first is None:
            first = last = 0
        # An attempt changes alerts that end in its own span or the next; the first failure may lie in the one before.
        near = F.col("ts").between(first - 2 * SPAN_S, last + 2 * SPAN_S)
        known = _within(store.read("attempts", near), "ts", _spans(sent, -1, 0, 1)).persist()
        new = sent.join(known, ["user_id", "ip", "login_state", "ts"], "left_anti").persist()
        changed = _spans(new, 0, 1)

        def alerts(of: DataFrame, n: int) -> DataFrame:
            return _within(failure_pairs(of, within_s), "last_fail_ts", changed).select(*PAIR, F.lit(n).cast("long").alias("n"))

        changes = alerts(known.unionByName(new), 1).unionByName(alerts(known, -1))
        changes = summed(PAIR, "n")(changes).filter("n != 0").persist()
        message = as_message(changes.select(*PAIR, "n", F.when(F.col("n") > 0, "raised").otherwise("withdrawn").alias("kind")),
                             F.concat_ws("/", *PAIR))
        write_topic_batch(message, "alerts" if servers else f"{out_root}/alerts", batch_id, servers)
        store.finish(batch_id, {"attempts": new, "alerts": changes})
        for rows in (changes, new, known, sent):
            rows.unpersist()

    return start_batches(attempts, process, f"{out_root}/state", TABLES, checkpoint, available_now)


def standing_alerts(store: MergedStore) -> DataFrame:
    """All alerts that stand; one that equal times gave twice is there twice."""
    return store.read("alerts").filter("n > 0").select(*PAIR, F.explode(F.array_repeat(F.lit(1), F.col("n").cast("int")))).select(*PAIR)


def stored_login_pairs(spark: SparkSession, data_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Stream the whole stored ``login_log`` through the job and return the alerts that stand."""
    use_utc(spark)
    root = subfolder(spark, f"login-pairs-{uuid4()}")
    attempts = stream_table(spark, data_dir, "login_log", files_per_trigger)
    start_login_pairs(attempts, f"{root}/out", f"{root}/checkpoint", available_now=True).awaitTermination()
    return standing_alerts(MergedStore(spark, f"{root}/out/state", TABLES))
