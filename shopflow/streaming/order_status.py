"""Order payment status as a continuous job: reported a grace period after the payment deadline.

All that is kept of an order is its earliest create and its earliest pay, which
can be found in any order of arrival.  Its status follows from these two and
from event times alone, so an event that is read late never changes the rule.
A status is published once the watermark has passed the order's grace period;
should an event that counted come in later still, it is published again under
the same key.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopflow.session import subfolder, use_utc
from shopflow.sinks.topics import as_message, write_topic_batch
from shopflow.sources.tables import stream_table
from shopflow.streaming.merged_store import MergedStore, Table, start_batches

WITHIN_S, GRACE_S = 900, 2700
PAID = "payed successfully"


def _earliest(rows: DataFrame) -> DataFrame:
    return rows.groupBy("order_id").agg(F.min("created").alias("created"), F.min("paid").alias("paid"))


ORDERS = {"orders": Table("order_id long, created long, paid long", _earliest)}


def earliest_events(events: DataFrame) -> DataFrame:
    """Earliest create and pay (epoch seconds) per order; rows of other types play no part."""
    at = lambda kind: F.when(F.col("event_type") == kind, F.col("ts"))
    return _earliest(events.filter(F.col("event_type").isin("create", "pay")).select(
        "order_id", at("create").alias("created"), at("pay").alias("paid")))


def deadline(within_s: int = WITHIN_S) -> Column:
    """``within_s`` after the earliest create; the earliest pay itself if that comes before any create."""
    created, paid = F.col("created"), F.col("paid")
    return F.when(created.isNull() | (paid < created), paid).otherwise(created + within_s)


def status(within_s: int = WITHIN_S, grace_s: int = GRACE_S) -> Column:
    """An order's status from what happened up to its deadline and the grace period."""
    last = deadline(within_s) + grace_s
    created = F.when(F.col("created") <= last, F.col("created"))
    paid = F.when(F.col("paid") <= last, F.col("paid"))
    return (F.when(created.isNull(), "payed but not found created log").when(paid.isNull(), "timeout")
             .when(paid < created + within_s, PAID).otherwise("payed but already timeout"))


def statuses(store: MergedStore, within_s: int = WITHIN_S, grace_s: int = GRACE_S) -> DataFrame:
    """The status of every order so far, those still in their grace period included."""
    return store.read("orders").select("order_id", status(within_s, grace_s).alias("result_state"))


def start_order_status(events: DataFrame, out_root: str, checkpoint: str, within_s: int = WITHIN_S, grace_s: int = GRACE_S,
                       delay_s: int = 5, servers: str | None = None, available_now: bool = False) -> StreamingQuery:
    """Report a stream of order events (order_id, event_type, ts).

    Statuses go to the topic ``status``, and all but successful payments to ``timeouts`` too.
    """
    def process(batch: DataFrame, batch_id: int, store: MergedStore) -> None:
        changes = earliest_events(batch).persist()
        before = store.notes.get("watermark")
        newest = batch.agg(F.max("ts")).first()[0]
        now = max((t for t in (before, newest and newest - delay_s) if t is not None), default=0)

        # Orders to look at: those of this batch, and those whose grace period may have ended since the last one.
        since = F.lit(before) if before is not None else F.lit(now)
        open_ones = F.greatest("created", "paid") >= since - within_s - grace_s
        seen = store.read("orders", open_ones).select("order_id").union(changes.select("order_id")).distinct()
        old = store.read("orders").join(seen, "order_id", "left_semi")
        ended = deadline(within_s) + grace_s
        reported = old.filter(ended < since).select("order_id", status(within_s, grace_s).alias("known"))
        current = _earliest(old.unionByName(changes)).filter(ended < now).select("order_id", status(within_s, grace_s).alias("result_state"))
        fresh = current.join(reported, "order_id", "left").filter(~F.col("known").eqNullSafe(F.col("result_state"))).drop("known").persist()
        for topic, rows in (("status", fresh), ("timeouts", fresh.filter(F.col("result_state") != PAID))):
            message = as_message(rows.withColumn("batch", F.lit(batch_id)), "order_id")
            write_topic_batch(message, topic if servers else f"{out_root}/{topic}", batch_id, servers)
        store.finish(batch_id, {"orders": changes}, {"watermark": now})
        fresh.unpersist()
        changes.unpersist()

    return start_batches(events, process, f"{out_root}/state", ORDERS, checkpoint, available_now)


def stored_order_status(spark: SparkSession, data_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Stream the whole stored ``order_log`` through the job and return every order's status."""
    use_utc(spark)
    root = subfolder(spark, f"order-status-{uuid4()}")
    events = stream_table(spark, data_dir, "order_log", files_per_trigger)
    start_order_status(events, f"{root}/out", f"{root}/checkpoint", available_now=True).awaitTermination()
    return statuses(MergedStore(spark, f"{root}/out/state", ORDERS))


# Plain SQL statement of the same result (standard SQL, run by DuckDB in the tests).
ORDER_STATUS_AFTER_GRACE_SQL = """
WITH o AS (SELECT order_id, min(ts) FILTER (event_type = 'create') AS c, min(ts) FILTER (event_type = 'pay') AS p
           FROM order_log WHERE event_type IN ('create', 'pay') GROUP BY order_id),
d AS (SELECT *, 2700 + CASE WHEN c IS NULL OR p < c THEN p ELSE c + 900 END AS last FROM o),
k AS (SELECT order_id, CASE WHEN c <= last THEN c END AS c, CASE WHEN p <= last THEN p END AS p FROM d)
SELECT order_id, CASE WHEN c IS NULL THEN 'payed but not found created log' WHEN p IS NULL THEN 'timeout'
                      WHEN p < c + 900 THEN 'payed successfully' ELSE 'payed but already timeout' END AS result_state
FROM k
"""
