"""Reconciliation of payments with bank receipts as both arrive.

Both streams feed one record per transaction: its earliest payment and its
earliest receipt.  A match is reported as soon as both are there.  What stays
unmatched is reported, to an output for each side, once the watermark has
passed the time in which the other side could still match.  If a late row
changes what was reported, the old report is withdrawn.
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

#: Seconds that a receipt may come before its payment, and after it.
EARLIER_S, LATER_S = 3, 5
STATUSES = ("matched", "unmatched_pay", "unmatched_receipt")


def _earliest(rows: DataFrame) -> DataFrame:
    """Per transaction the earliest payment (then the smallest order) and receipt (then the first channel, null last)."""
    pay = F.min(F.when(F.col("pay_ts").isNotNull(), F.struct("pay_ts", "order_id")))
    receipt = F.min(F.when(F.col("receipt_ts").isNotNull(), F.struct("receipt_ts", F.col("pay_channel").isNull().alias("none"), "pay_channel")))
    return rows.groupBy("tx_id").agg(pay.alias("p"), receipt.alias("r")).select(
        "tx_id", "p.pay_ts", "p.order_id", "r.receipt_ts", "r.pay_channel")


TABLES = {"transactions": Table("tx_id string, pay_ts long, order_id long, receipt_ts long, pay_channel string", _earliest)}


def both_sides(orders: DataFrame, receipts: DataFrame) -> DataFrame:
    """Payments of the order events and receipts as one stream."""
    none = lambda kind: F.lit(None).cast(kind)
    pays = orders.filter((F.col("event_type") == "pay") & (F.col("tx_id") != ""))
    return pays.select("tx_id", F.col("ts").alias("pay_ts"), "order_id", none("long").alias("receipt_ts"), none("string").alias("pay_channel")).union(
        receipts.select("tx_id", none("long"), none("long"), "ts", "pay_channel"))


def reconciled(transactions: DataFrame) -> DataFrame:
    """A row per match and per unmatched side, and ``settled``: the second after which it can only change through late rows."""
    apart = F.col("receipt_ts") - F.col("pay_ts")
    matched = F.coalesce(apart.between(-EARLIER_S, LATER_S), F.lit(False))
    none = lambda kind: F.lit(None).cast(kind)

    def row(status: str, pay: bool, receipt: bool, settled: F.Column) -> F.Column:
        return F.struct(F.lit(status).alias("status"), (F.col("order_id") if pay else none("long")).alias("order_id"),
                        (event_time("pay_ts") if pay else none("timestamp")).alias("pay_ts"),
                        (event_time("receipt_ts") if receipt else none("timestamp")).alias("receipt_ts"),
                        (F.col("pay_channel") if receipt else none("string")).alias("pay_channel"), settled.cast("long").alias("settled"))

    rows = F.array(F.when(matched, row(STATUSES[0], True, True, F.lit(-(1 << 62)))),
                   F.when(~matched & F.col("pay_ts").isNotNull(), row(STATUSES[1], True, False, F.col("pay_ts") + LATER_S)),
                   F.when(~matched & F.col("receipt_ts").isNotNull(), row(STATUSES[2], False, True, F.col("receipt_ts") + EARLIER_S)))
    return transactions.select("tx_id", F.inline(F.array_compact(rows)))


def start_payment_match(sides: DataFrame, out_root: str, checkpoint: str, delay_s: int = 5, servers: str | None = None,
                        available_now: bool = False) -> StreamingQuery:
    """Reconcile a stream of ``both_sides``; the topics are named after the statuses."""
    def process(batch: DataFrame, batch_id: int, store: MergedStore) -> None:
        changes = _earliest(batch).persist()
        before = store.notes.get("watermark")
        pay, receipt = batch.agg(F.max("pay_ts"), F.max("receipt_ts")).first()
        # The slower side governs, so that a pause of one stream reports nothing as unmatched.
        newest = {"pay": max(pay or 0, store.notes.get("pay", 0)), "receipt": max(receipt or 0, store.notes.get("receipt", 0))}
        now = max(before or 0, min(newest.values()) - delay_s)
        since = before or 0

        waiting = F.greatest("pay_ts", "receipt_ts") >= since - LATER_S
        seen = store.read("transactions", waiting).select("tx_id").union(changes.select("tx_id")).distinct()
        old = store.read("transactions").join(seen, "tx_id", "left_semi").persist()
        reported = reconciled(old).filter(F.col("settled") < since).drop("settled").persist()
        current = reconciled(_earliest(old.unionByName(changes))).filter(F.col("settled") < now).drop("settled").persist()
        news = (current.exceptAll(reported).withColumn("kind", F.lit("reported"))
                       .union(reported.exceptAll(current).withColumn("kind", F.lit("withdrawn")))).persist()
        for status in STATUSES:
            message = as_message(news.filter(F.col("status") == status), "tx_id")
            write_topic_batch(message, status if servers else f"{out_root}/{status}", batch_id, servers)
        store.finish(batch_id, {"transactions": changes}, {"watermark": now} | newest)
        for rows in (news, current, reported, old, changes):
            rows.unpersist()

    return start_batches(sides, process, f"{out_root}/state", TABLES, checkpoint, available_now)


def standing(store: MergedStore) -> DataFrame:
    """All matches and leftovers as of now."""
    return reconciled(store.read("transactions")).select("tx_id", "status", "order_id", "pay_ts", "receipt_ts", "pay_channel")


def stored_payment_match(spark: SparkSession, data_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Stream the stored ``order_log`` and ``receipt_log`` through the job and return what stands at the end."""
    use_utc(spark)
    root = subfolder(spark, f"payment-match-{uuid4()}")
    sides = both_sides(*[stream_table(spark, data_dir, name, files_per_trigger) for name in ("order_log", "receipt_log")])
    start_payment_match(sides, f"{root}/out", f"{root}/checkpoint", available_now=True).awaitTermination()
    return standing(MergedStore(spark, f"{root}/out/state", TABLES))
