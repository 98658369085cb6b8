"""Order payment monitoring and payment/receipt reconciliation.

Inputs: ``order_log`` (order_id, event_type create/pay, tx_id, ts) and
``receipt_log`` (tx_id, pay_channel, ts), both with epoch-second times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.functions.time import event_time
from shopflow.operators.joins import interval_join
from shopflow.operators.sequence import prefix_aggregate
from shopflow.session import use_utc
from shopflow.sources.tables import load_table

# Width (seconds) of the buckets that split one order's history.
ORDER_BUCKET_S = 3600


def order_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return (load_table(spark, data_dir, "order_log")
            .filter(F.col("event_type").isin("create", "pay"))
            .select("order_id", "event_type", "ts"))


def order_pay_timeout(spark: SparkSession, data_dir: str, within_s: int = 900) -> DataFrame:
    """Each create paired with the order's first pay at or after it: ``payed`` or ``timeout``.

    The first pay at or after a create is a running minimum of pay times taken
    backwards in time (a suffix minimum), computed with the bucketed running
    aggregate so that an order with a very long history is still split.
    """
    use_utc(spark)
    ev = order_events(spark, data_dir).distinct()
    back = ev.withColumn("neg", -F.col("ts"))
    suffix = prefix_aggregate(back, ["order_id"], "neg", F.floor(F.col("neg") / ORDER_BUCKET_S).cast("long"),
                              {"next_pay": ("min", F.when(F.col("event_type") == "pay", F.col("ts")))})
    creates = suffix.filter(F.col("event_type") == "create").select("order_id", "ts", "next_pay").distinct()
    state = F.when(F.col("next_pay").isNotNull() & (F.col("next_pay") - F.col("ts") < within_s), F.lit("payed")) \
             .otherwise(F.lit("timeout"))
    return creates.select("order_id", event_time("ts").alias("create_ts"), state.alias("result_state"))


def order_pay_timeouts_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """The timeout side output of ``order_pay_timeout``."""
    return order_pay_timeout(spark, data_dir).filter(F.col("result_state") == "timeout")


def order_status(spark: SparkSession, data_dir: str, within_s: int = 900) -> DataFrame:
    """Final payment status per order from its earliest create and earliest pay."""
    use_utc(spark)
    per_order = (order_events(spark, data_dir).groupBy("order_id")
                 .agg(F.min(F.when(F.col("event_type") == "create", F.col("ts"))).alias("c"),
                      F.min(F.when(F.col("event_type") == "pay", F.col("ts"))).alias("p")))
    c, p = F.col("c"), F.col("p")
    state = (F.when(c.isNotNull() & p.isNotNull() & (p < c + within_s), F.lit("payed successfully"))
              .when(c.isNotNull() & p.isNotNull(), F.lit("payed but already timeout"))
              .when(p.isNotNull(), F.lit("payed but not found created log"))
              .otherwise(F.lit("timeout")))
    return per_order.select("order_id", state.alias("result_state"))


def pays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment events with a transaction id."""
    return (load_table(spark, data_dir, "order_log")
            .filter((F.col("event_type") == "pay") & F.col("tx_id").isNotNull() & (F.col("tx_id") != ""))
            .select("tx_id", "order_id", F.col("ts").alias("pay_ts")))


def receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "receipt_log").select(
        "tx_id", "pay_channel", F.col("ts").alias("receipt_ts"))


def tx_pay_match(spark: SparkSession, data_dir: str, before_s: int = 3, after_s: int = 5) -> DataFrame:
    """Reconcile the earliest pay and earliest receipt of every transaction id.

    Both sides are first reduced to one row per tx_id (an aggregation, so a hot
    id collapses map-side), then full-outer joined; a pair whose receipt falls
    outside ``[-before_s, +after_s]`` of its pay yields one leftover per side.
    """
    use_utc(spark)
    p = (pays(spark, data_dir).groupBy("tx_id")
         .agg(F.min_by(F.struct("pay_ts", "order_id"), F.struct("pay_ts", "order_id")).alias("p"))
         .select("tx_id", "p.order_id", "p.pay_ts"))
    # among equally early receipts, a known channel wins over an unknown one
    r = (receipts(spark, data_dir).groupBy("tx_id")
         .agg(F.min_by(F.struct("receipt_ts", "pay_channel"),
                       F.struct("receipt_ts", F.col("pay_channel").isNull(), "pay_channel")).alias("r"))
         .select("tx_id", "r.receipt_ts", "r.pay_channel"))
    both = p.join(r, "tx_id", "full_outer")
    gap = F.col("receipt_ts") - F.col("pay_ts")
    matched = F.col("pay_ts").isNotNull() & F.col("receipt_ts").isNotNull() & gap.between(-before_s, after_s)
    status = F.when(matched, F.array(F.lit("matched"))).otherwise(
        F.filter(F.array(F.when(F.col("pay_ts").isNotNull(), F.lit("unmatched_pay")),
                         F.when(F.col("receipt_ts").isNotNull(), F.lit("unmatched_receipt"))),
                 lambda s: s.isNotNull()))
    out = both.select("*", F.explode(status).alias("status"))
    own_pay = F.col("status") != "unmatched_receipt"
    own_receipt = F.col("status") != "unmatched_pay"
    return out.select(
        "tx_id", "status",
        F.when(own_pay, F.col("order_id")).alias("order_id"),
        F.when(own_pay, event_time("pay_ts")).alias("pay_ts"),
        F.when(own_receipt, event_time("receipt_ts")).alias("receipt_ts"),
        F.when(own_receipt, F.col("pay_channel")).alias("pay_channel"))


def tx_pay_match_by_join(spark: SparkSession, data_dir: str, before_s: int = 3, after_s: int = 5) -> DataFrame:
    """Every pay/receipt pair of one tx_id whose receipt is -3 s to +5 s from the pay."""
    use_utc(spark)
    pairs = interval_join(pays(spark, data_dir), receipts(spark, data_dir), ["tx_id"],
                          "pay_ts", "receipt_ts", -before_s, after_s)
    return pairs.select("tx_id", "order_id", event_time("pay_ts").alias("pay_ts"),
                        event_time("receipt_ts").alias("receipt_ts"), "pay_channel")


def pay_receipt_history_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pay paired with every receipt of the same tx_id, whatever their times."""
    use_utc(spark)
    pairs = pays(spark, data_dir).join(receipts(spark, data_dir), "tx_id", "inner")
    return pairs.select("tx_id", "order_id", event_time("pay_ts").alias("pay_ts"),
                        event_time("receipt_ts").alias("receipt_ts"), "pay_channel")


# Plain SQL statements of the same results (standard SQL, run by DuckDB in the tests).
ORDER_PAY_TIMEOUT_SQL = """
WITH e AS (SELECT DISTINCT order_id, event_type, ts FROM order_log WHERE event_type IN ('create', 'pay')),
c AS (SELECT DISTINCT order_id, ts FROM e WHERE event_type = 'create')
SELECT c.order_id, make_timestamp(c.ts * 1000000) AS create_ts,
       CASE WHEN min(p.ts) IS NOT NULL AND min(p.ts) - c.ts < 900 THEN 'payed' ELSE 'timeout' END AS result_state
FROM c LEFT JOIN e p ON p.order_id = c.order_id AND p.event_type = 'pay' AND p.ts >= c.ts
GROUP BY c.order_id, c.ts
"""

ORDER_STATUS_SQL = """
WITH o AS (SELECT order_id, min(ts) FILTER (WHERE event_type = 'create') AS c,
                  min(ts) FILTER (WHERE event_type = 'pay') AS p
           FROM order_log WHERE event_type IN ('create', 'pay') GROUP BY order_id)
SELECT order_id, CASE WHEN c IS NOT NULL AND p IS NOT NULL AND p < c + 900 THEN 'payed successfully'
                      WHEN c IS NOT NULL AND p IS NOT NULL THEN 'payed but already timeout'
                      WHEN p IS NOT NULL THEN 'payed but not found created log'
                      ELSE 'timeout' END AS result_state
FROM o
"""

_PAYS_SQL = """
WITH p AS (SELECT tx_id, order_id, ts FROM order_log WHERE event_type = 'pay' AND tx_id IS NOT NULL AND tx_id <> ''),
r AS (SELECT tx_id, pay_channel, ts FROM receipt_log)
"""

TX_PAY_MATCH_SQL = _PAYS_SQL + """,
p1 AS (SELECT tx_id, order_id, ts FROM (
         SELECT *, row_number() OVER (PARTITION BY tx_id ORDER BY ts, order_id) AS rn FROM p) WHERE rn = 1),
r1 AS (SELECT tx_id, pay_channel, ts FROM (
         SELECT *, row_number() OVER (PARTITION BY tx_id ORDER BY ts, pay_channel NULLS LAST) AS rn FROM r)
       WHERE rn = 1),
j AS (SELECT coalesce(p1.tx_id, r1.tx_id) AS tx_id, p1.order_id, p1.ts AS pts, r1.ts AS rts, r1.pay_channel
      FROM p1 FULL OUTER JOIN r1 ON p1.tx_id = r1.tx_id)
SELECT tx_id, 'matched' AS status, order_id, make_timestamp(pts * 1000000) AS pay_ts,
       make_timestamp(rts * 1000000) AS receipt_ts, pay_channel
FROM j WHERE rts - pts BETWEEN -3 AND 5
UNION ALL
SELECT tx_id, 'unmatched_pay', order_id, make_timestamp(pts * 1000000), NULL, NULL
FROM j WHERE pts IS NOT NULL AND (rts IS NULL OR NOT (rts - pts BETWEEN -3 AND 5))
UNION ALL
SELECT tx_id, 'unmatched_receipt', NULL, NULL, make_timestamp(rts * 1000000), pay_channel
FROM j WHERE rts IS NOT NULL AND (pts IS NULL OR NOT (rts - pts BETWEEN -3 AND 5))
"""

TX_PAY_MATCH_BY_JOIN_SQL = _PAYS_SQL + """
SELECT p.tx_id, p.order_id, make_timestamp(p.ts * 1000000) AS pay_ts, make_timestamp(r.ts * 1000000) AS receipt_ts,
       r.pay_channel
FROM p JOIN r ON p.tx_id = r.tx_id AND r.ts - p.ts BETWEEN -3 AND 5
"""

PAY_RECEIPT_HISTORY_JOIN_SQL = _PAYS_SQL + """
SELECT p.tx_id, p.order_id, make_timestamp(p.ts * 1000000) AS pay_ts, make_timestamp(r.ts * 1000000) AS receipt_ts,
       r.pay_channel
FROM p JOIN r ON p.tx_id = r.tx_id
"""

ORDER_TIMEOUTS_SQL = f"""
SELECT * FROM ({ORDER_PAY_TIMEOUT_SQL}) WHERE result_state = 'timeout'
"""
