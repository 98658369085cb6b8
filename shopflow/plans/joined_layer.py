"""The warehouse's joined layer, its audit and the history of its dimensions.

The layer is built from routed facts and maintained dimension tables, each
committed once, so a stopped run goes on where it ended and no record is
published twice.
"""

from __future__ import annotations

from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.functions.time import parse_time
from shopflow.operators.joins import interval_join
from shopflow.operators.sequence import neighbours
from shopflow.plans import warehouse as wh
from shopflow.plans.refresh import Warehouse
from shopflow.session import subfolder, use_utc
from shopflow.sinks.topics import as_message, write_topic_batch
from shopflow.sources.cdc import dimension_rows, field, load_rules, normalize_changes, route
from shopflow.sources.tables import load_table

#: Topic of each kind of record, and the column that holds the record's time.
TOPICS = {"dwm_unique_visitor": "ts", "dwm_user_jump_detail": "ts", "dwm_order_wide": "create_time",
          "dwm_payment_wide": "callback_time"}
RECORD_FIELDS = {"mid": "string", "ts": "timestamp", "order_id": "bigint", "detail_id": "bigint", "payment_id": "bigint",
                 "sku_id": "bigint", "province_name": "string", "category3_id": "bigint",
                 "split_total_amount": "decimal(16,2)"}
#: Width in log positions of the buckets that split one dimension row's changes.
POSITIONS_BUCKET = 1_000_000


def dimension_columns(rules: DataFrame) -> dict[str, list[str]]:
    """Columns of each dimension table, as its rules name them."""
    named = (rules.filter(F.col("sink_type") == "hbase")
                  .select("sink_table", F.explode(F.split("sink_columns", ",", -1)).alias("name"))
                  .groupBy("sink_table").agg(F.array_sort(F.collect_set("name")).alias("names")))
    return {row["sink_table"]: row["names"] for row in named.collect()}


def publish_joined_layer(spark: SparkSession, data_dir: str, out_dir: str) -> Warehouse:
    """Publish routed facts, maintain dimension tables, and publish the four kinds of joined record.

    ``facts`` has a folder per topic that the rules name.  Every dimension
    table gets the columns of its rules, also when no row has come yet.  The
    records also go to their topics under ``topics``, as JSON.
    """
    use_utc(spark)
    w = Warehouse(spark, data_dir, out_dir)
    rules = load_rules(spark, data_dir)
    w.ensure("routed", lambda: route(normalize_changes(load_table(spark, data_dir, "db_binlog")), rules),
             by=("sink_type", "sink_table"))
    routed = w.table("routed")
    w.ensure("facts", lambda: routed.filter(F.col("sink_type") == "kafka").drop("sink_type", "sink_pk"), by=("sink_table",))

    columns = dimension_columns(rules)

    def dimension(name: str) -> DataFrame:
        return dimension_rows(routed.filter(F.col("sink_table") == name)).select(
            "pk", *[field(c).alias(c) for c in columns[name]])

    for name in columns:
        w.ensure(f"dimensions/{name}", partial(dimension, name))

    def current(source: str) -> DataFrame:
        if f"dim_{source}" not in columns:
            # Without a rule no such table is maintained, and every lookup in it misses.
            return spark.createDataFrame([], "id bigint, data map<string,string>")
        rows = w.table(f"dimensions/dim_{source}")
        pairs = [part for c in rows.columns if c != "pk" for part in (F.lit(c), F.col(c))]
        return rows.select(F.col("pk").try_cast("bigint").alias("id"), F.create_map(*pairs).alias("data"))

    facts = w.table("facts").withColumns({"table": F.regexp_replace("sink_table", "^dwd_", ""), "type": F.lit("insert")})
    w.ensure("pages", lambda: wh.app_messages(spark, data_dir).filter(F.col("kind") == "page"))
    w.ensure("dwm_unique_visitor", lambda: wh.daily_visits(w.table("pages")))
    w.ensure("dwm_user_jump_detail", lambda: wh.bounces(w.table("pages")))
    w.ensure("dwm_order_wide", lambda: wh.wide_order_lines(facts, dimensions=current))
    w.ensure("dwm_payment_wide", lambda: wh.wide_payments(facts, w.table("dwm_order_wide")))
    for topic in TOPICS:
        write_topic_batch(as_message(w.table(topic)), f"{w.out_dir}/topics/{topic}", 0)
    return w


def published_records(w: Warehouse) -> DataFrame:
    """Every published record: its topic, its main fields and the whole record as JSON."""
    parts = []
    for topic, time in TOPICS.items():
        record = w.table(topic)
        record = record.select(F.to_json(F.struct(*record.columns)).alias("value"), F.col(time).alias("_time"), *record.columns)
        fields = {name: F.col("_time" if name == "ts" else name) if name == "ts" or name in record.columns else F.lit(None)
                  for name in RECORD_FIELDS}
        parts.append(record.select(F.lit(topic).alias("topic"), *[c.cast(RECORD_FIELDS[n]).alias(n) for n, c in fields.items()],
                                   "value"))
    visits, jumps, orders, payments = parts
    return visits.union(jumps).union(orders).union(payments)


def joined_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and publish the joined layer in a new shared folder; return what was published."""
    return published_records(publish_joined_layer(spark, data_dir, subfolder(spark, f"joined-layer-{uuid4()}")))


def lost_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines and payments that the wide tables leave out, with the reason and the amount at stake."""
    use_utc(spark)
    changes = wh.parsed_changes(spark, data_dir)

    def facts(table: str, amount: str, time: str) -> DataFrame:
        return wh.inserted(changes, table).select(
            F.col("pos").alias("pos"), wh.long_field("id").alias("id"), wh.long_field("order_id").alias("order_id"),
            wh.money_field(amount).alias("amount"), parse_time(field(time)).alias("time"))

    def left_out(rows: DataFrame, joined: DataFrame, partners: DataFrame, kind: str, missing: str) -> DataFrame:
        known = partners.select("order_id").distinct().withColumn("known", F.lit(True))
        return (rows.join(joined.select("pos").distinct(), "pos", "left_anti").join(known, "order_id", "left")
                    .select("pos", F.lit(kind).alias("kind"), "id", "order_id",
                            F.when(F.col("known"), "time").otherwise(missing).alias("reason"), "amount"))

    orders = wh.inserted(changes, "order_info").select(
        wh.long_field("id").alias("order_id"), parse_time(field("create_time")).alias("create_time")).distinct()
    lines = facts("order_detail", "split_total_amount", "create_time")
    payments = facts("payment_info", "total_amount", "callback_time")
    wide = interval_join(orders, lines, ["order_id"], "create_time", "time", -5, 5)
    ordered = wide.select("order_id", "create_time").distinct()
    paid = interval_join(payments, ordered, ["order_id"], "time", "create_time", -1800, 0)
    return left_out(lines, wide, orders, "line", "no order").union(left_out(payments, paid, ordered, "payment", "no line"))


def dimension_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every dimension row, with the time from which and until which it was valid.

    A change that leaves the row as it was opens no version; a delete ends the
    open one.
    """
    use_utc(spark)
    routed = route(normalize_changes(load_table(spark, data_dir, "db_binlog")), load_rules(spark, data_dir))
    changes = (routed.filter(F.col("sink_type") == "hbase").withColumn("pk", F.try_element_at("data", "sink_pk"))
                     .filter(F.col("pk").isNotNull())
                     .select("sink_table", "pk", "pos", "ts", "data",
                             F.when(F.col("type") != "delete", F.array_sort(F.map_entries("data"))).alias("image")))
    bucket = F.floor(F.col("pos") / POSITIONS_BUCKET).cast("long")
    before = neighbours(changes, ["sink_table", "pk"], ["pos"], bucket, ["image"], cut=True)
    # A delete has no image, and neither has the time before the first change.
    turns = before.filter(~F.col("image").eqNullSafe(F.col("prev1_image"))).drop("prev1_image")
    versions = neighbours(turns, ["sink_table", "pk"], ["pos"], bucket, ["ts"], direction="next", cut=True)
    return versions.filter(F.col("image").isNotNull()).select(
        "sink_table", "pk", "pos", F.col("ts").alias("valid_from"), F.col("next1_ts").alias("valid_to"), "data")


# Plain SQL statements of the same results (standard SQL, run by DuckDB in the tests).
LOST_FACTS_SQL = wh.WIDE_SQL + """,
f AS (SELECT pos, "table", TRY_CAST(data['id'] AS BIGINT) AS id, TRY_CAST(data['order_id'] AS BIGINT) AS order_id,
             TRY_CAST(data['create_time'] AS TIMESTAMP) AS created, TRY_CAST(data['callback_time'] AS TIMESTAMP) AS called,
             TRY_CAST(data['split_total_amount'] AS DECIMAL(16,2)) AS line_amount,
             TRY_CAST(data['total_amount'] AS DECIMAL(16,2)) AS paid_amount
      FROM changes WHERE type = 'insert')
SELECT pos, 'line' AS kind, id, order_id,
       CASE WHEN EXISTS (SELECT 1 FROM o WHERE o.order_id = f.order_id) THEN 'time' ELSE 'no order' END AS reason,
       line_amount AS amount
FROM f WHERE "table" = 'order_detail' AND NOT EXISTS (
  SELECT 1 FROM o WHERE o.order_id = f.order_id
     AND epoch_us(f.created) - epoch_us(o.create_time) BETWEEN -5000000 AND 5000000)
UNION ALL
SELECT pos, 'payment', id, order_id,
       CASE WHEN EXISTS (SELECT 1 FROM wide w WHERE w.order_id = f.order_id) THEN 'time' ELSE 'no line' END, paid_amount
FROM f WHERE "table" = 'payment_info' AND NOT EXISTS (
  SELECT 1 FROM wide w WHERE w.order_id = f.order_id
     AND epoch_us(w.create_time) - epoch_us(f.called) BETWEEN -1800000000 AND 0)
"""

DIMENSION_HISTORY_SQL = wh.ROUTED_SQL + """,
k AS (SELECT *, data[sink_pk] AS pk, CASE WHEN type <> 'delete' THEN list_sort(map_entries(data)) END AS image
      FROM routed WHERE sink_type = 'hbase' AND data[sink_pk] IS NOT NULL),
b AS (SELECT *, lag(image) OVER (PARTITION BY sink_table, pk ORDER BY pos) AS before FROM k),
t AS (SELECT *, lead(ts) OVER (PARTITION BY sink_table, pk ORDER BY pos) AS ends FROM b
      WHERE image IS DISTINCT FROM before)
SELECT sink_table, pk, pos, ts AS valid_from, ends AS valid_to, data FROM t WHERE image IS NOT NULL
"""

PUBLISHED_RECORDS_SQL = f"""
SELECT 'dwm_unique_visitor' AS topic, mid, ts, NULL::BIGINT AS order_id, NULL::BIGINT AS detail_id,
       NULL::BIGINT AS payment_id, NULL::BIGINT AS sku_id, NULL AS province_name, NULL::BIGINT AS category3_id,
       NULL::DECIMAL(16,2) AS split_total_amount FROM ({wh.DAILY_UNIQUE_VISITOR_SQL})
UNION ALL SELECT 'dwm_user_jump_detail', mid, ts, NULL, NULL, NULL, NULL, NULL, NULL, NULL FROM ({wh.USER_JUMP_DETAIL_SQL})
UNION ALL SELECT 'dwm_order_wide', NULL, create_time, order_id, detail_id, NULL, sku_id, province_name, category3_id,
       split_total_amount FROM ({wh.ORDER_WIDE_SQL})
UNION ALL SELECT 'dwm_payment_wide', NULL, callback_time, order_id, detail_id, payment_id, sku_id, province_name,
       category3_id, split_total_amount FROM ({wh.PAYMENT_WIDE_SQL})
"""
