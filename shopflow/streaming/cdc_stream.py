"""Change-feed routing as a checkpointed stream, with dimension tables kept up to date.

Raw change messages stream in.  Each micro-batch

* drops messages that were delivered before, however long ago, and keeps all
  others, however late they come;
* quarantines messages that cannot be parsed;
* re-reads the routing rules, so rule changes apply from the next batch on;
* publishes fact rows, only their configured columns, to the topic named by
  their rule (``facts/sink_table=<name>/``);
* appends the changes of dimension rows; the current row is the latest change
  per (sink_table, pk) by ``pos``, and deletes stay on record, so an older
  change arriving later cannot bring a row back.

All outputs of a batch become visible at once (see ``commits``), so a batch
that is run again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopflow.sources.cdc import change_type, parse_changes, route
from shopflow.streaming.commits import BatchStore, new_attempt, without_copies
from shopflow.streaming.log_split import RAW_SCHEMA

FACT_SCHEMA = "value string, pos long, sink_table string"
DIMENSION_SCHEMA = "pk string, data map<string,string>, pos long, type string, sink_table string"


def _normalized(parsed: DataFrame) -> DataFrame:
    c = F.col("c")
    typ = change_type(c["op"])
    data = F.when(typ == "delete", c["before"]).otherwise(c["after"])
    out = parsed.filter(F.col("valid")).select(
        c["source"]["db"].alias("database"), c["source"]["table"].alias("table"), typ.alias("type"),
        data.alias("data"), F.timestamp_millis(c["ts_ms"]).alias("ts"), c["source"]["pos"].alias("pos"))
    return out.filter((F.col("table") != "") & F.col("data").isNotNull() & (F.size("data") > 0))


def process_batch(batch: DataFrame, batch_id: int, rules_path: str, out_root: str) -> None:
    spark = batch.sparkSession
    store = BatchStore(spark, out_root)
    if store.committed(batch_id):
        return
    attempt = new_attempt()
    day = F.to_date(F.timestamp_millis(F.col("c")["ts_ms"]))
    parsed = without_copies(store, batch, parse_changes, day, attempt)
    try:
        store.write(parsed.filter(~F.col("valid")).select("ingest_ts", "value"), "quarantine", attempt)
        rules = spark.read.parquet(rules_path).dropDuplicates(["source_table", "operate_type"])
        routed = route(_normalized(parsed), rules).persist()
        store.write(routed.filter(F.col("sink_type") == "kafka").select("sink_table", F.to_json("data").alias("value"), "pos"),
                    "facts", attempt, by="sink_table")
        changes = (routed.filter(F.col("sink_type") == "hbase")
                         .withColumn("pk", F.try_element_at(F.col("data"), F.col("sink_pk")))
                         .filter(F.col("pk").isNotNull())
                         .groupBy("sink_table", "pk").agg(F.max_by(F.struct("data", "pos", "type"), F.col("pos")).alias("r"))
                         .select("sink_table", "pk", "r.data", "r.pos", "r.type"))
        store.write(changes, "dims", attempt, by="sink_table")
        routed.unpersist()
        store.commit(batch_id, attempt)
    finally:
        parsed.unpersist()


def start_cdc_routing(spark: SparkSession, source: str, rules_path: str, out_root: str, checkpoint: str,
                      available_now: bool = False) -> StreamingQuery:
    raw = spark.readStream.schema(RAW_SCHEMA).parquet(source)
    writer = (raw.writeStream.foreachBatch(lambda df, bid: process_batch(df, bid, rules_path, out_root))
                 .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")
    return writer.start()


def current_dimensions(spark: SparkSession, out_root: str) -> DataFrame:
    """The dimension tables as of the last committed batch: one row per (sink_table, pk)."""
    latest = (BatchStore(spark, out_root).read("dims", DIMENSION_SCHEMA).groupBy("sink_table", "pk")
              .agg(F.max_by(F.struct("data", "pos", "type"), F.col("pos")).alias("r")))
    return latest.filter(F.col("r.type") != "delete").select("sink_table", "pk", "r.data", "r.pos")


def published_facts(spark: SparkSession, out_root: str) -> DataFrame:
    return BatchStore(spark, out_root).read("facts", FACT_SCHEMA)
