"""Message topics: Kafka when its connector is on the class path, else a folder of JSON files.

A topic carries rows with a string ``value`` (and optionally a ``key``).  On a
cluster with the Kafka connector, ``topic`` is a Kafka topic and ``servers``
names the brokers.  Without it, ``topic`` is a folder: writers append JSON
files with ``key``/``value`` columns and readers stream new files, which keeps
the jobs runnable and testable with the same code path.

Spark's Kafka sink is at-least-once: consumers must treat the message key as
an idempotency key.  The folder sink writes one sub-folder per micro-batch id,
which gets its name when it is complete, so a batch that stopped half-way and
runs again is not written twice.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.sinks.folders import exists, put_in_place

TOPIC_SCHEMA = "key string, value string"


def as_message(df: DataFrame, key: Column | str | None = None) -> DataFrame:
    """Rows to messages: JSON ``value`` of all columns, optional string ``key``."""
    key_col = F.lit(None).cast("string") if key is None else (F.col(key) if isinstance(key, str) else key)
    return df.select(key_col.cast("string").alias("key"), F.to_json(F.struct(*df.columns)).alias("value"))


def write_topic(df: DataFrame, topic: str, servers: str | None = None) -> None:
    """Append a batch of ``key``/``value`` rows to a topic."""
    if servers:
        (df.selectExpr("CAST(key AS STRING) AS key", "CAST(value AS STRING) AS value")
           .write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic).save())
    else:
        df.select("key", "value").write.mode("append").json(topic)


def write_topic_batch(df: DataFrame, topic: str, batch_id: int, servers: str | None = None) -> None:
    """Write one micro-batch to a topic; in a folder topic all of it appears at once, and a batch id only once."""
    if servers:
        write_topic(df, topic, servers)
        return
    spark, folder = df.sparkSession, topic.rstrip("/")
    if not exists(spark, f"{folder}/batch={batch_id}"):
        # Readers pass over names that begin with an underscore.
        written = f"{folder}/_{uuid4().hex}"
        df.select("key", "value").write.json(written)
        put_in_place(spark, written, f"{folder}/batch={batch_id}")


def read_topic(spark: SparkSession, topic: str, servers: str | None = None,
               starting_offsets: str = "earliest", files_per_trigger: int | None = None) -> DataFrame:
    """Stream a topic as ``key``/``value`` string rows."""
    if servers:
        return (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
                .option("subscribe", topic).option("startingOffsets", starting_offsets).load()
                .selectExpr("CAST(key AS STRING) AS key", "CAST(value AS STRING) AS value"))
    reader = spark.readStream.schema(TOPIC_SCHEMA).option("recursiveFileLookup", "true")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.json(topic)


def read_topic_batch(spark: SparkSession, topic: str, servers: str | None = None) -> DataFrame:
    """Everything currently in a topic, as a batch."""
    if servers:
        return (spark.read.format("kafka").option("kafka.bootstrap.servers", servers)
                .option("subscribe", topic).load()
                .selectExpr("CAST(key AS STRING) AS key", "CAST(value AS STRING) AS value"))
    return spark.read.schema(TOPIC_SCHEMA).option("recursiveFileLookup", "true").json(topic)
