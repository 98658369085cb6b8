"""Writers to external stores: routed topics, key-value hashes, document indexes, JDBC tables.

Writers that talk to a client (key-value store, search index, dashboard
channel) take a *client factory*: a picklable function that is called once per
partition on the executors and returns an object with the methods the writer
needs.  Nothing is sent through the driver; each task writes its own
partition, in batches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.sinks.topics import as_message, write_topic


def write_routed(df: DataFrame, root: str, route_col: str = "sink_table", data_col: str = "data") -> None:
    """Facts to the topic named by each row: ``root/<route_col>=<name>``, JSON of ``data`` only."""
    out = df.select(F.col(route_col), F.lit(None).cast("string").alias("key"),
                    F.to_json(F.col(data_col)).alias("value"))
    out.write.mode("append").partitionBy(route_col).json(root)


def write_routed_kafka(df: DataFrame, servers: str, route_col: str = "sink_table", data_col: str = "data") -> None:
    """Facts to Kafka, the topic taken from each row."""
    (df.select(F.col(route_col).alias("topic"), F.to_json(F.col(data_col)).alias("value"))
       .write.format("kafka").option("kafka.bootstrap.servers", servers).save())


def latest_per_field(df: DataFrame, field_col: str, value_col: str, order_cols: list[str]) -> DataFrame:
    """One row per field: the value of the row with the largest ``order_cols`` (last write wins)."""
    return (df.groupBy(field_col)
              .agg(F.max_by(F.col(value_col), F.struct(*order_cols)).alias(value_col)))


def write_key_value(df: DataFrame, name: str, field_col: str, value_col: str,
                    client_factory: Callable[[], object], batch_size: int = 500) -> None:
    """Write ``field -> value`` pairs into the hash ``name`` with ``client.hset_many(name, mapping)``.

    Rows should already be one per field (see ``latest_per_field``) so that
    the stored value does not depend on write order; rewriting the same input
    gives the same hash.
    """
    def write_partition(rows: Iterable) -> None:
        client = client_factory()
        batch: dict[str, str] = {}
        for row in rows:
            batch[str(row[field_col])] = None if row[value_col] is None else str(row[value_col])
            if len(batch) >= batch_size:
                client.hset_many(name, batch)
                batch = {}
        if batch:
            client.hset_many(name, batch)
        close = getattr(client, "close", None)
        if close:
            close()

    df.select(field_col, value_col).foreachPartition(write_partition)


def write_documents(df: DataFrame, index: str, id_col: str, client_factory: Callable[[], object],
                    rejects_path: str | None = None, batch_size: int = 500) -> None:
    """Upsert each row as a JSON document ``id -> json`` with ``client.upsert_many(index, docs)``.

    The client returns the ids it rejected; those documents are appended to
    ``rejects_path`` (a JSON folder) by the task that saw them, with the
    rejected document wrapped in ``data``.
    """
    docs = df.select(F.col(id_col).cast("string").alias("_id"), F.to_json(F.struct(*df.columns)).alias("_doc"))

    def write_partition(rows: Iterable) -> Iterable:
        client = client_factory()
        batch: list[tuple[str, str]] = []
        for row in rows:
            batch.append((row["_id"], row["_doc"]))
            if len(batch) >= batch_size:
                yield from _send(client, index, batch)
                batch = []
        if batch:
            yield from _send(client, index, batch)
        close = getattr(client, "close", None)
        if close:
            close()

    rejected = docs.rdd.mapPartitions(write_partition)
    if rejects_path:
        spark = df.sparkSession
        spark.createDataFrame(rejected, "id string, data string").write.mode("append").json(rejects_path)
    else:
        rejected.count()


def _send(client, index: str, batch: list[tuple[str, str]]):
    failed = set(client.upsert_many(index, dict(batch)) or [])
    for doc_id, doc in batch:
        if doc_id in failed:
            yield (doc_id, doc)


def publish_results(df: DataFrame, client_factory: Callable[[], object], batch_size: int = 100) -> None:
    """Push each row as JSON to a live channel with ``client.send(text)``."""
    msgs = as_message(df).select("value")

    def write_partition(rows: Iterable) -> None:
        client = client_factory()
        for row in rows:
            client.send(row["value"])
        close = getattr(client, "close", None)
        if close:
            close()

    msgs.foreachPartition(write_partition)


def write_jdbc(df: DataFrame, url: str, table: str, exclude: Iterable[str] = (), batch_size: int = 1000,
               properties: dict[str, str] | None = None, mode: str = "append") -> None:
    """Batched inserts into a JDBC table, in column order, leaving out transient columns."""
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    df.drop(*exclude).write.jdbc(url, table, mode=mode, properties=props)


def read_jdbc(spark, url: str, table: str, partition_column: str | None = None, lower: int | None = None,
              upper: int | None = None, num_partitions: int | None = None,
              properties: dict[str, str] | None = None) -> DataFrame:
    """Parallel JDBC scan; filters applied to the result are pushed into the query."""
    props = dict(properties or {})
    if partition_column:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower, upperBound=upper,
                               numPartitions=num_partitions, properties=props)
    return spark.read.jdbc(url, table, properties=props)


def write_messages(df: DataFrame, topic: str, key: str | None = None, servers: str | None = None) -> None:
    """Publish rows as JSON messages (keyed for idempotent consumers)."""
    write_topic(as_message(df, key), topic, servers)
