"""Raw input tables of the shop's event analytics.

Each table is one Parquet dataset ``<data_dir>/<name>.parquet``.  Readers only
name the table; Spark prunes columns and pushes filters into the scan, so a job
that needs two columns reads two columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Fixed positional layouts of the delimited (headerless, unquoted) event files.
BEHAVIOR_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("category_id", T.IntegerType()),
    T.StructField("behavior", T.StringType()),
    T.StructField("ts", T.LongType()),
])
AD_CLICK_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("ad_id", T.LongType()),
    T.StructField("province", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("ts", T.LongType()),
])
LOGIN_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("ip", T.StringType()),
    T.StructField("login_state", T.StringType()),
    T.StructField("ts", T.LongType()),
])
ORDER_EVENT_SCHEMA = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("tx_id", T.StringType()),
    T.StructField("ts", T.LongType()),
])
RECEIPT_SCHEMA = T.StructType([
    T.StructField("tx_id", T.StringType()),
    T.StructField("pay_channel", T.StringType()),
    T.StructField("ts", T.LongType()),
])
MARKETING_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("behavior", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("ts", T.LongType()),
])
SENSOR_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("ts", T.LongType()),
    T.StructField("temperature", T.DoubleType()),
])

SCHEMAS = {
    "behavior_log": BEHAVIOR_SCHEMA,
    "ad_click_log": AD_CLICK_SCHEMA,
    "login_log": LOGIN_SCHEMA,
    "order_log": ORDER_EVENT_SCHEMA,
    "receipt_log": RECEIPT_SCHEMA,
    "marketing_log": MARKETING_SCHEMA,
    "sensor_reading": SENSOR_SCHEMA,
}


# Stored layouts of the input tables.  Declaring them spares Spark from
# reading file footers to infer a schema every time a job is planned.
TABLE_SCHEMAS = {
    "behavior_log": "user_id BIGINT, item_id BIGINT, category_id INT, behavior STRING, ts BIGINT",
    "ad_click_log": "user_id BIGINT, ad_id BIGINT, province STRING, city STRING, ts BIGINT",
    "login_log": "user_id BIGINT, ip STRING, login_state STRING, ts BIGINT",
    "order_log": "order_id BIGINT, event_type STRING, tx_id STRING, ts BIGINT",
    "receipt_log": "tx_id STRING, pay_channel STRING, ts BIGINT",
    "marketing_log": "user_id BIGINT, behavior STRING, channel STRING, ts BIGINT",
    "sensor_reading": "id STRING, ts BIGINT, temperature DOUBLE, ingest_ts TIMESTAMP",
    "access_log": "ingest_ts TIMESTAMP, line STRING",
    "app_log": "ingest_ts TIMESTAMP, value STRING",
    "db_binlog": "ingest_ts TIMESTAMP, value STRING",
    "table_process": ("source_table STRING, operate_type STRING, sink_type STRING, sink_table STRING, "
                      "sink_columns STRING, sink_pk STRING, sink_extend STRING"),
    "url_control": "control_id BIGINT, ts BIGINT, url STRING",
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table of ``data_dir`` by name (declared layout when known)."""
    reader = spark.read
    if name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of one input table in the order of their times, all at once or a few per micro-batch."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    # The pattern lets a stream read the table whether it is one file or a folder of files.
    return reader.parquet(f"{table_path(data_dir, name)}*")


def computed_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add costly columns, such as parsed text, that are computed once per row.

    Filters on a column added by ``withColumn`` compute it again, even before
    an earlier shuffle; they stay behind a generated one.
    """
    return df.select("*", F.inline(F.array(F.struct(*[column.alias(name) for name, column in columns.items()]))))
