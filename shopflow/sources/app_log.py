"""Application log messages (JSON text): parsing, validation, new-visitor repair and routing.

A message is valid when it parses as a JSON object with a string
``common.mid`` and a numeric ``ts`` (epoch milliseconds).  Every other value
is quarantined instead of failing the job.  Parsing is done once, by the JVM
JSON reader (``from_json``), into a fixed schema holding the fields the jobs
read.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.functions.time import event_time
from shopflow.session import subfolder
from shopflow.sources.tables import computed_once, load_table

APP_MESSAGE_SCHEMA = (
    "common struct<mid:string, uid:string, vc:string, ch:string, ar:string, is_new:string,"
    " ba:string, md:string, os:string>,"
    " start map<string,string>,"
    " page struct<page_id:string, last_page_id:string, item:string, item_type:string, during_time:long>,"
    " displays array<struct<display_type:string, item:string, item_type:string, order:long, pos_id:long>>,"
    " ts long"
)


def parse_app_messages(raw: DataFrame, value_col: str = "value") -> DataFrame:
    """Parse raw message text; adds struct ``m`` and boolean ``valid``.

    The types of ``common.mid`` and ``ts`` are read from the text set in an
    array, which text behind the closing brace makes malformed.  A time
    written as a decimal number counts by its whole milliseconds.
    """
    one = F.col("_one")
    raw = computed_once(raw, m=F.from_json(F.col(value_col), APP_MESSAGE_SCHEMA),
                        _one=F.try_parse_json(F.concat(F.lit("["), F.col(value_col), F.lit("]"))))

    def kind(path: str) -> F.Column:
        return F.schema_of_variant(F.try_variant_get(one, path, "variant"))

    numeric = kind("$[0].ts").isin("BIGINT", "DOUBLE", "FLOAT") | kind("$[0].ts").startswith("DECIMAL")
    ts = F.when(numeric, F.try_variant_get(one, "$[0].ts", "bigint"))
    out = raw.withColumns({"_mid": kind("$[0].common.mid"), "_more": kind("$[1]"), "_ts": ts})
    valid = F.coalesce(F.col("m").isNotNull() & (F.col("_mid") == "STRING") & F.col("_more").isNull()
                       & F.col("_ts").isNotNull(), F.lit(False))
    return out.withColumns({"m": F.col("m").withField("ts", F.col("_ts")), "valid": valid}).drop("_one", "_mid", "_more", "_ts")


def quarantined_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine output: raw values that are not valid messages."""
    raw = load_table(spark, data_dir, "app_log")
    return parse_app_messages(raw).filter(~F.col("valid")).select("ingest_ts", "value")


def first_new_days(msgs: DataFrame) -> DataFrame:
    """Per device, the UTC day of its first message marked ``is_new = '1'``."""
    return msgs.filter(F.col("is_new") == "1").groupBy("mid").agg(F.min("day").alias("first_new_day"))


def repair_new_visitor(msgs: DataFrame, first_new: DataFrame | None = None) -> DataFrame:
    """Replace ``is_new`` '1' by '0' outside the day of the device's first '1'.

    The first day a device reported '1' is a per-device minimum (an
    aggregation, combined map-side even for a crawler device), joined back by
    ``mid``; messages marked '0' never set it.  A stream passes the days
    remembered from earlier micro-batches as ``first_new``.
    """
    if first_new is None:
        first_new = first_new_days(msgs)
    fixed = F.when((F.col("is_new") == "1") & (F.col("day") != F.col("first_new_day")), F.lit("0")) \
             .otherwise(F.col("is_new"))
    return (msgs.join(first_new.select("mid", "first_new_day"), "mid", "left")
                .withColumn("is_new", fixed).drop("first_new_day"))


def flatten_messages(parsed: DataFrame) -> DataFrame:
    """Flat columns of valid parsed messages; ``kind`` is ``start`` or ``page``.

    A message whose ``start`` is a non-empty object is a start log; every
    other valid message is a page log.
    """
    m = F.col("m")
    return parsed.filter(F.col("valid")).select(
        m["common"]["mid"].alias("mid"), m["common"]["uid"].alias("uid"), m["common"]["vc"].alias("vc"),
        m["common"]["ch"].alias("ch"), m["common"]["ar"].alias("ar"), m["common"]["is_new"].alias("is_new"),
        m["ts"].alias("ts_ms"), event_time(m["ts"], "ms").alias("ts"),
        F.to_date(event_time(m["ts"], "ms")).alias("day"),
        F.when(F.coalesce(F.size(m["start"]) > 0, F.lit(False)), F.lit("start")).otherwise(F.lit("page")).alias("kind"),
        m["start"].alias("start"),
        m["page"]["page_id"].alias("page_id"), m["page"]["last_page_id"].alias("last_page_id"),
        m["page"]["item"].alias("item"), m["page"]["item_type"].alias("item_type"),
        m["page"]["during_time"].alias("during_time"), m["displays"].alias("displays"))


def clean_messages(raw: DataFrame, cut: bool = False) -> DataFrame:
    """Valid, deduplicated, repaired messages, flattened (a value delivered twice counts once).

    The repair reads the messages twice.  With ``cut`` they are written first,
    so that they are deduplicated and parsed once.
    """
    msgs = flatten_messages(parse_app_messages(raw.select("value").dropDuplicates(["value"])))
    if cut:
        path = subfolder(msgs.sparkSession, f"messages-{uuid4()}")
        msgs.write.parquet(path)
        msgs = msgs.sparkSession.read.schema(msgs.schema).parquet(path)
    return repair_new_visitor(msgs)


def is_entry_page(last_page_col: str = "last_page_id"):
    """A page with no previous page: ``last_page_id`` null, absent or empty."""
    c = F.col(last_page_col)
    return c.isNull() | (c == "")


def page_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean page-log messages of ``app_log``."""
    return clean_messages(load_table(spark, data_dir, "app_log")).filter(F.col("kind") == "page")
