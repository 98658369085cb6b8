"""Database change feed: normalisation, table snapshots and rule-based routing.

Raw messages are change envelopes ``{before, after, source: {db, table, pos},
op, ts_ms}``.  They are flattened into uniform change records
``(database, table, type, data, ts, pos)`` where ``data`` is the row image as
``map<string,string>``: strings unquoted, numbers as written, JSON null as a
null value.  Row images stay maps until a job reads typed columns from them,
so one normalised feed serves every source table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.functions.time import event_time
from shopflow.sources.tables import computed_once, load_table

CHANGE_SCHEMA = ("before map<string,string>, after map<string,string>,"
                 " source struct<db:string, table:string, file:string, pos:long>,"
                 " op string, ts_ms long")


def field(name: str, data_col: str = "data") -> F.Column:
    """One field of a row image (null when absent)."""
    return F.try_element_at(F.col(data_col), F.lit(name))


IMAGES_SCHEMA = "before map<string,string>, after map<string,string>"

# A bare number with a point, an exponent or over 17 digits: parsing would write it another way.
REWRITTEN_NUMBER = r"""[:,\[]\s*-?[0-9]+([.eE]|[0-9]{17})"""
# Everything up to the next number outside quotes, then that number.
BARE_NUMBER = r"""\G((?:[^"0-9\-]++|"(?:[^"\\]++|\\.)*+")*+)(-?[0-9][0-9.eE+\-]*+)"""


def _as_written(c: F.Column, quoted: F.Column) -> F.Column:
    """The parsed envelope ``c`` with the numbers of both row images as ``quoted`` has them; nested objects and lists keep their own text."""
    def as_written(image: str) -> F.Column:
        return F.map_zip_with(c[image], quoted[image], lambda k, plain, written: F.when(
            plain.startswith("{") | plain.startswith("["), plain).otherwise(written))

    exact = c.withField("before", as_written("before")).withField("after", as_written("after"))
    return F.when(quoted.isNotNull(), exact).otherwise(c)


def parse_changes(raw: DataFrame, value_col: str = "value") -> DataFrame:
    """Add the parsed envelope ``c`` and ``valid`` (op, source.db and source.table present).

    Where parsing would rewrite a number, the images are read once more from
    the text with its bare numbers in quotes.
    """
    value = F.col(value_col)
    quoted = F.from_json(F.regexp_replace(value, BARE_NUMBER, '$1"$2"'), IMAGES_SCHEMA)
    raw = computed_once(raw, c=F.from_json(value, CHANGE_SCHEMA), _quoted=F.when(value.rlike(REWRITTEN_NUMBER), quoted))
    c = F.col("c")
    valid = F.coalesce(c.isNotNull() & c["op"].isNotNull() & c["source"]["db"].isNotNull()
                       & c["source"]["table"].isNotNull(), F.lit(False))
    return raw.withColumns({"valid": valid, "c": _as_written(c, F.col("_quoted"))}).drop("_quoted")


def change_type(op) -> F.Column:
    """Operation lower-cased; ``create`` and ``bootstrap-insert`` become ``insert``."""
    low = F.lower(op)
    return F.when(low.isin("create", "bootstrap-insert"), F.lit("insert")).otherwise(low)


def normalize_changes(raw: DataFrame) -> DataFrame:
    """Valid, deduplicated change records; changes with an empty table or image are dropped.

    ``data`` is the after image, or the before image for a delete.
    """
    parsed = parse_changes(raw.select("value").dropDuplicates(["value"])).filter(F.col("valid"))
    c = F.col("c")
    typ = change_type(c["op"])
    data = F.when(typ == "delete", c["before"]).otherwise(c["after"])
    out = parsed.select(c["source"]["db"].alias("database"), c["source"]["table"].alias("table"),
                        typ.alias("type"), data.alias("data"), event_time(c["ts_ms"], "ms").alias("ts"),
                        c["source"]["pos"].alias("pos"))
    return out.filter((F.col("table") != "") & F.col("data").isNotNull() & (F.size("data") > 0))


def cdc_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uniform change records from the raw change feed ``db_binlog``."""
    return normalize_changes(load_table(spark, data_dir, "db_binlog"))


def quarantined_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine output: change messages that cannot be parsed."""
    raw = load_table(spark, data_dir, "db_binlog")
    return parse_changes(raw).filter(~F.col("valid")).select("ingest_ts", "value")


def snapshot(changes: DataFrame) -> DataFrame:
    """Current row per (table, id): the change with the largest pos, unless it is a delete.

    A per-key aggregation (``max_by``), so it is combined map-side and needs no
    sort of the feed.  Changes whose ``id`` is missing or not an integer are
    ignored.
    """
    keyed = (changes.withColumn("id", field("id").try_cast("bigint"))
                    .filter(F.col("id").isNotNull()))
    latest = (keyed.groupBy("table", "id")
                   .agg(F.max_by(F.struct("data", "type", "pos", "ts"), F.col("pos")).alias("r")))
    return (latest.select("table", "id", "r.data", "r.type", "r.pos", "r.ts")
                  .filter(F.col("type") != "delete"))


def current_table(changes: DataFrame, table: str) -> DataFrame:
    """Current rows (``id`` plus ``data`` map) of one source table."""
    keyed = (changes.filter(F.col("table") == table)
                    .withColumn("id", field("id").try_cast("bigint"))
                    .filter(F.col("id").isNotNull()))
    latest = keyed.groupBy("id").agg(F.max_by(F.struct("data", "type"), F.col("pos")).alias("r"))
    return latest.filter(F.col("r.type") != "delete").select("id", F.col("r.data").alias("data"))


def load_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routing rules, one per (source_table, operate_type)."""
    return load_table(spark, data_dir, "table_process").dropDuplicates(["source_table", "operate_type"])


def route(changes: DataFrame, rules: DataFrame) -> DataFrame:
    """Attach each change's rule, keep only its configured columns; drop unroutable changes.

    Only ``kafka`` (fact) and ``hbase`` (dimension) sinks are routed.  The
    rules are joined rather than broadcast by hint: adaptive execution
    broadcasts them when they are measured small, which they normally are.
    """
    r = (rules.filter(F.col("sink_type").isin("kafka", "hbase"))
              .select(F.col("source_table").alias("_st"), F.col("operate_type").alias("_ot"),
                      "sink_type", "sink_table", "sink_columns", "sink_pk"))
    j = changes.join(r, (changes["table"] == r["_st"]) & (changes["type"] == r["_ot"]), "inner")
    cols = F.split(F.col("sink_columns"), ",", -1)
    kept = F.map_filter(F.col("data"), lambda k, v: F.array_contains(cols, k))
    return j.select("sink_type", "sink_table", "table", "type", "pos", "ts", kept.alias("data"), "sink_pk")


def dimension_rows(routed: DataFrame) -> DataFrame:
    """Dimension tables from routed changes: upsert by primary key, remove deleted keys."""
    dims = (routed.filter(F.col("sink_type") == "hbase")
                  .withColumn("pk", F.try_element_at(F.col("data"), F.col("sink_pk")))
                  .filter(F.col("pk").isNotNull()))
    latest = dims.groupBy("sink_table", "pk").agg(F.max_by(F.struct("data", "type", "pos"), F.col("pos")).alias("r"))
    return (latest.filter(F.col("r.type") != "delete")
                  .select("sink_table", "pk", F.col("r.data").alias("data"), F.col("r.pos").alias("pos")))
