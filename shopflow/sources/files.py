"""Readers for raw event files: text lines, headerless delimited records, JSON events.

Delimited event files have no header and no quoting, and fields are read by
position into a fixed schema.  A line that does not fit the schema (wrong
field count or a value that does not convert) goes to a rejects output
instead of failing the job; ``strict=True`` fails instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopflow.functions.time import event_time


def read_lines(spark: SparkSession, path: str, streaming: bool = False) -> DataFrame:
    """One row per text line, in column ``value``."""
    return (spark.readStream if streaming else spark.read).text(path)


def parse_delimited(lines: DataFrame, schema: T.StructType, sep: str = ",",
                    value_col: str = "value") -> DataFrame:
    """Split each line by position into ``schema``; add ``valid`` (field count and types fit).

    Conversions use ``try_cast``, so a bad value makes the line invalid rather
    than failing the job.
    """
    parts = F.split(F.col(value_col), _regex_literal(sep), -1)
    # an empty field is a missing value, as in Spark's CSV reader
    fields = [F.nullif(F.get(parts, i), F.lit("")).try_cast(f.dataType).alias(f.name)
              for i, f in enumerate(schema.fields)]
    converted_ok = F.lit(True)
    for i, f in enumerate(schema.fields):
        raw = F.get(parts, i)
        converted_ok = converted_ok & (raw.isNull() | (raw == "") | raw.try_cast(f.dataType).isNotNull())
    valid = (F.size(parts) == len(schema.fields)) & converted_ok
    return lines.select("*", *fields, F.coalesce(valid, F.lit(False)).alias("valid"))


def _regex_literal(sep: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?()[]{}|\\" else ch for ch in sep)


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",",
                   strict: bool = False) -> tuple[DataFrame, DataFrame]:
    """Typed records and rejected raw lines of a headerless delimited file.

    With ``strict=True`` the reader fails on the first bad line instead.
    """
    if strict:
        records = spark.read.schema(schema).option("sep", sep).option("mode", "FAILFAST").csv(path)
        return records, spark.createDataFrame([], "value string")
    parsed = parse_delimited(read_lines(spark, path), schema, sep)
    records = parsed.filter(F.col("valid")).select(*[f.name for f in schema.fields])
    rejects = parsed.filter(~F.col("valid")).select("value")
    return records, rejects


def read_json_events(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """JSON event files with an explicit schema (no inference); unparseable lines give null fields."""
    return spark.read.schema(schema).option("mode", "PERMISSIVE").json(path)


def register_event_view(df: DataFrame, name: str, time_expr, delay: str = "3 seconds",
                        renames: dict[str, str] | None = None) -> str:
    """Expose events to SQL as view ``name`` with a computed ``row_time`` and a watermark.

    ``time_expr`` is a column (or the name of an epoch-seconds column).
    """
    renames = renames or {}
    t = event_time(time_expr) if isinstance(time_expr, str) else time_expr
    view = df.select(*[F.col(c).alias(renames.get(c, c)) for c in df.columns], t.alias("row_time"))
    view.withWatermark("row_time", delay).createOrReplaceTempView(name)
    return name


def classify(col, cases: dict[str, str], default: str, case_insensitive: bool = True):
    """Map values to labels (``white`` -> ``"1"``, anything else ``"2"`` in the original use)."""
    c = F.lower(F.col(col)) if case_insensitive else F.col(col)
    expr = None
    for value, label in cases.items():
        key = value.lower() if case_insensitive else value
        expr = F.when(c == key, F.lit(label)) if expr is None else expr.when(c == key, F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))
