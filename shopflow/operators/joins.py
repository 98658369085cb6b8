"""Joins of event streams and lookups against dimension tables.

``interval_join`` adds a time bucket to the equi-join keys: the right side
lies in exactly one bucket and each left row is copied to the (at most two)
buckets its time range touches.  A hot key is thus split by time into many
small join groups instead of one task holding all its rows.

Dimension lookups are plain left joins against a table that is unique per
key.  No broadcast hint is given: adaptive execution measures the dimension
at run time and broadcasts it only when it is actually small, and falls back
to a sort-merge join when it is not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopflow.operators.sequence import prefix_aggregate


def _numeric_time(df: DataFrame, col: str) -> tuple[Column, float]:
    """A time column as a number plus its scale to seconds (1 for epoch seconds)."""
    dtype = df.schema[col].dataType
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.unix_micros(F.col(col)), 1_000_000.0
    return F.col(col), 1.0


def interval_join(left: DataFrame, right: DataFrame, keys: list[str], left_ts: str, right_ts: str,
                  lower_s: float, upper_s: float) -> DataFrame:
    """All pairs with equal ``keys`` and ``right_ts - left_ts`` in ``[lower_s, upper_s]``.

    Both bounds are inclusive.  Times may be epoch seconds or timestamps.
    """
    lnum, lscale = _numeric_time(left, left_ts)
    rnum, rscale = _numeric_time(right, right_ts)
    if lscale != rscale:
        raise ValueError("both sides must use the same time representation")
    lo, hi = lower_s * lscale, upper_s * lscale
    width = max(hi - lo, lscale)
    lb = (left.withColumn("_lt", lnum)
              .withColumn("_ib", F.explode(F.sequence(
                  F.floor((F.col("_lt") + F.lit(lo)) / F.lit(width)).cast("long"),
                  F.floor((F.col("_lt") + F.lit(hi)) / F.lit(width)).cast("long")))))
    rb = (right.withColumn("_rt", rnum)
               .withColumn("_ib", F.floor(F.col("_rt") / F.lit(width)).cast("long")))
    gap = rb["_rt"] - lb["_lt"]
    cond = [lb[k] == rb[k] for k in keys] + [lb["_ib"] == rb["_ib"], gap >= F.lit(lo), gap <= F.lit(hi)]
    joined = lb.join(rb, cond, "inner")
    right_cols = [rb[c] for c in right.columns if c not in keys]
    return joined.select(*[lb[c] for c in left.columns], *right_cols)


def enrich(facts: DataFrame, dim: DataFrame, fact_key: str, dim_key: str,
           columns: dict[str, str]) -> DataFrame:
    """Left-join ``dim`` (unique per ``dim_key``) and add ``columns`` (output name -> dim column).

    A null or missing key leaves the added columns null; facts are never
    duplicated or dropped.
    """
    d = dim.select(F.col(dim_key).alias("_dk"), *[F.col(src).alias(out) for out, src in columns.items()])
    out = facts.join(d, facts[fact_key] == d["_dk"], "left").drop("_dk")
    return out


def filter_by_control(events: DataFrame, control: DataFrame, value_col: str, time_col: str,
                      initial: str = "", bucket_s: float = 60.0, tie_col: str | None = None) -> DataFrame:
    """Keep events whose ``value_col`` equals the latest control value sent before them.

    An as-of semi-join on one global control stream: the latest control
    value before each event is a running maximum of ``(time, value)`` over the
    merged timeline, computed with the bucketed running aggregate, so neither
    stream is gathered into one task.  Before any control value arrives the
    current value is ``initial``; after a null control value nothing passes.
    Of control values sent at one time the one with the largest ``tie_col``
    (of ``control``; without it, the largest value) counts.  Both inputs need ``value_col`` and a
    timestamp ``time_col``; control rows at the same time as an event do not
    yet apply to it.
    """
    ev = events.withColumn("_ctl", F.lit(None).cast("struct<t:bigint,tie:bigint,v:string>"))
    tie = F.col(tie_col) if tie_col else F.lit(0)
    ctl_rows = control.select(F.col(time_col), F.struct(F.unix_micros(time_col).alias("t"), tie.cast("long").alias("tie"),
                                                        F.col(value_col).cast("string").alias("v")).alias("_ctl"))
    for c in events.columns:
        if c != time_col:
            ctl_rows = ctl_rows.withColumn(c, F.lit(None).cast(events.schema[c].dataType))
    merged = (ev.withColumn("_is_event", F.lit(True))
                .unionByName(ctl_rows.withColumn("_is_event", F.lit(False)))
                .withColumn("_t", F.unix_micros(time_col)))
    width = int(bucket_s * 1_000_000)
    latest = prefix_aggregate(merged, [], "_t", F.floor(F.col("_t") / width).cast("long"),
                              {"_latest": ("max", F.col("_ctl"))}, strict=True)
    current = F.when(F.col("_latest").isNull(), F.lit(initial)).otherwise(F.col("_latest.v"))
    return (latest.filter(F.col("_is_event") & (F.col(value_col).cast("string") == current))
                  .select(*events.columns))


def merge_wide_rows(a: DataFrame, b: DataFrame, key: str) -> DataFrame:
    """Fill the null fields of each row of ``a`` from the row of ``b`` with the same key.

    ``b`` must be unique per key; rows of ``a`` without a partner pass unchanged.
    """
    bb = b.select(*[F.col(c).alias(f"_b_{c}") for c in b.columns])
    j = a.join(bb, a[key] == bb[f"_b_{key}"], "left")
    cols = [F.coalesce(F.col(c), F.col(f"_b_{c}")).alias(c) if c in b.columns and c != key else F.col(c)
            for c in a.columns]
    return j.select(*cols)
