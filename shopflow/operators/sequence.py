"""Ordered per-key scans that stay parallel when one key is huge.

Pattern detectors and running aggregates look at a key's events in time
order.  A plain ``Window.partitionBy(key)`` sends all rows of a key to one
task, so a single hot sensor, crawler device or bot user would serialise the
job.  The helpers here split every key's timeline into time buckets and work
in two levels:

* the heavy work runs per ``(key, bucket)`` -- many small, bounded groups;
* only a tiny summary per bucket (its last ``n`` rows, or its totals) is
  scanned per key, and the result is joined back on ``(key, bucket)``.

The join reuses the ``(key, bucket)`` hash partitioning of the bucket-level
window, so the raw rows are shuffled once.  The per-key summary has one entry
per non-empty bucket, which is bounded by the covered time span, not by the
data volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopflow.functions.time import MICROS_PER_SECOND
from shopflow.session import materialize


def time_bucket(ts_col, width_seconds: float) -> Column:
    """Bucket id of a TIMESTAMP column: epoch-aligned buckets of ``width_seconds``."""
    width_us = int(round(width_seconds * MICROS_PER_SECOND))
    c = F.col(ts_col) if isinstance(ts_col, str) else ts_col
    return F.floor(F.unix_micros(c) / F.lit(width_us)).cast("long")


def _keyed(df: DataFrame, keys: list[str]) -> tuple[DataFrame, list[str]]:
    """Null-safe key columns: each key as a null flag plus its value with nulls replaced.

    Windows and joins below use these instead of the raw keys, so a null key
    is a key like any other, while the joins stay plain equi-joins on
    primitive columns that reuse the window's hash partitioning.
    """
    cols = []
    for i, k in enumerate(keys):
        dtype = df.schema[k].dataType
        if isinstance(dtype, T.StringType):
            filler = F.lit("")
        elif isinstance(dtype, T.NumericType):
            filler = F.lit(0).cast(dtype)
        else:
            df = df.withColumn(f"_ks{i}", F.col(k).cast("string"))
            k, filler = f"_ks{i}", F.lit("")
        df = df.withColumns({f"_kn{i}": F.col(k).isNull(), f"_kv{i}": F.coalesce(F.col(k), filler)})
        cols += [f"_kn{i}", f"_kv{i}"]
    return df, cols


def _unkeyed(df: DataFrame, kc: list[str]) -> DataFrame:
    return df.drop(*kc, *[c for c in df.columns if c.startswith("_ks")])


def _ordering(order_cols: list[str], ascending: bool) -> list[Column]:
    return [F.col(c).asc_nulls_first() if ascending else F.col(c).desc_nulls_last()
            for c in order_cols]


def neighbours(df: DataFrame, keys: list[str], order_cols: list[str], bucket: Column,
               cols: list[str], n: int = 1, direction: str = "prev",
               prefix: str | None = None, cut: bool = False) -> DataFrame:
    """Add the values of the ``n`` previous (or next) rows of the same key.

    ``order_cols`` must give a total order per key, and ``bucket`` must never
    decrease along it (a time bucket of its first column).  New columns are
    ``{prefix}{i}_{col}`` for ``i`` in ``1..n``; ``prefix`` defaults to
    ``direction``.  Values are null where no such row exists.  With ``cut``
    the input is materialised first, so its plan runs once although both the
    rows and their bucket tails read it.
    """
    if cut:
        df = materialize(df)
    asc = direction == "prev"
    prefix = prefix or direction
    d, kc = _keyed(df.withColumn("_b", bucket), keys)
    w = Window.partitionBy(*kc, "_b").orderBy(*_ordering(order_cols, asc))
    lags = {f"_in{i}_{c}": F.lag(F.col(c), i).over(w) for i in range(1, n + 1) for c in cols}
    d = d.withColumns({"_rn": F.row_number().over(w),
                       "_size": F.count(F.lit(1)).over(Window.partitionBy(*kc, "_b")), **lags})

    # The last n rows of each bucket in scan order carry context forward.
    tails = (d.filter(F.col("_size") - F.col("_rn") < n)
              .select(*kc, "_b", "_rn", *order_cols, *cols))
    bucket_order = F.col("_b").asc() if asc else F.col("_b").desc()
    wt = Window.partitionBy(*kc).orderBy(bucket_order, *_ordering(order_cols, asc))
    ctx = (tails.withColumns({"_ctx": F.collect_list(F.struct(*cols)).over(wt.rowsBetween(-(n - 1), 0)),
                              "_next_b": F.lead("_b").over(wt)})
                .filter(F.col("_next_b").isNotNull() & (F.col("_next_b") != F.col("_b")))
                .select(*kc, F.col("_next_b").alias("_b"), "_ctx"))

    out = d.join(ctx, [*kc, "_b"], "left")
    values = {}
    for i in range(1, n + 1):
        for c in cols:
            from_ctx = F.try_element_at(F.col("_ctx"), F.col("_rn") - F.lit(i) - F.lit(1)).getField(c)
            values[f"{prefix}{i}_{c}"] = F.when(F.col("_rn") > i, F.col(f"_in{i}_{c}")).otherwise(from_ctx)
    out = out.withColumns(values)
    drop = ["_b", "_rn", "_size", "_ctx"] + [f"_in{i}_{c}" for i in range(1, n + 1) for c in cols]
    return _unkeyed(out.drop(*drop), kc)


_COMBINE = {
    "sum": lambda before, here: F.coalesce(before, F.lit(0)) + F.coalesce(here, F.lit(0)),
    "max": lambda before, here: F.greatest(before, here),
    "min": lambda before, here: F.least(before, here),
}
_AGG = {"sum": F.sum, "max": F.max, "min": F.min}


def prefix_aggregate(df: DataFrame, keys: list[str], order_col: str, bucket: Column,
                     measures: dict[str, tuple[str, Column]], strict: bool = False,
                     cut: bool = False, spread: int = 3600) -> DataFrame:
    """Running aggregates per key over a numeric ``order_col``.

    ``measures`` maps an output name to ``(kind, column)`` with kind ``sum``,
    ``max`` or ``min``.  Rows with equal ``order_col`` enter together (a range
    frame).  With ``strict=True`` a row sees only rows strictly before it.
    ``bucket`` must never decrease as ``order_col`` grows.  With ``cut`` the
    input is materialised first (see ``neighbours``).

    Without keys one task would scan the totals of all buckets; they are
    summed up again over ``spread`` buckets each, so that task sees one row for
    each of those (0: no second level).
    """
    if cut:
        df = materialize(df)
    d, kc = _keyed(df.withColumn("_b", bucket), keys)
    d = d.withColumns({f"_v_{name}": col for name, (_, col) in measures.items()})

    totals = d.groupBy(*kc, "_b").agg(
        *[_AGG[kind](f"_v_{name}").alias(f"_t_{name}") for name, (kind, _) in measures.items()])
    if keys or not spread:
        before = Window.partitionBy(*kc).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
        offsets = totals.select(*kc, "_b", *[
            _AGG[kind](f"_t_{name}").over(before).alias(f"_o_{name}") for name, (kind, _) in measures.items()])
    else:
        offsets = prefix_aggregate(
            totals.withColumnRenamed("_b", "_at"), [], "_at", F.floor(F.col("_at") / spread).cast("long"),
            {f"_o_{name}": (kind, F.col(f"_t_{name}")) for name, (kind, _) in measures.items()}, strict=True, spread=0,
        ).select(F.col("_at").alias("_b"), *[f"_o_{name}" for name in measures])

    end = -1 if strict else 0
    within = (Window.partitionBy(*kc, "_b").orderBy(F.col(order_col))
              .rangeBetween(Window.unboundedPreceding, end))
    d = d.select("*", *[_AGG[kind](f"_v_{name}").over(within).alias(f"_w_{name}")
                        for name, (kind, _) in measures.items()])
    out = d.join(offsets, [*kc, "_b"], "left").withColumns(
        {name: _COMBINE[kind](F.col(f"_o_{name}"), F.col(f"_w_{name}")) for name, (kind, _) in measures.items()})
    drop = ["_b"] + [f"_{p}_{name}" for name in measures for p in ("v", "o", "w")]
    return _unkeyed(out.drop(*drop), kc)


def positions(df: DataFrame, keys: list[str], order_cols: list[str], bucket: Column,
              name: str = "k", cut: bool = False) -> DataFrame:
    """Number each key's rows 1, 2, 3, ... in ``order_cols`` order.

    Rows are numbered inside their ``(key, bucket)`` and shifted by the row
    count of the key's earlier buckets.  Rows equal in every order column get
    consecutive numbers in an unspecified order.  With ``cut`` the input is
    materialised first (see ``neighbours``).
    """
    if cut:
        df = materialize(df)
    d, kc = _keyed(df.withColumn("_b", bucket), keys)
    w = Window.partitionBy(*kc, "_b").orderBy(*_ordering(order_cols, True))
    d = d.withColumn("_rn", F.row_number().over(w))
    sizes = d.groupBy(*kc, "_b").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*kc).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*kc, "_b", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    out = (d.join(offsets, [*kc, "_b"], "left")
             .withColumn(name, (F.col("_off") + F.col("_rn")).cast("long"))
             .drop("_b", "_rn", "_off"))
    return _unkeyed(out, kc)
