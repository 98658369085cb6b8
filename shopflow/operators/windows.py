"""Event-time windows as plain aggregations.

Windows are ``[start, start + size)`` with ``start`` a multiple of ``slide``
since the epoch; a row belongs to every window holding its time and empty
windows produce nothing.

Sliding windows with a large ``size / slide`` ratio (12 for hourly windows
every five minutes, 720 for hourly windows every five seconds) are evaluated
through *panes*: rows are first counted in tumbling panes of
``gcd(size, slide)`` -- a map-side-combined aggregation that collapses hot keys
before any shuffle -- and only the per-pane partial results are expanded to the
windows that contain the pane.  The expansion therefore multiplies partial
aggregates, not raw rows, which is what keeps a 720-fold overlap affordable.
This holds for additive measures; distinct counts first deduplicate
``(pane, value)`` and then expand.
"""

from __future__ import annotations

from math import gcd

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.functions.time import MICROS_PER_SECOND, floor_div, micros


def _us(seconds: float) -> int:
    return int(round(seconds * MICROS_PER_SECOND))


def pane_width(size_s: float, slide_s: float) -> int:
    """Width in microseconds of the largest pane that tiles every window."""
    return gcd(_us(size_s), _us(slide_s))


def with_pane(df: DataFrame, ts_col: str, size_s: float, slide_s: float,
              name: str = "_pane") -> DataFrame:
    """Add the index of the pane holding each row's time."""
    return df.withColumn(name, floor_div(micros(F.col(ts_col)), pane_width(size_s, slide_s)))


def expand_panes(df: DataFrame, size_s: float, slide_s: float, pane_col: str = "_pane",
                 first_window_offset: Column | None = None) -> DataFrame:
    """Replace the pane column by ``_j``, the index of each window holding the pane.

    A pane ``[p, p + w)`` lies in window ``[j * slide, j * slide + size)`` for
    ``j`` from ``ceil((p + w - size) / slide)`` to ``floor(p / slide)``.
    ``first_window_offset`` (an int column, default 0) skips that many of the
    earliest windows, for rows that are too late for them.  Aggregating on the
    single long ``_j`` is cheaper than on two timestamps; ``with_bounds`` adds
    them afterwards.
    """
    j_lo, j_hi = _windows_holding(size_s, slide_s, pane_col, first_window_offset)
    # a row too late for every window gets an empty list, never a reversed range
    j_seq = F.sequence(j_lo, j_hi) if first_window_offset is None else F.when(j_lo <= j_hi, F.sequence(j_lo, j_hi)).otherwise(
        F.array().cast("array<long>"))
    return df.withColumn("_j", F.explode(j_seq)).drop(pane_col)


def _windows_holding(size_s: float, slide_s: float, pane_col: str, first_window_offset: Column | None) -> tuple[Column, Column]:
    """Index of the first and of the last window that hold a pane."""
    w = pane_width(size_s, slide_s)
    size, slide = _us(size_s), _us(slide_s)
    p = F.col(pane_col) * F.lit(w)
    j_lo = -floor_div(F.lit(size) - w - p, slide)  # ceil((p + w - size) / slide)
    return j_lo if first_window_offset is None else j_lo + first_window_offset, floor_div(p, slide)


#: Windows that are counted in one place, as a multiple of those that hold one pane.
BLOCK = 4


def _counts_in_tasks(panes: DataFrame, keys: list[str], size_s: float, slide_s: float, count_name: str, tasks: int,
                     first_window_offset: Column | None) -> DataFrame:
    """Window sums over so many tasks.

    Panes are small until they are copied into their windows, so a task that
    was sized by its panes could not hold the copies.  Here panes go to the task
    of their key and block of windows, and the copies never leave it.
    """
    block = BLOCK * -(-_us(size_s) // _us(slide_s))
    first, last = _windows_holding(size_s, slide_s, "_pane", first_window_offset)
    held = panes.select(*keys, "_c", first.alias("_first"), last.alias("_last")).filter("_first <= _last")
    dealt = (held.withColumn("_blk", F.explode(F.sequence(floor_div(F.col("_first"), block), floor_div(F.col("_last"), block))))
                 .repartition(tasks, *keys, "_blk"))
    start = F.col("_blk") * block
    copies = dealt.select(*keys, "_blk", "_c", F.explode(F.sequence(
        F.greatest("_first", start), F.least("_last", start + (block - 1)))).alias("_j"))
    return copies.groupBy(*keys, "_blk", "_j").agg(F.sum("_c").alias(count_name)).drop("_blk")


def with_bounds(df: DataFrame, size_s: float, slide_s: float, index_col: str = "_j") -> DataFrame:
    """Turn a window index into ``window_start``/``window_end`` columns."""
    size, slide = _us(size_s), _us(slide_s)
    start_us = F.col(index_col) * F.lit(slide)
    return (df.withColumn("window_start", F.timestamp_micros(start_us))
              .withColumn("window_end", F.timestamp_micros(start_us + F.lit(size)))
              .drop(index_col))


# From this many windows per pane on, window sums are computed from range sums
# over panes instead of copying every pane into each of its windows.
RANGE_SUM_MIN_OVERLAP = 32


def _range_sums(panes: DataFrame, keys: list[str], windows_per_pane: int, count_name: str) -> DataFrame:
    """Window sums from per-pane sums when the slide equals the pane.

    Window ``j`` covers panes ``j .. j + m - 1``.  Each non-empty pane ``p``
    names the windows it opens, ``max(p - m + 1, previous pane + 1) .. p``, so
    the non-empty windows are listed exactly once (the output size).  Each
    window's sum is then a range-frame sum over panes, partitioned by key and
    by blocks of ``m`` windows; a pane also joins the block before its own, so
    every frame is complete inside one block.  Work grows with the output,
    not with output times overlap, and a busy key is split into blocks.
    """
    from shopflow.operators.sequence import neighbours

    m = windows_per_pane
    prev = neighbours(panes, keys, ["_pane"], F.floor(F.col("_pane") / F.lit(m)).cast("long"), ["_pane"], n=1)
    # greatest() skips nulls: a key's first pane opens all of its m windows
    first = F.greatest(F.col("_pane") - F.lit(m - 1), F.col("prev1__pane") + 1)
    opened = prev.select(*keys, F.explode(F.sequence(first, F.col("_pane"))).alias("_idx"),
                         F.lit(0).cast("long").alias("_c"), F.lit(True).alias("_is_window"))
    own_block = F.floor(F.col("_pane") / F.lit(m)).cast("long")
    pane_rows = panes.select(*keys, F.col("_pane").alias("_idx"), "_c", F.lit(False).alias("_is_window"),
                             F.explode(F.array(own_block, own_block - 1)).alias("_blk"))
    rows = opened.withColumn("_blk", F.floor(F.col("_idx") / F.lit(m)).cast("long")).unionByName(pane_rows)
    frame = Window.partitionBy(*keys, "_blk").orderBy("_idx").rangeBetween(0, m - 1)
    summed = rows.withColumn(count_name, F.sum("_c").over(frame))
    return summed.filter(F.col("_is_window")).select(*keys, F.col("_idx").alias("_j"), count_name)


def sliding_count(df: DataFrame, ts_col: str, keys: list[str], size_s: float,
                  slide_s: float, count_name: str = "cnt", weight: Column | None = None,
                  skip_col: str | None = None, tasks: int | None = None) -> DataFrame:
    """Rows per window and key, for tumbling (slide == size) or sliding windows.

    ``weight`` counts each row that many times.  ``skip_col`` (int) is the
    number of a row's earliest windows it must not be counted in, for rows
    that arrived too late for them.  ``tasks`` spreads the copies of panes in
    sliding windows over so many tasks.
    """
    measure = F.count(F.lit(1)) if weight is None else F.sum(weight)
    extra = [skip_col] if skip_col else []
    panes = (with_pane(df, ts_col, size_s, slide_s)
             .groupBy("_pane", *keys, *extra).agg(measure.alias("_c")))
    if tasks:
        offset = F.col(skip_col) if skip_col else None
        return with_bounds(_counts_in_tasks(panes, keys, size_s, slide_s, count_name, tasks, offset), size_s, slide_s)
    if skip_col:
        expanded = expand_panes(panes, size_s, slide_s, first_window_offset=F.col(skip_col))
        summed = expanded.groupBy(*keys, "_j").agg(F.sum("_c").alias(count_name))
        return with_bounds(summed, size_s, slide_s)
    if _us(size_s) == _us(slide_s):
        w = pane_width(size_s, slide_s)
        return (panes.withColumn("window_start", F.timestamp_micros(F.col("_pane") * F.lit(w)))
                     .withColumn("window_end", F.timestamp_micros((F.col("_pane") + 1) * F.lit(w)))
                     .select(*keys, "window_start", "window_end", F.col("_c").alias(count_name)))
    per_pane = _us(size_s) // pane_width(size_s, slide_s)
    if pane_width(size_s, slide_s) == _us(slide_s) and per_pane >= RANGE_SUM_MIN_OVERLAP:
        return with_bounds(_range_sums(panes, keys, per_pane, count_name), size_s, slide_s)
    expanded = expand_panes(panes, size_s, slide_s)
    summed = expanded.groupBy(*keys, "_j").agg(F.sum("_c").alias(count_name))
    return with_bounds(summed, size_s, slide_s)


def tumbling(df: DataFrame, ts_col: str, size_s: float) -> DataFrame:
    """Add ``window_start``/``window_end`` of the tumbling window holding each row."""
    w = _us(size_s)
    idx = floor_div(micros(F.col(ts_col)), w)
    return (df.withColumn("window_start", F.timestamp_micros(idx * F.lit(w)))
              .withColumn("window_end", F.timestamp_micros((idx + 1) * F.lit(w))))


def sliding_distinct(df: DataFrame, ts_col: str, value_col: str, keys: list[str],
                     size_s: float, slide_s: float, count_name: str = "uv") -> DataFrame:
    """Distinct non-null ``value_col`` per window and key (exact), via deduplicated panes."""
    panes = (with_pane(df, ts_col, size_s, slide_s).filter(F.col(value_col).isNotNull())
             .select("_pane", *keys, value_col).distinct())
    if _us(size_s) == _us(slide_s):
        w = pane_width(size_s, slide_s)
        counted = panes.groupBy("_pane", *keys).agg(F.count(F.lit(1)).alias(count_name))
        return (counted.withColumn("window_start", F.timestamp_micros(F.col("_pane") * F.lit(w)))
                       .withColumn("window_end", F.timestamp_micros((F.col("_pane") + 1) * F.lit(w)))
                       .drop("_pane"))
    expanded = expand_panes(panes, size_s, slide_s)
    counted = (expanded.select(*keys, "_j", value_col).distinct()
                       .groupBy(*keys, "_j").agg(F.count(F.lit(1)).alias(count_name)))
    return with_bounds(counted, size_s, slide_s)


#: Windows whose membership is kept in one number.
WINDOW_BITS = 60


def sliding_count_and_distinct(df: DataFrame, ts_col: str, value_col: str,
                               size_s: float, slide_s: float) -> DataFrame:
    """Row count ``pv`` and distinct ``value_col`` count ``uv`` per window.

    A value's windows are kept as bits, one number per value and ``WINDOW_BITS``
    successive windows, so a value is not copied into each window that it is in.
    Only counts per window leave that step.
    """
    pv = expand_panes(with_pane(df, ts_col, size_s, slide_s).groupBy("_pane").agg(F.count(F.lit(1)).alias("pv")), size_s, slide_s)
    w, size, slide = pane_width(size_s, slide_s), _us(size_s), _us(slide_s)
    start = F.col("_pane") * F.lit(w)
    spans = (with_pane(df.filter(F.col(value_col).isNotNull()), ts_col, size_s, slide_s)
             .select(value_col, floor_div(start, slide).alias("_last"), (-floor_div(F.lit(size) - w - start, slide)).alias("_first")))
    blocks = spans.withColumn("_blk", F.explode(F.sequence(floor_div(F.col("_first"), WINDOW_BITS), floor_div(F.col("_last"), WINDOW_BITS))))
    low = F.greatest(F.col("_first") - F.col("_blk") * WINDOW_BITS, F.lit(0))
    high = F.least(F.col("_last") - F.col("_blk") * WINDOW_BITS, F.lit(WINDOW_BITS - 1))
    bits = F.expr("shiftleft(1L, CAST(_high + 1 AS INT)) - shiftleft(1L, CAST(_low AS INT))")
    held = (blocks.withColumn("_low", low).withColumn("_high", high)
                  .groupBy(value_col, "_blk").agg(F.bit_or(bits).alias("_bits")))
    places = F.filter(F.sequence(F.lit(0), F.lit(WINDOW_BITS - 1)), lambda i: F.getbit("_bits", i) == 1)
    uv = (held.groupBy("_blk", "_bits").agg(F.count(F.lit(1)).alias("uv"))
              .select("_blk", "uv", F.explode(places).alias("_place"))
              .select((F.col("_blk") * WINDOW_BITS + F.col("_place")).alias("_j"), "uv"))
    board = (pv.unionByName(uv, allowMissingColumns=True).groupBy("_j")
               .agg(F.sum("pv").alias("pv"), F.coalesce(F.sum("uv"), F.lit(0)).alias("uv")))
    return with_bounds(board, size_s, slide_s)
