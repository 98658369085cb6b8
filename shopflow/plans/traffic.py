"""Shop traffic: hot items, page views, visitors and live traffic boards.

Each job reads the ``behavior_log`` table (user behaviour: pv, cart, fav, buy)
from a data folder and returns a DataFrame.  Event time is ``ts`` in epoch
seconds; windows are epoch-aligned and computed through pane pre-aggregation
(see ``shopflow.operators.windows``) so that the heavy hot item collapses in a
map-side combine before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.functions.hashing import bitmap_offset
from shopflow.functions.time import event_time
from shopflow.operators.ranking import contender_counts, contenders_and_tasks, rank_in_window
from shopflow.operators.windows import (sliding_count, sliding_count_and_distinct,
                                        sliding_distinct, tumbling)
from shopflow.session import use_utc
from shopflow.sources.tables import load_table

HOUR = 3600


def page_view_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """pv rows (exact, case-sensitive match) with their event time."""
    return (load_table(spark, data_dir, "behavior_log")
            .filter(F.col("behavior") == "pv")
            .select("user_id", "item_id", event_time("ts").alias("event_ts")))


def hot_items_from(pv: DataFrame, size_s: int = HOUR, slide_s: int = 300, n: int = 5) -> DataFrame:
    """Top ``n`` items per sliding window by view count, ties to the lower item id."""
    ranked = rank_in_window(contender_counts(pv, "event_ts", "item_id", size_s, slide_s, n), "item_id", n=n)
    return ranked.select("window_end", "item_id", "cnt", F.col("row_num").cast("int"))


def hot_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most-viewed items: top five per one-hour window sliding every five minutes."""
    use_utc(spark)
    return hot_items_from(page_view_events(spark, data_dir))


def hot_items_top3(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top three items per one-hour window sliding every five minutes."""
    use_utc(spark)
    return hot_items_from(page_view_events(spark, data_dir), n=3)


# The same ranking in Spark SQL over a registered view with an event-time
# column and watermark.  Views are first counted per five-minute pane; each
# pane count is then added to the twelve hourly windows holding the pane, so
# the raw rows are not copied twelve times as ``window(ts, '1 hour',
# '5 minutes')`` would copy them.
HOT_ITEMS_VIEW_SQL = """
SELECT window_end, item_id, cnt, CAST(row_num AS INT) AS row_num FROM (
  SELECT window_end, item_id, cnt,
         ROW_NUMBER() OVER (PARTITION BY window_end ORDER BY cnt DESC, item_id ASC) AS row_num
  FROM (
    SELECT timestamp_micros((pane - k) * {slide_us} + {size_us}) AS window_end, item_id, SUM(c) AS cnt
    FROM (SELECT {spread} FLOOR(unix_micros(event_ts) / {slide_us}) AS pane, item_id, COUNT(*) AS c
          FROM {view} WHERE behavior = 'pv'
          GROUP BY FLOOR(unix_micros(event_ts) / {slide_us}), item_id)
    LATERAL VIEW explode(sequence(0, {last_k})) panes AS k
    GROUP BY pane - k, item_id))
WHERE row_num <= {n}
"""


def register_behavior_view(spark: SparkSession, data_dir: str, name: str = "user_behavior",
                           delay: str = "3 seconds") -> str:
    """Expose behaviour records to SQL with an event-time column and watermark."""
    events = (load_table(spark, data_dir, "behavior_log")
              .withColumn("event_ts", event_time("ts"))
              .withWatermark("event_ts", delay))
    events.createOrReplaceTempView(name)
    return name


def hot_items_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hot-items ranking answered as SQL over the registered behaviour view."""
    use_utc(spark)
    view = register_behavior_view(spark, data_dir)
    views = spark.sql(f"SELECT item_id, behavior, event_ts FROM {view} WHERE behavior = 'pv'")
    view = f"{view}_contenders"
    found, tasks = contenders_and_tasks(views, "event_ts", "item_id", HOUR, 300, 5)
    found.createOrReplaceTempView(view)
    spread = f"/*+ REPARTITION({tasks}, item_id) */" if tasks else ""
    size_us, slide_us = HOUR * 1_000_000, 300 * 1_000_000
    return spark.sql(HOT_ITEMS_VIEW_SQL.format(view=view, n=5, spread=spread, size_us=size_us, slide_us=slide_us,
                                               last_k=size_us // slide_us - 1))


def page_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """pv events per one-hour tumbling window."""
    use_utc(spark)
    counts = sliding_count(page_view_events(spark, data_dir), "event_ts", [], HOUR, HOUR, "pv")
    return counts.select("window_end", "pv")


def unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct pv users per one-hour tumbling window."""
    use_utc(spark)
    uv = sliding_distinct(page_view_events(spark, data_dir), "event_ts", "user_id", [], HOUR, HOUR)
    return uv.select("window_end", "uv")


def unique_visitors_bitmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly visitors counted as distinct offsets in a 2^29-bit one-hash bitmap.

    Two users whose ids hash to the same offset count once, so the value can
    only undercount.  The distinct offsets are counted exactly from the
    deduplicated ``(hour, offset)`` pairs rather than by materialising a
    64 MiB bitmap per window.
    """
    use_utc(spark)
    # hash each user once per hour, not once per view
    users = tumbling(page_view_events(spark, data_dir), "event_ts", HOUR).select("window_end", "user_id").distinct()
    offsets = users.select("window_end", bitmap_offset(F.col("user_id")).alias("offset")).distinct()
    return offsets.groupBy("window_end").agg(F.count(F.lit(1)).alias("uv"))


def unique_visitors_approx(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Hourly visitors in fixed memory per window (HyperLogLog++, ``rsd`` relative error)."""
    use_utc(spark)
    pv = tumbling(page_view_events(spark, data_dir), "event_ts", HOUR)
    return (pv.groupBy("window_end")
              .agg(F.approx_count_distinct("user_id", rsd).alias("uv")))


def pv_uv_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event count and distinct users of all behaviour over 5 s windows sliding by 1 s."""
    use_utc(spark)
    events = (load_table(spark, data_dir, "behavior_log")
              .select("user_id", event_time("ts").alias("event_ts")))
    board = sliding_count_and_distinct(events, "event_ts", "user_id", 5, 1)
    return board.select("window_start", "window_end", "pv", "uv")


def user_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per user per one-hour tumbling window, any behaviour."""
    use_utc(spark)
    events = (load_table(spark, data_dir, "behavior_log")
              .select("user_id", event_time("ts").alias("event_ts")))
    counts = sliding_count(events, "event_ts", ["user_id"], HOUR, HOUR)
    return counts.select("user_id", "window_start", "window_end", "cnt")


def early_window_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly unique visitors as a running value at every second holding pv rows.

    A user counts from the first second they appear in the window, so the
    running distinct count is a running *sum* of first appearances: reduce to
    each user's first second per window (an aggregation), count new users per
    second, then add up within the hour.  The running sum is partitioned by
    window, and a window holds at most 3600 seconds, so no group grows with the
    data.
    """
    use_utc(spark)
    pv = tumbling(page_view_events(spark, data_dir), "event_ts", HOUR)
    seconds = pv.select("window_end", "event_ts").distinct()
    firsts = (pv.groupBy("window_end", "user_id").agg(F.min("event_ts").alias("event_ts"))
                .groupBy("window_end", "event_ts").agg(F.count(F.lit(1)).alias("new_users")))
    per_second = seconds.join(firsts, ["window_end", "event_ts"], "left").fillna(0, ["new_users"])
    w = (Window.partitionBy("window_end").orderBy("event_ts")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return per_second.select("window_end", F.col("event_ts").alias("ts"),
                             F.sum("new_users").over(w).alias("uv"))


# Plain SQL statements of the same results over the raw tables (standard SQL,
# as run by DuckDB in the tests): windows are spelled out as arithmetic on
# epoch seconds, so they check the pane expansion independently.
HOT_ITEMS_SQL_TEMPLATE = """
WITH pv AS (SELECT item_id, ts FROM behavior_log WHERE behavior = 'pv'),
w AS (SELECT item_id, (CAST(floor(ts / 300) AS BIGINT) - k) * 300 + 3600 AS we
      FROM pv CROSS JOIN range(12) AS r(k)),
c AS (SELECT we, item_id, count(*) AS cnt FROM w GROUP BY we, item_id),
r AS (SELECT we, item_id, cnt,
             row_number() OVER (PARTITION BY we ORDER BY cnt DESC, item_id) AS rn FROM c)
SELECT make_timestamp(we * 1000000) AS window_end, item_id, cnt, CAST(rn AS INTEGER) AS row_num
FROM r WHERE rn <= {n}
"""
HOT_ITEMS_SQL = HOT_ITEMS_SQL_TEMPLATE.format(n=5)
HOT_ITEMS_TOP3_SQL = HOT_ITEMS_SQL_TEMPLATE.format(n=3)

PAGE_VIEWS_SQL = """
SELECT make_timestamp((CAST(floor(ts / 3600) AS BIGINT) + 1) * 3600 * 1000000) AS window_end,
       count(*) AS pv
FROM behavior_log WHERE behavior = 'pv' GROUP BY 1
"""

UNIQUE_VISITORS_SQL = """
SELECT make_timestamp((CAST(floor(ts / 3600) AS BIGINT) + 1) * 3600 * 1000000) AS window_end,
       count(DISTINCT user_id) AS uv
FROM behavior_log WHERE behavior = 'pv' GROUP BY 1
"""

UNIQUE_VISITORS_BITMAP_SQL = """
WITH RECURSIVE ids AS (SELECT DISTINCT CAST(user_id AS VARCHAR) AS s FROM behavior_log WHERE behavior = 'pv'),
fold(s, i, h) AS (
  SELECT s, 0, CAST(0 AS BIGINT) FROM ids
  UNION ALL
  SELECT s, i + 1, (h * 61 + ascii(substr(s, i + 1, 1))) % 536870912 FROM fold WHERE i < length(s)),
offsets AS (SELECT s, h AS bit FROM fold WHERE i = length(s))
SELECT make_timestamp((CAST(floor(b.ts / 3600) AS BIGINT) + 1) * 3600 * 1000000) AS window_end,
       count(DISTINCT o.bit) AS uv
FROM behavior_log b JOIN offsets o ON CAST(b.user_id AS VARCHAR) = o.s
WHERE b.behavior = 'pv' GROUP BY 1
"""

PV_UV_SLIDING_SQL = """
WITH w AS (SELECT user_id, ts - k AS ws FROM behavior_log CROSS JOIN range(5) AS r(k))
SELECT make_timestamp(ws * 1000000) AS window_start, make_timestamp((ws + 5) * 1000000) AS window_end,
       count(*) AS pv, count(DISTINCT user_id) AS uv
FROM w GROUP BY ws
"""

USER_WINDOW_COUNTS_SQL = """
SELECT user_id,
       make_timestamp(CAST(floor(ts / 3600) AS BIGINT) * 3600 * 1000000) AS window_start,
       make_timestamp((CAST(floor(ts / 3600) AS BIGINT) + 1) * 3600 * 1000000) AS window_end,
       count(*) AS cnt
FROM behavior_log GROUP BY 1, 2, 3
"""

EARLY_WINDOW_UPDATES_SQL = """
WITH pv AS (SELECT user_id, ts, CAST(floor(ts / 3600) AS BIGINT) AS h FROM behavior_log WHERE behavior = 'pv'),
secs AS (SELECT DISTINCT h, ts FROM pv)
SELECT make_timestamp((s.h + 1) * 3600 * 1000000) AS window_end, make_timestamp(s.ts * 1000000) AS ts,
       (SELECT count(DISTINCT p.user_id) FROM pv p WHERE p.h = s.h AND p.ts <= s.ts) AS uv
FROM secs s
"""
