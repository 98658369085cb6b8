"""Temperature sensor jobs: windows, running values, alerts and late data.

Input is ``sensor_reading`` (``id``, ``ts`` epoch seconds, ``temperature``,
``ingest_ts`` arrival time).  There are few sensors and each reports for the
whole time span, so every per-sensor scan goes through the bucketed helpers of
``shopflow.operators.sequence``: no sensor's full history ever sits in one
task.  Jobs that reason about arrival order (late tagging, lateness windows)
derive the event-time watermark from a bucketed running maximum over
``ingest_ts``, which is parallel even though it is global.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.functions.time import MICROS_PER_SECOND, event_time, micros, shift
from shopflow.operators.sequence import neighbours, positions, prefix_aggregate, time_bucket
from shopflow.operators.windows import sliding_count, tumbling
from shopflow.session import use_utc
from shopflow.sources.tables import load_table

# Width of the time buckets that split one sensor's history (seconds).
SENSOR_BUCKET_S = 60
# Width of the buckets of the global arrival-order scan (seconds).
ARRIVAL_BUCKET_S = 1


def readings(spark: SparkSession, data_dir: str, with_temperature: bool = True) -> DataFrame:
    """Sensor readings with ``event_ts``; by default only non-null temperatures."""
    df = load_table(spark, data_dir, "sensor_reading")
    if with_temperature:
        df = df.filter(F.col("temperature").isNotNull())
    return df.withColumn("event_ts", event_time("ts"))


def latest_value_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest temperature per sensor: largest ts, then ingest_ts, then temperature."""
    use_utc(spark)
    r = readings(spark, data_dir)
    latest = (r.groupBy("id")
               .agg(F.max_by(F.struct("event_ts", "temperature"),
                             F.struct("event_ts", "ingest_ts", "temperature")).alias("v")))
    return latest.select("id", F.col("v.event_ts").alias("ts"), F.col("v.temperature").alias("temperature"))


def window_min_temperature(spark: SparkSession, data_dir: str, size_s: int = 10) -> DataFrame:
    """Coldest whole reading per sensor and tumbling window, earliest on ties."""
    use_utc(spark)
    r = tumbling(readings(spark, data_dir), "event_ts", size_s)
    coldest = (r.groupBy("id", "window_start", "window_end")
                .agg(F.min_by(F.struct("event_ts", "temperature"),
                              F.struct("temperature", "event_ts")).alias("v")))
    return coldest.select("id", "window_start", "window_end",
                          F.col("v.event_ts").alias("ts"), F.col("v.temperature").alias("temperature"))


def window_sum_temperature(spark: SparkSession, data_dir: str, size_s: int = 15) -> DataFrame:
    """Sum and count of temperatures per sensor and tumbling window."""
    use_utc(spark)
    r = tumbling(readings(spark, data_dir), "event_ts", size_s)
    return (r.groupBy("id", "window_start", "window_end")
             .agg(F.sum("temperature").alias("temperature_sum"), F.count(F.lit(1)).alias("cnt")))


def _per_second(spark: SparkSession, data_dir: str, keys: list[str]) -> DataFrame:
    """Readings pre-aggregated per key and second: equal times enter together."""
    return (readings(spark, data_dir)
            .groupBy(*keys, "ts")
            .agg(F.sum("temperature").alias("s"), F.count(F.lit(1)).alias("c"),
                 F.max("temperature").alias("m")))


def running_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor and distinct ts: sum and number of readings up to that time."""
    use_utc(spark)
    sec = _per_second(spark, data_dir, ["id"])
    run = prefix_aggregate(sec, ["id"], "ts", F.floor(F.col("ts") / SENSOR_BUCKET_S).cast("long"),
                           {"running_sum": ("sum", F.col("s")), "n": ("sum", F.col("c"))})
    return run.select("id", event_time("ts").alias("ts"), "running_sum", F.col("n").cast("long"))


def running_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor and distinct ts: highest temperature up to that time."""
    use_utc(spark)
    sec = _per_second(spark, data_dir, ["id"])
    run = prefix_aggregate(sec, ["id"], "ts", F.floor(F.col("ts") / SENSOR_BUCKET_S).cast("long"),
                           {"running_max": ("max", F.col("m"))})
    return run.select("id", event_time("ts").alias("ts"), "running_max")


def running_avg(spark: SparkSession, data_dir: str, bucket_s: int = 3600) -> DataFrame:
    """Per distinct ts over all sensors: mean temperature and count up to that time.

    The global running mean is split into hourly buckets of per-second totals,
    so it runs in parallel despite having no key.
    """
    use_utc(spark)
    sec = _per_second(spark, data_dir, [])
    run = prefix_aggregate(sec, [], "ts", F.floor(F.col("ts") / bucket_s).cast("long"),
                           {"total": ("sum", F.col("s")), "n": ("sum", F.col("c"))})
    return run.select(event_time("ts").alias("ts"), (F.col("total") / F.col("n")).alias("running_avg"),
                      F.col("n").cast("long"))


def periodic_avg(spark: SparkSession, data_dir: str, every_s: int = 5, bucket_s: int = 3600) -> DataFrame:
    """All-time mean temperature at the end of every 5 s bucket that holds readings."""
    use_utc(spark)
    per_bucket = (readings(spark, data_dir)
                  .withColumn("p", F.floor(F.col("ts") / every_s).cast("long"))
                  .groupBy("p").agg(F.sum("temperature").alias("s"), F.count(F.lit(1)).alias("c")))
    run = prefix_aggregate(per_bucket, [], "p", F.floor(F.col("p") * every_s / bucket_s).cast("long"),
                           {"total": ("sum", F.col("s")), "n": ("sum", F.col("c"))})
    return run.select(event_time((F.col("p") + 1) * every_s).alias("bucket_end"),
                      (F.col("total") / F.col("n")).alias("avg_temperature"), F.col("n").cast("long"))


READING_ORDER = ["ts", "ingest_ts", "temperature"]


def _ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings with their position ``k`` per sensor in (ts, ingest_ts, temperature) order."""
    r = readings(spark, data_dir)
    return positions(r, ["id"], READING_ORDER, time_bucket("event_ts", SENSOR_BUCKET_S))


def count_window_avg(spark: SparkSession, data_dir: str, size: int = 10, slide: int = 2) -> DataFrame:
    """At every ``slide``-th reading of a sensor, the mean of its last ``size`` readings."""
    use_utc(spark)
    r = _ordered(spark, data_dir)
    prev = neighbours(r, ["id"], ["k"], time_bucket("event_ts", SENSOR_BUCKET_S),
                      ["temperature"], n=size - 1, cut=True)
    at = prev.filter(F.col("k") % slide == 0)
    vals = [F.col("temperature")] + [F.col(f"prev{i}_temperature") for i in range(1, size)]
    total = vals[0]
    count = F.lit(1)
    for v in vals[1:]:
        total = total + F.coalesce(v, F.lit(0.0))
        count = count + v.isNotNull().cast("int")
    return at.select("id", "k", F.col("event_ts").alias("ts"), (total / count).alias("avg_temperature"))


def adjacent_alert(spark: SparkSession, data_dir: str, threshold: float = 10.0) -> DataFrame:
    """Alert when two successive readings of a sensor differ by more than ``threshold``."""
    use_utc(spark)
    r = readings(spark, data_dir)
    prev = neighbours(r, ["id"], READING_ORDER, time_bucket("event_ts", SENSOR_BUCKET_S),
                      ["event_ts", "temperature"], n=1)
    alerts = prev.filter(F.abs(F.col("temperature") - F.col("prev1_temperature")) > threshold)
    return alerts.select("id", F.col("prev1_event_ts").alias("prev_ts"), F.col("event_ts").alias("ts"),
                         F.col("prev1_temperature").alias("previous"), F.col("temperature").alias("current"))


def rising_alert(spark: SparkSession, data_dir: str, duration_s: float = 1.0) -> DataFrame:
    """Alert when a rise is not followed by a fall within ``duration_s``.

    A rise with no wait pending starts one that ends at ``ts + duration``; a
    fall before that deadline cancels it; an uncancelled wait alerts.  After
    any fall nothing is pending, and after a gap of ``duration`` between rises
    the previous wait has ended, so the scan splits into short *runs* of
    closely spaced rises.  Only inside a run do wait starts depend on each
    other (each next start is the first rise at or after the previous
    deadline); that greedy chain is folded over the run's sorted rise times.
    """
    use_utc(spark)
    dur_us = int(round(duration_s * MICROS_PER_SECOND))
    bucket = time_bucket("event_ts", SENSOR_BUCKET_S)
    r = _ordered(spark, data_dir)
    prev = neighbours(r, ["id"], ["k"], bucket, ["temperature"], n=1, cut=True)
    moves = (prev.withColumn("kind", F.when(F.col("temperature") > F.col("prev1_temperature"), F.lit("rise"))
                                      .when(F.col("temperature") < F.col("prev1_temperature"), F.lit("fall")))
                 .filter(F.col("kind").isNotNull())
                 .select("id", "k", "event_ts", "kind", micros("event_ts").alias("t")))
    ctx = neighbours(moves, ["id"], ["k"], bucket, ["kind", "t"], n=1, direction="prev", cut=True)
    ctx = neighbours(ctx, ["id"], ["k"], bucket, ["kind", "t"], n=1, direction="next", cut=True)
    rises = ctx.filter(F.col("kind") == "rise")
    head = (F.col("prev1_kind").isNull() | (F.col("prev1_kind") == "fall")
            | (F.col("t") - F.col("prev1_t") >= dur_us))
    rises = rises.withColumn("head_k", F.when(head, F.col("k")))
    rises = prefix_aggregate(rises, ["id"], "k", bucket, {"run": ("max", F.col("head_k"))}, cut=True)
    # The event right after a run's last rise decides whether its last wait is cancelled.
    runs = (rises.groupBy("id", "run")
                 .agg(F.array_sort(F.collect_list("t")).alias("ts_list"),
                      F.max_by(F.struct(F.col("next1_kind").alias("kind"), F.col("next1_t").alias("t")),
                               F.col("k")).alias("after")))
    starts = F.aggregate(
        "ts_list", F.array().cast("array<long>"),
        lambda acc, x: F.when((F.size(acc) == 0) | (x >= F.element_at(acc, -1) + F.lit(dur_us)),
                              F.concat(acc, F.array(x))).otherwise(acc))
    runs = runs.withColumn("starts", starts)
    last = F.element_at(F.col("starts"), -1)
    cancelled = (F.col("after.kind") == "fall") & (F.col("after.t") < last + F.lit(dur_us))
    kept = F.when(F.coalesce(cancelled, F.lit(False)), F.slice("starts", 1, F.size("starts") - 1)).otherwise(F.col("starts"))
    alerts = runs.select("id", F.explode(kept).alias("start"))
    return alerts.select("id", F.timestamp_micros("start").alias("rise_ts"),
                         F.timestamp_micros(F.col("start") + F.lit(dur_us)).alias("alert_ts"))


def delayed_followups(spark: SparkSession, data_dir: str, after_s: int = 10) -> DataFrame:
    """Every reading as ``event``, plus one ``followup`` per (sensor, ts) ``after_s`` later."""
    use_utc(spark)
    r = readings(spark, data_dir, with_temperature=False)
    events = r.select("id", F.lit("event").alias("kind"), F.col("event_ts").alias("ts"), "temperature")
    follow = (r.select("id", "event_ts").distinct()
               .select("id", F.lit("followup").alias("kind"), shift("event_ts", after_s).alias("ts"),
                       F.lit(None).cast("double").alias("temperature")))
    return events.unionByName(follow)


def arrival_window_count(spark: SparkSession, data_dir: str, size_s: int = 5) -> DataFrame:
    """Readings per sensor in tumbling windows of arrival time (ingest_ts)."""
    use_utc(spark)
    r = load_table(spark, data_dir, "sensor_reading").select("id", "ingest_ts")
    counts = sliding_count(r, "ingest_ts", ["id"], size_s, size_s)
    return counts.select("id", "window_start", "window_end", "cnt")


def session_count(spark: SparkSession, data_dir: str, gap_s: int = 60) -> DataFrame:
    """Per sensor, sessions of readings less than ``gap_s`` apart, with their row counts."""
    use_utc(spark)
    per_ts = (load_table(spark, data_dir, "sensor_reading")
              .groupBy("id", "ts").agg(F.count(F.lit(1)).alias("c")))
    bucket = F.floor(F.col("ts") / SENSOR_BUCKET_S).cast("long")
    prev = neighbours(per_ts, ["id"], ["ts"], bucket, ["ts"], n=1)
    heads = prev.withColumn("head", F.when(F.col("prev1_ts").isNull() | (F.col("ts") - F.col("prev1_ts") >= gap_s),
                                          F.col("ts")))
    tagged = prefix_aggregate(heads, ["id"], "ts", bucket, {"start": ("max", F.col("head"))}, cut=True)
    sessions = tagged.groupBy("id", "start").agg(F.max("ts").alias("last"), F.sum("c").alias("cnt"))
    return sessions.select("id", event_time("start").alias("session_start"),
                           event_time(F.col("last") + gap_s).alias("session_end"),
                           F.col("cnt").cast("long"))


def arrival_watermark(df: DataFrame, ts_col: str = "event_ts", arrival_col: str = "ingest_ts",
                      bucket_s: float = ARRIVAL_BUCKET_S, name: str = "_max_before") -> DataFrame:
    """Largest event time (epoch microseconds) among rows that arrived strictly earlier.

    Rows with equal arrival time see the same value; the first arrivals see
    null.  A running maximum over all rows in arrival order, bucketed by
    arrival time so that it runs in parallel.
    """
    d = df.withColumn("_arr", micros(arrival_col))
    width = int(round(bucket_s * MICROS_PER_SECOND))
    out = prefix_aggregate(d, [], "_arr", F.floor(F.col("_arr") / width).cast("long"),
                           {name: ("max", micros(ts_col))}, strict=True)
    return out.drop("_arr")


def late_tagging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each reading late when its time is below the watermark at its arrival."""
    use_utc(spark)
    r = readings(spark, data_dir, with_temperature=False)
    wm = arrival_watermark(r).withColumn("watermark", F.timestamp_micros(F.col("_max_before") - 1000))
    return wm.select("id", F.col("event_ts").alias("ts"), "ingest_ts", "temperature", "watermark",
                     F.coalesce(F.col("event_ts") < F.col("watermark"), F.lit(False)).alias("is_late"))


def _lateness_status(spark: SparkSession, data_dir: str, size_s: int, delay_s: int, lateness_s: int) -> DataFrame:
    r = tumbling(readings(spark, data_dir, with_temperature=False), "event_ts", size_s)
    wm = arrival_watermark(r).withColumn(
        "W", F.col("_max_before") - F.lit(delay_s * MICROS_PER_SECOND + 1000))
    m = micros("window_end") - F.lit(1000)
    status = (F.when(F.col("W").isNull() | (F.col("W") < m), F.lit("on_time"))
               .when(F.col("W") < m + F.lit(lateness_s * MICROS_PER_SECOND), F.lit("late"))
               .otherwise(F.lit("expired")))
    return wm.withColumn("status", status)


def window_with_lateness(spark: SparkSession, data_dir: str, size_s: int = 5, delay_s: int = 5,
                         lateness_s: int = 5) -> DataFrame:
    """Per sensor and window: on-time and late (but allowed) arrivals; expired rows dropped."""
    use_utc(spark)
    s = _lateness_status(spark, data_dir, size_s, delay_s, lateness_s).filter(F.col("status") != "expired")
    out = (s.groupBy("id", "window_start", "window_end")
            .agg(F.count(F.when(F.col("status") == "on_time", 1)).alias("on_time_cnt"),
                 F.count(F.when(F.col("status") == "late", 1)).alias("late_cnt")))
    return out.withColumn("final_cnt", F.col("on_time_cnt") + F.col("late_cnt"))


def expired_rows(spark: SparkSession, data_dir: str, size_s: int = 5, delay_s: int = 5,
                 lateness_s: int = 5) -> DataFrame:
    """Readings that arrive after their window's allowed lateness has run out."""
    use_utc(spark)
    s = _lateness_status(spark, data_dir, size_s, delay_s, lateness_s).filter(F.col("status") == "expired")
    return s.select("id", F.col("event_ts").alias("ts"), "ingest_ts", "temperature", "window_end",
                    F.timestamp_micros("W").alias("watermark"))


# Plain SQL statements of the same results over the raw table (standard SQL,
# as run by DuckDB in the tests).  They use unbucketed window functions, which
# is what the bucketed scans above must reproduce.
_TS = "make_timestamp(CAST({x} AS BIGINT) * 1000000)"

LATEST_VALUE_PER_KEY_SQL = f"""
SELECT id, {_TS.format(x='ts')} AS ts, temperature FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY ts DESC, ingest_ts DESC, temperature DESC) AS rn
  FROM sensor_reading WHERE temperature IS NOT NULL) WHERE rn = 1
"""

WINDOW_MIN_TEMPERATURE_SQL = f"""
SELECT id, {_TS.format(x='floor(ts / 10) * 10')} AS window_start,
       {_TS.format(x='floor(ts / 10) * 10 + 10')} AS window_end,
       {_TS.format(x='ts')} AS ts, temperature FROM (
  SELECT *, row_number() OVER (PARTITION BY id, floor(ts / 10) ORDER BY temperature, ts) AS rn
  FROM sensor_reading WHERE temperature IS NOT NULL) WHERE rn = 1
"""

WINDOW_SUM_TEMPERATURE_SQL = f"""
SELECT id, {_TS.format(x='floor(ts / 15) * 15')} AS window_start,
       {_TS.format(x='floor(ts / 15) * 15 + 15')} AS window_end,
       sum(temperature) AS temperature_sum, count(*) AS cnt
FROM sensor_reading WHERE temperature IS NOT NULL GROUP BY id, floor(ts / 15)
"""

RUNNING_SUM_SQL = f"""
SELECT id, {_TS.format(x='ts')} AS ts,
       sum(s) OVER (PARTITION BY id ORDER BY ts) AS running_sum,
       CAST(sum(c) OVER (PARTITION BY id ORDER BY ts) AS BIGINT) AS n
FROM (SELECT id, ts, sum(temperature) AS s, count(*) AS c FROM sensor_reading
      WHERE temperature IS NOT NULL GROUP BY id, ts)
"""

RUNNING_MAX_SQL = f"""
SELECT id, {_TS.format(x='ts')} AS ts, max(m) OVER (PARTITION BY id ORDER BY ts) AS running_max
FROM (SELECT id, ts, max(temperature) AS m FROM sensor_reading WHERE temperature IS NOT NULL GROUP BY id, ts)
"""

RUNNING_AVG_SQL = f"""
SELECT {_TS.format(x='ts')} AS ts, sum(s) OVER (ORDER BY ts) / sum(c) OVER (ORDER BY ts) AS running_avg,
       CAST(sum(c) OVER (ORDER BY ts) AS BIGINT) AS n
FROM (SELECT ts, sum(temperature) AS s, count(*) AS c FROM sensor_reading
      WHERE temperature IS NOT NULL GROUP BY ts)
"""

PERIODIC_AVG_SQL = f"""
SELECT {_TS.format(x='(p + 1) * 5')} AS bucket_end,
       sum(s) OVER (ORDER BY p) / sum(c) OVER (ORDER BY p) AS avg_temperature,
       CAST(sum(c) OVER (ORDER BY p) AS BIGINT) AS n
FROM (SELECT floor(ts / 5) AS p, sum(temperature) AS s, count(*) AS c FROM sensor_reading
      WHERE temperature IS NOT NULL GROUP BY 1)
"""

COUNT_WINDOW_AVG_SQL = f"""
SELECT id, k, {_TS.format(x='ts')} AS ts, avg_temperature FROM (
  SELECT id, ts,
         row_number() OVER w AS k,
         avg(temperature) OVER (w ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS avg_temperature
  FROM sensor_reading WHERE temperature IS NOT NULL
  WINDOW w AS (PARTITION BY id ORDER BY ts, ingest_ts, temperature))
WHERE k % 2 = 0
"""

ADJACENT_ALERT_SQL = f"""
SELECT id, {_TS.format(x='prev_ts')} AS prev_ts, {_TS.format(x='ts')} AS ts, previous, temperature AS current FROM (
  SELECT id, ts, temperature,
         lag(ts) OVER w AS prev_ts, lag(temperature) OVER w AS previous
  FROM sensor_reading WHERE temperature IS NOT NULL
  WINDOW w AS (PARTITION BY id ORDER BY ts, ingest_ts, temperature))
WHERE abs(temperature - previous) > 10
"""

DELAYED_FOLLOWUPS_SQL = f"""
SELECT id, 'event' AS kind, {_TS.format(x='ts')} AS ts, temperature FROM sensor_reading
UNION ALL
SELECT DISTINCT id, 'followup' AS kind, {_TS.format(x='ts + 10')} AS ts, CAST(NULL AS DOUBLE) AS temperature
FROM sensor_reading
"""

ARRIVAL_WINDOW_COUNT_SQL = """
SELECT id, make_timestamp(CAST(floor(epoch_us(ingest_ts) / 5000000) AS BIGINT) * 5000000) AS window_start,
       make_timestamp((CAST(floor(epoch_us(ingest_ts) / 5000000) AS BIGINT) + 1) * 5000000) AS window_end,
       count(*) AS cnt
FROM sensor_reading GROUP BY 1, 2, 3
"""

SESSION_COUNT_SQL = f"""
WITH g AS (SELECT id, ts, count(*) AS c FROM sensor_reading GROUP BY id, ts),
h AS (SELECT *, CASE WHEN lag(ts) OVER (PARTITION BY id ORDER BY ts) IS NULL
                       OR ts - lag(ts) OVER (PARTITION BY id ORDER BY ts) >= 60 THEN 1 ELSE 0 END AS head FROM g),
s AS (SELECT *, sum(head) OVER (PARTITION BY id ORDER BY ts) AS sid FROM h)
SELECT id, {_TS.format(x='min(ts)')} AS session_start, {_TS.format(x='max(ts) + 60')} AS session_end,
       CAST(sum(c) AS BIGINT) AS cnt
FROM s GROUP BY id, sid
"""

_WATERMARK = """
  max(ts) OVER (ORDER BY epoch_us(ingest_ts) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""

LATE_TAGGING_SQL = f"""
SELECT id, {_TS.format(x='ts')} AS ts, ingest_ts, temperature,
       make_timestamp(wm * 1000000 - 1000) AS watermark,
       coalesce(ts * 1000000 < wm * 1000000 - 1000, false) AS is_late
FROM (SELECT *, {_WATERMARK} AS wm FROM sensor_reading)
"""

_LATENESS = f"""
WITH r AS (SELECT *, {_WATERMARK} * 1000000 - 5001000 AS w,
                  (floor(ts / 5) * 5 + 5) * 1000000 AS e FROM sensor_reading),
s AS (SELECT *, CASE WHEN w IS NULL OR w < e - 1000 THEN 'on_time'
                     WHEN w < e - 1000 + 5000000 THEN 'late' ELSE 'expired' END AS status FROM r)
"""

WINDOW_WITH_LATENESS_SQL = _LATENESS + """
SELECT id, make_timestamp(CAST(e AS BIGINT) - 5000000) AS window_start, make_timestamp(CAST(e AS BIGINT)) AS window_end,
       count(*) FILTER (WHERE status = 'on_time') AS on_time_cnt,
       count(*) FILTER (WHERE status = 'late') AS late_cnt,
       count(*) AS final_cnt
FROM s WHERE status <> 'expired' GROUP BY id, e
"""

EXPIRED_ROWS_SQL = _LATENESS + f"""
SELECT id, {_TS.format(x='ts')} AS ts, ingest_ts, temperature, make_timestamp(CAST(e AS BIGINT)) AS window_end,
       make_timestamp(CAST(w AS BIGINT)) AS watermark
FROM s WHERE status = 'expired'
"""


def late_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The side output of late tagging: readings below the watermark at their arrival."""
    return late_tagging(spark, data_dir).filter(F.col("is_late"))


def lateness_updates(spark: SparkSession, data_dir: str, size_s: int = 5, delay_s: int = 5,
                     lateness_s: int = 5) -> DataFrame:
    """Every result a lateness window emits: its first count, then one update per late row.

    ``kind`` is ``first`` (all on-time rows) or ``update``; ``cnt`` is the
    window's count after the emission and ``seq`` numbers the emissions of a
    window.  Late rows are ordered by arrival; a window holds at most the rows
    of ``size_s`` seconds of one sensor, so the numbering stays small.
    """
    use_utc(spark)
    s = _lateness_status(spark, data_dir, size_s, delay_s, lateness_s).filter(F.col("status") != "expired")
    keys = ["id", "window_start", "window_end"]
    firsts = (s.groupBy(*keys).agg(F.count(F.when(F.col("status") == "on_time", 1)).alias("on_time"))
               .filter(F.col("on_time") > 0))
    late = s.filter(F.col("status") == "late")
    w = Window.partitionBy(*keys).orderBy("ingest_ts", "event_ts", "temperature")
    updates = (late.join(firsts, keys, "left")
                   .withColumn("n", F.row_number().over(w))
                   .select(*keys, F.lit("update").alias("kind"),
                           (F.coalesce(F.col("on_time"), F.lit(0)) + F.col("n")).alias("cnt"),
                           (F.col("n") + F.when(F.col("on_time").isNotNull(), 1).otherwise(0)).alias("seq")))
    first_rows = firsts.select(*keys, F.lit("first").alias("kind"), F.col("on_time").alias("cnt"),
                               F.lit(1).cast("long").alias("seq"))
    return first_rows.unionByName(updates.withColumn("seq", F.col("seq").cast("long")))


LATE_READINGS_SQL = f"""
SELECT * FROM ({LATE_TAGGING_SQL}) WHERE is_late
"""

LATENESS_UPDATES_SQL = _LATENESS + """,
f AS (SELECT id, e, count(*) FILTER (WHERE status = 'on_time') AS on_time FROM s
      WHERE status <> 'expired' GROUP BY id, e HAVING count(*) FILTER (WHERE status = 'on_time') > 0),
l AS (SELECT s.id, s.e, f.on_time,
             row_number() OVER (PARTITION BY s.id, s.e ORDER BY s.ingest_ts, s.ts, s.temperature NULLS FIRST) AS n
      FROM s LEFT JOIN f ON f.id = s.id AND f.e = s.e WHERE s.status = 'late')
SELECT id, make_timestamp(CAST(e AS BIGINT) - 5000000) AS window_start, make_timestamp(CAST(e AS BIGINT)) AS window_end,
       'first' AS kind, on_time AS cnt, CAST(1 AS BIGINT) AS seq FROM f
UNION ALL
SELECT id, make_timestamp(CAST(e AS BIGINT) - 5000000), make_timestamp(CAST(e AS BIGINT)), 'update',
       coalesce(on_time, 0) + n, CAST(n + CASE WHEN on_time IS NOT NULL THEN 1 ELSE 0 END AS BIGINT) FROM l
"""
