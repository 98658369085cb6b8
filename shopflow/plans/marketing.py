"""App promotion statistics over ``marketing_log`` (user_id, behavior, channel, ts ms).

Hourly windows slide every five seconds, so every event lies in 720 windows.
Events are first counted per five-second pane and group; only those partial
counts are expanded to the windows (see ``shopflow.operators.windows``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.functions.time import event_time
from shopflow.operators.sequence import positions
from shopflow.operators.windows import sliding_count
from shopflow.session import use_utc
from shopflow.sources.tables import load_table

HOUR = 3600


def promotion_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promotion events except uninstalls (exact, case-sensitive)."""
    return (load_table(spark, data_dir, "marketing_log")
            .filter(~F.col("behavior").eqNullSafe("UNINSTALL"))
            .select("channel", "behavior", event_time("ts", "ms").alias("event_ts")))


def marketing_by_channel(spark: SparkSession, data_dir: str, size_s: int = HOUR, slide_s: int = 5) -> DataFrame:
    """Events per channel and behaviour over hourly windows sliding every 5 s."""
    use_utc(spark)
    counts = sliding_count(promotion_events(spark, data_dir), "event_ts", ["channel", "behavior"], size_s, slide_s)
    return counts.select("channel", "behavior", "window_start", "window_end", "cnt")


def marketing_total(spark: SparkSession, data_dir: str, size_s: int = HOUR, slide_s: int = 5) -> DataFrame:
    """All promotion events together (labelled ``total``) over the same windows."""
    use_utc(spark)
    counts = sliding_count(promotion_events(spark, data_dir), "event_ts", [], size_s, slide_s)
    return counts.select(F.lit("total").alias("channel"), F.lit("total").alias("behavior"),
                         "window_start", "window_end", "cnt")


def user_count_changelog(spark: SparkSession, data_dir: str, bucket_s: int = 3600) -> DataFrame:
    """A running per-user event count delivered as a changelog (+I, then -U/+U pairs).

    The k-th event of a user (in time order) moves the count from k - 1 to k.
    Positions come from the bucketed numbering, so a very active user does not
    serialise the job.
    """
    use_utc(spark)
    ev = load_table(spark, data_dir, "marketing_log").select("user_id", "ts")
    numbered = positions(ev, ["user_id"], ["ts"], F.floor(F.col("ts") / (bucket_s * 1000)).cast("long"), "seq")
    ops = F.when(F.col("seq") == 1, F.array(F.struct(F.lit("+I").alias("op"), F.col("seq").alias("cnt")))) \
           .otherwise(F.array(F.struct(F.lit("-U").alias("op"), (F.col("seq") - 1).alias("cnt")),
                              F.struct(F.lit("+U").alias("op"), F.col("seq").alias("cnt"))))
    out = numbered.select("user_id", "seq", F.explode(ops).alias("c"), event_time("ts", "ms").alias("ts"))
    return out.select("user_id", "seq", "c.op", "c.cnt", "ts")


# Plain SQL statements of the same results (standard SQL, run by DuckDB in the tests).
MARKETING_BY_CHANNEL_SQL = """
WITH e AS (SELECT channel, behavior, CAST(floor(ts / 5000) AS BIGINT) AS p FROM marketing_log
           WHERE behavior IS DISTINCT FROM 'UNINSTALL'),
c AS (SELECT channel, behavior, p, count(*) AS c FROM e GROUP BY ALL),
w AS (SELECT channel, behavior, p - k AS j, c FROM c CROSS JOIN range(720) AS r(k))
SELECT channel, behavior, make_timestamp(j * 5000000) AS window_start,
       make_timestamp(j * 5000000 + 3600000000) AS window_end, sum(c) AS cnt
FROM w GROUP BY channel, behavior, j
"""

MARKETING_TOTAL_SQL = """
WITH e AS (SELECT CAST(floor(ts / 5000) AS BIGINT) AS p FROM marketing_log
           WHERE behavior IS DISTINCT FROM 'UNINSTALL'),
c AS (SELECT p, count(*) AS c FROM e GROUP BY ALL),
w AS (SELECT p - k AS j, c FROM c CROSS JOIN range(720) AS r(k))
SELECT 'total' AS channel, 'total' AS behavior, make_timestamp(j * 5000000) AS window_start,
       make_timestamp(j * 5000000 + 3600000000) AS window_end, sum(c) AS cnt
FROM w GROUP BY j
"""

USER_COUNT_CHANGELOG_SQL = """
WITH n AS (SELECT user_id, ts, row_number() OVER (PARTITION BY user_id ORDER BY ts) AS seq FROM marketing_log)
SELECT user_id, seq, '+I' AS op, seq AS cnt, make_timestamp(ts * 1000) AS ts FROM n WHERE seq = 1
UNION ALL SELECT user_id, seq, '-U', seq - 1, make_timestamp(ts * 1000) FROM n WHERE seq > 1
UNION ALL SELECT user_id, seq, '+U', seq, make_timestamp(ts * 1000) FROM n WHERE seq > 1
"""
