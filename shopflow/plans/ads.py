"""Ad click fraud guard and province click statistics over ``ad_click_log``.

Clicks are capped per user, ad and UTC day: the first 100 pass, the 101st
raises one warning.  The cap is evaluated on clicks pre-counted per
``(user, ad, day, ts, province, city)`` -- an aggregation that collapses a
clicking bot map-side -- so the ordered scan per group runs over at most one
row per distinct second and place of that day, never over raw clicks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.functions.time import event_time
from shopflow.operators.windows import sliding_count
from shopflow.session import use_utc
from shopflow.sources.tables import load_table

HOUR = 3600
CLICK_LIMIT = 100


def _counted(spark: SparkSession, data_dir: str) -> DataFrame:
    clicks = load_table(spark, data_dir, "ad_click_log")
    return (clicks.withColumn("day", F.to_date(event_time("ts")))
                  .groupBy("user_id", "ad_id", "day", "ts", "province", "city")
                  .agg(F.count(F.lit(1)).alias("c")))


def _with_running(counted: DataFrame) -> DataFrame:
    w = (Window.partitionBy("user_id", "ad_id", "day")
         .orderBy("ts", "province", F.col("city").asc_nulls_first())
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return counted.withColumn("upto", F.sum("c").over(w))


def ad_click_blacklist(spark: SparkSession, data_dir: str, limit: int = CLICK_LIMIT) -> DataFrame:
    """One warning per user, ad and day with more than ``limit`` clicks."""
    use_utc(spark)
    run = _with_running(_counted(spark, data_dir))
    groups = (run.groupBy("user_id", "ad_id", "day")
                 .agg(F.sum("c").alias("clicks"),
                      F.min(F.when(F.col("upto") > limit, F.col("ts"))).alias("warn")))
    over = groups.filter(F.col("clicks") > limit)
    msg = F.format_string("user %d clicked ad %d more than %d times on %s", F.col("user_id"), F.col("ad_id"),
                          F.lit(limit), F.col("day").cast("string"))
    return over.select("user_id", "ad_id", "day", event_time("warn").alias("warn_ts"),
                       F.col("clicks").cast("long"), msg.alias("warning_msg"))


def passed_clicks(spark: SparkSession, data_dir: str, limit: int = CLICK_LIMIT) -> DataFrame:
    """Click groups with the number ``passed`` of their clicks that are within the daily cap."""
    run = _with_running(_counted(spark, data_dir))
    passed = F.least(F.col("c"), F.greatest(F.lit(0), F.lit(limit) - (F.col("upto") - F.col("c"))))
    return run.withColumn("passed", passed).filter(F.col("passed") > 0)


def ad_clicks_by_province(spark: SparkSession, data_dir: str, size_s: int = HOUR, slide_s: int = 300) -> DataFrame:
    """Passed clicks per province over hourly windows sliding every five minutes."""
    use_utc(spark)
    p = passed_clicks(spark, data_dir).withColumn("event_ts", event_time("ts"))
    counts = sliding_count(p, "event_ts", ["province"], size_s, slide_s, weight=F.col("passed"))
    return counts.select("province", "window_end", F.col("cnt").cast("long"))


# Plain SQL statements of the same results (standard SQL, run by DuckDB in the tests).
_RANKED_CLICKS_SQL = """
WITH r AS (SELECT *, CAST(make_timestamp(ts * 1000000) AS DATE) AS day,
                  row_number() OVER (PARTITION BY user_id, ad_id, CAST(make_timestamp(ts * 1000000) AS DATE)
                                     ORDER BY ts, province, city NULLS FIRST) AS k
           FROM ad_click_log)
"""

AD_CLICK_BLACKLIST_SQL = _RANKED_CLICKS_SQL + """
SELECT user_id, ad_id, day, make_timestamp(min(ts) FILTER (WHERE k = 101) * 1000000) AS warn_ts,
       count(*) AS clicks,
       printf('user %d clicked ad %d more than %d times on %s', user_id, ad_id, 100, CAST(day AS VARCHAR)) AS warning_msg
FROM r GROUP BY user_id, ad_id, day HAVING count(*) > 100
"""

AD_CLICKS_BY_PROVINCE_SQL = _RANKED_CLICKS_SQL + """,
w AS (SELECT province, (CAST(floor(ts / 300) AS BIGINT) - j) * 300 + 3600 AS we
      FROM r CROSS JOIN range(12) AS g(j) WHERE k <= 100)
SELECT province, make_timestamp(we * 1000000) AS window_end, count(*) AS cnt FROM w GROUP BY province, we
"""
