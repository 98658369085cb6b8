"""Login-failure detectors over ``login_log`` (user_id, ip, login_state, ts).

Attempts are deduplicated (an exact copy counts once) and ordered per user by
``ts``, then ``login_state`` ascending (``fail`` before ``success``), then
``ip``.  Adjacency patterns read the previous one or two attempts through the
bucketed neighbour scan, so a brute-force bot with a huge history is still
processed by many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.functions.time import event_time
from shopflow.operators.sequence import neighbours
from shopflow.session import materialize, use_utc
from shopflow.sources.tables import load_table

ATTEMPT_ORDER = ["ts", "login_state", "ip"]
# Width (seconds) of the buckets that split one user's history.
USER_BUCKET_S = 3600
# Width (seconds) of the buckets in which failure periods are scanned.
PERIOD_BUCKET_S = 1200


def attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    return (load_table(spark, data_dir, "login_log")
            .filter(F.col("login_state").isNotNull())
            .select("user_id", "ip", "login_state", "ts").distinct())


def _bucket():
    return F.floor(F.col("ts") / USER_BUCKET_S).cast("long")


def _with_previous(spark: SparkSession, data_dir: str, n: int) -> DataFrame:
    return neighbours(attempts(spark, data_dir), ["user_id"], ATTEMPT_ORDER, _bucket(),
                      ["login_state", "ts"], n=n)


def login_fail_pairs(spark: SparkSession, data_dir: str, within_s: int = 2) -> DataFrame:
    """Two adjacent failures at most ``within_s`` apart; alerts overlap."""
    use_utc(spark)
    return failure_pairs(attempts(spark, data_dir), within_s)


def failure_pairs(attempts: DataFrame, within_s: int) -> DataFrame:
    """Pairs of adjacent failures among different attempts (user_id, ip, login_state, ts)."""
    p = neighbours(attempts, ["user_id"], ATTEMPT_ORDER, _bucket(), ["login_state", "ts"], n=1)
    hit = ((F.col("login_state") == "fail") & (F.col("prev1_login_state") == "fail")
           & (F.col("ts") - F.col("prev1_ts") <= within_s))
    return p.filter(hit).select("user_id", event_time("prev1_ts").alias("first_fail_ts"),
                                event_time("ts").alias("last_fail_ts"))


def _triples(spark: SparkSession, data_dir: str, within_s: int | None) -> DataFrame:
    p = _with_previous(spark, data_dir, 2)
    hit = ((F.col("login_state") == "fail") & (F.col("prev1_login_state") == "fail")
           & (F.col("prev2_login_state") == "fail"))
    if within_s is not None:
        hit = hit & (F.col("ts") - F.col("prev2_ts") < within_s)
    return p.filter(hit).select("user_id", event_time("prev2_ts").alias("first_fail_ts"),
                                event_time("prev1_ts").alias("second_fail_ts"),
                                event_time("ts").alias("last_fail_ts"))


def login_fail_sequence(spark: SparkSession, data_dir: str, within_s: int = 5) -> DataFrame:
    """Three adjacent failures whose last is less than ``within_s`` after the first."""
    use_utc(spark)
    return _triples(spark, data_dir, within_s)


def login_fail_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every run of three adjacent failures, however far apart."""
    use_utc(spark)
    return _triples(spark, data_dir, None)


def _scan_periods(seconds: str, opened: Column, within_s: int) -> Column:
    """The start of the period that each of a bucket's seconds belongs to (null outside any), in order.

    ``opened`` is the start of a period carried into the bucket, or null; the
    result's ``open`` is that of the period left open at the end.
    """
    def step(acc, x):
        inside = acc["open"].isNotNull() & (x["ts"] <= acc["open"] + F.lit(within_s))
        start = F.when(inside, acc["open"]).when(x["fails"] > 0, x["ts"])
        return F.struct(F.when(~x["success"], start).alias("open"),
                        F.concat(acc["starts"], F.array(start)).alias("starts"))

    return F.aggregate(seconds, F.struct(opened.alias("open"), F.array().cast("array<bigint>").alias("starts")), step)


def _chain_cases(buckets: str, within_s: int) -> Column:
    """For each of a user's buckets, the case of ``login_fail_bursts`` that holds on entering it."""
    def step(acc, x):
        age = x["bucket"] * F.lit(PERIOD_BUCKET_S) - acc["open"]
        case = F.when(age <= within_s, age).otherwise(0).cast("int")
        entered = F.struct(x["bucket"].alias("bucket"), case.alias("case"))
        return F.struct(F.get(x["ends"], case).alias("open"), F.concat(acc["entered"], F.array(entered)).alias("entered"))

    start = F.struct(F.lit(None).cast("long").alias("open"),
                     F.array().cast("array<struct<bucket:bigint,case:int>>").alias("entered"))
    return F.aggregate(buckets, start, step, lambda acc: acc["entered"])


def login_fail_bursts(spark: SparkSession, data_dir: str, within_s: int = 2, min_fails: int = 2) -> DataFrame:
    """Periods opened by a failure: ``min_fails`` failures and no success before they end.

    Attempts are first reduced to one row per user and second, so a flood of
    them costs no more than the seconds it lasts.  These are scanned in buckets
    of time.  A period that reaches into a bucket began at most ``within_s``
    seconds before it, so every bucket is scanned once for each of these few
    cases (case 0: no such period); per user only their outcomes are chained
    from bucket to bucket, which tells the case that holds.
    """
    use_utc(spark)
    seconds = (attempts(spark, data_dir).filter(F.col("login_state").isin("fail", "success"))
               .groupBy("user_id", "ts").agg(F.count_if(F.col("login_state") == "fail").alias("fails"),
                                             F.bool_or(F.col("login_state") == "success").alias("success")))
    begin = F.col("bucket") * PERIOD_BUCKET_S
    cases = [F.lit(None).cast("long")] + [begin - age for age in range(1, within_s + 1)]
    buckets = materialize(
        seconds.groupBy("user_id", F.floor(F.col("ts") / PERIOD_BUCKET_S).cast("long").alias("bucket"))
               .agg(F.array_sort(F.collect_list(F.struct("ts", "fails", "success"))).alias("seconds"))
               .withColumn("cases", F.array(*[_scan_periods("seconds", opened, within_s) for opened in cases])))
    entered = (buckets.select("user_id", "bucket", F.col("cases.open").alias("ends"))
                      .groupBy("user_id").agg(F.array_sort(F.collect_list(F.struct("bucket", "ends"))).alias("buckets"))
                      .select(F.col("user_id").alias("user"), F.inline(_chain_cases("buckets", within_s)))
                      .withColumnRenamed("bucket", "at"))
    starts = F.get("cases", F.col("case"))["starts"]
    scanned = (buckets.join(entered, F.col("user_id").eqNullSafe(F.col("user")) & (F.col("bucket") == F.col("at")))
                      .select("user_id", F.inline(F.zip_with("seconds", starts, lambda x, start: F.struct(
                          start.alias("start"), x["ts"].alias("ts"), x["fails"].alias("fails"),
                          x["success"].alias("success"))))))
    return (scanned.filter(F.col("start").isNotNull()).groupBy("user_id", "start")
                   .agg(F.max(F.when(F.col("fails") > 0, F.col("ts"))).alias("last"), F.sum("fails").alias("n"),
                        F.bool_or("success").alias("cancelled"))
                   .filter(~F.col("cancelled") & (F.col("n") >= min_fails))
                   .select("user_id", event_time("start").alias("first_fail_ts"),
                           event_time("last").alias("last_fail_ts"), "n"))


_ATTEMPTS_SQL = """
WITH a AS (SELECT DISTINCT user_id, ip, login_state, ts FROM login_log WHERE login_state IS NOT NULL),
o AS (SELECT *, lag(login_state, 1) OVER w AS s1, lag(ts, 1) OVER w AS t1,
                lag(login_state, 2) OVER w AS s2, lag(ts, 2) OVER w AS t2
      FROM a WINDOW w AS (PARTITION BY user_id ORDER BY ts, login_state, ip))
"""

# Plain SQL statements of the same results (standard SQL, run by DuckDB in the tests).
LOGIN_FAIL_PAIRS_SQL = _ATTEMPTS_SQL + """
SELECT user_id, make_timestamp(t1 * 1000000) AS first_fail_ts, make_timestamp(ts * 1000000) AS last_fail_ts
FROM o WHERE login_state = 'fail' AND s1 = 'fail' AND ts - t1 <= 2
"""

LOGIN_FAIL_SEQUENCE_SQL = _ATTEMPTS_SQL + """
SELECT user_id, make_timestamp(t2 * 1000000) AS first_fail_ts, make_timestamp(t1 * 1000000) AS second_fail_ts,
       make_timestamp(ts * 1000000) AS last_fail_ts
FROM o WHERE login_state = 'fail' AND s1 = 'fail' AND s2 = 'fail' AND ts - t2 < 5
"""

LOGIN_FAIL_TRIPLES_SQL = _ATTEMPTS_SQL + """
SELECT user_id, make_timestamp(t2 * 1000000) AS first_fail_ts, make_timestamp(t1 * 1000000) AS second_fail_ts,
       make_timestamp(ts * 1000000) AS last_fail_ts
FROM o WHERE login_state = 'fail' AND s1 = 'fail' AND s2 = 'fail'
"""
