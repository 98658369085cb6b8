"""How users move on: conversion from viewing to buying, and devices that come back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.plans.warehouse import BASE_LOG_SPLIT_SQL
from shopflow.sources.app_log import flatten_messages, parse_app_messages
from shopflow.sources.tables import load_table

PURCHASE_FUNNEL_SQL = """
WITH viewed AS (SELECT user_id, category_id, min(ts) AS t FROM behavior_log WHERE behavior = 'pv' GROUP BY ALL),
carted AS (SELECT v.user_id, v.category_id, min(b.ts) AS t FROM viewed v JOIN behavior_log b
           ON b.user_id = v.user_id AND b.category_id IS NOT DISTINCT FROM v.category_id AND b.behavior = 'cart' AND b.ts >= v.t
           GROUP BY ALL),
bought AS (SELECT DISTINCT c.user_id, c.category_id FROM carted c JOIN behavior_log b
           ON b.user_id = c.user_id AND b.category_id IS NOT DISTINCT FROM c.category_id AND b.behavior = 'buy' AND b.ts >= c.t),
steps AS (SELECT category_id, 1 AS v, 0 AS c, 0 AS b FROM viewed UNION ALL SELECT category_id, 0, 1, 0 FROM carted
          UNION ALL SELECT category_id, 0, 0, 1 FROM bought)
SELECT category_id, sum(v)::BIGINT AS viewers, sum(c)::BIGINT AS carted, sum(b)::BIGINT AS bought,
       sum(b)::DOUBLE / sum(v) AS conversion
FROM steps GROUP BY category_id
"""

DEVICE_RETENTION_SQL = f"""
WITH active AS (SELECT DISTINCT mid, CAST(ts AS DATE) AS day FROM ({BASE_LOG_SPLIT_SQL}) WHERE stream IN ('start', 'page')),
joined AS (SELECT mid, day, min(day) OVER (PARTITION BY mid) AS cohort_day FROM active),
sizes AS (SELECT cohort_day, count(DISTINCT mid) AS cohort_size FROM joined GROUP BY cohort_day)
SELECT cohort_day, day, cohort_size, count(*) AS active, count(*)::DOUBLE / cohort_size AS retention
FROM joined JOIN sizes USING (cohort_day) GROUP BY cohort_day, day, cohort_size
"""


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category: users who viewed, then put something in the cart, then bought.

    The first cart after the first view is found by joining carts, which are
    few, to one row per user and category; purchases only enter by their latest time.
    """
    log = load_table(spark, data_dir, "behavior_log").select("user_id", "category_id", "behavior", "ts")
    steps = log.filter(F.col("behavior").isin("pv", "buy")).groupBy("user_id", "category_id").agg(
        F.min(F.when(F.col("behavior") == "pv", F.col("ts"))).alias("viewed"),
        F.max(F.when(F.col("behavior") == "buy", F.col("ts"))).alias("last_buy")).filter("viewed is not null")
    carts = log.filter(F.col("behavior") == "cart").select(
        F.col("user_id").alias("u"), F.col("category_id").alias("c"), F.col("ts").alias("cart"))
    same = (F.col("u") == F.col("user_id")) & F.col("c").eqNullSafe(F.col("category_id")) & (F.col("cart") >= F.col("viewed"))
    users = steps.join(carts, same, "left").groupBy("user_id", "category_id").agg(
        F.min("cart").alias("carted"), F.max("last_buy").alias("last_buy"))
    counts = users.groupBy("category_id").agg(
        F.count(F.lit(1)).alias("viewers"), F.count("carted").alias("carted"),
        F.count_if(F.coalesce(F.col("last_buy") >= F.col("carted"), F.lit(False))).alias("bought"))
    return counts.withColumn("conversion", F.col("bought") / F.col("viewers"))


def device_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day of first activity and later day: how many of the devices first seen then are active."""
    messages = flatten_messages(parse_app_messages(load_table(spark, data_dir, "app_log").select("value")))
    active = messages.select("mid", "day").distinct()
    first = active.groupBy("mid").agg(F.min("day").alias("cohort_day"))
    counts = active.join(first, "mid").groupBy("cohort_day", "day").agg(F.count(F.lit(1)).alias("active"))
    sizes = first.groupBy("cohort_day").agg(F.count(F.lit(1)).alias("cohort_size"))
    return counts.join(sizes, "cohort_day").select(
        "cohort_day", "day", "cohort_size", "active", (F.col("active") / F.col("cohort_size")).alias("retention"))
