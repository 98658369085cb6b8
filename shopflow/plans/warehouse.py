"""The layered shop warehouse: raw logs and change feed to visitor, product,
province and keyword statistics.

Layers:

* raw: ``app_log`` (JSON messages) and ``db_binlog`` (change envelopes);
* cleaned: start/page/display records, normalised and routed changes,
  dimension tables;
* joined: daily first visits, bounces, wide order lines, wide payments;
* summaries: ten-second statistics per visitor group, SKU, province, keyword.

Every function returns a DataFrame for one table of a layer, built from the
raw tables of a data folder.  In one batch plan Spark shares nothing between
calls, so ``refresh_warehouse`` materialises each layer as Parquet (cutting
the lineage) and resumes from the layers already written.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.functions.time import age_years, format_time, micros, parse_time
from shopflow.operators.joins import enrich, interval_join, merge_wide_rows
from shopflow.operators.sequence import neighbours, time_bucket
from shopflow.operators.windows import tumbling
from shopflow.session import materialize, subfolder, use_utc
from shopflow.sources.app_log import clean_messages, is_entry_page
from shopflow.sources.cdc import (cdc_normalize as normalize_feed, current_table, dimension_rows, field,
                                  load_rules, route, snapshot)
from shopflow.sources.tables import load_table

MONEY = "decimal(16,2)"
SUMMARY_WINDOW_S = 10
# Width (seconds) of the buckets splitting one device's page history.
DEVICE_BUCKET_S = 600


# ----------------------------------------------------------------- cleaned layer

def app_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_messages(load_table(spark, data_dir, "app_log"))


def split_logs(msgs: DataFrame) -> DataFrame:
    """Start, page and display records of clean messages, in one long table.

    One pass over the messages: the first entry of each stands for the message
    itself, the others for the displays of a page.
    """
    displays = F.coalesce(F.when(F.col("kind") == "page", F.col("displays")), F.array())
    entries = msgs.select("kind", "mid", "ts", "is_new", "page_id", "last_page_id", "item", "item_type",
                          F.posexplode(F.concat(F.array(F.lit(None)), displays)).alias("place", "d"))

    def own_or_shown(own: str, shown: F.Column) -> F.Column:
        return F.when(F.col("place") == 0, F.col(own)).otherwise(shown).alias(own)

    return entries.select(
        F.when(F.col("place") == 0, F.col("kind")).otherwise("display").alias("stream"), "mid", "ts", "is_new", "page_id",
        own_or_shown("last_page_id", F.lit(None)), own_or_shown("item", F.col("d.item")),
        own_or_shown("item_type", F.col("d.item_type")))


def base_log_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean application log split into start, page and display records."""
    use_utc(spark)
    return split_logs(app_messages(spark, data_dir))


def cdc_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uniform change records (database, table, type, data, ts, pos)."""
    use_utc(spark)
    return normalize_feed(spark, data_dir)


def cdc_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current image of every source row reconstructed from the change feed."""
    use_utc(spark)
    return snapshot(normalize_feed(spark, data_dir))


def cdc_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes routed by the rules table: facts to topics, dimensions to dimension tables."""
    use_utc(spark)
    routed = route(normalize_feed(spark, data_dir), load_rules(spark, data_dir))
    return routed.drop("sink_pk")


def dim_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dimension tables maintained from routed dimension changes."""
    use_utc(spark)
    return dimension_rows(route(normalize_feed(spark, data_dir), load_rules(spark, data_dir)))


# ------------------------------------------------------------------ joined layer

def daily_visits(pages: DataFrame) -> DataFrame:
    """Each device's first entry page per UTC day (a per-key minimum).

    Among entry pages with equal time the smallest (page_id, vc, ch, ar,
    is_new) wins, nulls first, so the result does not depend on input order.
    """
    entries = pages.filter(is_entry_page())
    first = (entries.groupBy("mid", "day")
                    .agg(F.min(F.struct("ts", "page_id", "vc", "ch", "ar", "is_new")).alias("v")))
    return first.select("mid", "day", "v.ts", "v.page_id", "v.vc", "v.ch", "v.ar", "v.is_new")


def daily_unique_visitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily unique visitor records: first entry page of each device and day."""
    use_utc(spark)
    return daily_visits(app_messages(spark, data_dir).filter(F.col("kind") == "page"))


def bounces(pages: DataFrame, within_s: int = 10) -> DataFrame:
    """Entry pages with no other page of the same device in ``[ts, ts + within_s)``.

    The next page time per device comes from the bucketed neighbour scan over
    distinct page times, so a crawler device is split across tasks.
    """
    times = pages.groupBy("mid", "ts").agg(F.count(F.lit(1)).alias("_n"))
    nxt = neighbours(times, ["mid"], ["ts"], time_bucket("ts", DEVICE_BUCKET_S), ["ts"], n=1, direction="next",
                     cut=True)
    alone = nxt.filter((F.col("_n") == 1) & (F.col("next1_ts").isNull()
                                            | (micros("next1_ts") - micros("ts") >= within_s * 1_000_000)))
    entries = pages.filter(is_entry_page())
    return (entries.join(alone.select("mid", "ts"), ["mid", "ts"], "left_semi")
                   .select("mid", "ts", "page_id", "vc", "ch", "ar", "is_new"))


def user_jump_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bounces: entry pages not followed by another page of the device within 10 s."""
    use_utc(spark)
    return bounces(app_messages(spark, data_dir).filter(F.col("kind") == "page"))


def inserted(changes: DataFrame, table: str) -> DataFrame:
    return changes.filter((F.col("table") == table) & (F.col("type") == "insert"))


def money_field(name: str) -> F.Column:
    return field(name).try_cast(MONEY)


def long_field(name: str) -> F.Column:
    return field(name).try_cast("bigint")


def _dims(current: Callable[[str], DataFrame]) -> dict[str, DataFrame]:
    """Current dimension rows, typed; ``current`` gives the rows (id, data) of a source table."""
    user = current("user_info").select(
        "id", field("gender").alias("gender"),
        F.to_date(F.try_to_timestamp(field("birthday"), F.lit("yyyy-MM-dd"))).alias("birthday"))
    province = current("base_province").select(
        "id", field("name").alias("name"), field("area_code").alias("area_code"),
        field("iso_code").alias("iso_code"), field("iso_3166_2").alias("iso_3166_2"))
    sku = current("sku_info").select(
        "id", F.lit(True).alias("hit"), field("sku_name").alias("sku_name"), money_field("price").alias("price"),
        long_field("spu_id").alias("spu_id"), long_field("tm_id").alias("tm_id"), long_field("category3_id").alias("category3_id"))
    spu = current("spu_info").select("id", field("spu_name").alias("spu_name"))
    category = current("base_category3").select("id", field("name").alias("name"))
    trademark = current("base_trademark").select("id", field("tm_name").alias("tm_name"))
    return {"user": user, "province": province, "sku": sku, "spu": spu, "category": category,
            "trademark": trademark}


def wide_order_lines(changes: DataFrame, within_s: int = 5,
                     dimensions: Callable[[str], DataFrame] | None = None) -> DataFrame:
    """Order lines joined to their order (line time within ``within_s`` of the order) plus dimensions.

    ``dimensions`` gives the rows (id, data) of a maintained dimension by its
    source table; without it they are rebuilt from ``changes``.
    """
    orders = inserted(changes, "order_info").select(
        long_field("id").alias("order_id"), long_field("user_id").alias("user_id"),
        long_field("province_id").alias("province_id"), field("order_status").alias("order_status"),
        money_field("total_amount").alias("total_amount"), money_field("original_total_amount").alias("original_total_amount"),
        money_field("activity_reduce_amount").alias("activity_reduce_amount"),
        money_field("coupon_reduce_amount").alias("coupon_reduce_amount"), money_field("feight_fee").alias("feight_fee"),
        parse_time(field("create_time")).alias("create_time"))
    lines = inserted(changes, "order_detail").select(
        long_field("id").alias("detail_id"), long_field("order_id").alias("order_id"), long_field("sku_id").alias("sku_id"),
        field("sku_name").alias("line_sku_name"), long_field("sku_num").alias("sku_num"),
        money_field("order_price").alias("order_price"), money_field("split_total_amount").alias("split_total_amount"),
        money_field("split_activity_amount").alias("split_activity_amount"),
        money_field("split_coupon_amount").alias("split_coupon_amount"),
        parse_time(field("create_time")).alias("line_time"))
    joined = interval_join(orders, lines, ["order_id"], "create_time", "line_time", -within_s, within_s)
    d = _dims(dimensions or partial(current_table, changes))
    w = enrich(joined, d["user"], "user_id", "id", {"user_gender": "gender", "_birthday": "birthday"})
    w = enrich(w, d["sku"], "sku_id", "id", {"_sku_hit": "hit", "_sku_name": "sku_name", "spu_id": "spu_id",
                                             "tm_id": "tm_id", "category3_id": "category3_id"})
    w = enrich(w, d["spu"], "spu_id", "id", {"spu_name": "spu_name"})
    w = enrich(w, d["trademark"], "tm_id", "id", {"tm_name": "tm_name"})
    w = enrich(w, d["category"], "category3_id", "id", {"category3_name": "name"})
    # Last, so that its texts are not shuffled with the lines for the lookups above.
    w = enrich(w, d["province"], "province_id", "id", {
        "province_name": "name", "province_area_code": "area_code", "province_iso_code": "iso_code",
        "province_3166_2_code": "iso_3166_2"})
    return w.select(
        "detail_id", "order_id", "user_id", "sku_id",
        F.when(F.col("_sku_hit"), F.col("_sku_name")).otherwise(F.col("line_sku_name")).alias("sku_name"),
        "sku_num", "order_price", "split_total_amount", "split_activity_amount", "split_coupon_amount",
        "order_status", "total_amount", "original_total_amount", "activity_reduce_amount", "coupon_reduce_amount",
        "feight_fee", "create_time", "province_id", "province_name", "province_area_code", "province_iso_code",
        "province_3166_2_code", age_years(F.col("_birthday"), F.col("create_time")).alias("user_age"),
        "user_gender", "spu_id", "spu_name", "tm_id", "tm_name", "category3_id", "category3_name")


def parsed_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The normalised change feed, parsed once and written by source table.

    The wide tables read it for facts and for six dimensions; each branch scans
    only the folder of its own table, and only the columns it needs.
    """
    changes = normalize_feed(spark, data_dir)
    path = subfolder(spark, f"changes-{uuid4()}")
    changes.write.partitionBy("table").parquet(path)
    return spark.read.schema(changes.schema).parquet(path).select(*changes.columns)


def order_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide order lines: lines joined to orders within 5 s, enriched with six dimensions."""
    use_utc(spark)
    return wide_order_lines(parsed_changes(spark, data_dir))


def wide_payments(changes: DataFrame, wide: DataFrame, within_s: int = 1800) -> DataFrame:
    """Payments joined to the wide lines of their order created up to ``within_s`` before the callback."""
    payments = inserted(changes, "payment_info").select(
        long_field("id").alias("payment_id"), long_field("order_id").alias("order_id"), long_field("user_id").alias("user_id"),
        money_field("total_amount").alias("total_amount"), field("payment_type").alias("payment_type"),
        field("subject").alias("subject"), parse_time(field("create_time")).alias("payment_create_time"),
        parse_time(field("callback_time")).alias("callback_time"))
    lines = wide.select("order_id", "detail_id", F.col("create_time").alias("order_create_time"), "sku_id",
                        "sku_num", "split_total_amount", "province_id", "province_name", "spu_id", "tm_id",
                        "category3_id")
    j = interval_join(payments, lines, ["order_id"], "callback_time", "order_create_time", -within_s, 0)
    return j.select("payment_id", "order_id", "detail_id", "user_id", "total_amount", "payment_type", "subject",
                    "payment_create_time", "callback_time", "order_create_time", "sku_id", "sku_num",
                    "split_total_amount", "province_id", "province_name", "spu_id", "tm_id", "category3_id")


def payment_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide payments: each payment with the wide lines of its order."""
    use_utc(spark)
    changes = parsed_changes(spark, data_dir)
    return wide_payments(changes, wide_order_lines(changes))


# --------------------------------------------------------------- summary layer

def _labelled(df: DataFrame, ts_col: str) -> DataFrame:
    """Add the ten-second window of ``ts_col`` as ``stt``/``edt`` labels."""
    t = tumbling(df, ts_col, SUMMARY_WINDOW_S)
    return (t.withColumn("stt", format_time("window_start")).withColumn("edt", format_time("window_end"))
             .drop("window_start", "window_end"))


def visitor_statistics(pages: DataFrame, visits: DataFrame, jumps: DataFrame) -> DataFrame:
    """Ten-second visitor statistics by version, channel, area and new-visitor flag.

    The three inputs are aligned to one measure schema (zeros where a measure
    does not apply) and unioned, so one aggregation replaces a three-way join.
    """
    dims = ["vc", "ch", "ar", "is_new"]
    zero = F.lit(0).cast("long")
    p = pages.select("ts", *dims, zero.alias("uv_ct"), F.lit(1).cast("long").alias("pv_ct"),
                     is_entry_page().cast("long").alias("sv_ct"), zero.alias("uj_ct"),
                     F.coalesce(F.col("during_time"), zero).alias("dur_sum"))
    v = visits.select("ts", *dims, F.lit(1).cast("long").alias("uv_ct"), zero.alias("pv_ct"), zero.alias("sv_ct"),
                      zero.alias("uj_ct"), zero.alias("dur_sum"))
    j = jumps.select("ts", *dims, zero.alias("uv_ct"), zero.alias("pv_ct"), zero.alias("sv_ct"),
                     F.lit(1).cast("long").alias("uj_ct"), zero.alias("dur_sum"))
    u = _labelled(p.unionByName(v).unionByName(j), "ts")
    measures = ["uv_ct", "pv_ct", "sv_ct", "uj_ct", "dur_sum"]
    return (u.groupBy("stt", "edt", *dims).agg(*[F.sum(m).alias(m) for m in measures])
             .select("stt", "edt", *dims, *measures))


def visitor_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-second visitor statistics: page views, entries, time on page, daily visitors, bounces."""
    use_utc(spark)
    pages = materialize(app_messages(spark, data_dir).filter(F.col("kind") == "page"))
    return visitor_statistics(pages, daily_visits(pages), bounces(pages))


PRODUCT_MEASURES = ["display_ct", "click_ct", "favor_ct", "cart_ct", "order_sku_num", "order_amount", "order_ct",
                    "payment_amount", "paid_order_ct", "refund_order_ct", "refund_amount", "comment_ct",
                    "good_comment_ct"]
# Appraisal code of a good comment.
GOOD_APPRAISE = "1201"


def product_statistics(msgs: DataFrame, changes: DataFrame, wide: DataFrame, pays: DataFrame) -> DataFrame:
    """Per ten-second window and SKU: the thirteen activity measures, then product names.

    Each input is aggregated per (window, SKU) on its own -- distinct order
    counts included, since each comes from exactly one input -- and the partial
    rows are unioned and summed.  Pages are read once for clicks and
    impressions, and the change feed once for the four activity tables.  Names are looked up and windows labelled after
    aggregation, once per output row rather than once per event; until then a window is known by its start alone.
    """
    zero = F.lit(0).cast("long")
    zmoney = F.lit(0).cast(MONEY)

    def part(df: DataFrame, ts_col: str, sku: F.Column, **aggs) -> DataFrame:
        keyed = tumbling(df.withColumn("sku_id", sku).filter(F.col("sku_id").isNotNull() & F.col(ts_col).isNotNull()),
                         ts_col, SUMMARY_WINDOW_S)
        return keyed.groupBy(F.col("window_start").alias("start"), "sku_id").agg(*[a.alias(k) for k, a in aggs.items()])

    # One pass over the pages: a detail page is a click on its item, and each
    # SKU element of its display list is an impression.
    pages = msgs.filter(F.col("kind") == "page")
    clicked = F.when(F.col("page_id") == "good_detail",
                     F.array(F.struct(F.col("item").alias("sku"), F.lit(1).alias("click"))))
    shown = F.transform(F.filter(F.coalesce(F.col("displays"), F.array()), lambda e: e["item_type"] == "sku_id"),
                        lambda e: F.struct(e["item"].alias("sku"), F.lit(0).alias("click")))
    seen = pages.select("ts", F.explode(F.concat(F.coalesce(clicked, F.array()), shown)).alias("e"))
    views = part(seen, "ts", F.col("e.sku").try_cast("bigint"),
                 click_ct=F.sum(F.col("e.click")).cast("long"),
                 display_ct=F.sum(1 - F.col("e.click")).cast("long"))

    # One pass over the inserted favourite, cart, refund and comment rows.
    tables = ["favor_info", "cart_info", "order_refund_info", "comment_info"]
    acts = (changes.filter((F.col("type") == "insert") & F.col("table").isin(*tables))
                   .withColumn("t", parse_time(field("create_time"))))
    is_table = {t: F.col("table") == t for t in tables}
    activity = part(
        acts, "t", long_field("sku_id"),
        favor_ct=F.count(F.when(is_table["favor_info"], 1)),
        cart_ct=F.count(F.when(is_table["cart_info"], 1)),
        refund_amount=F.sum(F.when(is_table["order_refund_info"], money_field("refund_amount"))),
        refund_order_ct=F.count_distinct(F.when(is_table["order_refund_info"], long_field("order_id"))),
        comment_ct=F.count(F.when(is_table["comment_info"], 1)),
        good_comment_ct=F.count(F.when(is_table["comment_info"] & (field("appraise") == GOOD_APPRAISE), 1)))
    ordered = part(wide, "create_time", F.col("sku_id"), order_sku_num=F.sum("sku_num"),
                   order_amount=F.sum("split_total_amount"), order_ct=F.count_distinct("order_id"))
    paid = part(pays, "callback_time", F.col("sku_id"), payment_amount=F.sum("split_total_amount"),
                paid_order_ct=F.count_distinct("order_id"))
    parts = [views, activity, ordered, paid]
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p, allowMissingColumns=True)
    money = {"order_amount", "payment_amount", "refund_amount"}
    summed = u.groupBy("start", "sku_id").agg(
        *[F.coalesce(F.sum(m), zmoney if m in money else zero).cast(MONEY if m in money else "long").alias(m)
          for m in PRODUCT_MEASURES])
    d = _dims(partial(current_table, changes))
    s = enrich(summed, d["sku"], "sku_id", "id", {"sku_name": "sku_name", "sku_price": "price", "spu_id": "spu_id",
                                                  "tm_id": "tm_id", "category3_id": "category3_id"})
    s = enrich(s, d["spu"], "spu_id", "id", {"spu_name": "spu_name"})
    s = enrich(s, d["trademark"], "tm_id", "id", {"tm_name": "tm_name"})
    s = enrich(s, d["category"], "category3_id", "id", {"category3_name": "name"})
    return _labelled(s, "start").select(
        "stt", "edt", "sku_id", "sku_name", "sku_price", "spu_id", "spu_name", "tm_id", "tm_name",
        "category3_id", "category3_name", *PRODUCT_MEASURES)


def product_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-SKU activity every ten seconds, with product names."""
    use_utc(spark)
    changes = parsed_changes(spark, data_dir)
    wide = materialize(wide_order_lines(changes))
    return product_statistics(app_messages(spark, data_dir), changes, wide, wide_payments(changes, wide))


# Ten-second province statistics over a registered SQL table of wide order
# lines with an event-time column and watermark.
PROVINCE_STATS_VIEW_SQL = """
SELECT date_format(window.start, 'yyyy-MM-dd HH:mm:ss') AS stt,
       date_format(window.end, 'yyyy-MM-dd HH:mm:ss') AS edt,
       province_id, province_name, area_code, iso_code, iso_3166_2, order_amount, order_count
FROM (
  SELECT window(create_time, '10 seconds') AS window, province_id,
         max(province_name) AS province_name, max(province_area_code) AS area_code,
         max(province_iso_code) AS iso_code, max(province_3166_2_code) AS iso_3166_2,
         CAST(sum(split_total_amount) AS DECIMAL(16,2)) AS order_amount,
         count(DISTINCT order_id) AS order_count
  FROM {view}
  GROUP BY window(create_time, '10 seconds'), province_id)
"""


def province_statistics(spark: SparkSession, wide: DataFrame, view: str = "order_wide_view",
                        delay: str = "3 seconds") -> DataFrame:
    wide.withWatermark("create_time", delay).createOrReplaceTempView(view)
    return spark.sql(PROVINCE_STATS_VIEW_SQL.format(view=view))


def province_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and order amount per province every ten seconds, in SQL."""
    use_utc(spark)
    return province_statistics(spark, wide_order_lines(parsed_changes(spark, data_dir)))


# A SQL table function: one row per keyword of a search text -- the lower-cased
# text's maximal runs of letters and digits (CJK and full-width included).
KEYWORD_PATTERN = r"[\p{L}\p{Nd}]+"
KEYWORD_FUNCTION_SQL = (
    "CREATE OR REPLACE TEMPORARY FUNCTION {name}(text STRING) RETURNS TABLE (keyword STRING) "
    "RETURN SELECT explode(regexp_extract_all(lower(text), '{pattern}', 0)) AS keyword")


def register_keyword_function(spark: SparkSession, name: str = "explode_keywords") -> str:
    """Register the keyword tokeniser as a SQL table function (runs in the JVM)."""
    spark.sql(KEYWORD_FUNCTION_SQL.format(name=name, pattern=KEYWORD_PATTERN.replace("\\", "\\\\")))
    return name


def keywords(text_col: str = "item") -> F.Column:
    """Array of keywords of a text column (same rule as the SQL table function)."""
    return F.regexp_extract_all(F.lower(F.col(text_col)), F.lit(KEYWORD_PATTERN), 0)


KEYWORD_STATS_VIEW_SQL = """
SELECT k.keyword, count(*) AS ct, 'SEARCH' AS source, stt, edt
FROM {view}, LATERAL {func}(item) AS k
GROUP BY k.keyword, stt, edt
"""


def keyword_statistics(spark: SparkSession, msgs: DataFrame, view: str = "search_pages") -> DataFrame:
    searches = (msgs.filter((F.col("kind") == "page") & (F.col("page_id") == "good_list")
                            & F.col("item").isNotNull())
                    .select("ts", "item"))
    _labelled(searches, "ts").createOrReplaceTempView(view)
    func = register_keyword_function(spark)
    return spark.sql(KEYWORD_STATS_VIEW_SQL.format(view=view, func=func))


def keyword_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search keyword counts per ten-second window, tokenised by a SQL table function."""
    use_utc(spark)
    return keyword_statistics(spark, app_messages(spark, data_dir))


# ---------------------------------------------------------------------------
# Plain SQL statements of the same results over the raw tables (standard SQL
# with DuckDB's JSON functions, run by DuckDB in the tests).

_MESSAGE_CTES = """
ad AS (SELECT DISTINCT value FROM app_log),
ap AS (SELECT CAST(value AS JSON) AS j FROM ad
      WHERE json_valid(value) AND json_type(value) = 'OBJECT'
        AND json_type(value, '$.common.mid') = 'VARCHAR' AND json_type(value, '$.ts') IN ('UBIGINT', 'BIGINT')),
m0 AS (SELECT j, j->>'$.common.mid' AS mid, CAST(j->>'$.ts' AS BIGINT) AS ts_ms,
              make_timestamp(CAST(j->>'$.ts' AS BIGINT) * 1000) AS ts,
              CAST(make_timestamp(CAST(j->>'$.ts' AS BIGINT) * 1000) AS DATE) AS day,
              j->>'$.common.is_new' AS raw_new, j->>'$.common.vc' AS vc, j->>'$.common.ch' AS ch,
              j->>'$.common.ar' AS ar,
              CASE WHEN json_type(j, '$.start') = 'OBJECT' AND len(json_keys(j, '$.start')) > 0
                   THEN 'start' ELSE 'page' END AS kind,
              j->>'$.page.page_id' AS page_id, j->>'$.page.last_page_id' AS last_page_id,
              j->>'$.page.item' AS item, j->>'$.page.item_type' AS item_type,
              CAST(j->>'$.page.during_time' AS BIGINT) AS during_time FROM ap),
f AS (SELECT mid, min(day) AS first_day FROM m0 WHERE raw_new = '1' GROUP BY mid),
m AS (SELECT m0.*, CASE WHEN raw_new = '1' AND day <> first_day THEN '0' ELSE raw_new END AS is_new
      FROM m0 LEFT JOIN f USING (mid)),
pages AS (SELECT * FROM m WHERE kind = 'page')
"""
_MESSAGES_SQL = "WITH " + _MESSAGE_CTES

BASE_LOG_SPLIT_SQL = _MESSAGES_SQL + """
SELECT kind AS stream, mid, ts, is_new, page_id, last_page_id, item, item_type FROM m
UNION ALL
SELECT 'display', mid, ts, is_new, page_id, NULL, d.item, d.item_type
FROM (SELECT *, unnest(json_transform(j->'$.displays', '[{"item":"VARCHAR","item_type":"VARCHAR"}]')) AS d
      FROM pages)
"""

DAILY_UNIQUE_VISITOR_SQL = _MESSAGES_SQL + """,
e AS (SELECT *, row_number() OVER (PARTITION BY mid, day ORDER BY ts, page_id NULLS FIRST, vc NULLS FIRST,
                                   ch NULLS FIRST, ar NULLS FIRST, is_new NULLS FIRST) AS rn
      FROM pages WHERE last_page_id IS NULL OR last_page_id = '')
SELECT mid, day, ts, page_id, vc, ch, ar, is_new FROM e WHERE rn = 1
"""

USER_JUMP_DETAIL_SQL = _MESSAGES_SQL + """
SELECT e.mid, e.ts, e.page_id, e.vc, e.ch, e.ar, e.is_new
FROM pages e
WHERE (e.last_page_id IS NULL OR e.last_page_id = '')
  AND (SELECT count(*) FROM pages o WHERE o.mid = e.mid AND o.ts >= e.ts
          AND epoch_us(o.ts) < epoch_us(e.ts) + 10000000) = 1
"""

VISITOR_STATS_SQL = DAILY_UNIQUE_VISITOR_SQL.replace(
    "SELECT mid, day, ts, page_id, vc, ch, ar, is_new FROM e WHERE rn = 1", """,
dv AS (SELECT * FROM e WHERE rn = 1),
uj AS (SELECT x.* FROM pages x WHERE (x.last_page_id IS NULL OR x.last_page_id = '')
         AND (SELECT count(*) FROM pages o WHERE o.mid = x.mid AND o.ts >= x.ts
                 AND epoch_us(o.ts) < epoch_us(x.ts) + 10000000) = 1),
u AS (SELECT ts, vc, ch, ar, is_new, 0 AS uv, 1 AS pv,
             CASE WHEN last_page_id IS NULL OR last_page_id = '' THEN 1 ELSE 0 END AS sv, 0 AS uj,
             coalesce(during_time, 0) AS dur FROM pages
      UNION ALL SELECT ts, vc, ch, ar, is_new, 1, 0, 0, 0, 0 FROM dv
      UNION ALL SELECT ts, vc, ch, ar, is_new, 0, 0, 0, 1, 0 FROM uj),
w AS (SELECT *, CAST(floor(epoch_us(ts) / 10000000) AS BIGINT) * 10 AS s FROM u)
SELECT strftime(make_timestamp(s * 1000000), '%Y-%m-%d %H:%M:%S') AS stt,
       strftime(make_timestamp((s + 10) * 1000000), '%Y-%m-%d %H:%M:%S') AS edt,
       vc, ch, ar, is_new, CAST(sum(uv) AS BIGINT) AS uv_ct, CAST(sum(pv) AS BIGINT) AS pv_ct,
       CAST(sum(sv) AS BIGINT) AS sv_ct, CAST(sum(uj) AS BIGINT) AS uj_ct, CAST(sum(dur) AS BIGINT) AS dur_sum
FROM w GROUP BY s, vc, ch, ar, is_new""")

KEYWORD_STATS_SQL = _MESSAGES_SQL + """,
k AS (SELECT ts, unnest(regexp_extract_all(lower(item), '[\\p{L}\\p{Nd}]+')) AS keyword
      FROM pages WHERE page_id = 'good_list' AND item IS NOT NULL),
w AS (SELECT *, CAST(floor(epoch_us(ts) / 10000000) AS BIGINT) * 10 AS s FROM k)
SELECT keyword, count(*) AS ct, 'SEARCH' AS source,
       strftime(make_timestamp(s * 1000000), '%Y-%m-%d %H:%M:%S') AS stt,
       strftime(make_timestamp((s + 10) * 1000000), '%Y-%m-%d %H:%M:%S') AS edt
FROM w GROUP BY keyword, s
"""

_CHANGE_CTES = """
d AS (SELECT DISTINCT value FROM db_binlog),
p AS (SELECT CAST(value AS JSON) AS j FROM d
      WHERE json_valid(value) AND json_type(value) = 'OBJECT' AND (value::JSON->>'$.op') IS NOT NULL
        AND (value::JSON->>'$.source.db') IS NOT NULL AND (value::JSON->>'$.source.table') IS NOT NULL),
c0 AS (SELECT j->>'$.source.db' AS database, j->>'$.source.table' AS "table",
              CASE WHEN lower(j->>'$.op') IN ('create', 'bootstrap-insert') THEN 'insert'
                   ELSE lower(j->>'$.op') END AS type,
              j, make_timestamp(CAST(j->>'$.ts_ms' AS BIGINT) * 1000) AS ts,
              CAST(j->>'$.source.pos' AS BIGINT) AS pos FROM p),
c1 AS (SELECT database, "table", type,
              CAST(CASE WHEN type = 'delete' THEN j->'$.before' ELSE j->'$.after' END
                   AS MAP(VARCHAR, VARCHAR)) AS data, ts, pos FROM c0),
changes AS (SELECT * FROM c1 WHERE "table" <> '' AND data IS NOT NULL AND cardinality(data) > 0)
"""
_CHANGES_SQL = "WITH " + _CHANGE_CTES

CDC_NORMALIZE_SQL = _CHANGES_SQL + """
SELECT database, "table", type, data, ts, pos FROM changes
"""

CDC_SNAPSHOT_SQL = _CHANGES_SQL + """,
k AS (SELECT *, TRY_CAST(data['id'] AS BIGINT) AS id FROM changes),
l AS (SELECT *, row_number() OVER (PARTITION BY "table", id ORDER BY pos DESC) AS rn FROM k WHERE id IS NOT NULL)
SELECT "table", id, data, type, pos, ts FROM l WHERE rn = 1 AND type <> 'delete'
"""

ROUTED_SQL = _CHANGES_SQL + """,
rules AS (SELECT DISTINCT * FROM table_process WHERE sink_type IN ('kafka', 'hbase')),
routed AS (SELECT r.sink_type, r.sink_table, c."table", c.type, c.pos, c.ts,
                  map_from_entries(list_filter(map_entries(c.data),
                                   lambda e: list_contains(string_split(r.sink_columns, ','), e.key))) AS data,
                  r.sink_pk
           FROM changes c JOIN rules r ON c."table" = r.source_table AND c.type = r.operate_type)
"""

CDC_ROUTE_SQL = ROUTED_SQL + """
SELECT sink_type, sink_table, "table", type, pos, ts, data FROM routed
"""

DIM_TABLES_SQL = ROUTED_SQL + """,
k AS (SELECT *, data[sink_pk] AS pk FROM routed WHERE sink_type = 'hbase'),
l AS (SELECT *, row_number() OVER (PARTITION BY sink_table, pk ORDER BY pos DESC) AS rn FROM k WHERE pk IS NOT NULL)
SELECT sink_table, pk, data, pos FROM l WHERE rn = 1 AND type <> 'delete'
"""

_WIDE_CTES = _CHANGE_CTES + """,
cur AS (SELECT * FROM (SELECT *, TRY_CAST(data['id'] AS BIGINT) AS id,
                              row_number() OVER (PARTITION BY "table", TRY_CAST(data['id'] AS BIGINT)
                                                 ORDER BY pos DESC) AS rn
                       FROM changes) WHERE rn = 1 AND type <> 'delete' AND id IS NOT NULL),
o AS (SELECT TRY_CAST(data['id'] AS BIGINT) AS order_id, TRY_CAST(data['user_id'] AS BIGINT) AS user_id,
             TRY_CAST(data['province_id'] AS BIGINT) AS province_id, data['order_status'] AS order_status,
             TRY_CAST(data['total_amount'] AS DECIMAL(16,2)) AS total_amount,
             TRY_CAST(data['original_total_amount'] AS DECIMAL(16,2)) AS original_total_amount,
             TRY_CAST(data['activity_reduce_amount'] AS DECIMAL(16,2)) AS activity_reduce_amount,
             TRY_CAST(data['coupon_reduce_amount'] AS DECIMAL(16,2)) AS coupon_reduce_amount,
             TRY_CAST(data['feight_fee'] AS DECIMAL(16,2)) AS feight_fee,
             TRY_CAST(data['create_time'] AS TIMESTAMP) AS create_time
      FROM changes WHERE "table" = 'order_info' AND type = 'insert'),
l AS (SELECT TRY_CAST(data['id'] AS BIGINT) AS detail_id, TRY_CAST(data['order_id'] AS BIGINT) AS order_id,
             TRY_CAST(data['sku_id'] AS BIGINT) AS sku_id, data['sku_name'] AS sku_name,
             TRY_CAST(data['sku_num'] AS BIGINT) AS sku_num,
             TRY_CAST(data['order_price'] AS DECIMAL(16,2)) AS order_price,
             TRY_CAST(data['split_total_amount'] AS DECIMAL(16,2)) AS split_total_amount,
             TRY_CAST(data['split_activity_amount'] AS DECIMAL(16,2)) AS split_activity_amount,
             TRY_CAST(data['split_coupon_amount'] AS DECIMAL(16,2)) AS split_coupon_amount,
             TRY_CAST(data['create_time'] AS TIMESTAMP) AS line_time
      FROM changes WHERE "table" = 'order_detail' AND type = 'insert'),
sku AS (SELECT id, data['sku_name'] AS sku_name, TRY_CAST(data['price'] AS DECIMAL(16,2)) AS price,
               TRY_CAST(data['spu_id'] AS BIGINT) AS spu_id, TRY_CAST(data['tm_id'] AS BIGINT) AS tm_id,
               TRY_CAST(data['category3_id'] AS BIGINT) AS category3_id FROM cur WHERE "table" = 'sku_info'),
spu AS (SELECT id, data['spu_name'] AS spu_name FROM cur WHERE "table" = 'spu_info'),
tm AS (SELECT id, data['tm_name'] AS tm_name FROM cur WHERE "table" = 'base_trademark'),
c3 AS (SELECT id, data['name'] AS name FROM cur WHERE "table" = 'base_category3'),
usr AS (SELECT id, data['gender'] AS gender, TRY_CAST(data['birthday'] AS DATE) AS birthday
        FROM cur WHERE "table" = 'user_info'),
prov AS (SELECT id, data['name'] AS name, data['area_code'] AS area_code, data['iso_code'] AS iso_code,
                data['iso_3166_2'] AS iso_3166_2 FROM cur WHERE "table" = 'base_province'),
wide AS (
  SELECT l.detail_id, o.order_id, o.user_id, l.sku_id,
         CASE WHEN sku.id IS NOT NULL THEN sku.sku_name ELSE l.sku_name END AS sku_name,
         l.sku_num, l.order_price, l.split_total_amount, l.split_activity_amount, l.split_coupon_amount,
         o.order_status, o.total_amount, o.original_total_amount, o.activity_reduce_amount,
         o.coupon_reduce_amount, o.feight_fee, o.create_time, o.province_id, prov.name AS province_name,
         prov.area_code AS province_area_code, prov.iso_code AS province_iso_code,
         prov.iso_3166_2 AS province_3166_2_code,
         CAST(trunc((CAST(o.create_time AS DATE) - usr.birthday) / 365) AS INTEGER) AS user_age,
         usr.gender AS user_gender, sku.spu_id, spu.spu_name, sku.tm_id, tm.tm_name, sku.category3_id,
         c3.name AS category3_name
  FROM o JOIN l ON l.order_id = o.order_id
             AND epoch_us(l.line_time) - epoch_us(o.create_time) BETWEEN -5000000 AND 5000000
  LEFT JOIN usr ON usr.id = o.user_id LEFT JOIN prov ON prov.id = o.province_id
  LEFT JOIN sku ON sku.id = l.sku_id LEFT JOIN spu ON spu.id = sku.spu_id
  LEFT JOIN tm ON tm.id = sku.tm_id LEFT JOIN c3 ON c3.id = sku.category3_id),
pay AS (SELECT TRY_CAST(data['id'] AS BIGINT) AS payment_id, TRY_CAST(data['order_id'] AS BIGINT) AS order_id,
               TRY_CAST(data['user_id'] AS BIGINT) AS user_id,
               TRY_CAST(data['total_amount'] AS DECIMAL(16,2)) AS total_amount,
               data['payment_type'] AS payment_type, data['subject'] AS subject,
               TRY_CAST(data['create_time'] AS TIMESTAMP) AS payment_create_time,
               TRY_CAST(data['callback_time'] AS TIMESTAMP) AS callback_time
        FROM changes WHERE "table" = 'payment_info' AND type = 'insert'),
pwide AS (
  SELECT p.payment_id, p.order_id, w.detail_id, p.user_id, p.total_amount, p.payment_type, p.subject,
         p.payment_create_time, p.callback_time, w.create_time AS order_create_time, w.sku_id, w.sku_num,
         w.split_total_amount, w.province_id, w.province_name, w.spu_id, w.tm_id, w.category3_id
  FROM pay p JOIN wide w ON w.order_id = p.order_id
       AND epoch_us(w.create_time) - epoch_us(p.callback_time) BETWEEN -1800000000 AND 0)
"""
WIDE_SQL = "WITH " + _WIDE_CTES

ORDER_WIDE_SQL = WIDE_SQL + "SELECT * FROM wide"

PAYMENT_WIDE_SQL = WIDE_SQL + "SELECT * FROM pwide"

PROVINCE_STATS_SQL = WIDE_SQL + """
SELECT strftime(make_timestamp(s * 1000000), '%Y-%m-%d %H:%M:%S') AS stt,
       strftime(make_timestamp((s + 10) * 1000000), '%Y-%m-%d %H:%M:%S') AS edt,
       province_id, max(province_name) AS province_name, max(province_area_code) AS area_code,
       max(province_iso_code) AS iso_code, max(province_3166_2_code) AS iso_3166_2,
       CAST(sum(split_total_amount) AS DECIMAL(16,2)) AS order_amount, count(DISTINCT order_id) AS order_count
FROM (SELECT *, CAST(floor(epoch_us(create_time) / 10000000) AS BIGINT) * 10 AS s FROM wide)
GROUP BY s, province_id
"""

PRODUCT_STATS_SQL = "WITH " + _MESSAGE_CTES + "," + _WIDE_CTES + """,
ins AS (SELECT *, TRY_CAST(data['create_time'] AS TIMESTAMP) AS t, TRY_CAST(data['sku_id'] AS BIGINT) AS sku
        FROM changes WHERE type = 'insert'),
facts AS (
  SELECT TRY_CAST(item AS BIGINT) AS sku_id, ts AS t, 1 AS click, 0 AS disp, 0 AS fav, 0 AS cart,
         NULL::BIGINT AS rnum, NULL::DECIMAL(16,2) AS ramt, NULL::BIGINT AS roid, 0 AS cmt, 0 AS good,
         NULL::BIGINT AS onum, NULL::DECIMAL(16,2) AS oamt, NULL::BIGINT AS ooid,
         NULL::DECIMAL(16,2) AS pamt, NULL::BIGINT AS poid
  FROM pages WHERE page_id = 'good_detail'
  UNION ALL
  SELECT TRY_CAST(d.item AS BIGINT), ts, 0, 1, 0, 0, NULL, NULL, NULL, 0, 0, NULL, NULL, NULL, NULL, NULL
  FROM (SELECT ts, unnest(json_transform(j->'$.displays', '[{"item":"VARCHAR","item_type":"VARCHAR"}]')) AS d
        FROM pages) WHERE d.item_type = 'sku_id'
  UNION ALL SELECT sku, t, 0, 0, 1, 0, NULL, NULL, NULL, 0, 0, NULL, NULL, NULL, NULL, NULL
  FROM ins WHERE "table" = 'favor_info'
  UNION ALL SELECT sku, t, 0, 0, 0, 1, NULL, NULL, NULL, 0, 0, NULL, NULL, NULL, NULL, NULL
  FROM ins WHERE "table" = 'cart_info'
  UNION ALL SELECT sku, t, 0, 0, 0, 0, NULL, TRY_CAST(data['refund_amount'] AS DECIMAL(16,2)),
         TRY_CAST(data['order_id'] AS BIGINT), 0, 0, NULL, NULL, NULL, NULL, NULL
  FROM ins WHERE "table" = 'order_refund_info'
  UNION ALL SELECT sku, t, 0, 0, 0, 0, NULL, NULL, NULL, 1, CASE WHEN data['appraise'] = '1201' THEN 1 ELSE 0 END,
         NULL, NULL, NULL, NULL, NULL
  FROM ins WHERE "table" = 'comment_info'
  UNION ALL SELECT sku_id, create_time, 0, 0, 0, 0, NULL, NULL, NULL, 0, 0, sku_num, split_total_amount, order_id,
         NULL, NULL FROM wide
  UNION ALL SELECT sku_id, callback_time, 0, 0, 0, 0, NULL, NULL, NULL, 0, 0, NULL, NULL, NULL,
         split_total_amount, order_id FROM pwide),
agg AS (
  SELECT CAST(floor(epoch_us(t) / 10000000) AS BIGINT) * 10 AS s, sku_id,
         sum(disp) AS display_ct, sum(click) AS click_ct, sum(fav) AS favor_ct, sum(cart) AS cart_ct,
         coalesce(sum(onum), 0) AS order_sku_num, coalesce(sum(oamt), 0) AS order_amount,
         count(DISTINCT ooid) AS order_ct, coalesce(sum(pamt), 0) AS payment_amount,
         count(DISTINCT poid) AS paid_order_ct, count(DISTINCT roid) AS refund_order_ct,
         coalesce(sum(ramt), 0) AS refund_amount, sum(cmt) AS comment_ct, sum(good) AS good_comment_ct
  FROM facts WHERE sku_id IS NOT NULL AND t IS NOT NULL GROUP BY 1, 2)
SELECT strftime(make_timestamp(s * 1000000), '%Y-%m-%d %H:%M:%S') AS stt,
       strftime(make_timestamp((s + 10) * 1000000), '%Y-%m-%d %H:%M:%S') AS edt,
       a.sku_id, sku.sku_name, sku.price AS sku_price, sku.spu_id, spu.spu_name, sku.tm_id, tm.tm_name,
       sku.category3_id, c3.name AS category3_name,
       CAST(display_ct AS BIGINT) AS display_ct, CAST(click_ct AS BIGINT) AS click_ct,
       CAST(favor_ct AS BIGINT) AS favor_ct, CAST(cart_ct AS BIGINT) AS cart_ct,
       CAST(order_sku_num AS BIGINT) AS order_sku_num, CAST(order_amount AS DECIMAL(16,2)) AS order_amount,
       order_ct, CAST(payment_amount AS DECIMAL(16,2)) AS payment_amount, paid_order_ct, refund_order_ct,
       CAST(refund_amount AS DECIMAL(16,2)) AS refund_amount, CAST(comment_ct AS BIGINT) AS comment_ct,
       CAST(good_comment_ct AS BIGINT) AS good_comment_ct
FROM agg a LEFT JOIN sku ON sku.id = a.sku_id LEFT JOIN spu ON spu.id = sku.spu_id
LEFT JOIN tm ON tm.id = sku.tm_id LEFT JOIN c3 ON c3.id = sku.category3_id
"""

APP_LOG_QUARANTINE_SQL = """
SELECT ingest_ts, value FROM app_log
WHERE NOT CASE WHEN json_valid(value)
               THEN coalesce(json_type(value) = 'OBJECT' AND json_type(value, '$.common.mid') = 'VARCHAR'
                             AND json_type(value, '$.ts') IN ('UBIGINT', 'BIGINT'), false)
               ELSE false END
"""

DB_BINLOG_QUARANTINE_SQL = """
SELECT ingest_ts, value FROM db_binlog
WHERE NOT CASE WHEN json_valid(value)
               THEN coalesce(json_type(value) = 'OBJECT' AND json_extract_string(value, '$.op') IS NOT NULL
                             AND json_extract_string(value, '$.source.db') IS NOT NULL
                             AND json_extract_string(value, '$.source.table') IS NOT NULL, false)
               ELSE false END
"""


def app_log_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw application-log values that are not valid messages, with their arrival time."""
    use_utc(spark)
    from shopflow.sources.app_log import quarantined_messages
    return quarantined_messages(spark, data_dir)


def db_binlog_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change-feed messages that cannot be parsed, with their arrival time."""
    use_utc(spark)
    from shopflow.sources.cdc import quarantined_changes
    return quarantined_changes(spark, data_dir)


def merged_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partial wide order lines with their missing fields filled from a second delivery of the same line."""
    return merge_wide_rows(load_table(spark, data_dir, "order_wide_part"),
                           load_table(spark, data_dir, "order_wide_fill"), "detail_id")


_MERGED_FIELDS = ["order_id", "user_id", "order_status", "create_time", "total_amount", "original_total_amount",
                  "activity_reduce_amount", "coupon_reduce_amount", "feight_fee", "sku_id", "sku_name", "sku_num",
                  "order_price", "split_total_amount", "split_activity_amount", "split_coupon_amount"]
MERGED_ORDER_LINES_SQL = f"""
SELECT p.detail_id, {", ".join(f"coalesce(p.{c}, f.{c}) AS {c}" for c in _MERGED_FIELDS)}
FROM order_wide_part p LEFT JOIN order_wide_fill f ON f.detail_id = p.detail_id
"""
