import re

import pytest
from pyspark.sql import functions as F

from shopflow.plans import warehouse
from tests.oracle import assert_same

CASES = [
    (warehouse.base_log_split, warehouse.BASE_LOG_SPLIT_SQL),
    (warehouse.daily_unique_visitor, warehouse.DAILY_UNIQUE_VISITOR_SQL),
    (warehouse.user_jump_detail, warehouse.USER_JUMP_DETAIL_SQL),
    (warehouse.visitor_stats, warehouse.VISITOR_STATS_SQL),
    (warehouse.keyword_stats, warehouse.KEYWORD_STATS_SQL),
    (warehouse.cdc_normalize, warehouse.CDC_NORMALIZE_SQL),
    (warehouse.cdc_snapshot, warehouse.CDC_SNAPSHOT_SQL),
    (warehouse.cdc_route, warehouse.CDC_ROUTE_SQL),
    (warehouse.dim_tables, warehouse.DIM_TABLES_SQL),
    (warehouse.order_wide, warehouse.ORDER_WIDE_SQL),
    (warehouse.payment_wide, warehouse.PAYMENT_WIDE_SQL),
    (warehouse.province_stats, warehouse.PROVINCE_STATS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_small, job, sql):
    assert_same(job(spark, sf_small), sql, sf_small)


def test_product_stats_matches_sql(spark, sf_small):
    assert_same(warehouse.product_stats(spark, sf_small), warehouse.PRODUCT_STATS_SQL, sf_small)


def test_log_records_come_from_one_pass_over_the_messages(spark, tmp_path):
    shown = "array<struct<display_type:string,item:string,item_type:string,order:bigint,pos_id:bigint>>"
    schema = ("kind string, mid string, ts timestamp, is_new string, page_id string, last_page_id string, item string, "
              f"item_type string, displays {shown}")
    display = ("query", "7", "sku_id", 1, 2)
    rows = [("start", "a", None, "1", None, None, None, None, [display]), ("page", "b", None, None, "home", "", "3", "sku_id", None),
            ("page", "c", None, "0", "home", None, None, None, []), ("page", "d", None, "0", "list", "home", "x", "text", [display, None])]
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "messages"))
    records = warehouse.split_logs(spark.read.schema(schema).parquet(str(tmp_path / "messages")))
    assert sorted(map(tuple, records.drop("ts").collect()), key=str) == sorted([
        ("start", "a", "1", None, None, None, None), ("page", "b", None, "home", "", "3", "sku_id"),
        ("page", "c", "0", "home", None, None, None), ("page", "d", "0", "list", "home", "x", "text"),
        ("display", "d", "0", "list", None, "7", "sku_id"), ("display", "d", "0", "list", None, None, None)], key=str)
    assert records._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1


def test_product_windows_are_labelled_after_counting(spark):
    """Made-up activity: missing and odd SKUs, missing times, repeated rows and a window before 1970."""
    shown = "array<struct<display_type:string,item:string,item_type:string,order:bigint,pos_id:bigint>>"
    pages = [(-3, "good_detail", "7", None), (4, "good_detail", "7", [("query", "8", "sku_id", 1, 1), None]), (4, "good_detail", "7", []),
             (9, "good_detail", "x", None), (9, "good_detail", None, None), (None, "good_detail", "7", None), (10, "home", "7", None)]
    msgs = spark.createDataFrame(pages, f"s bigint, page_id string, item string, displays {shown}").select(
        F.lit("page").alias("kind"), F.timestamp_seconds("s").alias("ts"), "page_id", "item", "displays")
    favor = {"id": "1", "sku_id": "8", "create_time": "1970-01-01 00:00:12"}
    changes = spark.createDataFrame([("shop", "favor_info", "insert", favor, None, 1), ("shop", "favor_info", "insert", favor, None, 2),
                                     ("shop", "favor_info", "insert", favor | {"create_time": "soon"}, None, 3)],
                                    "database string, `table` string, type string, data map<string,string>, ts timestamp, pos bigint")
    sold = spark.createDataFrame([(5, 7, 2, 1), (5, 7, 3, 1), (5, None, 1, 2), (None, 7, 1, 3)], "s bigint, sku_id bigint, sku_num bigint, order_id bigint")
    sold = sold.withColumn("split_total_amount", F.lit(1.5).cast("decimal(16,2)")).withColumn("create_time", F.timestamp_seconds("s"))
    found = warehouse.product_statistics(msgs, changes, sold, sold.withColumnRenamed("create_time", "callback_time"))
    measures = ["click_ct", "display_ct", "favor_ct", "order_sku_num", "order_ct", "paid_order_ct"]
    assert sorted(map(tuple, found.select("stt", "edt", "sku_id", *measures).collect())) == [
        ("1969-12-31 23:59:50", "1970-01-01 00:00:00", 7, 1, 0, 0, 0, 0, 0),
        ("1970-01-01 00:00:00", "1970-01-01 00:00:10", 7, 2, 0, 0, 5, 1, 1),
        ("1970-01-01 00:00:00", "1970-01-01 00:00:10", 8, 0, 1, 0, 0, 0, 0),
        ("1970-01-01 00:00:10", "1970-01-01 00:00:20", 8, 0, 0, 2, 0, 0, 0)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert not re.search(r"Aggregate \[[^\]]*stt", plan)


def test_order_lines_are_given_their_province_last(spark):
    changes = spark.createDataFrame([], "database string, `table` string, type string, data map<string,string>, ts timestamp, pos bigint")
    plan = warehouse.wide_order_lines(changes)._jdf.queryExecution().analyzed().toString()
    assert re.search(r"Join LeftOuter, \((\w+)#", plan)[1] == "province_id"
