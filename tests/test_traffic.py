import pytest
from shopflow.plans import traffic
from tests.oracle import assert_same, duckdb_result

CASES = [
    (traffic.hot_items, traffic.HOT_ITEMS_SQL),
    (traffic.hot_items_top3, traffic.HOT_ITEMS_TOP3_SQL),
    (traffic.hot_items_sql, traffic.HOT_ITEMS_SQL),
    (traffic.page_views, traffic.PAGE_VIEWS_SQL),
    (traffic.unique_visitors, traffic.UNIQUE_VISITORS_SQL),
    (traffic.unique_visitors_bitmap, traffic.UNIQUE_VISITORS_BITMAP_SQL),
    (traffic.pv_uv_sliding, traffic.PV_UV_SLIDING_SQL),
    (traffic.user_window_counts, traffic.USER_WINDOW_COUNTS_SQL),
    (traffic.early_window_updates, traffic.EARLY_WINDOW_UPDATES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_small, job, sql):
    assert_same(job(spark, sf_small), sql, sf_small)


def test_approx_visitors_within_error(spark, sf_small):
    got = {r["window_end"]: r["uv"] for r in traffic.unique_visitors_approx(spark, sf_small).collect()}
    exact = duckdb_result(traffic.UNIQUE_VISITORS_SQL, sf_small)
    assert len(got) == len(exact)
    for we, uv in zip(exact["window_end"], exact["uv"]):
        assert abs(got[we.to_pydatetime()] - uv) <= 0.05 * uv


def test_bitmap_never_exceeds_exact(spark, sf_small):
    exact = {r["window_end"]: r["uv"] for r in traffic.unique_visitors(spark, sf_small).collect()}
    for r in traffic.unique_visitors_bitmap(spark, sf_small).collect():
        assert r["uv"] <= exact[r["window_end"]]


def test_panes_equal_plain_windows(spark):
    from pyspark.sql import functions as F
    from shopflow.operators.windows import sliding_count
    # made-up events around window boundaries, including a row exactly at an end
    rows = [(1, 0), (1, 299), (2, 300), (1, 3599), (1, 3600), (2, 7201), (3, 12345)]
    df = spark.createDataFrame(rows, "item_id long, ts long").withColumn("event_ts", F.timestamp_seconds("ts"))
    panes = sliding_count(df, "event_ts", ["item_id"], 3600, 300).select("item_id", "window_end", "cnt")
    plain = (df.groupBy(F.window("event_ts", "1 hour", "5 minutes"), "item_id").count()
               .select("item_id", F.col("window.end").alias("window_end"), F.col("count").alias("cnt")))
    assert sorted(panes.collect()) == sorted(plain.collect())
