import pytest

from shopflow.plans import joined_layer, refresh, warehouse, weblog
from shopflow.sinks.topics import read_topic_batch
from shopflow.sources.tables import TABLE_SCHEMAS
from tests.oracle import assert_same


@pytest.mark.parametrize("job, sql", [
    (joined_layer.lost_facts, joined_layer.LOST_FACTS_SQL),
    (joined_layer.dimension_history, joined_layer.DIMENSION_HISTORY_SQL),
    (refresh.daily_board, refresh.DAILY_BOARD_SQL),
    (weblog.watched_requests, weblog.WATCHED_REQUESTS_SQL),
    (warehouse.merged_order_lines, warehouse.MERGED_ORDER_LINES_SQL),
])
def test_job_matches_sql(spark, sf_small, job, sql):
    assert_same(job(spark, sf_small), sql, sf_small)


def test_joined_layer_publishes_each_record_once(spark, sf_small, tmp_path):
    out = str(tmp_path / "layer")
    first = joined_layer.publish_joined_layer(spark, sf_small, out)
    assert "dwm_order_wide" in first.computed and "dimensions/dim_sku_info" in first.computed
    again = joined_layer.publish_joined_layer(spark, sf_small, out)
    assert again.computed == []
    for topic in joined_layer.TOPICS:
        assert read_topic_batch(spark, f"{out}/topics/{topic}").count() == again.table(topic).count()
    assert_same(joined_layer.published_records(again).drop("value"), joined_layer.PUBLISHED_RECORDS_SQL, sf_small)


@pytest.mark.parametrize("missing", ["db_binlog", "table_process", "a rule"])
def test_joined_layer_without_changes_or_rules(spark, sf_small, tmp_path, missing):
    for name in ("app_log", "db_binlog", "table_process"):
        rows = spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{sf_small}/{name}.parquet")
        if name == missing:
            rows = rows.limit(0)
        elif name == "table_process" and missing == "a rule":
            rows = rows.filter("source_table != 'spu_info'")
        rows.write.parquet(str(tmp_path / "data" / f"{name}.parquet"))
    layer = joined_layer.publish_joined_layer(spark, str(tmp_path / "data"), str(tmp_path / "layer"))
    assert layer.table("dwm_unique_visitor").count() > 0
    lines = layer.table("dwm_order_wide")
    assert (lines.count() > 0) == (missing == "a rule")
    assert lines.filter("spu_name is not null").count() == 0
