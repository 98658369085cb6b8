import functools
import json

from pyspark.sql import functions as F

from shopflow.plans import sensors, traffic, warehouse
from shopflow.sinks import stores
from tests import fake_clients


def test_key_value_hash_holds_latest_temperature(spark, sf_small, tmp_path):
    latest = sensors.latest_value_per_key(spark, sf_small)
    factory = functools.partial(fake_clients.FileHashClient, str(tmp_path))
    stores.write_key_value(latest, "sensor_temperature", "id", "temperature", factory)
    stores.write_key_value(latest, "sensor_temperature", "id", "temperature", factory)  # rewrite is idempotent
    stored = {}
    for rec in fake_clients.read_lines(str(tmp_path), "hash"):
        stored[rec["field"]] = rec["value"]
    want = {r["id"]: str(r["temperature"]) for r in latest.collect()}
    assert stored == want and stored


def test_documents_with_rejects_and_channel(spark, sf_small, tmp_path):
    board = traffic.pv_uv_sliding(spark, sf_small).filter(F.col("window_start") < F.lit("2025-11-20 03:00:00"))
    rows = board.collect()
    rejected_id = str(rows[0]["window_end"])
    factory = functools.partial(fake_clients.FileIndexClient, str(tmp_path), [rejected_id])
    stores.write_documents(board, "pv_uv", "window_end", factory, rejects_path=str(tmp_path / "rejects"))
    indexed = fake_clients.read_lines(str(tmp_path), "index")
    assert len(indexed) == len(rows) - 1
    rejects = spark.read.json(str(tmp_path / "rejects")).collect()
    assert [r["id"] for r in rejects] == [rejected_id]
    assert json.loads(rejects[0]["data"])["pv"] == rows[0]["pv"]
    stores.publish_results(board, functools.partial(fake_clients.FileChannelClient, str(tmp_path)))
    sent = fake_clients.read_lines(str(tmp_path), "channel")
    assert len(sent) == len(rows) and set(json.loads(sent[0])) == {"window_start", "window_end", "pv", "uv"}


def test_statistics_round_trip_through_jdbc(spark, sf_small):
    stats = warehouse.province_stats(spark, sf_small)
    url = "jdbc:derby:memory:shopstats;create=true"
    props = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    stores.write_jdbc(stats, url, "PROVINCE_STATS", properties=props, mode="overwrite")
    back = stores.read_jdbc(spark, url, "PROVINCE_STATS", properties=props)
    assert back.count() == stats.count() > 0
    cols = [c.upper() for c in stats.columns]
    assert [c.upper() for c in back.columns] == cols


def test_routed_facts_land_in_their_topics(spark, sf_small, tmp_path):
    routed = warehouse.cdc_route(spark, sf_small).filter(F.col("sink_type") == "kafka")
    stores.write_routed(routed, str(tmp_path / "topics"))
    back = spark.read.json(str(tmp_path / "topics"))
    counts = {r["sink_table"]: r["count"] for r in back.groupBy("sink_table").count().collect()}
    want = {r["sink_table"]: r["count"] for r in routed.groupBy("sink_table").count().collect()}
    assert counts == want and "dwd_order_info" in counts
