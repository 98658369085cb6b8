import os

import pytest

from pyspark.sql import Window
from pyspark.sql import functions as F

from shopflow.plans import traffic
from shopflow.sinks.topics import as_message
from shopflow.streaming import hot_items as stream_hot_items
from tests.oracle import assert_same


def _write_behavior_topic(spark, sf_dir, topic, parts=4):
    """Replay behaviour rows as CSV messages, in time order, over several files."""
    rows = spark.read.parquet(os.path.join(sf_dir, "behavior_log.parquet"))
    last = rows.agg(F.max("ts")).first()[0]
    # a far-future pv row closes every window of the real rows
    closing = spark.createDataFrame([(0, -1, 0, "pv", last + 10 * 86400)], rows.schema)
    allrows = rows.unionByName(closing)
    values = allrows.select(F.concat_ws(",", *[F.coalesce(F.col(c).cast("string"), F.lit(""))
                                              for c in rows.columns]).alias("value"), "ts")
    values = values.withColumn("part", F.ntile(parts).over(Window.orderBy("ts")))
    for p in range(1, parts + 1):
        (values.filter(F.col("part") == p).select(F.lit(None).cast("string").alias("key"), "value")
               .coalesce(1).write.mode("overwrite").json(f"{topic}/part={p:03d}"))
    return last


def test_stream_equals_batch_and_survives_restart(spark, sf_small, tmp_path):
    source, sink, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    last = _write_behavior_topic(spark, sf_small, source)
    q = stream_hot_items.start_hot_items(spark, source, sink, ckpt, n=3, available_now=True, files_per_trigger=1)
    q.awaitTermination(300)
    # a restart from the checkpoint finds nothing new and publishes nothing twice
    q = stream_hot_items.start_hot_items(spark, source, sink, ckpt, n=3, available_now=True)
    q.awaitTermination(300)
    got = stream_hot_items.read_ranked(spark, sink)
    want = traffic.hot_items_top3(spark, sf_small)
    cutoff = F.timestamp_seconds(F.lit(last + 3600))
    got = got.filter(F.col("window_end") <= cutoff)
    assert got.count() == want.count() > 0
    assert got.exceptAll(want).count() == 0


def test_message_keys_are_stable(spark):
    df = spark.createDataFrame([(1, "a")], "k long, v string")
    msg = as_message(df, "k").first()
    assert msg["key"] == "1" and msg["value"] == '{"k":1,"v":"a"}'


def test_log_split_stream_equals_batch_after_restart(spark, sf_small, tmp_path):
    from shopflow.plans import warehouse
    from shopflow.streaming import log_split

    raw = spark.read.parquet(os.path.join(sf_small, "app_log.parquet"))
    source = str(tmp_path / "raw")
    # replay in arrival order over several files
    ordered = raw.withColumn("part", F.ntile(4).over(Window.orderBy("ingest_ts")))
    for p in range(1, 5):
        ordered.filter(F.col("part") == p).drop("part").coalesce(1).write.parquet(f"{source}/p{p}")
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    flat = str(tmp_path / "flat")
    # the stream reads one folder; first two files, then a restart with the rest
    for p in (1, 2):
        spark.read.parquet(f"{source}/p{p}").write.mode("append").parquet(flat)
    q = log_split.start_log_split(spark, flat, out, ckpt, available_now=True)
    q.awaitTermination(300)
    for p in (3, 4):
        spark.read.parquet(f"{source}/p{p}").write.mode("append").parquet(flat)
    q = log_split.start_log_split(spark, flat, out, ckpt, available_now=True)
    q.awaitTermination(300)
    got = log_split.read_records(spark, out)
    want = warehouse.base_log_split(spark, sf_small)
    assert got.count() == want.count() > 0
    assert got.exceptAll(want).count() == 0


def test_stored_log_streams_to_the_batch_result(spark, sf_small):
    from shopflow.plans import warehouse
    from shopflow.streaming import log_split

    assert_same(log_split.split_stored_log(spark, sf_small), warehouse.BASE_LOG_SPLIT_SQL, sf_small)


def _message(mid: str, ts_ms: int) -> str:
    """A made-up page log."""
    return f'{{"common": {{"mid": "{mid}", "is_new": "1"}}, "page": {{"page_id": "home"}}, "ts": {ts_ms}}}'


def test_log_split_keeps_late_messages_and_drops_late_copies(spark, tmp_path):
    from shopflow.streaming import log_split

    start = 1_763_720_272_000
    first = [("2025-11-21 12:00:00", _message("a", start)), ("2025-11-21 12:00:00", "no message")]
    late = [("2025-11-21 10:00:00", _message("b", start - 7_200_000)), ("2025-11-22 12:00:00", _message("a", start)),
            ("2025-11-22 12:00:00", _message("a", start + 86_400_000))]
    out = str(tmp_path / "out")
    for number, rows in enumerate((first, late, late)):
        batch = spark.createDataFrame(rows, "ingest_ts string, value string").withColumn("ingest_ts", F.to_timestamp("ingest_ts"))
        log_split.process_batch(batch, min(number, 1), out)
    got = sorted((r.mid, r.is_new) for r in log_split.read_records(spark, out).collect())
    assert got == [("a", "0"), ("a", "1"), ("b", "1")]


def test_log_split_caches_nothing_beyond_a_batch_and_reads_it_without_a_shuffle(spark, tmp_path):
    from shopflow.streaming import log_split
    from shopflow.streaming.commits import BatchStore

    day, out = 86_400_000, str(tmp_path / "out")
    cached = spark.sparkContext._jsc.getPersistentRDDs().size()
    first = [_message("a", day), _message("a", day), None, None, "", "no message"]
    again = [_message("a", day), _message("a", 2 * day), None, "", "no message"]
    for number, values in enumerate((first, again)):
        log_split.process_batch(spark.createDataFrame([(None, v) for v in values], "ingest_ts timestamp, value string"), number, out)
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == cached
    assert sorted((r.mid, r.is_new) for r in log_split.read_records(spark, out).collect()) == [("a", "0"), ("a", "1")]
    store = BatchStore(spark, out)
    # Texts count once however often they come; missing ones, which equal nothing, once a batch.
    assert sorted(str(r.value) for r in store.read("quarantine", log_split.RAW_SCHEMA).collect()) == ["", "None", "None", "no message"]
    plan = store.read("records", log_split.RECORD_SCHEMA)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Join" not in plan


def test_stopped_batch_counts_once(spark, tmp_path, monkeypatch):
    from shopflow.streaming import commits, log_split

    batch = spark.createDataFrame([(None, _message("a", 1_763_720_272_000))], "ingest_ts timestamp, value string")
    out = str(tmp_path / "out")
    with monkeypatch.context() as patched:
        patched.setattr(commits.BatchStore, "commit", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            log_split.process_batch(batch, 0, out)
    assert log_split.read_records(spark, out).count() == 0
    log_split.process_batch(batch, 0, out)
    assert log_split.read_records(spark, out).count() == 1


def test_login_pairs_stream_equals_batch(spark, sf_small, tmp_path):
    from shopflow.plans import logins
    from shopflow.streaming.ordered_state import login_fail_pairs_stream

    rows = spark.read.parquet(os.path.join(sf_small, "login_log.parquet"))
    last = rows.agg(F.max("ts")).first()[0]
    closing = spark.createDataFrame([(-1, "0.0.0.0", "success", last + 86400)], rows.schema)
    ordered = rows.unionByName(closing).withColumn("part", F.ntile(3).over(Window.orderBy("ts")))
    source = str(tmp_path / "logins")
    for p in range(1, 4):
        ordered.filter(F.col("part") == p).drop("part").coalesce(1).write.parquet(f"{source}/p{p}")
    stream = spark.readStream.schema(rows.schema).option("maxFilesPerTrigger", 1) \
        .option("recursiveFileLookup", "true").parquet(source)
    q = (login_fail_pairs_stream(stream).writeStream.outputMode("append").format("memory")
         .queryName("login_pairs_out").option("checkpointLocation", str(tmp_path / "ckpt"))
         .trigger(availableNow=True).start())
    q.awaitTermination(300)
    got = spark.table("login_pairs_out")
    want = logins.login_fail_pairs(spark, sf_small)
    assert got.count() == want.count() > 0
    assert got.exceptAll(want).count() == 0


def test_cdc_stream_matches_batch_dimensions_and_facts(spark, sf_small, tmp_path):
    from shopflow.plans import warehouse
    from shopflow.streaming import cdc_stream

    raw = spark.read.parquet(os.path.join(sf_small, "db_binlog.parquet"))
    ordered = raw.withColumn("part", F.ntile(3).over(Window.orderBy("ingest_ts")))
    source, out, ckpt = str(tmp_path / "feed"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    rules = os.path.join(sf_small, "table_process.parquet")
    for p in range(1, 4):
        ordered.filter(F.col("part") == p).drop("part").coalesce(1).write.mode("append").parquet(source)
        q = cdc_stream.start_cdc_routing(spark, source, rules, out, ckpt, available_now=True)
        q.awaitTermination(300)
    got = cdc_stream.current_dimensions(spark, out)
    want = warehouse.dim_tables(spark, sf_small)
    assert got.count() == want.count() > 0
    key = ["sink_table", "pk", "pos"]
    assert got.select(key).exceptAll(want.select(key)).count() == 0
    facts = cdc_stream.published_facts(spark, out)
    routed = warehouse.cdc_route(spark, sf_small).filter(F.col("sink_type") == "kafka")
    assert facts.count() == routed.count()


def test_order_status_stream_equals_batch_with_long_grace(spark, sf_small, tmp_path):
    from shopflow.plans import orders
    from shopflow.sinks.topics import read_topic_batch
    from shopflow.streaming import order_status
    from shopflow.streaming.merged_store import MergedStore

    rows = spark.read.parquet(os.path.join(sf_small, "order_log.parquet"))
    last = rows.agg(F.max("ts")).first()[0]
    closing = spark.createDataFrame([(-1, "create", None, last + 86400)], rows.schema)
    ordered = rows.unionByName(closing).withColumn("part", F.ntile(3).over(Window.orderBy("ts")))
    source = str(tmp_path / "orders")
    for p in range(1, 4):
        ordered.filter(F.col("part") == p).drop("part").coalesce(1).write.parquet(f"{source}/p{p}")
    stream = spark.readStream.schema(rows.schema).option("maxFilesPerTrigger", 1) \
        .option("recursiveFileLookup", "true").parquet(source)
    out = str(tmp_path / "out")
    order_status.start_order_status(stream, out, str(tmp_path / "ckpt"), grace_s=7200, available_now=True).awaitTermination()
    want = orders.order_status(spark, sf_small)
    stored = order_status.statuses(MergedStore(spark, f"{out}/state", order_status.ORDERS), grace_s=7200)
    published = read_topic_batch(spark, f"{out}/status").select(F.from_json("value", "order_id long, result_state string").alias("r")).select("r.*")
    for got in (stored.filter(F.col("order_id") != -1), published):
        assert got.count() == want.count() > 0
        assert got.exceptAll(want).count() == 0
    timeouts = read_topic_batch(spark, f"{out}/timeouts")
    assert timeouts.count() == want.filter(F.col("result_state") != order_status.PAID).count()


def test_traffic_board_final_documents_equal_batch(spark, sf_small, tmp_path):
    import functools
    import json

    from shopflow.plans import traffic
    from shopflow.streaming.hot_items import behavior_records
    from shopflow.streaming.traffic_board import start_board
    from tests import fake_clients

    source = str(tmp_path / "in")
    last = _write_behavior_topic(spark, sf_small, source, parts=2)
    from shopflow.sinks.topics import read_topic
    records = behavior_records(read_topic(spark, source, files_per_trigger=1))
    q = start_board(records, "pv_uv", functools.partial(fake_clients.FileIndexClient, str(tmp_path)),
                    functools.partial(fake_clients.FileChannelClient, str(tmp_path)), str(tmp_path / "rejects"),
                    str(tmp_path / "ckpt"), available_now=True)
    q.awaitTermination(300)
    latest = {}
    for rec in sorted(fake_clients.read_lines(str(tmp_path), "index"), key=lambda r: r["at"]):
        latest[rec["id"]] = json.loads(rec["doc"])
    want = traffic.pv_uv_sliding(spark, sf_small).filter(F.col("window_end") <= F.timestamp_seconds(F.lit(last + 5)))
    want_rows = {str(r["window_end"]): (r["pv"], r["uv"]) for r in want.collect()}
    got_rows = {k: (v["pv"], v["uv"]) for k, v in latest.items() if k in want_rows}
    assert len(got_rows) == len(want_rows) > 0
    assert got_rows == want_rows


def test_hot_pages_stream_final_rankings_equal_batch(spark, sf_small, tmp_path):
    from shopflow.plans import weblog
    from shopflow.streaming import hot_pages as stream_hot_pages

    raw = spark.read.parquet(os.path.join(sf_small, "access_log.parquet"))
    parsed = weblog.parse_access_lines(raw)
    # lines re-stamped to arrive exactly at their event time, so none is late
    timed = parsed.select(F.coalesce(F.col("ts"), F.col("ingest_ts")).alias("ingest_ts"), "line")
    data = str(tmp_path / "data")
    timed.write.parquet(f"{data}/access_log.parquet")
    ordered = timed.withColumn("part", F.ntile(3).over(Window.orderBy("ingest_ts")))
    source = str(tmp_path / "feed")
    for p in range(1, 4):
        ordered.filter(F.col("part") == p).drop("part").coalesce(1).write.mode("append").parquet(source)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    lines = spark.readStream.schema(timed.schema).option("maxFilesPerTrigger", 1).parquet(source)
    stream_hot_pages.start_hot_pages(lines, out, ckpt, available_now=True).awaitTermination()
    store = stream_hot_pages.MergedStore(spark, f"{out}/state", stream_hot_pages.TABLES)
    want = weblog.hot_pages(spark, data)
    closed = want.filter(F.unix_micros("window_end") <= store.notes["closed"])
    for got, all_of in ((stream_hot_pages.page_ranking().standing(store), want), (stream_hot_pages.latest_rankings(spark, out), closed)):
        assert got.count() == all_of.count() > 0
        assert got.exceptAll(all_of).count() == 0
    assert store.read("rejects").count() == parsed.filter(~F.col("valid")).count()


def test_count_changelog_stream_ends_with_final_counts(spark, sf_small, tmp_path):
    from shopflow.streaming.changelog import changelog_rows, start_count_changelog

    rows = spark.read.parquet(os.path.join(sf_small, "marketing_log.parquet"))
    ordered = rows.withColumn("part", F.ntile(3).over(Window.orderBy("ts")))
    source = str(tmp_path / "marketing")
    for p in range(1, 4):
        ordered.filter(F.col("part") == p).drop("part").coalesce(1).write.parquet(f"{source}/p{p}")
    stream = spark.readStream.schema(rows.schema).option("maxFilesPerTrigger", 1) \
        .option("recursiveFileLookup", "true").parquet(source)
    out = str(tmp_path / "out")
    q = start_count_changelog(stream, "user_id", out, str(tmp_path / "ckpt"), available_now=True)
    q.awaitTermination(300)
    log = spark.read.option("recursiveFileLookup", "true").json(f"{out}/changelog") \
        .select(F.from_json("value", "user_id long, op string, cnt long").alias("m")).select("m.*")
    # replaying the log into a keyed table leaves each user's total
    final = log.filter(F.col("op") != "-U").groupBy("user_id").agg(F.max("cnt").alias("cnt"))
    want = rows.groupBy("user_id").agg(F.count(F.lit(1)).alias("cnt"))
    assert final.exceptAll(want).count() == 0 and final.count() == want.count()
    assert log.filter(F.col("op") == "+I").count() == want.count()
    # one insert, then update pairs
    demo = spark.createDataFrame([(1, 2)], "user_id long, cnt long")
    prev = spark.createDataFrame([(1, 1)], "user_id long, cnt long")
    assert [tuple(r) for r in changelog_rows(demo, prev, "user_id").collect()] == [(1, "-U", 1), (1, "+U", 2)]
