"""Continuous jobs on shuffled input in several batches, with restarts, against the batch jobs."""

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from shopflow.plans import logins, orders, sensors, traffic, weblog
from shopflow.sinks.topics import read_topic_batch
from shopflow.streaming import active_users, followups, hot_items, hot_pages, login_pairs, order_status, payment_match, rising_alerts, watched_requests
from tests.oracle import assert_same


def same(found, wanted):
    assert found.count() == wanted.count() > 0
    assert found.exceptAll(wanted).count() == 0


@pytest.fixture
def dealt(spark, tmp_path):
    """Writes a stored table again as several files, its rows in random order or in that of a column."""
    def write(sf_dir, table, parts=4, order=None):
        rows = spark.read.parquet(os.path.join(sf_dir, f"{table}.parquet"))
        order = F.col(order) if order else F.xxhash64(F.lit(3), *rows.columns)
        folder = tmp_path / "data" / f"{table}.parquet"
        rows.repartitionByRange(parts, order).write.parquet(str(folder))
        # Streams read files in the order of their times.
        for i, file in enumerate(sorted(folder.glob("part-*"))):
            os.utime(file, (1_700_000_000 + i,) * 2)
        return str(tmp_path / "data")
    return write


def test_hot_items_count_rows_however_late(spark, sf_small, dealt):
    data = dealt(sf_small, "behavior_log")
    same(hot_items.stored_hot_items(spark, data, files_per_trigger=1), traffic.hot_items_top3(spark, sf_small))


def test_late_rows_are_published_again(spark, tmp_path):
    def send(part, rows):
        values = [(None, f"1,{item},0,pv,{ts}") for item, ts in rows]
        spark.createDataFrame(values, "key string, value string").coalesce(1).write.json(str(tmp_path / "in" / part))
        hot_items.start_hot_items(spark, str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt"), n=1,
                                  available_now=True).awaitTermination()
        found = hot_items.read_ranked(spark, str(tmp_path / "out")).filter(F.unix_timestamp("window_end") == 3600).collect()
        return [(r.item_id, r.cnt) for r in found]

    assert send("a", [(1, 0), (2, 10), (2, 3599)]) == []
    assert send("b", [(9, 3601), (9, 9000)]) == [(2, 2)]
    assert send("c", [(1, 5), (1, 6)]) == [(1, 3)]


@pytest.mark.parametrize("parts", [1, 5])
def test_order_status_follows_from_event_times(spark, sf_small, dealt, parts):
    data = dealt(sf_small, "order_log", parts)
    assert_same(order_status.stored_order_status(spark, data, files_per_trigger=1), order_status.ORDER_STATUS_AFTER_GRACE_SQL, sf_small)


def test_status_is_published_after_the_grace_period_and_mended_by_late_events(spark, tmp_path):
    def send(part, rows):
        spark.createDataFrame(rows, "order_id long, event_type string, tx_id string, ts long").coalesce(1).write.parquet(str(tmp_path / "in" / part))
        events = spark.readStream.schema("order_id long, event_type string, tx_id string, ts long").parquet(f"{tmp_path}/in/*")
        order_status.start_order_status(events, str(tmp_path / "out"), str(tmp_path / "ckpt"), available_now=True).awaitTermination()
        rows = read_topic_batch(spark, str(tmp_path / "out" / "status")).select(F.from_json("value", "order_id long, result_state string, batch long").alias("r"))
        return sorted((r.r.batch, r.r.order_id, r.r.result_state) for r in rows.collect())

    first = send("a", [(1, "create", None, 0), (2, "create", None, 0), (2, "pay", "t", 899), (3, "create", None, 3000)])
    assert first == []
    second = send("b", [(4, "create", None, 3700)])
    assert second == [(1, 1, "timeout"), (1, 2, "payed successfully")]
    # A payment within the grace period that is read late counts; later ones and copies change nothing.
    third = send("c", [(1, "pay", "u", 3600), (2, "pay", "t", 899), (2, "create", None, 9000), (5, "pay", "v", 20)])
    assert third == [*second, (2, 1, "payed but already timeout"), (2, 3, "timeout"), (2, 4, "timeout"),
                     (2, 5, "payed but not found created log")]


@pytest.mark.parametrize("parts", [1, 5])
def test_login_pairs_take_late_attempts(spark, sf_small, dealt, parts):
    data = dealt(sf_small, "login_log", parts)
    same(login_pairs.stored_login_pairs(spark, data, files_per_trigger=1), logins.login_fail_pairs(spark, sf_small))


def test_late_attempt_withdraws_an_alert(spark, tmp_path):
    def send(part, rows):
        spark.createDataFrame(rows, "user_id long, ip string, login_state string, ts long").coalesce(1).write.parquet(str(tmp_path / "in" / part))
        attempts = spark.readStream.schema("user_id long, ip string, login_state string, ts long").parquet(f"{tmp_path}/in/*")
        login_pairs.start_login_pairs(attempts, str(tmp_path / "out"), str(tmp_path / "ckpt"), available_now=True).awaitTermination()
        store = login_pairs.MergedStore(spark, f"{tmp_path}/out/state", login_pairs.TABLES)
        return sorted((r.user_id, r.first_fail_ts.second, r.last_fail_ts.second) for r in login_pairs.standing_alerts(store).collect())

    assert send("a", [(1, "x", "fail", 59), (1, "x", "fail", 61), (2, "x", "fail", 5), (2, "y", "fail", 5), (2, "z", "fail", 5)]) == [
        (1, 59, 1), (2, 5, 5), (2, 5, 5)]
    assert send("b", [(1, "x", "success", 60), (2, "y", "fail", 5), (1, "x", "fail", 62)]) == [(1, 1, 2), (2, 5, 5), (2, 5, 5)]
    kinds = [F.get_json_object("value", "$.kind").alias("kind")]
    assert sorted(r.kind for r in read_topic_batch(spark, f"{tmp_path}/out/alerts").select(*kinds).collect()) == ["raised", "raised", "raised", "withdrawn"]


@pytest.mark.parametrize("parts", [1, 4])
def test_hot_pages_judge_each_line_at_its_arrival(spark, sf_small, dealt, tmp_path, parts):
    data = dealt(sf_small, "access_log", parts, order="ingest_ts")
    same(hot_pages.stored_hot_pages(spark, data, files_per_trigger=1), weblog.hot_pages(spark, sf_small))


@pytest.mark.parametrize("seconds", [[], [0, 5, 4000, 3999, 9000]])
def test_published_rankings_are_not_ranked_again(spark, tmp_path, monkeypatch, seconds):
    # made-up lines, two of them in windows that are open at the end
    lines = [(1_763_596_800 + i, f"1.1.1.1 - - 20/11/2025:{t // 3600:02d}:{t // 60 % 60:02d}:{t % 60:02d} +0000 GET /p{i % 2}") for i, t in enumerate(seconds)]
    rows = spark.createDataFrame(lines, "ingest_ts long, line string").select(F.timestamp_seconds("ingest_ts").alias("ingest_ts"), "line")
    rows.coalesce(1).write.parquet(str(tmp_path / "access_log.parquet"))
    monkeypatch.delattr(hot_pages.WindowRanking, "standing")
    found, wanted = (job(spark, str(tmp_path)) for job in (hot_pages.stored_hot_pages, weblog.hot_pages))
    assert sorted(found.collect()) == sorted(wanted.collect()) and bool(seconds) == (found.count() > 0)


def test_lines_too_late_are_kept_apart_wherever_batches_end(spark, tmp_path):
    at = lambda s: f"20/11/2025:{s // 3600:02d}:{s // 60 % 60:02d}:{s % 60:02d}"
    sent = [(i, t, f"/p{i % 3}") for i, t in enumerate([0, 5, 4000, 3, 4000, 3330, 3344, 4000, 7000, 7000])]
    arrival = [0, 1, 2, 2, 3, 3, 3, 3, 4, 5]
    lines = spark.createDataFrame([(1_763_596_800 + a, f"1.1.1.1 - - {at(t)} +0000 GET {url}") for a, (_, t, url) in zip(arrival, sent)],
                                  "ingest_ts long, line string").select(F.timestamp_seconds("ingest_ts").alias("ingest_ts"), "line")
    rows = lines.collect()
    lines.write.parquet(str(tmp_path / "all" / "access_log.parquet"))
    for i, row in enumerate(rows):
        spark.createDataFrame([row], lines.schema).coalesce(1).write.parquet(str(tmp_path / "in" / f"{i:02d}"))
        stream = spark.readStream.schema(lines.schema).parquet(f"{tmp_path}/in/*")
        hot_pages.start_hot_pages(stream, str(tmp_path / "out"), str(tmp_path / "ckpt"), available_now=True).awaitTermination()
    store = hot_pages.MergedStore(spark, f"{tmp_path}/out/state", hot_pages.TABLES)
    same(hot_pages.page_ranking().standing(store), weblog.hot_pages(spark, str(tmp_path / "all")))
    same(store.read("late"), weblog.too_late_requests(spark, str(tmp_path / "all")))


@pytest.mark.parametrize("parts", [1, 4])
def test_payments_match_receipts_however_they_interleave(spark, sf_small, dealt, parts):
    for table in ("order_log", "receipt_log"):
        data = dealt(sf_small, table, parts)
    assert_same(payment_match.stored_payment_match(spark, data, files_per_trigger=1), orders.TX_PAY_MATCH_SQL, sf_small)


def test_unmatched_payment_is_reported_once_and_withdrawn_by_a_late_receipt(spark, tmp_path):
    schema = payment_match.TABLES["transactions"].schema

    def send(part, rows):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(tmp_path / "in" / part))
        sides = spark.readStream.schema(schema).parquet(f"{tmp_path}/in/*")
        payment_match.start_payment_match(sides, str(tmp_path / "out"), str(tmp_path / "ckpt"), available_now=True).awaitTermination()
        read = lambda status: [(status, r.tx, r.kind) for r in read_topic_batch(spark, f"{tmp_path}/out/{status}").select(
            F.get_json_object("value", "$.tx_id").alias("tx"), F.get_json_object("value", "$.kind").alias("kind")).collect()]
        return sorted(x for status in payment_match.STATUSES for x in read(status))

    assert send("a", [("a", 100, 1, None, None), ("b", 100, 2, 103, "x"), ("c", 900, 3, None, None)]) == [("matched", "b", "reported")]
    second = [("matched", "b", "reported"), ("unmatched_pay", "a", "reported")]
    assert send("b", [("d", None, None, 900, "x")]) == second
    assert send("c", [("a", None, None, 101, None)]) == sorted([*second, ("matched", "a", "reported"), ("unmatched_pay", "a", "withdrawn")])


def test_active_users_stay_near_the_exact_numbers(spark, sf_small, dealt):
    data = dealt(sf_small, "behavior_log", 3)
    found = {r.day: r for r in active_users.stored_active_users(spark, data, files_per_trigger=1).collect()}
    views = spark.read.parquet(os.path.join(sf_small, "behavior_log.parquet")).filter("behavior = 'pv'")
    days = {}
    for r in views.select("user_id", F.to_date(F.timestamp_seconds("ts")).alias("day")).distinct().collect():
        days.setdefault(r.day, set()).add(r.user_id)
    assert found.keys() == days.keys()
    for day, row in found.items():
        for name, n in active_users.SPANS.items():
            exact = len(set().union(*(users - {None} for on, users in days.items() if 0 <= (day - on).days < n)))
            assert abs(row[name] - exact) <= 0.05 * exact


def test_each_sensor_and_time_has_one_followup(spark, sf_small, dealt):
    data = dealt(sf_small, "sensor_reading", 4)
    assert_same(followups.stored_followups(spark, data, files_per_trigger=1), sensors.DELAYED_FOLLOWUPS_SQL, sf_small)


def test_followup_of_a_silent_sensor_is_sent_once(spark, tmp_path):
    def send(part, rows):
        spark.createDataFrame(rows, "id string, ts long, temperature double").coalesce(1).write.parquet(str(tmp_path / "in" / part))
        readings = spark.readStream.schema("id string, ts long, temperature double").parquet(f"{tmp_path}/in/*")
        followups.start_followups(readings, str(tmp_path / "out"), str(tmp_path / "ckpt"), available_now=True).awaitTermination()
        sent = read_topic_batch(spark, f"{tmp_path}/out/sent").filter(F.get_json_object("value", "$.kind") == "followup")
        return sorted(r.key for r in sent.collect())

    assert send("a", [("a", 100, 1.0), ("b", 105, 2.0)]) == []
    assert send("b", [("b", 110, 2.0), ("a", 100, 3.0)]) == ["a"]
    assert send("c", [("b", 115, 2.0), ("a", 100, None), ("c", 90, 1.0)]) == ["a", "b", "c"]


@pytest.mark.parametrize("parts", [1, 4])
def test_rising_alerts_take_late_readings(spark, sf_small, dealt, parts):
    data = dealt(sf_small, "sensor_reading", parts)
    same(rising_alerts.stored_rising_alerts(spark, data, files_per_trigger=1), sensors.rising_alert(spark, sf_small))


def test_rise_is_reported_without_a_further_reading_and_withdrawn_by_a_late_fall(spark, tmp_path):
    schema = "id string, ts long, temperature double, ingest_ts timestamp_ntz"

    def send(part, rows):
        values = [(i, ts, t, datetime(2024, 1, 1, 0, 0, arrived)) for i, ts, t, arrived in rows]
        spark.createDataFrame(values, schema).withColumn("ingest_ts", F.col("ingest_ts").cast("timestamp")).coalesce(1).write.parquet(
            str(tmp_path / "in" / part))
        readings = spark.readStream.schema(schema.replace("_ntz", "")).parquet(f"{tmp_path}/in/*")
        rising_alerts.start_rising_alerts(readings, str(tmp_path / "out"), str(tmp_path / "ckpt"), available_now=True).awaitTermination()
        store = rising_alerts.MergedStore(spark, f"{tmp_path}/out/state", rising_alerts.TABLES)
        return sorted((r.id, r.rise_ts.second) for r in rising_alerts.standing_alerts(store).collect())

    assert send("a", [("a", 1, 10.0, 1), ("a", 2, 11.0, 2), ("b", 1, 5.0, 1), ("b", 1, None, 2)]) == []
    assert send("b", [("b", 9, 5.0, 9)]) == [("a", 2)]
    assert send("c", [("a", 2, 10.5, 10), ("b", 5, 4.0, 11)]) == []
    assert send("d", [("b", 10, 5.0, 12)]) == [("b", 9)]


def test_watched_requests_follow_both_streams(spark, sf_small, dealt):
    dealt(sf_small, "access_log", 3)
    data = dealt(sf_small, "url_control", 3)
    assert_same(watched_requests.stored_watched_requests(spark, data, files_per_trigger=1), watched_requests.WATCHED_FROM_SWITCH_SQL, sf_small)
