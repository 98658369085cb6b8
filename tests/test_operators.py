"""The bucketed ordered scans must equal plain window functions, whatever the bucket width."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shopflow.operators import windows
from shopflow.operators.sequence import neighbours, positions, prefix_aggregate
from shopflow.operators.windows import sliding_count


@pytest.fixture(scope="module")
def events(spark):
    # made-up events: one hot key with most rows, a null key, sparse keys, gaps and equal times
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        key = "hot" if rng.random() < 0.6 else (None if rng.random() < 0.1 else f"k{rng.randint(0, 20)}")
        ts = rng.randint(0, 20000) if rng.random() < 0.95 else rng.randint(100000, 100050)
        rows.append((key, ts, i, float(rng.randint(-50, 50))))
    return spark.createDataFrame(rows, "key string, ts long, seq long, v double")


@pytest.mark.parametrize("width", [7, 60, 5000, 10 ** 7])
def test_neighbours_equal_lag_and_lead(events, width):
    bucket = F.floor(F.col("ts") / width).cast("long")
    w = Window.partitionBy("key").orderBy("ts", "seq")
    want = events.select("key", "seq", F.lag("v", 1).over(w).alias("p1"), F.lag("v", 3).over(w).alias("p3"),
                         F.lead("ts", 2).over(w).alias("n2"))
    prev = neighbours(events, ["key"], ["ts", "seq"], bucket, ["v"], n=3)
    nxt = neighbours(events, ["key"], ["ts", "seq"], bucket, ["ts"], n=2, direction="next")
    got = (prev.select("key", "seq", F.col("prev1_v").alias("p1"), F.col("prev3_v").alias("p3"))
               .join(nxt.select("seq", F.col("next2_ts").alias("n2")), "seq"))
    assert got.select(want.columns).exceptAll(want).count() == 0
    assert got.count() == want.count()


@pytest.mark.parametrize("width", [7, 600, 10 ** 7])
def test_prefix_aggregate_equals_running_window(events, width):
    bucket = F.floor(F.col("ts") / width).cast("long")
    w = Window.partitionBy("key").orderBy("ts")
    strict = w.rangeBetween(Window.unboundedPreceding, -1)
    want = events.select("seq", F.sum("v").over(w).alias("s"), F.max("v").over(strict).alias("m"))
    run = prefix_aggregate(events, ["key"], "ts", bucket, {"s": ("sum", F.col("v"))})
    before = prefix_aggregate(events, ["key"], "ts", bucket, {"m": ("max", F.col("v"))}, strict=True)
    got = run.select("seq", "s").join(before.select("seq", "m"), "seq")
    assert got.select("seq", "s", "m").exceptAll(want).count() == 0


@pytest.mark.parametrize("width", [7, 10 ** 7])
def test_positions_equal_row_number(events, width):
    bucket = F.floor(F.col("ts") / width).cast("long")
    want = events.select("seq", F.row_number().over(Window.partitionBy("key").orderBy("ts", "seq")).alias("k"))
    got = positions(events, ["key"], ["ts", "seq"], bucket).select("seq", "k")
    assert got.exceptAll(want).count() == 0 and got.count() == want.count()


def test_partition_count_does_not_change_sliding_counts(events):
    df = events.withColumn("event_ts", F.timestamp_seconds("ts"))
    one = sliding_count(df.repartition(1), "event_ts", ["key"], 3600, 5)
    many = sliding_count(df.repartition(13), "event_ts", ["key"], 3600, 5)
    plain = (df.groupBy(F.window("event_ts", "1 hour", "5 seconds"), "key").count()
               .select("key", F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                       F.col("count").alias("cnt")))
    assert one.exceptAll(many).count() == 0
    assert one.select(plain.columns).exceptAll(plain).count() == 0 and one.count() == plain.count()


def test_values_are_not_copied_into_every_window_of_a_board(spark):
    """Two values at several times, one of them before 1970, and rows without a value."""
    times = [(-3, 1), (0, 1), (2, 1), (58, 2), (59, 1), (61, 2), (61, None), (200, None), (61, 2)]
    board = windows.sliding_count_and_distinct(
        spark.createDataFrame(times, "s long, v long").select(F.timestamp_seconds("s").alias("ts"), "v"), "ts", "v", 5, 1)
    expected = {start: [v for s, v in times if start <= s < start + 5] for start in range(-10, 210)}
    found = {int(r.start): (r.pv, r.uv) for r in board.select(F.unix_seconds("window_start").alias("start"), "pv", "uv").collect()}
    assert found == {start: (len(held), len(set(held) - {None})) for start, held in expected.items() if held}
    plan = board._jdf.queryExecution().optimizedPlan().toString()
    assert "bit_or" in plan
