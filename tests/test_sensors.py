import os

import pandas as pd
import pytest

from shopflow.plans import sensors
from tests.oracle import assert_same

CASES = [
    (sensors.latest_value_per_key, sensors.LATEST_VALUE_PER_KEY_SQL),
    (sensors.window_min_temperature, sensors.WINDOW_MIN_TEMPERATURE_SQL),
    (sensors.window_sum_temperature, sensors.WINDOW_SUM_TEMPERATURE_SQL),
    (sensors.running_sum, sensors.RUNNING_SUM_SQL),
    (sensors.running_max, sensors.RUNNING_MAX_SQL),
    (sensors.running_avg, sensors.RUNNING_AVG_SQL),
    (sensors.periodic_avg, sensors.PERIODIC_AVG_SQL),
    (sensors.count_window_avg, sensors.COUNT_WINDOW_AVG_SQL),
    (sensors.adjacent_alert, sensors.ADJACENT_ALERT_SQL),
    (sensors.delayed_followups, sensors.DELAYED_FOLLOWUPS_SQL),
    (sensors.arrival_window_count, sensors.ARRIVAL_WINDOW_COUNT_SQL),
    (sensors.session_count, sensors.SESSION_COUNT_SQL),
    (sensors.late_tagging, sensors.LATE_TAGGING_SQL),
    (sensors.window_with_lateness, sensors.WINDOW_WITH_LATENESS_SQL),
    (sensors.expired_rows, sensors.EXPIRED_ROWS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_small, job, sql):
    assert_same(job(spark, sf_small), sql, sf_small)


def brute_force_rising(df: pd.DataFrame, dur: float = 1.0):
    """Direct scan of the rule, one sensor at a time."""
    out = []
    df = df[df.temperature.notna()].sort_values(["id", "ts", "ingest_ts", "temperature"])
    for sid, g in df.groupby("id"):
        prev = None
        start = None
        for ts, temp in zip(g.ts, g.temperature):
            if start is not None and ts >= start + dur:
                out.append((sid, start))
                start = None
            if prev is not None:
                if temp > prev and start is None:
                    start = ts
                elif temp < prev and start is not None:
                    start = None
            prev = temp
        if start is not None:
            out.append((sid, start))
    return sorted(out)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_rising_alert_matches_direct_scan(spark, scale):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    raw = pd.read_parquet(os.path.join(data_dir, "sensor_reading.parquet"))
    want = brute_force_rising(raw)
    got = sorted((r["id"], int(r["rise_ts"].timestamp())) for r in sensors.rising_alert(spark, data_dir).collect())
    assert got == want


def test_lateness_example(spark, tmp_path):
    # made-up readings: times 1, 10, 2, 15, 3 s arriving in that order
    base = pd.Timestamp("2025-11-20", tz="UTC")
    rows = [("s", t, 20.0, base + pd.Timedelta(seconds=i)) for i, t in enumerate([1, 10, 2, 15, 3])]
    pdf = pd.DataFrame(rows, columns=["id", "ts", "temperature", "ingest_ts"])
    pdf["ingest_ts"] = pdf["ingest_ts"].astype("datetime64[us, UTC]")
    pdf.to_parquet(tmp_path / "sensor_reading.parquet")
    res = {(r["window_start"].second, r["on_time_cnt"], r["late_cnt"])
           for r in sensors.window_with_lateness(spark, str(tmp_path)).collect()}
    assert (0, 1, 1) in res
    expired = [r["ts"].second for r in sensors.expired_rows(spark, str(tmp_path)).collect()]
    assert expired == [3]
    late = [r["ts"].second for r in sensors.late_tagging(spark, str(tmp_path)).collect() if r["is_late"]]
    assert sorted(late) == [2, 3]
