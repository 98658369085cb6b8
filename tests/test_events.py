import os

import numpy as np
import pandas as pd
import pytest

from shopflow.plans import ads, logins, marketing, orders, text, weblog
from tests.oracle import assert_same

CASES = [
    (logins.login_fail_pairs, logins.LOGIN_FAIL_PAIRS_SQL),
    (logins.login_fail_sequence, logins.LOGIN_FAIL_SEQUENCE_SQL),
    (logins.login_fail_triples, logins.LOGIN_FAIL_TRIPLES_SQL),
    (orders.order_pay_timeout, orders.ORDER_PAY_TIMEOUT_SQL),
    (orders.order_status, orders.ORDER_STATUS_SQL),
    (orders.tx_pay_match, orders.TX_PAY_MATCH_SQL),
    (orders.tx_pay_match_by_join, orders.TX_PAY_MATCH_BY_JOIN_SQL),
    (orders.pay_receipt_history_join, orders.PAY_RECEIPT_HISTORY_JOIN_SQL),
    (marketing.marketing_by_channel, marketing.MARKETING_BY_CHANNEL_SQL),
    (marketing.marketing_total, marketing.MARKETING_TOTAL_SQL),
    (marketing.user_count_changelog, marketing.USER_COUNT_CHANGELOG_SQL),
    (ads.ad_click_blacklist, ads.AD_CLICK_BLACKLIST_SQL),
    (ads.ad_clicks_by_province, ads.AD_CLICKS_BY_PROVINCE_SQL),
    (weblog.parse_access_log, weblog.PARSE_ACCESS_LOG_SQL),
    (weblog.hot_pages, weblog.HOT_PAGES_SQL),
    (text.word_count, text.WORD_COUNT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_small, job, sql):
    assert_same(job(spark, sf_small), sql, sf_small)


def brute_force_bursts(df: pd.DataFrame, within=2, min_fails=2):
    """Direct scan of the period rule, one user at a time."""
    df = df[df.login_state.notna()].drop_duplicates().sort_values(["user_id", "ts", "login_state", "ip"])
    out = []
    for uid, g in df.groupby("user_id"):
        open_t = None
        n = last = 0
        for ts, state in zip(g.ts, g.login_state):
            if open_t is not None and ts > open_t + within:
                if n >= min_fails:
                    out.append((uid, open_t, last, n))
                open_t = None
            if open_t is None:
                if state == "fail":
                    open_t, n, last = ts, 1, ts
            elif state == "fail":
                n, last = n + 1, ts
            else:
                open_t = None
        if open_t is not None and n >= min_fails:
            out.append((uid, open_t, last, n))
    return sorted(out)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_login_bursts_match_direct_scan(spark, scale):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    want = brute_force_bursts(pd.read_parquet(os.path.join(data_dir, "login_log.parquet")))
    got = sorted((r["user_id"], int(r["first_fail_ts"].timestamp()), int(r["last_fail_ts"].timestamp()), r["n"])
                 for r in logins.login_fail_bursts(spark, data_dir).collect())
    assert got == want


def test_unbroken_failures_match_direct_scan(spark, tmp_path):
    """Made-up attacks that go on across scan buckets, with gaps and a few successes."""
    rng = np.random.default_rng(5)
    rows = [(user, str(ip), "fail", ts) for user in (1, 2) for ts in range(900, 5000)
            for ip in range(2) if rng.random() < (0.9 if user == 1 else 0.4)]
    rows += [(1, "a", "success", int(ts)) for ts in rng.integers(900, 5000, 20)]
    rows += [(3, "a", "fail", ts) for ts in (1198, 1199, 1200, 1201, 2399, 2400, 2401, 2402)]
    pdf = pd.DataFrame(rows, columns=["user_id", "ip", "login_state", "ts"])
    pdf.to_parquet(tmp_path / "login_log.parquet")
    got = sorted((r[0], int(r[1].timestamp()), int(r[2].timestamp()), r[3])
                 for r in logins.login_fail_bursts(spark, str(tmp_path)).collect())
    assert got == brute_force_bursts(pdf)


def test_login_pairs_golden(spark, tmp_path):
    # made-up attempts: fail 42, fail 43, success 47, fail 45 (arrival order differs from time order)
    pdf = pd.DataFrame({"user_id": [1, 1, 1, 1], "ip": ["a"] * 4,
                        "login_state": ["fail", "fail", "success", "fail"], "ts": [42, 43, 47, 45]})
    pdf.to_parquet(tmp_path / "login_log.parquet")
    pairs = sorted((int(r[1].timestamp()), int(r[2].timestamp()))
                   for r in logins.login_fail_pairs(spark, str(tmp_path)).collect())
    assert pairs == [(42, 43), (43, 45)]
    bursts = [(int(r[1].timestamp()), r[3]) for r in logins.login_fail_bursts(spark, str(tmp_path)).collect()]
    assert bursts == [(42, 2)]
    seq = [int(r[1].timestamp()) for r in logins.login_fail_sequence(spark, str(tmp_path)).collect()]
    assert seq == [42]


def test_hot_pages_static_filter():
    from pyspark.sql import SparkSession
    spark = SparkSession.getActiveSession()
    df = spark.createDataFrame([("GET", "/a.css"), ("GET", "/a.css?v=1"), ("GET", "/a.CSS"), ("get", "/x")],
                               "method string, url string")
    kept = [r.url for r in df.filter(weblog.is_page_request()).collect()]
    assert kept == ["/a.css?v=1", "/a.CSS"]


def test_hot_pages_late_line_counts_only_open_windows(spark, tmp_path):
    # made-up access lines: two on time, one arriving 20 minutes after a later line
    base = pd.Timestamp("2025-11-20 00:00:00", tz="UTC")
    lines = [
        (base + pd.Timedelta(seconds=1), "10.0.0.1 - - 20/11/2025:00:00:00 +0000 GET /a"),
        (base + pd.Timedelta(minutes=30), "10.0.0.2 - - 20/11/2025:00:30:00 +0000 GET /b"),
        (base + pd.Timedelta(minutes=31), "10.0.0.3 - - 20/11/2025:00:05:00 +0000 GET /late"),
        (base + pd.Timedelta(minutes=32), "10.0.0.4 - - 20/11/2025:00:29:00 +0000 GET /c"),
        (base + pd.Timedelta(minutes=33), "bad line"),
    ]
    pdf = pd.DataFrame(lines, columns=["ingest_ts", "line"])
    pdf["ingest_ts"] = pdf["ingest_ts"].astype("datetime64[us, UTC]")
    pdf.to_parquet(tmp_path / "access_log.parquet")
    late = [r["url"] for r in weblog.too_late_requests(spark, str(tmp_path)).collect()]
    assert late == ["/late"]
    rejects = [r["line"] for r in weblog.rejected_access_lines(spark, str(tmp_path)).collect()]
    assert rejects == ["bad line"]
    # /c is 1 minute late: it still counts in windows ending after 00:29:59 - 60 s
    ends = {r["window_end"] for r in weblog.hot_pages(spark, str(tmp_path)).collect() if r["url"] == "/c"}
    assert min(ends) == pd.Timestamp("2025-11-20 00:29:05").to_pydatetime()
