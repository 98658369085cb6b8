"""Plan checks: no cross products or Python stages in batch jobs, filters and columns pushed to scans."""

import pytest

from shopflow.plans import ads, logins, marketing, orders, sensors, text, traffic, warehouse, weblog

JOBS = [traffic.hot_items, traffic.hot_items_sql, traffic.pv_uv_sliding, traffic.early_window_updates,
        marketing.marketing_by_channel, marketing.user_count_changelog, ads.ad_clicks_by_province,
        logins.login_fail_bursts, logins.login_fail_triples, orders.order_pay_timeout, orders.tx_pay_match,
        orders.tx_pay_match_by_join, weblog.hot_pages, sensors.rising_alert, sensors.late_tagging,
        sensors.running_avg, sensors.session_count, text.word_count, warehouse.visitor_stats,
        warehouse.product_stats, warehouse.dim_tables]
FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas"]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_cross_products_or_python_stages(spark, job):
    from tests.conftest import data_root
    plan = job(spark, f"{data_root()}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert not [name for name in FORBIDDEN if name in plan]


def test_hot_items_scan_is_pruned_and_filtered(spark):
    from tests.conftest import data_root
    plan = traffic.hot_items(spark, f"{data_root()}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(behavior), EqualTo(behavior,pv)]" in plan
    assert "ReadSchema: struct<item_id:bigint,behavior:string,ts:bigint>" in plan
    # the top-N limit is applied before the exchange on window_end
    assert plan.count("WindowGroupLimit") == 2


def test_sliding_hour_shuffles_partial_counts(spark):
    from tests.conftest import data_root
    plan = traffic.hot_items(spark, f"{data_root()}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "partial_count" in plan and "partial_sum" in plan
