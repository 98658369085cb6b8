from shopflow.plans import refresh, warehouse


def test_refresh_resumes_and_matches_direct_jobs(spark, sf_small, tmp_path):
    out = str(tmp_path / "wh")
    first = refresh.refresh_warehouse(spark, sf_small, out, only=["cleaned/app_messages", "cleaned/changes"])
    assert first.computed == ["cleaned/app_messages", "cleaned/changes"]
    kept = first.committed_attempt("cleaned/changes")
    # a later run picks up where the stopped one ended
    second = refresh.refresh_warehouse(spark, sf_small, out)
    assert "cleaned/changes" not in second.computed and "summary/product_stats" in second.computed
    assert second.committed_attempt("cleaned/changes") == kept
    third = refresh.refresh_warehouse(spark, sf_small, out)
    assert third.computed == []
    for name, job in [("summary/product_stats", warehouse.product_stats),
                      ("summary/visitor_stats", warehouse.visitor_stats),
                      ("joined/payment_wide", warehouse.payment_wide)]:
        written = second.table(name)
        direct = job(spark, sf_small)
        assert written.exceptAll(direct).count() == 0 and direct.exceptAll(written).count() == 0
    sizes = {r["table"]: r["rows"] for r in refresh.table_sizes(second).collect()}
    assert sizes["order_wide"] > 0 and sizes["keyword_stats"] > 0
