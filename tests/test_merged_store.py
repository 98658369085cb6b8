import pytest


from shopflow.sinks.folders import put_in_place, write_text
from shopflow.streaming import merged_store
from shopflow.streaming.merged_store import MergedStore, Table, summed

TABLES = {"counts": Table("word string, n long", summed(["word"], "n")), "log": Table("line string")}


def rows(spark, batch):
    return {"counts": spark.createDataFrame([("all", 1), (f"w{batch % 3}", batch)], "word string, n long"),
            "log": spark.createDataFrame([(f"line {batch}",)], "line string").coalesce(1)}


def contents(store):
    return {r.word: r.n for r in store.read("counts").collect()}, sorted(r.line for r in store.read("log").collect())


def test_runs_stay_few_and_no_row_is_lost(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(merged_store, "FANOUT", 3)
    monkeypatch.setattr(merged_store, "PER_FOLDER", 10)
    store = MergedStore(spark, str(tmp_path), TABLES)
    assert contents(store) == ({}, [])
    for batch in range(30):
        store.finish(batch, rows(spark, batch), {"last": batch})
        assert max(len(r) for r in store.runs.values()) <= 8
    store = MergedStore(spark, str(tmp_path), TABLES)
    assert store.batch == store.notes["last"] == 29
    assert contents(store) == ({"all": 30} | {f"w{k}": sum(range(k, 30, 3)) for k in range(3)}, sorted(f"line {i}" for i in range(30)))


def test_stop_during_a_merge_loses_nothing(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(merged_store, "FANOUT", 2)
    store = MergedStore(spark, str(tmp_path), TABLES)
    store.finish(0, rows(spark, 0))
    before = contents(store)
    with monkeypatch.context() as m:
        m.setattr(merged_store, "put_in_place", lambda *_: (_ for _ in ()).throw(OSError("stopped")))
        with pytest.raises(OSError):
            store.finish(1, rows(spark, 1))
    store = MergedStore(spark, str(tmp_path), TABLES)
    assert store.batch == 0 and contents(store) == before
    store.finish(1, rows(spark, 1))
    assert contents(store) == ({"all": 2, "w0": 0, "w1": 1}, ["line 0", "line 1"])


def test_second_attempt_of_a_batch_does_not_count(spark, tmp_path):
    late = MergedStore(spark, str(tmp_path), TABLES)
    MergedStore(spark, str(tmp_path), TABLES).finish(0, rows(spark, 0))
    late.finish(0, rows(spark, 0))
    assert contents(late) == ({"all": 1, "w0": 0}, ["line 0"])


def test_name_is_given_once(spark, tmp_path):
    for name in ("a", "b"):
        write_text(spark, f"{tmp_path}/_{name}", name)
    assert put_in_place(spark, f"{tmp_path}/_a", f"{tmp_path}/x/final")
    assert not put_in_place(spark, f"{tmp_path}/_b", f"{tmp_path}/x/final")
    assert (tmp_path / "x" / "final").read_text() == "a"
