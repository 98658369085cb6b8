from pyspark.sql import functions as F

from shopflow.plans import text
from shopflow.sources import app_log, cdc, files
from shopflow.sources.tables import LOGIN_SCHEMA, SENSOR_SCHEMA


def test_delimited_records_and_rejects(spark, tmp_path):
    # made-up sensor lines, two of them malformed
    path = tmp_path / "sensor.txt"
    path.write_text("sensor_1,1547718199,35.8\nsensor_6,1547718201,15.4\nbroken line\n"
                    "sensor_7,not-a-time,6.7\nsensor_10,1547718205,38.1\n")
    records, rejects = files.read_delimited(spark, str(path), SENSOR_SCHEMA)
    assert sorted(r["id"] for r in records.collect()) == ["sensor_1", "sensor_10", "sensor_6"]
    assert sorted(r["value"] for r in rejects.collect()) == ["broken line", "sensor_7,not-a-time,6.7"]
    assert records.schema == SENSOR_SCHEMA


def test_delimited_empty_field_is_null(spark, tmp_path):
    # made-up login lines; the second has an empty state field
    path = tmp_path / "login.csv"
    path.write_text("5402,83.149.11.115,success,1558430815\n23064,66.249.3.15,,1558430826\n")
    records, rejects = files.read_delimited(spark, str(path), LOGIN_SCHEMA)
    assert rejects.count() == 0
    assert [r["login_state"] for r in records.orderBy("ts").collect()] == ["success", None]


def test_word_count_over_lines_keeps_case_and_tabs(spark, tmp_path):
    # made-up text lines with repeated and leading spaces
    path = tmp_path / "words.txt"
    path.write_text("hello world\nhello  World\n hello\tworld\n")
    lines = files.read_lines(spark, str(path))
    words = (lines.select(F.explode(F.split("value", " ", -1)).alias("word")).filter(F.col("word") != "")
                  .groupBy("word").count())
    got = {r["word"]: r["count"] for r in words.collect()}
    assert got == {"hello": 2, "world": 1, "World": 1, "hello\tworld": 1}
    assert text.WORD_COUNT_SQL


def test_event_view_and_classify(spark):
    # made-up click rows
    df = spark.createDataFrame([("Mary", "./home", 1000), ("Bob", "./cart", 2000)], "user string, url string, ts long")
    name = files.register_event_view(df, "clicks_view", "ts", renames={"user": "name"})
    rows = spark.sql(f"SELECT name, row_time FROM {name} ORDER BY row_time").collect()
    assert rows[0]["name"] == "Mary" and rows[1]["row_time"].year == 1970
    labels = spark.createDataFrame([("White",), ("black",), (None,)], "c string").select(
        files.classify("c", {"white": "1"}, "2").alias("label"))
    assert [r["label"] for r in labels.collect()] == ["1", "2", "2"]


def test_dictionary_tokenizer_splits_runs_and_keeps_unknown_text(spark):
    from shopflow.functions.keywords import register_dictionary_tokenizer, tokenize
    words = frozenset({"保温", "保温杯", "杯子", "手机"})
    assert tokenize("保温杯 Phone  case", words, 3) == ["保温杯", "phone", "case"]
    assert tokenize("新手机壳", words, 3) == ["新", "手机", "壳"]
    assert tokenize(None, words, 3) == []
    name = register_dictionary_tokenizer(spark, sorted(words))
    # made-up search texts
    spark.createDataFrame([("保温杯子 set",), ("USB-C 手机",)], "item string").createOrReplaceTempView("searches")
    rows = spark.sql(f"SELECT k.keyword FROM searches, LATERAL {name}(item) AS k").collect()
    assert sorted(r["keyword"] for r in rows) == sorted(["保温杯", "子", "set", "usb", "c", "手机"])


def test_jvm_tokenizer_matches_python_runs(spark):
    from shopflow.functions.keywords import tokenize
    from shopflow.plans.warehouse import keywords
    texts = ["Phone  Case", "茶杯 set", "ＡＢＣ１２ x_y", "", "mixed-CASE 123abc"]
    df = spark.createDataFrame([(t,) for t in texts], "item string").select("item", keywords("item").alias("k"))
    for row in df.collect():
        assert row["k"] == tokenize(row["item"], frozenset(), 1)


def test_no_filter_parses_messages_again(spark):
    # a made-up text; only the plan is looked at
    raw = spark.createDataFrame([("{}",)], "value string")
    messages = app_log.flatten_messages(app_log.parse_app_messages(raw.dropDuplicates(["value"])))
    for rows in (messages, cdc.normalize_changes(raw)):
        plan = rows._jdf.queryExecution().optimizedPlan().toString()
        assert "from_json" in plan
        assert not [line for line in plan.splitlines() if "Filter" in line and "from_json" in line]
