import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

# Names that the stages use for columns of their own.
EXTRA = ["kept", "component_id", "lang_pred", "score", "n_removed", "position", "hash", "document", "token", "item_id"]


@pytest.fixture(scope="module")
def odd_corpus(spark, tmp_path_factory):
    """The small corpus with made-up odd rows, and with further columns under names that the stages use."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    odd = spark.createDataFrame(
        [(9_000_001, None, None, None, None), (9_000_002, "", "en", "web", 0), (9_000_003, " \n\n ", "en", None, 4),
         (9_000_004, "one", None, "web", 3), (9_000_005, "many words " * 20_000, "en", "web", 220_000),
         (9_000_006, "many words " * 20_000, "en", "web", 220_000), (None, "a text without an id", "en", "web", 20)],
        documents.schema)
    rows = documents.unionByName(odd).withColumns({name: F.lit(f"own {name}") for name in EXTRA})
    rows.write.parquet(f"{folder}/documents.parquet")
    spark.read.parquet(f"{data_dir}/benchmark.parquet").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_stages_take_odd_rows_and_keep_all_columns(spark, odd_corpus, tmp_path):
    docs = spark.read.parquet(f"{odd_corpus}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, odd_corpus).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        assert docs.columns == columns
        assert 0 < docs.count() <= before
        assert docs.filter(F.col("kept") != "own kept").count() == 0
        before = docs.count()
    assert docs.filter(F.col("doc_id").isin(9_000_001, 9_000_002, 9_000_003)).count() == 0
    assert docs.filter(F.col("doc_id") == 9_000_006).count() == 0
    _, pack = corpus_pipeline.STAGES[-1]
    packed = pack(spark, docs, odd_corpus)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_stages_take_an_empty_table(spark, odd_corpus):
    none = spark.read.parquet(f"{odd_corpus}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, none, odd_corpus).count() == 0
