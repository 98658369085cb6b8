"""The training-data pipeline: from raw documents to packed token sequences.

Each stage takes all that the one before it kept, as written Parquet, and all
but the last return the columns of ``documents``.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm.contamination import benchmark_leaks
from shopflow.llm.language import UNDETERMINED, identify_languages, learn_languages
from shopflow.llm.near_duplicates import near_duplicate_groups
from shopflow.llm.packing import pack_pieces, token_pieces, tokenizer_definition
from shopflow.llm.repeated_lines import remove_repeated_lines
from shopflow.llm.text import read_table
from shopflow.session import subfolder


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told, such as those without a letter."""
    model = learn_languages(read_table(spark, sf_dir, "documents"))
    found = identify_languages(docs.select("text", F.struct(*docs.columns).alias("document")), model)
    return found.filter(F.col("lang_pred") != UNDETERMINED).select("document.*")


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that occurred before; a document of which nothing is left goes."""
    cut = remove_repeated_lines(docs).filter((F.col("n_removed") == 0) | (F.trim("text") != ""))
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest id."""
    copies = near_duplicate_groups(docs).filter(~F.col("kept")).select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    leaks = benchmark_leaks(docs, read_table(spark, sf_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place all that is left in training sequences."""
    return pack_pieces(token_pieces(docs, tokenizer_definition()))


STAGES = [
    ("language", known_language),
    ("repeated lines", without_repeated_lines),
    ("near duplicates", one_of_each_group),
    ("benchmark decontamination", without_benchmarks),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each one's result is written to the shared checkpoint folder."""
    folder = subfolder(spark, f"corpus-{uuid4()}")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
