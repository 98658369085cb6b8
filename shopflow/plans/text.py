"""Word frequencies over the ``documents`` corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.sources.tables import load_table


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words split on the space character only, no case folding; empty pieces dropped.

    Frequent words are combined map-side before the shuffle, so a word that
    makes up a large share of the corpus does not load one task.
    """
    words = (load_table(spark, data_dir, "documents")
             .select(F.explode(F.split(F.col("text"), " ", -1)).alias("word"))
             .filter(F.col("word") != ""))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


# Plain SQL statement of the same result (standard SQL, run by DuckDB in the tests).
WORD_COUNT_SQL = """
SELECT word, count(*) AS cnt FROM (SELECT unnest(string_split(text, ' ')) AS word FROM documents)
WHERE word <> '' GROUP BY word
"""
