"""Resumable refresh of the whole layered warehouse.

Each table of each layer is computed from the tables of the layer below,
*as written*: every table is materialised as Parquet before the next layer
reads it, which cuts the lineage (a lost executor recomputes at most one
layer) and lets a stopped refresh resume.

A table is written to a fresh attempt folder and then committed by a small
marker naming that attempt.  A rerun skips committed tables and recomputes
the rest; a partial attempt of a stopped run is simply never committed.
Nothing is deleted.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopflow.plans import warehouse as wh
from shopflow.session import subfolder, use_utc
from shopflow.sources.app_log import clean_messages
from shopflow.sources.cdc import dimension_rows, load_rules, normalize_changes, route
from shopflow.sources.tables import load_table


def _fs_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


class Warehouse:
    """The tables of one warehouse folder, written and read by name."""

    def __init__(self, spark: SparkSession, data_dir: str, out_dir: str):
        self.spark, self.data_dir, self.out_dir = spark, data_dir, out_dir.rstrip("/")
        self.computed: list[str] = []
        self._committed: dict[str, tuple[str, T.StructType]] = {}

    def _marker(self, name: str) -> str:
        return f"{self.out_dir}/{name}/_committed"

    def _commit_of(self, name: str) -> tuple[str, T.StructType] | None:
        """Attempt and columns of a table; read once, since a committed table never changes."""
        if name not in self._committed and _fs_exists(self.spark, self._marker(name)):
            marker = self.spark.read.schema("attempt string, columns string").json(self._marker(name)).first()
            self._committed[name] = marker["attempt"], T.StructType.fromJson(json.loads(marker["columns"]))
        return self._committed.get(name)

    def committed_attempt(self, name: str) -> str | None:
        found = self._commit_of(name)
        return found and found[0]

    def table(self, name: str) -> DataFrame:
        """A committed table; its columns are known even if it has no row and so no file."""
        found = self._commit_of(name)
        if found is None:
            raise LookupError(f"table {name} has not been written yet")
        return self.spark.read.schema(found[1]).parquet(f"{self.out_dir}/{name}/{found[0]}")

    def ensure(self, name: str, build: Callable[[], DataFrame], by: tuple[str, ...] = ()) -> None:
        """Write ``name``, in a folder per value of ``by``, unless an earlier run already committed it."""
        if self._commit_of(name) is not None:
            return
        attempt, rows = f"attempt-{uuid.uuid4().hex}", build()
        rows.write.mode("errorifexists").partitionBy(*by).parquet(f"{self.out_dir}/{name}/{attempt}")
        (self.spark.createDataFrame([(attempt, rows.schema.json())], "attempt string, columns string").coalesce(1)
             .write.mode("errorifexists").json(self._marker(name)))
        self.computed.append(name)


#: Tables with a folder per value of a column by which all later steps pick their rows.
PARTED = {"cleaned/changes": ("table",)}


def _steps(w: Warehouse) -> list[tuple[str, Callable[[], DataFrame]]]:
    spark, data = w.spark, w.data_dir

    def pages() -> DataFrame:
        return w.table("cleaned/app_messages").filter(F.col("kind") == "page")

    return [
        ("cleaned/app_messages", lambda: clean_messages(load_table(spark, data, "app_log"), cut=True)),
        ("cleaned/log_records", lambda: wh.split_logs(w.table("cleaned/app_messages"))),
        ("cleaned/changes", lambda: normalize_changes(load_table(spark, data, "db_binlog"))),
        ("cleaned/routed", lambda: route(w.table("cleaned/changes"), load_rules(spark, data))),
        ("cleaned/dimensions", lambda: dimension_rows(w.table("cleaned/routed"))),
        ("joined/daily_unique_visitor", lambda: wh.daily_visits(pages())),
        ("joined/user_jump_detail", lambda: wh.bounces(pages())),
        ("joined/order_wide", lambda: wh.wide_order_lines(w.table("cleaned/changes"))),
        ("joined/payment_wide", lambda: wh.wide_payments(w.table("cleaned/changes"),
                                                         w.table("joined/order_wide"))),
        ("summary/visitor_stats", lambda: wh.visitor_statistics(pages(), w.table("joined/daily_unique_visitor"),
                                                                w.table("joined/user_jump_detail"))),
        ("summary/product_stats", lambda: wh.product_statistics(w.table("cleaned/app_messages"),
                                                                w.table("cleaned/changes"),
                                                                w.table("joined/order_wide"),
                                                                w.table("joined/payment_wide"))),
        ("summary/province_stats", lambda: wh.province_statistics(spark, w.table("joined/order_wide"))),
        ("summary/keyword_stats", lambda: wh.keyword_statistics(spark, w.table("cleaned/app_messages"))),
    ]


def refresh_warehouse(spark: SparkSession, data_dir: str, out_dir: str,
                      only: list[str] | None = None) -> Warehouse:
    """Bring every table (or those named in ``only``) of ``out_dir`` up to date.

    Tables already committed by an earlier, possibly interrupted, run are kept.
    """
    use_utc(spark)
    w = Warehouse(spark, data_dir, out_dir)
    for name, build in _steps(w):
        if only is None or name in only:
            w.ensure(name, build, by=PARTED.get(name, ()))
    return w


def table_sizes(w: Warehouse) -> DataFrame:
    """Row count of every committed table: layer, table, rows."""
    parts = []
    for name, _ in _steps(w):
        if w.committed_attempt(name) is None:
            continue
        layer, table = name.split("/")
        parts.append(w.table(name).groupBy().count()
                     .select(F.lit(layer).alias("layer"), F.lit(table).alias("table"),
                             F.col("count").alias("rows")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def warehouse_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh into a new folder under the shared checkpoint folder; report table sizes."""
    out_dir = subfolder(spark, f"warehouse-refresh/run-{uuid.uuid4().hex}")
    return table_sizes(refresh_warehouse(spark, data_dir, out_dir))


#: The shop's daily figures: the statistics table, its column, the figure and its type.
DAILY_FIGURES = [
    ("visitor_stats", "pv_ct", "pv_ct", "bigint"), ("visitor_stats", "uv_ct", "uv_ct", "bigint"),
    ("visitor_stats", "sv_ct", "sv_ct", "bigint"), ("visitor_stats", "uj_ct", "uj_ct", "bigint"),
    ("visitor_stats", "dur_sum", "dur_sum", "bigint"), ("province_stats", "order_count", "order_ct", "bigint"),
    ("province_stats", "order_amount", "order_amount", wh.MONEY), ("product_stats", "cart_ct", "cart_ct", "bigint"),
    ("product_stats", "payment_amount", "payment_amount", wh.MONEY),
    ("product_stats", "refund_amount", "refund_amount", wh.MONEY), ("keyword_stats", "ct", "keyword_ct", "bigint"),
]


def daily_figures(w: Warehouse) -> DataFrame:
    """One row per day from the four stored statistics tables; what a day lacks counts as 0."""
    parts = []
    for table in dict.fromkeys(t for t, *_ in DAILY_FIGURES):
        sums = [F.sum(column).alias(figure) for t, column, figure, _ in DAILY_FIGURES if t == table]
        parts.append(w.table(f"summary/{table}").groupBy(F.to_date("stt").alias("day")).agg(*sums))
    days = parts[0]
    for part in parts[1:]:
        days = days.unionByName(part, allowMissingColumns=True)
    return days.groupBy("day").agg(*[F.coalesce(F.sum(figure), F.lit(0)).cast(kind).alias(figure)
                                     for _, _, figure, kind in DAILY_FIGURES])


def daily_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the statistics tables into a new warehouse folder and answer the daily figures from them."""
    return daily_figures(refresh_warehouse(spark, data_dir, subfolder(spark, f"daily-board-{uuid.uuid4()}")))


DAILY_BOARD_SQL = f"""
WITH v AS ({wh.VISITOR_STATS_SQL}), o AS ({wh.PROVINCE_STATS_SQL}), p AS ({wh.PRODUCT_STATS_SQL}),
k AS ({wh.KEYWORD_STATS_SQL}),
u AS (SELECT * FROM v UNION ALL BY NAME SELECT stt, order_count, order_amount FROM o
      UNION ALL BY NAME SELECT stt, cart_ct, payment_amount, refund_amount FROM p
      UNION ALL BY NAME SELECT stt, ct FROM k)
SELECT CAST(CAST(stt AS TIMESTAMP) AS DATE) AS day,
       {", ".join(f"coalesce(sum({column}), 0) AS {figure}" for _, column, figure, _ in DAILY_FIGURES)}
FROM u GROUP BY 1
"""
