"""Hot pages as a continuous job: late lines rank their windows again, too late ones are kept apart.

Web server lines stream in by their time of arrival.  Every line is judged by
the watermark at its own arrival, not by that of its micro-batch: inside a
batch from the lines that arrived before it, across batches from the latest
times that the last one noted.  So the result does not depend on where batches
are cut.  Lines that cannot be parsed go to ``rejects``, and those that came
after all their windows had expired to ``late``.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopflow.functions.time import MICROS_PER_SECOND, micros
from shopflow.plans.sensors import arrival_watermark
from shopflow.plans.weblog import is_page_request, parse_access_lines, with_expired_windows
from shopflow.session import subfolder, use_utc
from shopflow.sinks.topics import as_message, read_topic_batch, write_topic_batch
from shopflow.sources.tables import stream_table
from shopflow.streaming.merged_store import MergedStore, Table, start_batches
from shopflow.streaming.ranking import WindowRanking

SIZE_S, SLIDE_S, DELAY_S, LATENESS_S = 600, 5, 1, 60
RANKED_SCHEMA = "window_end timestamp, url string, cnt long, row_num int"


def page_ranking(n: int = 3) -> WindowRanking:
    return WindowRanking("url", "string", SIZE_S, SLIDE_S, n)


TABLES = {
    "panes": page_ranking().table,
    "rejects": Table("ingest_ts timestamp, line string"),
    "late": Table("ingest_ts timestamp, line string, ts timestamp, url string"),
}


def _largest(*times: int | None) -> int | None:
    return max((t for t in times if t is not None), default=None)


def with_newest_before(valid: DataFrame, notes: dict) -> tuple[DataFrame, dict]:
    """Add ``newest_before``, the largest event time among lines that arrived strictly earlier, and the next notes.

    ``arrival`` notes the last time of arrival, ``newest`` the largest event
    time up to it and ``newest_earlier`` that before it: lines that arrived at
    the same moment may be in two batches.
    """
    arrival, newest, earlier = (notes.get(k) for k in ("arrival", "newest", "newest_earlier"))
    here = micros("ingest_ts")
    carried = F.when(here > F.lit(arrival), F.lit(newest)).otherwise(F.lit(earlier)) if arrival is not None else F.lit(None)
    lines = arrival_watermark(valid, ts_col="ts", arrival_col="ingest_ts").withColumn(
        "newest_before", F.greatest("_max_before", carried.cast("long"))).drop("_max_before")
    last = valid.agg(F.max(here)).first()[0]
    if last is None:
        return lines, {}
    up_to, before = valid.agg(F.max(micros("ts")), F.max(F.when(here < last, micros("ts")))).first()
    if arrival is not None and last <= arrival:
        return lines, {"newest": _largest(newest, up_to), "newest_earlier": _largest(earlier, before)}
    return lines, {"arrival": last, "newest": _largest(newest, up_to), "newest_earlier": _largest(newest, before)}


def start_hot_pages(lines: DataFrame, out_root: str, checkpoint: str, n: int = 3, servers: str | None = None,
                    available_now: bool = False) -> StreamingQuery:
    """Rank a stream of lines (ingest_ts, line); rankings go to the topic ``rankings`` once their window has closed."""
    ranking = page_ranking(n)

    def process(batch: DataFrame, batch_id: int, store: MergedStore) -> None:
        parsed = parse_access_lines(batch).persist()
        judged, notes = with_newest_before(parsed.filter("valid"), store.notes)
        requests = with_expired_windows(judged.filter(is_page_request()), "newest_before", SIZE_S, SLIDE_S, DELAY_S, LATENESS_S).persist()
        too_late = F.col("skip") >= SIZE_S // SLIDE_S
        changes = ranking.panes(requests.filter(~too_late), "ts").persist()
        before = store.notes.get("closed")
        newest = notes.get("newest")
        closed = _largest(before, newest and newest - DELAY_S * MICROS_PER_SECOND, 0)
        key = F.concat_ws("/", F.col("window_end").cast("string"), F.col("row_num").cast("string"))
        ranked = ranking.due(store, changes, before, closed).withColumn("batch", F.lit(batch_id))
        write_topic_batch(as_message(ranked, key), "rankings" if servers else f"{out_root}/rankings", batch_id, servers)
        store.finish(batch_id, {"panes": changes, "rejects": parsed.filter(~F.col("valid")), "late": requests.filter(too_late)},
                     notes | {"closed": closed})
        for rows in (changes, requests, parsed):
            rows.unpersist()

    return start_batches(lines, process, f"{out_root}/state", TABLES, checkpoint, available_now)


def latest_rankings(spark: SparkSession, out_root: str) -> DataFrame:
    """The last published ranking of every closed window."""
    rows = read_topic_batch(spark, f"{out_root}/rankings").select("key", F.from_json("value", f"{RANKED_SCHEMA}, batch long").alias("r"))
    return rows.groupBy("key").agg(F.max_by("r", "r.batch").alias("r")).select("r.*").drop("batch")


def stored_hot_pages(spark: SparkSession, data_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Stream the whole stored ``access_log`` through the job and return each window's last ranking."""
    use_utc(spark)
    root = subfolder(spark, f"hot-pages-{uuid4()}")
    lines = stream_table(spark, data_dir, "access_log", files_per_trigger)
    start_hot_pages(lines, f"{root}/out", f"{root}/checkpoint", available_now=True).awaitTermination()
    return latest_rankings(spark, f"{root}/out").unionByName(page_ranking().still_open(MergedStore(spark, f"{root}/out/state", TABLES)))
