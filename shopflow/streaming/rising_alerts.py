"""The rising-temperature alert as a continuous job: raised one second after the rise, whatever the sensor does next.

Times are whole seconds, so a wait that starts in one second ends with it: only
a fall later in that same second can cancel it.  A sensor therefore has an alert
for every second whose last change is a rise.  That takes two values of the
second, its last one and the last other one, or else the value before it.
Readings are kept for good, so one that is read late takes its place by time
and can raise or withdraw alerts.  A batch looks again at the sensors it has
readings of and at those whose wait has just ended.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopflow.operators.sequence import neighbours
from shopflow.session import subfolder, use_utc
from shopflow.sinks.topics import as_message, write_topic_batch
from shopflow.sources.tables import stream_table
from shopflow.streaming.merged_store import MergedStore, Table, start_batches, summed

WAIT_S = 1
BUCKET_S = 3600


def _last_arrivals(readings: DataFrame) -> DataFrame:
    """Each temperature of a sensor's second once, with its last arrival."""
    return readings.groupBy("id", "ts", "temperature").agg(F.max("ingest_ts").alias("ingest_ts"))


TABLES = {
    "readings": Table("id string, ts long, temperature double, ingest_ts timestamp", _last_arrivals),
    # An alert stands if it was raised once more often than withdrawn.
    "alerts": Table("id string, ts long, n long", summed(["id", "ts"], "n")),
}


def rising_seconds(readings: DataFrame) -> DataFrame:
    """id and ts of every second whose last change of temperature is a rise."""
    latest = Window.partitionBy("id", "ts").orderBy(F.col("ingest_ts").desc_nulls_last(), F.col("temperature").desc())
    two = _last_arrivals(readings).withColumn("place", F.row_number().over(latest)).filter("place <= 2")
    seconds = two.groupBy("id", "ts").agg(*[F.max(F.when(F.col("place") == place, F.col("temperature"))).alias(name)
                                            for place, name in ((1, "last"), (2, "other"))])
    seconds = neighbours(seconds, ["id"], ["ts"], F.floor(F.col("ts") / BUCKET_S), ["last"], cut=True)
    return seconds.filter(F.col("last") > F.coalesce("other", "prev1_last")).select("id", "ts")


def _alerts(seconds: DataFrame) -> DataFrame:
    return seconds.select("id", F.timestamp_seconds("ts").alias("rise_ts"), F.timestamp_seconds(F.col("ts") + WAIT_S).alias("alert_ts"))


def start_rising_alerts(readings: DataFrame, out_root: str, checkpoint: str, servers: str | None = None,
                        available_now: bool = False) -> StreamingQuery:
    """Raise and withdraw alerts in the topic ``alerts`` for a stream of readings (id, ts, temperature, ingest_ts).

    Event time is the latest of any sensor.  Readings without a time or a temperature play no part.
    """
    def process(batch: DataFrame, batch_id: int, store: MergedStore) -> None:
        new = _last_arrivals(batch.filter("ts is not null and temperature is not null")).persist()
        before = store.notes.get("now")
        now = max((t for t in (before, new.agg(F.max("ts")).first()[0]) if t is not None), default=None)
        ending = store.read("readings", F.col("ts") + WAIT_S > F.lit(before))
        touched = new.select("id").union(ending.select("id")).distinct().withColumnRenamed("id", "touched")
        known = store.read("readings").join(touched, F.col("id").eqNullSafe(F.col("touched")), "left_semi").persist()

        def due(of: DataFrame, at: int | None, n: int) -> DataFrame:
            return rising_seconds(of).filter(F.col("ts") + WAIT_S <= F.lit(at)).withColumn("n", F.lit(n).cast("long"))

        changes = due(known.unionByName(new), now, 1).unionByName(due(known, before, -1))
        changes = summed(["id", "ts"], "n")(changes).filter("n != 0").persist()
        sent = _alerts(changes.filter("n > 0")).withColumn("kind", F.lit("raised")).unionByName(
            _alerts(changes.filter("n < 0")).withColumn("kind", F.lit("withdrawn")))
        write_topic_batch(as_message(sent, "id"), "alerts" if servers else f"{out_root}/alerts", batch_id, servers)
        store.finish(batch_id, {"readings": new, "alerts": changes}, {"now": now})
        for rows in (changes, known, new):
            rows.unpersist()

    return start_batches(readings, process, f"{out_root}/state", TABLES, checkpoint, available_now)


def standing_alerts(store: MergedStore) -> DataFrame:
    """All alerts that were raised and stand."""
    return _alerts(store.read("alerts").filter("n > 0"))


def stored_rising_alerts(spark: SparkSession, data_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Stream the whole stored ``sensor_reading`` through the job; add the alerts whose second ends after the last reading."""
    use_utc(spark)
    root = subfolder(spark, f"rising-alerts-{uuid4()}")
    readings = stream_table(spark, data_dir, "sensor_reading", files_per_trigger)
    start_rising_alerts(readings, f"{root}/out", f"{root}/checkpoint", available_now=True).awaitTermination()
    store = MergedStore(spark, f"{root}/out/state", TABLES)
    waiting = rising_seconds(store.read("readings")).filter(F.col("ts") + WAIT_S > F.lit(store.notes.get("now")))
    return standing_alerts(store).unionByName(_alerts(waiting))
