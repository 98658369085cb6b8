"""Session settings shared by every job.

All jobs compute in UTC: event times arrive as epoch numbers or UTC text, and
window labels such as ``stt``/``edt`` are formatted in UTC.  ``use_utc`` pins
the session zone so that ``to_date``/``date_format`` agree with that rule on
any cluster, whatever the default zone of its machines.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Settings a job relies on.  Adaptive execution re-plans joins from measured
# sizes (broadcast only what turned out small) and splits skewed partitions.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "shopflow",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.ui.enabled"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Make day and label functions work in UTC for this session."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables.

    The cluster names it in ``spark.checkpoint.dir``; that setting is read from
    the session and never overridden.  Only in a local session that leaves it
    unset is a fresh private folder created and registered; on a cluster each
    executor would write to its own disk, so the setting is required there.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not configured:
        if not sc.master.split("[")[0] == "local":
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        configured = tempfile.mkdtemp(prefix="shopflow-ckpt-")
        spark.conf.set("spark.checkpoint.dir", configured)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(configured)
    return configured.rstrip("/")


def subfolder(spark: SparkSession, name: str) -> str:
    """A named folder under the shared checkpoint root."""
    return os.path.join(checkpoint_root(spark), name)


def materialize(df):
    """Write ``df`` to the shared checkpoint folder and continue from the written copy.

    Used where a plan would otherwise recompute an expensive input in several
    branches (a self-join of a scan's result, nested ordered scans): the copy
    is computed once, survives the loss of executors, and cuts the lineage.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
