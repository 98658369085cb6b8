"""Ordered per-key state for streaming pattern detectors.

Streams reject ``lag``/``lead``, and a state function receives each key's new
rows in arbitrary order.  ``ordered_scan_stream`` buffers every key's rows in
its state, releases those whose event time is below the watermark in a total
order, and hands them to a scan step that carries a small per-key memory
between releases.  The key's single event-time timeout is set just after its
earliest buffered row, so it is called again as soon as the watermark lets
that row go, even if no new row of the key arrives.

Rows that arrive below the released frontier are late and are dropped, as a
windowed stream aggregation would drop them.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

STATE_SCHEMA = "pending string, memory string, frontier long"


def ordered_scan_stream(events: DataFrame, key: str, time_ms_col: str, order_cols: list[str],
                        value_cols: list[str], step: Callable[[dict, dict], tuple[dict, list[dict]]],
                        output_schema: str, watermark_col: str = "event_ts") -> DataFrame:
    """Apply ``step(memory, row) -> (memory, outputs)`` to each key's rows in time order.

    ``events`` must carry a watermark on ``watermark_col``.  ``time_ms_col`` is the event time in
    epoch milliseconds (a long column); ``order_cols`` break ties; outputs are
    dicts matching ``output_schema`` (which must start with ``key``).
    """
    cols = [key, time_ms_col, *order_cols, *value_cols]
    sort_cols = [time_ms_col, *order_cols]
    out_names = [f.split()[0] for f in output_schema.split(",")]

    def run(key_value: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        pending: list[dict] = []
        memory: dict = {}
        frontier = None
        if state.exists:
            stored_pending, stored_memory, frontier = state.get
            pending, memory = json.loads(stored_pending), json.loads(stored_memory)
        if not state.hasTimedOut:
            for pdf in batches:
                for row in pdf[cols].to_dict("records"):
                    if frontier is not None and row[time_ms_col] < frontier:
                        continue
                    pending.append({c: (None if pd.isna(v) else (int(v) if c == time_ms_col else v))
                                    for c, v in row.items()})
        watermark = state.getCurrentWatermarkMs()
        pending.sort(key=lambda r: tuple((r[c] is None, r[c]) for c in sort_cols))
        ready = [r for r in pending if r[time_ms_col] < watermark]
        pending = [r for r in pending if r[time_ms_col] >= watermark]
        outputs: list[dict] = []
        for row in ready:
            memory, emitted = step(memory, row)
            outputs.extend(emitted)
            frontier = row[time_ms_col]
        state.update((json.dumps(pending), json.dumps(memory), frontier))
        if pending:
            state.setTimeoutTimestamp(max(min(r[time_ms_col] for r in pending), watermark) + 1)
        if outputs:
            yield pd.DataFrame([{n: o.get(n, key_value[0] if n == key else None) for n in out_names}
                                for o in outputs])

    return (events.select(*cols, watermark_col).groupBy(key)
                  .applyInPandasWithState(run, output_schema, STATE_SCHEMA, "append",
                                          GroupStateTimeout.EventTimeTimeout))


def login_fail_pairs_stream(attempts: DataFrame, within_s: int = 2, delay: str = "2 seconds") -> DataFrame:
    """Adjacent failures at most ``within_s`` apart, from a stream of login attempts.

    Copies are dropped within the watermark; attempts are scanned per user in
    (ts, login_state, ip) order, as in the batch job.
    """
    ev = (attempts.filter(F.col("login_state").isNotNull())
                  .withColumn("event_ts", F.timestamp_seconds("ts"))
                  .withWatermark("event_ts", delay)
                  .dropDuplicatesWithinWatermark(["user_id", "ip", "login_state", "ts"])
                  .withColumn("ts_ms", F.col("ts") * 1000))

    def step(memory: dict, row: dict) -> tuple[dict, list[dict]]:
        out = []
        if row["login_state"] == "fail" and memory.get("state") == "fail" \
                and row["ts_ms"] - memory["ts_ms"] <= within_s * 1000:
            out.append({"first_fail_ts": pd.Timestamp(memory["ts_ms"], unit="ms"),
                        "last_fail_ts": pd.Timestamp(row["ts_ms"], unit="ms")})
        return {"state": row["login_state"], "ts_ms": row["ts_ms"]}, out

    return ordered_scan_stream(ev, "user_id", "ts_ms", ["login_state", "ip"], [], step,
                               "user_id long, first_fail_ts timestamp, last_fail_ts timestamp")
