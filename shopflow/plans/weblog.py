"""Web server access log: parsing, hot pages with late data, control filtering.

``access_log`` holds raw lines ``ip user - dd/MM/yyyy:HH:mm:ss +0000 METHOD url``
with the collector's arrival time ``ingest_ts``.  Lines are split on the single
space character, so doubled spaces produce empty fields and shift the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.functions.time import MICROS_PER_SECOND, floor_div, micros
from shopflow.operators.joins import filter_by_control
from shopflow.operators.ranking import contenders_and_tasks, rank_in_window
from shopflow.operators.windows import pane_width, sliding_count
from shopflow.plans.sensors import arrival_watermark
from shopflow.session import materialize, use_utc
from shopflow.sources.tables import load_table

ACCESS_TIME_FORMAT = "dd/MM/yyyy:HH:mm:ss"
# URL endings of static assets that are not page requests (case-sensitive).
STATIC_SUFFIXES = (".css", ".js", ".png", ".ico")


def parse_access_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``valid, ip, user_id, ts, method, url`` parsed from a raw line column."""
    fields = F.split(F.col(line_col), " ", -1)
    ts = F.try_to_timestamp(F.get(fields, 3), F.lit(ACCESS_TIME_FORMAT))
    valid = F.coalesce((F.size(fields) >= 7) & ts.isNotNull(), F.lit(False))

    def field(i):
        return F.when(valid, F.get(fields, i))

    return lines.select("*", valid.alias("valid"), field(0).alias("ip"), field(1).alias("user_id"),
                        F.when(valid, ts).alias("ts"), field(5).alias("method"), field(6).alias("url"))


def parse_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line with its parsed request fields; ``valid`` is false for unparseable lines."""
    use_utc(spark)
    return parse_access_lines(load_table(spark, data_dir, "access_log").select("ingest_ts", "line"))


def rejected_access_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rejects output: unparseable lines with their arrival time."""
    return parse_access_log(spark, data_dir).filter(~F.col("valid")).select("ingest_ts", "line")


def is_page_request(method: str = "method", url: str = "url"):
    """``GET`` requests whose whole URL does not end in a static-asset suffix."""
    method, url = F.col(method), F.col(url)
    static = None
    for suffix in STATIC_SUFFIXES:
        cond = url.endswith(suffix)
        static = cond if static is None else static | cond
    return (method == "GET") & ~static


def with_expired_windows(requests: DataFrame, newest_before: str, size_s: int, slide_s: int,
                         delay_s: float, lateness_s: int) -> DataFrame:
    """Add ``skip``: how many of a request's earliest windows had expired when it arrived.

    ``newest_before`` is the largest event time (epoch microseconds) that had arrived before it.
    """
    w_us = F.col(newest_before) - F.lit(int(delay_s * MICROS_PER_SECOND))
    pane = pane_width(size_s, slide_s)
    size, slide = size_s * MICROS_PER_SECOND, slide_s * MICROS_PER_SECOND
    p = floor_div(micros("ts"), pane) * F.lit(pane)
    j_lo = -floor_div(F.lit(size) - pane - p, slide)
    # Window j ends at j * slide + size; it has expired when end - 1 ms + lateness <= W.
    first_open = floor_div(w_us + F.lit(1000 - lateness_s * MICROS_PER_SECOND - size), slide) + 1
    skip = F.when(F.col(newest_before).isNull(), F.lit(0)).otherwise(F.greatest(F.lit(0), first_open - j_lo))
    return requests.withColumn("skip", skip.cast("long"))


def _late_aware_requests(spark: SparkSession, data_dir: str, size_s: int, slide_s: int,
                         delay_s: float, lateness_s: int) -> DataFrame:
    """Kept page requests with the number of their windows that had expired on arrival."""
    valid = parse_access_log(spark, data_dir).filter(F.col("valid"))
    wm = arrival_watermark(valid, ts_col="ts", arrival_col="ingest_ts")
    return with_expired_windows(wm.filter(is_page_request()), "_max_before", size_s, slide_s, delay_s, lateness_s)


def hot_pages(spark: SparkSession, data_dir: str, size_s: int = 600, slide_s: int = 5, n: int = 3,
              delay_s: float = 1.0, lateness_s: int = 60) -> DataFrame:
    """Top three page URLs per 10-minute window sliding every 5 s, late lines included.

    The watermark at a line's arrival is the largest event time of valid lines
    that arrived strictly earlier minus ``delay_s``.  A late line still counts
    in every window that had not expired (end - 1 ms + lateness > watermark).

    Requests are counted per pane once and written; only pages that can be
    among the top ``n`` are then counted in each of their windows, over as many
    tasks as those counts need.
    """
    use_utc(spark)
    reqs = _late_aware_requests(spark, data_dir, size_s, slide_s, delay_s, lateness_s)
    width = pane_width(size_s, slide_s)
    panes = materialize(reqs.groupBy(F.timestamp_micros(floor_div(micros("ts"), width) * width).alias("pane"), "url", "skip")
                            .agg(F.count(F.lit(1)).alias("requests")))
    found, tasks = panes, None
    if size_s % slide_s == 0:
        found, tasks = contenders_and_tasks(panes, "pane", "url", size_s, slide_s, n, weight="requests", skip_col="skip")
    counts = sliding_count(found, "pane", ["url"], size_s, slide_s, weight=F.col("requests"), skip_col="skip", tasks=tasks)
    ranked = rank_in_window(counts, "url", n=n)
    return ranked.select("window_end", "url", "cnt", F.col("row_num").cast("int"))


def too_late_requests(spark: SparkSession, data_dir: str, size_s: int = 600, slide_s: int = 5,
                      delay_s: float = 1.0, lateness_s: int = 60) -> DataFrame:
    """The late output of hot pages: lines that arrived after all their windows expired."""
    reqs = _late_aware_requests(spark, data_dir, size_s, slide_s, delay_s, lateness_s)
    return reqs.filter(F.col("skip") >= F.lit(size_s // slide_s)).select("ingest_ts", "line", "ts", "url")


def watched_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests for the URL that operators had last asked to watch when the request was made.

    A null URL in ``url_control`` ends the watch until the next one is sent.
    """
    events = parse_access_log(spark, data_dir).filter(F.col("valid")).select("ingest_ts", "ip", "ts", "method", "url")
    control = load_table(spark, data_dir, "url_control").select("control_id", F.timestamp_seconds("ts").alias("ts"), "url")
    return filter_by_control(events, control, "url", "ts", tie_col="control_id")


# Plain SQL statements of the same results (standard SQL, run by DuckDB in the tests).
_PARSED_SQL = """
WITH f AS (SELECT ingest_ts, line, string_split(line, ' ') AS p FROM access_log),
v AS (SELECT ingest_ts, line, p, try_strptime(p[4], '%d/%m/%Y:%H:%M:%S') AS t,
             len(p) >= 7 AND try_strptime(p[4], '%d/%m/%Y:%H:%M:%S') IS NOT NULL AS ok FROM f)
"""

PARSE_ACCESS_LOG_SQL = _PARSED_SQL + """
SELECT ingest_ts, line, coalesce(ok, false) AS valid,
       CASE WHEN ok THEN p[1] END AS ip, CASE WHEN ok THEN p[2] END AS user_id,
       CASE WHEN ok THEN t END AS ts, CASE WHEN ok THEN p[6] END AS method, CASE WHEN ok THEN p[7] END AS url
FROM v
"""

HOT_PAGES_SQL = _PARSED_SQL + """,
ok AS (SELECT ingest_ts, epoch_us(t) AS tu, p[6] AS method, p[7] AS url FROM v WHERE ok),
wm AS (SELECT *, max(tu) OVER (ORDER BY epoch_us(ingest_ts) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                 - 1000000 AS w FROM ok),
k AS (SELECT * FROM wm WHERE method = 'GET' AND NOT (url LIKE '%.css' OR url LIKE '%.js' OR url LIKE '%.png'
                                                      OR url LIKE '%.ico')),
x AS (SELECT url, (CAST(floor(tu / 5000000) AS BIGINT) - j) * 5000000 + 600000000 AS e, w
      FROM k CROSS JOIN range(120) AS g(j)),
c AS (SELECT e, url, count(*) AS cnt FROM x WHERE w IS NULL OR e - 1000 + 60000000 > w GROUP BY e, url),
r AS (SELECT *, row_number() OVER (PARTITION BY e ORDER BY cnt DESC, url) AS rn FROM c)
SELECT make_timestamp(e) AS window_end, url, cnt, CAST(rn AS INTEGER) AS row_num FROM r WHERE rn <= 3
"""

WATCHED_REQUESTS_SQL = _PARSED_SQL + """
SELECT ingest_ts, p[1] AS ip, t AS ts, p[6] AS method, p[7] AS url FROM v
WHERE ok AND p[7] = CASE WHEN epoch(t) <= (SELECT min(ts) FROM url_control) THEN ''
                         ELSE (SELECT c.url FROM url_control c WHERE c.ts < epoch(t)
                               ORDER BY c.ts DESC, c.control_id DESC LIMIT 1) END
"""

ACCESS_LOG_REJECTS_SQL = f"""
SELECT ingest_ts, line FROM ({PARSE_ACCESS_LOG_SQL}) WHERE NOT valid
"""

HOT_PAGES_LATE_LINES_SQL = _PARSED_SQL + """,
ok AS (SELECT ingest_ts, line, t, epoch_us(t) AS tu, p[6] AS method, p[7] AS url FROM v WHERE ok),
wm AS (SELECT *, max(tu) OVER (ORDER BY epoch_us(ingest_ts) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                 - 1000000 AS w FROM ok)
SELECT ingest_ts, line, t AS ts, url FROM wm
WHERE method = 'GET' AND NOT (url LIKE '%.css' OR url LIKE '%.js' OR url LIKE '%.png' OR url LIKE '%.ico')
  AND w IS NOT NULL AND CAST(floor(tu / 5000000) AS BIGINT) * 5000000 + 600000000 - 1000 + 60000000 <= w
"""
