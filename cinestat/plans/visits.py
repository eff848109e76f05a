"""Batch queries over the request log (``visits``).

Each function takes ``(spark, tables_dir)`` and returns a lazy DataFrame; the
``*_SQL`` constants state the same results over a view ``visits`` for tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinestat.operators import clients, pods
from cinestat.operators import visits as ops
from cinestat.session import new_work_dir
from cinestat.sources.tables import read_if_present, read_pod_events, read_visits


def visit_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per request: redelivered copies removed."""
    return ops.dedup_requests(read_visits(spark, tables_dir))


def visits_by_path_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per base path (query string cut) and status."""
    return ops.requests_by_path_status(read_visits(spark, tables_dir))


def hourly_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counted visits (/api/count, 200, store answered) per event-time hour."""
    return ops.hourly_counted_visits(read_visits(spark, tables_dir))


def store_failure_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hour: calls that touched the counter store, failures and their share."""
    return ops.store_failure_rate(read_visits(spark, tables_dir))


def store_outage_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of failed store calls each under a minute apart: start, end, size."""
    return ops.store_outages(read_visits(spark, tables_dir))


def outage_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per store outage: failed calls, lost counter increments and the pods involved."""
    return ops.outage_impact(read_visits(spark, tables_dir))


def client_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per client: requests, sessions split by 30 minutes of silence, longest session in seconds."""
    return ops.client_sessions(read_visits(spark, tables_dir))


def top_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clients sending the most requests, ties by client."""
    return ops.top_clients(read_visits(spark, tables_dir))


def latency_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pod: requests, mean, exact nearest-rank p95 and max latency."""
    return ops.latency_summary(read_visits(spark, tables_dir))


def approx_distinct_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct clients per event-time day."""
    return ops.approx_distinct_clients(read_visits(spark, tables_dir))


def approx_latency_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate p50, p90 and p99 latency per base path."""
    return ops.approx_latency_quantiles(read_visits(spark, tables_dir))


def outage_causes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per store outage: failed calls, and how many came from a pod that was just restarting."""
    return ops.outage_causes(read_visits(spark, tables_dir), read_pod_events(spark, tables_dir))


def load_into_archive(log: DataFrame, archive: str) -> DataFrame:
    """Append the requests of ``log`` that the archive lacks, split by event day; returns the archive.

    Only days that the load has requests for are read and written, so a repeated load adds nothing
    and other days stay as they are. One load runs at a time.
    """
    spark = log.sparkSession
    requests = ops.dedup_requests(log).withColumn("visit_date", F.to_date("ts"))
    stored = read_if_present(spark, archive)
    if stored is not None:
        days = [r.visit_date for r in requests.select("visit_date").distinct().collect()]  # calendar days, so few
        known = stored.where(F.col("visit_date").isin(days) | F.col("visit_date").isNull())
        requests = requests.join(known.select("visit_id"), "visit_id", "left_anti")
    # Spark joins small days' partitions and splits large ones, which keeps files of even size.
    requests.hint("rebalance", "visit_date").write.mode("append").partitionBy("visit_date").parquet(archive)
    return spark.read.schema(requests.schema).parquet(archive)


def archive_days(archive: DataFrame) -> DataFrame:
    """Per event day of the archive: requests, the arrival days that brought them, and the last of those."""
    arrived = F.to_date("received_at")
    return archive.groupBy("visit_date").agg(
        F.count(F.lit(1)).alias("requests"), F.count_distinct(arrived).alias("loads"), F.max(arrived).alias("last_load"))


def visit_archive(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """The request log loaded into an archive split by event day, and what each of its days holds.

    All arrival days are loaded at once; loading them one by one gives the same archive.
    """
    work = work_dir or new_work_dir(spark, "visit-archive")
    return archive_days(load_into_archive(read_visits(spark, tables_dir), f"{work}/visits"))


def late_arrival_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event-time hour: deliveries, deliveries over 10 min and 1 h late, worst delay."""
    return ops.late_arrival_profile(read_visits(spark, tables_dir))


def pod_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each run of a backend pod from start to stop: its requests, failed store calls and why it ended."""
    return pods.pod_runs(read_visits(spark, tables_dir), read_pod_events(spark, tables_dir))


def peak_concurrency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per clock hour, the most requests in progress at once and when that was first so."""
    return pods.peak_concurrency(read_visits(spark, tables_dir))


def latency_shifts(spark: SparkSession, tables_dir: str, penalty: float = 3.0) -> DataFrame:
    """When a pod's usual response time moved to another level, and from what to what."""
    return pods.latency_shifts(read_visits(spark, tables_dir), penalty)


def client_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pair of days, estimated clients of the first day and how many of them came back on the later one."""
    return clients.client_retention(clients.daily_client_sketches(read_visits(spark, tables_dir)))


# Expected results as SQL (DuckDB dialect) over a view ``visits`` -----------------------------

_REQUESTS = """
WITH req AS (
  SELECT * FROM visits QUALIFY row_number() OVER (PARTITION BY visit_id ORDER BY received_at) = 1
)"""

VISIT_DEDUP_SQL = _REQUESTS + "\nSELECT * FROM req"

VISITS_BY_PATH_STATUS_SQL = _REQUESTS + """
SELECT split_part(path, '?', 1) AS base_path, status, count(*) AS requests FROM req GROUP BY 1, 2
"""

HOURLY_VISITS_SQL = _REQUESTS + """
SELECT date_trunc('hour', ts) AS hour_start, count(*) AS visits FROM req
WHERE split_part(path, '?', 1) = '/api/count' AND status = 200 AND store_ok
GROUP BY 1
"""

STORE_FAILURE_RATE_SQL = _REQUESTS + """
SELECT date_trunc('hour', ts) AS hour_start, count(*) AS store_calls,
       count(*) FILTER (WHERE NOT store_ok) AS failures,
       (count(*) FILTER (WHERE NOT store_ok)) / count(*) AS failure_ratio
FROM req WHERE store_ok IS NOT NULL GROUP BY 1
"""

STORE_OUTAGE_WINDOWS_SQL = _REQUESTS + """
, failed AS (
  SELECT ts, CASE WHEN lag(ts) OVER (ORDER BY ts) IS NULL
                    OR ts - lag(ts) OVER (ORDER BY ts) >= INTERVAL 60 SECOND THEN 1 ELSE 0 END AS new
  FROM req WHERE store_ok = false
), islands AS (SELECT ts, sum(new) OVER (ORDER BY ts ROWS UNBOUNDED PRECEDING) AS outage FROM failed)
SELECT min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS failed_calls FROM islands GROUP BY outage
"""

OUTAGE_IMPACT_SQL = _REQUESTS + """
, failed AS (
  SELECT ts, path, pod,
         CASE WHEN lag(ts) OVER (ORDER BY ts) IS NULL
                OR ts - lag(ts) OVER (ORDER BY ts) >= INTERVAL 60 SECOND THEN 1 ELSE 0 END AS new
  FROM req WHERE store_ok = false
), islands AS (
  SELECT ts, path, pod, sum(new) OVER (ORDER BY ts ROWS UNBOUNDED PRECEDING) AS outage FROM failed
)
SELECT min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS failed_calls,
       count(*) FILTER (WHERE split_part(path, '?', 1) = '/api/count') AS lost_visits,
       list_sort(list_distinct(list(pod))) AS pods
FROM islands GROUP BY outage
"""

CLIENT_SESSIONS_SQL = _REQUESTS + """
, flagged AS (
  SELECT client, ts,
         CASE WHEN lag(ts) OVER (PARTITION BY client ORDER BY ts) IS NULL
                OR ts - lag(ts) OVER (PARTITION BY client ORDER BY ts) >= INTERVAL 30 MINUTE
              THEN 1 ELSE 0 END AS new
  FROM req WHERE client IS NOT NULL
), numbered AS (
  SELECT client, ts, sum(new) OVER (PARTITION BY client ORDER BY ts ROWS UNBOUNDED PRECEDING) AS session
  FROM flagged
), sessions AS (
  SELECT client, session, count(*) AS n, (epoch_us(max(ts)) - epoch_us(min(ts))) / 1000000.0 AS span
  FROM numbered GROUP BY client, session
)
SELECT client, sum(n) AS requests, count(*) AS sessions, max(span) AS longest_session_s
FROM sessions GROUP BY client
"""

TOP_CLIENTS_SQL = _REQUESTS + """
SELECT client, count(*) AS requests FROM req WHERE client IS NOT NULL
GROUP BY client ORDER BY requests DESC, client LIMIT 10
"""

LATENCY_SUMMARY_SQL = _REQUESTS + """
, ranked AS (
  SELECT pod, latency_ms,
         row_number() OVER (PARTITION BY pod ORDER BY latency_ms) AS rn,
         count(latency_ms) OVER (PARTITION BY pod) AS n
  FROM req WHERE latency_ms IS NOT NULL
), p95 AS (SELECT pod, latency_ms AS p95_ms FROM ranked WHERE rn = ceil(0.95 * n))
SELECT r.pod, count(*) AS requests,
       CAST(sum(CAST(round(latency_ms * 1000000) AS HUGEINT)) AS DOUBLE)
         / CAST(nullif(count(latency_ms), 0) * 1000000 AS DOUBLE) AS mean_ms,
       any_value(p95.p95_ms) AS p95_ms, max(latency_ms) AS max_ms
FROM req r LEFT JOIN p95 ON r.pod = p95.pod GROUP BY r.pod
"""

LATE_ARRIVAL_PROFILE_SQL = """
SELECT date_trunc('hour', ts) AS hour_start, count(*) AS deliveries,
       count(*) FILTER (WHERE received_at - ts > INTERVAL 10 MINUTE) AS late_10m,
       count(*) FILTER (WHERE received_at - ts > INTERVAL 1 HOUR) AS late_1h,
       max(epoch_us(received_at) - epoch_us(ts)) / 1000000.0 AS max_delay_s
FROM visits GROUP BY 1
"""

VISIT_ARCHIVE_SQL = _REQUESTS + """
SELECT CAST(ts AS DATE) AS visit_date, count(*) AS requests, count(DISTINCT CAST(received_at AS DATE)) AS loads,
       max(CAST(received_at AS DATE)) AS last_load
FROM req GROUP BY 1
"""

OUTAGE_CAUSES_SQL = _REQUESTS + """
, failed AS (
  SELECT ts, CASE WHEN lag(ts) OVER (ORDER BY ts) IS NULL
                    OR ts - lag(ts) OVER (ORDER BY ts) >= INTERVAL 60 SECOND THEN 1 ELSE 0 END AS new,
         EXISTS (SELECT 1 FROM pod_events e WHERE e.pod = req.pod AND e.ts BETWEEN req.ts - INTERVAL 60 SECOND
                                                                               AND req.ts + INTERVAL 60 SECOND) AS restart
  FROM req WHERE store_ok = false
), islands AS (SELECT ts, restart, sum(new) OVER (ORDER BY ts ROWS UNBOUNDED PRECEDING) AS outage FROM failed)
SELECT min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS failed_calls, count(*) FILTER (WHERE restart) AS restart_calls,
       count(*) = count(*) FILTER (WHERE restart) AS restart_only
FROM islands GROUP BY outage
"""

POD_RUNS_SQL = _REQUESTS + """
, starts AS (SELECT DISTINCT pod, ts AS started_at FROM pod_events WHERE event = 'started')
, calls AS (
  SELECT req.pod, started_at, store_ok FROM req ASOF LEFT JOIN starts ON req.pod = starts.pod AND req.ts >= started_at
), runs AS (
  SELECT *, lead(started_at) OVER (PARTITION BY pod ORDER BY started_at NULLS FIRST) AS next_start
  FROM (SELECT pod, started_at FROM starts UNION SELECT pod, started_at FROM calls)
), stops AS (
  SELECT runs.pod, started_at, e.ts, e.reason FROM runs JOIN pod_events e
    ON e.pod = runs.pod AND e.event = 'stopped' AND (e.ts > started_at OR started_at IS NULL) AND (e.ts <= next_start OR next_start IS NULL)
  QUALIFY row_number() OVER (PARTITION BY runs.pod, started_at ORDER BY e.ts, e.event_id) = 1
)
SELECT runs.pod, runs.started_at, any_value(stops.ts) AS stopped_at, any_value(stops.reason) AS reason,
       count(calls.pod) AS requests, count(*) FILTER (WHERE NOT store_ok) AS failed_calls
FROM runs
LEFT JOIN stops ON stops.pod = runs.pod AND stops.started_at IS NOT DISTINCT FROM runs.started_at
LEFT JOIN calls ON calls.pod = runs.pod AND calls.started_at IS NOT DISTINCT FROM runs.started_at
GROUP BY runs.pod, runs.started_at
"""

PEAK_CONCURRENCY_SQL = _REQUESTS + """
, spans AS (
  SELECT epoch_us(ts) AS a, epoch_us(ts) + CAST(round(latency_ms * 1000) AS BIGINT) AS b
  FROM req WHERE isfinite(latency_ms) AND round(latency_ms * 1000) > 0
), changes AS (
  SELECT a AS t, 1 AS change FROM spans UNION ALL SELECT b, -1 FROM spans
  UNION ALL SELECT unnest(generate_series(a // 3600000000 + 1, (b - 1) // 3600000000)) * 3600000000, 0 FROM spans
), running AS (SELECT t, t // 3600000000 AS hour, sum(sum(change)) OVER (ORDER BY t) AS n FROM changes GROUP BY t)
SELECT make_timestamp(hour * 3600000000) AS hour_start, n AS peak, make_timestamp(t) AS peak_at FROM running WHERE n > 0
QUALIFY row_number() OVER (PARTITION BY hour ORDER BY n DESC, t) = 1
"""
