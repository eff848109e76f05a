"""Operators over the request log of the visit counter.

Redelivered copies repeat a request with every value equal, so one row per
``visit_id`` is the request. Because copies are equal, de-duplication is a
``distinct`` over the projected columns (visit_id among them): a hash aggregate
with one shuffle, no sort and no per-column ``first()``. Nearly all rows are the
only one of their request, so rows are shuffled first. The number of tasks follows the
number of rows, so each holds a bounded number of requests, however large the log is.
Copies stream through their task, which keeps one of them. Queries project only
the columns they need, which keeps that shuffle narrow.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinestat.functions.stats import exact_mean
from cinestat.functions.web import COUNT_PATH, base_path, counted_visit, day_of, hour_of, minute_of, ntz_to_instant
from cinestat.operators.quantiles import approx_quantiles, nearest_rank
from cinestat.operators.ranking import top_n
from cinestat.session import checkpoint_root

OUTAGE_GAP_SECONDS = 60
#: About how many rows a task holds at most while it drops copies or orders them.
ROWS_PER_TASK = 500_000


def spread(df: DataFrame, column: str, rows: int) -> DataFrame:
    """``df``, which has about so many rows, dealt out by a column: more rows make more tasks, not larger ones."""
    tasks = math.ceil(rows / ROWS_PER_TASK)
    usual = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(tasks, column) if tasks > usual else df.repartition(column)


def dedup_requests(df: DataFrame, columns: Iterable[str] | None = None, rows: int | None = None) -> DataFrame:
    """One row per visit_id, keeping ``columns`` (all by default).

    ``rows`` is about how many rows ``df`` has; without it they are counted, which Parquet files answer
    from their footers.
    """
    cols = list(columns) if columns is not None else df.columns
    if "visit_id" not in cols:
        cols = ["visit_id", *cols]
    return spread(df.select(*cols), "visit_id", df.count() if rows is None else rows).distinct()


def requests_by_path_status(df: DataFrame) -> DataFrame:
    """Requests per base path and status, copies counted once."""
    reqs = dedup_requests(df, ["path", "status"])
    return (reqs.groupBy(base_path("path").alias("base_path"), "status")
            .agg(F.count(F.lit(1)).alias("requests")))


def hourly_counted_visits(df: DataFrame) -> DataFrame:
    """Counted visits per event-time hour, copies counted once."""
    reqs = dedup_requests(df, ["ts", "path", "status", "store_ok"]).filter(counted_visit())
    return reqs.groupBy(hour_of("ts").alias("hour_start")).agg(F.count(F.lit(1)).alias("visits"))


def store_failure_rate(df: DataFrame) -> DataFrame:
    """Per hour: store calls, failures and failure share, copies counted once."""
    reqs = dedup_requests(df, ["ts", "store_ok"]).filter(F.col("store_ok").isNotNull())
    return (reqs.groupBy(hour_of("ts").alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("store_calls"), F.count_if(~F.col("store_ok")).alias("failures"))
            .withColumn("failure_ratio", F.col("failures") / F.col("store_calls")))


def failure_minutes(df: DataFrame) -> DataFrame:
    """Failed store calls summarised per minute: first ts, last ts, count.

    Two calls in the same minute are under 60 seconds apart, so each minute
    belongs to a single outage; the minute rows are all later stages need.
    """
    failed = dedup_requests(df, ["ts", "store_ok"]).filter(F.col("store_ok") == F.lit(False))
    return (failed.groupBy(minute_of("ts").alias("minute"))
            .agg(F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"),
                 F.count(F.lit(1)).alias("failed_calls")))


def number_outages(minutes: DataFrame, gap_seconds: int = OUTAGE_GAP_SECONDS) -> DataFrame:
    """Label per-minute summaries with an outage number (``_outage``).

    A minute starts a new outage when its first failed call comes
    ``gap_seconds`` or more after the previous minute's last one. The input
    has at most one row per minute of the log's time span, whatever the number
    of requests, so ordering it in one window is bounded by time, not by data
    volume.
    """
    order = Window.orderBy("start_ts")
    gap = F.timestamp_diff("MICROSECOND", F.lag("end_ts").over(order), F.col("start_ts"))
    starts = minutes.withColumn(
        "_new", F.when(gap.isNull() | (gap >= F.lit(gap_seconds * 1_000_000)), 1).otherwise(0))
    return starts.withColumn("_outage", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0)))


def outages_from_minutes(minutes: DataFrame, gap_seconds: int = OUTAGE_GAP_SECONDS) -> DataFrame:
    """Chain per-minute summaries whose gap is under ``gap_seconds`` into outages."""
    islands = number_outages(minutes, gap_seconds)
    return (islands.groupBy("_outage")
            .agg(F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts"),
                 F.sum("failed_calls").alias("failed_calls"))
            .select("start_ts", "end_ts", "failed_calls"))


def store_outages(df: DataFrame, gap_seconds: int = OUTAGE_GAP_SECONDS) -> DataFrame:
    """Runs of failed store calls in which each step is under ``gap_seconds``."""
    return outages_from_minutes(failure_minutes(df), gap_seconds)


def outage_impact(df: DataFrame, gap_seconds: int = OUTAGE_GAP_SECONDS) -> DataFrame:
    """Per store outage: failed calls, counter increments lost, and the pods involved.

    A lost visit is a failed call to the counter endpoint. The per-minute pod
    sets hold at most one entry per backend instance.
    """
    failed = dedup_requests(df, ["ts", "store_ok", "path", "pod"]).filter(F.col("store_ok") == F.lit(False))
    minutes = (failed.groupBy(minute_of("ts").alias("minute"))
               .agg(F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"),
                    F.count(F.lit(1)).alias("failed_calls"),
                    F.count_if(base_path("path") == COUNT_PATH).alias("lost_visits"),
                    F.collect_set("pod").alias("pods")))
    numbered = number_outages(minutes, gap_seconds)
    totals = (numbered.groupBy("_outage")
              .agg(F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts"),
                   F.sum("failed_calls").alias("failed_calls"), F.sum("lost_visits").alias("lost_visits")))
    # One set entry per backend instance, however long the outage lasts.
    pods = (numbered.select("_outage", F.explode("pods").alias("pod")).groupBy("_outage")
            .agg(F.array_sort(F.collect_set("pod")).alias("pods")))
    return (totals.join(pods, "_outage", "left")
            .select("start_ts", "end_ts", "failed_calls", "lost_visits",
                    F.coalesce("pods", F.array().cast("array<string>")).alias("pods")))


SESSION_GAP_SECONDS = 1800


def client_sessions(df: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Per client: requests, sessions (runs with gaps under ``gap_seconds``), longest session.

    Requests are first summarised per client and ``gap_seconds`` bucket; two
    requests in one bucket are closer than the gap, so a bucket lies inside one
    session. Chaining then orders only these summaries per client: at most one
    row per bucket of the log's span, so a client sending a tenth of all
    requests (the liveness prober) still gives a small window partition.
    """
    reqs = dedup_requests(df, ["client", "ts"]).filter(F.col("client").isNotNull())
    buckets = (reqs.groupBy("client", F.window("ts", f"{gap_seconds} seconds").start.alias("_bucket"))
               .agg(F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"),
                    F.count(F.lit(1)).alias("_requests")))
    order = Window.partitionBy("client").orderBy("start_ts")
    gap = F.timestamp_diff("MICROSECOND", F.lag("end_ts").over(order), F.col("start_ts"))
    starts = buckets.withColumn(
        "_new", F.when(gap.isNull() | (gap >= F.lit(gap_seconds * 1_000_000)), 1).otherwise(0))
    numbered = starts.withColumn("_session", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    sessions = (numbered.groupBy("client", "_session")
                .agg(F.min("start_ts").alias("_first"), F.max("end_ts").alias("_last"),
                     F.sum("_requests").alias("_requests")))
    span_s = F.timestamp_diff("MICROSECOND", F.col("_first"), F.col("_last")) / F.lit(1_000_000.0)
    return (sessions.groupBy("client")
            .agg(F.sum("_requests").alias("requests"), F.count(F.lit(1)).alias("sessions"),
                 F.max(span_s).alias("longest_session_s")))


def top_clients(df: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` clients with the most requests, ties by client; NULL clients left out."""
    reqs = dedup_requests(df, ["client"]).filter(F.col("client").isNotNull())
    counts = reqs.groupBy("client").agg(F.count(F.lit(1)).alias("requests"))
    return top_n(counts, [F.desc("requests"), F.asc("client")], n)


def latency_summary(df: DataFrame, q: float = 0.95) -> DataFrame:
    """Per pod: requests, and mean, exact nearest-rank p95 and max latency."""
    # The exact quantile reads the unique requests three times; a reliable
    # checkpoint (in the shared checkpoint folder) of these three narrow columns
    # is written once and spares two recomputations of the de-duplication.
    checkpoint_root(df.sparkSession)
    reqs = dedup_requests(df, ["pod", "latency_ms"]).checkpoint()
    summary = nearest_rank(reqs, ["pod"], "latency_ms", q, "p95_ms", extra={
        "requests": F.count(F.lit(1)),
        "mean_ms": exact_mean("latency_ms"),
        "max_ms": F.max(F.when(~F.isnan("latency_ms"), F.col("latency_ms"))),
    })
    return summary.select("pod", "requests", "mean_ms", "p95_ms", "max_ms")


def approx_latency_quantiles(df: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 latency per base path over unique requests."""
    reqs = dedup_requests(df, ["path", "latency_ms"]).withColumn("base_path", base_path("path"))
    return approx_quantiles(reqs, ["base_path"], "latency_ms", [0.5, 0.9, 0.99],
                            ["p50_ms", "p90_ms", "p99_ms"], accuracy, count_name="latencies")


def approx_distinct_clients(df: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct clients per event-time day (HyperLogLog; copies need no removal).

    An Apache DataSketches HLL sketch of 2^lg_k buckets (about 0.8% relative
    standard error at the default) per day. NULL clients are not counted; a
    day whose rows all lack a client shows 0.
    """
    return (df.groupBy(day_of("ts").alias("day_start"))
            .agg(F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("client", lg_k)), F.lit(0)).alias("clients")))


def late_arrival_profile(df: DataFrame) -> DataFrame:
    """Per event-time hour: deliveries, how many arrived over 10 min / 1 h late, worst delay."""
    delay_us = F.timestamp_diff("MICROSECOND", F.col("ts"), F.col("received_at"))
    return (df.select(hour_of("ts").alias("hour_start"), delay_us.alias("_d"))
            .groupBy("hour_start")
            .agg(F.count(F.lit(1)).alias("deliveries"),
                 F.count_if(F.col("_d") > 600_000_000).alias("late_10m"),
                 F.count_if(F.col("_d") > 3_600_000_000).alias("late_1h"),
                 (F.max("_d") / F.lit(1_000_000.0)).alias("max_delay_s")))


def outage_causes(df: DataFrame, pod_events: DataFrame, gap_seconds: int = OUTAGE_GAP_SECONDS,
                  near_seconds: int = 60) -> DataFrame:
    """Per store outage, how many failed calls came from a pod that started or stopped close to them.

    Each pod event is listed under the minutes it can reach, so calls and events meet by pod and
    minute. A semi join counts a call once, however many events are near.
    """
    failed = (dedup_requests(df, ["ts", "store_ok", "pod"]).filter(F.col("store_ok") == F.lit(False))
              .withColumn("minute", minute_of("ts")))
    reach = range(-math.ceil(near_seconds / 60), math.ceil(near_seconds / 60) + 1)
    events = (pod_events.select(F.col("pod").alias("_pod"), F.col("ts").alias("_at")).distinct()
              .withColumn("_minute", minute_of("_at"))
              .withColumn("_minute", F.explode(F.array(*[F.timestamp_add("MINUTE", F.lit(i), F.col("_minute")) for i in reach]))))
    near = F.abs(F.timestamp_diff("MICROSECOND", F.col("_at"), F.col("ts"))) <= near_seconds * 1_000_000
    restarting = (failed.join(events, (F.col("pod") == F.col("_pod")) & (F.col("minute") == F.col("_minute")) & near, "left_semi")
                  .groupBy("minute").agg(F.count(F.lit(1)).alias("restart_calls")))
    minutes = (failed.groupBy("minute").agg(F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"), F.count(F.lit(1)).alias("failed_calls"))
               .join(restarting, "minute", "left"))
    return (number_outages(minutes, gap_seconds).groupBy("_outage")
            .agg(F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts"), F.sum("failed_calls").alias("failed_calls"),
                 F.coalesce(F.sum("restart_calls"), F.lit(0)).alias("restart_calls"))
            .select("start_ts", "end_ts", "failed_calls", "restart_calls",
                    (F.col("failed_calls") == F.col("restart_calls")).alias("restart_only")))


def dropped_by_watermark(deliveries: DataFrame, delays: dict[str, int]) -> DataFrame:
    """Per event-time hour, deliveries (ts, received_at) that a watermark would drop, by its delay.

    ``delays`` maps column names to seconds. The watermark of a delivery is the greatest ts received
    before it, less the delay. That maximum comes from the minutes before (one row per minute of the
    log) and from earlier deliveries of the same minute, so no window holds more than one minute.
    """
    times = (deliveries.groupBy("ts", "received_at").agg(F.count(F.lit(1)).alias("_n"))
             .withColumn("_minute", minute_of("received_at"))
             .withColumn("_us", F.unix_micros(ntz_to_instant("received_at"))))
    earlier_minutes = Window.orderBy("_minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = (times.groupBy("_minute").agg(F.max("ts").alias("_last"))
               .select("_minute", F.max("_last").over(earlier_minutes).alias("_before")))
    same_minute = Window.partitionBy("_minute").orderBy("_us").rangeBetween(Window.unboundedPreceding, -1)
    newest = F.greatest("_before", "_within")
    late = (times.withColumn("_within", F.max("ts").over(same_minute)).join(minutes, "_minute", "left")
            .withColumn("_late", F.timestamp_diff("MICROSECOND", F.col("ts"), newest)))
    return late.groupBy(hour_of("ts").alias("hour_start")).agg(
        F.sum("_n").alias("deliveries"),
        *[F.sum(F.when(F.col("_late") > seconds * 1_000_000, F.col("_n")).otherwise(0)).alias(name) for name, seconds in delays.items()])
