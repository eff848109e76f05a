"""Streaming jobs over the request log.

Copies of a request share its visit_id and may arrive at any time, files may
land out of order, and every request counts. So no watermark drops late rows.
The ids seen lie in a table split by arrival day (``runtime.Unseen``), of which a
batch reads only its own days, and each batch adds its summary to the result. No
job keeps streaming state, so a log of years costs no more per batch than a new one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from cinestat.functions.web import base_path, counted_visit, minute_of
from cinestat.operators.visits import OUTAGE_GAP_SECONDS, outages_from_minutes
from cinestat.streaming.runtime import Unseen, UpdateLog, read_if_present, run_available

LATE_LIMIT_SECONDS = 600


def _each_once(visits: DataFrame, out: str, checkpoint: str, then: Callable[[DataFrame, int], None]) -> None:
    """Pass each batch's new requests on, copies removed however late they come."""
    run_available(visits, checkpoint, "append", sink=Unseen(f"{out}_ids", "visit_id", "received_at", then))


def dedup_to_table(visits: DataFrame, out_path: str, checkpoint: str) -> None:
    """Append each request once to a Parquet table, one folder for each batch."""
    def append(requests: DataFrame, batch_id: int) -> None:
        requests.write.mode("overwrite").parquet(f"{out_path}/_batch={batch_id}")

    _each_once(visits, out_path, checkpoint, append)


def delivery_times(visits: DataFrame, out_path: str, checkpoint: str) -> DataFrame:
    """Append both times of every delivery, copies included, to a narrow table; returns the table."""
    times = visits.select("ts", "received_at")
    run_available(times, checkpoint, "append", path=out_path)
    return visits.sparkSession.read.schema(times.schema).parquet(out_path)


def _running_counts(visits: DataFrame, log: UpdateLog, checkpoint: str) -> UpdateLog:
    """Keep the number of requests per key of ``log``, or of all, by adding each batch's counts."""
    def add(requests: DataFrame, batch_id: int) -> None:
        log(requests.groupBy(*log.keys).agg(F.count(F.lit(1)).alias(log.schema.names[-1])), batch_id)

    _each_once(visits.select("visit_id", "received_at", *log.keys), log.path, checkpoint, add)
    return log


def running_visit_count(visits: DataFrame, out: str, checkpoint: str) -> UpdateLog:
    """Running total of counted visits, one row, refreshed every batch."""
    log = UpdateLog(f"{out}/visit_count", [], COUNT_SCHEMA, merge={"visits": F.sum})
    return _running_counts(visits.filter(counted_visit()), log, checkpoint)


def running_count_by_path(visits: DataFrame, out: str, checkpoint: str) -> UpdateLog:
    """Running requests per base path, copies counted once."""
    log = UpdateLog(f"{out}/by_path", ["base_path"], PATH_SCHEMA, merge={"requests": F.sum})
    return _running_counts(visits.withColumn("base_path", base_path("path")), log, checkpoint)


def visits_per_minute(visits: DataFrame, out: str, checkpoint: str,
                      late_limit_s: int = LATE_LIMIT_SECONDS) -> UpdateLog:
    """Counted visits per one-minute event-time window, dropping deliveries over the limit late.

    The delay test compares each row's own times (received_at at most
    ``late_limit_s`` after ts), so the order in which files land does not matter.
    """
    delay_us = F.timestamp_diff("MICROSECOND", F.col("ts"), F.col("received_at"))
    on_time = visits.filter((delay_us <= late_limit_s * 1_000_000) & counted_visit())
    log = UpdateLog(f"{out}/per_minute", ["window_start"], MINUTE_COUNT_SCHEMA, merge={"visits": F.sum})
    return _running_counts(on_time.withColumn("window_start", minute_of("ts")), log, checkpoint)


MINUTE_SCHEMA = StructType([
    StructField("minute", TimestampNTZType()), StructField("start_ts", TimestampNTZType()),
    StructField("end_ts", TimestampNTZType()), StructField("failed_calls", LongType()),
])


class OutageSink:
    """Keeps per-minute failure summaries, rewrites the outage list after each batch,
    and appends outages to a closed feed once they can no longer grow.

    An outage counts as closed when its last failed call lies more than the
    gap plus ``lateness`` before the newest failed call seen: a later call could
    only extend it by arriving that late. The closed feed is append-only, one
    folder per batch, each outage once; the full list stays the exact answer,
    late rows included.
    """

    def __init__(self, out: str, gap_seconds: int = OUTAGE_GAP_SECONDS, lateness_seconds: int = 3600):
        self.minutes = UpdateLog(f"{out}/failure_minutes", ["minute"], MINUTE_SCHEMA,
                                 merge={"start_ts": F.min, "end_ts": F.max, "failed_calls": F.sum})
        self.out = out.rstrip("/")
        self.gap_seconds = gap_seconds
        self.lateness_seconds = lateness_seconds

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.minutes(batch, batch_id)
        spark = batch.sparkSession
        minutes = self.minutes.current(spark)
        listed = f"{self.out}/outages/_batch={batch_id}"
        outages_from_minutes(minutes, self.gap_seconds).write.mode("overwrite").parquet(listed)
        outages = spark.read.parquet(listed)
        newest = outages.agg(F.max("end_ts")).scalar()
        settle = (self.gap_seconds + self.lateness_seconds) * 1_000_000
        closed = outages.filter(F.timestamp_diff("MICROSECOND", F.col("end_ts"), newest) > settle)
        earlier = self._closed_before(spark, batch_id)
        if earlier is not None:
            closed = closed.join(earlier.select("start_ts", "end_ts"), ["start_ts", "end_ts"], "left_anti")
        closed.write.mode("overwrite").parquet(f"{self.out}/closed/_batch={batch_id}")

    def _closed_before(self, spark: SparkSession, batch_id: int) -> DataFrame | None:
        closed = read_if_present(spark, f"{self.out}/closed")
        return None if closed is None else closed.filter(F.col("_batch") < batch_id)

    def current(self, spark: SparkSession) -> DataFrame:
        """The full outage list after the newest batch."""
        log = read_if_present(spark, f"{self.out}/outages")
        if log is None:
            return spark.createDataFrame([], OUTAGE_SCHEMA)
        newest = log.agg(F.max("_batch").alias("_m"))
        return log.join(newest, log["_batch"] == newest["_m"]).select("start_ts", "end_ts", "failed_calls")

    def closed(self, spark: SparkSession) -> DataFrame:
        """Every outage emitted to the closed feed so far."""
        closed = read_if_present(spark, f"{self.out}/closed")
        return spark.createDataFrame([], OUTAGE_SCHEMA) if closed is None else closed.drop("_batch")


OUTAGE_SCHEMA = "start_ts timestamp_ntz, end_ts timestamp_ntz, failed_calls long"


def store_outages(visits: DataFrame, out: str, checkpoint: str) -> OutageSink:
    """Outages of the counter store, refreshed as failed calls arrive, late ones included.

    Each batch's failed calls are summarised per minute and added to the minutes
    known so far. These are then chained into outages, so a late call that
    bridges two outages merges them.
    """
    sink = OutageSink(out)

    def add(failed: DataFrame, batch_id: int) -> None:
        sink(failed.groupBy(minute_of("ts").alias("minute")).agg(
            F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"), F.count(F.lit(1)).alias("failed_calls")), batch_id)

    failed = visits.filter(F.col("store_ok") == F.lit(False)).select("visit_id", "received_at", "ts")
    _each_once(failed, f"{out}/failed_calls", checkpoint, add)
    return sink


COUNT_SCHEMA = StructType([StructField("visits", LongType())])
PATH_SCHEMA = StructType([StructField("base_path", StringType()), StructField("requests", LongType())])
MINUTE_COUNT_SCHEMA = StructType([StructField("window_start", TimestampNTZType()),
                                  StructField("visits", LongType())])
