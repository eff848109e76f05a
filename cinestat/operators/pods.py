"""The backend pods behind the visit counter: their runs, their load and their response times."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinestat.functions.web import hour_of, instant_to_ntz, ntz_to_instant
from cinestat.operators.asof import last_mark
from cinestat.operators.quantiles import nearest_rank
from cinestat.operators.visits import dedup_requests, spread
from cinestat.session import checkpoint_root

MINUTE, HOUR = 60_000_000, 3_600_000_000  # microseconds


def pod_runs(visits: DataFrame, events: DataFrame) -> DataFrame:
    """Each run of a pod from one start to the next, with its requests, failed store calls and its stop.

    Requests before a pod's first recorded start form a run without ``started_at``. Clocks differ, so
    requests after a stop still belong to the run until the next start. A run's stop is the first one
    recorded after its start and not after the next start.
    """
    starts = events.where("event = 'started'").select("pod", "ts").distinct()
    # Copies of a request are equal, so they find the same run and can be dropped afterwards.
    calls = last_mark(visits.select("visit_id", "pod", "ts", "store_ok"), starts, "pod", "started_at")
    load = (dedup_requests(calls, ["pod", "started_at", "store_ok"], visits.count()).groupBy("pod", "started_at")
            .agg(F.count(F.lit(1)).alias("requests"), F.count_if(~F.col("store_ok")).alias("failed_calls")))
    nothing = F.lit(0).cast("long")
    idle = starts.select("pod", F.col("ts").alias("started_at"), nothing, nothing)
    runs = load.union(idle).groupBy("pod", "started_at").agg(F.sum("requests").alias("requests"), F.sum("failed_calls").alias("failed_calls"))

    # A stop at the very moment of a start ends the run before it.
    stops = last_mark(events.where("event = 'stopped'").select("pod", "ts", "event_id", "reason"), starts, "pod", "_start", strictly=True)
    first = stops.groupBy(F.col("pod").alias("_pod"), "_start").agg(F.min(F.struct("ts", "event_id", "reason")).alias("_stop"))
    found = runs.join(first, (F.col("pod") == F.col("_pod")) & F.col("started_at").eqNullSafe(F.col("_start")), "left")
    return found.select("pod", "started_at", F.col("_stop.ts").alias("stopped_at"), "_stop.reason", "requests", "failed_calls")


def _micros(ts: Column | str) -> Column:
    return F.unix_micros(ntz_to_instant(ts))


def peak_concurrency(visits: DataFrame) -> DataFrame:
    """Per clock hour, the most requests in progress at once and the first moment with that many.

    A request is in progress from its ts until its latency has passed. Each adds one at its start and
    takes one away at its end. These changes are summed per microsecond and per minute. The only window
    over the whole log then orders one row for each minute; the others hold one minute each, and a
    task gets a bounded number of moments, unless one minute alone has more.
    """
    checkpoint_root(visits.sparkSession)
    rows = visits.count()
    fit = visits.where((F.col("latency_ms") > 0) & (F.col("latency_ms") < float("inf")))
    spans = fit.select("visit_id", _micros("ts").alias("_from"), F.round(F.col("latency_ms") * 1000).cast("long").alias("_took"))
    spans = dedup_requests(spans, ["_from", "_took"], rows).where("_took > 0").withColumn("_to", F.col("_from") + F.col("_took"))

    changes = spans.selectExpr("inline(array(named_struct('at', _from, 'change', 1), named_struct('at', _to, 'change', -1)))")
    # Hours that begin while a request is in progress need a row for their first moment.
    hours = spans.select(F.expr(f"_from DIV {HOUR} + 1").alias("_first"), F.expr(f"(_to - 1) DIV {HOUR}").alias("_last")).where("_first <= _last").distinct()
    turns = hours.select(F.explode(F.sequence("_first", "_last")).alias("at")).distinct().select(F.col("at") * HOUR, F.lit(0))
    moments = (spread(changes.union(turns), "at", 2 * rows).groupBy("at").agg(F.sum("change").alias("change"))
               .withColumn("_minute", F.expr(f"at DIV {MINUTE}")).checkpoint())

    earlier = Window.orderBy("_minute").rowsBetween(Window.unboundedPreceding, -1)
    before = moments.groupBy("_minute").agg(F.sum("change").alias("change")).select("_minute", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy("_minute").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    running = spread(moments, "_minute", 2 * rows).withColumn("_within", F.sum("change").over(within)).join(before, "_minute").withColumn("peak", F.col("_before") + F.col("_within"))
    best = running.groupBy(F.expr(f"at DIV {HOUR} * {HOUR}").alias("_hour")).agg(F.min(F.struct((-F.col("peak")).alias("less"), "at")).alias("_top"))
    as_time = lambda micros: instant_to_ntz(F.timestamp_micros(micros))
    return (best.select(as_time(F.col("_hour")).alias("hour_start"), (-F.col("_top.less")).alias("peak"), as_time(F.col("_top.at")).alias("peak_at"))
            .where("peak > 0"))


def latency_shifts(visits: DataFrame, penalty: float = 3.0) -> DataFrame:
    """When a pod's usual response time moved to another level, and from what to what.

    Each pod and hour is first reduced to its exact median latency, so a pod's group has one row for
    each hour, however busy it is. The logarithms of these medians are cut into levels. The cut is the
    one with the smallest sum of squared differences from each level's mean, plus ``penalty`` for each
    level. It is found exactly by dynamic programming; starts that can no longer win are given up.
    """
    checkpoint_root(visits.sparkSession)
    fit = visits.where((F.col("latency_ms") > 0) & (F.col("latency_ms") < float("inf")))
    requests = dedup_requests(fit, ["pod", "ts", "latency_ms"], visits.count()).select("pod", hour_of("ts").alias("hour"), "latency_ms").checkpoint()
    medians = nearest_rank(requests, ["pod", "hour"], "latency_ms", 0.5, "median_ms").select("pod", "hour", F.ln("median_ms").alias("level"))

    def levels(hours: pd.DataFrame) -> pd.DataFrame:
        # Self-contained, so Python workers need nothing beyond pandas and numpy.
        import numpy as np
        import pandas as pd

        hours = hours.sort_values("hour", ignore_index=True)
        middle = hours["level"].mean()
        sums = np.concatenate([np.zeros((2, 1)), np.cumsum([hours["level"] - middle, (hours["level"] - middle) ** 2], axis=1)], axis=1)
        n = len(hours)
        best, previous, open_starts = np.zeros(n + 1), np.zeros(n + 1, int), np.zeros(1, int)
        for end in range(1, n + 1):
            total, squares = sums[:, end, None] - sums[:, open_starts]
            costs = best[open_starts] + squares - total**2 / (end - open_starts)
            best[end], previous[end] = costs.min() + penalty, open_starts[costs.argmin()]
            open_starts = np.append(open_starts[costs <= best[end]], end)
        cuts = [n]
        while cuts[-1]:
            cuts.append(previous[cuts[-1]])
        cuts.reverse()
        means = [np.exp(hours["level"][a:b].mean()) for a, b in zip(cuts, cuts[1:])]
        return pd.DataFrame({"pod": hours["pod"][0], "shift_at": hours["hour"][cuts[1:-1]].to_numpy(), "old_ms": means[:-1], "new_ms": means[1:]})

    return medians.groupBy("pod").applyInPandas(levels, "pod string, shift_at timestamp_ntz, old_ms double, new_ms double")
