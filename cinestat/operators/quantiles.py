"""Per-group quantiles.

``approx_quantiles`` uses Spark's mergeable percentile sketch: every task
summarises its rows, the sketches merge, and the rank error is at most
n/accuracy. ``nearest_rank`` finds the exact nearest-rank value (position
ceil(q n) in ascending order) without sorting a whole group in one task:

1. a sketch brackets the target rank between two values of the group,
2. an exact conditional count fixes how many values lie below the bracket,
3. only the values inside the bracket, about 4 n/accuracy of them, are counted
   per distinct value and ranked.

The brackets, one row per group, are written out between the steps. Spark then knows their size
before it plans the joins and, while they are small, sends them to the rows; so the rows of a group
are never gathered, however few groups there are.

If the bracket ever misses (it cannot unless the sketch breaks its bound),
the query widens it to the whole group and stays exact.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinestat.session import new_work_dir


def approx_quantiles(df: DataFrame, group: Iterable[str], value: str, qs: Iterable[float],
                     names: Iterable[str], accuracy: int = 10000, count_name: str | None = None) -> DataFrame:
    """Approximate quantiles of ``value`` per group; rank error at most n/accuracy."""
    group = list(group)
    qs, names = list(qs), list(names)
    present = df.filter(F.col(value).isNotNull() & ~F.isnan(value))
    aggs = [F.percentile_approx(value, qs, accuracy).alias("_q")]
    if count_name:
        aggs.append(F.count(F.lit(1)).alias(count_name))
    out = present.groupBy(*group).agg(*aggs)
    cols = [*group] + ([count_name] if count_name else []) + [F.col("_q")[i].alias(n) for i, n in enumerate(names)]
    return out.select(*cols)


def nearest_rank(df: DataFrame, group: Iterable[str], value: str, q: float, name: str,
                 accuracy: int = 10000, extra: dict[str, Column] | None = None) -> DataFrame:
    """Exact nearest-rank ``q`` quantile of ``value`` per group (NULL/NaN skipped).

    ``extra`` maps column names to aggregates over all rows of each group; they
    ride along in the first pass and come back as columns, so callers need no
    separate pass for them.
    Every group of ``df`` gets a row; the quantile is NULL where no value is present.
    """
    group = list(group)
    extra = dict(extra or {})
    slack = 2.0 / accuracy
    v = F.when(~F.isnan(value), F.col(value))
    spark, work = df.sparkSession, new_work_dir(df.sparkSession, "quantile")

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    bounds = stored(df.groupBy(*group).agg(
        F.count(v).alias("_n"),
        F.percentile_approx(v, [max(q - slack, 0.0), min(q + slack, 1.0)], accuracy).alias("_b"),
        F.min(v).alias("_min"), F.max(v).alias("_max"), *[c.alias(n) for n, c in extra.items()],
    ).select(*group, "_n", F.ceil(F.col("_n") * F.lit(q)).cast("long").alias("_r"),
             F.col("_b")[0].alias("_lo"), F.col("_b")[1].alias("_hi"), "_min", "_max", *extra), "bounds")
    present = df.select(*group, value).filter(F.col(value).isNotNull() & ~F.isnan(value))
    keys = bounds.filter(F.col("_n") > 0).select(*group, "_r", "_lo", "_hi", "_min", "_max")
    # Exact counts below and up to the bracket; widen it where it misses the rank.
    checked = (present.join(keys, group)
               .groupBy(*group, "_r", "_lo", "_hi", "_min", "_max")
               .agg(F.count_if(F.col(value) < F.col("_lo")).alias("_below"),
                    F.count_if(F.col(value) <= F.col("_hi")).alias("_upto")))
    ok = (F.col("_below") < F.col("_r")) & (F.col("_upto") >= F.col("_r"))
    brackets = stored(checked.select(
        *group, "_r",
        F.when(ok, F.col("_lo")).otherwise(F.col("_min")).alias("_lo"),
        F.when(ok, F.col("_hi")).otherwise(F.col("_max")).alias("_hi"),
        F.when(ok, F.col("_below")).otherwise(F.lit(0)).alias("_below"),
    ), "brackets")
    inside = (present.join(brackets, group)
              .filter((F.col(value) >= F.col("_lo")) & (F.col(value) <= F.col("_hi")))
              .groupBy(*group, "_r", "_below", value).agg(F.count(F.lit(1)).alias("_k")))
    w = Window.partitionBy(*group).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = inside.withColumn("_cum", F.col("_below") + F.sum("_k").over(w))
    hit = ranked.filter(F.col("_cum") >= F.col("_r")).groupBy(*group).agg(F.min(value).alias(name))
    return bounds.select(*group, *extra).join(hit, group, "left").select(*group, name, *extra)
