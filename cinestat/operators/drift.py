"""How far the values of each crawl drop moved, compared through stored summaries of the drops."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Shares at which two drops are compared.
STEPS = 100


def summarise_drops(typed: DataFrame, columns: list[str], k: int = 800) -> DataFrame:
    """Per drop and column: its number of values and a KLL sketch (Apache DataSketches) of them.

    A sketch takes a few kilobytes, whatever the size of the drop, and its shares are off by less than
    half a percent. The sketch is null where a drop has no values.
    """
    sketches = [F.kll_sketch_agg_double(F.col(name).cast("double"), k).alias(f"_s{i}") for i, name in enumerate(columns)]
    wide = typed.groupBy("batch_id").agg(*[F.count(name).alias(f"_n{i}") for i, name in enumerate(columns)], *sketches)
    entries = [F.struct(F.lit(name).alias("column_name"), F.col(f"_n{i}").alias("value_count"), F.when(F.col(f"_n{i}") > 0, F.col(f"_s{i}")).alias("sketch"))
               for i, name in enumerate(columns)]
    return wide.select("batch_id", F.inline(F.array(*entries)))


def value_drift(summaries: DataFrame) -> DataFrame:
    """Per drop and column, the greatest difference between its distribution and that of the drop before.

    That is the Kolmogorov-Smirnov distance: over all numbers x, how much the shares of values up to x
    differ. Both shares are compared at the quantiles of either drop. It is null for the first drop and
    where either drop has no values.
    """
    order = Window.partitionBy("column_name").orderBy("batch_id")  # one small row for each drop
    both = summaries.withColumn("_before", F.lag("sketch").over(order))
    shares = F.array(*[F.lit((i + 0.5) / STEPS) for i in range(STEPS)])
    cuts = both.select("batch_id", "column_name", "value_count", *[
        F.when(F.col("sketch").isNotNull() & F.col("_before").isNotNull(), F.kll_sketch_get_quantile_double(sketch, shares)).alias(name)
        for sketch, name in (("sketch", "_new"), ("_before", "_old"))])
    up_to = lambda cuts, x: F.size(F.filter(cuts, lambda cut: cut <= x))  # in steps
    apart = F.transform(F.concat("_new", "_old"), lambda x: F.abs(up_to("_new", x) - up_to("_old", x)))
    return cuts.select("batch_id", "column_name", "value_count", (F.array_max(apart) / STEPS).alias("drift"))
