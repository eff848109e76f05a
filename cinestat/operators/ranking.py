"""Top-n overall and per group.

``top_n`` is a filter plus ``orderBy().limit()``, which Spark runs as a
per-task top-n followed by a merge of n rows per task. ``top_per_group`` keeps
the rank filter a literal comparison right above ``row_number``, so Spark adds
a partial WindowGroupLimit before the shuffle: each task forwards at most k rows
per group, and a group holding a third of the table cannot swamp one task.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, order: Iterable[Column], n: int = 10,
          where: Column | None = None, columns: Iterable[str] | None = None) -> DataFrame:
    """The first ``n`` rows by ``order`` among those passing ``where``."""
    base = df if where is None else df.filter(where)
    out = base.orderBy(*order).limit(n)
    return out if columns is None else out.select(*columns)


def top_per_group(df: DataFrame, group: Iterable[str], order: Iterable[Column], k: int = 3,
                  where: Column | None = None, rank_name: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each group by ``order`` (ties get distinct ranks)."""
    base = df if where is None else df.filter(where)
    window = Window.partitionBy(*group).orderBy(*order)
    return base.withColumn(rank_name, F.row_number().over(window)).filter(F.col(rank_name) <= k)
