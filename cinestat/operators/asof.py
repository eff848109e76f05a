"""As-of join: for each row, the latest mark of the same key at or before the row's time.

A window over all rows of a key would give one task for each key, however long the log. Here only
summaries are ordered: one row for each key and hour. They carry the last mark of earlier hours
forward, and rows look up their own hour. That table is written first, so Spark knows its size and
sends it to the rows while it is small; the rows are then never shuffled by key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinestat.functions.web import hour_of
from cinestat.session import new_work_dir
from cinestat.sources.tables import written


def last_mark(rows: DataFrame, marks: DataFrame, key: str, name: str, time: str = "ts", strictly: bool = False) -> DataFrame:
    """``rows`` with one more column: the latest ``time`` of ``marks`` with the same key, up to the row's own.

    With ``strictly``, the mark must come before the row's time. The column is null where there is no
    such mark. Rows without a key or time are left out.
    """
    hour = hour_of(time).alias("_hour")
    by_hour = marks.select(key, time, hour).where(F.col(time).isNotNull()).groupBy(key, "_hour").agg(F.collect_set(time).alias("_marks"))
    hours = rows.select(key, hour).distinct().join(by_hour, [key, "_hour"], "full")
    earlier = Window.partitionBy(key).orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = F.last(F.array_max("_marks"), ignorenulls=True).over(earlier)
    calendar = written(hours.withColumn("_carried", carried), new_work_dir(rows.sparkSession, "marks") + "/hours")
    in_time = F.filter("_marks", lambda mark: mark < F.col(time) if strictly else mark <= F.col(time))
    found = rows.withColumn("_hour", hour).join(calendar, [key, "_hour"])
    return found.withColumn(name, F.coalesce(F.array_max(in_time), "_carried")).drop("_hour", "_marks", "_carried")
