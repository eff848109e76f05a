"""Clients seen again on later days, estimated from one small sketch for each day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinestat.session import new_work_dir
from cinestat.sources.tables import written


def daily_client_sketches(visits: DataFrame, lg_k: int = 13) -> DataFrame:
    """Per event day, a theta sketch (Apache DataSketches) of its clients, at most 8 * 2^lg_k bytes."""
    named = visits.where("client IS NOT NULL AND ts IS NOT NULL")
    return named.groupBy(F.to_date("ts").alias("day")).agg(F.theta_sketch_agg("client", lg_k).alias("clients"))


def client_retention(sketches: DataFrame) -> DataFrame:
    """Per pair of days: clients of the first one, and how many of them were there on the later one too.

    Works on the daily sketches alone, so new days need no old log. With 2^13 entries the standard
    error is about 1.1% of the clients seen on either day; smaller days are exact.
    """
    sketches = written(sketches, new_work_dir(sketches.sparkSession, "client-sketches") + "/days")
    days = sketches.agg(F.collect_set("day")).scalar()  # calendar days, so few
    first = sketches.select(F.col("day").alias("first_day"), F.col("clients").alias("_first"), F.explode(days).alias("later_day")).where("first_day < later_day")
    pairs = first.join(sketches.select(F.col("day").alias("later_day"), F.col("clients").alias("_later")), "later_day")
    return pairs.select(
        "first_day", "later_day", F.theta_sketch_estimate("_first").alias("first_clients"),
        F.theta_sketch_estimate(F.theta_intersection("_first", "_later")).alias("returning"))
