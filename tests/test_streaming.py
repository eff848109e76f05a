"""Streams stopped part-way and resumed from their checkpoint end where an unbroken run ends.

The tables are landed as several files (drops of the crawl, hours of the log);
a first run sees only the early files, a second run with the same checkpoint
sees the rest, and the final result must equal the batch result over all rows.
"""

import os

import pytest
from pyspark.sql import functions as F
from cinestat.session import new_work_dir
from cinestat.sources.tables import  read_visits
from tests.conftest import data_dir


def _land(df, column, folder, parts):
    """Write ``df`` as one Parquet file per bucket of ``column``, bucket order kept."""
    keys = sorted(r[0] for r in df.select(column).distinct().collect())
    size = max(1, len(keys) // parts)
    names = []
    for i in range(0, len(keys), size):
        chunk = keys[i:i + size]
        name = f"{folder}/part-{i:05d}"
        df.filter(F.col(column).isin(chunk)).coalesce(1).write.parquet(name)
        names.append(name)
    return names


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture(scope="module")
def landed_visits(spark):
    visits = read_visits(spark, data_dir("sf0.01")).withColumn("_day", F.to_date("received_at"))
    folder = new_work_dir(spark, "landed-visits")
    return visits, _land(visits, "_day", folder, 6)


def test_numeric_summary_of_large_ids(spark):
    from cinestat.operators.profiling import numeric_summary

    rows = spark.range(300_000).select((F.col("id") + 900_000_000_000_000_000).alias("movie_id"))
    assert numeric_summary(rows).first()["mean"] == pytest.approx(900_000_000_000_149_999.5)
