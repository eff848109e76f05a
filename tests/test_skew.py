"""One key holding a third or more of all rows: results stay exact and whole.

All rows here are invented for the test.
"""

import random
import re

from pyspark.sql import functions as F

from cinestat.operators import pods, profiling, ranking, visits, words
from cinestat.sources.tables import VISITS_SCHEMA


def test_top_per_group_with_a_hot_group(spark):
    rng = random.Random(7)
    rows = [("hot" if i % 3 else f"g{i % 11}", i, rng.randint(0, 50) / 10) for i in range(6000)]
    df = spark.createDataFrame(rows, "g string, id long, score double").repartition(8)
    order = [F.desc("score"), F.asc("id")]
    got = {(r.g, r.rank): r.id for r in ranking.top_per_group(df, ["g"], order, 3).collect()}
    expected = {}
    for g in {r[0] for r in rows}:
        ranked = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[2], r[1]))[:3]
        expected.update({(g, k + 1): r[1] for k, r in enumerate(ranked)})
    assert got == expected


def test_request_delivered_thousands_of_times_counts_once(spark):
    base = (1, None, None, "10.0.0.1", "GET", "/api/count", 200, True, 1.5, "pod-a", "agent")
    rows = [base] * 5000 + [(i, None, None, "c", "GET", "/x", 404, None, None, "pod-b", None) for i in range(2, 2000)]
    df = spark.createDataFrame(rows, VISITS_SCHEMA).repartition(8)
    unique = visits.dedup_requests(df)
    assert unique.count() == 1999
    assert unique.filter(F.col("visit_id") == 1).count() == 1


def test_requests_are_shuffled_before_copies_are_dropped(spark, tmp_path):
    spark.createDataFrame([(1, "a"), (1, "a")], "visit_id long, pod string").write.parquet(str(tmp_path / "log"))
    plan = visits.dedup_requests(spark.read.parquet(str(tmp_path / "log")))._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "HashAggregate" not in plan[plan.rindex("Exchange"):]  # no task holds a whole file's requests


def test_more_requests_make_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(visits, "ROWS_PER_TASK", 50)
    log = spark.range(2000).selectExpr("id DIV 2 AS visit_id", "'a' AS pod")
    sizes = visits.dedup_requests(log).groupBy(F.spark_partition_id()).count().toDF("task", "n").collect()
    assert sum(r.n for r in sizes) == 1000 and max(r.n for r in sizes) < 60


def test_moments_of_a_long_log_are_ordered_in_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(visits, "ROWS_PER_TASK", 50)
    log = spark.range(1000).selectExpr("id AS visit_id", "timestamp_ntz'2024-01-01 00:00:00' + make_dt_interval(0, 0, id) AS ts", "90000D AS latency_ms")
    peaks = pods.peak_concurrency(log)
    assert "hashpartitioning(_minute" in (plan := peaks._jdf.queryExecution().executedPlan().toString())
    assert re.search(r"hashpartitioning\(_minute#\d+L?, 40\)", plan)
    assert [r.peak for r in peaks.orderBy("hour_start").collect()] == [2] * 17  # each lasts for a minute and a half


def test_duplicate_versions_of_a_hot_id(spark):
    rows = [(1, f"v{i % 3}") for i in range(3000)] + [(i, "x") for i in range(2, 1000)] + [(5, "x"), (5, "y")]
    df = spark.createDataFrame(rows, "movie_id long, title string").repartition(8)
    got = {r.movie_id: (r.copies, r.versions) for r in profiling.duplicate_keys(df, "movie_id").collect()}
    assert got == {1: (3000, 3), 5: (3, 2)}


def test_heavy_hitter_holding_a_third_of_tokens(spark):
    rows = [("hot " + f"w{i}",) if i % 2 else (f"w{i}",) for i in range(6000)]
    df = spark.createDataFrame(rows, "summary string").repartition(8)
    exact = {r.word: r.word_count for r in words.word_counts(df).collect()}
    n = sum(exact.values())
    got = {r.word: r.word_count for r in words.approx_top_words(df, capacity=200).collect()}
    assert exact["hot"] >= n / 3 - 1
    assert abs(got["hot"] - exact["hot"]) <= n / 201
