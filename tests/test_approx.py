"""Approximate queries stay inside their error bounds, checked against exact brute-force results."""

import math

import pytest
from pyspark.sql import functions as F

from cinestat.functions.web import base_path
from cinestat.operators import visits as visit_ops
from cinestat.operators import words
from cinestat.plans import catalog, visits
from cinestat.sources.tables import read_films, read_visits
from tests.conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    return data_dir(request.param)


def test_heavy_hitters_within_bound(spark, tables):
    exact = {r.word: r.word_count for r in catalog.word_counts(spark, tables).collect()}
    n = sum(exact.values())
    c10 = sorted(exact.values(), reverse=True)[9]
    got = catalog.approx_top_words(spark, tables).collect()
    assert len(got) == 10 and len({r.word for r in got}) == 10
    for r in got:
        assert exact[r.word] >= c10 - 0.001 * n
        assert abs(r.word_count - exact[r.word]) <= 0.001 * n


def test_heavy_hitters_with_tiny_summaries_per_task(spark):
    # Many small, invented texts spread over many tasks, capacity far below the vocabulary.
    rows = [(f"w{i % 997} common w{i % 13}",) for i in range(20000)]
    df = spark.createDataFrame(rows, "summary string").repartition(16)
    exact = {r.word: r.word_count for r in words.word_counts(df).collect()}
    n = sum(exact.values())
    got = {r.word: r.word_count for r in words.approx_top_words(df, capacity=50).collect()}
    assert "common" in got
    for w, est in got.items():
        assert exact[w] - n / 51 <= est <= exact[w]


def test_heavy_hitters_return_ten_tokens_when_all_counts_tie(spark):
    # Invented text: 3,000 tokens seen once each, far more than the counters.
    df = spark.createDataFrame([(f"t{i}",) for i in range(3000)], "summary string").repartition(4)
    got = words.approx_top_words(df, capacity=100).collect()
    assert len(got) == 10 and len({r.word for r in got}) == 10
    assert all(0 <= r.word_count <= 1 for r in got)


def test_distinct_words_within_two_percent(spark, tables):
    toks = words.explode_tokens(read_films(spark, tables))
    han = F.col("word").rlike(words.HAN_CHARACTER)
    exact = {
        "all": toks.select("word").distinct().count(),
        "han": toks.filter(han).select("word").distinct().count(),
        "other": toks.filter(~han).select("word").distinct().count(),
    }
    got = {r.script: r.distinct_words for r in catalog.approx_distinct_words(spark, tables).collect()}
    for script, value in exact.items():
        assert abs(got[script] - value) <= 0.02 * value


def _rank_ok(values, q, got):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return any(abs(r - target) <= 0.01 * n + 1 for r in ranks)


def test_median_score_by_tag_ranks(spark, tables):
    from cinestat.operators import cleaning, tags

    tagged = tags.explode_tags(cleaning.clean(read_films(spark, tables)))
    scores = {}
    for r in tagged.select("genre_single", "rating_score").collect():
        scores.setdefault(r.genre_single, []).append(r.rating_score)
    for r in catalog.approx_median_rating_by_tag(spark, tables).collect():
        vals = scores[r.genre_single]
        assert r.pairs == len(vals)
        assert _rank_ok(vals, 0.5, r.median_score) and _rank_ok(vals, 0.9, r.p90_score)


def test_latency_quantiles_ranks(spark, tables):
    reqs = visit_ops.dedup_requests(read_visits(spark, tables)).filter(F.col("latency_ms").isNotNull())
    lat = {}
    for r in reqs.select(base_path("path").alias("p"), "latency_ms").collect():
        lat.setdefault(r.p, []).append(r.latency_ms)
    got = visits.approx_latency_quantiles(spark, tables).collect()
    assert {r.base_path for r in got} == set(lat)
    for r in got:
        vals = lat[r.base_path]
        assert r.latencies == len(vals)
        for q, v in [(0.5, r.p50_ms), (0.9, r.p90_ms), (0.99, r.p99_ms)]:
            assert _rank_ok(vals, q, v)


def test_distinct_clients_within_five_percent(spark, tables):
    v = read_visits(spark, tables)
    exact = {r[0]: r[1] for r in v.groupBy(F.window("ts", "1 day").start).agg(F.countDistinct("client")).collect()}
    got = {r.day_start: r.clients for r in visits.approx_distinct_clients(spark, tables).collect()}
    assert set(got) == set(exact)
    for day, value in exact.items():
        assert abs(got[day] - value) <= 0.05 * value


def test_nearest_rank_exact_with_ties_and_skew(spark):
    # Invented latencies: one group holds most rows and many ties.
    rows = ([("hot", float(i % 7)) for i in range(5000)] + [("cold", float(i)) for i in range(11)]
            + [("cold", None), ("empty", None)])
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r.p for r in visit_ops.nearest_rank(df, ["g"], "v", 0.95, "p", accuracy=100).collect()}
    assert got["empty"] is None
    for g in ["hot", "cold"]:
        vals = sorted(v for k, v in rows if k == g and v is not None)
        assert got[g] == vals[math.ceil(0.95 * len(vals)) - 1]
