"""Physical plans: per-group limits before the shuffle, top-n without a full sort,
no Python in relational queries, one scan per profile, filters and columns pushed to Parquet."""

import pytest
from pyspark.sql import functions as F

from cinestat.operators.crawl import merge_latest
from cinestat.plans import catalog, visits
from cinestat.sources.tables import FILMS_SCHEMA
from tests.conftest import data_dir


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables():
    return data_dir("sf0.01")


@pytest.mark.parametrize("query", [catalog.top_per_tag, catalog.top_rated_per_year, catalog.top_words_per_tag])
def test_per_group_top_k_limits_each_group_before_the_shuffle(spark, tables, query):
    text = plan(query(spark, tables))
    assert "WindowGroupLimit" in text and ", Partial" in text


def test_top_rated_uses_top_n_not_a_full_sort(spark, tables):
    assert "TakeOrderedAndProject" in plan(catalog.top_rated(spark, tables))


@pytest.mark.parametrize("query", [catalog.tag_stats, catalog.year_trend, catalog.word_counts,
                                   catalog.missing_profile, visits.latency_summary])
def test_no_python_evaluation(spark, tables, query):
    text = plan(query(spark, tables))
    assert "Python" not in text and "ArrowEval" not in text


def test_missing_profile_scans_once(spark, tables):
    assert plan(catalog.missing_profile(spark, tables)).count("FileScan") == 1


def test_preview_reads_only_projected_columns(spark, tables):
    text = plan(catalog.preview(spark, tables))
    assert "ReadSchema" in text and "summary" not in text


def test_score_filter_reaches_the_scan(spark, tables):
    text = plan(catalog.drop_missing_score(spark, tables))
    assert "PushedFilters: [IsNotNull(rating_score)" in text


def test_latency_summary_never_gathers_the_requests_of_a_pod(spark, tables):
    df = visits.latency_summary(spark, tables)
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    # The requests meet the few brackets without a shuffle; only counted values are exchanged.
    assert "BroadcastHashJoin" in final and "SortMergeJoin" not in final


def test_upsert_splits_a_film_that_holds_many_rows(spark):
    # Made-up rows: one film has most of the catalogue's rows and is not crawled.
    films = spark.range(60000).select(F.when(F.col("id") % 3 > 0, 1).otherwise(F.col("id")).alias("movie_id"),
                                      *[F.sha2(F.col("id").cast("string"), 512).cast(f.dataType).alias(f.name)
                                        if f.dataType.simpleString() == "string" else F.lit(None).cast(f.dataType).alias(f.name)
                                        for f in FILMS_SCHEMA.fields[1:]])
    crawled = spark.range(2, 40000).select(F.col("id").alias("line_id"), F.lit(None).cast("timestamp_ntz").alias("crawled_at"),
                                           F.col("id").alias("movie_id"),
                                           *[F.lit(None).cast(f.dataType).alias(f.name) for f in FILMS_SCHEMA.fields[1:]])
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k"}
    before = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        merged = merge_latest(films.repartition(16), crawled)
        rows = merged.collect()
        final = merged._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    assert "skew=true" in final
    assert sum(r.movie_id == 1 for r in rows) == 40000
