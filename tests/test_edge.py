"""Ten hand-made catalogue rows that pin down thresholds, ties, NULL against NaN and empty tags."""

import math

import pytest
from pyspark.sql import functions as F

from cinestat.operators import cleaning, profiling, ranking, tags, trends, words
from cinestat.operators.cleaning import UNKNOWN_GENRE
from cinestat.sources.tables import FILMS_SCHEMA

NAN = float("nan")
# Invented films; the space in row 5 is U+3000, the ideographic space.
EDGE_ROWS = [
    (1, "A", 1994, 9.7, 20000, "drama/crime", "hope is hope"),
    (2, "B", 1994, 9.6, 15000, "drama", "line one\nline two"),
    (3, "C", 1990, 9.6, 10001, "drama/romance", 'say "hi", hope'),
    (4, "D", 1989, 9.9, 10000, "romance", None),
    (5, "E", None, 8.0, 5001, "drama", "希望\u3000自由"),
    (6, "F", 2001, 8.1, 5000, None, ""),
    (7, "G", 2001, None, 90000, "drama", " Hope "),
    (8, "H", 2001, NAN, 90000, "action", None),
    (9, "I", 2001, 7.0, 6000, None, None),
    (10, "J", None, 6.0, None, "action//action", None),
]


@pytest.fixture(scope="module")
def edge(spark):
    rows = [r + (None, None, None, None) for r in EDGE_ROWS]
    return spark.createDataFrame(rows, FILMS_SCHEMA)


@pytest.fixture(scope="module")
def cleaned(edge):
    return cleaning.clean(edge)


def test_missing_counts_treat_nan_as_missing(edge):
    got = {r.column_name: r.missing_count for r in profiling.missing_profile(edge).collect()}
    assert (got["year"], got["rating_score"], got["rating_count"], got["genres"]) == (2, 2, 1, 2)
    assert got["summary"] == 4


def test_audit_counts(edge):
    assert tuple(cleaning.clean_audit(edge).first()) == (10, 8, 2)


def test_modal_year_is_taken_after_the_drop_and_ties_go_low(edge):
    scored = cleaning.drop_missing(edge, ["rating_score"])
    assert tuple(cleaning.column_mode(scored, "year").first()) == (1994, 2)
    assert tuple(cleaning.column_mode(edge, "year").first()) == (2001, 4)


def test_mode_of_all_missing_column_leaves_rows(spark):
    df = spark.createDataFrame([(1, None), (2, None)], "k int, year int")
    assert tuple(cleaning.column_mode(df, "year").first()) == (None, None)
    assert [r.year for r in cleaning.fill_mode(df, "year").collect()] == [None, None]


def test_cleaning_is_idempotent(cleaned):
    again = cleaning.clean(cleaned)
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, cleaned.collect()), key=str)


def test_score_summary(cleaned):
    row = {r.column_name: r for r in profiling.numeric_summary(cleaned, ["rating_score"]).collect()}["rating_score"]
    assert row["count"] == 8 and row["min"] == 6.0 and row["max"] == 9.9
    assert math.isclose(row["mean"], 8.4875) and math.isclose(row["stddev"], 1.450554, rel_tol=1e-6)


def test_q1_half_up_rounding_repeated_and_empty_tags(cleaned):
    got = [tuple(r) for r in tags.tag_stats(cleaned, exclude=[UNKNOWN_GENRE]).collect()]
    assert got == [("drama", 4, 9.23), ("action", 2, 6.0), ("romance", 2, 9.75), ("", 1, 6.0), ("crime", 1, 9.7)]


def test_q2_strict_threshold_and_tie_break(cleaned):
    order = [F.desc("rating_score"), F.asc("movie_id"), F.desc("rating_count")]
    got = [r.title for r in ranking.top_n(cleaned, order, 10, where=F.col("rating_count") > 10000).collect()]
    assert got == ["A", "B", "C"]


def test_q3_includes_1990_and_imputed_years(cleaned):
    got = [tuple(r) for r in trends.period_trend(cleaned, "year", 1990).collect()]
    assert got == [(1990, 1, 9.6), (1994, 4, 8.33), (2001, 2, 7.55)]


def test_q4_ranks_unknown_and_excludes_exact_threshold(cleaned):
    tagged = tags.explode_tags(cleaned.filter(F.col("rating_count") > 5000))
    order = [F.desc("rating_score"), F.asc("movie_id"), F.desc("rating_count")]
    ranked = ranking.top_per_group(tagged, ["genre_single"], order, 3, rank_name="rank")
    got = {}
    for r in ranked.orderBy("genre_single", "rank").collect():
        got.setdefault(r.genre_single, []).append(r.title)
    assert got == {"crime": ["A"], "drama": ["A", "B", "C"], "romance": ["D", "C"], UNKNOWN_GENRE: ["I"]}


def test_word_counts_keep_case_and_punctuation(edge):
    got = {r.word: r.word_count for r in words.word_counts(edge).collect()}
    assert got == {"hope": 3, "line": 2, "is": 1, "one": 1, "two": 1, "say": 1, '"hi",': 1,
                   "希望": 1, "自由": 1, "Hope": 1}


def test_explode_tags_law(edge):
    exploded = tags.explode_tags(edge).count()
    expected = sum(g.count("/") + 1 for *_, g, _ in EDGE_ROWS if g is not None)
    assert exploded == expected


def test_tag_pairs_count_distinct_non_empty_tags_once_per_row(spark):
    df = spark.createDataFrame([("a/b/a",), ("b/a//c",), ("",), (None,), ("c",)], "genres string")
    got = {(r.tag_a, r.tag_b): r.rows for r in tags.tag_pairs(df).collect()}
    assert got == {("a", "b"): 2, ("a", "c"): 1, ("b", "c"): 1}


def test_empty_table_profile(spark):
    empty = spark.createDataFrame([], FILMS_SCHEMA)
    rows = profiling.missing_profile(empty).collect()
    assert len(rows) == len(FILMS_SCHEMA.fields)
    assert all(r.missing_count == 0 and r.missing_ratio is None for r in rows)
