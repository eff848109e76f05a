"""Learned fills beat their baselines on held-out films (movie_id divisible by five)."""

from pyspark.sql import functions as F

from cinestat.plans import catalog
from cinestat.sources.tables import read_films
from tests.conftest import data_dir


def test_score_model_beats_training_mean(spark):
    tables = data_dir("sf0.1")
    films = read_films(spark, tables)
    scored = films.filter(F.col("rating_score").isNotNull() & ~F.isnan("rating_score"))
    truth = scored.groupBy("movie_id").agg(F.avg("rating_score").alias("y"))
    mean = scored.filter(F.col("movie_id") % 5 != 0).agg(F.avg("rating_score")).first()[0]
    pred = catalog.rating_score_model(spark, tables)
    unscored_only = (films.groupBy("movie_id")
                     .agg(F.max(F.col("rating_score").isNotNull() & ~F.isnan("rating_score")).alias("s"))
                     .filter(~F.col("s")).count())
    assert pred.filter(~F.col("is_test")).count() == unscored_only
    errs = pred.filter("is_test").join(truth, "movie_id").agg(
        F.sqrt(F.avg((F.col("predicted_score") - F.col("y")) ** 2)),
        F.sqrt(F.avg((F.lit(mean) - F.col("y")) ** 2))).first()
    assert errs[0] <= 0.97 * errs[1]
    assert pred.filter((F.col("predicted_score") < 0) | (F.col("predicted_score") > 10)).count() == 0


def test_genre_tagger_beats_majority(spark):
    tables = data_dir("sf0.1")
    films = read_films(spark, tables)
    labels = (films.filter(F.col("genres").isNotNull())
              .select("movie_id", F.split("genres", "/")[0].alias("label")).filter(F.col("label") != ""))
    pred = catalog.genre_tagger(spark, tables)
    hits = (pred.filter("is_test").join(labels, "movie_id").groupBy("movie_id")
            .agg(F.max((F.col("predicted_tag") == F.col("label")).cast("int")).alias("ok")))
    accuracy = hits.agg(F.avg("ok")).first()[0]
    majority = (labels.filter(F.col("movie_id") % 5 != 0).groupBy("label").count()
                .orderBy(F.desc("count"), "label").first().label)
    baseline = (labels.filter(F.col("movie_id") % 5 == 0).groupBy("movie_id")
                .agg(F.max((F.col("label") == majority).cast("int")).alias("ok")).agg(F.avg("ok")).first()[0])
    assert accuracy >= 0.40 and accuracy > baseline


def test_every_film_that_needs_one_gets_one_answer(spark):
    # The odd tables repeat films and ids, with and without their genres and scores.
    films = read_films(spark, data_dir("odd")).where("movie_id IS NOT NULL").select("movie_id", "genres", "rating_score").collect()
    scored = {f.movie_id for f in films if f.rating_score is not None and f.rating_score == f.rating_score}
    labelled = {f.movie_id for f in films if (f.genres or "").split("/")[0]}
    tagged = {f.movie_id for f in films if f.genres is not None}
    ids = {f.movie_id for f in films}
    for query, known, never in [(catalog.rating_score_model, scored, scored), (catalog.genre_tagger, labelled, tagged)]:
        rows = query(spark, data_dir("odd")).collect()
        expected = {(i, True) for i in known if i % 5 == 0} | {(i, False) for i in ids - never}
        assert sorted((r.movie_id, r.is_test) for r in rows) == sorted(expected)
