"""Learned fills for missing catalogue fields, trained and applied with Spark ML.

Both models hold out the films whose movie_id is divisible by five as a test
set, train on the other labelled rows, and predict for the test films and for
films that lack the field altogether. Predictions of one film's several rows
are averaged (score) or voted (tag), so each film gets one answer.

* The score model is a linear regression on release year, vote count
  (log scale), running time, missing-value flags and multi-hot genre and
  region tags. The score itself is never a feature.
* The genre tagger is a multinomial naive Bayes classifier on character
  bigrams and trigrams of the summary and title, plus regions and directors;
  genres are never a feature. Of all these terms, it takes those that depend
  most on the label by a chi-squared test, from counts per term and label.

``max_training_rows`` bounds the labelled rows that a model is fitted on; a
hash of their content picks them. Predictions cover every film.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import CountVectorizer, CountVectorizerModel, IndexToString, NGram, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinestat.functions.missing import is_missing
from cinestat.functions.text import split_on
from cinestat.operators.sampling import hash_sample

MAX_TRAINING_ROWS = 200_000
TEST_MODULUS = 5
# Stand-ins for missing year and running time, close to the catalogue's centre
# so that the regularised fit is not pulled by the fill; a flag marks them.
TYPICAL_YEAR = 2005
TYPICAL_MINUTES = 100


def _training(rows: DataFrame, max_rows: int) -> DataFrame:
    """About ``max_rows`` of the rows at most, spread over the tasks that run at once: fitting passes over them often."""
    return hash_sample(rows, max_rows, *rows.columns).repartition(rows.sparkSession.sparkContext.defaultParallelism)


def _is_test(movie_id: Column) -> Column:
    return (movie_id % TEST_MODULUS) == 0


def _score_features(films: DataFrame) -> DataFrame:
    return films.select(
        "movie_id", "rating_score",
        F.coalesce(F.col("year"), F.lit(TYPICAL_YEAR)).cast("double").alias("f_year"),
        F.col("year").isNull().cast("double").alias("f_year_na"),
        F.log1p(F.coalesce(F.col("rating_count"), F.lit(0))).alias("f_votes"),
        F.col("rating_count").isNull().cast("double").alias("f_votes_na"),
        F.coalesce(F.col("duration_min"), F.lit(TYPICAL_MINUTES)).cast("double").alias("f_minutes"),
        F.col("duration_min").isNull().cast("double").alias("f_minutes_na"),
        F.coalesce(split_on("genres", "/"), F.array().cast("array<string>")).alias("f_genres"),
        F.coalesce(split_on("regions", " / "), F.array().cast("array<string>")).alias("f_regions"),
    )


def score_model(films: DataFrame, reg_param: float = 0.01, max_training_rows: int = MAX_TRAINING_ROWS,
                max_tags: int = 2000) -> DataFrame:
    """Predicted score per film that is unscored or held out for testing.

    Columns: movie_id, predicted_score (clipped to 0..10), is_test. The most
    frequent ``max_tags`` genre tags and as many region tags are features.
    """
    scored = ~is_missing(F.col("rating_score"), films.schema["rating_score"].dataType)
    rows = _score_features(films.withColumn("rating_score", F.when(scored, F.col("rating_score"))))
    known, held_out = F.col("rating_score").isNotNull(), _is_test(F.col("movie_id"))
    pipeline = Pipeline(stages=[
        CountVectorizer(inputCol="f_genres", outputCol="v_genres", binary=True, minDF=2, vocabSize=max_tags),
        CountVectorizer(inputCol="f_regions", outputCol="v_regions", binary=True, minDF=2, vocabSize=max_tags),
        VectorAssembler(inputCols=["f_year", "f_year_na", "f_votes", "f_votes_na", "f_minutes",
                                   "f_minutes_na", "v_genres", "v_regions"], outputCol="features"),
        LinearRegression(labelCol="rating_score", regParam=reg_param),
    ])
    train = _training(rows.filter(known & ~held_out), max_training_rows).persist()
    try:
        model = pipeline.fit(train)
    finally:
        train.unpersist()
    predicted = model.transform(rows.filter(held_out | ~known)).select("movie_id", known.alias("known"), "prediction")
    # Scored rows outside the test set only tell that their film needs no prediction.
    others = rows.filter(known & ~held_out).select("movie_id", F.lit(True), F.lit(None).cast("double"))
    return (predicted.union(others).groupBy("movie_id")
            .agg(F.max("known").alias("is_test"), F.avg(F.when(F.col("known"), F.col("prediction"))).alias("_test"),
                 F.avg(F.when(~F.col("known"), F.col("prediction"))).alias("_new"))
            .select("movie_id", F.when(F.col("is_test"), F.col("_test")).otherwise(F.col("_new")).alias("_p"), "is_test")
            .filter(F.col("_p").isNotNull() & F.col("movie_id").isNotNull())
            .select("movie_id", F.least(F.greatest(F.col("_p"), F.lit(0.0)), F.lit(10.0)).alias("predicted_score"),
                    "is_test"))


_SEPARATORS = r"[\s\p{Punct}，。、“”‘’：；！？（）《》]+"


def _terms(films: DataFrame) -> DataFrame:
    """Each row's distinct character bigrams and trigrams, regions and directors."""
    text = F.concat_ws(" ", F.coalesce("summary", F.lit("")), F.coalesce("title", F.lit("")))
    chars = films.withColumn("_chars", F.split(F.regexp_replace(text, _SEPARATORS, " "), ""))
    grams = NGram(n=3, inputCol="_chars", outputCol="_tri").transform(
        NGram(n=2, inputCol="_chars", outputCol="_bi").transform(chars))

    def named(column: str) -> Column:
        values = F.coalesce(split_on(column, " / "), F.array().cast("array<string>"))
        return F.transform(values, lambda value: F.concat(F.lit(f"{column}: "), value))

    terms = F.array_distinct(F.concat("_bi", "_tri", named("regions"), named("directors")))
    return grams.select("movie_id", "genres", "label_tag", terms.alias("terms"))


def _telling_terms(train: DataFrame, n: int, min_rows: int = 3) -> list[str]:
    """The ``n`` terms on which the label depends most, by the chi-squared statistic of term and label."""
    labels = train.groupBy("label_tag").agg(F.count(F.lit(1)).alias("_label_rows"))
    total = F.lit(float(train.count()))
    each = (train.select("label_tag", F.explode("terms").alias("term")).groupBy("term", "label_tag")
            .agg(F.count(F.lit(1)).alias("_rows")).join(labels, "label_tag"))
    terms = (each.groupBy("term").agg(F.sum("_rows").alias("_rows"), F.sum(F.col("_rows") ** 2 / F.col("_label_rows")).alias("_share"))
             .filter((F.col("_rows") >= min_rows) & (F.col("_rows") < total)))
    # Observed against expected rows per label, summed over rows with the term and rows without it.
    chi2 = (F.col("_share") * total / F.col("_rows") - F.col("_rows")) * total / (total - F.col("_rows"))
    return [r.term for r in terms.orderBy(F.desc(chi2), "term").limit(n).select("term").collect()]


def genre_tagger(films: DataFrame, selected_terms: int = 4000, smoothing: float = 1.0,
                 max_training_rows: int = MAX_TRAINING_ROWS) -> DataFrame:
    """Predicted first genre tag per film without genres or held out for testing.

    Columns: movie_id, predicted_tag, is_test.
    """
    first = F.split("genres", "/")[0]
    rows = (films.select("movie_id", "genres", "summary", "title", "regions", "directors")
            .withColumn("label_tag", F.when(first != "", first)))
    known, held_out = F.col("label_tag").isNotNull(), _is_test(F.col("movie_id"))
    train = _terms(_training(rows.filter(known & ~held_out), max_training_rows)).select("label_tag", "terms").persist()
    try:
        vocabulary = _telling_terms(train, selected_terms)
        vectors = CountVectorizerModel.from_vocabulary(vocabulary, "terms", "features").setBinary(True)
        indexer = StringIndexer(inputCol="label_tag", outputCol="label").fit(train)
        bayes = NaiveBayes(smoothing=smoothing, modelType="multinomial").fit(indexer.transform(vectors.transform(train)))
    finally:
        train.unpersist()
    wanted = _terms(rows.filter((known & held_out) | F.col("genres").isNull()))
    predicted = IndexToString(inputCol="prediction", outputCol="tag", labels=indexer.labels).transform(
        bayes.transform(vectors.transform(wanted)))
    votes = (predicted.groupBy("movie_id", "tag", known.alias("known")).agg(F.count(F.lit(1)).alias("_votes"))
             .select("movie_id", "known", F.struct((-F.col("_votes")).alias("order"), "tag").alias("vote")))
    # Other rows with genres only tell that their film needs no prediction.
    others = films.filter(F.col("genres").isNotNull()).select(
        "movie_id", F.lit(None).cast("boolean"), F.lit(None).cast(votes.schema["vote"].dataType))
    best = (votes.withColumn("tagged", F.lit(False)).union(others.withColumn("tagged", F.lit(True))).groupBy("movie_id")
            .agg(F.min(F.when(F.col("known"), F.col("vote"))).alias("_test"),
                 F.min(F.when(~F.col("known"), F.col("vote"))).alias("_new"), F.max("tagged").alias("_tagged")))
    answer = F.coalesce("_test", F.when(~F.col("_tagged"), F.col("_new")))
    return (best.filter(answer.isNotNull() & F.col("movie_id").isNotNull())
            .select("movie_id", answer["tag"].alias("predicted_tag"), F.col("_test").isNotNull().alias("is_test")))
