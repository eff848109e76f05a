"""Multi-valued tags packed in a delimited string (genres, regions).

Tags are split at every delimiter without trimming, so ``a//a`` gives the
tags ``a``, ``""`` and ``a``; NULL gives no tags. A row counts once per tag
occurrence. Aggregates over tags combine map-side before the shuffle, so a tag
carried by a large share of the rows costs one partial row per task.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinestat.functions.missing import is_missing
from cinestat.functions.stats import exact_mean, rounded_mean
from cinestat.functions.text import split_on


def explode_tags(df: DataFrame, column: str = "genres", delimiter: str = "/",
                 out: str = "genre_single") -> DataFrame:
    """One row per tag occurrence, other columns repeated."""
    return df.withColumn(out, F.explode(split_on(column, delimiter)))


def tag_stats(df: DataFrame, column: str = "genres", delimiter: str = "/",
              out: str = "genre_list", score: str = "rating_score",
              exclude: Iterable[str] = (), scored_only: bool = False,
              digits: int | None = 2, count_name: str = "movie_count",
              mean_name: str = "avg_rating") -> DataFrame:
    """Per tag: occurrences and mean score, most frequent first, ties by tag.

    ``exclude`` hides tags after aggregation; ``scored_only`` counts only
    occurrences whose score is present (otherwise every occurrence counts and
    the mean skips missing scores); ``digits=None`` leaves the mean unrounded.
    """
    tagged = explode_tags(df.select(column, score), column, delimiter, out)
    present = ~is_missing(F.col(score), df.schema[score].dataType)
    count = F.count_if(present) if scored_only else F.count(F.lit(1))
    mean = exact_mean(score) if digits is None else rounded_mean(score, digits)
    excluded = list(exclude)
    if excluded:
        tagged = tagged.filter(~F.col(out).isin(*excluded))
    return (tagged.groupBy(out).agg(count.alias(count_name), mean.alias(mean_name))
            .orderBy(F.desc(count_name), F.asc(out)))


def tag_trend(df: DataFrame, period: str = "year", since: int | None = 1990,
              column: str = "genres", delimiter: str = "/", out: str = "genre_single",
              score: str = "rating_score") -> DataFrame:
    """Per (tag, period): occurrences and rounded mean score."""
    base = df.select(column, period, score)
    if since is not None:
        base = base.filter(F.col(period) >= since)
    return (explode_tags(base, column, delimiter, out).groupBy(out, period)
            .agg(F.count(F.lit(1)).alias("movie_count"), rounded_mean(score).alias("avg_rating")))


def tag_score_summary(df: DataFrame, column: str = "genres", delimiter: str = "/",
                      out: str = "genre_single", score: str = "rating_score") -> DataFrame:
    """Per tag: count, exact mean, sample stddev, min and max of the score."""
    v = F.when(~F.isnan(score), F.col(score))
    return (explode_tags(df.select(column, score), column, delimiter, out).groupBy(out)
            .agg(F.count(v).alias("score_count"), exact_mean(v).alias("score_mean"),
                 F.stddev_samp(v).alias("score_stddev"), F.min(v).alias("score_min"),
                 F.max(v).alias("score_max")))


def tag_pairs(df: DataFrame, column: str = "genres", delimiter: str = "/") -> DataFrame:
    """Rows on which two different non-empty tags appear together.

    Each row contributes every unordered pair of its distinct tags once. Rows
    are first counted per tag string, so the pair expansion runs once per
    distinct tag combination rather than once per row; a row carries a handful
    of tags, so the pairs of one row are few.
    """
    combos = (df.filter(F.col(column).isNotNull()).groupBy(column)
              .agg(F.count(F.lit(1)).alias("_rows")))
    tags = F.array_sort(F.array_distinct(F.filter(split_on(column, delimiter), lambda t: t != F.lit(""))))
    with_tags = combos.select("_rows", tags.alias("_tags")).filter(F.size("_tags") >= 2)
    pairs = with_tags.select(
        "_rows",
        F.explode(F.transform(
            F.sequence(F.lit(0), F.size("_tags") - 2),
            lambda i: F.transform(F.slice("_tags", i + 2, F.size("_tags")),
                                  lambda b: F.struct(F.element_at("_tags", i + 1).alias("tag_a"),
                                                     b.alias("tag_b"))),
        )).alias("_row_pairs"),
    ).select("_rows", F.explode("_row_pairs").alias("_pair"))
    return (pairs.groupBy(F.col("_pair.tag_a").alias("tag_a"), F.col("_pair.tag_b").alias("tag_b"))
            .agg(F.sum("_rows").alias("rows")))
