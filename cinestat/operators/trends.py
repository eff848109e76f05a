"""Counts and mean scores per period (release year)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinestat.functions.stats import rounded_mean


def period_trend(df: DataFrame, period: str = "year", since: int | None = 1990,
                 score: str = "rating_score") -> DataFrame:
    """Per period from ``since`` on: rows and rounded mean score, oldest first.

    Periods without rows are absent; a NULL period never passes the bound.
    """
    base = df.select(period, score)
    if since is not None:
        base = base.filter(F.col(period) >= since)
    return (base.groupBy(period)
            .agg(F.count(F.lit(1)).alias("movie_count"), rounded_mean(score).alias("avg_rating"))
            .orderBy(period))
