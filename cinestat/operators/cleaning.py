"""Cleaning rules of the catalogue and their audit.

1. Drop rows whose score is missing (NULL or NaN).
2. Fill missing years with the modal year of the rows that survive rule 1.
3. Fill missing genres with the unknown label.

The modal value stays inside the plan as a one-row scalar subquery: Spark
computes it once (a grouped count with map-side combine, then a top-1), and the
main scan reads it as a constant, so nothing returns to Python and no join is
needed. A column with no values at all yields NULL and leaves rows unchanged.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinestat.functions.missing import is_missing

UNKNOWN_GENRE = "未知"  # the catalogue's label for "unknown"


def _missing(df: DataFrame, name: str) -> Column:
    return is_missing(F.col(name), df.schema[name].dataType)


def drop_missing(df: DataFrame, columns: Iterable[str] = ("rating_score",)) -> DataFrame:
    """Rows where none of ``columns`` is NULL or NaN; everything else unchanged."""
    keep = F.lit(True)
    for name in columns:
        keep = keep & ~_missing(df, name)
    return df.filter(keep)


def value_frequencies(df: DataFrame, column: str, count_name: str = "count") -> DataFrame:
    """Rows per distinct value of ``column``; NULL is a value of its own."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias(count_name))


def column_mode(df: DataFrame, column: str, count_name: str = "count") -> DataFrame:
    """One row: the most frequent present value of ``column`` and its count.

    Ties go to the smallest value. Missing values do not compete. With no
    present value the row holds two NULLs.
    """
    counts = value_frequencies(df.filter(~_missing(df, column)), column, count_name)
    top = counts.orderBy(F.desc(count_name), F.asc(column)).limit(1)
    # A global aggregate over at most one row always returns exactly one row.
    return top.agg(F.max(column).alias(column), F.max(count_name).alias(count_name))


def fill_mode(df: DataFrame, column: str, mode_source: DataFrame | None = None) -> DataFrame:
    """Replace missing values of ``column`` by its mode.

    The mode is taken over ``mode_source`` (default: ``df`` itself).
    """
    source = df if mode_source is None else mode_source
    mode_value = column_mode(source, column).select(column).scalar()
    filled = F.when(_missing(df, column), mode_value).otherwise(F.col(column))
    return df.withColumn(column, filled.cast(df.schema[column].dataType))


def fill_constant(df: DataFrame, values: dict[str, object]) -> DataFrame:
    """Replace NULLs of the given columns with constants (like ``fillna``)."""
    out = df
    for name, value in values.items():
        out = out.withColumn(name, F.coalesce(F.col(name), F.lit(value).cast(df.schema[name].dataType)))
    return out


def clean(df: DataFrame, required: Iterable[str] = ("rating_score",),
          mode_columns: Iterable[str] = ("year",),
          constants: dict[str, object] | None = None) -> DataFrame:
    """The three cleaning rules in order: drop, fill with mode, fill constants."""
    constants = {"genres": UNKNOWN_GENRE} if constants is None else constants
    kept = drop_missing(df, required)
    out = kept
    for name in mode_columns:
        out = fill_mode(out, name, mode_source=kept)
    return fill_constant(out, constants)


def clean_audit(df: DataFrame, required: Iterable[str] = ("rating_score",)) -> DataFrame:
    """One row: rows before cleaning, after it and removed, from a single scan."""
    keep = F.lit(True)
    for name in required:
        keep = keep & ~_missing(df, name)
    counts = df.agg(F.count(F.lit(1)).alias("rows_before"), F.count_if(keep).alias("rows_after"))
    return counts.select("rows_before", "rows_after",
                         (F.col("rows_before") - F.col("rows_after")).alias("rows_removed"))


def consolidate(df: DataFrame, key: str = "movie_id", newest: str = "rating_count") -> DataFrame:
    """One row per ``key``: whole and unchanged, the one with the greatest ``newest`` (NULL is the lowest).

    Rows that tie are compared by their other columns, so the choice is the same in every run. The
    maximum is taken in each task first, so a key with many rows costs one row per task.
    """
    others = [c for c in df.columns if c not in (key, newest)]
    best = df.groupBy(key).agg(F.max(F.struct(newest, *others)).alias("_row"))
    return best.select(*[F.col(c) if c == key else F.col("_row")[c].alias(c) for c in df.columns])
