"""Profiles of a table: size, missing values, numeric summaries, duplicates, preview.

Each profile is one aggregate over one scan, whatever the number of columns:
per-column results are computed side by side and turned into rows afterwards
with ``stack``, on a single already-aggregated row.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, NumericType

from cinestat.functions.missing import is_missing


def row_count(df: DataFrame, name: str = "rows") -> DataFrame:
    """One row: the number of rows."""
    return df.agg(F.count(F.lit(1)).alias(name))


def missing_profile(df: DataFrame) -> DataFrame:
    """Per column, in table order: type, missing count and missing share.

    Missing means NULL, or NaN in a float or double column; empty text is a
    value. The share is NULL for an empty table.
    """
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(fields):
        aggs.append(F.count_if(is_missing(F.col(f.name), f.dataType)).alias(f"_m{i}"))
    wide = df.agg(*aggs)
    entries = [
        F.struct(F.lit(i).alias("pos"), F.lit(f.name).alias("column_name"),
                 F.lit(f.dataType.simpleString()).alias("data_type"),
                 F.col(f"_m{i}").alias("missing_count"))
        for i, f in enumerate(fields)
    ]
    long = wide.select("_rows", F.inline(F.array(*entries)))
    return long.orderBy("pos").select(
        "column_name", "data_type", "missing_count",
        F.try_divide(F.col("missing_count").cast("double"), F.col("_rows").cast("double")).alias("missing_ratio"),
    )


def numeric_columns(df: DataFrame) -> list[str]:
    """Names of the numeric columns, in table order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]


def numeric_summary(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Count, mean, sample stddev, min and max per numeric column, as doubles.

    NULL and NaN are skipped. The mean is exact on the decimal values; the
    standard deviation is NULL below two values.
    """
    from cinestat.functions.stats import exact_mean, whole_mean

    names = list(columns) if columns is not None else numeric_columns(df)
    aggs = []
    for i, name in enumerate(names):
        dt = df.schema[name].dataType
        v = F.when(~is_missing(F.col(name), dt), F.col(name))
        aggs += [
            F.count(v).alias(f"_c{i}"),
            (whole_mean(v) if isinstance(dt, IntegralType) else exact_mean(v)).alias(f"_a{i}"),
            F.stddev_samp(v.cast("double")).alias(f"_s{i}"),
            F.min(v).cast("double").alias(f"_lo{i}"),
            F.max(v).cast("double").alias(f"_hi{i}"),
        ]
    wide = df.agg(*aggs)
    entries = [
        F.struct(F.lit(i).alias("pos"), F.lit(name).alias("column_name"),
                 F.col(f"_c{i}").alias("count"), F.col(f"_a{i}").alias("mean"),
                 F.col(f"_s{i}").alias("stddev"), F.col(f"_lo{i}").alias("min"),
                 F.col(f"_hi{i}").alias("max"))
        for i, name in enumerate(names)
    ]
    return (wide.select(F.inline(F.array(*entries))).orderBy("pos")
            .select("column_name", "count", "mean", "stddev", "min", "max"))


def preview(df: DataFrame, columns: Iterable[str], order_by: Iterable, n: int = 5) -> DataFrame:
    """The first ``n`` rows in a stated order, projected to ``columns``."""
    return df.select(*columns).orderBy(*order_by).limit(n)


def duplicate_keys(df: DataFrame, key: str, copies: str = "copies",
                   versions: str = "versions") -> DataFrame:
    """Keys held by two or more rows, with the row count and distinct versions.

    Versions compare whole rows: NULL equals NULL and NaN equals NaN, as in
    Spark's grouping. Counting distinct versions per key is a two-level
    grouping, so a key held by a third of the table is still reduced map-side.
    """
    cols = df.columns
    per_version = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    return (per_version.groupBy(key)
            .agg(F.sum("_n").alias(copies), F.count(F.lit(1)).alias(versions))
            .filter(F.col(copies) > 1))
