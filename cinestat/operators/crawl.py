"""Validation, typing, quarantine and upsert of raw crawl drops.

A crawl row carries every catalogue field as text. A field is missing when it
is NULL or, once trimmed of whitespace, empty or a missing-value token. A
present numeric field must match its rule after trimming:

* movie_id, rating_count: ASCII digits (bigint)
* year: exactly four ASCII digits (int)
* duration_min: ASCII digits (int)
* rating_score: digits, optionally one '.' followed by digits, between 0 and 10

Anything else ('1994年', '7,5', '12,345', '142分钟') is invalid and types to
NULL; text fields keep their original, untrimmed value unless missing. All of
it is column expressions, so validation runs inside whole-stage code
generation with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinestat.functions.missing import null_if_token, present_text
from cinestat.functions.stats import exact_mean
from cinestat.functions.text import strip_ws
from cinestat.sources.tables import FILM_COLUMNS, FILMS_SCHEMA

# Field -> (pattern of the trimmed text, target type).
NUMERIC_RULES = {
    "movie_id": (r"\A[0-9]+\z", "bigint"),
    "year": (r"\A[0-9]{4}\z", "int"),
    "rating_score": (r"\A[0-9]+(\.[0-9]+)?\z", "double"),
    "rating_count": (r"\A[0-9]+\z", "bigint"),
    "duration_min": (r"\A[0-9]+\z", "int"),
}
SCORE_RANGE = (0.0, 10.0)
KEY_COLUMNS = ["line_id", "batch_id", "crawled_at"]


def map_na_tokens(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """NULL where a text field equals a missing-value token exactly (no trimming)."""
    names = columns if columns is not None else [
        f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    return df.select(*[null_if_token(F.col(c)).alias(c) if c in names else F.col(c) for c in df.columns])


def field_checks(df: DataFrame) -> DataFrame:
    """Adds, per field f, ``f__present`` and (numeric fields) ``f__typed`` and ``f__invalid``."""
    out = df
    for name in FILM_COLUMNS:
        raw = F.col(name)
        out = out.withColumn(f"{name}__present", present_text(raw))
    for name, (pattern, target) in NUMERIC_RULES.items():
        text = strip_ws(F.col(name))
        typed = F.when(F.col(f"{name}__present") & text.rlike(pattern), text.try_cast(target))
        if name == "rating_score":
            lo, hi = SCORE_RANGE
            typed = F.when((typed >= lo) & (typed <= hi), typed)
        out = out.withColumn(f"{name}__typed", typed)
        out = out.withColumn(f"{name}__invalid", F.col(f"{name}__present") & F.col(f"{name}__typed").isNull())
    return out


def typed_rows(checked: DataFrame, extra: list[Column] | None = None) -> DataFrame:
    """Key columns plus the eleven catalogue columns in catalogue types (and ``extra``)."""
    cols = [F.col(c) for c in KEY_COLUMNS]
    for f in FILMS_SCHEMA.fields:
        if f.name in NUMERIC_RULES:
            cols.append(F.col(f"{f.name}__typed").cast(f.dataType).alias(f.name))
        else:
            cols.append(F.when(F.col(f"{f.name}__present"), F.col(f.name)).alias(f.name))
    return checked.select(*cols, *(extra or []))


def type_crawl_rows(raw: DataFrame) -> DataFrame:
    """Validate and type every raw crawl row; invalid and missing values become NULL."""
    return typed_rows(field_checks(raw))


def bad_columns(checked: DataFrame) -> Column:
    """Names of the offending fields in table order: invalid ones, and a missing movie_id."""
    flags = []
    for name in FILM_COLUMNS:
        if name == "movie_id":
            bad = ~F.col("movie_id__present") | F.col("movie_id__invalid")
        elif name in NUMERIC_RULES:
            bad = F.col(f"{name}__invalid")
        else:
            continue
        flags.append(F.when(bad, F.lit(name)))
    return F.array_compact(F.array(*flags))


def quarantine_rows(raw: DataFrame) -> DataFrame:
    """Rows with a missing movie_id or an invalid field, and which fields are at fault."""
    checked = field_checks(raw)
    return (checked.select("line_id", "batch_id", bad_columns(checked).alias("bad_columns"))
            .filter(F.size("bad_columns") > 0))


def batch_profile(raw: DataFrame) -> DataFrame:
    """Per drop and field: rows, missing values and invalid values.

    One grouped aggregate per drop computes all fields side by side; the few
    result rows are then unpivoted to one row per field.
    """
    checked = field_checks(raw)
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, name in enumerate(FILM_COLUMNS):
        aggs.append(F.count_if(~F.col(f"{name}__present")).alias(f"_m{i}"))
        invalid = F.count_if(F.col(f"{name}__invalid")) if name in NUMERIC_RULES else F.lit(0).cast("bigint")
        aggs.append(invalid.alias(f"_i{i}"))
    wide = checked.groupBy("batch_id").agg(*aggs)
    entries = [F.struct(F.lit(name).alias("column_name"), F.col(f"_m{i}").alias("missing_count"),
                        F.col(f"_i{i}").alias("invalid_count"))
               for i, name in enumerate(FILM_COLUMNS)]
    return wide.select("batch_id", "rows", F.inline(F.array(*entries))).select(
        "batch_id", "column_name", "rows", "missing_count", "invalid_count")


def latest_per_film(typed: DataFrame) -> DataFrame:
    """Per movie_id, the crawl row with the greatest (crawled_at, line_id).

    ``max`` over a struct led by (crawled_at, line_id) picks it in one grouped
    aggregate that combines map-side, so a film crawled in every drop costs
    one partial row per task rather than a sorted window partition.
    """
    payload = F.struct(F.col("crawled_at"), F.col("line_id"), *[F.col(c) for c in FILM_COLUMNS if c != "movie_id"])
    winners = (typed.filter(F.col("movie_id").isNotNull())
               .groupBy("movie_id").agg(F.max(payload).alias("_w")))
    return winners.select("movie_id", *[F.col(f"_w.{c}").alias(c) for c in FILM_COLUMNS if c != "movie_id"])


def merge_latest(catalogue: DataFrame, typed: DataFrame, quarantined: DataFrame | None = None) -> DataFrame:
    """Upsert: films without crawl rows stay as they are, crawled films take the latest crawl.

    With ``quarantined`` (rows keyed by line_id), those crawl rows are left
    out before the latest row per film is chosen. An anti join with the plain
    crawled ids keeps the untouched catalogue rows (repeats included): without
    an aggregate below the join, AQE can split a film that holds many rows.
    """
    if quarantined is not None:
        typed = typed.join(quarantined.select("line_id"), "line_id", "left_anti")
    untouched = catalogue.select(*FILM_COLUMNS).join(typed.select("movie_id"), "movie_id", "left_anti")
    return untouched.unionByName(latest_per_film(typed).select(*FILM_COLUMNS))


def changed_entries(catalogue: DataFrame, latest: DataFrame) -> DataFrame:
    """Films of ``latest`` that are new to the catalogue or differ from it, with the columns in which they do.

    A column has changed if no catalogue row of the film holds the new value; a NaN score counts as
    NULL. Rows are compared one by one and then combined per film, so a film with many rows costs one
    partial row in each task.
    """
    columns = [c for c in FILM_COLUMNS if c != "movie_id"]
    old = catalogue.select("movie_id", F.lit(True).alias("_known"), *[
        (F.nanvl(c, F.lit(None).cast("double")) if c == "rating_score" else F.col(c)).alias(f"_{c}") for c in columns])
    both = latest.join(old, "movie_id", "left")
    kept = [F.bool_or(F.col("_known") & F.col(c).eqNullSafe(F.col(f"_{c}"))).alias(c) for c in columns]
    films = both.groupBy("movie_id").agg(F.bool_or("_known").alias("_known"), *kept)
    changed = F.array_compact(F.array(*[F.when(~F.coalesce(c, F.lit(False)), F.lit(c)) for c in columns]))
    change = F.when(F.col("_known"), "changed").otherwise("new").alias("change")
    return films.select("movie_id", change, changed.alias("changed_columns")).where(F.size("changed_columns") > 0)


def score_changes(typed: DataFrame) -> DataFrame:
    """Per drop: films crawled again, how many changed score, and by how much.

    Each scored crawl row is compared with the same film's previous scored
    crawl (by crawled_at, then line_id). The window is partitioned by film,
    so one partition holds one film's crawls: as many rows as drops that saw
    it, however large the feed grows.
    """
    scored = typed.filter(F.col("movie_id").isNotNull() & F.col("rating_score").isNotNull())
    order = Window.partitionBy("movie_id").orderBy("crawled_at", "line_id")
    paired = scored.select("batch_id", "rating_score", F.lag("rating_score").over(order).alias("_prev"))
    again = paired.filter(F.col("_prev").isNotNull())
    delta = F.col("rating_score").cast("decimal(38,18)") - F.col("_prev").cast("decimal(38,18)")
    return (again.groupBy("batch_id")
            .agg(F.count(F.lit(1)).alias("recrawled"),
                 F.count_if(F.col("rating_score") != F.col("_prev")).alias("score_changed"),
                 exact_mean(delta.cast("double")).alias("mean_change"),
                 F.max(F.abs(delta)).cast("double").alias("max_abs_change")))


def score_periods(typed: DataFrame) -> DataFrame:
    """Per film, the periods in which its crawled score stayed the same; the last one is open.

    Of several crawls at the same time, the one with the greatest line_id counts. The windows hold
    one film's crawls each, sorted, in order of crawl time.
    """
    scored = (typed.filter(F.col("movie_id").isNotNull() & F.col("rating_score").isNotNull())
              .groupBy("movie_id", "crawled_at").agg(F.max_by("rating_score", "line_id").alias("rating_score")))
    by_time = Window.partitionBy("movie_id").orderBy("crawled_at")
    before = F.lag("rating_score").over(by_time)
    starts = scored.withColumn("_new", F.when(before == F.col("rating_score"), 0).otherwise(1))
    periods = (starts.withColumn("_period", F.sum("_new").over(by_time)).groupBy("movie_id", "_period")
               .agg(F.first("rating_score").alias("rating_score"), F.min("crawled_at").alias("valid_from"),
                    F.count(F.lit(1)).alias("crawls")))
    following = Window.partitionBy("movie_id").orderBy("_period")
    return periods.select("movie_id", "rating_score", "valid_from",
                          F.lead("valid_from").over(following).alias("valid_to"), "crawls")
