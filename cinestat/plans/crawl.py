"""Jobs over raw crawl drops (``film_crawl_rows``): typing, quarantine, upsert, profile.

Jobs that must leave tables behind write them under a fresh folder of the
session's checkpoint root (see ``cinestat.session``) and return what they wrote,
read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinestat.functions.text import WHITESPACE_CLASS
from cinestat.operators import crawl as ops
from cinestat.operators import drift
from cinestat.session import new_work_dir
from cinestat.sources.runs import announce, new_run
from cinestat.sources.tables import FILM_COLUMNS, read_crawl_rows, read_films, written

#: Columns whose values are compared between drops.
DRIFT_COLUMNS = ["year", "rating_score", "rating_count", "duration_min"]


def load_crawl_drops(raw: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Type the drops and quarantine bad rows; returns (typed, quarantined) as written.

    The raw rows are validated once: the typed table is written with the list
    of offending fields, and the quarantine table is then cut from that
    written table, reading only its three key columns.
    """
    spark = raw.sparkSession
    checked = ops.field_checks(raw)
    typed = ops.typed_rows(checked, [ops.bad_columns(checked).alias("_bad")])
    typed.write.parquet(f"{out_dir}/typed")
    written = spark.read.parquet(f"{out_dir}/typed")
    (written.filter(F.size("_bad") > 0)
     .select("line_id", "batch_id", F.col("_bad").alias("bad_columns"))
     .write.parquet(f"{out_dir}/quarantine"))
    return (spark.read.parquet(f"{out_dir}/typed").drop("_bad"),
            spark.read.parquet(f"{out_dir}/quarantine"))


def merge_crawl_into_catalogue(catalogue: DataFrame, typed: DataFrame, out_dir: str,
                               quarantined: DataFrame | None = None) -> DataFrame:
    """Write the upserted catalogue as the new current one of ``out_dir`` and return it.

    Every typed crawl row with a movie_id takes part, its invalid fields
    already NULL; pass ``quarantined`` to hold the quarantined rows out
    instead. Each merge is a run of its own (see ``cinestat.sources.runs``), so
    ``catalogue`` may be the current catalogue of the same folder. Merging the
    same drops again gives the same rows.
    """
    spark, run = catalogue.sparkSession, new_run(out_dir)
    ops.merge_latest(catalogue, typed, quarantined).write.parquet(f"{run}/films")
    merged = spark.read.parquet(f"{run}/films")
    announce(run, merged.agg(F.count(F.lit(1)).alias("rows_written")).select(F.lit("films").alias("result"), "rows_written"))
    return merged


def csv_na_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw crawl rows with exact missing-value tokens mapped to NULL."""
    raw = read_crawl_rows(spark, tables_dir)
    return ops.map_na_tokens(raw, FILM_COLUMNS)


def crawl_typed_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed crawl rows, one per raw row; bad rows are also written to a quarantine table."""
    typed, _ = load_crawl_drops(read_crawl_rows(spark, tables_dir), new_work_dir(spark, "crawl-load"))
    return typed


def crawl_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crawl rows that fail validation, with the offending field names, as written."""
    _, quarantined = load_crawl_drops(read_crawl_rows(spark, tables_dir), new_work_dir(spark, "crawl-load"))
    return quarantined


def crawl_merge_latest(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """The catalogue after upserting the latest crawl record with a valid id of every film."""
    typed = ops.type_crawl_rows(read_crawl_rows(spark, tables_dir))
    return merge_crawl_into_catalogue(read_films(spark, tables_dir), typed,
                                      work_dir or new_work_dir(spark, "catalogue-merged"))


def crawl_merge_valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalogue after upserting the latest crawl record that passed validation.

    Quarantined crawl rows (a missing movie_id or any invalid field) take no
    part, so a film whose newest crawl was malformed keeps its newest valid
    crawl, or its catalogue rows if it has none.
    """
    work = new_work_dir(spark, "catalogue-merged-valid")
    typed, quarantined = load_crawl_drops(read_crawl_rows(spark, tables_dir), f"{work}/load")
    return merge_crawl_into_catalogue(read_films(spark, tables_dir), typed, f"{work}/merged", quarantined)


def crawl_score_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per crawl drop: films seen again, how many changed score, mean and largest change."""
    return ops.score_changes(ops.type_crawl_rows(read_crawl_rows(spark, tables_dir)))


def film_score_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per film, the periods in which its crawled score stayed the same."""
    return ops.score_periods(ops.type_crawl_rows(read_crawl_rows(spark, tables_dir)))


def crawl_batch_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per crawl drop and field: rows, missing values and invalid values."""
    return ops.batch_profile(read_crawl_rows(spark, tables_dir))


def add_drop_summaries(raw: DataFrame, summaries: str) -> DataFrame:
    """Summarise drops of raw crawl rows into a table split by drop, and return all summaries so far.

    Each drop is written to its own folder, so summarising one again replaces it and reads no other.
    """
    spark = raw.sparkSession
    (drift.summarise_drops(ops.type_crawl_rows(raw), DRIFT_COLUMNS).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(summaries))
    return spark.read.schema("column_name string, value_count long, sketch binary, batch_id long").parquet(summaries)


def crawl_value_drift(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Per crawl drop and numeric column, how far its values lie from those of the drop before."""
    work = work_dir or new_work_dir(spark, "drop-summaries")
    return drift.value_drift(add_drop_summaries(read_crawl_rows(spark, tables_dir), f"{work}/drops"))


def catalog_changes(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Films whose catalogue entry is new or changed after the crawl drops, and in which columns, as written."""
    latest = ops.latest_per_film(ops.type_crawl_rows(read_crawl_rows(spark, tables_dir)))
    work = work_dir or new_work_dir(spark, "catalogue-changes")
    return written(ops.changed_entries(read_films(spark, tables_dir), latest), f"{new_run(work)}/changes")


# Expected results as SQL (DuckDB dialect) over a view ``film_crawl_rows`` --------------------

_TOKEN_LIST = ", ".join("'" + t.replace("'", "''") + "'" for t in [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null"])

CSV_NA_TOKENS_SQL = "SELECT line_id, batch_id, crawled_at, " + ", ".join(
    f"CASE WHEN {c} IN ({_TOKEN_LIST}) THEN NULL ELSE {c} END AS {c}" for c in FILM_COLUMNS
) + " FROM film_crawl_rows"

_WS = WHITESPACE_CLASS


def _trim(c: str) -> str:
    return f"regexp_replace({c}, '^{_WS}+|{_WS}+$', '', 'g')"


def _present(c: str) -> str:
    return f"({c} IS NOT NULL AND {_trim(c)} NOT IN ({_TOKEN_LIST}))"


_RULES = {
    "movie_id": ("^[0-9]+$", "BIGINT"),
    "year": ("^[0-9]{4}$", "INTEGER"),
    "rating_score": (r"^[0-9]+(\.[0-9]+)?$", "DOUBLE"),
    "rating_count": ("^[0-9]+$", "BIGINT"),
    "duration_min": ("^[0-9]+$", "INTEGER"),
}


def _typed(c: str) -> str:
    pattern, target = _RULES[c]
    value = f"CASE WHEN {_present(c)} AND regexp_full_match({_trim(c)}, '{pattern}') THEN TRY_CAST({_trim(c)} AS {target}) END"
    if c == "rating_score":
        value = f"CASE WHEN ({value}) BETWEEN 0 AND 10 THEN ({value}) END"
    return value


def _typed_select() -> str:
    cols = []
    for c in FILM_COLUMNS:
        cols.append(f"{_typed(c)} AS {c}" if c in _RULES else f"CASE WHEN {_present(c)} THEN {c} END AS {c}")
    return ", ".join(cols)


CRAWL_TYPED_LOAD_SQL = f"SELECT line_id, batch_id, crawled_at, {_typed_select()} FROM film_crawl_rows"


def _invalid(c: str) -> str:
    return f"({_present(c)} AND ({_typed(c)}) IS NULL)"


CRAWL_QUARANTINE_SQL = f"""
WITH b AS (
  SELECT line_id, batch_id,
         list_filter([{', '.join(
             (f"CASE WHEN NOT {_present(c)} OR {_invalid(c)} THEN '{c}' END" if c == 'movie_id'
              else f"CASE WHEN {_invalid(c)} THEN '{c}' END") for c in FILM_COLUMNS if c in _RULES)}],
                     lambda x: x IS NOT NULL) AS bad_columns
  FROM film_crawl_rows
)
SELECT * FROM b WHERE len(bad_columns) > 0
"""

CRAWL_MERGE_VALID_SQL = f"""
WITH typed AS ({CRAWL_TYPED_LOAD_SQL}),
bad AS ({CRAWL_QUARANTINE_SQL}),
latest AS (
  SELECT * FROM typed WHERE movie_id IS NOT NULL AND line_id NOT IN (SELECT line_id FROM bad)
  QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY crawled_at DESC, line_id DESC) = 1
)
SELECT {', '.join(FILM_COLUMNS)} FROM films WHERE movie_id NOT IN (SELECT movie_id FROM latest)
UNION ALL
SELECT {', '.join(FILM_COLUMNS)} FROM latest
"""

CRAWL_SCORE_CHANGES_SQL = f"""
WITH typed AS ({CRAWL_TYPED_LOAD_SQL}),
paired AS (
  SELECT batch_id, rating_score,
         lag(rating_score) OVER (PARTITION BY movie_id ORDER BY crawled_at, line_id) AS prev
  FROM typed WHERE movie_id IS NOT NULL AND rating_score IS NOT NULL
)
SELECT batch_id, count(*) AS recrawled,
       count(*) FILTER (WHERE rating_score <> prev) AS score_changed,
       CAST(sum(CAST(round((rating_score - prev) * 1000000) AS HUGEINT)) AS DOUBLE)
         / CAST(count(*) * 1000000 AS DOUBLE) AS mean_change,
       CAST(max(abs(CAST(rating_score AS DECIMAL(18, 6)) - CAST(prev AS DECIMAL(18, 6)))) AS DOUBLE)
         AS max_abs_change
FROM paired WHERE prev IS NOT NULL GROUP BY batch_id
"""

CRAWL_BATCH_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT batch_id, '{c}' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE NOT {_present(c)}) AS missing_count,
       {f"count(*) FILTER (WHERE {_invalid(c)})" if c in _RULES else "CAST(0 AS BIGINT)"} AS invalid_count
FROM film_crawl_rows GROUP BY batch_id""" for c in FILM_COLUMNS)

CRAWL_MERGE_LATEST_SQL = f"""
WITH typed AS ({CRAWL_TYPED_LOAD_SQL}),
latest AS (
  SELECT * FROM typed WHERE movie_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY crawled_at DESC, line_id DESC) = 1
)
SELECT {', '.join(FILM_COLUMNS)} FROM films WHERE movie_id NOT IN (SELECT movie_id FROM latest)
UNION ALL
SELECT {', '.join(FILM_COLUMNS)} FROM latest
"""

FILM_SCORE_HISTORY_SQL = f"""
WITH typed AS ({CRAWL_TYPED_LOAD_SQL}),
scored AS (
  SELECT movie_id, crawled_at, rating_score FROM typed WHERE movie_id IS NOT NULL AND rating_score IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY movie_id, crawled_at ORDER BY line_id DESC) = 1
), marked AS (
  SELECT *, coalesce(lag(rating_score) OVER (PARTITION BY movie_id ORDER BY crawled_at) <> rating_score, true) AS starts FROM scored
), numbered AS (
  SELECT *, sum(CAST(starts AS INTEGER)) OVER (PARTITION BY movie_id ORDER BY crawled_at) AS period FROM marked
), periods AS (
  SELECT movie_id, any_value(rating_score) AS rating_score, min(crawled_at) AS valid_from, count(*) AS crawls
  FROM numbered GROUP BY movie_id, period
)
SELECT movie_id, rating_score, valid_from, lead(valid_from) OVER (PARTITION BY movie_id ORDER BY valid_from) AS valid_to, crawls
FROM periods
"""

CATALOG_CHANGES_SQL = f"""
WITH typed AS ({CRAWL_TYPED_LOAD_SQL}),
latest AS (
  SELECT * FROM typed WHERE movie_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY crawled_at DESC, line_id DESC) = 1
), compared AS (
  SELECT n.movie_id, count(o.movie_id) = 0 AS new,
         list_filter([{', '.join(
             f"CASE WHEN NOT coalesce(bool_or(o.movie_id IS NOT NULL AND n.{c} IS NOT DISTINCT FROM "
             + (f"CASE WHEN isnan(o.{c}) THEN NULL ELSE o.{c} END" if c == "rating_score" else f"o.{c}") + f"), false) THEN '{c}' END"
             for c in FILM_COLUMNS if c != "movie_id")}], lambda x: x IS NOT NULL) AS changed_columns
  FROM latest n LEFT JOIN films o ON o.movie_id = n.movie_id GROUP BY n.movie_id
)
SELECT movie_id, CASE WHEN new THEN 'new' ELSE 'changed' END AS change, changed_columns FROM compared WHERE len(changed_columns) > 0
"""
