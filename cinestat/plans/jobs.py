"""The batch jobs of the catalogue: cleaning, analysis, and both combined.

Each job writes its result tables as Parquet and describes them in one row per table with its row
count. Running a job again with the same output folder replaces its results (see
``cinestat.sources.runs``); ``result_table`` reads a current one.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinestat.operators import cleaning, profiling
from cinestat.operators.crawl import type_crawl_rows
from cinestat.plans import catalog as _catalog_sql
from cinestat.plans import crawl as _crawl_sql
from cinestat.plans.catalog import analysis_results
from cinestat.plans.crawl import merge_crawl_into_catalogue
from cinestat.session import new_work_dir
from cinestat.sources.runs import announce, current_run, new_run
from cinestat.sources.tables import FILMS_SCHEMA, NUMERIC_FIELDS, read_crawl_rows, read_films


def write_results(spark: SparkSession, results: dict[str, DataFrame], run: str, parallel: int = 4) -> DataFrame:
    """Write each result to ``<run>/<name>`` and announce the run; rows per written table.

    The results are independent, so up to ``parallel`` writes are submitted at
    once from separate threads; Spark schedules their tasks side by side, which
    keeps executors busy while any one small job waits on its final stage.
    """
    def write(item: tuple[str, DataFrame]) -> None:
        name, df = item
        df.write.parquet(f"{run}/{name}")

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        list(pool.map(write, results.items()))
    counts = [spark.read.parquet(f"{run}/{name}").agg(F.count(F.lit(1)).alias("rows_written"))
              .select(F.lit(name).alias("result"), "rows_written") for name in results]
    return announce(run, reduce(DataFrame.unionByName, counts))


def result_table(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """The table ``name`` of the newest complete run in ``out_dir``."""
    run = current_run(spark, out_dir)
    if run is None:
        raise FileNotFoundError(f"no job has completed in {out_dir}")
    return spark.read.parquet(f"{run}/{name}")


def _clean_and_profile(films: DataFrame, run: str) -> tuple[DataFrame, dict[str, DataFrame]]:
    """The cleaned catalogue, written once and read back, and the results that describe the cleaning."""
    cleaning.clean(films).write.parquet(f"{run}/films_clean")
    cleaned = films.sparkSession.read.schema(FILMS_SCHEMA).parquet(f"{run}/films_clean")
    return cleaned, {
        "missing_profile": profiling.missing_profile(films),
        "clean_audit": cleaning.clean_audit(films),
        "numeric_summary": profiling.numeric_summary(cleaned, NUMERIC_FIELDS),
    }


def cleaning_job(films: DataFrame, out_dir: str) -> DataFrame:
    """Profile the raw catalogue, clean it, audit and summarise, write everything.

    Writes ``missing_profile``, ``clean_audit``, ``numeric_summary`` and the
    cleaned catalogue ``films_clean``; returns the cleaned catalogue as written.
    """
    run = new_run(out_dir)
    cleaned, described = _clean_and_profile(films, run)
    write_results(films.sparkSession, described, run)
    return cleaned


def analysis_job(cleaned: DataFrame, out_dir: str) -> DataFrame:
    """Compute and write Q1 to Q4 of a cleaned catalogue; rows per result."""
    return write_results(cleaned.sparkSession, analysis_results(cleaned), new_run(out_dir))


def combined_job(films: DataFrame, out_dir: str) -> DataFrame:
    """Profile, clean, audit and summarise, then Q1 to Q4 from the cleaned rows.

    The cleaned rows are written once and every later result reads that table,
    so cleaning (and its modal-year pass) runs a single time and lineage is cut.
    """
    run = new_run(out_dir)
    cleaned, described = _clean_and_profile(films, run)
    return write_results(films.sparkSession, described | analysis_results(cleaned), run)


def clean_films(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """The cleaning job on the catalogue; returns the cleaned rows it wrote."""
    return cleaning_job(read_films(spark, tables_dir), work_dir or new_work_dir(spark, "clean"))


def _analyse(films: DataFrame, work: str) -> DataFrame:
    return analysis_job(cleaning_job(films, f"{work}/cleaning"), f"{work}/analysis")


def analysis_report(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Cleaning job, then the analysis job on the cleaned table it wrote."""
    return _analyse(read_films(spark, tables_dir), work_dir or new_work_dir(spark, "analysis"))


def analysis_rows(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """The analysis report, with the rows of its four results in one table and their places in each.

    A row's place is its place in the written files. The results hold a few rows per tag and year.
    """
    work = work_dir or new_work_dir(spark, "analysis")
    _analyse(read_films(spark, tables_dir), work)
    shared = {"tag": "string", "title": "string", "year": "int", "movie_count": "bigint", "score": "double"}
    called = {"genre_list": "tag", "genre_single": "tag", "avg_rating": "score", "rating_score": "score"}

    def rows(name: str) -> DataFrame:
        table = result_table(spark, f"{work}/analysis", name)
        found = {called.get(c, c): c for c in table.columns}
        return table.select(F.lit(name).alias("result"), "_metadata.file_name", "_metadata.row_index",
                            *[(F.col(found[c]) if c in found else F.lit(None)).cast(kind).alias(c) for c, kind in shared.items()])

    place = F.row_number().over(Window.partitionBy("result").orderBy("file_name", "row_index"))
    names = ["tag_stats", "top_rated", "year_trend", "top_per_tag"]
    return reduce(DataFrame.unionByName, map(rows, names)).select("result", place.alias("row_no"), *shared)


def report_refresh(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """The analysis report before and after the crawl drops are merged in, as changes of each tag's figures."""
    work = work_dir or new_work_dir(spark, "refresh")
    films = read_films(spark, tables_dir)
    _analyse(films, work)
    old = result_table(spark, f"{work}/analysis", "tag_stats").toDF("genre_list", "old_count", "old_avg")
    typed = type_crawl_rows(read_crawl_rows(spark, tables_dir))
    _analyse(merge_crawl_into_catalogue(films, typed, f"{work}/catalogue"), work)
    new = result_table(spark, f"{work}/analysis", "tag_stats").toDF("genre_list", "new_count", "new_avg")
    return old.join(new, "genre_list", "full").select(
        "genre_list", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("old_count", "new_count")], "old_avg", "new_avg")


def catalog_report(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """The combined job: seven result tables from the raw catalogue."""
    return combined_job(read_films(spark, tables_dir), work_dir or new_work_dir(spark, "report"))


# Expected results as SQL (DuckDB dialect) ------------------------------------------------------

CLEAN_FILMS_SQL = _catalog_sql._CLEANED + "\nSELECT * FROM cleaned"


def _counts_sql(parts: dict[str, str]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS result, (SELECT count(*) FROM ({sql.strip()})) AS rows_written"
        for name, sql in parts.items())


ANALYSIS_REPORT_SQL = _counts_sql({
    "tag_stats": _catalog_sql.TAG_STATS_SQL,
    "top_rated": _catalog_sql.TOP_RATED_SQL,
    "year_trend": _catalog_sql.YEAR_TREND_SQL,
    "top_per_tag": _catalog_sql.TOP_PER_TAG_SQL,
})

CATALOG_REPORT_SQL = _counts_sql({
    "missing_profile": _catalog_sql.MISSING_PROFILE_SQL,
    "clean_audit": _catalog_sql.CLEAN_AUDIT_SQL,
    "numeric_summary": _catalog_sql.NUMERIC_SUMMARY_SQL,
    "tag_stats": _catalog_sql.TAG_STATS_SQL,
    "top_rated": _catalog_sql.TOP_RATED_SQL,
    "year_trend": _catalog_sql.YEAR_TREND_SQL,
    "top_per_tag": _catalog_sql.TOP_PER_TAG_SQL,
})

ANALYSIS_ROWS_SQL = f"""
SELECT 'tag_stats' AS result, CAST(row_number() OVER (ORDER BY movie_count DESC, genre_list) AS INTEGER) AS row_no, genre_list AS tag,
       CAST(NULL AS VARCHAR) AS title, CAST(NULL AS INTEGER) AS year, movie_count, avg_rating AS score FROM ({_catalog_sql.TAG_STATS_SQL})
UNION ALL SELECT 'top_rated', row_number() OVER (), NULL, title, year, NULL, rating_score FROM ({_catalog_sql.TOP_RATED_SQL})
UNION ALL SELECT 'year_trend', row_number() OVER (ORDER BY year), NULL, NULL, year, movie_count, avg_rating FROM ({_catalog_sql.YEAR_TREND_SQL})
UNION ALL SELECT 'top_per_tag', row_number() OVER (ORDER BY genre_single, rank_in_genre), genre_single, title, year, NULL, rating_score
FROM ({_catalog_sql.TOP_PER_TAG_SQL})
"""

REPORT_REFRESH_SQL = f"""
WITH merged AS ({_crawl_sql.CRAWL_MERGE_LATEST_SQL}),
old AS ({_catalog_sql.TAG_STATS_SQL}), new AS ({_catalog_sql.TAG_STATS_SQL.replace("SELECT * FROM films", "SELECT * FROM merged")})
SELECT genre_list, coalesce(old.movie_count, 0) AS old_count, coalesce(new.movie_count, 0) AS new_count,
       old.avg_rating AS old_avg, new.avg_rating AS new_avg
FROM old FULL JOIN new USING (genre_list)
"""
