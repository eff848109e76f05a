"""CSV round trips of the catalogue and of query results.

Each job writes CSV under a fresh folder of the session's checkpoint root and
reads it back, so the result shows what a downstream reader of the files gets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinestat.operators import cleaning, words
from cinestat.plans import catalog as _catalog_sql
from cinestat.plans.catalog import tag_stats
from cinestat.session import new_work_dir
from cinestat.sources.csvfiles import read_csv, write_csv
from cinestat.sources.tables import FILMS_SCHEMA, read_films

REPORT_SCHEMA = "genre_list string, movie_count bigint, avg_rating double"
TOP_WORDS_SCHEMA = "word string, word_count bigint"


def csv_typed_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalogue written as quoted multi-line CSV and read back with its types."""
    path = f"{new_work_dir(spark, 'films-csv')}/films"
    write_csv(read_films(spark, tables_dir), path)
    return read_csv(spark, path, FILMS_SCHEMA)


def csv_string_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The catalogue CSV read one physical line per record, every field as text.

    This is how a line-based reader sees a file with multi-line summaries:
    continuation lines become records of their own with shifted fields.
    """
    path = f"{new_work_dir(spark, 'films-csv')}/films"
    write_csv(read_films(spark, tables_dir), path)
    return read_csv(spark, path, None, multiline=False)


def csv_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned catalogue written as CSV and read back with the catalogue schema."""
    path = f"{new_work_dir(spark, 'cleaned-csv')}/films"
    write_csv(cleaning.clean(read_films(spark, tables_dir)), path)
    return read_csv(spark, path, FILMS_SCHEMA)


def report_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Q1 persisted as header CSV and read back unchanged (the empty tag stays '')."""
    path = f"{new_work_dir(spark, 'report-csv')}/tag_stats"
    write_csv(tag_stats(spark, tables_dir), path)
    return read_csv(spark, path, REPORT_SCHEMA)


def word_count_job(spark: SparkSession, films_csv: str, out_path: str, n: int = 10) -> DataFrame:
    """Read the catalogue CSV as multi-line records, count summary tokens, write the top ``n``."""
    films = read_csv(spark, films_csv, FILMS_SCHEMA)
    write_csv(words.top_words(films, "summary", n), out_path)
    return read_csv(spark, out_path, TOP_WORDS_SCHEMA)


def summary_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The word-count job end to end: catalogue to CSV, tokens counted, top ten written."""
    work = new_work_dir(spark, "word-count")
    write_csv(read_films(spark, tables_dir), f"{work}/films")
    return word_count_job(spark, f"{work}/films", f"{work}/top_words")


# Expected results as SQL (DuckDB dialect): what the read-back rows must equal ----------------

CSV_TYPED_SCAN_SQL = "SELECT * FROM films"

CSV_ROUNDTRIP_SQL = _catalog_sql._CLEANED + "\nSELECT * FROM cleaned"
