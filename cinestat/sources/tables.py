"""Typed readers for the tables the jobs consume.

Each reader takes the folder that holds the tables and reads
``<folder>/<name>.parquet`` with an explicit schema, so no inference pass runs
and a file with drifted types fails loudly instead of silently.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType, DoubleType, IntegerType, LongType, StringType, StructField,
    StructType, TimestampNTZType,
)

from cinestat.sources.csvfiles import read_csv

FILMS_SCHEMA = StructType([
    StructField("movie_id", LongType()),
    StructField("title", StringType()),
    StructField("year", IntegerType()),
    StructField("rating_score", DoubleType()),
    StructField("rating_count", LongType()),
    StructField("genres", StringType()),
    StructField("summary", StringType()),
    StructField("directors", StringType()),
    StructField("actors", StringType()),
    StructField("regions", StringType()),
    StructField("duration_min", IntegerType()),
])
FILM_COLUMNS = [f.name for f in FILMS_SCHEMA.fields]
NUMERIC_FIELDS = ["movie_id", "year", "rating_score", "rating_count", "duration_min"]

CRAWL_SCHEMA = StructType(
    [StructField("line_id", LongType()), StructField("batch_id", LongType()),
     StructField("crawled_at", TimestampNTZType())]
    + [StructField(name, StringType()) for name in FILM_COLUMNS]
)

VISITS_SCHEMA = StructType([
    StructField("visit_id", LongType()),
    StructField("ts", TimestampNTZType()),
    StructField("received_at", TimestampNTZType()),
    StructField("client", StringType()),
    StructField("method", StringType()),
    StructField("path", StringType()),
    StructField("status", IntegerType()),
    StructField("store_ok", BooleanType()),
    StructField("latency_ms", DoubleType()),
    StructField("pod", StringType()),
    StructField("user_agent", StringType()),
])
VISIT_COLUMNS = [f.name for f in VISITS_SCHEMA.fields]

POD_EVENTS_SCHEMA = StructType([
    StructField("event_id", LongType()),
    StructField("ts", TimestampNTZType()),
    StructField("pod", StringType()),
    StructField("event", StringType()),
    StructField("reason", StringType()),
    StructField("exit_code", IntegerType()),
])

FILMS = "films"
CRAWL_ROWS = "film_crawl_rows"
VISITS = "visits"
POD_EVENTS = "pod_events"

SCHEMAS = {FILMS: FILMS_SCHEMA, CRAWL_ROWS: CRAWL_SCHEMA, VISITS: VISITS_SCHEMA, POD_EVENTS: POD_EVENTS_SCHEMA}


def table_path(tables_dir: str, name: str) -> str:
    """Location of a table in a tables folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table of the folder, read with its explicit schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_if_present(spark: SparkSession, path: str, base: str | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing was written there yet. Other errors are raised.

    ``base`` names the table's folder if ``path`` is a pattern for some of its partitions.
    """
    reader = spark.read if base is None else spark.read.option("basePath", base)
    try:
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def written(table: DataFrame, path: str) -> DataFrame:
    """The table written to a new folder and read back.

    Later steps then know its size when they are planned, and a lost executor does not cost the work
    behind it again.
    """
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def read_films(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The film catalogue: one record per crawled film page.

    ``tables_dir`` may also name a catalogue CSV, ending in ``.csv``. Its empty text fields are NULL.
    """
    if tables_dir.endswith(".csv"):
        films = read_csv(spark, tables_dir, FILMS_SCHEMA)
        return films.select(*[F.nullif(F.col(f.name), F.lit("")).alias(f.name) if f.dataType == StringType() else f.name
                              for f in FILMS_SCHEMA.fields])
    return read_table(spark, tables_dir, FILMS)


def read_crawl_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw crawl drops, every catalogue field as text."""
    return read_table(spark, tables_dir, CRAWL_ROWS)


def read_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The request log of the visit-counter service."""
    return read_table(spark, tables_dir, VISITS)


def read_pod_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Starts and stops of the pods that serve the visit counter."""
    return read_table(spark, tables_dir, POD_EVENTS)
