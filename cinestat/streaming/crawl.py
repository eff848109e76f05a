"""Streaming jobs over crawl drops: running tag statistics, token counts, cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, DoubleType

from cinestat.functions.missing import null_if_token
from cinestat.functions.stats import rounded_mean
from cinestat.functions.text import split_on, tokens
from cinestat.operators import crawl as crawl_ops
from cinestat.operators.cleaning import UNKNOWN_GENRE
from cinestat.sources.tables import FILM_COLUMNS
from cinestat.streaming.runtime import BatchTables, UpdateLog, run_available

TAG_STATS_SCHEMA = StructType([StructField("genre_list", StringType()), StructField("movie_count", LongType()),
                               StructField("avg_rating", DoubleType())])
WORD_SCHEMA = StructType([StructField("word", StringType()), StructField("word_count", LongType())])


def running_tag_stats(drops: DataFrame, out: str, checkpoint: str) -> UpdateLog:
    """Per genre tag of scored crawl rows: occurrences and rounded mean score, kept current."""
    typed = crawl_ops.type_crawl_rows(drops).filter(F.col("rating_score").isNotNull())
    tagged = typed.select(F.explode(split_on(F.coalesce("genres", F.lit(UNKNOWN_GENRE)), "/")).alias("genre_list"),
                          "rating_score")
    stats = tagged.groupBy("genre_list").agg(F.count(F.lit(1)).alias("movie_count"),
                                             rounded_mean("rating_score").alias("avg_rating"))
    log = UpdateLog(f"{out}/tag_stats", ["genre_list"], TAG_STATS_SCHEMA)
    run_available(stats, checkpoint, "update", sink=log)
    return log


def running_word_counts(drops: DataFrame, out: str, checkpoint: str) -> UpdateLog:
    """Running frequency of summary tokens; missing-value tokens give no words."""
    words = drops.select(F.explode(tokens(null_if_token("summary"))).alias("word"))
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("word_count"))
    log = UpdateLog(f"{out}/word_counts", ["word"], WORD_SCHEMA)
    run_available(counts, checkpoint, "update", sink=log)
    return log


def _route_clean(batch: DataFrame) -> dict[str, DataFrame]:
    checked = crawl_ops.field_checks(batch)
    typed = crawl_ops.typed_rows(checked, [crawl_ops.bad_columns(checked).alias("bad_columns")])
    keep = F.col("movie_id").isNotNull() & F.col("rating_score").isNotNull()
    kept = (typed.filter(keep).withColumn("genres", F.coalesce("genres", F.lit(UNKNOWN_GENRE)))
            .select("line_id", *FILM_COLUMNS))
    dropped = typed.filter(~keep).select("line_id", "batch_id", "crawled_at", "bad_columns")
    return {"clean": kept, "quarantine": dropped}


def clean_drops(drops: DataFrame, out: str, checkpoint: str) -> BatchTables:
    """Type each arriving drop, append kept rows to the cleaned table and the rest to quarantine.

    Kept rows have a movie_id and a score; missing genres become the unknown
    label; years are not filled, since a mode over a growing table would change
    rows already written.
    """
    sink = BatchTables(out, _route_clean)
    run_available(drops, checkpoint, "append", sink=sink)
    return sink
