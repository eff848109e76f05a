"""A training corpus from raw documents, in stages that each read what the one before has kept.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame. ``docs`` has the columns of the
``documents`` table, and so has every result but the last, which adds the token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinestat.llm import bpe, decontaminate, dedup, queries, secrets, toxicity
from cinestat.llm.training import labelled
from cinestat.session import new_work_dir
from cinestat.sources.tables import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are unlikely to be toxic, by a model learnt from the labelled ones."""
    model = toxicity.fit(labelled(docs, spark.read.parquet(table_path(tables_dir, "labels")), "toxic"))
    return toxicity.keep_harmless(docs, model)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies, which share at least 80 percent of their word runs."""
    return dedup.keep_one_each(docs, percent=80)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages of benchmark items; those that are mostly such passages go."""
    return decontaminate.remove_overlap(docs, spark.read.parquet(table_path(tables_dir, "benchmark")))


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with credentials replaced by a placeholder."""
    return secrets.redact(docs, secrets.fit(secrets.published_formats(spark)))


def encode_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with their token ids, ready for training."""
    return bpe.encode(docs, queries.ranks())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_copies),
    ("benchmark passages", cut_benchmark_passages),
    ("secrets", redact_secrets),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table. Each writes a table in the shared work folder that the next one reads."""
    work = new_work_dir(spark, "corpus")
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{work}/{i}")
        docs = spark.read.parquet(f"{work}/{i}")
    return docs
