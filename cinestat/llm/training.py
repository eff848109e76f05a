"""Labelled training rows for the models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinestat.operators.sampling import hash_sample

#: Models are fitted on about this many labelled documents at most.
MAX_TRAINING_DOCS = 20_000


def fold(column: str, folds: int) -> Column:
    """A stable fold from 0 to ``folds`` - 1: the CRC-32 of the value's text, modulo ``folds``."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % folds


def labelled(docs: DataFrame, labels: DataFrame, label: str, most: int = MAX_TRAINING_DOCS) -> DataFrame:
    """Text and 0/1 label of about ``most`` labelled documents at most, picked by a hash of their id.

    Rows without an id or label are no training rows. An id labelled twice counts with its larger label.
    """
    rows = labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1))
    rows = rows.groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
    # Ids and labels of close to ``most`` documents, so this side always fits into memory.
    return docs.select("doc_id", "text").join(F.broadcast(hash_sample(rows, most, "doc_id")), "doc_id").select("text", "label")
