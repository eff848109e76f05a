"""Samples that no single task has to gather."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_RANGE = 1 << 40


def hash_sample(rows: DataFrame, most: int, *by: Column | str) -> DataFrame:
    """All rows if there are at most ``most``, otherwise close to that many, picked by a hash of ``by``.

    Rows are counted first. Then each one is kept if its hash lies below a bound, where it is, without a
    sort or a shuffle. Equal values of ``by`` stay or go together, and a rerun picks the same rows.
    """
    n = rows.count()
    return rows if n <= most else rows.where(F.pmod(F.xxhash64(*by), F.lit(_RANGE)) < int(_RANGE * most / n))
