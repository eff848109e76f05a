"""Keys for tables whose own ids can be missing or repeat."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinestat.session import new_work_dir


def free_name(table: DataFrame, name: str) -> str:
    """``name``, with underscores added until the table has no such column."""
    taken = {column.lower() for column in table.columns}
    while name.lower() in taken:
        name += "_"
    return name


def with_row_keys(table: DataFrame) -> tuple[DataFrame, str]:
    """The table with a key for each row, and the key's name.

    It is written to the shared work folder and read back, so a lost executor can't number rows anew.
    """
    key, work = free_name(table, "row_key"), new_work_dir(table.sparkSession, "keyed-rows")
    table.withColumn(key, F.monotonically_increasing_id()).write.parquet(work)
    return table.sparkSession.read.parquet(work), key
