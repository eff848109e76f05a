"""Result folders in which every run of a job replaces the results of the run before.

A run writes its tables to a folder of its own, ``<out_dir>/<run>/<table>``, and then announces
itself in ``<out_dir>/complete``. Readers take the newest announced run. So they never see a
half-written or mixed set, a job may read the results that it is about to replace, and nothing in
``out_dir`` is ever deleted: old runs stay until their owner removes them.
"""

from __future__ import annotations

import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinestat.sources.tables import read_if_present


def new_run(out_dir: str) -> str:
    """Folder for the tables of one run; later runs sort after earlier ones."""
    return f"{out_dir.rstrip('/')}/run-{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def announce(run: str, summary: DataFrame) -> DataFrame:
    """Make ``run`` the current one; ``summary`` describes its tables and is returned as written."""
    out_dir, name = run.rsplit("/", 1)
    path = f"{out_dir}/complete/run={name}"
    summary.write.parquet(path)
    return summary.sparkSession.read.parquet(path)


def current_run(spark: SparkSession, out_dir: str) -> str | None:
    """Folder of the newest complete run, or None before the first."""
    out_dir = out_dir.rstrip("/")
    complete = read_if_present(spark, f"{out_dir}/complete")
    name = None if complete is None else complete.agg(F.max("run")).first()[0]
    return None if name is None else f"{out_dir}/{name}"
