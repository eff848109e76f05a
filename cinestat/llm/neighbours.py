"""Nearest neighbours of a set of query vectors by shifted space-filling curves.

Each of several curves projects all vectors to a few dimensions at random, shifts them and gives each
its place on a Hilbert curve. Spark range-partitions the rows by place, so that each query meets its
neighbours in key order. The windows of all curves merge, and true distances rank what they hold.

In many dimensions windows miss neighbours, at a rate that depends on the data. But the distance of the
k-th one found bounds how far away a better one can be. So a second pass goes over all rows in the
order of the first curve, in runs whose centre and radius are known, and compares a query only with
runs that reach into its bound. That makes the result exact. Where vectors form clusters it skips
most runs; where they do not, it compares the queries with all rows. Blocks of queries and slices of
rows meet in tasks, so no side passes through the driver.

Vectors that are null, zero, of another length than most, or hold null or non-finite values take no part.
Of rows that repeat an id, the one with the smallest vector counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CURVES, DIMENSIONS, BITS = 4, 8, 6
#: Rows on either side of a query in each curve's order.
WINDOW = 200
#: The second pass compares blocks of queries with slices of the rows, in runs.
QUERY_BLOCK, SLICE, RUN = 4096, 4096, 512
#: Vectors from which the curves take their centre and scale.
SAMPLE = 2000

_FOUND = "query_id long, vec_id long, score double"


def hilbert_keys(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Place on the Hilbert curve of each row of non-negative integers below 2**bits."""
    x = points.astype(np.int64).T.copy()
    for bit in range(bits - 1, 0, -1):  # undo the rotations of each level
        low = (1 << bit) - 1
        for axis in x:
            high = axis >> bit & 1 == 1
            swapped = np.where(high, 0, (x[0] ^ axis) & low)
            x[0] ^= np.where(high, low, swapped)
            if axis is not x[0]:
                axis ^= swapped
    x[1:] = np.bitwise_xor.accumulate(x, axis=0)[1:]  # Gray code
    turned = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        turned ^= np.where(x[-1] >> bit & 1 == 1, (1 << bit) - 1, 0)
    x ^= turned
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            key = key << 1 | axis >> bit & 1
    return key


def _vectors(rows: pa.RecordBatch | pa.Table, name: str = "vector") -> np.ndarray:
    return np.asarray(pc.list_flatten(rows.column(name))).reshape(rows.num_rows, -1).astype(np.float64)


def _best(query: int, own: np.ndarray, ids: np.ndarray, rows: np.ndarray, k: int) -> list[tuple[int, int, float]]:
    """The query's k nearest of some rows, itself left out, by exact distance and then id."""
    others = ids != query
    scores = np.sqrt(((rows[others] - own) ** 2).sum(axis=1))
    order = np.lexsort([ids[others], scores])[:k]
    return [(query, i, s) for i, s in zip(ids[others][order].tolist(), scores[order].tolist())]


def _batch(found: list[tuple[int, int, float]]) -> pa.RecordBatch:
    query, vec, score = zip(*found) if found else ([], [], [])
    return pa.RecordBatch.from_arrays([pa.array(query, pa.int64()), pa.array(vec, pa.int64()), pa.array(score, pa.float64())], names=["query_id", "vec_id", "score"])


def _window_search(k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, rows = np.zeros(0, np.int64), None
        for batch in batches:
            new = _vectors(batch)
            start = len(ids)
            ids = np.concatenate([ids, batch.column("vec_id").to_numpy()])
            rows = new if rows is None else np.concatenate([rows, new])
            found = []
            for i in np.flatnonzero(batch.column("is_query").to_numpy(zero_copy_only=False)) + start:
                near = slice(max(0, i - WINDOW), i + WINDOW + 1)
                found += _best(int(ids[i]), rows[i], ids[near], rows[near], k)
            yield _batch(found)
            ids, rows = ids[-WINDOW:], rows[-WINDOW:]

    return search


def _placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds each row's place in the order of the table's partitions."""
    at = TaskContext.get().partitionId() << 32
    for batch in batches:
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.arange(at, at + batch.num_rows))], names=[*batch.schema.names, "place"])
        at += batch.num_rows


def _run_search(k: int):
    def search(part: pa.Table, wanted: pa.Table) -> pa.Table:
        found = []
        if part.num_rows and wanted.num_rows:
            part = part.sort_by("place")
            all_ids, all_rows = part.column("vec_id").to_numpy(), _vectors(part)
            queries, own, reach = wanted.column("query_id").to_numpy(), _vectors(wanted, "query"), wanted.column("reach").to_numpy()
            square = (own**2).sum(axis=1)
            for at in range(0, len(all_ids), RUN):
                ids, rows = all_ids[at : at + RUN], all_rows[at : at + RUN]
                centre = rows.mean(axis=0)
                radius = np.sqrt(((rows - centre) ** 2).sum(axis=1).max())
                near = np.flatnonzero(np.sqrt(((own - centre) ** 2).sum(axis=1)) <= (reach + radius) * (1 + 1e-9))
                squared = square[near, None] + (rows**2).sum(axis=1) - 2 * own[near] @ rows.T
                slack = 1e-9 * (1 + square[near])  # this form of the distance is rounded; _best has the exact one
                hits = squared <= (reach[near] ** 2 + slack)[:, None]
                for j in np.flatnonzero(hits.any(axis=1)):
                    found += _best(int(queries[near[j]]), own[near[j]], ids[hits[j]], rows[hits[j]], k)
        return pa.Table.from_batches([_batch(found)])

    return search


def _top(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def nearest(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """The k nearest vectors of each query among all others (vec_id, vector).

    Returns query_id, rank from 1, vec_id and score (the Euclidean distance); ties go to the smaller vec_id.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<double>"), F.coalesce(is_query, F.lit(False)).alias("is_query"))
    usable = "vec_id IS NOT NULL AND vector IS NOT NULL AND NOT exists(vector, x -> x IS NULL OR isnan(x) OR abs(x) = double('Infinity')) AND exists(vector, x -> x <> 0)"
    rows = rows.where(usable).groupBy("vec_id").agg(F.min(F.struct("vector", "is_query")).alias("row")).select("vec_id", "row.*").checkpoint()
    length = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if length is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.where(F.size("vector") == length.n)
    sample = np.array([r.vector for r in rows.orderBy(F.xxhash64("vec_id")).limit(SAMPLE).select("vector").collect()])
    random = np.random.default_rng(1)
    turns = [random.normal(size=(length.n, DIMENSIONS)) for _ in range(CURVES)]
    frames = [((sample @ t).mean(axis=0), (sample @ t).std(axis=0) + 1e-12, random.uniform(-0.5, 0.5, DIMENSIONS)) for t in turns]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = []
            for turn, (mean, scale, shift) in zip(turns, frames):
                cells = ((_vectors(batch) @ turn - mean) / scale + shift + 4) / 8 * (1 << BITS)
                keys.append(pa.array(hilbert_keys(np.clip(cells, 0, (1 << BITS) - 1))))
            yield pa.RecordBatch.from_arrays([*batch.columns, *keys], names=[*batch.schema.names, *(f"key{i}" for i in range(CURVES))])

    keyed = rows.mapInArrow(place, "vec_id long, vector array<double>, is_query boolean, " + ", ".join(f"key{i} long" for i in range(CURVES)))
    ordered = keyed.repartitionByRange("key0", "vec_id").sortWithinPartitions("key0", "vec_id").checkpoint()
    windows = ordered.mapInArrow(_window_search(k), _FOUND)
    for i in range(1, CURVES):
        curve = ordered.select("vec_id", "vector", "is_query", f"key{i}").repartitionByRange(f"key{i}", "vec_id").sortWithinPartitions(f"key{i}", "vec_id")
        windows = windows.union(curve.mapInArrow(_window_search(k), _FOUND))
    bounds = _top(windows.distinct(), k).where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("reach"))
    queries = ordered.where("is_query").select("vec_id", F.col("vector").alias("query")).join(bounds, "vec_id", "left").select(
        F.col("vec_id").alias("query_id"), "query", F.coalesce("reach", F.lit(float("inf"))).alias("reach")).checkpoint()

    blocks = -(-queries.count() // QUERY_BLOCK) or 1
    placed = ordered.select("vec_id", "vector").mapInArrow(_placed, "vec_id long, vector array<double>, place long")
    placed = placed.withColumn("slice", F.expr(f"place DIV {SLICE}")).checkpoint()
    slices = placed.agg(F.collect_set("slice")).scalar()  # one number for each few thousand rows
    rows = placed.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))).groupBy("block", "slice")
    wanted = queries.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks))).withColumn("slice", F.explode(slices)).groupBy("block", "slice")
    found = rows.cogroup(wanted).applyInArrow(_run_search(k), _FOUND)
    return _top(found, k).select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")
