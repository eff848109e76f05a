"""Hard negatives for contrastive training, from exact scores of all rows by table look-ups.

A row's score for an anchor is the inner product of their whole-number vectors. It is computed
without multiplying, by the method of the Four Russians:

1. Components become whole numbers, ``floor(scale * x)``. Bit b of eight neighbouring components
   makes one byte, so a candidate is a few bytes for each bit plane. Candidates are packed once.
2. For each anchor and each eight dimensions, a table holds the sums of all 256 subsets of the
   anchor's components.
3. A candidate's bytes index these tables. Sums of one plane are added, and planes are joined by
   doubling, highest first; that one holds the signs and counts as negative.

Anchors and candidates meet in blocks of bounded size. Each block pair keeps a few rows for each
anchor, so neither the driver nor a task ever holds one side whole. The work is the number of
anchors times the number of rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinestat.session import checkpoint_root

ANCHORS_PER_BLOCK, ROWS_PER_SLICE = 1024, 4096
#: Anchors whose tables are used together; eight dimensions of them fit into a processor's cache.
_TOGETHER = 64


def whole_numbers(vectors: pa.Array, scale: int, dims: int) -> np.ndarray:
    """floor(scale * x) of each component, one row for each vector, filled up with zeros."""
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    found = np.zeros((len(vectors), dims), np.int64)
    found[np.arange(dims) < sizes[:, None]] = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    return found


def bit_planes(values: np.ndarray, bits: int) -> np.ndarray:
    """Bytes of each row's bit planes, lowest bit first: an array of rows, planes and bytes."""
    return np.stack([np.packbits((values >> b & 1).astype(bool), axis=1) for b in range(bits)], axis=1)


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """For each eight dimensions and each byte, the sum of the components that its bits select, for every anchor."""
    groups = np.pad(anchors, ((0, 0), (0, -anchors.shape[1] % 8))).T.reshape(-1, 8, len(anchors))
    sums = np.zeros((len(groups), 1, len(anchors)), anchors.dtype)
    for k in reversed(range(8)):  # the first dimension is the highest bit of its byte
        sums = np.concatenate([sums, sums + groups[:, k : k + 1]], axis=1)
    return sums


def inner_products(anchors: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Exact scores, a row for each anchor and a column for each candidate."""
    bits = planes.shape[1]
    largest = int(np.abs(anchors).sum(axis=1).max(initial=0)) << bits
    anchors = anchors.astype(np.int32 if largest < 1 << 31 else np.int64)
    found = np.empty((len(anchors), len(planes)), anchors.dtype)
    columns = np.ascontiguousarray(planes.transpose(1, 2, 0))
    for at in range(0, len(anchors), _TOGETHER):
        sums = subset_sums(anchors[at : at + _TOGETHER])
        total = np.zeros((len(planes), sums.shape[2]), anchors.dtype)
        for b in reversed(range(bits)):
            total += total
            for table, column in zip(sums, columns[b]):
                if b == bits - 1:
                    total -= table[column]
                else:
                    total += table[column]
        found[at : at + _TOGETHER] = total.T
    return found


def _packed(rows: DataFrame, scale: int, dims: int, bits: int) -> DataFrame:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = whole_numbers(batch.column("vector"), scale, dims)
            planes = [row.tobytes() for row in bit_planes(values, bits)]
            numbers = [row.tobytes() if is_anchor else None for row, is_anchor in zip(values, batch.column("is_anchor").to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), pa.array(planes, pa.binary()), pa.array(numbers, pa.binary())],
                names=["vec_id", "label", "planes", "numbers"])

    return rows.mapInArrow(pack, f"vec_id long, label {rows.schema['label'].dataType.simpleString()}, planes binary, numbers binary")


def _best(scores: np.ndarray, ids: np.ndarray, n: int) -> np.ndarray:
    """Places of the n highest scores, ties by smaller id."""
    if len(scores) > n:
        within = np.flatnonzero(scores >= np.partition(scores, -n)[-n])
    else:
        within = np.arange(len(scores))
    return within[np.lexsort((ids[within], -scores[within].astype(np.int64)))][:n]


class _Block:
    """One block of anchors with one slice of candidates."""

    def __init__(self, rows: pa.Table, anchors: pa.Table, bits: int) -> None:
        self.ids = rows.column("vec_id").to_numpy()
        self.labels = rows.column("label").combine_chunks().dictionary_encode()
        self.anchor_ids = anchors.column("anchor_id").to_numpy()
        self.anchor_labels = anchors.column("anchor_label").to_pylist()
        self.scores = np.zeros((len(self.anchor_ids), 0))
        if rows.num_rows and anchors.num_rows:
            numbers = np.stack([np.frombuffer(x, np.int64) for x in anchors.column("numbers").to_pylist()])
            planes = np.frombuffer(b"".join(rows.column("planes").to_pylist()), np.uint8)
            self.scores = inner_products(numbers, planes.reshape(rows.num_rows, bits, -1))

    def each(self) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """For each anchor: its place, its id, its scores, and which candidates have its label."""
        codes = self.labels.indices.to_numpy()
        code_of = {label: i for i, label in enumerate(self.labels.dictionary.to_pylist())}
        for i, scores in enumerate(self.scores if len(self.ids) else []):
            yield i, self.anchor_ids[i], scores, codes == code_of.get(self.anchor_labels[i], -1)


def _table(found: list[tuple], names: list[str]) -> pa.Table:
    parts = [np.concatenate(part).astype(np.int64) for part in zip(*found)] or [np.zeros(0, np.int64) for _ in names]
    return pa.table(parts, names=names)


def mine(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95,
         scale: int = 256) -> DataFrame:
    """For each anchor and each of its positives, the hardest negatives.

    ``rows`` has vec_id, vector (array of numbers) and label; other columns are ignored. An anchor's
    positives are the ``positives`` other rows of its label with the highest scores. Negatives are the
    highest rows of other labels whose score lies between ``low`` and ``high`` percent of the
    positive's. Ties go to the smaller vec_id. Returns anchor_id, positive_id, rank (from 1),
    negative_id, positive_score and negative_score.

    Rows with a null id, label or vector, or with a component that is null or not finite, take no
    part. Of rows that repeat an id, the one with the smallest label and vector counts. Where vectors
    differ in length, the shorter ones count as filled up with zeros. Scores must fit into 64 bits.
    """
    checkpoint_root(rows.sparkSession)
    fit = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    rows = (rows.select(F.col("vec_id").cast("long"), "label", "vector", is_anchor.alias("is_anchor"))
            .where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & fit)
            .groupBy("vec_id").agg(F.min(F.struct("label", "vector", "is_anchor")).alias("row")).select("vec_id", "row.*").checkpoint())
    seen = rows.agg(F.count("*").alias("n"), F.count_if("is_anchor").alias("anchors"), F.max(F.size("vector")).alias("dims"),
                    F.max(F.greatest(F.abs(F.array_max("vector")), F.abs(F.array_min("vector")))).alias("largest")).first()
    dims = max(8, -(-(seen.dims or 0) // 8) * 8)
    bits = int(scale * float(seen.largest or 0) + 1).bit_length() + 1
    packed = _packed(rows, scale, dims, bits).checkpoint()

    blocks, slices = -(-seen.anchors // ANCHORS_PER_BLOCK) or 1, -(-seen.n // ROWS_PER_SLICE) or 1
    block, piece = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)), F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(slices))
    numbered = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    sliced = packed.select("vec_id", "label", "planes", piece.alias("slice"), numbered(blocks).alias("block")).groupBy("block", "slice")
    anchors = packed.where("numbers IS NOT NULL").select(F.col("vec_id").alias("anchor_id"), F.col("label").alias("anchor_label"), "numbers", block.alias("block"))

    def nearest(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        found, both = [], _Block(rows, anchors, bits)
        for _, anchor, scores, same in both.each():
            own = np.flatnonzero(same & (both.ids != anchor))
            best = own[_best(scores[own], both.ids[own], positives)]
            found.append((np.full(len(best), anchor), both.ids[best], scores[best]))
        return _table(found, ["anchor_id", "positive_id", "positive_score"])

    def hardest(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        found, both = [], _Block(rows, anchors, bits)
        wanted = anchors.column("positives").to_pylist()
        for i, anchor, scores, same in both.each():
            others = np.flatnonzero(~same)
            theirs = scores[others].astype(np.int64)
            for positive in wanted[i]:
                score = positive["positive_score"]
                fits = np.flatnonzero((theirs >= -(-low * score // 100)) & (theirs <= high * score // 100))
                best = fits[_best(theirs[fits], both.ids[others[fits]], negatives)]
                found.append((np.full(len(best), anchor), np.full(len(best), positive["positive_id"]), np.full(len(best), score),
                              both.ids[others[best]], theirs[best]))
        return _table(found, ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])

    def ranked(found: DataFrame, keys: list[str], kind: str, n: int) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.desc(f"{kind}_score"), f"{kind}_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)

    spread = anchors.withColumn("slice", numbered(slices)).groupBy("block", "slice")
    pairs = sliced.cogroup(spread).applyInArrow(nearest, "anchor_id long, positive_id long, positive_score long")
    pairs = ranked(pairs, ["anchor_id"], "positive", positives)
    # At most ``positives`` entries for each anchor.
    wanted = pairs.groupBy("anchor_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")).checkpoint()
    spread = anchors.join(wanted, "anchor_id").withColumn("slice", numbered(slices)).groupBy("block", "slice")
    found = sliced.cogroup(spread).applyInArrow(
        hardest, "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    return ranked(found, ["anchor_id", "positive_id"], "negative", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
