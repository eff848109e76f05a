"""Ranked search for many items at once, over compressed quadtrees of term weights.

1. Each document becomes its distinct terms with their counts. Statistics over all documents give
   each term its weight and each occurrence its impact, a whole number.
2. Documents are dealt into shards of bounded size. In a shard, terms are the rows and documents the
   columns of a grid of impacts, stored as a K2-treap: a quadtree in which every cell that holds
   anything has the largest impact inside it, and four bits that say which quarters are filled.
3. An item goes down the rows of all its terms together. Each step halves ranges of documents; the
   sum of the cells' largest impacts bounds what any document of a range can score. The best ranges
   go first, and ranges below the best scores found so far are left out.
4. The shards' best documents are ranked together.

Scores are exact. Only items' terms leave the first step, and items are dealt into blocks, so a task
holds one shard's postings for one block of items.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinestat.llm.words import ALPHANUMERIC, sliced, words
from cinestat.session import checkpoint_root

DOCS_PER_SHARD, ITEMS_PER_BLOCK = 8192, 1024
#: Term tables up to this many rows, 16 bytes each, are sent to every executor; larger ones are joined by a shuffle.
MOST_BROADCAST_TERMS = 1_000_000
#: Document ranges that are halved together.
_TOGETHER = 256


class Treap:
    """A grid of positive whole numbers with the largest one of every quarter, quarter of a quarter, and so on."""

    def __init__(self, rows: np.ndarray, columns: np.ndarray, values: np.ndarray) -> None:
        self.height = max(1, int(max(rows.max(), columns.max())).bit_length())
        codes = np.zeros(len(rows), np.int64)
        for b in range(self.height):
            codes |= (rows.astype(np.int64) >> b & 1) << 2 * b + 1 | (columns.astype(np.int64) >> b & 1) << 2 * b
        order = np.argsort(codes)
        codes, values = codes[order], values[order]
        levels = []
        for level in range(self.height + 1):
            starts = np.flatnonzero(np.concatenate([[True], codes[1:] != codes[:-1]]))
            if level:
                filled = np.bitwise_or.reduceat(np.uint8(1) << quarter, starts)
            else:
                filled = np.zeros(len(starts), np.uint8)  # single cells have no quarters
            codes, values = codes[starts], np.maximum.reduceat(values, starts)
            levels.append((filled, values))
            quarter, codes = (codes & 3).astype(np.uint8), codes >> 2
        self.filled, self.largest = (np.concatenate([*part, [0]]) for part in zip(*reversed(levels)))  # the last is the empty cell
        self.filled = self.filled.astype(np.uint8)
        self.first = 1 + np.cumsum(np.bitwise_count(self.filled), dtype=np.int32) - np.bitwise_count(self.filled)

    def quarters(self, cells: np.ndarray, quarter: np.ndarray) -> np.ndarray:
        """The given quarter of each cell; where nothing is in it, the empty cell."""
        filled, bit = self.filled[cells], np.uint8(1) << quarter
        return np.where(filled & bit, self.first[cells] + np.bitwise_count(filled & (bit - np.uint8(1))), len(self.filled) - 1)

    def top(self, rows: np.ndarray, times: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """The n columns with the largest sums over the given rows, each taken ``times`` times; ties by column. Sums of 0 are left out."""
        cells = np.zeros((1, len(rows)), np.int64)
        depth, column, bound = np.zeros(1, np.int64), np.zeros(1, np.int64), np.ones(1, np.int64)
        found, sums, least = np.zeros(0, np.int64), np.zeros(0, np.int64), 1
        while len(bound):
            best = np.argpartition(-bound, _TOGETHER)[:_TOGETHER] if len(bound) > _TOGETHER else np.arange(len(bound))
            down = (rows >> (self.height - 1 - depth[best])[:, None] & 1).astype(np.uint8) << np.uint8(1)
            halves = np.concatenate([self.quarters(cells[best], down | np.uint8(side)) for side in (0, 1)])
            new = np.tile(depth[best] + 1, 2), np.concatenate([2 * column[best], 2 * column[best] + 1]), self.largest[halves] @ times
            single = new[0] == self.height
            found, sums = np.concatenate([found, new[1][single]]), np.concatenate([sums, new[2][single]])
            if len(sums) > n:
                least = max(1, np.partition(sums, -n)[-n])
                found, sums = found[sums >= least], sums[sums >= least]
            rest = np.ones(len(bound), bool)
            rest[best] = False
            cells = np.concatenate([cells[rest], halves[~single]])
            depth, column, bound = (np.concatenate([old[rest], x[~single]]) for old, x in zip((depth, column, bound), new))
            open_ranges = bound >= least
            cells, depth, column, bound = cells[open_ranges], depth[open_ranges], column[open_ranges], bound[open_ranges]
        found, sums = found[sums > 0], sums[sums > 0]
        order = np.lexsort((found, -sums))[:n]
        return found[order], sums[order]


def _terms(texts: DataFrame) -> DataFrame:
    """Per row of (id, text): its number of terms, the distinct ones and how often each occurs."""
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in sliced(batches):
            split = words(texts, ALPHANUMERIC)
            owner = split.text_index()
            order = np.lexsort((split.hashes, owner))
            owner, hashes = owner[order], split.hashes[order]
            starts = np.flatnonzero((owner[1:] != owner[:-1]) | (hashes[1:] != hashes[:-1])) + 1 if len(owner) else np.zeros(0, int)
            starts = np.concatenate([np.zeros(min(1, len(owner)), int), starts])
            bounds = pa.array(np.searchsorted(owner[starts], np.arange(len(texts) + 1)), pa.int32())
            times = np.diff(np.append(starts, len(owner)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(np.diff(split.bounds), pa.int64()), pa.ListArray.from_arrays(bounds, pa.array(hashes[starts].view(np.int64))),
                 pa.ListArray.from_arrays(bounds, pa.array(times, pa.int64()))], names=["id", "n", "terms", "times"])

    return texts.mapInArrow(found, "id long, n long, terms array<long>, times array<long>")


def _each_term(texts: DataFrame) -> DataFrame:
    return texts.select("id", "n", F.explode(F.arrays_zip("terms", "times")).alias("t")).select("id", "n", F.col("t.terms").alias("term"), F.col("t.times").alias("times"))


def _sendable(terms: DataFrame) -> DataFrame:
    """The written table, marked for broadcast if it is small enough."""
    return F.broadcast(terms) if terms.count() <= MOST_BROADCAST_TERMS else terms


def _search(n: int):
    def found(postings: pa.Table, items: pa.Table) -> pa.Table:
        best = []
        if postings.num_rows and items.num_rows:
            docs, column = np.unique(postings.column("doc_id").to_numpy(), return_inverse=True)
            terms, row = np.unique(postings.column("term").to_numpy(), return_inverse=True)
            impact = postings.column("impact").to_numpy()
            largest = np.zeros(len(terms), np.int64)
            np.maximum.at(largest, row, impact)
            place = np.argsort(np.argsort(largest))  # rows of like impact lie together, which keeps bounds close
            treap = Treap(place[row], column, impact)
            items = items.sort_by("item_id")
            item, term, times = (items.column(c).to_numpy() for c in ("item_id", "item_term", "item_times"))
            at = np.minimum(np.searchsorted(terms, term), len(terms) - 1)
            here = terms[at] == term
            item, at, times = item[here], at[here], times[here]
            for part in np.split(np.arange(len(item)), np.flatnonzero(item[1:] != item[:-1]) + 1):
                if len(part):
                    columns, sums = treap.top(place[at[part]], times[part], n)
                    best.append((np.full(len(columns), item[part[0]]), docs[columns], sums))
        names = ["item_id", "doc_id", "score"]
        return pa.table([np.concatenate(x).astype(np.int64) for x in zip(*best)] or [np.zeros(0, np.int64)] * 3, names=names)

    return found


def rank(docs: DataFrame, items: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` best documents (doc_id, text) for each item (item_id, text): item_id, rank, doc_id, score.

    Terms are runs of ASCII letters, digits and anything beyond ASCII, with A-Z in lower case. With N
    documents that have terms, df of them having this one, and a document's length relative to the mean,
    an item's score sums ``floor(1000 ln((2N + 2) / (2 df + 1)))`` times a saturated term frequency over
    its terms, repeats included. Only scores above 0 count; ties go to the smaller doc_id.

    Null texts have no terms. Rows without an id take no part. Equal rows of ``items`` are one, and rows
    that share an item_id are one item with the terms of all. Rows that share a doc_id are listed once,
    and each term counts as in the row where its impact is largest. Other columns are ignored.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    docs = _terms(docs.select(F.col("doc_id").cast("long").alias("id"), "text").where("id IS NOT NULL")).where("n > 0").checkpoint()
    items = items.select(F.col("item_id").cast("long").alias("id"), "text").where("id IS NOT NULL").distinct()
    items = _each_term(_terms(items)).groupBy(F.col("id").alias("item_id"), F.col("term").alias("item_term")).agg(F.sum("times").alias("item_times")).checkpoint()
    seen = docs.agg(F.count("*").alias("docs"), F.sum("n").alias("terms")).first()
    if not seen.docs:
        return spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")

    blocks = -(-items.select("item_id").distinct().count() // ITEMS_PER_BLOCK) or 1
    shards = -(-seen.docs // DOCS_PER_SHARD)
    items = items.withColumn("block", F.pmod(F.xxhash64("item_id"), F.lit(blocks)))
    wanted = _sendable(items.select(F.col("item_term").alias("term")).distinct().checkpoint())
    weight = F.floor(1000 * F.log((2 * F.lit(seen.docs) + 2) / (2 * F.col("df") + 1)))
    weights = _each_term(docs).join(wanted, "term").groupBy("term").agg(F.count("*").alias("df")).select("term", weight.alias("weight"))
    weights = weights.join(items.select("block", F.col("item_term").alias("term")).distinct(), "term").checkpoint()

    length = f"(75 + (25 * n * {seen.docs}L) DIV {seen.terms}L)"
    impact = F.expr(f"weight * ((1000000000L * times) DIV (1000 * times + 12 * {length}))")
    postings = _each_term(docs).join(_sendable(weights), "term").select(
        "block", F.pmod(F.xxhash64("id"), F.lit(shards)).alias("shard"), F.col("id").alias("doc_id"), "term", impact.alias("impact")).where("impact > 0")
    spread = items.withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))))
    found = postings.groupBy("block", "shard").cogroup(spread.groupBy("block", "shard")).applyInArrow(_search(n), "item_id long, doc_id long, score long")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n).select("item_id", "rank", "doc_id", "score")
