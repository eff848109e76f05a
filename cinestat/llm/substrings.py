"""Passages that a document repeats from an earlier one, found through anchors at cover positions.

A window of consecutive words is a repeat if the same words also stand in a document with a smaller
id. Hashing every window of a corpus would move one row for each word. Difference covers need fewer:
of a few positions in each period, any two texts have a pair at the same distance from any two places.

1. Short runs of words, the anchors, are hashed at cover positions only. Two documents that share a
   window share at least one anchor at the same place inside it.
2. Each anchor that several documents have is known with its first document and its place there.
   Neighbouring anchors that lead to the same earlier document at the same distance overlap, so they
   extend to one common run. Windows inside it are repeats, without further comparison.
3. Only windows at the ends of runs are compared in full, by 128-bit hashes, with those of each
   passage's first document. So a passage that ten thousand documents share costs each of them a few rows.

Groups are only ever reduced to their first document. No pairs within a group are made.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinestat.llm.words import SPACED, mix, sliced, words
from cinestat.session import new_work_dir

WINDOW = 50
#: Up to this many document ids, 16 bytes each, are sent to every executor, which then shuffles only those documents' texts.
MOST_BROADCAST_IDS = 5_000_000

#: Difference covers: every distance modulo the period lies between two of its places.
COVERS = {
    1: (0,), 3: (0, 1), 7: (0, 1, 3), 13: (0, 1, 3, 9), 21: (0, 1, 4, 14, 16), 31: (0, 1, 3, 8, 12, 18), 57: (0, 1, 3, 13, 32, 36, 43, 52)}

#: As in ``SPACED``, but capitals stay as they are.
_EXACT = SPACED.copy()
_EXACT[ord("A") : ord("Z") + 1] = np.arange(ord("A"), ord("Z") + 1)

_BASES = 0xD1342543DE82EF95, 0x2545F4914F6CDD1D


def run_hashes(hashes: np.ndarray, size: int, base: int = _BASES[0]) -> np.ndarray:
    """A hash of every run of ``size`` neighbouring hashes, put together from runs of 1, 2, 4 ... of them."""
    n = max(0, len(hashes) - size + 1)
    found, length, part, step = np.zeros(n, np.uint64), 0, hashes, 1
    while n and step <= size:
        if size & step:
            found = found * np.uint64(base) + part[length : length + n]
            length += step
        part = part[:-step] * np.uint64(base) + part[step:]
        base, step = base * base % (1 << 64), 2 * step
    return mix(found)


class Cover:
    """Where anchors stand, and how long they are, for windows of a given size."""

    def __init__(self, window: int) -> None:
        self.window = window
        self.period = max(p for p in COVERS if 2 * p - 1 <= window)
        self.places = np.array(COVERS[self.period])
        self.size = window + 1 - self.period  # an anchor and its period fit into a window, and anchors one period apart overlap

    def place(self, index: np.ndarray) -> np.ndarray:
        """The word at which the anchor of this number begins."""
        return index // len(self.places) * self.period + self.places[index % len(self.places)]

    def anchors(self, hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all anchors of several texts and how many each text has; none for texts shorter than a window."""
        n = np.diff(bounds)
        whole, rest = np.divmod(np.maximum(n - self.size + 1, 0), self.period)
        counts = np.where(n < self.window, 0, whole * len(self.places) + np.searchsorted(self.places, rest))
        number = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        return run_hashes(hashes, self.size)[np.repeat(bounds[:-1], counts) + self.place(number)], counts


def _lists(values: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), pa.array(values))


def _marked(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of ``size`` places lie in one of the ranges."""
    ends = np.maximum(starts, ends)
    steps = np.bincount(starts, minlength=size + 1) - np.bincount(ends, minlength=size + 1)
    return np.cumsum(steps[:size]) > 0


def common_runs(doc_id: int, at: np.ndarray, first: np.ndarray, place: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of runs that a document shares with earlier ones, from its anchors at the words ``at``.

    ``first`` and ``place`` say in which document each anchor stands first, and where.
    """
    earlier = first < doc_id
    at, first, shift = at[earlier], first[earlier], (place - at)[earlier]
    order = np.lexsort((at, shift, first))
    at, first, shift = at[order], first[order], shift[order]
    goes_on = (first[1:] == first[:-1]) & (shift[1:] == shift[:-1]) & (at[1:] - at[:-1] <= size)
    edges = np.flatnonzero(np.concatenate([[True], ~goes_on, [True]])) if len(at) else np.zeros(1, int)
    return at[edges[:-1]], at[edges[1:] - 1] + size


def _anchor_lists(docs: DataFrame, cover: Cover) -> DataFrame:
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in sliced(batches):
            split = words(texts, _EXACT)
            hashes, counts = cover.anchors(split.hashes, split.bounds)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), _lists(hashes.view(np.int64), counts)], names=["doc_id", "anchors"])

    return docs.mapInArrow(found, "doc_id long, anchors array<long>")


def _extended(docs: DataFrame, cover: Cover) -> DataFrame:
    """Per text: its common runs with earlier documents, and the windows that are still to be compared.

    ``windows`` holds the first word of each, or -1 if it can only be what a later document repeats.
    """
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in sliced(batches):
            split, known = words(texts, _EXACT), batch.column("known")
            hashes, counts = cover.anchors(split.hashes, split.bounds)
            full = [run_hashes(split.hashes, cover.window, base) for base in _BASES]
            ends, known_ends = np.cumsum(counts), known.offsets.to_numpy()
            columns = [known.values.field(name).to_numpy() for name in ("anchor", "first", "place")]
            runs, left, numbers = [], [], []
            for i, doc_id in enumerate(batch.column("doc_id").to_pylist()):
                n = split.bounds[i + 1] - split.bounds[i]
                anchor, first, place = (c[known_ends[i] : known_ends[i + 1]] for c in columns)
                order = np.argsort(anchor)
                own = hashes[ends[i] - counts[i] : ends[i]].view(np.int64)
                match = np.minimum(np.searchsorted(anchor, own, sorter=order), len(anchor) - 1)
                match = order[match]
                shared = np.flatnonzero(anchor[match] == own)
                match, at, windows = match[shared], cover.place(shared), max(0, n - cover.window + 1)
                around = np.clip(at - cover.period + 1, 0, windows), np.clip(at + 1, 0, windows)
                near, earlier = _marked(windows, *around), first[match] < doc_id
                repeats = _marked(windows, around[0][earlier], around[1][earlier])
                starts, stops = common_runs(doc_id, at, first[match], cover.place(place[match]), cover.size)
                long = stops - starts >= cover.window
                starts, stops = starts[long], stops[long]
                near &= ~_marked(windows, starts, stops - cover.window + 1)
                runs.append((starts, stops))
                left.append(np.flatnonzero(near))
                numbers.append(np.where(repeats[near], left[-1], -1))
            at = np.concatenate([split.bounds[i] + x for i, x in enumerate(left)]).astype(np.int64)
            sizes, open_windows = [len(x[0]) for x in runs], [len(x) for x in left]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), *(_lists(np.concatenate(x).astype(np.int32), sizes) for x in zip(*runs)),
                 _lists(np.concatenate(numbers).astype(np.int32), open_windows), *(_lists(x[at].view(np.int64), open_windows) for x in full)],
                names=["doc_id", "text_key", "run_starts", "run_ends", "windows", "hash1", "hash2"])

    return docs.mapInArrow(found, "doc_id long, text_key long, run_starts array<int>, run_ends array<int>, windows array<int>, hash1 array<long>, hash2 array<long>")


def _cut(docs: DataFrame, window: int) -> DataFrame:
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in sliced(batches):
            parts = [(x.offsets.to_numpy(), x.values.to_numpy()) for x in map(batch.column, ("run_starts", "run_ends", "repeats"))]
            kept, n_words, n_removed = [], [], []
            for i, text in enumerate(texts):
                split = text.split()
                starts, ends, repeats = (values[at[i] : at[i + 1]] for at, values in parts)
                n_words.append(len(split))
                n_removed.append(0)
                if len(starts) or len(repeats):
                    gone = _marked(len(split), np.concatenate([starts, repeats]), np.concatenate([ends, repeats + window]))
                    n_removed[-1] = int(gone.sum())
                    split = compress(split, (~gone).tolist())
                kept.append(b" ".join(split))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(kept, pa.binary()).cast(pa.string()), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())],
                names=["doc_id", "text", "n_words", "n_removed"])

    return docs.mapInArrow(found, "doc_id long, text string, n_words long, n_removed long")


def _written(table: DataFrame, path: str) -> DataFrame:
    table.write.parquet(path)
    return table.sparkSession.read.parquet(path)


def _with_texts(docs: DataFrame, found: DataFrame, keys: list[str]) -> DataFrame:
    """All documents with what ``found`` has on them."""
    ids = found.select("doc_id").distinct()
    if ids.count() > MOST_BROADCAST_IDS:
        return docs.join(found, keys, "left")
    named = docs.join(F.broadcast(ids), "doc_id", "left_semi").join(found, keys, "left")
    return named.unionByName(docs.join(F.broadcast(ids), "doc_id", "left_anti"), allowMissingColumns=True)


def drop_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents (doc_id, text) without passages that an earlier document has.

    Words are runs of anything but ASCII white space, compared exactly. A word goes if it lies in
    ``window`` consecutive words that also stand in a document with a smaller doc_id, whether or not
    that one keeps them. Returns doc_id, text (the words that stay, joined by one space), n_words and
    n_removed, one row for each row of ``docs``; other columns are ignored.

    Null texts have no words. Rows without an id are never cut and cut no others. Rows that repeat
    an id don't cut each other.
    """
    cover, work = Cover(window), new_work_dir(docs.sparkSession, "repeats")
    docs = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_key"))
    known = docs.where("doc_id IS NOT NULL")

    lists = _anchor_lists(known, cover)
    shared = (lists.select("doc_id", F.posexplode("anchors").alias("at", "anchor"))
              .groupBy("anchor").agg(F.min("doc_id").alias("first"), F.min_by("at", "doc_id").alias("place"), F.max("doc_id").alias("last"))
              .where("first < last").drop("last"))
    shared = _written(shared, f"{work}/shared")  # read from a table, Spark can split a hot anchor's rows in the join
    of_doc = (lists.select("doc_id", F.explode("anchors").alias("anchor")).join(shared, "anchor")
              .groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "first", "place")).alias("known")))
    of_doc = _written(of_doc, f"{work}/anchors")
    extended = _written(_extended(_with_texts(known, of_doc, ["doc_id"]).where("known IS NOT NULL"), cover), f"{work}/runs")

    windows = extended.select("doc_id", "text_key", F.explode(F.arrays_zip("windows", "hash1", "hash2")).alias("w")).select("doc_id", "text_key", "w.*")
    earliest = windows.groupBy("hash1", "hash2").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last").drop("last")
    earliest = _written(earliest, f"{work}/earliest")
    repeats = (windows.where("windows >= 0").join(earliest, ["hash1", "hash2"]).where("doc_id > first")
               .groupBy("doc_id", "text_key").agg(F.collect_list("windows").alias("repeats")))
    runs = extended.select("doc_id", "text_key", "run_starts", "run_ends").distinct()
    cuts = runs.join(repeats, ["doc_id", "text_key"], "left").where("size(run_starts) > 0 OR repeats IS NOT NULL")
    found = _with_texts(docs, _written(cuts, f"{work}/cuts"), ["doc_id", "text_key"])
    none = F.array().cast("array<int>")
    return _cut(found.select("doc_id", "text", *(F.coalesce(c, none).alias(c) for c in ("run_starts", "run_ends", "repeats"))), window)
