"""Near-duplicate documents by the words they share.

A document's set holds its distinct runs of ``SHINGLE`` consecutive words (all words as one run, if
there are fewer). Two documents are linked if their sets' Jaccard similarity is at least the
threshold, and documents that links connect form a group.

1. Each text gets a SuperMinHash signature. In step j an element offers a value between j and
   j + 1 to the j-th place of its own random order of places, so the places of one element never
   collide, which makes estimates steadier than with independent hashes. A text stops as soon as no
   further step can lower a place: after one or two for most.
2. Documents with equal sets fold into one class. Only one document of each goes on.
3. Classes that agree in a band of the signature share a bucket. Each bucket compares all its
   classes with its most central one, on full sets. So n near copies cost n comparisons.
4. Classes that share a bucket but no group yet are compared if one of their rarest shingles is
   the same, which holds for all that can be linked.
5. Links join classes into groups (``components``).

With bands of 5 places in 25 bands, a link at similarity 0.85 is missed with probability 4e-7, and
one at 0.80 with 5e-5.
Sets hold 64-bit hashes of word runs. Texts without words, and rows without an id, are linked with
nothing. Rows that repeat an id are one document with the words of any one of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinestat.llm.components import components
from cinestat.llm.words import SPACED, mix, shingles, sliced, words

SHINGLE = 5
BANDS, BAND_SIZE = 25, 5
PLACES = BANDS * BAND_SIZE
#: Up to this many document ids are sent to every executor, so that the texts need no shuffle to meet them.
MOST_BROADCAST_IDS = 5_000_000
#: Similarity from which documents are linked, in percent.
PERCENT = 85

_STEP = np.uint64(0xD6E8FEB86659FD93)
_VALUE_BITS = np.uint64(56)  # below them, the random part of a value; above, its step


def text_sets(texts: list[bytes]) -> list[np.ndarray]:
    """The distinct shingles of each text, sorted."""
    hashes, owner = shingles(words(texts, SPACED), SHINGLE)
    order = np.argsort(owner, kind="stable")
    bounds = np.searchsorted(owner[order], np.arange(len(texts) + 1))
    hashes = hashes[order]
    return [np.unique(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]


def signatures(sets: list[np.ndarray], places: int = PLACES) -> np.ndarray:
    """SuperMinHash signature of each set, one row each. Empty sets keep the largest value."""
    items, owner = np.concatenate([*sets, np.zeros(0, np.uint64)]), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    found = np.full((len(sets), places), np.iinfo(np.uint64).max)
    order = np.tile(np.arange(places, dtype=np.uint8 if places <= 256 else np.uint32), (len(items), 1))
    for step in range(places):
        random = mix(items + np.uint64((int(_STEP) * (step + 1)) % (1 << 64)))
        rows = np.arange(len(items))
        swap = step + ((random & np.uint64(0xFFFFFFFF)) * np.uint64(places - step) >> np.uint64(32)).astype(np.int64)
        place = order[rows, swap]
        order[rows, swap] = order[rows, step]
        value = (mix(random) >> np.uint64(8)) | (np.uint64(step) << _VALUE_BITS)
        np.minimum.at(found.reshape(-1), owner * places + place, value)
        open_texts = (found >> _VALUE_BITS).max(axis=1) > step
        goes_on = open_texts[owner]
        if not goes_on.any():
            break
        if not goes_on.all():
            items, owner, order = items[goes_on], owner[goes_on], order[goes_on]
    return found


def _bands(found: np.ndarray) -> np.ndarray:
    """One bucket key for each band of each signature."""
    keys = np.tile(np.arange(BANDS, dtype=np.uint64), (len(found), 1))
    for k in range(BAND_SIZE):
        keys = mix(keys + found[:, k::BAND_SIZE] * _STEP)
    return keys.view(np.int64)


def _lists(values: np.ndarray, sizes: list[int]) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *sizes]), pa.int32()), pa.array(values))


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, texts in sliced(batches):
        sets = text_sets(texts)
        sums = [np.array([int(mix(s ^ salt).sum(dtype=np.uint64)) for s in sets], np.uint64).view(np.int64) for salt in (_STEP, ~_STEP)]
        keys = _bands(signatures(sets))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), *map(pa.array, sums), _lists(keys.reshape(-1), [BANDS] * len(sets))],
            names=["doc_id", "n_shingles", "set1", "set2", "bands"])


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, texts in sliced(batches):
        sets = text_sets(texts)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), _lists(np.concatenate(sets).view(np.int64), [len(s) for s in sets])], names=["doc_id", "shingles"])


def _beside_texts(ids: DataFrame) -> DataFrame:
    """Distinct ids, ready for a join with whole documents."""
    return F.broadcast(ids) if ids.count() <= MOST_BROADCAST_IDS else ids


def _sets(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The full sets of the documents that ``ids`` names."""
    return docs.join(_beside_texts(ids), "doc_id", "left_semi").mapInArrow(_full_sets, "doc_id long, shingles array<long>").checkpoint()


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    both = pairs.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
    shared = F.size(F.array_intersect("set_a", "set_b"))
    return both.where(100 * shared >= percent * (F.size("set_a") + F.size("set_b") - shared)).select("a", "b").checkpoint()


def _to_centres(members: DataFrame, percent: int) -> DataFrame:
    """Each bucket's documents paired with the one that meets most others in all its buckets."""
    sizes = members.groupBy("bucket").agg(F.count("*").alias("size"))
    crowd = members.join(sizes, "bucket").groupBy("doc_id").agg(F.sum("size").alias("met"))
    central = members.join(crowd, "doc_id").groupBy("bucket").agg(F.max_by("doc_id", "met").alias("centre"), F.max_by("n", "met").alias("m"))
    alike = f"doc_id <> centre AND 100 * least(n, m) >= {percent} * greatest(n, m)"
    return members.join(central, "bucket").where(alike).select(F.col("doc_id").alias("a"), F.col("centre").alias("b")).distinct().checkpoint()


def _across(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of ``members`` (doc_id, n, component) in different groups that may still be linked.

    Put each set's shingles in one common order, rarest first. Sets of the similarity asked for
    then share one among their first few (n less what they must share, plus one), and enough must
    follow the first one that they share. Small changes to a text make new, rare shingles, so this
    leaves few pairs even among thousands of variants.
    """
    items = sets.join(members, "doc_id").select("doc_id", "n", "component", F.explode("shingles").alias("shingle"))
    common = items.groupBy("shingle").agg(F.count("*").alias("df")).where("df > 1")
    ranked = items.join(common, "shingle").groupBy("doc_id", "n", "component").agg(F.sort_array(F.collect_list(F.struct("df", "shingle"))).alias("known"))
    # Shingles of no other set come first in the order; they fill their places without being kept.
    room = F.expr(f"n - CAST(ceil({percent} * n / 100.0) AS INT) + 1 - (n - size(known))").cast("int")
    first = ranked.where(room > 0).select("doc_id", "n", "component", F.expr("size(known)").alias("k"), F.posexplode(F.slice("known.shingle", 1, room)).alias("at", "shingle"))
    # What follows a shingle in the order, itself included, limits what two sets share from there on.
    first = first.select("doc_id", "n", "component", "shingle", F.expr("k - at").alias("left")).checkpoint()
    mixed = first.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("shingle")
    left = first.join(mixed, "shingle")
    right = left.select("shingle", F.col("doc_id").alias("b"), F.col("n").alias("m"), F.col("component").alias("other"), F.col("left").alias("right"))
    alike = f"doc_id > b AND component <> other AND {100 + percent} * least(left, right) >= {percent} * (n + m)"
    return left.join(right, "shingle").where(alike).select(F.col("doc_id").alias("a"), "b").distinct().checkpoint()


def near_duplicates(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """The group of each document (doc_id, text).

    Returns doc_id, n_shingles (size of its set) and component_id (the smallest doc_id of its group:
    its own, if it is linked with nothing), one row for each row of ``docs``.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    known = docs.where("doc_id IS NOT NULL")
    sketches = docs.mapInArrow(_sketch, "doc_id long, n_shingles long, set1 long, set2 long, bands array<long>").checkpoint()
    filled = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = filled.groupBy("set1", "set2").agg(F.min("doc_id").alias("class")).checkpoint()
    banded = filled.join(classes.select(F.col("class").alias("doc_id")), "doc_id", "left_semi")
    banded = banded.select("doc_id", F.col("n_shingles").alias("n"), F.explode("bands").alias("bucket"))
    shared = banded.groupBy("bucket").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high").select("bucket")
    members = banded.join(shared, "bucket").checkpoint()

    pairs = _to_centres(members, percent)
    links = _confirmed(pairs, _sets(known, pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()), percent)
    groups = components(links).toDF("doc_id", "component").checkpoint()

    grouped = members.join(groups, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    mixed = grouped.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("bucket")
    rest = grouped.join(mixed, "bucket").select("doc_id", "n", "component").distinct().checkpoint()
    sets = _sets(known, rest.select("doc_id"))
    more = _confirmed(_across(rest, sets, percent), sets, percent)

    groups = components(links.union(more)).toDF("class", "component")
    named = classes.join(groups, "class", "left").select("set1", "set2", F.coalesce("component", "class").alias("component")).checkpoint()
    found = sketches.join(named, ["set1", "set2"], "left")
    own = F.when(F.col("n_shingles") > 0, F.coalesce("component", "doc_id")).otherwise(F.col("doc_id"))
    return found.select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), own).alias("component_id"))


def keep_one_each(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """The documents without near copies: of each group, the one with the smallest doc_id stays.

    Rows without a doc_id stay. Rows that repeat a doc_id stay or go together.
    """
    groups = near_duplicates(docs, percent).where("doc_id <> component_id").select("doc_id").distinct().checkpoint()
    return docs.join(_beside_texts(groups), "doc_id", "left_anti").select(docs.columns)
