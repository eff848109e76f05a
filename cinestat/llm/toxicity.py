"""Toxic documents and the sentences that make them so, learnt from labels of whole documents.

Multiple-instance learning: a document is toxic if at least one of its sentences is. A sentence's
probability is a logistic function of its words, and a document's is the noisy-or of its sentences,
1 - product(1 - p). Only documents carry labels; their likelihood tells which sentences must be to
blame. The words and beginnings of words considered are those that significantly more toxic than
other training documents hold. Beginnings let inflected forms count together.

Null and empty texts have no sentence and score 0. Without training rows of both labels every
score is 0. Words are compared in lower case.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinestat.llm.words import ALPHANUMERIC, sliced, words

#: At most so many words get a weight: those that tell most.
MAX_WORDS = 2000
#: Standard deviations by which a word must be more frequent in toxic documents.
LEAST_Z = 4.0
LEAST_DOCS = 5
#: Lengths of word beginnings, in bytes.
STEMS = (4, 6, 7, 8)

_ENDS = np.zeros(256, bool)
_ENDS[np.frombuffer(b".!?\n", np.uint8)] = True


@dataclass
class Model:
    """Weights of words, by the sorted hashes of the words, and what every sentence starts from."""

    vocabulary: np.ndarray
    weights: np.ndarray
    bias: float

    def sentences(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The sentences with known words: text, place of the sentence's first byte, and log-odds."""
        text, start, sentence, word = known_words(texts, self.vocabulary)
        first, inverse = np.unique(sentence, return_index=True, return_inverse=True)[1:]
        return text[first], start[first], self.bias + np.bincount(inverse, self.weights[word], len(first))

    def score(self, texts: list[bytes]) -> np.ndarray:
        text, _, odds = self.sentences(texts)
        return -np.expm1(-np.bincount(text, np.logaddexp(0, odds), len(texts)))


def known_words(texts: list[bytes], vocabulary: np.ndarray) -> tuple[np.ndarray, ...]:
    """Each distinct vocabulary entry of each sentence: text, sentence's place, sentence, entry."""
    found = words(texts, ALPHANUMERIC, STEMS)
    likely = np.zeros(1 << 16, bool)
    likely[(vocabulary >> np.uint64(48)).astype(np.int64)] = True
    at, entry = [], []
    for hashes in (found.hashes, *found.stems):
        some = np.flatnonzero(likely[(hashes >> np.uint64(48)).astype(np.int64)])
        place = np.searchsorted(vocabulary, hashes[some])
        known = vocabulary[np.minimum(place, len(vocabulary) - 1)] == hashes[some] if len(some) else np.zeros(0, bool)
        at.append(some[known])
        entry.append(place[known])
    at, entry = np.concatenate(at), np.concatenate(entry)
    text = found.text_index()[at]
    begins = np.cumsum([0] + [len(x) + 1 for x in texts])
    ends = np.flatnonzero(_ENDS[np.frombuffer(b"\n".join(texts), np.uint8)])
    sentence = np.searchsorted(ends, found.starts[at] + begins[text])
    place = np.where(sentence > 0, np.concatenate([[0], ends + 1])[sentence], 0)
    once = np.unique(sentence * (len(vocabulary) + 1) + entry, return_index=True)[1]
    return text[once], np.maximum(place - begins[text], 0)[once], sentence[once], entry[once]


def _telling_words(training: DataFrame, n: int, toxic: int) -> np.ndarray:
    """Hashes of the words that are far more frequent in toxic documents than chance allows."""

    def by_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in sliced(batches, lower=True):
            found = words(texts, ALPHANUMERIC, STEMS)
            known = [np.unique(np.concatenate([found.hashes[a:b], *found.stems[:, a:b]])) for a, b in zip(found.bounds[:-1], found.bounds[1:])]
            label = np.repeat(batch.column("label").to_numpy(zero_copy_only=False), [len(x) for x in known])
            hashes, inverse = np.unique(np.concatenate(known), return_inverse=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes.view(np.int64)), pa.array(np.bincount(inverse).astype(np.int64)), pa.array(np.bincount(inverse, label).astype(np.int64))],
                names=["word", "docs", "toxic"])

    counts = training.mapInArrow(by_text, "word long, docs long, toxic long").groupBy("word").agg(F.sum("docs").alias("docs"), F.sum("toxic").alias("toxic"))
    rate = toxic / n
    z = (F.col("toxic") - rate * F.col("docs")) / F.sqrt(rate * (1 - rate) * F.col("docs"))
    top = counts.where(F.col("docs") >= LEAST_DOCS).withColumn("z", z).where(F.col("z") >= LEAST_Z).orderBy(F.desc("z"), "word").limit(MAX_WORDS)
    return np.sort(np.array([r.word for r in top.select("word").collect()], np.int64).view(np.uint64))


def fit(training: DataFrame, steps: int = 600, penalty: float = 1.0) -> Model:
    """Learn from documents (text, label); their number must be bounded, as ``training.labelled`` sees to."""
    training = training.dropDuplicates(["text", "label"])  # copies of one text would make all its words telling
    n, toxic = training.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    if not 0 < toxic < n:
        return Model(np.zeros(0, np.uint64), np.zeros(0), -np.inf)
    vocabulary = _telling_words(training, n, toxic)

    def bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in sliced(batches, lower=True):
            text, place, _, word = known_words(texts, vocabulary)
            order = np.argsort(text, kind="stable")
            cuts = pa.array(np.searchsorted(text[order], np.arange(len(texts) + 1)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("label").cast(pa.int32()), *(pa.ListArray.from_arrays(cuts, pa.array(x[order].astype(np.int64))) for x in (place, word))], names=["label", "places", "words"])

    rows = training.mapInArrow(bags, "label int, places array<long>, words array<long>").collect()
    label = np.array([r.label for r in rows], float)
    doc = np.repeat(np.arange(len(rows)), [len(r.words) for r in rows])
    word = np.array([w for r in rows for w in r.words], np.int64)
    place = np.array([p for r in rows for p in r.places], np.int64)
    (bag, _), sentence = np.unique(np.stack([doc, place]), axis=1, return_inverse=True)
    sentence = sentence.reshape(-1)
    weights, bias = np.ones(len(vocabulary)), -3.0
    mean, spread = np.zeros(len(vocabulary) + 1), np.zeros(len(vocabulary) + 1)
    for step in range(1, steps + 1):
        odds = bias + np.bincount(sentence, weights[word], len(bag))
        total = np.bincount(bag, np.logaddexp(0, odds), len(rows))
        pull = np.where(label == 1, -1 / np.expm1(np.maximum(total, 1e-9)), 1.0)
        pull[total == 0] = 0  # no known word: nothing to learn from
        slope = pull[bag] / (1 + np.exp(-odds))
        gradient = np.append(np.bincount(word, slope[sentence], len(vocabulary)) + penalty * weights, slope.sum())
        mean, spread = 0.9 * mean + 0.1 * gradient, 0.99 * spread + 0.01 * gradient**2
        change = 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-9)
        weights, bias = weights - change[:-1], bias - change[-1]
    return Model(vocabulary, weights, float(bias))


def score(docs: DataFrame, model: Model, threshold: float = 0.3) -> DataFrame:
    """Each document's (doc_id, text) toxicity and its offending sentences.

    Returns doc_id, score from 0 to 1, and ``offending``: the sentences that are toxic on their own
    with at least the threshold's probability, in their order and in lower case.
    """
    least = np.log(threshold / (1 - threshold))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in sliced(batches, lower=True):
            offending = [[] for _ in texts]
            for i, place, odds in zip(*(x.tolist() for x in model.sentences(texts))):
                if odds >= least:
                    end = min((x for x in (texts[i].find(mark, place) for mark in (b".", b"!", b"?", b"\n")) if x >= 0), default=len(texts[i]))
                    offending[i].append(texts[i][place : end + 1].decode(errors="replace").strip())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.score(texts)), pa.array(offending, pa.list_(pa.string()))], names=["doc_id", "score", "offending"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scored, "doc_id long, score double, offending array<string>")


def keep_harmless(docs: DataFrame, model: Model, threshold: float = 0.3) -> DataFrame:
    """The documents, all columns unchanged, that score below the threshold."""

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in sliced(batches, lower=True):
            yield batch.filter(pa.array(model.score(texts) < threshold))

    return docs.mapInArrow(kept, docs.schema)
