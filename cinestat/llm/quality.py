"""Quality of documents by a regularised quadratic discriminant over text statistics.

Each text becomes a few statistics: shares of character classes, repetition, lengths; logarithms make
them roughly normal. Good and bad training documents each get a normal distribution whose covariance
is shrunk towards the pooled one and its diagonal, so that it can be inverted with few rows. The
difference of the two log-densities, a difference of Mahalanobis distances computed with Cholesky
factors kept in the model, becomes a probability by a logistic curve fitted to the same rows.

Null and empty texts have statistics too (all shares 0) and are scored like any other. Without
training rows of both labels every score is the share of good rows, or 0.5 without any row.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinestat.llm.words import SPACED, shingles, sliced, words

_CLASSES = [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\r", b"\n", b".,;:'\"()-", b"!?"]
_CLASS = np.full(256, len(_CLASSES), np.uint8)  # other symbols
_CLASS[128:] = 0  # letters beyond ASCII
for _i, _members in enumerate(_CLASSES):
    _CLASS[np.frombuffer(_members, np.uint8)] = _i


def statistics(texts: list[bytes]) -> np.ndarray:
    """One row of statistics for each text."""
    found = words(texts, SPACED)
    runs, owner = shingles(found, 5)
    order = np.argsort(owner, kind="stable")
    runs, run_bounds = runs[order], np.searchsorted(owner[order], np.arange(len(texts) + 1))
    rows = []
    for i, text in enumerate(texts):
        chars = np.bincount(_CLASS[np.frombuffer(text, np.uint8)], minlength=len(_CLASSES) + 1)
        own = found.hashes[found.bounds[i] : found.bounds[i + 1]]
        times = np.unique(own, return_counts=True)[1]
        n, n_runs = max(len(own), 1), max(run_bounds[i + 1] - run_bounds[i], 1)
        repeated = n_runs - len(np.unique(runs[run_bounds[i] : run_bounds[i + 1]]))
        rows.append([*np.log(chars[1:] / max(len(text), 1) + 0.002), np.log(n), np.log(len(text) / n + 1),
                     np.log(max(times, default=0) / n + 0.01), len(times) / np.sqrt(n), np.log(repeated / n_runs + 0.01)])
    return np.array(rows).reshape(len(texts), -1)


@dataclass
class Model:
    """Class means and inverted Cholesky factors in standardised units, and the logistic curve."""

    centre: np.ndarray
    scale: np.ndarray
    means: list[np.ndarray]
    factors: list[np.ndarray]
    slope: float
    offset: float

    def difference(self, rows: np.ndarray) -> np.ndarray:
        """Log-density as a good document less that as a bad one."""
        rows = (rows - self.centre) / self.scale
        bad, good = (np.log(np.diag(f)).sum() - 0.5 * (((rows - m) @ f.T) ** 2).sum(axis=1) for m, f in zip(self.means, self.factors))
        return good - bad

    def score(self, texts: list[bytes]) -> np.ndarray:
        if not self.factors:
            return np.full(len(texts), self.offset)
        return _logistic(self.slope * _squeezed(self.difference(statistics(texts))) + self.offset)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def _squeezed(difference: np.ndarray) -> np.ndarray:
    """Far out, densities differ by hundreds, which says no more than a few tens do."""
    return np.arcsinh(difference)


def fit(training: DataFrame, shrink: float = 0.1, to_diagonal: float = 0.1) -> Model:
    """Learn from documents (text, label); their number must be bounded, as ``training.labelled`` sees to."""

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in sliced(batches):
            yield pa.RecordBatch.from_arrays([batch.column("label").cast(pa.int32()), pa.array(statistics(texts).tolist(), pa.list_(pa.float64()))], names=["label", "row"])

    found = training.mapInArrow(measured, "label int, row array<double>").collect()
    label = np.array([r.label for r in found])
    if len(set(label.tolist())) < 2:
        return Model(np.zeros(0), np.zeros(0), [], [], 0.0, float(label.mean()) if len(label) else 0.5)
    rows = np.array([r.row for r in found])
    centre, scale = rows.mean(axis=0), rows.std(axis=0) + 1e-6
    rows = (rows - centre) / scale
    means = [rows[label == c].mean(axis=0) for c in (0, 1)]
    scatter = [(rows[label == c] - means[c]).T @ (rows[label == c] - means[c]) for c in (0, 1)]
    pooled = sum(scatter) / len(rows)
    target = (1 - to_diagonal) * pooled + to_diagonal * np.diag(np.diag(pooled) + 1e-3)
    factors = []
    for c in (0, 1):
        n = (label == c).sum()
        weight = max(shrink, len(pooled) / (len(pooled) + n))
        factors.append(np.linalg.inv(np.linalg.cholesky((1 - weight) * scatter[c] / n + weight * target)))
    model = Model(centre, scale, means, factors, 1.0, 0.0)
    x = np.stack([_squeezed(model.difference(rows * scale + centre)), np.ones(len(rows))])
    curve = np.zeros(2)
    for _ in range(50):  # Newton steps of a logistic regression with two parameters
        p = _logistic(curve @ x)
        curve += np.linalg.solve((x * p * (1 - p)) @ x.T + 0.1 * np.eye(2), x @ (label - p) - 0.1 * curve)
    model.slope, model.offset = map(float, curve)
    return model


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Each document's (doc_id, text) probability of being good: doc_id, score."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in sliced(batches):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.score(texts))], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scored, "doc_id long, score double")
