"""Find and remove passages of benchmark items in training text.

The items' words go into a generalised suffix automaton: every run of words that some item holds
is a path from its root. Training words stream through it while the length of the longest match
ending at the current word is tracked. A window is ``window`` consecutive words of an item, or
all words of a shorter one; a training word inside an occurrence of any window is hit.

Most text shares no window with any item. So a task first hashes all runs of as many words as the
shortest window has, and streams only around runs that begin a window.

Null texts have no words; neither do items without letters or digits, which match nothing.
Repeated items count once by their id, and those without an id hit words but are not listed.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from cinestat.llm.words import ALPHANUMERIC, Words, shingles, sliced, words

WINDOW = 10
#: Items are spread over automata of about this many words, each of which a task can hold.
AUTOMATON_WORDS = 1_000_000

_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_FILTER_BITS = 22
_FOUND = {"n_words": LongType(), "hit_spans": ArrayType(LongType()), "items": ArrayType(StringType())}


def split_words(text: bytes) -> list[bytes]:
    """Words in lower case (A-Z only)."""
    return _WORD.findall(text.lower())


class Automaton:
    """Suffix automaton of several word sequences, with the windows that end in each state."""

    def __init__(self, items: list[tuple[str | None, bytes]], window: int) -> None:
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        split = [(name, split_words(text)) for name, text in items]
        split = [(name, found) for name, found in split if found]
        for _, found in split:
            self._add(found)
        self.marks: list[dict[int, set]] = [{} for _ in self.next]
        self.shortest = min([window, *(len(found) for _, found in split)])
        starts = []
        for name, found in split:
            for size, end, state in self._windows(found, window):
                self.marks[state].setdefault(size, set()).add(name)
                starts.append(b" ".join(found[end - size : end - size + self.shortest]))
        # The nearest state with windows on the way to the root, itself included.
        self.near = [0] * len(self.next)
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            self.near[state] = state if self.marks[state] else self.near[self.link[state]]
        self.begins = np.unique(shingles(words(list(set(starts)), ALPHANUMERIC), self.shortest)[0])
        self.filter = np.zeros(1 << _FILTER_BITS, bool)
        self.filter[_slot(self.begins)] = True

    def _add(self, sequence: list[bytes]) -> None:
        last = 0
        for word in sequence:
            last = self._extend(last, word)

    def _state(self, length: int, link: int, follow: dict[bytes, int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self.next.append(follow)
        return len(self.next) - 1

    def _extend(self, last: int, word: bytes) -> int:
        known = self.next[last].get(word)
        if known is not None and self.length[known] == self.length[last] + 1:
            return known
        new = None if known is not None else self._state(self.length[last] + 1, 0, {})
        at = last
        while new is not None and at >= 0 and word not in self.next[at]:
            self.next[at][word] = new
            at = self.link[at]
        if at < 0:
            return new
        target = self.next[at][word]
        if self.length[target] != self.length[at] + 1:
            copy = self._state(self.length[at] + 1, self.link[target], dict(self.next[target]))
            self.link[target] = copy
            while at >= 0 and self.next[at].get(word) == target:
                self.next[at][word] = copy
                at = self.link[at]
            target = copy
        if new is None:
            return target
        self.link[new] = target
        return new

    def _windows(self, sequence: list[bytes], window: int) -> Iterator[tuple[int, int, int]]:
        """Size, end and state of each window of an item."""
        size = min(window, len(sequence))
        for end, (length, state) in enumerate(self.stream(sequence), 1):
            if length >= size:
                while self.length[self.link[state]] >= size:
                    state = self.link[state]
                yield size, end, state

    def stream(self, sequence: list[bytes]) -> Iterator[tuple[int, int]]:
        """After each word: the length of the longest match ending there, and its state."""
        state = length = 0
        for word in sequence:
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
            yield length, state

    def hits(self, sequence: list[bytes]) -> tuple[np.ndarray, set]:
        """Which words lie in an occurrence of a window, and the items whose windows occur."""
        hit, names = np.zeros(len(sequence), bool), set()
        for end, (length, state) in enumerate(self.stream(sequence), 1):
            state = self.near[state]
            while state:
                for size, items in self.marks[state].items():
                    if size <= length:
                        hit[end - size : end] = True
                        names |= items
                state = self.near[self.link[state]]
        return hit, names

    def suspects(self, found: Words) -> np.ndarray:
        """Texts in which some run of words begins as a window does."""
        runs, owner = shingles(found, self.shortest)
        likely = np.flatnonzero(self.filter[_slot(runs)])
        return np.unique(owner[likely[np.isin(runs[likely], self.begins)]])


def _slot(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)


def _automata(items: DataFrame, window: int) -> Iterator[Automaton]:
    group, size = [], 0
    for row in items.select(F.col("item_id").cast("string"), F.col("text").cast("binary")).toLocalIterator():
        group.append((row[0], bytes(row[1] or b"")))
        size += len(group[-1][1]) // 6 + 1
        if size >= AUTOMATON_WORDS:
            yield Automaton(group, window)
            group, size = [], 0
    yield Automaton(group, window)


def _cut(text: bytes, hit_spans: list[int]) -> bytes:
    """The text without its hit words and what stands between two of them."""
    spans = [m.span() for m in _WORD.finditer(text.lower())]
    kept, at = [], 0
    for first, after in zip(hit_spans[::2], hit_spans[1::2]):
        kept.append(text[at : spans[first][0]])
        at = spans[after - 1][1]
    return b"".join([*kept, text[at:]])


def _merged(old: list[int], hit: np.ndarray) -> list[int]:
    """Hit word positions as start, end, start, end ..., joined with those found before."""
    hit = hit.copy()
    for start, end in zip(old[::2], old[1::2]):
        hit[start:end] = True
    return np.flatnonzero(np.diff(np.concatenate([[False], hit, [False]]).astype(np.int8))).tolist()


def _marker(shared, schema: StructType, prefix: str) -> Callable:
    """A task that adds to ``n_words``, ``hit_spans`` and ``items`` what one automaton finds."""
    n_words, hit_spans, item_ids = (prefix + name for name in _FOUND)

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = shared.value
        for batch, texts in sliced(batches):
            found = words(texts, ALPHANUMERIC)
            spans, items = (batch.column(name).to_pylist() for name in (hit_spans, item_ids))
            for i in automaton.suspects(found).tolist():
                hit, names = automaton.hits(split_words(texts[i]))
                if names:
                    spans[i] = _merged(spans[i], hit)
                    items[i] = sorted({*items[i], *names} - {None})
            new = {n_words: pa.array(np.diff(found.bounds)), hit_spans: pa.array(spans, pa.list_(pa.int64())), item_ids: pa.array(items, pa.list_(pa.string()))}
            yield pa.RecordBatch.from_arrays([new.get(f.name, batch.column(i)) for i, f in enumerate(schema)], names=schema.names)

    return mark


def find_overlap(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """What each document shares with the items (item_id, text).

    Returns the documents' columns with ``n_words``, ``hit_spans`` (positions of the hit runs of
    words: start, end, start, end ...) and ``items`` (ids of the items whose windows occur), which
    replace columns of these names.
    """
    return _marked(docs, items, window)


def _marked(docs: DataFrame, items: DataFrame, window: int, prefix: str = "", finish: Callable | None = None) -> DataFrame:
    """The documents with what all automata find, in columns whose names begin with ``prefix``.

    With ``finish``, the last automaton's task passes its batches on to it, and the columns are those of ``docs``.
    """
    added = {prefix + name: kind for name, kind in _FOUND.items()}
    marked = docs.withColumns({name: (F.lit(0) if kind == LongType() else F.array()).cast(kind) for name, kind in added.items()})
    schema = StructType([StructField(f.name, added.get(f.name, f.dataType)) for f in marked.schema])
    shared = [docs.sparkSession.sparkContext.broadcast(automaton) for automaton in _automata(items, window)]
    *others, last = [_marker(automaton, schema, prefix) for automaton in shared]
    for mark in others:
        marked = marked.mapInArrow(mark, schema)
    if finish is None:
        return marked.mapInArrow(last, schema)
    return marked.mapInArrow(lambda batches: finish(last(batches)), docs.schema)


def hit_words(spans: str = "hit_spans"):
    """Number of hit words from the positions in ``hit_spans``."""
    return F.expr(f"aggregate({spans}, 0L, (n, at) -> at - n)")


def remove_overlap(docs: DataFrame, items: DataFrame, window: int = WINDOW, max_coverage: float = 0.5) -> DataFrame:
    """Documents without the passages they share with the items.

    A document of which more than ``max_coverage`` is hit goes as a whole; from the others the hit
    passages are cut. Both go by the original text and all items together, however many automata hold
    them. Columns are those of ``docs``; ``n_chars``, where there is one, follows the text.
    """
    names = docs.columns

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in sliced(batches):
            keep, new = np.ones(len(texts), bool), {}
            n_words, spans = (batch.column(f"_overlap_{name}").to_pylist() for name in ("n_words", "hit_spans"))
            for i, found in enumerate(spans):
                if found:
                    keep[i] = sum(found[1::2]) - sum(found[::2]) <= max_coverage * n_words[i]
                    new[i] = _cut(texts[i], found).decode(errors="replace") if keep[i] else ""
            yield _replaced(batch.select(names), new, names).filter(pa.array(keep))

    return _marked(docs, items, window, "_overlap_", cut)


def _replaced(batch: pa.RecordBatch, new: dict[int, str], names: list[str]) -> pa.RecordBatch:
    """The batch with new texts in some rows, and their lengths in ``n_chars``."""
    if not new:
        return batch
    columns = dict(zip(names, batch.columns))
    for name, change in (("text", lambda text, _: text), ("n_chars", lambda text, old: None if old is None else len(text))):
        if name in columns:
            values = columns[name].to_pylist()
            for i, text in new.items():
                values[i] = change(text, values[i])
            columns[name] = pa.array(values, columns[name].type)
    return pa.RecordBatch.from_arrays(list(columns.values()), names=names)
