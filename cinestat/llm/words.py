"""Word hashes of many texts at once, for operators that run over Arrow batches.

Texts are UTF-8 bytes. A 256-entry table maps every byte to its normal form, with 0 for
separators, so lower-casing A-Z and splitting are one table look-up. A word's 64-bit hash comes
from prefix sums of a polynomial, so no word ever becomes a Python object.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)

#: Texts are worked on in slices of about this many bytes, which bounds a task's memory.
SLICE_BYTES = 1 << 18


def byte_table(separators: bytes) -> np.ndarray:
    """Each byte's normal form: A-Z in lower case, 0 for the separators."""
    table = np.arange(256, dtype=np.uint8)
    table[0] = 0xFF  # a byte that UTF-8 never holds stands for NUL
    table[ord("A") : ord("Z") + 1] += 32
    table[np.frombuffer(separators, np.uint8)] = 0
    return table


#: Words are runs of anything but ASCII white space.
SPACED = byte_table(b" \t\n\v\f\r")
#: Words are runs of ASCII letters, digits and everything beyond ASCII.
ALPHANUMERIC = byte_table(bytes(b for b in range(128) if not chr(b).isalnum()))


@dataclass
class Words:
    """Words of several texts: those of text i are at bounds[i]:bounds[i + 1]."""

    hashes: np.ndarray  # uint64
    starts: np.ndarray  # byte offsets within the text
    bounds: np.ndarray
    stems: np.ndarray  # hashes of the words' first bytes, a row for each length; 0 for shorter words

    def text_index(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


class _Powers:
    """Powers of the base and of its inverse, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = 1 << (n - 1).bit_length()
            steps = np.full(size, _BASE, np.uint64), np.full(size, _INVERSE, np.uint64)
            steps[0][0] = steps[1][0] = 1
            self.up, self.down = (np.multiply.accumulate(x) for x in steps)
        return self.up, self.down


_POWERS = _Powers()


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each value's bits over all 64 (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _spans(data: bytes, table: np.ndarray, stems: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Start of each word of one piece of bytes, and the hashes of the word and its stems."""
    normal = table[np.frombuffer(data, np.uint8)]
    inside = np.zeros(len(normal) + 2, bool)
    inside[1:-1] = normal != 0
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    up, down = _POWERS.upto(len(normal) + 1)
    sums = np.zeros(len(normal) + 1, np.uint64)
    np.cumsum(normal * up[: len(normal)], out=sums[1:])
    hashes = [mix((sums[ends] - sums[starts]) * down[starts])]
    for size in stems:
        first = mix((sums[np.minimum(starts + size, ends)] - sums[starts]) * down[starts])
        hashes.append(np.where(ends - starts >= size, first, np.uint64(0)))
    return starts, np.stack(hashes)


def words(texts: list[bytes], table: np.ndarray, stems: tuple[int, ...] = ()) -> Words:
    """All words of the texts, with hashes of their first bytes for each length in ``stems``.

    A text of many slices is cut at white space and put together again.
    """
    if len(texts) == 1 and len(texts[0]) > 2 * SLICE_BYTES:
        found = [(at + starts, hashes) for at, piece in _pieces(texts[0]) for starts, hashes in [_spans(piece, table, stems)]]
        hashes = np.concatenate([x[1] for x in found], axis=1)
        return Words(hashes[0], np.concatenate([x[0] for x in found]), np.array([0, hashes.shape[1]]), hashes[1:])
    starts, hashes = _spans(b"\n".join(texts), table, stems)
    begins = np.cumsum([0] + [len(x) + 1 for x in texts])
    bounds = np.searchsorted(starts, begins)
    return Words(hashes[0], starts - np.repeat(begins[:-1], np.diff(bounds)), bounds, hashes[1:])


def _pieces(text: bytes) -> Iterator[tuple[int, bytes]]:
    """Slices of a long text that end before a space or line break, with their offsets."""
    at = 0
    while at < len(text):
        end = at + SLICE_BYTES
        if end < len(text):
            cut = max(text.rfind(b" ", at + 1, end), text.rfind(b"\n", at + 1, end))
            if cut < 0:  # one word longer than a slice stays whole
                after = [x for x in (text.find(b" ", end), text.find(b"\n", end)) if x >= 0]
                cut = min(after, default=len(text))
            end = cut
        yield at, text[at:end]
        at = end


def shingles(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words and the index of their text.

    A text with fewer words, but not none, gives one shingle of all its words.
    """
    n = np.diff(found.bounds)
    hashes, owner = found.hashes, found.text_index()
    runs = np.full(max(0, len(hashes) - size + 1), size, np.uint64)
    for k in range(size):
        runs = runs * np.uint64(_BASE) + hashes[k : k + len(runs)]
    whole = owner[: len(runs)] == owner[size - 1 :] if len(runs) else np.zeros(0, bool)
    short = np.flatnonzero((n > 0) & (n < size))
    rest = np.zeros(len(short), np.uint64)
    for j, i in enumerate(short):
        run = n[i]
        for h in hashes[found.bounds[i] : found.bounds[i + 1]].tolist():
            run = (int(run) * _BASE + h) % (1 << 64)
        rest[j] = run
    return mix(np.concatenate([runs[whole], rest])), np.concatenate([owner[: len(runs)][whole], short])


def sliced(batches: Iterator[pa.RecordBatch], column: str = "text", lower: bool = False) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Arrow batches in slices of about SLICE_BYTES of text, with the texts as bytes; null is empty.

    With ``lower``, letters of all scripts are in lower case.
    """
    for batch in batches:
        texts = batch.column(column)
        sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        at = 0
        while at < batch.num_rows:
            before = sizes[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(sizes, before + SLICE_BYTES, side="right")))
            some = texts.slice(at, end - at)
            yield batch.slice(at, end - at), (pc.utf8_lower(some) if lower else some).cast(pa.binary()).fill_null(b"").to_pylist()
            at = end
        pa.default_memory_pool().release_unused()
