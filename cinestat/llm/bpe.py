"""Byte-level BPE encoding and decoding with the tokenizers library.

A rank file lists tokens as bytes with their ids. The library works on characters, so each byte gets
a printable character of its own, and every way to join two tokens into a third becomes a merge of
the third one's rank. Most words of a corpus repeat. So a task cuts texts where no token can span the
cut, encodes each distinct piece once, and remembers pieces up to a fixed number.

Decoding looks up each id's bytes. Only their sum is text: one character may be split between tokens,
so bytes are joined before they are read as UTF-8.

Null texts are encoded as empty ones, with no tokens.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import cached_property, lru_cache
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, SparkContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from cinestat.llm.words import sliced

#: What the vocabularies were made with: contractions, words, numbers, signs and white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: White space and what follows it up to the next. Control characters 1C-1F are no white space here.
_PIECE = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")
#: A Python worker remembers about twice as many pieces, those of the last texts among them.
_MOST_PIECES = 200_000


def _characters() -> dict[int, str]:
    """A printable character for each byte: itself, or one from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


class Codec:
    """Encodes and decodes texts by one rank file."""

    def __init__(self, ranks: bytes) -> None:
        rank = {int(i): base64.b64decode(token) for token, i in map(bytes.split, ranks.splitlines()) if token}
        self.bytes_of = [rank.get(i, b"") for i in range(max(rank, default=-1) + 1)]
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    @cached_property
    def library(self) -> Tokenizer:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks already share the cores
        letters = _characters()
        rank = {token: i for i, token in enumerate(self.bytes_of) if token}
        spelled = {token: "".join(letters[b] for b in token) for token in rank}
        merges = sorted(
            (i, rank[token[:cut]], rank[token[cut:]], spelled[token[:cut]], spelled[token[cut:]])
            for token, i in rank.items() for cut in range(1, len(token)) if token[:cut] in rank and token[cut:] in rank)
        library = Tokenizer(models.BPE({spelled[t]: i for t, i in rank.items()}, [m[3:] for m in merges], ignore_merges=True))
        library.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.Split(Regex(SPLIT), "isolated"), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        return library

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text."""
        split = [_PIECE.findall(text) for text in texts]
        if len(self.known) > _MOST_PIECES:  # what is still in use comes back from the older half
            self.known, self.older = {}, self.known
        new = [p for p in set().union(*split) if p not in self.known]
        again = {p: self.older[p] for p in new if p in self.older}
        self.known.update(again)
        new = [p for p in new if p not in again]
        ids = (np.array(e.ids, "<u4").tobytes() for e in self.library.encode_batch_fast(new, add_special_tokens=False))
        self.known.update(zip(new, ids))
        return [np.frombuffer(b"".join(map(self.known.__getitem__, found)), "<u4") for found in split]

    def decode(self, ids: np.ndarray) -> bytes:
        """The text's bytes. Ids that the file does not list stand for nothing."""
        n = len(self.bytes_of)
        return b"".join([self.bytes_of[i] for i in ids.tolist() if i < n])

    def offsets(self, text: str, ids: np.ndarray) -> np.ndarray:
        """For each token, the character in which its first byte lies."""
        sizes = np.array([len(self.bytes_of[i]) for i in ids.tolist()], np.int64)
        begins_character = (np.frombuffer(text.encode(), np.uint8) & 0xC0) != 0x80
        return (np.cumsum(begins_character) - 1)[np.cumsum(sizes) - sizes] if len(ids) else sizes


@lru_cache(maxsize=1)
def _shared(context: SparkContext, ranks: bytes) -> Broadcast:
    """One broadcast of a rank file, so that encoding and decoding share the codecs that depend on it."""
    return context.broadcast(ranks)


_CODECS: WeakKeyDictionary[Broadcast, Codec] = WeakKeyDictionary()


def _codec(ranks: Broadcast) -> Codec:
    """One codec for each Python worker, so that tasks share its tables and the pieces it knows.

    A worker gives up a broadcast when it goes on to tasks that do not use it, and the codec with it.
    """
    if ranks not in _CODECS:
        _CODECS[ranks] = Codec(ranks.value)
    return _CODECS[ranks]


def _with_column(batch: pa.RecordBatch, new: dict[str, pa.Array], names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([new[name] if name in new else batch.column(i) for i, name in enumerate(names)], names=names)


def encode(docs: DataFrame, ranks: bytes, offsets: bool = False) -> DataFrame:
    """Adds ``tokens`` to the documents (text): token ids as little-endian unsigned 32-bit integers.

    With ``offsets`` also ``token_starts``, the character in which each token begins. Both replace
    columns of their names.
    """
    shared = _shared(docs.sparkSession.sparkContext, ranks)
    filled = docs.withColumn("tokens", F.lit(b""))
    if offsets:
        filled = filled.withColumn("token_starts", F.array().cast("array<bigint>"))
    names = filled.columns

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _codec(shared)
        for batch, texts in sliced(batches):
            texts = [t.decode(errors="replace") for t in texts]
            ids = coder.encode(texts)
            new = {"tokens": pa.array([i.tobytes() for i in ids], pa.binary())}
            if offsets:
                new["token_starts"] = pa.array([coder.offsets(t, i) for t, i in zip(texts, ids)], pa.list_(pa.int64()))
            yield _with_column(batch, new, names)

    return filled.mapInArrow(encoded, filled.schema)


def decode(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Adds ``decoded``, the bytes that ``tokens`` stand for; null gives none."""
    shared = _shared(docs.sparkSession.sparkContext, ranks)
    filled = docs.withColumn("decoded", F.lit(b""))
    names = filled.columns

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _codec(shared)
        for batch, tokens in sliced(batches, "tokens"):
            texts = [coder.decode(np.frombuffer(t, "<u4")) for t in tokens]
            yield _with_column(batch, {"decoded": pa.array(texts, pa.binary())}, names)

    return filled.mapInArrow(decoded, filled.schema)
