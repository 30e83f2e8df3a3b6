"""Distinct words of a corpus, numbered as they appear, in each Spark worker process.

A corpus repeats its words far more often than it brings new ones. Tokenizers and language models
therefore solve the new words of a slice in one batch and look all others up. Words are spans of a
byte array, found by a 64-bit hash in a numpy table, so no Python object is made for a known word.
Two different words share a hash with a chance of about n**2 / 2**65 for n distinct words.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from typing import Any

import numpy as np
import pyarrow as pa

# Distinct words after which an index starts afresh, and the bytes of long words that count as one
# more. This bounds memory alone; results do not depend on it.
MOST_WORDS = 2_000_000
BYTES_PER_WORD = 64
# New words solved at a time; small blocks keep the working arrays in the processor's cache.
BLOCK_WORDS = 4096

PRIME = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Spans:
    """Words of some texts: ``data[starts[i] : ends[i]]``, in order; ``counts`` words per text."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array and the n + 1 offsets of its texts; null counts as empty."""
    texts = (texts.fill_null("") if texts.null_count else texts).cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(offsets) or offsets[-1] == offsets[0]:
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def cut(data: np.ndarray, offsets: np.ndarray, at: np.ndarray, dropped: int) -> Spans:
    """Cuts texts at the positions ``at`` (ascending, none at a text's start), leaving out that
    many bytes there. Every text has one word more than cuts; an empty text has one empty word."""
    inner = np.searchsorted(at, offsets)
    starts = np.insert(at + dropped, inner[:-1], offsets[:-1])
    ends = np.insert(at, inner[1:], offsets[1:])
    return Spans(data, starts, ends, np.diff(inner) + 1)


def hashes(spans: Spans) -> np.ndarray:
    """A 64-bit hash of each word, never 0."""
    padded = np.concatenate([spans.data, np.zeros(8, np.uint8)])
    eights = np.ndarray(len(spans.data) + 1, "<u8", padded, strides=(1,))
    at, left = spans.starts, spans.ends - spans.starts
    out = (left.astype(np.uint64) + np.uint64(1)) * PRIME
    rows: Any = slice(None)
    while True:
        part = eights[at]
        short = left < 8
        part[short] &= (np.uint64(1) << (left[short].astype(np.uint64) * np.uint64(8))) - np.uint64(1)
        mixed = (out[rows] ^ part) * PRIME
        out[rows] = mixed ^ (mixed >> np.uint64(29))
        more = np.flatnonzero(left > 8)
        if not len(more):
            return np.maximum(out * PRIME, np.uint64(1))
        rows = more if isinstance(rows, slice) else rows[more]
        at, left = at[more] + 8, left[more] - 8


class Growing:
    """A numpy array to append to."""

    def __init__(self, dtype: Any, *width: int):
        self.rows, self.size = np.empty((1024, *width), dtype), 0

    def extend(self, rows: np.ndarray) -> None:
        if self.size + len(rows) > len(self.rows):
            grown = np.empty((2 * (self.size + len(rows)), *self.rows.shape[1:]), self.rows.dtype)
            grown[: self.size] = self.rows[: self.size]
            self.rows = grown
        self.rows[self.size : self.size + len(rows)] = rows
        self.size += len(rows)


class HashTable:
    """Numbers by 64-bit hash (never 0), looked up and added for whole arrays."""

    def __init__(self) -> None:
        self.keys, self.numbers, self.size = np.zeros(1 << 12, np.uint64), np.zeros(1 << 12, np.int32), 0

    def get(self, wanted: np.ndarray) -> np.ndarray:
        """The number of each hash; -1 where there is none."""
        slots = self._slots(wanted)
        return np.where(self.keys[slots] == wanted, self.numbers[slots], np.int32(-1))

    def add(self, fresh: np.ndarray, numbers: np.ndarray) -> None:
        """``fresh``: distinct hashes that are not in the table."""
        self.size += len(fresh)
        if 2 * self.size > len(self.keys):
            kept = np.flatnonzero(self.keys)
            fresh, numbers = np.concatenate([self.keys[kept], fresh]), np.concatenate([self.numbers[kept], numbers])
            slots = 1 << int(4 * self.size - 1).bit_length()
            self.keys, self.numbers = np.zeros(slots, np.uint64), np.zeros(slots, np.int32)
        while len(fresh):
            slots = self._slots(fresh)
            self.keys[slots] = fresh  # of several for one free slot, the last stays
            stays = self.keys[slots] == fresh
            self.numbers[slots[stays]] = numbers[stays]
            fresh, numbers = fresh[~stays], numbers[~stays]

    def _slots(self, wanted: np.ndarray) -> np.ndarray:
        """Where each hash is, or the free slot where it belongs."""
        mask = len(self.keys) - 1
        slots = (wanted >> np.uint64(20)).astype(np.int64) & mask
        there = self.keys[slots]
        off = np.flatnonzero((there != wanted) & (there != 0))
        while len(off):
            slots[off] = (slots[off] + 1) & mask
            there = self.keys[slots[off]]
            off = off[(there != wanted[off]) & (there != 0)]
        return slots


@dataclass
class WordIndex:
    """Numbers words from 0. ``learn`` gets the new words, in the order of their numbers;
    ``forget`` is called when numbering starts afresh."""

    learn: Callable[[list[bytes]], None]
    forget: Callable[[], None]
    most: int = MOST_WORDS
    table: HashTable = field(default_factory=HashTable)
    weight: int = 0

    def find(self, spans: Spans) -> np.ndarray:
        """The number of each word. Valid until the next call."""
        if self.weight > self.most:
            self.forget()
            self.table, self.weight = HashTable(), 0
        wanted = hashes(spans)
        numbers = self.table.get(wanted)
        new = np.flatnonzero(numbers < 0)
        if len(new):
            fresh, first = np.unique(wanted[new], return_index=True)
            first = new[first]
            for at in range(0, len(first), BLOCK_WORDS):
                block = first[at : at + BLOCK_WORDS]
                self.learn([spans.data[a:b].tobytes() for a, b in zip(spans.starts[block], spans.ends[block])])
            self.table.add(fresh, np.arange(self.table.size, self.table.size + len(fresh), dtype=np.int32))
            self.weight += len(fresh) + int((spans.ends[first] - spans.starts[first]).sum()) // BYTES_PER_WORD
            numbers[new] = self.table.get(wanted[new])
        return numbers


class WordSums:
    """Sums a row of numbers per word over each text. ``solve`` gives the rows of new words."""

    def __init__(self, solve: Callable[[list[bytes]], np.ndarray], dtype: Any, *width: int):
        self.solve, self.kind = solve, (dtype, *width)
        self.index = WordIndex(lambda words: self.rows.extend(self.solve(words)), self._forget)
        self._forget()

    def _forget(self) -> None:
        self.rows = Growing(*self.kind)

    def sums(self, spans: Spans) -> np.ndarray:
        """One row for each text; every text has a word at least."""
        if not len(spans.counts):
            return np.empty((0, *self.kind[1:]), self.kind[0])
        found = self.index.find(spans)
        return np.add.reduceat(self.rows.rows[found], np.cumsum(spans.counts) - spans.counts)


class WordTokens:
    """Joins the token ids of the words of each text. ``solve`` gives the ids of new words, one
    after the other, and how many each has."""

    def __init__(self, solve: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]):
        self.solve = solve
        self.index = WordIndex(self._learn, self._forget)
        self._forget()

    def _forget(self) -> None:
        self.ids, self.firsts, self.sizes = Growing(np.uint32), Growing(np.int64), Growing(np.int32)

    def _learn(self, words: list[bytes]) -> None:
        ids, sizes = self.solve(words)
        self.firsts.extend(self.ids.size + np.cumsum(sizes) - sizes)
        self.sizes.extend(sizes)
        self.ids.extend(ids)

    def tokens(self, spans: Spans) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after the other, and the number of ids of each text."""
        if not len(spans.counts):
            return np.empty(0, np.uint32), np.empty(0, np.int64)
        found = self.index.find(spans)
        firsts, sizes = self.firsts.rows[found], self.sizes.rows[found].astype(np.int64)
        ends = np.cumsum(sizes)
        at = np.arange(ends[-1]) + np.repeat(firsts - (ends - sizes), sizes)
        return self.ids.rows[at], np.add.reduceat(sizes, np.cumsum(spans.counts) - spans.counts)


_kept: dict[Any, Any] = {}


def kept(key: Any, make: Callable[[], Any]) -> Any:
    """What ``make`` made for ``key`` in this worker process; only the last key is kept."""
    if key not in _kept:
        _kept.clear()
        _kept[key] = make()
    return _kept[key]
