"""Byte-level BPE encoding and decoding by prefix dynamic programming.

For every prefix of a byte string, exactly one token can end its encoding: the one that neither
merges with the last token before it nor would have been built otherwise. Keeping that token for
each prefix makes the whole encoding readable from the end, lets bytes be appended without
encoding anew, and after an edit only the prefixes near it are worked out again.
"""

from __future__ import annotations

import base64
import hashlib
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fixturecast.llm.arrow import map_slices
from fixturecast.llm.word_index import PRIME, HashTable, Spans, WordTokens, cut, hashes, kept, text_bytes

# How the vocabularies cut a text before any merge: contractions, words, numbers and signs, each
# with one blank before it, and runs of white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Longer matches are worked out one by one, so that they don't hold up the others.
LONG_MATCH = 64

ALWAYS, NEVER = -1, 1 << 40


class ByteVocabulary:
    """Tokens and their ranks, read from a rank file (a base64 token and its rank on each line)."""

    def __init__(self, file: bytes):
        self.ranks = {base64.b64decode(a): int(b) for a, b in (line.split() for line in file.splitlines() if line)}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.longest = max(map(len, self.ranks))
        self._halves: dict[int, tuple[int, int] | None] = {}
        self._edges: tuple[dict, dict] = ({}, {})
        self._fits: dict[int, bool] = {}
        self._pairs = HashTable()
        self.sizes = np.zeros(max(self.tokens) + 1, np.int64)
        self.sizes[list(self.tokens)] = list(map(len, self.tokens.values()))
        ends = np.cumsum(list(map(len, self.ranks)))
        spans = Spans(np.frombuffer(b"".join(self.ranks), np.uint8), np.r_[0, ends[:-1]], ends, ends)
        self.by_hash = HashTable()
        self.by_hash.add(hashes(spans), np.array(list(self.ranks.values()), np.int32))

    def halves(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge makes ``token``; None for a single byte."""
        if token not in self._halves:
            parts = [self.tokens[token][i : i + 1] for i in range(len(self.tokens[token]))]
            while len(parts) > 2:
                ranks = [self.ranks.get(a + b, NEVER) for a, b in pairwise(parts)]
                at = min(range(len(ranks)), key=ranks.__getitem__)
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
            self._halves[token] = (self.ranks[parts[0]], self.ranks[parts[1]]) if len(parts) == 2 else None
        return self._halves[token]

    def edge(self, token: int, side: int) -> list[tuple[bytes, int, int]]:
        """What stands at one end of ``token`` while it is built: (its bytes, since rank, until rank)."""
        known = self._edges[side].get(token)
        if known is None:
            part, until, known = token, NEVER, []
            while parts := self.halves(part):
                known.append((self.tokens[part], part, until))
                part, until = parts[side], part
            known.append((self.tokens[part], ALWAYS, until))
            self._edges[side][token] = known
        return known

    def fits(self, left: int, right: int) -> bool:
        """Whether the two tokens stay apart when their bytes are encoded together: no merge of
        what meets at their border comes before the merges that build the tokens themselves."""
        pair = left << 32 | right
        known = self._fits.get(pair)
        if known is None:
            known, get = True, self.ranks.get
            begins = self.edge(right, 0)
            for a, a_since, a_until in self.edge(left, 1):
                for b, b_since, b_until in begins:
                    if a_since < b_until and b_since < a_until:
                        rank = get(a + b)
                        if rank is not None and rank < a_until and rank <= b_until:
                            known = False
                            break
                if not known:
                    break
            self._fits[pair] = known
        return known

    def last_token(self, data: bytes, end: int, last: list[int]) -> int:
        """The token that ends the encoding of ``data[:end]``, given those of shorter prefixes."""
        get, fits = self.ranks.get, self.fits
        for start in range(max(0, end - self.longest), end):
            token = get(data[start:end])
            if token is not None and (start == 0 or fits(last[start], token)):
                return token
        raise ValueError(f"the vocabulary lacks the byte {data[end - 1]}")

    def encode(self, data: bytes) -> list[int]:
        return [self.ranks[data]] if data in self.ranks else PrefixTokens(self, data).ids()

    def encode_all(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Works out the last tokens of all words' prefixes together, the shortest first. Returns
        the ids of all words, one after the other, and how many each has."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        starts = np.cumsum(lengths) - lengths
        data = np.frombuffer(b"".join(words), np.uint8)
        word = np.repeat(np.arange(len(words)), lengths)
        room = np.repeat(starts + lengths, lengths) - np.arange(len(data))
        found = []  # every token that occurs: its start, its length and the token
        at = np.arange(len(data))
        for size in range(1, min(self.longest, int(lengths.max(initial=0))) + 1):
            at = at[room[at] >= size]
            tokens = self.by_hash.get(hashes(Spans(data, at, at + size, at)))
            there = np.flatnonzero(tokens >= 0)
            found.append((at[there], np.full(len(there), size), tokens[there]))
        begin, size, token = (np.concatenate(x) for x in zip(*found))
        # Prefixes of each word, the empty one included, lie side by side.
        before = begin + word[begin]
        prefix = begin - starts[word[begin]] + size
        order = np.argsort(prefix, kind="stable")
        last = np.full(len(data) + len(words), ALWAYS, np.int64)
        for rows in np.split(order, np.cumsum(np.bincount(prefix))[:-1]):
            left = last[before[rows]]
            rows = rows[(left < 0) | self._all_fit(left, token[rows])]
            last[before[rows] + size[rows]] = token[rows]
        ends, at, parts = starts + np.arange(len(words)) + lengths, np.flatnonzero(lengths), []
        while len(at):  # read every word from its end
            tokens = last[ends[at]]
            parts.append((at, tokens))
            ends[at] -= self.sizes[tokens]
            at = at[ends[at] > starts[at] + at]
        if not parts:
            return np.empty(0, np.uint32), np.zeros(len(words), np.int64)
        owner, ids = (np.concatenate(x[::-1]) for x in zip(*parts))
        order = np.argsort(owner, kind="stable")
        return ids[order].astype(np.uint32), np.bincount(owner, minlength=len(words))

    def _all_fit(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = (np.maximum(left, 0).astype(np.uint64) << np.uint64(32) | right.astype(np.uint64)) + np.uint64(1)
        keys *= PRIME
        known = self._pairs.get(keys)
        if len(new := np.flatnonzero((known < 0) & (left >= 0))):
            fresh, first = np.unique(keys[new], return_index=True)
            pairs = zip(left[new[first]].tolist(), right[new[first]].tolist())
            self._pairs.add(fresh, np.fromiter((self.fits(a, b) for a, b in pairs), np.int32, len(fresh)))
            known = self._pairs.get(keys)
        return known == 1


class PrefixTokens:
    """The encoding of one byte string that can grow and be edited; text is not cut beforehand."""

    def __init__(self, vocabulary: ByteVocabulary, data: bytes = b""):
        self.vocabulary, self.data, self.last = vocabulary, b"", [ALWAYS]
        self.append(data)

    def append(self, data: bytes) -> None:
        self.data += data
        for end in range(len(self.last), len(self.data) + 1):
            self.last.append(self.vocabulary.last_token(self.data, end, self.last))

    def replace(self, start: int, stop: int, new: bytes) -> int:
        """Puts ``new`` in place of ``data[start:stop]``; returns how many prefixes it worked out."""
        before, shift = self.last, len(new) - (stop - start)
        self.data = self.data[:start] + new + self.data[stop:]
        self.last, same = before[: start + 1], 0
        for end in range(start + 1, len(self.data) + 1):
            self.last.append(self.vocabulary.last_token(self.data, end, self.last))
            after = end - start - len(new)
            same = same + 1 if after > 0 and self.last[end] == before[end - shift] else 0
            if same >= self.vocabulary.longest:
                # No token reaches back over so many unchanged prefixes: the rest stays as it was.
                self.last += before[end - shift + 1 :]
                return end - start
        return len(self.data) - start

    def ids(self) -> list[int]:
        ids, end = [], len(self.data)
        while end:
            ids.append(self.last[end])
            end -= len(self.vocabulary.tokens[ids[-1]])
        return ids[::-1]


class TextEncoder:
    """Encodes the words of texts: each match of the split pattern on its own."""

    def __init__(self, file: bytes, pattern: str):
        self.vocabulary = ByteVocabulary(file)
        # White space as Unicode defines it, without the separators U+001C to U+001F.
        self.split = regex.compile(pattern.replace(r"[^\s", r"[^\p{White_Space}").replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}"))

    def encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        parts = [self.split.findall(word.decode()) for word in words]
        matches = [match.encode() for part in parts for match in part]
        word = np.repeat(np.arange(len(words)), list(map(len, parts)))
        ids, sizes = self.vocabulary.encode_all([m if len(m) <= LONG_MATCH else b"" for m in matches])
        if long := [n for n, match in enumerate(matches) if len(match) > LONG_MATCH]:
            split = np.split(ids, np.cumsum(sizes)[:-1])
            for n in long:
                split[n] = np.array(self.vocabulary.encode(matches[n]), np.uint32)
                sizes[n] = len(split[n])
            ids = np.concatenate(split)
        return ids, np.bincount(word, sizes, len(words)).astype(np.int64)


# For each byte: whether it is surely (part of) no white space, before or after a blank.
_SOLID_BEFORE = np.isin(np.arange(256), np.arange(33, 127))
_SOLID_AFTER = np.isin(np.arange(256), [*range(33, 127), *range(0xC3, 0xE1), *range(0xE4, 0xF5)])


def blank_led_words(texts: pa.Array) -> Spans:
    """Texts cut before a blank wherever no match of the split pattern can reach across: the
    blank starts a run of white space, or is the last of one."""
    data, offsets = text_bytes(texts)
    blank = np.flatnonzero(data[1:-1] == 32) + 1
    return cut(data, offsets, blank[_SOLID_BEFORE[data[blank - 1]] | _SOLID_AFTER[data[blank + 1]]], 0)


def _binary(ids: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """One value of little-endian unsigned 32-bit ids for each text."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes * 4, out=offsets[1:])
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(ids, "<u4"))]
    return pa.Array.from_buffers(pa.large_binary(), len(sizes), buffers).cast(pa.binary())


def _encode_slice(part: pa.RecordBatch, file: bytes, pattern: str, digest: str) -> pa.RecordBatch:
    encoder = kept(("bytes", digest, pattern), lambda: WordTokens(TextEncoder(file, pattern).encode))
    ids, sizes = encoder.tokens(blank_led_words(part.column(1)))
    return pa.RecordBatch.from_arrays([part.column(0), _binary(ids, sizes)], ["id", "ids"])


def encode_texts(
    texts: DataFrame,
    ranks_file: str,
    pattern: str = SPLIT_PATTERN,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """One row (id, ids) for each row of ``texts``; ``ids`` are little-endian unsigned 32-bit numbers.

    ``ranks_file`` is read on the driver. Special tokens are never written; their strings in a text
    are ordinary text. A null text counts as an empty one, with no ids. Repeated rows and ids stay,
    each with its own result; other columns are ignored. An empty table gives an empty result.
    """
    with open(ranks_file, "rb") as file:
        ranks = file.read()
    rows = texts.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    run = partial(_encode_slice, file=ranks, pattern=pattern, digest=hashlib.sha256(ranks).hexdigest())
    kind = rows.schema["id"].dataType.simpleString()
    return map_slices(rows, run, f"id {kind}, ids binary").withColumnRenamed("id", id_column)


def _decode_slice(part: pa.RecordBatch, file: bytes, digest: str) -> pa.RecordBatch:
    tokens = kept(("tokens", digest), lambda: ByteVocabulary(file).tokens)
    texts = [
        b"".join(map(tokens.__getitem__, np.frombuffer(ids, "<u4").tolist())) if ids else b""
        for ids in part.column(1).to_pylist()
    ]
    return pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(texts, pa.binary())], ["id", "ids", "bytes"])


def decode_ids(encoded: DataFrame, ranks_file: str, id_column: str = "doc_id") -> DataFrame:
    """Adds to rows (id, ids) of ``encode_texts`` the bytes that their ids stand for. Null ids give
    no bytes; an id outside the vocabulary fails the job."""
    with open(ranks_file, "rb") as file:
        ranks = file.read()
    rows = encoded.select(F.col(id_column).alias("id"), "ids")
    run = partial(_decode_slice, file=ranks, digest=hashlib.sha256(ranks).hexdigest())
    kind = rows.schema["id"].dataType.simpleString()
    return map_slices(rows, run, f"id {kind}, ids binary, bytes binary").withColumnRenamed("id", id_column)
