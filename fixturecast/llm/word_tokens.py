"""Token ids of whole texts under a lower-casing BPE vocabulary with word ends.

The vocabulary file is one of the tokenizers library (JSON). Texts are cut at blanks and line
ends, which no token spans. New words of common Latin letters, digits and signs are merged
together as one ragged array; the library itself encodes all others, so every rule of the file
(normal forms, special tokens in a text) holds.
"""

from __future__ import annotations

import json
import re

import numpy as np
import pyarrow as pa
import regex

from fixturecast.llm.ragged_merge import MergeTable, merge_all
from fixturecast.llm.word_index import WordTokens, cut, kept, text_bytes

# Words whose lower case and normal form need no library: ASCII signs and Latin-1 letters.
_COMMON = re.compile(r"[!-~À-ÖØ-öø-ÿ]*")


def byte_characters() -> dict[int, str]:
    """The printable character that byte-level vocabularies write for each byte: itself where it
    is printable in Latin-1, and the next free character from 256 on for the others."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in plain]
    return {byte: chr(byte) for byte in plain} | {byte: chr(256 + n) for n, byte in enumerate(others)}


class WordVocabulary:
    """Encodes words as the library would encode them between blanks."""

    def __init__(self, file: str):
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_str(file)
        described = json.loads(file)
        model = described["model"]
        ids, end = model["vocab"], model["end_of_word_suffix"]
        kinds = [x["type"] for x in described["normalizer"]["normalizers"]]
        if not end or kinds != ["NFC", "Replace", "Lowercase"]:
            raise ValueError("not a lower-casing vocabulary with word ends")
        self.words = regex.compile(described["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.special = [token["content"] for token in described["added_tokens"]]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.table = MergeTable.of(
            max(ids.values()) + 1, {(ids[a], ids[b]): (rank, ids[a + b]) for rank, (a, b) in enumerate(merges)}
        )
        characters = byte_characters()
        self.inside = np.array([ids[characters[byte]] for byte in range(256)], np.int32)
        self.last = np.array([ids[characters[byte] + end] for byte in range(256)], np.int32)

    def encode(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, one after the other, and how many each has."""
        texts = [word.decode() for word in words]
        common = [bool(_COMMON.fullmatch(t)) and not any(s in t for s in self.special) for t in texts]
        parts = [self.words.findall(t.lower()) if c else [] for t, c in zip(texts, common)]
        encoded = [part.encode() for of_word in parts for part in of_word]
        data = np.frombuffer(b"".join(encoded), np.uint8)
        lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
        symbols = self.inside[data]
        ends = np.cumsum(lengths) - 1
        symbols[ends] = self.last[data[ends]]
        ids, left = merge_all(symbols, lengths, self.table)
        word = np.repeat(np.arange(len(words)), list(map(len, parts)))
        sizes = np.bincount(word, left, len(words)).astype(np.int64)
        if rare := [n for n, c in enumerate(common) if not c]:
            found = self.library.encode_batch([texts[n] for n in rare], add_special_tokens=False)
            owner = np.repeat(rare, [len(x.ids) for x in found])
            ids = np.concatenate([ids, np.array([i for x in found for i in x.ids], np.int32)])
            order = np.argsort(np.concatenate([np.repeat(np.arange(len(words)), sizes), owner]), kind="stable")
            ids = ids[order]
            sizes[rare] = [len(x.ids) for x in found]
        return ids.astype(np.uint32), sizes


def word_tokens(texts: pa.Array, file: str) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts, one after the other, and the number of ids of each text (null: 0)."""
    tokens = kept(("words", hash(file)), lambda: WordTokens(WordVocabulary(file).encode))
    data, offsets = text_bytes(texts)
    blank = np.flatnonzero((data == 32) | (data == 10))
    # A blank that starts a text would cut before it; one empty word stands there instead.
    return tokens.tokens(cut(data, offsets, blank, 1))
