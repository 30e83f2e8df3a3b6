"""Token counts of whole texts under a SentencePiece BPE vocabulary.

A text is cut before every run of spaces, where no piece can reach across. The distinct words of a
slice of rows are then merged together as one ragged array (see ragged_merge), and the symbols
that survive are counted.
"""

from __future__ import annotations

import hashlib
import re
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fixturecast.llm.arrow import map_slices
from fixturecast.llm.ragged_merge import MergeTable, merge_all
from fixturecast.llm.word_index import Spans, WordSums, cut, kept, text_bytes

SPACE = "▁"  # how SentencePiece writes a space


class PieceVocabulary:
    """The pieces of a SentencePiece BPE model with byte fallback, as a merge table.

    Raises ValueError for models whose counts would need other rules: no byte fallback, a
    normalizer that changes texts, or pieces with a space after another character.
    """

    def __init__(self, model: bytes):
        import sentencepiece

        reader = sentencepiece.SentencePieceProcessor(model_proto=model)
        if not any(map(reader.is_byte, range(reader.get_piece_size()))):
            raise ValueError("the model has no byte fallback")
        if reader.normalize(" a  B\nﬁ ") != f"{SPACE * 2}a{SPACE * 2}B\nﬁ{SPACE}":
            raise ValueError("the model's normalizer changes texts")
        plain = {
            reader.id_to_piece(i): -reader.get_score(i)
            for i in range(reader.get_piece_size())
            if not (reader.is_control(i) or reader.is_unknown(i) or reader.is_byte(i) or reader.is_unused(i))
        }
        if any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in plain):
            raise ValueError("the model has pieces that reach over a space")
        symbols = {piece: n for n, piece in enumerate(plain)}
        order = {cost: n for n, cost in enumerate(sorted(set(plain.values())))}
        self.table = MergeTable.of(
            len(symbols),
            {
                (symbols[left], symbols[right]): (order[cost], symbols[piece])
                for piece, cost in plain.items()
                for cut in range(1, len(piece))
                if (left := piece[:cut]) in symbols and (right := piece[cut:]) in symbols
            },
        )
        #: Symbol of each character; -1 for those spelled as bytes.
        self.characters = np.full(0x110000, -1, np.int32)
        for piece, n in symbols.items():
            if len(piece) == 1:
                self.characters[ord(piece)] = n
        # Neighbours that no piece holds side by side never meet in a merge.
        self.neighbours = np.unique([ord(a) << 21 | ord(b) for p in plain for a, b in zip(p, p[1:])])

    def count(self, words: list[bytes]) -> np.ndarray:
        """Tokens of each word, with the space before it."""
        texts = [SPACE + word.decode().replace(" ", SPACE) for word in words]
        code = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32).astype(np.int64)
        word = np.repeat(np.arange(len(texts)), list(map(len, texts)))
        symbols = self.characters[code]
        spelled = np.where(symbols >= 0, 0, 1 + (code > 0x7F) + (code > 0x7FF) + (code > 0xFFFF))
        pair = code[:-1] << 21 | code[1:]
        found = np.minimum(np.searchsorted(self.neighbours, pair), len(self.neighbours) - 1)
        start = np.r_[True, (self.neighbours[found] != pair) | (word[:-1] != word[1:])]
        starts = np.flatnonzero(start)
        left, sizes = merge_all(symbols, np.diff(np.r_[starts, len(code)]), self.table)
        tokens = np.bincount(word[starts], sizes, len(words))
        # A character spelled as bytes survives as one symbol and counts for each byte.
        tokens += np.bincount(word, spelled - (symbols < 0), len(words))
        return tokens.astype(np.int64)


def text_words(texts: pa.Array) -> Spans:
    """Texts cut before every run of spaces; the first space of a run belongs to no word."""
    if pc.any(pc.match_substring(texts, SPACE)).as_py():
        texts = pc.replace_substring(texts, SPACE, " ")
    data, offsets = text_bytes(texts)
    space = data == 32
    at = np.flatnonzero(space[1:] & ~space[:-1]) + 1
    return cut(data, offsets, np.setdiff1d(at, offsets, assume_unique=False), 1)


def count_tokens(texts: DataFrame, model_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row (id, n_bytes, n_tokens) for each row of ``texts``, in a single pass without a shuffle.

    ``model_file`` is read on the driver. Counts are those of the library without begin, end or
    other added tokens; strings such as ``<s>`` in a text are ordinary text. A null text counts as
    an empty one, with 0 tokens. Repeated rows and ids stay, each with its own count; other
    columns are ignored. An empty table gives an empty result.
    """
    with open(model_file, "rb") as file:
        model = file.read()
    rows = texts.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    counted = map_slices(
        rows.select("id", "text"),
        partial(_count_slice, model=model, digest=hashlib.sha256(model).hexdigest()),
        f"id {id_type}, n_bytes long, n_tokens long",
    )
    return counted.withColumnRenamed("id", id_column)


def _count_slice(part: pa.RecordBatch, model: bytes, digest: str) -> pa.RecordBatch:
    counter = kept(("pieces", digest), lambda: WordSums(PieceVocabulary(model).count, np.int64))
    texts = part.column(1)
    n_bytes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    tokens = np.where(n_bytes > 0, counter.sums(text_words(texts)), 0)
    return pa.RecordBatch.from_arrays(
        [part.column(0), pa.array(n_bytes, pa.int64()), pa.array(tokens, pa.int64())], ["id", "n_bytes", "n_tokens"]
    )
