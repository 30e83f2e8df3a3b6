"""Packs examples into training sequences under several limits at once.

A sequence has room for so many tokens, segments and loss-bearing tokens. Each next piece is the
one whose demands have the greatest dot product with the room left, so pieces heavy in a scarce
resource are spread over sequences where it is plentiful. When no whole piece fits any more, one
is cut to fill the rest. Every Spark task packs the rows of its own partition; nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fixturecast.llm.arrow import slices
from fixturecast.llm.word_tokens import word_tokens


@dataclass(frozen=True)
class SequenceLimits:
    """What one sequence may hold. ``open_pieces`` wait to be placed at any time; more give
    the heuristic more choice and take more memory."""

    tokens: int = 2048
    segments: int = 256
    loss_tokens: int = 2048
    open_pieces: int = 1024

    def __post_init__(self):
        if min(self.tokens, self.segments, self.loss_tokens, self.open_pieces) < 1:
            raise ValueError("all limits must be 1 or more")


@dataclass(frozen=True)
class Piece:
    """Tokens ``start`` to ``start + len(ids)`` of an example of ``total`` tokens, of which those
    from ``loss_from`` on bear loss."""

    doc_id: object
    start: int
    ids: np.ndarray
    total: int
    loss_from: int

    @property
    def loss(self) -> int:
        return max(0, self.start + len(self.ids) - max(self.start, self.loss_from))

    def cut(self, room_tokens: int, room_loss: int) -> tuple[Piece, Piece | None]:
        """As much of the front as fits, and the rest."""
        free = max(0, min(self.loss_from - self.start, len(self.ids)))  # tokens without loss come first
        size = min(len(self.ids), room_tokens, free + room_loss)
        front = Piece(self.doc_id, self.start, self.ids[:size], self.total, self.loss_from)
        if size == len(self.ids):
            return front, None
        return front, Piece(self.doc_id, self.start + size, self.ids[size:], self.total, self.loss_from)


class SequencePacker:
    """Takes examples one by one and gives back finished sequences, as lists of pieces."""

    def __init__(self, limits: SequenceLimits):
        self.limits = limits
        self.full = np.array([limits.tokens, limits.segments, limits.loss_tokens], np.int64)
        self.waiting: list[Piece | None] = []
        self.demands = np.zeros((2 * limits.open_pieces + 2, 3), np.int64)

    def add(self, piece: Piece) -> Iterator[list[Piece]]:
        rest: Piece | None = piece
        while rest is not None:
            front, rest = rest.cut(self.limits.tokens, self.limits.loss_tokens)
            if len(front.ids) == self.limits.tokens:
                yield [front]
            else:
                self._wait(front)
        if len(self.waiting) >= 2 * self.limits.open_pieces:
            while len(self.waiting) > self.limits.open_pieces:
                yield self._next_sequence()

    def finish(self) -> Iterator[list[Piece]]:
        """The sequences of all that still waits. Shorter ones are cut to powers of two, which
        batches of equal length take without padding."""
        while self.waiting:
            sequence = self._next_sequence()
            size = sum(len(piece.ids) for piece in sequence)
            if size == self.limits.tokens:
                yield sequence
                continue
            while size:
                part, room = [], 1 << (size.bit_length() - 1)
                size -= room
                while room:
                    front, rest = sequence.pop(0).cut(room, self.limits.loss_tokens)
                    part.append(front)
                    room -= len(front.ids)
                    if rest is not None:
                        sequence.insert(0, rest)
                yield part

    def _wait(self, piece: Piece) -> None:
        if len(self.waiting) == len(self.demands):
            self.demands = np.concatenate([self.demands, np.zeros_like(self.demands)])
        self.demands[len(self.waiting)] = len(piece.ids), 1, piece.loss
        self.waiting.append(piece)

    def _take(self, at: int) -> Piece:
        piece, last = self.waiting[at], self.waiting.pop()
        if at < len(self.waiting):
            self.waiting[at] = last
            self.demands[at] = self.demands[len(self.waiting)]
        return piece

    def _next_sequence(self) -> list[Piece]:
        sequence, room = [], self.full.copy()
        while self.waiting and room[0] and room[1]:
            demands = self.demands[: len(self.waiting)]
            weights = room / (self.full * self.full)  # both sides as shares of the limits
            fits = (demands <= room).all(axis=1)
            scores = demands @ weights
            if fits.any():
                piece = self._take(int(np.where(fits, scores, -1.0).argmax()))
            else:
                piece, rest = self._take(int(scores.argmax())).cut(int(room[0]), int(room[2]))
                if rest is not None:
                    self._wait(rest)
                if not len(piece.ids):  # no room for loss: only prompts could follow, and none fits
                    break
            sequence.append(piece)
            room -= (len(piece.ids), 1, piece.loss)
        return sequence


_SCHEMA = "start long, length long, ids binary, doc_tokens long, loss_tokens long, sequence_id long, offset long"


def pack_texts(
    examples: DataFrame,
    tokenizer_file: str,
    end_id: int,
    limits: SequenceLimits = SequenceLimits(),
    id_column: str = "doc_id",
    text_column: str = "text",
    prompt_column: str | None = None,
) -> DataFrame:
    """Encodes examples and packs them; one row for each piece.

    An example is its prompt (if a column is named), its text and ``end_id``; prompt tokens bear no
    loss. Each of its tokens lies in exactly one piece: ``start`` counts the example's tokens
    before it, ``offset`` the tokens before it in its sequence, ``ids`` are little-endian unsigned
    32-bit numbers. Nulls count as empty, so such an example is ``end_id`` alone. Repeated rows and
    ids are packed like any others, ties go to the piece that came first; other columns are
    ignored. No rows give no sequences.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        vocabulary = file.read()

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        packer, first = SequencePacker(limits), TaskContext.get().partitionId() << 32
        done: list[list[Piece]] = []
        for rows in slices(batches):
            prompts, prompt_sizes = word_tokens(rows.column(1), vocabulary)
            texts, text_sizes = word_tokens(rows.column(2), vocabulary)
            prompt_ends, text_ends = np.cumsum(prompt_sizes), np.cumsum(text_sizes)
            for n, doc_id in enumerate(rows.column(0).to_pylist()):
                prompt = prompts[prompt_ends[n] - prompt_sizes[n] : prompt_ends[n]]
                text = texts[text_ends[n] - text_sizes[n] : text_ends[n]]
                ids = np.concatenate([prompt, text, [end_id]]).astype("<u4")
                done += packer.add(Piece(doc_id, 0, ids, len(ids), len(prompt)))
            if done:
                yield _rows(done, first, rows.schema.field(0).type)
                first, done = first + len(done), []
        if done := list(packer.finish()):
            yield _rows(done, first, batch_type)

    kept = examples.select(
        F.col(id_column).alias("id"),
        F.coalesce(F.col(prompt_column), F.lit("")).alias("prompt") if prompt_column else F.lit("").alias("prompt"),
        F.coalesce(F.col(text_column), F.lit("")).alias("text"),
    )
    from pyspark.sql.pandas.types import to_arrow_type

    kind = kept.schema["id"].dataType
    batch_type = to_arrow_type(kind)
    return kept.mapInArrow(pack, f"id {kind.simpleString()}, {_SCHEMA}").withColumnRenamed("id", id_column)


def _rows(sequences: list[list[Piece]], first: int, id_type: pa.DataType) -> pa.RecordBatch:
    rows = []
    for number, sequence in enumerate(sequences, first):
        offset = 0
        for p in sequence:
            rows.append((p.doc_id, p.start, len(p.ids), p.ids.tobytes(), p.total, p.loss, number, offset))
            offset += len(p.ids)
    kinds = [id_type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.int64()]
    names = ["id", "start", "length", "ids", "doc_tokens", "loss_tokens", "sequence_id", "offset"]
    return pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows), kinds)], names)
