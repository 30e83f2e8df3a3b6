"""Byte-pair merging of many sequences at once, held as one ragged numpy array.

Every step finds the lowest-ranked adjacent pair of each sequence and replaces all its
occurrences in that sequence, for all sequences together. Sequences without a mergeable pair
leave the working arrays, so the steps get cheaper as words finish.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

NO_MERGE = np.iinfo(np.int32).max


@dataclass(frozen=True)
class MergeTable:
    """Which symbol pairs merge: ``keys`` (left * n_symbols + right) ascending, with the rank of
    the merge (lower goes first) and the symbol it makes."""

    n_symbols: int
    keys: np.ndarray
    ranks: np.ndarray
    made: np.ndarray

    @classmethod
    def of(cls, n_symbols: int, merges: dict[tuple[int, int], tuple[int, int]]) -> MergeTable:
        """``merges``: (left, right) -> (rank, merged symbol)."""
        keys = np.fromiter((a * n_symbols + b for a, b in merges), np.int64, len(merges))
        values = np.array(list(merges.values()), np.int32).reshape(-1, 2)
        order = np.argsort(keys)
        # A last entry no pair reaches keeps every lookup inside the arrays.
        return cls(
            n_symbols,
            np.append(keys[order], np.iinfo(np.int64).max),
            np.append(values[order, 0], np.int32(NO_MERGE)),
            np.append(values[order, 1], np.int32(-1)),
        )

    def entries(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Index of each pair's merge; the last index where there is none."""
        keys = left.astype(np.int64) * self.n_symbols + right
        found = np.searchsorted(self.keys, keys)
        return np.where(self.keys[found] == keys, found, len(self.keys) - 1)


def merge_all(symbols: np.ndarray, lengths: np.ndarray, table: MergeTable) -> tuple[np.ndarray, np.ndarray]:
    """Merges every sequence to its end; returns the surviving symbols and lengths.

    ``symbols`` holds the sequences one after the other; symbols below 0 never merge.
    """
    sequence = np.repeat(np.arange(len(lengths)), lengths)
    symbols = symbols.astype(np.int32)
    none = len(table.keys) - 1
    entry = np.full(len(symbols), none)  # the merge of each symbol with its right neighbour
    pairs = np.flatnonzero((sequence[:-1] == sequence[1:]) & (symbols[:-1] >= 0) & (symbols[1:] >= 0))
    entry[pairs] = table.entries(symbols[pairs], symbols[pairs + 1])
    done: list[tuple[np.ndarray, np.ndarray]] = []
    while len(symbols):
        rank = table.ranks[entry]
        starts = np.flatnonzero(np.r_[True, sequence[1:] != sequence[:-1]])
        sizes = np.diff(np.r_[starts, len(symbols)])
        lowest = np.repeat(np.minimum.reduceat(rank, starts), sizes)
        open_ = lowest != NO_MERGE
        if not open_.all():
            done.append((sequence[~open_], symbols[~open_]))
            sequence, symbols, entry, rank, lowest = (x[open_] for x in (sequence, symbols, entry, rank, lowest))
            if not len(symbols):
                break
        at = np.flatnonzero(rank == lowest)
        if len(at) > 1 and (touching := np.diff(at) == 1).any():
            # In a run of overlapping pairs the leftmost goes first: take every other one.
            run_start = np.r_[True, ~touching]
            first = np.maximum.accumulate(np.where(run_start, np.arange(len(at)), 0))
            at = at[(np.arange(len(at)) - first) % 2 == 0]
        symbols[at] = table.made[entry[at]]
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        place = np.cumsum(keep) - 1
        sequence, symbols, entry = sequence[keep], symbols[keep], entry[keep]
        # Only the pairs beside a new symbol change.
        at = place[at]
        changed = np.concatenate([at, at[at > 0] - 1])
        entry[changed] = none
        changed = changed[changed + 1 < len(symbols)]
        changed = changed[
            (sequence[changed] == sequence[changed + 1]) & (symbols[changed] >= 0) & (symbols[changed + 1] >= 0)
        ]
        entry[changed] = table.entries(symbols[changed], symbols[changed + 1])
    if not done:
        return np.empty(0, np.int32), np.zeros(len(lengths), np.int64)
    sequence, symbols = (np.concatenate(x) for x in zip(*done))
    order = np.argsort(sequence, kind="stable")
    return symbols[order], np.bincount(sequence, minlength=len(lengths))
