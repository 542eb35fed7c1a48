"""Merge tables of byte-pair encodings, and merging over numpy arrays.

A merge table answers, for arrays of adjacent symbol pairs, which vocabulary
entry each pair makes and how early that merge comes.  Two ways to apply one:

* ``merge_by_sequence``: every sequence applies its own lowest-ranked pair in the
  same numpy step.  Work per step follows the symbols still merging, which suits
  many short sequences.
* ``replay_merges``: an inverted index from merge rank to positions applies the
  merges of all sequences in rank order and touches only the neighbours of a
  merge, which also suits very long sequences.

Both give what merging one sequence at a time, lowest rank first and leftmost on
ties, gives.  Equal pairs in one sequence are merged in one go unless the new
symbol takes part in a merge that comes no later than its own ("early"); then
only the leftmost is merged before looking again.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping

import numpy as np

NEVER = np.iinfo(np.int32).max


class MergeTable:
    """All ways to put a vocabulary entry together from two others.

    ``ids`` maps entries (text or bytes) to ids, ``ranks`` the mergeable entries to
    the order in which they merge, lowest first.
    """

    def __init__(self, ids: Mapping, ranks: Mapping) -> None:
        keys, rank, token = [], [], []
        for piece, order in ranks.items():
            made = ids[piece]
            for cut in range(1, len(piece)):
                left, right = ids.get(piece[:cut]), ids.get(piece[cut:])
                if left is not None and right is not None:
                    keys.append(left << 32 | right)
                    rank.append(order)
                    token.append(made)
        by_key = np.argsort(np.array(keys, np.int64))
        # one entry past the end stands for "no such pair"
        self.keys = np.append(np.array(keys, np.int64)[by_key], np.iinfo(np.int64).max)
        self.rank = np.append(np.array(rank, np.int32)[by_key], NEVER).astype(np.int32)
        self.token = np.append(np.array(token, np.int32)[by_key], -1).astype(np.int32)
        size = max(ids.values()) + 1
        first_use = np.full(size, NEVER, np.int64)
        for part in (self.keys[:-1] >> 32, self.keys[:-1] & 0xFFFFFFFF):
            np.minimum.at(first_use, part, self.rank[:-1])
        own = np.full(size, -1, np.int64)
        own[self.token[:-1]] = self.rank[:-1]
        self.early = first_use <= own

    def pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Entry number of each pair in ``rank`` and ``token``; the last entry if it never merges."""
        wanted = left.astype(np.int64) << 32 | right
        found = np.searchsorted(self.keys, wanted)
        found[self.keys[found] != wanted] = len(self.keys) - 1
        return found


def _alternate(follows: np.ndarray) -> np.ndarray:
    """Of runs of overlapping pairs, the first, third, fifth ...; ``follows`` marks pairs that overlap the one before."""
    at = np.arange(len(follows))
    start = np.maximum.accumulate(np.where(follows, 0, at))
    return (at - start) % 2 == 0


def merge_by_sequence(table: MergeTable, symbols: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge all sequences at once; return for each symbol left its sequence and id, in order.

    ``symbols`` holds the sequences back to back, ``lengths`` their lengths (at
    least 1).  Sequences with nothing left to merge leave the working arrays.
    """
    none = len(table.keys) - 1
    sequence = np.repeat(np.arange(len(lengths)), lengths)
    symbols = symbols.astype(np.int32)
    last = np.append(sequence[1:] != sequence[:-1], True)
    pair = np.append(table.pairs(symbols[:-1], symbols[1:]), none)
    pair[last] = none
    done_sequence, done_symbols = [], []
    while len(symbols):
        first = np.flatnonzero(np.append(True, sequence[1:] != sequence[:-1]))
        size = np.diff(np.append(first, len(symbols)))
        rank = table.rank[pair]
        lowest = np.minimum.reduceat(rank, first)
        open_ = np.repeat(lowest != NEVER, size)
        if not open_.all():
            done_sequence.append(sequence[~open_])
            done_symbols.append(symbols[~open_])
            size, lowest = size[lowest != NEVER], lowest[lowest != NEVER]
            sequence, symbols, pair, rank = sequence[open_], symbols[open_], pair[open_], rank[open_]
            if not len(symbols):
                break
        at = np.flatnonzero(rank == np.repeat(lowest, size))
        owner = sequence[at]
        leftmost = np.append(True, owner[1:] != owner[:-1])
        if not leftmost.all():
            careful = np.zeros(int(owner[-1]) + 1, bool)
            careful[owner[table.early[table.token[pair[at]]]]] = True
            follows = np.append(False, (at[1:] == at[:-1] + 1) & (owner[1:] == owner[:-1]))
            at = at[np.where(careful[owner], leftmost, _alternate(follows))]
        symbols[at] = table.token[pair[at]]
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        at = at - np.arange(len(at))  # where they stand once their right halves are gone
        symbols, sequence, pair = symbols[keep], sequence[keep], pair[keep]
        touched = np.unique(np.concatenate([at, at[at > 0] - 1]))
        right = np.minimum(touched + 1, len(symbols) - 1)
        inside = (sequence[touched] == sequence[right]) & (right > touched)
        pair[touched] = np.where(inside, table.pairs(symbols[touched], symbols[right]), none)
    if not done_sequence:
        return np.empty(0, np.int64), np.empty(0, np.int32)
    sequence, symbols = np.concatenate(done_sequence), np.concatenate(done_symbols)
    order = np.argsort(sequence, kind="stable")
    return sequence[order], symbols[order]


def replay_merges(table: MergeTable, symbols: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As ``merge_by_sequence``, by replaying the merges in rank order over an inverted index."""
    n, none = len(symbols), len(table.keys) - 1
    if not n:
        return np.empty(0, np.int64), np.empty(0, np.int32)
    sequence = np.repeat(np.arange(len(lengths)), lengths)
    symbols = symbols.astype(np.int32)
    # position n stands for "no neighbour"
    after = np.arange(1, n + 1)
    before = np.arange(-1, n)
    ends = np.cumsum(lengths) - 1
    after[ends] = n
    before[ends[:-1] + 1] = n
    before[0] = n
    pair = np.full(n + 1, none)
    alive = np.ones(n, bool)
    index: dict[int, list[np.ndarray]] = {}
    waiting: list[int] = []

    def enter(at: np.ndarray) -> None:
        at = at[after[at] < n] if len(at) else at
        pair[at] = found = table.pairs(symbols[at], symbols[after[at]])
        rank = table.rank[found]
        at, rank = at[rank != NEVER], rank[rank != NEVER]
        if not len(at):
            return
        order = np.argsort(rank, kind="stable")
        at, rank = at[order], rank[order]
        cuts = np.flatnonzero(rank[1:] != rank[:-1]) + 1
        starts = [0, *cuts.tolist(), len(at)]
        for k, low in enumerate(rank[starts[:-1]].tolist()):
            part = at[starts[k]:starts[k + 1]]
            if low in index:
                index[low].append(part)
            else:
                index[low] = [part]
                heapq.heappush(waiting, low)

    enter(np.arange(n))
    while waiting:
        low = heapq.heappop(waiting)
        parts = index.pop(low)
        at = np.unique(np.concatenate(parts)) if len(parts) > 1 else np.sort(parts[0])
        at = at[table.rank[pair[at]] == low]
        if not len(at):
            continue
        if len(at) > 1:
            owner = sequence[at]
            leftmost = np.append(True, owner[1:] != owner[:-1])
            if not leftmost.all():
                if table.early[table.token[pair[at]]].any():
                    index[low] = [at[~leftmost]]
                    heapq.heappush(waiting, low)
                    at = at[leftmost]
                else:
                    at = at[_alternate(np.append(False, after[at[:-1]] == at[1:]))]
        gone = after[at]
        symbols[at] = table.token[pair[at]]
        alive[gone] = False
        pair[gone] = none
        pair[at] = none
        after[at] = after[gone]
        before[after[gone]] = at
        left = before[at]
        left = left[left < n]
        pair[left] = none
        enter(np.unique(np.concatenate([at, left])))
    return sequence[alive], symbols[alive]
