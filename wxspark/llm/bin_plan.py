"""How to fill as few sequences as possible, given how many pieces there are of each length.

A configuration says how many pieces of each length share a sequence. The
configuration linear program asks for the fewest sequences that hold all pieces,
with fractions allowed. It is solved by multiplicative weights: a length loses worth
as more of it is placed than its turn asks for, and the configurations that are worth
most at these prices come from a knapsack, solved by dynamic programming. The
solution is rounded down, and what is left goes in by decreasing length.

The work depends on the sequence length, not on the number of pieces.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Plan(NamedTuple):
    """``repeats[i]`` sequences each hold ``counts[i, l]`` pieces of length ``l``."""

    repeats: np.ndarray
    counts: np.ndarray


def best_fills(prices: np.ndarray, room: int) -> np.ndarray:
    """For each amount of room, the piece to take first for the greatest value; 0 leaves one token free.

    ``prices[l]`` is the value of a piece of length ``l``; lengths of no value are not used.
    """
    lengths = np.flatnonzero(prices > 0)
    values, best, take = prices[lengths], np.zeros(room + 1), np.zeros(room + 1, dtype=np.int64)
    fitting = np.searchsorted(lengths, np.arange(room + 1), side="right")
    for r in range(1, room + 1):
        best[r] = best[r - 1]
        if n := fitting[r]:
            worth = best[r - lengths[:n]] + values[:n]
            i = worth.argmax()
            if worth[i] > best[r]:
                best[r], take[r] = worth[i], lengths[i]
    return take


def _fill(take: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The configurations that begin with a piece of each length in ``first`` and go on by ``take``."""
    length = len(take) - 1
    counts = np.zeros((len(first), length + 1), dtype=np.int64)
    rows, room = np.arange(len(first)), length - first
    counts[rows, first] = 1
    while room.any():
        piece = take[room]
        counts[rows, piece] += 1
        room = np.maximum(room - np.maximum(piece, 1), 0)
    counts[:, 0] = 0
    return counts


def fractional(pieces: np.ndarray, steps: int, rate: float) -> tuple[np.ndarray, np.ndarray]:
    """A fractional solution: configurations, and how many sequences to fill by each.

    After each step every length is placed at least in proportion to the steps done. What
    runs ahead of that loses worth, so later configurations make less use of it.
    """
    length = len(pieces) - 1
    size, there = np.arange(length + 1), pieces > 0
    seeds, placed, used, found = np.flatnonzero(there)[::-1], np.zeros(length + 1), [], []
    for step in range(1, steps + 1):
        ahead = np.divide(placed, pieces, out=np.zeros(length + 1), where=there) * steps - (step - 1)
        counts = _fill(best_fills(np.where(there, size * np.exp(-rate * ahead), 0), length), seeds)
        amounts = np.zeros(len(seeds))
        for i, (row, first) in enumerate(zip(counts, seeds, strict=True)):
            if (lack := pieces[first] * step / steps - placed[first]) > 0:
                amounts[i] = lack / row[first]
                own = np.flatnonzero(row)
                placed[own] += amounts[i] * row[own]
        used.append(amounts[amounts > 0])
        found.append(counts[amounts > 0].astype(np.min_scalar_type(length)))
    counts = np.concatenate(found)
    _, first, which = np.unique(counts @ np.random.default_rng(0).random(length + 1), return_index=True, return_inverse=True)
    return np.bincount(which, np.concatenate(used)), counts[first]


def plan(pieces: np.ndarray, steps: int = 40, rate: float = 0.01) -> Plan:
    """Sequences that hold ``pieces[l]`` pieces of each length ``l`` up to ``len(pieces) - 1``.

    More ``steps`` come closer to the program's optimum; ``rate`` is how fast a length
    that is ahead of its turn loses worth.
    """
    length = len(pieces) - 1
    left, repeats, used = pieces.astype(np.int64), [], []
    amounts, counts = fractional(pieces, steps, rate) if left.any() else (np.empty(0), np.empty((0, length + 1), np.int64))
    for i in np.argsort(-amounts):
        row = counts[i].astype(np.int64)
        own = np.flatnonzero(row)
        if n := min(int(amounts[i]), (left[own] // row[own]).min()):
            left[own] -= n * row[own]
            repeats.append(n)
            used.append(counts[i])
    while left.any():
        row, room = np.zeros(length + 1, dtype=np.int64), length
        while len(fitting := np.flatnonzero(left[: room + 1] > row[: room + 1])):
            piece = fitting[-1]
            n = min(room // piece, left[piece] - row[piece])
            row[piece] += n
            room -= n * piece
        own = np.flatnonzero(row)
        repeats.append((left[own] // row[own]).min())
        left[own] -= repeats[-1] * row[own]
        used.append(row.astype(counts.dtype))
    return Plan(np.array(repeats, dtype=np.int64), np.array(used, dtype=counts.dtype).reshape(-1, length + 1))
