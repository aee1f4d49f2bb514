"""Words of whole texts as 64-bit codes, computed over Arrow batches with numpy.

A word is a run of bytes other than space and the controls from tab to carriage
return. Work is done on a bounded number of bytes at a time, so memory follows
the number of words of the longest text, not its bytes or the size of a batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SPACES = np.zeros(256, dtype=bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True
#: Bytes of text handled in one step.
STEP_BYTES = 1 << 20
BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


class Words(NamedTuple):
    """The words of several texts: those of text ``i`` are ``first[i]`` to ``first[i + 1]``."""

    data: np.ndarray  # the texts' bytes, one after another
    codes: np.ndarray  # uint64, equal for equal words
    starts: np.ndarray  # byte positions in data
    ends: np.ndarray
    first: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values; a bijection."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def _codes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A polynomial hash of each word from prefix sums of its bytes."""
    codes = np.empty(len(starts), dtype=np.uint64)
    up = down = np.empty(0, dtype=np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + STEP_BYTES, side="right")))
        low, high = int(starts[i]), int(ends[j - 1])
        if len(up) < high - low + 1:
            up, down = powers(BASE, high - low + 1), powers(BASE_INVERSE, high - low + 1)
        sums = np.zeros(high - low + 1, dtype=np.uint64)
        np.cumsum((data[low:high].astype(np.uint64) + np.uint64(1)) * up[: high - low], out=sums[1:])
        a, b = starts[i:j] - low, ends[i:j] - low
        codes[i:j] = mix((sums[b] - sums[a]) * down[a] + (b - a).astype(np.uint64))
        i = j
    return codes


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in turn, and where each begins and ends; a null text is empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    bounds = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None else np.empty(0, dtype=np.uint8)
    return data[bounds[0] : bounds[-1]], bounds - bounds[0]


def words_of(texts: pa.Array) -> Words:
    """The words of each text; a null text has none."""
    data, bounds = text_bytes(texts)
    space = np.ones(len(data) + 2, dtype=bool)
    space[1:-1] = SPACES[data]
    start = space[:-2] & ~space[1:-1]
    end = space[2:] & ~space[1:-1]
    cut = bounds[(bounds > 0) & (bounds < len(data))]  # a word never runs from one text into the next
    start[cut] |= ~space[1:-1][cut]
    end[cut - 1] |= ~space[1:-1][cut - 1]
    starts, ends = np.flatnonzero(start), np.flatnonzero(end) + 1
    return Words(data, _codes(data, starts, ends), starts, ends, np.searchsorted(starts, bounds))


def shingles(codes: np.ndarray, k: int) -> np.ndarray:
    """A 64-bit hash of each ``k`` consecutive codes; empty if there are fewer."""
    n = len(codes) - k + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    out = codes[:n].copy()
    for i in range(1, k):
        out = out * BASE + codes[i : i + n]
    return mix(out)


def within(first: np.ndarray, k: int, n: int) -> np.ndarray:
    """Which of the ``n`` shingles of ``k`` words over all words lie in a single text."""
    inside = np.ones(max(n, 0), dtype=bool)
    for back in range(1, k):
        at = first[1:-1] - back
        inside[at[(at >= 0) & (at < n)]] = False
    return inside


def text_pieces(batches: Iterator[pa.RecordBatch], text: str, most_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most about ``most_bytes`` of text, one row at least."""
    for batch in batches:
        column = batch.column(batch.schema.get_field_index(text)).fill_null("").cast(pa.large_string())
        bounds = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
        i = 0
        while i < len(column):
            j = max(i + 1, int(np.searchsorted(bounds, bounds[i] + most_bytes, side="right")) - 1)
            yield batch.slice(i, j - i)
            i = j


def minimiser_runs(values: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """For every ``width`` consecutive values: the least one and its position, the leftmost of equals.

    Runs of doubling length are combined, so the cost grows with log2(width).
    """
    n = len(values) - width + 1
    if n <= 0:
        return np.empty(0, dtype=values.dtype), np.empty(0, dtype=np.int64)
    least, at, have = values, np.arange(len(values)), 1
    while have < width:
        step = min(have, width - have)
        a, b = least[: len(least) - step], least[step:]
        right = b < a
        least, at = np.where(right, b, a), np.where(right, at[step:], at[: len(at) - step])
        have += step
    return least, at
