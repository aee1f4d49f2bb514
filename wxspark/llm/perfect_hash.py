"""A minimal perfect hash over 64-bit keys, with a fingerprint of each key."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from wxspark.llm.words import mix

#: Bits of a level for each key that reaches it.
ROOM = 2


class PerfectHash(NamedTuple):
    """``bits`` holds all levels, one after another; a key's slot is the number of bits set before its own."""

    bits: np.ndarray  # uint64 words
    before: np.ndarray  # bits set before each word
    levels: np.ndarray  # first word of each level, and the end
    fingerprints: np.ndarray  # uint32 for each slot


def _place(keys: np.ndarray, level: int, words: int) -> np.ndarray:
    return mix(keys ^ mix(np.full(1, level + 1, dtype=np.uint64))) % np.uint64(words * 64)


def fingerprint(keys: np.ndarray) -> np.ndarray:
    return (mix(mix(keys.astype(np.uint64))) >> np.uint64(32)).astype(np.uint32)


def build(keys: np.ndarray) -> PerfectHash:
    """Index different integer ``keys``: a level takes the keys that are alone at their bit; the others go on."""
    left, level, all_bits, levels = keys.astype(np.uint64), 0, [], [0]
    while len(left):
        words = -(-len(left) * ROOM // 64)
        place = _place(left, level, words)
        alone = np.bincount(place.astype(np.int64), minlength=words * 64) == 1
        all_bits.append(np.packbits(alone, bitorder="little").view("<u8"))
        levels.append(levels[-1] + words)
        left, level = left[~alone[place]], level + 1
    bits = np.concatenate(all_bits) if all_bits else np.empty(0, dtype=np.uint64)
    before = np.concatenate([[0], np.cumsum(np.bitwise_count(bits), dtype=np.int64)])
    index = PerfectHash(bits, before, np.array(levels), np.empty(0, dtype=np.uint32))
    prints = np.empty(len(keys), dtype=np.uint32)
    prints[_slots(index, keys.astype(np.uint64))] = fingerprint(keys)
    return index._replace(fingerprints=prints)


def _slots(index: PerfectHash, keys: np.ndarray) -> np.ndarray:
    out, todo = np.full(len(keys), -1, dtype=np.int64), np.arange(len(keys))
    for level in range(len(index.levels) - 1):
        low, high = int(index.levels[level]), int(index.levels[level + 1])
        place = _place(keys[todo], level, high - low)
        word, bit = low + (place >> np.uint64(6)).astype(np.int64), place & np.uint64(63)
        there = (index.bits[word] >> bit) & np.uint64(1) == 1
        lower = index.bits[word] & ((np.uint64(1) << bit) - np.uint64(1))
        out[todo[there]] = (index.before[word] + np.bitwise_count(lower))[there]
        todo = todo[~there]
    return out


def slots(index: PerfectHash, keys: np.ndarray) -> np.ndarray:
    """The slot of each key, and -1 for a key whose fingerprint says that it isn't indexed."""
    out = _slots(index, keys.astype(np.uint64))
    known = out >= 0
    known[known] = index.fingerprints[out[known]] == fingerprint(keys[known])
    return np.where(known, out, -1)
