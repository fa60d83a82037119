"""A minimal perfect hash of distinct 64-bit keys: every key gets its own number below
the count of keys, in about four bits a key.

Keys are dealt to shards, and each shard is built by itself. On each level of a shard,
keys that hash to a place of their own keep it; the others go on to the next level. A
key's number is the count of places taken before its own.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

from folia.llm.words import mix

LEVELS = 40


def shard_of(keys: np.ndarray, shards: int) -> np.ndarray:
    return (mix(keys.astype(np.uint64) ^ np.uint64(0xA5A5A5A5A5A5A5A5)) % np.uint64(shards)).astype(np.int64)


def _place(keys: np.ndarray, level: int, size: np.ndarray | int) -> np.ndarray:
    return (mix(keys.astype(np.uint64) + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % (1 << 64))) % np.asarray(size, np.uint64)).astype(np.int64)


def build_shard(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The taken places of all levels as 64-bit words, and the number of words of each level."""
    words, sizes = [], np.zeros(LEVELS, np.int64)
    for level in range(LEVELS):
        if not len(keys):
            break
        sizes[level] = -(-2 * len(keys) // 64)
        place = _place(keys, level, sizes[level] * 64)
        alone = np.bincount(place, minlength=sizes[level] * 64) == 1
        words.append(np.packbits(alone, bitorder="little").view(np.uint64))
        keys = keys[~alone[place]]
    if len(keys):
        raise ValueError("keys are not distinct")
    return np.concatenate(words or [np.empty(0, np.uint64)]), sizes


class PerfectHash:
    """The shards of ``build_shard``, in order, as one function."""

    def __init__(self, shards: Iterable[tuple[np.ndarray, np.ndarray]]) -> None:
        words, sizes = zip(*shards)
        self.words, self.sizes = np.concatenate(words), np.stack(sizes)
        self.first = (np.cumsum(self.sizes) - self.sizes.ravel()).reshape(self.sizes.shape)
        taken = np.bitwise_count(self.words).astype(np.int64)
        self.before, self.count = np.cumsum(taken) - taken, int(taken.sum())

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key. Keys that were not built in get -1 or any key's number."""
        out, left = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        shard = shard_of(keys, len(self.sizes))
        for level in range(LEVELS):
            left = left[self.sizes[shard[left], level] > 0]
            if not len(left):
                break
            own = shard[left]
            place = _place(keys[left], level, self.sizes[own, level] * 64)
            word, bit = self.first[own, level] + (place >> 6), (place & 63).astype(np.uint64)
            found = (self.words[word] >> bit) & np.uint64(1) > 0
            below = self.words[word] & ((np.uint64(1) << bit) - np.uint64(1))
            out[left[found]] = (self.before[word] + np.bitwise_count(below))[found]
            left = left[~found]
        return out
