"""Words and word shingles of whole Arrow text columns as 64-bit hashes.

Words are runs of characters between ASCII white space, in lower case. All
work is array arithmetic over the column's own buffer, half a megabyte of text
at a time, so memory does not grow with the batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE_WORDS = 5
SLICE_BYTES = 512 << 10

_random = np.random.default_rng(20240229)
_BYTES = _random.integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTES[:33] = 0
_PLACES = 4096


def _powers(base: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        return np.cumprod(np.concatenate([[1], np.full(_PLACES - 1, base)]).astype(np.uint64), dtype=np.uint64)


_LOW = _powers(0x9E3779B97F4A7C15)
_HIGH = _powers(0xD6E8FEB86659FD93)
_ORDER = _random.integers(0, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on all input bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Consecutive parts of a text column of about ``limit`` bytes each (one
    text at least), with the index of their first row. Nulls become empty."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    first = 0
    while first < len(texts):
        done = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, done + limit, side="right")))
        yield first, pc.fill_null(texts.slice(first, last - first).cast(pa.large_string()), "")
        first = last


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and the offset of each text in them (one more
    than there are texts)."""
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8)[at[0]:at[-1]] if data is not None else np.empty(0, np.uint8)
    return raw, at - at[0]


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word, and the offset of each text's words in them."""
    raw, at = text_bytes(pc.utf8_lower(texts))
    if not len(raw):
        return np.empty(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    solid = raw > 32
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    heads = at[:-1][at[:-1] < at[1:]]
    begins[heads] = solid[heads]
    starts = np.flatnonzero(begins)
    offsets = np.searchsorted(starts, at)
    if not len(starts):
        return np.empty(0, np.uint64), offsets
    place = np.arange(starts[0], len(raw)) - np.repeat(starts, np.diff(np.append(starts, len(raw))))
    terms = _BYTES[raw[starts[0]:]] * _LOW[place & (_PLACES - 1)]
    if place.max() >= _PLACES:
        terms *= _HIGH[(place >> 12) & (_PLACES - 1)]
    return mix(np.add.reduceat(terms, starts - starts[0])), offsets


def shingle_hashes(hashes: np.ndarray, offsets: np.ndarray, words: int = SHINGLE_WORDS
                   ) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each run of ``words`` words inside one text, in order, and the
    offset of each text's shingles. A text of fewer words has one shingle of all
    its words; a text without words has none."""
    counts = np.diff(offsets)
    n = len(hashes)
    padded = np.concatenate([hashes, np.zeros(words, np.uint64)])
    rolled = np.zeros(n, np.uint64)
    for k in range(words):
        rolled += padded[k:k + n] * _ORDER[k]
    short = np.flatnonzero((counts > 0) & (counts < words))
    if len(short):
        heads = offsets[short]
        own = np.zeros(len(short), np.uint64)
        for k in range(words - 1):
            own += np.where(k < counts[short], padded[heads + k] * _ORDER[k], np.uint64(0))
        rolled[heads] = own
    kept = np.where(counts >= words, counts - words + 1, np.minimum(counts, 1))
    ends = np.concatenate([[0], np.cumsum(kept)])
    index = np.arange(ends[-1]) + np.repeat(offsets[:-1] - ends[:-1], kept)
    return mix(rolled[index]), ends
