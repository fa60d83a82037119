"""Benchmark items inside documents, by SimHash of item-sized windows.

For each item length, every window of that many words that touches a shingle of the
benchmark gets a 64-bit SimHash of its weighted five-word shingles. (A window without
such a shingle has a similarity of 0 with every item.) Fingerprints are cut into four
blocks. Two fingerprints within ``RADIUS`` bits differ in at most a quarter of it in
one block, so a table of each block's neighbourhood finds all items within the
radius. The exact weighted Jaccard similarity of the shingles then decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folia.llm.words import SHINGLE_WORDS, shingle_hashes, text_slices, word_hashes

SIMILARITY = 0.8
RADIUS = 19
BLOCKS, BLOCK_BITS = 4, 16
ITEMS_AT_ONCE = 2000


def _signs(shingles: np.ndarray) -> np.ndarray:
    """+1 or -1 for each bit of each shingle's hash."""
    bits = np.unpackbits(shingles.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1)
    return bits.astype(np.int32) * 2 - 1


def _fingerprints(sums: np.ndarray) -> np.ndarray:
    return np.packbits(sums > 0, axis=1).view("<u8").ravel()


class ItemIndex:
    """Fingerprints of benchmark items with the neighbourhoods of their blocks."""

    def __init__(self, ids: list[int], texts: list[str]):
        hashes, offsets = word_hashes(next(text_slices(pa.array(texts, pa.large_string()), 1 << 62))[1])
        shingles, ends = shingle_hashes(hashes, offsets)
        words = np.diff(offsets)
        long_ = np.flatnonzero(words >= SHINGLE_WORDS)
        self.ids = np.array(ids, np.int64)[long_]
        self.words = words[long_]
        self.shingles = [shingles[ends[k]:ends[k + 1]] for k in long_]
        self.known = np.unique(np.concatenate([*self.shingles, np.empty(0, np.uint64)]))
        self.gate = np.zeros(1 << 20, bool)
        self.gate[(self.known >> np.uint64(44)).astype(np.int64)] = True
        self.prints = np.array([_fingerprints(_signs(s).sum(axis=0)[None])[0] for s in self.shingles], np.uint64)
        near = [0] + [sum(1 << b for b in bits) for n in range(1, RADIUS // BLOCKS + 1)
                      for bits in combinations(range(BLOCK_BITS), n)]
        self.near = np.zeros((BLOCKS, 1 << BLOCK_BITS, (len(self.ids) + 7) // 8), np.uint8)
        for item, block in enumerate(self.blocks(self.prints)):
            for b, value in enumerate(block):
                self.near[b, value ^ np.array(near), item // 8] |= np.uint8(128 >> item % 8)

    @staticmethod
    def blocks(prints: np.ndarray) -> np.ndarray:
        return np.ascontiguousarray(prints, "<u8").view("<u2").reshape(-1, BLOCKS).astype(np.int64)

    def within_radius(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Index of fingerprint and of item, and distance, of all pairs within the radius."""
        found = np.zeros((len(prints), self.near.shape[2]), np.uint8)
        for b, values in enumerate(self.blocks(prints).T):
            found |= self.near[b, values]
        window, item = np.nonzero(np.unpackbits(found, axis=1, count=len(self.ids)))
        distance = np.bitwise_count(prints[window] ^ self.prints[item])
        close = distance <= RADIUS
        return window[close], item[close], distance[close]


def weighted_jaccard(a: np.ndarray, b: np.ndarray) -> float:
    """Shared weight over total weight of two bags of shingles."""
    values, where = np.unique(np.concatenate([a, b]), return_inverse=True)
    x = np.bincount(where[:len(a)], minlength=len(values))
    y = np.bincount(where[len(a):], minlength=len(values))
    return np.minimum(x, y).sum() / np.maximum(x, y).sum()


def match_text(shingles: np.ndarray, index: ItemIndex, threshold: float) -> Iterator[tuple[int, int, int, float]]:
    """``(item_id, first word, words, similarity)`` of each item in one text: its most similar window."""
    touched = np.flatnonzero(index.gate[(shingles >> np.uint64(44)).astype(np.int64)])
    touched = touched[np.isin(shingles[touched], index.known)]
    if not len(touched):
        return
    longest = int(index.words.max()) - SHINGLE_WORDS + 1
    # Parts of the text in which windows can touch a known shingle.
    cuts = np.flatnonzero(np.diff(touched) > 2 * longest) + 1
    best: dict[int, tuple[float, int, int]] = {}
    for part in np.split(touched, cuts):
        low, high = max(0, part[0] - longest), min(len(shingles), part[-1] + longest)
        sums = np.concatenate([np.zeros((1, 64), np.int32), np.cumsum(_signs(shingles[low:high]), axis=0, dtype=np.int32)])
        hits = np.zeros(high - low + 1, np.int64)
        hits[part - low + 1] = 1
        hits = np.cumsum(hits)
        for words in np.unique(index.words):
            size = min(int(words) - SHINGLE_WORDS + 1, high - low)
            starts = np.flatnonzero(hits[size:] > hits[:-size])
            if not len(starts):
                continue
            window, item, distance = index.within_radius(_fingerprints(sums[starts + size] - sums[starts]))
            own = index.words[item] == words
            window, item, distance = window[own], item[own], distance[own]
            for k in np.lexsort((distance, item)):
                score, at = best.get(int(item[k]), (0.0, 0, 0))[:2]
                if score < 1:
                    start = low + int(starts[window[k]])
                    found = weighted_jaccard(shingles[start:start + size], index.shingles[item[k]])
                    if found >= threshold and found > score:
                        best[int(item[k])] = (float(found), start, int(words))
    for item, (score, start, words) in sorted(best.items()):
        yield int(index.ids[item]), start, words, score


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, threshold: float = SIMILARITY,
                      items_at_once: int = ITEMS_AT_ONCE) -> DataFrame:
    """``(doc_id, item_id, word_start, n_words, similarity)`` for each document and
    benchmark item (``item_id``, ``text``) with a window of that similarity or more.

    Items are taken in blocks of a fixed number, so a benchmark of any size fits the
    tasks. Items under five words say too little to tell a leak and match nothing, as
    do null and empty texts. Documents without an id are searched like others.
    """
    items = benchmark.select("item_id", "text").filter("item_id is not null and text is not null")
    schema = "doc_id long, item_id long, word_start long, n_words long, similarity double"
    found, blocks = docs.sparkSession.createDataFrame([], schema), -(-items.count() // items_at_once)
    for k in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == k).collect()
        ids, texts = [r[0] for r in rows], [r[1] for r in rows]

        def run(batches: Iterator[pa.RecordBatch], ids=ids, texts=texts) -> Iterator[pa.RecordBatch]:
            index = ItemIndex(ids, texts)
            for batch in batches:
                docs_of = batch.column(0)
                for start, part in text_slices(batch.column(1)):
                    if not len(index.ids):
                        continue
                    shingles, ends = shingle_hashes(*word_hashes(part))
                    hit = np.flatnonzero(index.gate[(shingles >> np.uint64(44)).astype(np.int64)])
                    hit = hit[np.isin(shingles[hit], index.known)]
                    out = [(docs_of[start + int(d)].as_py(), *m)
                           for d in np.unique(np.searchsorted(ends, hit, side="right") - 1)
                           for m in match_text(shingles[ends[d]:ends[d + 1]], index, threshold)]
                    if out:
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(c, pa.float64() if k == 4 else pa.int64()) for k, c in enumerate(zip(*out))],
                            names=["doc_id", "item_id", "word_start", "n_words", "similarity"])
        part = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)
        found = found.union(part)
    return found
