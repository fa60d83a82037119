"""Passages that repeat across documents, found with suffix arrays.

A byte is removed when a string of ``length`` bytes covers it that also starts in a
document with a smaller id.

1. Documents are dealt to homes. The strings of a text are cut into pieces: runs of
   up to 32 neighbouring strings that share their smallest hash of 16 bytes. Equal
   strings share it wherever they stand, so it tells which bucket must see them.
2. Only pieces whose hash occurs in two documents or more can hold a repeat. Homes
   send their distinct hashes to buckets to learn which ones do.
3. Each home sends every distinct such piece once, so a passage that stands in a third
   of all documents costs a bucket one entry for each home.
4. A bucket takes pieces in batches by rising document id. A batch gets its suffix
   array, is merge-scanned against the levels already there, and becomes a level
   itself; levels of equal size are merged, so there are never more than a logarithm
   of them. Strings found in a level stand in an earlier document.

The documents are shuffled once; all passes over them read the same shuffle files.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folia.llm.words import mix

LENGTH = 50
GRAM = 16
RUN = 32
HOME_BYTES = 8 << 20
BATCH = 8192
STEP = 1 << 17
_BYTE = mix(np.arange(1, 257, dtype=np.uint64))
_FACTORS = [np.uint64(pow(0x9E3779B97F4A7C15, k, 1 << 64)) for k in (1, 2, 4, 8)]
_NO_ID = np.iinfo(np.int64).max


class SuffixFamily:
    """Suffix arrays in levels of falling size: the distinct strings of the suffixes
    added so far, in order, each with the first document that holds it."""

    def __init__(self) -> None:
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, suffixes: np.ndarray, docs: np.ndarray) -> np.ndarray:
        """Add suffixes (fixed-width byte strings) of documents not smaller than any before,
        by rising document. Tells for each whether it also starts in a smaller document."""
        array = np.argsort(suffixes, kind="stable")
        ordered, owners = suffixes[array], docs[array]
        heads = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])[:len(ordered)])
        strings, first = ordered[heads], owners[heads].copy()
        new = np.ones(len(strings), bool)
        for known, known_docs in self.levels:
            at = np.minimum(np.searchsorted(known, strings), len(known) - 1)
            hit = known[at] == strings
            first[hit] = known_docs[at[hit]]
            new &= ~hit
        repeated = np.empty(len(suffixes), bool)
        repeated[array] = np.repeat(first, np.diff(np.append(heads, len(ordered)))) < owners
        if new.any():
            self.levels.append((strings[new], first[new]))
        while len(self.levels) > 1 and 2 * len(self.levels[-1][0]) > len(self.levels[-2][0]):
            (a, a_docs), (b, b_docs) = self.levels.pop(), self.levels.pop()
            both = np.concatenate([b, a])
            merged = np.argsort(both, kind="stable")
            self.levels.append((both[merged], np.concatenate([b_docs, a_docs])[merged]))
        return repeated


def _pieces(raw: np.ndarray, at: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first string's start, number of strings and text of each piece. ``raw``
    holds the texts one after another, text ``k`` from ``at[k]`` to ``at[k + 1]``."""
    parts = []
    for low in range(0, len(raw) - length + 1, STEP):
        h = _BYTE[raw[low:low + STEP + length - 1]]
        for width, factor in zip((1, 2, 4, 8), _FACTORS):
            h = h[:-width] * factor + h[width:]
        least, width, wanted = mix(h), 1, length - GRAM + 1
        while width < wanted:
            more = min(width, wanted - width)
            least, width = np.minimum(least[:-more], least[more:]), width + more
        begins = np.concatenate([[True], least[1:] != least[:-1]])
        inside = at[np.searchsorted(at, low):np.searchsorted(at, low + len(least))] - low
        begins[inside] = True
        start = np.flatnonzero(begins)
        parts.append((least[start], start + low, np.diff(np.append(start, len(least)))))
    if not parts:
        return np.empty(0, np.uint64), *(np.empty(0, np.int64) for _ in range(3))
    key, start, count = map(np.concatenate, zip(*parts))
    text = np.searchsorted(at, start, side="right") - 1
    count = np.minimum(count, at[text + 1] - length + 1 - start)
    key, start, count, text = (x[count > 0] for x in (key, start, count, text))
    runs = -(-count // RUN)
    nth = np.arange(runs.sum()) - np.repeat(np.cumsum(runs) - runs, runs)
    key, start, count, text = (np.repeat(x, runs) for x in (key, start, count, text))
    return mix(key), start + nth * RUN, np.minimum(count - nth * RUN, RUN), text


class _Home:
    """The documents of one home by rising id, as one run of bytes."""

    def __init__(self, docs: pa.Table, length: int) -> None:
        ids = docs.column("id").fill_null(_NO_ID).to_numpy()
        order = np.argsort(ids, kind="stable")
        texts = docs.column("text").combine_chunks().cast(pa.large_binary()).fill_null(b"").take(pa.array(order))
        self.id_column, self.ids = docs.column("id").take(pa.array(order)), ids[order]
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[:len(texts) + 1]
        self.raw, self.at = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]
        self.key, self.start, self.count, text = _pieces(self.raw, self.at, length)
        self.doc = self.ids[text]


def _blobs(bucket: np.ndarray, *columns: np.ndarray) -> tuple[np.ndarray, list[list[bytes]]]:
    """The values of each bucket as bytes, for every column."""
    order = np.argsort(bucket, kind="stable")
    ordered = bucket[order]
    heads = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])[:len(ordered)])
    ends = np.append(heads[1:], len(ordered))
    return ordered[heads], [[c[a:b].tobytes() for a, b in zip(heads, ends)] for c in (c[order] for c in columns)]


def _flat(column: pa.ChunkedArray, kind) -> tuple[np.ndarray, np.ndarray]:
    """The values of all rows one after another, and the row of each."""
    rows = [r or b"" for r in column.to_pylist()]
    size = np.dtype(kind).itemsize
    return np.frombuffer(b"".join(rows), kind), np.repeat(np.arange(len(rows)), [len(r) // size for r in rows])


def _send_hashes(length: int, buckets: int):
    """A home's distinct hashes, each with whether two of its documents have it."""
    def run(docs: pa.Table) -> pa.Table:
        home = _Home(docs, length)
        order = np.argsort(home.key, kind="stable")
        key, doc = home.key[order], home.doc[order]
        heads = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])[:len(key)])
        many = doc[heads] != doc[np.append(heads[1:], len(key))[:len(heads)] - 1]
        names, (keys, flags) = _blobs((key[heads] % np.uint64(buckets)).astype(np.int32), key[heads], many)
        return pa.table({"bucket": names, "home": pa.array([docs.column("home")[0].as_py()] * len(names), pa.int32()),
                         "keys": pa.array(keys, pa.binary()), "many": pa.array(flags, pa.binary())})
    return run


def _shared_hashes(sent: pa.Table) -> pa.Table:
    """For each home, those of its hashes that two documents or more have."""
    key, row = _flat(sent.column("keys"), np.uint64)
    many, _ = _flat(sent.column("many"), bool)
    _, index, times = np.unique(key, return_inverse=True, return_counts=True)
    shared = (times > 1) | (np.bincount(index, weights=many) > 0)
    told = shared[index]
    names, (keys,) = _blobs(row[told], key[told])
    return pa.table({"home": sent.column("home").take(pa.array(names)), "keys": pa.array(keys, pa.binary())})


def _send_pieces(length: int, buckets: int):
    """The text of each distinct piece that may repeat, with its first document. Its other
    occurrences are settled here: ``like`` is the piece of the same document that shares
    its fate, or -1 where an earlier document holds it."""
    def run(docs: pa.Table, shared: pa.Table) -> pa.Table:
        home = _Home(docs, length)
        at = np.flatnonzero(np.isin(home.key, _flat(shared.column("keys"), np.uint64)[0]))
        width = RUN + length - 1
        padded = np.concatenate([home.raw, np.zeros(width, np.uint8)])
        text = np.zeros((len(at), width + 1), np.uint8)
        text[:, :-1] = np.lib.stride_tricks.sliding_window_view(padded, width)[home.start[at]]
        text[:, :-1][np.arange(width) >= (home.count[at] + length - 1)[:, None]] = 0
        text[:, -1] = home.count[at]
        text = text.view(f"S{width + 1}").ravel()
        order = np.argsort(text, kind="stable")
        heads = np.concatenate([[True], text[order][1:] != text[order][:-1]])[:len(order)]
        first = at[order[np.flatnonzero(heads)]][np.cumsum(heads) - 1] if len(order) else at
        rest, first = at[order[~heads]], first[~heads]
        like = np.where(home.doc[rest] == home.doc[first], first, -1)
        sent, text = at[order[heads]], text[order[heads]]
        names, (places, owners, texts) = _blobs((home.key[sent] % np.uint64(buckets)).astype(np.int32),
                                                sent.astype(np.int32), home.doc[sent], text)
        name = docs.column("home")[0].as_py()
        codec = pa.Codec("zstd")
        none = [None] * len(names)
        return pa.table({
            "bucket": pa.array([*names, name % buckets], pa.int32()), "home": pa.array([name] * (len(names) + 1), pa.int32()),
            "at": pa.array([*places, rest.astype(np.int32).tobytes()], pa.binary()),
            "like": pa.array([*none, like.astype(np.int32).tobytes()], pa.binary()),
            "docs": pa.array([*owners, None], pa.binary()),
            "texts": pa.array([*(codec.compress(t, asbytes=True) for t in texts), None], pa.binary())})
    return run


def _find_repeats(length: int):
    """For each home, its pieces with strings that start in an earlier document, as bits."""
    width = RUN + length

    def run(sent: pa.Table) -> pa.Table:
        settled = sent.filter(sent.column("like").is_valid()).select(["home", "at", "like"])
        sent = sent.filter(sent.column("like").is_null())
        place, row = _flat(sent.column("at"), np.int32)
        doc, _ = _flat(sent.column("docs"), np.int64)
        codec, sizes = pa.Codec("zstd"), np.bincount(row, minlength=len(sent)) * width
        text = np.frombuffer(b"".join(codec.decompress(t, int(n), asbytes=True) for t, n in zip(sent.column("texts").to_pylist(), sizes)), f"S{width}")
        order = np.argsort(doc, kind="stable")
        order = order[np.argsort(text[order], kind="stable")]
        heads = np.concatenate([[True], text[order][1:] != text[order][:-1]])[:len(order)]
        first = order[heads]
        bits = np.zeros(len(text), np.uint32)
        family = SuffixFamily()
        by_doc = first[np.argsort(doc[first], kind="stable")]
        for low in range(0, len(by_doc), BATCH):
            own = by_doc[low:low + BATCH]
            piece = text[own].view(np.uint8).reshape(-1, width)
            there = np.arange(RUN) < piece[:, -1:]
            suffixes = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(piece[:, :-1], length, axis=1)[there])
            found = np.zeros(there.shape, np.uint32)
            found[there] = family.add(suffixes.view(f"S{length}").ravel(), np.repeat(doc[own], there.sum(axis=1)))
            bits[own] = (found << np.arange(RUN, dtype=np.uint32)).sum(axis=1, dtype=np.uint32)
        if len(order):
            head = first[np.cumsum(heads) - 1]
            bits[order] = np.where(doc[order] > doc[head], np.uint32(0xFFFFFFFF), bits[head])
        told = np.flatnonzero(bits)
        names, (places, masks) = _blobs(row[told], place[told], bits[told])
        found = pa.table({"home": sent.column("home").take(pa.array(names)), "at": pa.array(places, pa.binary()),
                          "like": pa.nulls(len(names), pa.binary()), "bits": pa.array(masks, pa.binary())})
        return pa.concat_tables([found, settled.append_column("bits", pa.nulls(len(settled), pa.binary()))])
    return run


def _cut(length: int):
    """Every document of a home without its repeats."""
    def run(docs: pa.Table, found: pa.Table) -> pa.Table:
        home = _Home(docs, length)
        bits = np.zeros(len(home.key), np.uint32)
        judged, settled = (found.filter(c) for c in (found.column("bits").is_valid(), found.column("like").is_valid()))
        bits[_flat(judged.column("at"), np.int32)[0]] = _flat(judged.column("bits"), np.uint32)[0]
        like = _flat(settled.column("like"), np.int32)[0]
        if len(like):
            bits[_flat(settled.column("at"), np.int32)[0]] = np.where(like < 0, np.uint32(0xFFFFFFFF), bits[like])
        some = np.flatnonzero(bits)
        hit = (bits[some, None] >> np.arange(RUN, dtype=np.uint32)) & 1 > 0
        hit &= np.arange(RUN) < home.count[some, None]
        starts = (home.start[some, None] + np.arange(RUN))[hit]
        change = np.zeros(len(home.raw) + 1, np.int32)
        change[starts] += 1
        change[starts + length] -= 1
        gone = np.cumsum(change[:-1]) > 0
        begins = gone.copy()
        begins[1:] &= ~gone[:-1]
        heads = home.at[:-1][np.diff(home.at) > 0]
        begins[heads] = gone[heads]
        removed, spans = (np.diff(np.concatenate([[0], np.cumsum(x)])[home.at]) for x in (gone, begins))
        ends = np.concatenate([[0], np.cumsum(np.diff(home.at) - removed)]).astype(np.int64)
        kept = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(docs), [None, pa.py_buffer(ends), pa.py_buffer(home.raw[~gone])])
        return pa.table({"id": home.id_column, "n_bytes": np.diff(home.at), "n_removed": removed.astype(np.int64),
                         "n_spans": spans.astype(np.int64), "kept": kept.cast(pa.binary())})
    return run


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH) -> DataFrame:
    """``(id, n_bytes, n_removed, n_spans, kept)`` for every row: the text's bytes in UTF-8
    without those that a string of ``length`` bytes covers which also starts in a document
    with a smaller id.

    Strings are judged on the texts as given, and never cross documents. A null text is empty.
    Rows with the same id do not take strings from each other; rows without an id
    come after all others. ``length`` is at least 16.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // HOME_BYTES)
    homes = docs.withColumn("home", F.pmod(F.xxhash64("id", F.octet_length("text")), F.lit(parts)).cast("int")).groupBy("home")
    hashes = homes.applyInArrow(_send_hashes(length, parts), "bucket int, home int, keys binary, many binary")
    shared = hashes.groupBy("bucket").applyInArrow(_shared_hashes, "home int, keys binary")
    pieces = homes.cogroup(shared.groupBy("home")).applyInArrow(
        _send_pieces(length, parts), "bucket int, home int, at binary, like binary, docs binary, texts binary")
    found = pieces.groupBy("bucket").applyInArrow(_find_repeats(length), "home int, at binary, like binary, bits binary")
    return homes.cogroup(found.groupBy("home")).applyInArrow(
        _cut(length), "id long, n_bytes long, n_removed long, n_spans long, kept binary")
