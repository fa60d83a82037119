"""Near-duplicate texts by ProbMinHash sketches of weighted word shingles.

A text is the multiset of its five-word shingles. Two texts are alike by their
probability Jaccard similarity, which weighs each shared shingle by its share in
either text and equals the usual Jaccard index where no shingle repeats.

1. One pass sketches every text. Each shingle emits a Poisson process of
   arrivals at a rate equal to its count; each arrival falls into one register,
   and a register keeps the shingle that came first. Processes stop as soon as
   they are later than every register. Texts agree in a register with a
   probability equal to their similarity.
2. Texts with the same shingles form a class at once; only one of each class
   goes on.
3. Registers in bands name buckets. In each bucket every member is compared,
   exactly, with the most central one; the links found join components. So a
   bucket of very many copies costs one comparison for each copy.
4. Where a bucket's members are still in several components, its members are
   taken in blocks, and those whose signatures agree enough across components are
   compared exactly as well, so no link within a bucket is given up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folia.llm.graph import components
from folia.llm.staging import staged
from folia.llm.words import mix, shingle_hashes, text_slices, word_hashes

SIMILARITY = 0.8
BANDS, ROWS = 32, 7
BLOCK = 2000


def weighted_shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text index, hash and count of the distinct shingles of each text, sorted."""
    hashes, ends = shingle_hashes(*word_hashes(texts))
    doc = np.repeat(np.arange(len(texts), dtype=np.uint64), np.diff(ends))
    keys = np.sort((doc << np.uint64(40)) | (hashes >> np.uint64(24)))
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)])
    counts = np.diff(np.append(first, len(keys)))
    keys = keys[first]
    return (keys >> np.uint64(40)).astype(np.int64), keys & np.uint64((1 << 40) - 1), counts


def sketch(doc: np.ndarray, shingle: np.ndarray, count: np.ndarray, n_docs: int, registers: int) -> np.ndarray:
    """ProbMinHash signatures, one row of ``registers`` shingles per text."""
    first = np.full(n_docs * registers, np.inf)
    winner = np.zeros(n_docs * registers, np.uint64)
    seed, time, rate, step, block = mix(shingle + np.uint64(1)), np.zeros(len(doc)), count.astype(float), 0, 1
    while len(doc):
        draw = mix(seed[:, None] + np.arange(step + 1, step + block + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        gaps = -np.log(((draw >> np.uint64(12)).astype(float) + 0.5) * 2.0 ** -52) / rate[:, None]
        arrival = time[:, None] + np.cumsum(gaps, axis=1)
        register = ((mix(draw) >> np.uint64(32)) * np.uint64(registers)) >> np.uint64(32)
        cell = (doc[:, None] * registers + register.astype(np.int64)).ravel()
        flat = arrival.ravel()
        early = np.flatnonzero(flat < first[cell])
        np.minimum.at(first, cell[early], flat[early])
        won = early[first[cell[early]] == flat[early]]
        winner[cell[won]] = shingle[won // block]
        last = first.reshape(n_docs, registers).max(axis=1)
        on = arrival[:, -1] < last[doc]
        doc, shingle, seed, rate, time = doc[on], shingle[on], seed[on], rate[on], arrival[on, -1]
        step, block = step + block, min(64, step + block)
    return winner.reshape(n_docs, registers)


def _signatures(bands: int, rows: int):
    place = mix(np.arange(1, rows + 1, dtype=np.uint64))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            for start, texts in text_slices(batch.column(1)):
                doc, shingle, count = weighted_shingles(texts)
                registers = sketch(doc, shingle, count, len(texts), bands * rows)
                buckets = mix((registers.reshape(-1, bands, rows) * place).sum(axis=2, dtype=np.uint64)
                              + mix(np.arange(1, bands + 1, dtype=np.uint64)))
                own = mix(shingle * np.uint64(0x9E3779B97F4A7C15) + count.astype(np.uint64))
                key = np.zeros((2, len(texts)), np.uint64)
                np.add.at(key[0], doc, own)
                np.add.at(key[1], doc, mix(own + np.uint64(1)))
                has = np.bincount(doc, minlength=len(texts)) > 0
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1, dtype=np.int32) * bands),
                                                 pa.array(buckets.ravel().view(np.int64)))
                short = np.ascontiguousarray(mix(registers).astype(np.uint8))
                marks = pa.array([row.tobytes() for row in short], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(start, len(texts)), pa.array(key[0].view(np.int64)), pa.array(key[1].view(np.int64)),
                     lists, marks], names=["id", "key_a", "key_b", "buckets", "signature"]).filter(pa.array(has))
    return run


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Exact probability Jaccard similarity of two weighted shingle sets."""
    shared, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    if not len(shared):
        return 0.0
    v, w = a[1].astype(float), b[1].astype(float)
    union = np.zeros((2, len(v) + len(w) - len(shared)))
    union[0, :len(v)] = v
    union[1, i] = w[j]
    alone = np.ones(len(w), bool)
    alone[j] = False
    union[1, len(v):] = w[alone]
    ratios, times = np.unique(np.stack([v[i], w[j]]), axis=1, return_counts=True)
    return float(sum(n / np.maximum(union[0] / p, union[1] / q).sum() for (p, q), n in zip(ratios.T, times)))


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = np.zeros(len(batch))
        for start, left in text_slices(batch.column(2)):
            for inner, right in text_slices(batch.column(3).slice(start, len(left))):
                parts = []
                for texts in (left.slice(inner, len(right)), right):
                    doc, shingle, count = weighted_shingles(texts)
                    at = np.searchsorted(doc, np.arange(len(texts) + 1))
                    parts.append([(shingle[x:y], count[x:y]) for x, y in zip(at[:-1], at[1:])])
                for k, (x, y) in enumerate(zip(*parts)):
                    out[start + inner + k] = similarity(x, y)
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(out)], names=["a", "b", "similarity"])


def compare_pairs(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """``(a, b, similarity)`` of pairs ``(a, b)`` of ids in ``texts`` (id, text). The pairs grow
    with the texts, so neither side is broadcast, however few there are."""
    left = texts.select(F.col("id").alias("a"), F.col("text").alias("left")).hint("merge")
    right = texts.select(F.col("id").alias("b"), F.col("text").alias("right")).hint("merge")
    return (pairs.join(left, "a").join(right, "b").select("a", "b", "left", "right")
            .mapInArrow(_compare, "a long, b long, similarity double"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    threshold: float = SIMILARITY, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """``(id, class_id)`` for every id: texts connected by links of a similarity
    of ``threshold`` or more share a class, named by its smallest id.

    Texts without words (null, empty, white space) are alone in their class. Rows
    that repeat an id are one document; rows without id are left out.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).filter("id is not null")
    marks = staged(docs.mapInArrow(
        _signatures(bands, rows), "id long, key_a long, key_b long, buckets array<long>, signature binary"),
                   "sketches")
    same = staged(marks.groupBy("key_a", "key_b").agg(F.min(F.struct("id", "buckets", "signature")).alias("first"))
                  .select("key_a", "key_b", F.col("first.id").alias("node"), "first.buckets", "first.signature"),
                  "classes")
    labels = _connect(same, docs, threshold)
    member = (marks.select("id", "key_a", "key_b").join(same.select("node", "key_a", "key_b"), ["key_a", "key_b"])
              .join(labels, "node", "left").groupBy("id").agg(F.min(F.coalesce("component", "node")).alias("class_id")))
    return (docs.select("id").distinct().join(member, "id", "left")
            .select("id", F.coalesce("class_id", "id").alias("class_id")))


def _connect(same: DataFrame, docs: DataFrame, threshold: float) -> DataFrame:
    """``(node, component)`` of the nodes that are linked with another one."""
    entries = same.select("node", F.posexplode("buckets").alias("band", "bucket"))
    crowded = staged(entries.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1"), "buckets")
    entries = staged(entries.join(crowded, "bucket"), "members")
    # The text that others were copied from shares the most with all of them.
    central = staged(entries.groupBy("node").agg(F.sum("size").alias("weight")), "weights")
    entries = staged(entries.drop("size").join(central, "node"), "members")
    texts = staged(docs.join(entries.select(F.col("node").alias("id")).distinct().hint("merge"), "id", "left_semi"), "texts")
    pivots = staged(entries.groupBy("bucket").agg(F.max(F.struct("weight", "node")).alias("pivot"))
                    .select("bucket", F.col("pivot.node").alias("pivot")), "pivots")
    pairs = entries.join(pivots, "bucket").filter("node <> pivot")
    first = staged(compare_pairs(_ordered(pairs, "node", "pivot"), texts), "compared")
    labels = components(first.filter(F.col("similarity") >= threshold))

    entries = staged(entries.select("node", "band", "bucket").join(labels, "node", "left")
                     .withColumn("component", F.coalesce("component", "node")), "members")
    apart = staged(entries.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                                 F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
                   .filter("low < high").select("bucket", "blocks"), "buckets")
    # Each pair of a bucket's blocks is a group: a block meets itself and every other one.
    own = F.pmod(F.xxhash64("node"), "blocks").cast("int")
    blocks = (entries.join(apart, "bucket").join(same.select("node", "signature", "buckets"), "node")
              .withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("bucket", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
                      "band", "node", "component", "signature", "buckets"))
    alike = blocks.groupBy("bucket", "i", "j").applyInPandas(_likely(threshold), "node long, pivot long")
    rest = _ordered(alike, "node", "pivot").join(first, ["a", "b"], "left_anti")
    second = staged(compare_pairs(rest, texts), "compared")
    links = first.union(second).filter(F.col("similarity") >= threshold)
    return labels if second.filter(F.col("similarity") >= threshold).isEmpty() else components(links)


def _ordered(pairs: DataFrame, x: str, y: str) -> DataFrame:
    return pairs.select(F.greatest(x, y).alias("a"), F.least(x, y).alias("b")).distinct()


def _likely(threshold: float):
    """Pairs of different components in a group whose signatures agree in as many
    registers as texts of the threshold's similarity do, less four standard
    deviations. A pair that shares several buckets is named in the first one only."""
    def run(group: pd.DataFrame) -> pd.DataFrame:
        marks = np.frombuffer(b"".join(group["signature"]), np.uint8).reshape(len(group), -1)
        node, component = group["node"].to_numpy(), group["component"].to_numpy()
        size = marks.shape[1]
        least = size * (threshold - 4 * (threshold * (1 - threshold) / size) ** 0.5)
        buckets, band = np.stack(group["buckets"].to_list()), group["band"].iloc[0]
        names, counts = np.unique(component, return_counts=True)
        found = [np.empty((0, 2), np.int64)]
        # A pair across components has a member outside the largest one.
        for k in np.flatnonzero(component != names[counts.argmax()]):
            near = np.flatnonzero(((marks == marks[k]).sum(axis=1) >= least) & (component != component[k]))
            near = near[(buckets[near] == buckets[k]).argmax(axis=1) == band]
            found.append(np.stack([np.full(len(near), node[k]), node[near]], axis=1))
        return pd.DataFrame(np.concatenate(found), columns=["node", "pivot"])
    return run
