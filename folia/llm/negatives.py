"""Hard negatives: vectors of another label that score almost as high as a positive.

Vectors are whole numbers, and a score is their inner product. Each vector is stored
with a one-bit code, the signs of its randomly rotated components, and with its
alignment, the length of its projection on that code. An anchor's product with a code is
estimated by population counts over the bit planes of its own rotated components. What
the code leaves out is at right angles to it, so by the Cauchy-Schwarz inequality the
score is certain to lie in an interval around the estimate. Only rows whose interval
reaches the scores that are wanted are scored in whole numbers.

Anchors are taken in blocks of bounded size, each against all rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from folia.llm.staging import staged

PLANES = 6
ANCHOR_BYTES = 16 << 20
ROWS_AT_ONCE = 1024
ANCHORS_AT_ONCE = 1024


def rotation(dim: int) -> np.ndarray:
    """A random rotation, the same in every task."""
    return np.linalg.qr(np.random.default_rng(dim).standard_normal((dim, dim)))[0]


def _vectors(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of one length at a time with code, alignment and the length of what the code leaves out."""
    for batch in batches:
        dims = batch.column(3).to_numpy()
        for dim in np.unique(dims):
            rows = batch.filter(pa.array(dims == dim))
            turned = _vectors(rows.column(2)).astype(float) @ rotation(int(dim))
            along = np.abs(turned).sum(axis=1) / dim ** 0.5
            rest = np.sqrt(np.maximum((turned ** 2).sum(axis=1) - along ** 2, 0))
            codes = np.packbits(turned > 0, axis=1)
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array([c.tobytes() for c in codes], pa.binary()),
                                              pa.array(along), pa.array(rest)],
                                             names=["id", "label", "vector", "dim", "code", "along", "rest"])


class _Anchors:
    """Anchors of one length with the bit planes of their rotated components."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        self.ids, self.labels, self.vectors, self.dim = ids, labels, vectors, vectors.shape[1]
        turned = vectors.astype(float) @ rotation(self.dim)
        self.low = turned.min(axis=1, keepdims=True)
        self.step = np.maximum(turned.max(axis=1, keepdims=True) - self.low, 1e-9) / (2 ** PLANES - 1)
        steps = np.rint((turned - self.low) / self.step).astype(np.uint8)
        near = self.low + self.step * steps
        self.total, self.off = near.sum(axis=1), np.sqrt(((turned - near) ** 2).sum(axis=1))
        self.norm = np.sqrt((turned ** 2).sum(axis=1))
        self.planes = [np.packbits(steps >> p & 1, axis=1) for p in range(PLANES)]

    def intervals(self, own: slice, codes: np.ndarray, along: np.ndarray, rest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest possible score of each of the anchors with each row."""
        ones = np.bitwise_count(codes).sum(axis=1, dtype=np.int64)
        hits = sum(np.bitwise_count(plane[own, None] & codes).sum(axis=2, dtype=np.int64) << p for p, plane in enumerate(self.planes))
        product = (2 * (self.low[own] * ones + self.step[own] * hits) - self.total[own, None]) / self.dim ** 0.5
        off, norm = self.off[own, None], self.norm[own, None]
        across = np.sqrt(np.maximum(norm ** 2 - np.maximum(np.abs(product) - off, 0) ** 2, 0))
        width = (off * along + across * rest) * (1 + 1e-9) + 1e-6 * norm
        return product * along - width, product * along + width


def _scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", a, b)


def _top(group: np.ndarray, score: np.ndarray, ids: np.ndarray, most: int) -> np.ndarray:
    """Where the ``most`` highest scores of each group stand; ties go to the smaller id."""
    order = np.lexsort([ids, -score, group])
    heads = np.concatenate([[True], np.diff(group[order]) != 0])[:len(order)]
    nth = np.arange(len(order)) - np.maximum.accumulate(np.where(heads, np.arange(len(order)), 0))
    return order[nth < most]


def _search(anchors, floor, ceiling, same: bool, most: int):
    """Rows of the same or of another label whose score lies in a wanted range. ``floor`` and
    ``ceiling`` hold the ranges of each anchor; each keeps its ``most`` best rows of the task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = np.empty((0, 4), np.int64)
        blocks, low, high = anchors.value, floor.value, ceiling.value
        least = {d: l.min(axis=1).astype(float) for d, l in low.items()}
        for batch in batches:
            dims, found = batch.column(3).to_numpy(), [best]
            for dim in set(np.unique(dims).tolist()) & set(blocks):
                rows, own = batch.filter(pa.array(dims == dim)), blocks[dim]
                for at in range(0, len(rows), ROWS_AT_ONCE):
                    part = rows.slice(at, ROWS_AT_ONCE)
                    ids, vectors = part.column(0).to_numpy(), _vectors(part.column(2))
                    labels, along, rest = (part.column(k).to_numpy(zero_copy_only=False) for k in (1, 5, 6))
                    codes = np.frombuffer(b"".join(part.column(4).to_pylist()), np.uint8).reshape(len(part), -1)
                    for first in range(0, len(own.ids), ANCHORS_AT_ONCE):
                        some = slice(first, first + ANCHORS_AT_ONCE)
                        down, up = own.intervals(some, codes, along, rest)
                        near = (up >= least[dim][some, None]) & (down <= high[dim][some].max(axis=1)[:, None])
                        near &= ((own.labels[some, None] == labels) == same) & (own.ids[some, None] != ids)
                        i, j = np.nonzero(near)
                        score = _scores(own.vectors[i + first], vectors[j])
                        for k in range(low[dim].shape[1]):
                            fits = (score >= low[dim][i + first, k]) & (score <= high[dim][i + first, k])
                            found.append(np.stack([own.ids[i[fits] + first], np.full(fits.sum(), k), ids[j[fits]], score[fits]], axis=1))
            best = np.concatenate(found)
            _, group = np.unique(best[:, :2], axis=0, return_inverse=True)
            best = best[_top(group.ravel(), best[:, 3], best[:, 2], most)]
            if same:  # rows below an anchor's last place can no longer enter
                for dim, own in blocks.items():
                    full, times = np.unique(best[:, 0], return_counts=True)
                    worst = dict(zip(best[:, 0].tolist(), best[:, 3].tolist()))  # the last of each is the lowest
                    full = set(full[times == most].tolist())
                    least[dim] = np.array([worst[a] if a in full else -np.inf for a in own.ids.tolist()], float)
        yield pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(best[:, k])) for k in range(4)], names=["anchor_id", "nth", "id", "score"])
    return run


def hard_negatives(vectors: DataFrame, is_anchor: Column, id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding",
                   scale: int = 256, positives: int = 5, negatives: int = 5, least_percent: int = 80) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    Components become ``floor(scale * x)``. An anchor's positives are the ``positives`` other rows of its label with the
    highest scores; for each one come the ``negatives`` highest scoring rows of other labels that score at most as
    high and at least ``least_percent`` of it. Ties go to the smaller id. ``is_anchor`` is a condition on ``id``.

    Rows without id, label or vector, or with a null or non-finite component, take no part. Of rows that repeat an id the
    smallest by label and vector counts. Vectors of different lengths are not compared. Scores must fit 64 bits.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("string").alias("label"),
                          F.col(vector_col).cast("array<double>").alias("vector"))
    sound = rows.filter(F.col("id").isNotNull() & F.col("label").isNotNull() & (F.size("vector") > 0)
                        & F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))))
    whole = (sound.groupBy("id").agg(F.min(F.struct("label", F.transform("vector", lambda v: F.floor(v * scale)).alias("vector"))).alias("row"))
             .select("id", "row.label", "row.vector", F.size("row.vector").alias("dim")))
    coded = staged(whole.mapInArrow(_code, "id long, label string, vector array<long>, dim int, code binary, along double, rest double"), "codes")
    anchors = coded.filter(is_anchor).select("id", "label", "vector", "dim")
    count, size = anchors.agg(F.count("*"), F.coalesce(F.sum(F.col("dim") * 16), F.lit(0))).first()
    blocks = max(1, -(-size // ANCHOR_BYTES))
    first = Window.partitionBy("anchor_id", "nth").orderBy(F.desc("score"), "id")
    found = []
    for block in range(blocks if count else 0):
        own = anchors.filter(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toPandas()
        held = {int(d): _Anchors(x["id"].to_numpy(), x["label"].to_numpy(), np.stack(x["vector"].to_list())) for d, x in own.groupby("dim")}
        shared = spark.sparkContext.broadcast(held)

        def search(low: dict, high: dict, same: bool, most: int) -> DataFrame:
            hits = coded.mapInArrow(_search(shared, spark.sparkContext.broadcast(low), spark.sparkContext.broadcast(high), same, most),
                                    "anchor_id long, nth long, id long, score long")
            return hits.withColumn("rank", F.row_number().over(first)).filter(F.col("rank") <= most)
        limits = np.iinfo(np.int64)
        best = search({d: np.full((len(a.ids), 1), limits.min) for d, a in held.items()},
                      {d: np.full((len(a.ids), 1), limits.max) for d, a in held.items()}, True, positives).toPandas()
        low, high, names = {}, {}, []
        for d, a in held.items():
            low[d], high[d] = np.full((len(a.ids), positives), limits.max), np.full((len(a.ids), positives), limits.min)
            place = {anchor: k for k, anchor in enumerate(a.ids.tolist())}
            for anchor, positive, score, nth in zip(*(best[c].tolist() for c in ("anchor_id", "id", "score", "rank"))):
                if anchor in place:
                    low[d][place[anchor], nth - 1], high[d][place[anchor], nth - 1] = -(-least_percent * score // 100), score
                    names.append((anchor, nth - 1, positive, score))
        if names:
            chosen = spark.createDataFrame(names, "anchor_id long, nth long, positive_id long, positive_score long")
            found.append(staged(search(low, high, False, negatives).join(chosen, ["anchor_id", "nth"]).select(
                "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias("negative_id"),
                "positive_score", F.col("score").alias("negative_score")), "negatives"))
    out = spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    for part in found:
        out = out.union(part)
    return out
