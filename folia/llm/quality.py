"""Document quality by pairwise ranking (Bradley-Terry).

Each document has a few features of its whole text: shares of character kinds,
word lengths and how much of it repeats. The model learns from preference pairs
of a better and a worse document: the logistic loss on the difference of their
features makes the better one's score the larger. A quantile of the scores
then separates documents to keep from the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folia.functions.keys import seeded_key
from folia.llm.fitting import fit_logistic
from folia.llm.words import shingle_hashes, text_bytes, text_slices, word_hashes
from folia.operators.ranking import seeded_rank
from folia.operators.sizing import measured

PAIRS = 20000
# Pairs in which each document of the larger group stands.
PAIRS_PER_DOCUMENT = 4

_KIND = np.full(256, 7, np.uint8)          # symbols
_KIND[128:] = 0                            # letters beyond ASCII count as lower case
_KIND[ord("a"):ord("z") + 1] = 0
_KIND[ord("A"):ord("Z") + 1] = 1
_KIND[ord("0"):ord("9") + 1] = 2
_KIND[:33] = 3
_KIND[ord("\n")] = 4
_KIND[[ord(c) for c in ".,;:'\"?()-"]] = 5
_KIND[[ord(c) for c in "!|"]] = 6
KINDS = 8


def _distinct(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    doc = np.repeat(np.arange(len(offsets) - 1, dtype=np.uint64), np.diff(offsets))
    keys = np.sort((doc << np.uint64(40)) | (hashes >> np.uint64(24)))
    new = np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)]
    return np.bincount((keys[new] >> np.uint64(40)).astype(np.int64), minlength=len(offsets) - 1)


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of features per text; a text without characters has zeros in the shares."""
    raw, at = text_bytes(texts)
    size = np.diff(at)
    doc = np.repeat(np.arange(len(texts), dtype=np.int64) * KINDS, size)
    kinds = np.bincount(doc + _KIND[raw], minlength=len(texts) * KINDS).reshape(-1, KINDS)
    hashes, offsets = word_hashes(texts)
    shingles, ends = shingle_hashes(hashes, offsets)
    words, runs = np.diff(offsets), np.diff(ends)
    shares = kinds / np.maximum(size, 1)[:, None]
    fresh = _distinct(shingles, ends) / np.maximum(runs, 1)
    variety = _distinct(hashes, offsets) / np.maximum(words, 1)
    return np.column_stack([
        shares, np.sqrt(shares), fresh, variety, variety ** 2, np.log1p(words), variety * np.log1p(words),
        np.minimum((size - kinds[:, 3] - kinds[:, 4]) / np.maximum(words, 1), 20), words == 0])


@dataclass(frozen=True)
class QualityModel:
    """Feature means and scales, weights, and the score at the threshold quantile."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    threshold: float

    def scores(self, features: np.ndarray) -> np.ndarray:
        """0 to 1; 0.5 lies at the threshold quantile."""
        s = ((features - self.mean) / self.scale) @ self.weights - self.threshold
        return 1 / (1 + np.exp(-np.clip(s, -30, 30)))


def fit_ranking(features: np.ndarray, better: np.ndarray, pairs: int = PAIRS) -> QualityModel:
    """Fit features that are in memory, on random pairs of a document with ``better`` 1 and one with 0. The
    threshold is the score quantile at the share of documents with 0. Where one of
    the two is missing, all documents score alike."""
    mean, scale = features.mean(axis=0), features.std(axis=0) + 1e-6
    x = (features - mean) / scale
    good, bad = np.flatnonzero(better == 1), np.flatnonzero(better == 0)
    if not len(good) or not len(bad):
        return QualityModel(mean, scale, np.zeros(x.shape[1]), 0.0)
    rng = np.random.default_rng(7)
    gap = x[rng.choice(good, pairs)] - x[rng.choice(bad, pairs)]
    flip = rng.integers(0, 2, pairs) * 2 - 1
    weights = fit_logistic(gap * flip[:, None], (flip > 0).astype(float))
    return QualityModel(mean, scale, weights, float(np.quantile(x @ weights, len(bad) / len(x))))


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, texts in text_slices(batch.column(1)):
            rows = text_features(texts)
            ends = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(start, len(texts)), pa.ListArray.from_arrays(pa.array(ends), pa.array(rows.ravel()))],
                names=["doc_id", "features"])


def preference_pairs(rows: DataFrame, per_row: int = PAIRS_PER_DOCUMENT) -> DataFrame:
    """``(gap, first)`` from rows ``(doc_id, label, features)``: the features of one document minus
    those of another, and whether the first is the better one.

    Both groups are put in a seeded order. Each document of the larger group meets ``per_row`` of the smaller
    group, in turn, so every document stands in a pair. There are no pairs where one group is empty."""
    keyed = rows.withColumn("_key", seeded_key(7, "pairs", F.col("doc_id")))
    ranked = measured(seeded_rank(keyed, "_key", by=["label"], rank_col="_rank", tie_col="doc_id").drop("_key"))
    sizes = {r["label"]: r["count"] for r in ranked.groupBy("label").count().collect()}
    large, small = (1, 0) if sizes.get(1, 0) >= sizes.get(0, 0) else (0, 1)
    n = max(sizes.get(small, 0), 1)
    turn = F.explode(F.sequence(F.lit(0), F.lit(min(per_row, n) - 1)))
    many = (ranked.filter(F.col("label") == large).select("_rank", F.col("features").alias("_many"), turn.alias("_turn"))
            .withColumn("_with", (F.col("_rank") - 1 + F.col("_turn") * F.lit(max(n // per_row, 1))) % n + 1))
    few = ranked.filter(F.col("label") == small).select(F.col("_rank").alias("_with"), F.col("features").alias("_few"))
    # Every other pair is turned round, so that both outcomes occur.
    swap = (F.col("_rank") + F.col("_turn")) % 2 == 1
    gap = F.zip_with("_many", "_few", lambda a, b: F.when(swap, b - a).otherwise(a - b))
    return many.join(few, "_with").select(gap.alias("gap"), (swap != F.lit(large == 1)).cast("double").alias("first"))


def labelled_features(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(label, doc_id, features)`` of every document with a ``quality`` label. Texts become features before
    they meet their labels, so no text is shuffled."""
    known = (labels.filter(F.col("quality").isNotNull() & F.col("doc_id").isNotNull())
             .groupBy("doc_id").agg(F.max("quality").cast("int").alias("label")))
    named = docs.select("doc_id", "text").filter(F.col("doc_id").isNotNull())
    featured = named.mapInArrow(_features, f"doc_id {named.schema['doc_id'].dataType.simpleString()}, features array<double>")
    return featured.join(measured(known), "doc_id").select("label", F.col("doc_id").cast("long"), "features")


def train_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on every labelled document (``quality`` 1 or 0). Their features are computed once and stored; the
    threshold is the score quantile at the share of documents with 0."""
    rows = measured(labelled_features(docs, labels))
    width = text_features(pa.array([""], pa.large_string())).shape[1]
    at = [F.col("features")[k] for k in range(width)]
    stats = rows.agg(F.count("*"), F.count_if(F.col("label") == 0), *(F.avg(x) for x in at), *(F.stddev_pop(x) for x in at)).first()
    if not stats[0]:
        return QualityModel(np.zeros(width), np.ones(width), np.zeros(width), 0.0)
    mean, scale = np.array(stats[2:2 + width]), np.array(stats[2 + width:]) + 1e-6
    ends = F.array(*(F.struct(F.lit(float(m)).alias("m"), F.lit(float(s)).alias("s")) for m, s in zip(mean, scale)))
    scaled = rows.withColumn("features", F.zip_with("features", ends, lambda x, e: (x - e["m"]) / e["s"]))
    pairs = measured(preference_pairs(scaled))
    if pairs.isEmpty():
        return QualityModel(mean, scale, np.zeros(width), 0.0)
    fit = LogisticRegression(featuresCol="gap", labelCol="first", fitIntercept=False, standardization=False, regParam=1e-3)
    weights = fit.fit(pairs.select(array_to_vector("gap").alias("gap"), "first")).coefficients.toArray()
    score = F.aggregate(F.zip_with("features", F.array(*map(F.lit, weights.tolist())), lambda x, w: x * w), F.lit(0.0), lambda a, b: a + b)
    threshold = scaled.agg(F.percentile_approx(score, stats[1] / stats[0], 100_000)).first()[0]
    return QualityModel(mean, scale, weights, float(threshold))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``(doc_id, score)`` of every document; a null text counts as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in text_slices(batch.column(1)):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, len(texts)), pa.array(model.scores(text_features(texts)))],
                    names=["doc_id", "score"])
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")
