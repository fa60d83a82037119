"""Small linear models fitted on bounded labelled samples."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, limit: int) -> DataFrame:
    """``(doc_id, text, label)`` of at most ``limit`` labelled documents, chosen by
    a hash of their id. Only the ids, at most ``limit``, are broadcast."""
    chosen = (labels.filter(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1e-3, steps: int = 30) -> np.ndarray:
    """Weights that minimise the mean logistic loss plus an L2 penalty, by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        grad = x.T @ (p - y) / len(x) + penalty * w
        curve = (x * (p * (1 - p))[:, None]).T @ x / len(x) + penalty * np.eye(len(w))
        change = np.linalg.solve(curve, grad)
        w = w - change
        if np.abs(change).max() < 1e-6:
            break
    return w


def fit_svm(x: np.ndarray, sign: np.ndarray, weight: np.ndarray, penalty: float = 1e-4, steps: int = 30) -> np.ndarray:
    """Weights of a linear support vector machine with squared hinge loss."""
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        short = np.maximum(0, 1 - sign * (x @ w))
        on = (short > 0) * weight
        grad = penalty * w - x.T @ (on * sign * short) / len(x)
        curve = penalty * np.eye(len(w)) + (x * on[:, None]).T @ x / len(x)
        change = np.linalg.solve(curve, grad)
        w = w - change
        if np.abs(change).max() < 1e-6:
            break
    return w
