"""Laws of the dataset, augmentation, scoring and feature jobs."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from folia.plans import images, models


def test_image_dataset_build_shapes_ids_and_subsets(spark, sf001):
    rows = images.image_dataset_build(spark, sf001).collect()
    n = len(rows)
    assert n > 0 and all(len(r["pixels"]) == 300 * 300 * 3 and r["height"] == r["width"] == 300 for r in rows)
    assert Counter(r["subset"] for r in rows)["validation"] == n // 5
    labels = sorted({r["label"] for r in rows}, key=lambda s: s.encode())
    assert all(r["label_id"] == labels.index(r["label"]) for r in rows)
    assert all(0 <= min(r["pixels"]) and max(r["pixels"]) <= 255 for r in rows)


def test_photometric_preset_ranges(spark, sf001):
    rows = images.photometric_augmentation(spark, sf001).collect()
    assert rows
    for r in rows:
        px = np.asarray(r["pixels"])
        assert px.size == 227 * 227 * 3 and px.min() >= -1 and px.max() <= 1
        assert abs(r["angle"]) <= 20 and abs(r["shift_x"]) <= 0.15 and abs(r["shift_y"]) <= 0.15
        assert 0.9 <= r["zoom_x"] <= 1.1 and 0.9 <= r["zoom_y"] <= 1.1 and abs(r["shear"]) <= 0.15
        assert 0.6 <= r["brightness"] <= 1.4 and abs(r["channel_offset"]) <= 0.7
    again = {r["sample_id"]: r["angle"] for r in images.photometric_augmentation(spark, sf001).collect()}
    assert again == {r["sample_id"]: r["angle"] for r in rows}


def test_holdout_and_step_counts(spark, sf01):
    subset = images.validation_subset(spark, sf01).collect()
    v = sum(r["subset"] == "validation" for r in subset)
    assert v == len(subset) // 5
    hold = images.holdout_batches(spark, sf01).collect()
    b = math.ceil(v / 8)
    assert len(hold) == v and max(r["batch_id"] for r in hold) == b - 1
    assert sum(r["role"] == "test" for r in hold) == min(v, 8 * (b // 5))
    steps = images.limit_steps(spark, sf01).collect()
    assert len(steps) == min(len(subset), 400)
    sizes = Counter(r["batch_id"] for r in steps)
    assert all(sizes[i] == 100 for i in sorted(sizes)[:-1])


def test_scores_are_probabilities_with_first_maximum(spark, sf001):
    rows = models.score_images(spark, sf001).collect()
    assert rows
    for r in rows:
        s = r["scores"]
        assert abs(sum(s) - 1) < 1e-9 and min(s) >= 0
        assert r["pred_id"] == s.index(max(s)) and r["confidence"] == s[r["pred_id"]]


def test_feature_extraction_job_stores_one_vector_per_image(spark, sf001):
    feats = models.feature_extraction_job(spark, sf001)
    decodable = images.load_images(spark, sf001).count()
    assert feats.count() == decodable
    assert feats.filter(F.size("features") != 32).count() == 0
