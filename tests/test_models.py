"""Training jobs on the logged features: accuracy, save and reload, epochs."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from folia.plans import models


def test_saved_model_scores_identically(spark, sf01):
    rows = models.model_save_load(spark, sf01)
    assert rows.count() > 0 and rows.filter(~F.col("same")).count() == 0


def test_fit_with_validation_halts_and_keeps_the_best(spark, sf01):
    rows = sorted(models.fit_with_validation(spark, sf01).collect(), key=lambda r: r["epoch"])
    assert [r["epoch"] for r in rows] == [1, 2, 3, 4, 5]
    best = [r for r in rows if r["is_best"]]
    assert len(best) == 1 and best[0]["val_accuracy"] >= 0.5
    assert best[0]["val_loss"] == min(r["val_loss"] for r in rows if not math.isnan(r["val_loss"]))
    assert all(r["elapsed_s"] > 0 and r["learning_rate"] == 0.001 for r in rows)


def test_resumed_training_runs_each_epoch_once(spark, sf01):
    rows = models.resumable_training_job(spark, sf01).collect()
    assert sorted(r["epoch"] for r in rows) == list(range(1, 11))
    best = [r for r in rows if r["is_best"]]
    assert len(best) == 1 and best[0]["val_accuracy"] >= 0.6
