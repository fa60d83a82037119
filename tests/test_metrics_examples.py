"""Worked examples for score metrics and training history."""

from __future__ import annotations

import datetime as dt
import math

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pyspark.sql import functions as F

from folia.operators import metrics as M


def test_extreme_logits_count_in_the_loss(spark):
    """A true class whose softmax underflows costs its logit gap, not nothing."""
    from pyspark.sql import functions as F

    from folia.operators import metrics
    rows = spark.createDataFrame([([1000.0, 0.0], 1, "logits")], "scores array<double>, true_id int, output_kind string")
    loss = metrics.true_class_loss(F.col("scores"), F.col("true_id"), F.col("output_kind"))
    assert rows.select(loss).first()[0] == 1000.0


def test_typed_path_with_a_stray_percent_sign(spark):
    from pyspark.sql import functions as F

    from folia.functions.labels import normalize_file_uri
    rows = spark.createDataFrame([("file:///data/100%.png",), ("file:///data/a%20b.png",)], "p string")
    got = [r[0] for r in rows.select(normalize_file_uri(F.col("p"), "file:/data/")).collect()]
    assert got == ["file:/data/100%.png", "file:/data/a b.png"]


def test_a_vocabulary_may_have_very_many_classes(spark):
    vocab = [f"class {i:05d}" for i in range(20_000)]
    rows = spark.createDataFrame([("class 00000",), ("class 19999",), ("other",), (None,)], "label string")
    ids = rows.select(M.label_to_id(F.col("label"), vocab).alias("i")).withColumn("back", M.id_to_label(F.col("i"), vocab))
    assert [tuple(r) for r in ids.collect()] == [(0, "class 00000"), (19_999, "class 19999"), (None, None), (None, None)]
