"""Exact sizes of splits, batches and balancing plans, under any partitioning."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from folia.operators import  splits


def manifest(spark, counts: dict[str, int]):
    # Made-up manifest rows: one file name per index in each class.
    rows = [(f"{label}/{label} ({i}).png", label) for label, n in counts.items() for i in range(n)]
    return spark.createDataFrame(rows, "sample_id string, label string")


def test_even_corpus_sizes(spark):
    df = manifest(spark, {c: 100 for c in "abcde"})
    strat = Counter(r["split"] for r in splits.stratified_split(df).collect())
    assert strat == {"train": 450, "valid": 25, "test": 25}
    rand = Counter(r["split"] for r in splits.random_split(df, 0.2, 0.2, seed=0).collect())
    assert rand == {"train": 320, "valid": 80, "test": 100}
    per = Counter((r["label"], r["split"]) for r in splits.per_class_split(df, 0.8).collect())
    assert all(per[(c, "train")] == 80 for c in "abcde")
    sub = Counter(r["subset"] for r in splits.validation_subset(df, 0.2, seed=123).collect())
    assert sub == {"training": 400, "validation": 100}


def test_value_rank_equals_a_global_rank(spark):
    from pyspark.sql import Window

    from folia.operators.ranking import value_rank
    # Made-up losses with ties and nulls.
    values = [0.5, 0.1, None, 0.5, 0.3, 0.1, None, 0.9, 0.5, 0.2] * 7
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id long, v double")
    want = {r["id"]: r["r"] for r in df.select("id", F.rank().over(Window.orderBy(F.col("v").asc_nulls_last())).alias("r")).collect()}
    for parts in (1, 3, 8):
        got = {r["id"]: r["rank"] for r in value_rank(df.repartition(5), "v", partitions=parts).collect()}
        assert got == want


def test_wide_rows_find_the_part_that_thin_rows_were_given(spark):
    # Made-up labels: one large class, one of a single row (which can't train), and rows without a label.
    rows = [(f"r{i}", "big" if i < 60 else "one" if i == 60 else None, b"x") for i in range(80)]
    df = spark.createDataFrame(rows, "sample_id string, label string, content binary")
    thin = splits.per_class_split(df.drop("content"), 0.8, seed=3)
    wide = splits.split_in_place(df, thin, 3, "per_class", "train", "test", by="label")
    pairs = lambda d: {(r["sample_id"], r["split"]) for r in d.collect()}
    assert pairs(wide) == pairs(thin) and wide.filter("split = 'train'").count() == 48 + 15

    thin = splits.validation_subset(df.drop("content"), 0.2, seed=5, subset_col="split")
    wide = splits.split_in_place(df, thin, 5, "validation_subset", "training", "validation")
    assert pairs(wide) == pairs(thin) and wide.filter("split = 'validation'").count() == 16
    assert pairs(splits.split_in_place(df.limit(0), thin.limit(0), 5, "validation_subset", "a", "b")) == set()
