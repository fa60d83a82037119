"""Physical plans: column pruning and no single-task window over sample rows."""

from __future__ import annotations

import contextlib
import io
import re

import pytest
from pyspark.sql import functions as F

from folia.llm import quality
from folia.plans import exports, manifests, models


def formatted_plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


MANIFEST_JOBS = [manifests.scan_image_folder, manifests.class_counts, manifests.stratified_split,
                 manifests.split_class_report, manifests.random_split, manifests.shuffle_rows,
                 manifests.balance_classes, manifests.validate_manifest]


@pytest.mark.parametrize("job", MANIFEST_JOBS, ids=[j.__name__ for j in MANIFEST_JOBS])
def test_manifest_jobs_do_not_read_file_bytes(spark, sf01, job):
    plan = formatted_plan(job(spark, sf01))
    schemas = re.findall(r"ReadSchema: (struct<[^\n]*>)", plan)
    assert schemas and all("content" not in s for s in schemas)
    assert "PushedFilters: [" in plan


@pytest.mark.parametrize("job", [manifests.stratified_split, manifests.random_split, manifests.shuffle_rows,
                                 ])
def test_single_partition_exchanges_carry_no_sample_rows(spark, sf01, job):
    plan = formatted_plan(job(spark, sf01))
    sections = re.split(r"\n\(\d+\) ", plan)
    for section in sections:
        if section.startswith("Exchange") and "SinglePartition" in section:
            inputs = re.search(r"Input \[\d+\]: \[([^\]]*)\]", section).group(1)
            assert "sample_id" not in inputs and "score_id" not in inputs, section


def shuffled_columns(df) -> list[str]:
    sections = re.split(r"\n\(\d+\) ", formatted_plan(df))
    return [re.search(r"Input \[\d+\]: \[([^\]]*)\]", s).group(1) for s in sections if s.startswith("Exchange")]


def test_splitting_files_does_not_shuffle_their_bytes(spark, sf01):
    moved = shuffled_columns(exports.split_files(spark, sf01))
    assert not any("content" in columns for columns in moved)


def test_quality_training_does_not_shuffle_texts(spark):
    docs = spark.createDataFrame([(1, "a text"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, quality int")
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    try:
        rows = quality.labelled_features(docs, labels)
        moved = shuffled_columns(rows)
    finally:
        spark.conf.set(limit, before)
    assert moved and not any("text" in columns for columns in moved)
    assert {(r["doc_id"], r["label"]) for r in rows.collect()} == {(1, 1), (2, 0)}


def test_copies_are_dealt_into_tasks_of_bounded_size(spark):
    few = spark.range(1).select(F.col("id").cast("string").alias("sample_id"))
    tasks = exports.deal_copies(few, 100_001).rdd.getNumPartitions()
    assert tasks == 201


def tasks_with_rows(df) -> int:
    return df.select(F.spark_partition_id()).distinct().count()


def test_training_rows_are_shared_out_over_the_cores(spark):
    rows = spark.range(20_000).select(F.col("id").cast("string").alias("sample_id"), F.array(F.col("id")).alias("features"))
    train, holdout = models._holdout(spark, rows.coalesce(1), seed=3)
    assert tasks_with_rows(train) == 8 and tasks_with_rows(holdout) == 4
    assert train.unionByName(holdout).select("sample_id").distinct().count() == train.count() + holdout.count() == 20_000
    small, _ = models._holdout(spark, rows.limit(500), seed=3)
    assert tasks_with_rows(small) == 1
