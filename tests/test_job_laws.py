"""Laws of the writing jobs, histories and chains."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from folia.operators.images import decode_images
from folia.plans import exports, manifests
from folia.plans.common import image_files
from folia.session import join_path, shared_dir
from folia.sources.corpus import read_tree


def test_write_split_dataset_reads_back_unchanged(spark, sf01):
    back = {r["sample_id"]: r for r in exports.write_split_dataset(spark, sf01).collect()}
    listed = {r["sample_id"]: r for r in manifests.scan_image_folder(spark, sf01).collect()}
    assert set(back) == set(listed)
    assert all(back[k]["label"] == listed[k]["label"] and back[k]["length"] == listed[k]["length"] for k in back)
    per = Counter((r["label"], r["split"]) for r in back.values())
    sizes = Counter(r["label"] for r in listed.values())
    assert all(per[(label, "train")] == (n * 4) // 5 for label, n in sizes.items())


def test_balanced_training_set_fills_each_class(spark, sf01):
    rows = exports.balanced_training_set(spark, sf01).collect()
    per_class = Counter(r["label"] for r in rows)
    train = Counter(r["label"] for r in rows if not r["is_generated"])
    assert all(per_class[c] == max(n, 200) for c, n in train.items())
    assert len({r["sample_id"] for r in rows}) == len(rows)
    copies = Counter(r["source_id"] for r in rows if r["is_generated"])
    for label, n in train.items():
        counts = [copies[r["sample_id"]] for r in rows if r["label"] == label and not r["is_generated"]]
        assert max(counts) - min(counts) <= 1


def test_copies_without_an_image_are_listed(spark, tiny_tables):
    files = image_files(spark, tiny_tables)
    made = [("Beta/Beta (11).png", 1), ("Beta/Beta (11).png", 2), ("Alba/x+y (2).png", 1), ("Alba/broken (6).png", 1)]
    copies = spark.createDataFrame([(f"{s}#aug-{n}", s, n) for s, n in made], "sample_id string, source_id string, copy_no int")
    out = join_path(shared_dir(spark, "copies"), "images")
    missing = exports.write_copies(files, copies, out, 20, seed=1).collect()
    assert [r["sample_id"] for r in missing] == ["Alba/broken (6).png#aug-1"]
    images = {(r["label"], r["file_name"]): (r["height"], r["width"], r["channels"])
              for r in decode_images(read_tree(spark, out, ["label"])).collect()}
    assert images == {("Beta", "aug-Beta (11).png-1.png"): (20, 20, 3), ("Beta", "aug-Beta (11).png-2.png"): (20, 20, 3),
                      ("Alba", "aug-x+y (2).png-1.png"): (20, 20, 3)}


def test_training_feed_batches(spark, tiny_tables):
    rows = exports.training_feed(spark, tiny_tables).collect()
    roles = Counter(r["role"] for r in rows)
    assert set(roles) == {"training", "validation"}
    assert all(sum(r["one_hot"]) == 1 and r["one_hot"][r["label_id"]] == 1 for r in rows)
    assert all(r["batch_id"] == 0 for r in rows)


def test_previews_have_banners(spark, sf01):
    rows = exports.prediction_previews(spark, sf01).collect()
    assert rows and all(r["banner_rows"] == min(100, r["height"]) for r in rows)
    assert all(r["caption"] is not None for r in rows)


def _log(rows):
    """Made-up epoch records: (run_id, epoch, val_loss, minutes after a start)."""
    t0 = dt.datetime(2026, 6, 1)
    return pa.table({
        "run_id": pa.array([r[0] for r in rows], pa.int64()), "epoch": pa.array([r[1] for r in rows], pa.int32()),
        "val_loss": pa.array([r[2] for r in rows], pa.float64()),
        "logged_at": pa.array([t0 + dt.timedelta(minutes=r[3]) for r in rows], pa.timestamp("us"))})


@pytest.mark.parametrize("name", ["corpus_ingest", "quarantine_images"])
def test_rejects_are_written_with_reasons(spark, sf01, name):
    out = getattr(exports, name)(spark, sf01)
    assert out.filter(F.col("reason").isNotNull()).count() > 0
