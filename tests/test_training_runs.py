"""Runs from image folders to reports, stored training images, photos and weight penalties."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from folia.operators import images as ops
from folia.plans import exports, images, models


def only_output(work) -> str:
    """The one output folder in a working folder."""
    (name,) = os.listdir(work)
    return os.path.join(work, name)


def test_photos_decode_up_to_their_end_marker(spark, sf001, tmp_path):
    files = [r.asDict() for r in spark.read.parquet(f"{sf001}/photo_files.parquet").filter("lower(path) like '%jp%g'").collect()]
    report = {r["path"]: r for r in images.jpeg_pixels_report(spark, sf001).collect()}
    assert len(report) == len(files)
    good = [f for f in files if report[f["path"]]["agrees"]]
    assert len(good) > len(files) / 2 and all(len(report[f["path"]]["mean"]) == 3 for f in good)

    # Made up from one photo: padded, cut in half, without its end marker, and a PNG under the photo's name.
    whole = bytes(good[0]["content"])
    end = whole.rindex(b"\xff\xd9")
    made = {"same.jpg": whole, "padded.JPG": whole + b"\0\1\xff\xd9" * 9, "half.jpg": whole[:len(whole) // 2], "open.jpeg": whole[:end],
            "eight.jpg": whole[:8], "empty.jpg": b"", "other.jpg": ops.px.encode_png(np.zeros((3, 4, 3), np.uint8))}
    rows = [(f"file:/data/phonebank/A/{name}", content) for name, content in made.items()]
    spark.createDataFrame(rows, "path string, content binary").write.parquet(str(tmp_path / "photo_files.parquet"))
    found = {os.path.basename(r["path"]): r for r in images.jpeg_pixels_report(spark, str(tmp_path)).collect()}
    want = report[good[0]["path"]]
    for name in ("same.jpg", "padded.JPG"):
        assert (found[name]["height"], found[name]["mean"]) == (want["height"], want["mean"]) and found[name]["agrees"]
    for name in ("half.jpg", "open.jpeg", "eight.jpg", "empty.jpg", "other.jpg"):
        assert found[name]["height"] is None and found[name]["mean"] is None and not found[name]["agrees"]
    assert found["open.jpeg"]["header_height"] == want["height"] and found["other.jpg"]["header_height"] is None


def test_photos_and_other_images_decode_in_one_table(spark, sf001):
    photo = spark.read.parquet(f"{sf001}/photo_files.parquet").filter("lower(path) like '%jpg'").select("path", "content")
    decoded = ops.decode_images(photo, drop_undecodable=False)
    assert decoded.count() == photo.count() and decoded.columns == ["path", "height", "width", "channels", "data"]
    shapes = ops.image_shapes(photo).select("path", F.struct("height", "width", "channels").alias("stated"))
    assert decoded.join(shapes, "path").filter(~F.struct("height", "width", "channels").eqNullSafe(F.col("stated"))).isEmpty()


def test_composite_manifest_names_each_image(spark, tiny_tables, tmp_path):
    exports.composite_training_manifest(spark, tiny_tables, str(tmp_path))
    rows = exports.composite_training_manifest(spark, tiny_tables, str(tmp_path)).collect()
    classes = {r["label"] for r in rows}
    assert classes and all(sum(r["label"] == c for r in rows) == 200 for c in classes)
    assert len({r["path"] for r in rows}) == len(rows)
    made = [r["path"] for r in rows if r["is_generated"]]
    assert all((r["height"], r["width"]) == (200, 200) for r in rows if r["is_generated"])
    content = exports.read_tree(spark, only_output(tmp_path) + "/images", ["label"]).select("path", "content")
    assert {r["path"] for r in ops.decode_images(content).select("path").collect()} == set(made)


def test_a_second_run_replaces_only_the_first_ones_output(spark, tiny_tables, tmp_path):
    first = exports.write_images(spark, tiny_tables, str(tmp_path)).collect()
    before = only_output(tmp_path)
    assert first and all(r["same"] for r in first)
    (tmp_path / "notes.txt").write_text("made up: a user's file")
    assert sorted(exports.write_images(spark, tiny_tables, str(tmp_path)).collect()) == sorted(first)
    assert not os.path.exists(before) and len(os.listdir(tmp_path)) == 2 and (tmp_path / "notes.txt").exists()


def test_recipes_are_chosen_by_validation_loss(spark, sf01):
    rows = models.head_recipe_comparison(spark, sf01).collect()
    assert {r["recipe"] for r in rows} == set(models.HEAD_RECIPES)
    chosen = [r for r in rows if r["selected"]]
    assert len(chosen) == 1 and chosen[0]["val_loss"] == min(r["val_loss"] for r in rows)
    assert chosen[0]["test_accuracy"] >= 0.7
