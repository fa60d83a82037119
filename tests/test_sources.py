"""Real image folders: the binary file listing and Spark's image source."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from folia.functions.pixels import encode_png
from folia.operators.images import decode_images
from folia.sources.corpus import read_file_listing, scan_image_folder
from folia.sources.images import read_image_files


def make_tree(root):
    """A made-up image folder tree: two classes, names with a space and '+'."""
    rgb = np.array([[[10, 20, 30], [40, 50, 60]]], dtype=np.uint8)
    (root / "a").mkdir()
    (root / "b").mkdir()
    (root / "a" / "a (1).png").write_bytes(encode_png(rgb))
    (root / "a" / "x+y (2).png").write_bytes(encode_png(rgb[:, ::-1]))
    (root / "b" / "grey (3).png").write_bytes(encode_png(np.full((3, 2, 1), 9, dtype=np.uint8)))
    (root / "b" / "notes.txt").write_bytes(b"made-up note")


def test_listing_and_manifest(spark, tmp_path):
    make_tree(tmp_path)
    root = "file:" + str(tmp_path)
    listing = read_file_listing(spark, root)
    assert set(listing.columns) == {"path", "modification_time", "length", "content"}
    manifest = {r["sample_id"]: r["label"] for r in scan_image_folder(listing, root).collect()}
    assert manifest == {"a/a (1).png": "a", "a/x+y (2).png": "a", "b/grey (3).png": "b", "b/notes.txt": "b"}
    decoded = {r["sample_id"]: bytes(r["data"]) for r in decode_images(
        scan_image_folder(listing, root).join(listing.select("path", "content"), "path")).collect()}
    assert decoded["a/x+y (2).png"][:3] == bytes([40, 50, 60])


def test_image_source_paths_and_channel_order(spark, tmp_path):
    make_tree(tmp_path)
    rows = {r["sample_id"]: r for r in read_image_files(spark, "file:" + str(tmp_path)).collect()}
    assert set(rows) == {"a/a (1).png", "a/x+y (2).png", "b/grey (3).png"}
    assert rows["a/x+y (2).png"]["path"] == f"file:{tmp_path}/a/x+y (2).png"
    assert bytes(rows["a/a (1).png"]["data"])[:3] == bytes([10, 20, 30])
    assert rows["b/grey (3).png"]["channels"] == 3
    listing = read_file_listing(spark, "file:" + str(tmp_path)).select("path")
    joined = read_image_files(spark, "file:" + str(tmp_path)).join(listing, "path")
    assert joined.filter(F.col("label") == "a").count() == 2


def test_dataset_from_folder(spark, tmp_path):
    make_tree(tmp_path)
    from folia.sources.images import image_dataset_from_folder
    rows = {r["sample_id"]: r for r in image_dataset_from_folder(spark, "file:" + str(tmp_path), size=4).collect()}
    assert set(rows) == {"a/a (1).png", "a/x+y (2).png", "b/grey (3).png"}
    assert rows["a/a (1).png"]["label_id"] == 0 and rows["b/grey (3).png"]["label_id"] == 1
    assert len(rows["a/a (1).png"]["data"]) == 4 * 4 * 3
    assert bytes(rows["a/a (1).png"]["data"])[:3] == bytes([10, 20, 30])


def test_manifest_images_by_normalized_path(spark, tmp_path):
    make_tree(tmp_path)
    from folia.sources.images import load_manifest_images
    root = "file:" + str(tmp_path)
    # Made-up manifest lines: relative, percent-encoded URI, plain URI, and a missing file.
    encoded = "file://" + str(tmp_path).replace(" ", "%20") + "/a/x+y%20(2).png"
    manifest = spark.createDataFrame(
        [(1, "a/a (1).png"), (2, encoded), (3, root + "/b/grey (3).png"), (4, "a/missing (9).png")],
        "row_no long, path string")
    rows = {r["row_no"]: r for r in load_manifest_images(spark, manifest, root).collect()}
    assert set(rows) == {1, 2, 3}
    assert bytes(rows[2]["data"])[:3] == bytes([40, 50, 60]) and rows[3]["channels"] == 3
