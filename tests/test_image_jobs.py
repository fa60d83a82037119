"""Image jobs on a tiny made-up corpus with known pixels."""

from __future__ import annotations

import numpy as np

from folia.plans import exports, images


def by_id(df, key="sample_id"):
    return {r[key]: r for r in df.collect()}


def test_load_images_keeps_decodable_files_only(spark, tiny_tables):
    rows = by_id(images.load_images(spark, tiny_tables))
    assert set(rows) == {"Alba/Alba (1).png", "Alba/x+y (2).png", "Alba/Alba (3) - Copy.png",
                         "Alba/grey (4).PNG", "Alba/rgba (5).jpg", "Beta/Beta (11).png",
                         "Beta/Beta (12).png", "Gildora/Gildora (13).png", "Unknown/Unknown (14).png"}
    assert rows["Alba/rgba (5).jpg"]["channels"] == 4
    assert rows["Alba/Alba (1).png"]["channels"] == 1
    assert bytes(rows["Alba/x+y (2).png"]["data"])[:3] == bytes([10, 20, 30])


def test_to_rgb(spark, tiny_tables):
    rows = by_id(images.to_rgb(spark, tiny_tables))
    assert bytes(rows["Alba/x+y (2).png"]["data"])[:6] == bytes([10, 20, 30, 40, 50, 60])
    assert bytes(rows["Alba/rgba (5).jpg"]["data"])[:3] == bytes([10, 20, 30])
    grey = np.frombuffer(bytes(rows["Alba/Alba (1).png"]["data"]), dtype=np.uint8).reshape(4, 4, 3)
    assert grey[0, 1].tolist() == [10, 10, 10]


def test_resize_and_pool_examples(spark, tiny_tables):
    rows = by_id(images.resize_images(spark, tiny_tables))
    near = np.frombuffer(bytes(rows["Alba/Alba (1).png"]["nearest"]), dtype=np.uint8).reshape(32, 32, 3)
    area = np.array(rows["Alba/Alba (1).png"]["area"]).reshape(32, 32, 3)
    assert near[0, 0, 0] == 0 and near[31, 31, 0] == 150 and near[8, 8, 0] == 50
    assert area[0, 0, 0] == 0 and area[31, 31, 0] == 150
    pools = by_id(images.pool_features(spark, tiny_tables))
    assert pools["Alba/Alba (1).png"]["mean"] == [75.0, 75.0, 75.0]
    assert pools["Alba/Alba (1).png"]["max"] == [150, 150, 150]


def test_draws_are_seeded_and_in_range(spark, tiny_tables):
    a = by_id(images.rotate_images(spark, tiny_tables))
    b = by_id(images.rotate_images(spark, tiny_tables))
    assert {k: r["angle"] for k, r in a.items()} == {k: r["angle"] for k, r in b.items()}
    assert all(-20 <= r["angle"] <= 20 for r in a.values())
    shifts = images.shift_images(spark, tiny_tables).collect()
    assert all(abs(r["dx"]) <= 2 and abs(r["dy"]) <= 1 for r in shifts if r["sample_id"] == "Beta/Beta (11).png")
    aug = images.augment_images(spark, tiny_tables).collect()
    assert len(aug) == 2 * 9
    e1 = {r["sample_id"]: r["angle"] for r in aug if r["epoch"] == 1}
    e2 = {r["sample_id"]: r["angle"] for r in aug if r["epoch"] == 2}
    assert e1 != e2


def test_map_images_inverts(spark, tiny_tables):
    rows = by_id(images.map_images(spark, tiny_tables))
    assert bytes(rows["Alba/x+y (2).png"]["data"])[:3] == bytes([245, 235, 225])


def test_extract_features_matches_the_linear_model(spark, tiny_tables):
    rows = by_id(images.extract_features(spark, tiny_tables))
    img = np.full((16, 16, 3), 0.0)
    ramp = (np.arange(16) * 10).reshape(4, 4)
    idx = ((2 * np.arange(16) + 1) * 4) // 32
    img[:, :, :] = ramp[idx][:, idx][:, :, None]
    y, x, c = np.meshgrid(np.arange(16), np.arange(16), np.arange(3), indexing="ij")
    want = [float((img * ((((y + 2 * x + 3 * c + k) % 7) - 3) / 255.0)).sum()) for k in range(8)]
    assert np.allclose(rows["Alba/Alba (1).png"]["features"], want)


def test_corpus_ingest_reasons(spark, tiny_tables):
    rows = by_id(exports.corpus_ingest(spark, tiny_tables))
    reasons = {k: r["reason"] for k, r in rows.items()}
    assert reasons["Alba/Alba (1).png"] is None
    assert reasons["Alba/empty (7).png"] == "empty"
    assert reasons["Alba/notes.txt"] == "not_image"
    assert reasons["Alba/broken (6).png"] == "undecodable"
    assert reasons["Unknown/Unknown (14).png"] == "unknown_class"
    assert reasons["Gildora/Gildora (13).png"] == "excluded_class"
    assert "root (10).png" not in rows and "Alba/_hidden (8).png" not in rows
    assert rows["Alba/broken (6).png"]["height"] is None
    assert rows["Beta/Beta (11).png"]["height"] == 6 and rows["Beta/Beta (11).png"]["width"] == 10


def test_class_profile_counts_copies(spark, tiny_tables):
    rows = by_id(exports.class_profile_report(spark, tiny_tables), "label")
    alba = rows["Alba"]
    assert (alba["files"], alba["empty"], alba["not_image"], alba["undecodable"], alba["accepted"]) == (8, 1, 1, 1, 5)
    # "Alba (1)" and its copy hold the same bytes as "grey (4)": two copies.
    assert alba["copies"] == 2
    # "Beta (12)" repeats the bytes of "Alba/x+y (2)", a smaller path in another class.
    assert rows["Beta"]["copies"] == 1


def test_quarantine_and_profile(spark, tiny_tables):
    rows = by_id(exports.quarantine_images(spark, tiny_tables))
    assert {k: r["reason"] for k, r in rows.items()} == {
        "Alba/broken (6).png": "undecodable", "Gildora/Gildora (13).png": "unknown_class",
        "Unknown/Unknown (14).png": "unknown_class"}
    prof = images.image_size_profile(spark, tiny_tables).first()
    assert prof["sample_size"] == 9
    assert prof["mean_height"] == (4 * 4 + 2 * 4 + 6) // 9


def test_write_images_round_trip(spark, tiny_tables):
    rows = exports.write_images(spark, tiny_tables).collect()
    assert len(rows) == 9 and all(r["same"] for r in rows)
    assert {r["file_name"] for r in rows if r["label"] == "Alba"} >= {"aug-x+y (2).png.png", "aug-rgba (5).jpg.png"}


def test_split_tree_export_counts(spark, tiny_tables):
    rows = {(r["split"], r["label"]): r for r in exports.split_tree_export(spark, tiny_tables).collect()}
    n_alba = 6  # image-extension, non-empty, visible files of Alba
    assert rows[("training", "Alba")]["n_files"] == (n_alba * 4) // 5
    assert rows[("testing", "Alba")]["n_files"] == n_alba - (n_alba * 4) // 5
