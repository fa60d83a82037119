"""Image jobs against plain per-pixel loops over every sf0.001 image.

The loops follow the definitions directly (one pixel at a time, exact
fractions for areas), independent of the matrix and gather code the jobs
use.
"""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pytest

from folia.plans import images


@pytest.fixture(scope="module")
def tables(sf001):
    return sf001


@pytest.fixture(scope="module")
def rgb(spark, tables):
    rows = images.to_rgb(spark, tables).collect()
    return {r["sample_id"]: np.frombuffer(bytes(r["data"]), dtype=np.uint8).reshape(r["height"], r["width"], 3)
            for r in rows}


def as_img(data, h, w):
    return np.frombuffer(bytes(data), dtype=np.uint8).reshape(h, w, 3)


def nearest_loop(img, size):
    h, w = img.shape[:2]
    out = np.zeros((size, size, 3), dtype=np.uint8)
    for i in range(size):
        for j in range(size):
            out[i, j] = img[math.floor((i + 0.5) * h / size), math.floor((j + 0.5) * w / size)]
    return out


def area_loop(img, size):
    h, w = img.shape[:2]
    out = np.zeros((size, size, 3))
    for i in range(size):
        y0, y1 = Fraction(i * h, size), Fraction((i + 1) * h, size)
        for j in range(size):
            x0, x1 = Fraction(j * w, size), Fraction((j + 1) * w, size)
            acc = np.zeros(3)
            for y in range(math.floor(y0), math.ceil(y1)):
                wy = min(y1, y + 1) - max(y0, y)
                for x in range(math.floor(x0), math.ceil(x1)):
                    wx = min(x1, x + 1) - max(x0, x)
                    acc += float(wy * wx) * img[y, x]
            out[i, j] = acc / float((y1 - y0) * (x1 - x0))
    return out


def test_rgb_fixture_is_not_empty(rgb):
    assert len(rgb) > 20


def test_resize_matches_loops(spark, tables, rgb):
    for r in images.resize_images(spark, tables).collect():
        src = rgb[r["sample_id"]]
        assert (as_img(r["nearest"], 32, 32) == nearest_loop(src, 32)).all()
        assert np.allclose(np.array(r["area"]).reshape(32, 32, 3), area_loop(src, 32))


def test_flips_and_shifts_match_loops(spark, tables, rgb):
    for r in images.flip_images(spark, tables).collect():
        src = rgb[r["sample_id"]]
        h, w = src.shape[:2]
        want = np.zeros_like(src)
        for y in range(h):
            for x in range(w):
                want[y, x] = src[h - 1 - y if r["flip_v"] else y, w - 1 - x if r["flip_h"] else x]
        assert (as_img(r["data"], h, w) == want).all()
    for r in images.shift_images(spark, tables).collect():
        src = rgb[r["sample_id"]]
        h, w = src.shape[:2]
        assert abs(r["dx"]) <= math.floor(0.2 * w) and abs(r["dy"]) <= math.floor(0.2 * h)
        want = np.zeros_like(src)
        for y in range(h):
            for x in range(w):
                want[y, x] = src[min(max(y - r["dy"], 0), h - 1), min(max(x - r["dx"], 0), w - 1)]
        assert (as_img(r["data"], h, w) == want).all()


def _within_neighbourhood(src, out, mapping):
    """Each output value lies within the source values around its mapped point."""
    h, w = src.shape[:2]
    for y in range(h):
        for x in range(w):
            sy, sx = mapping(y, x)
            sy, sx = min(max(sy, 0), h - 1), min(max(sx, 0), w - 1)
            ys = {math.floor(sy), math.ceil(sy)}
            xs = {math.floor(sx), math.ceil(sx)}
            around = np.array([src[a, b] for a in ys for b in xs])
            assert (out[y, x] >= around.min(axis=0)).all() and (out[y, x] <= around.max(axis=0)).all()


def test_rotation_zoom_and_shear_sample_the_source(spark, tables, rgb):
    for r in images.rotate_images(spark, tables).collect():
        src = rgb[r["sample_id"]]
        h, w = src.shape[:2]
        cy, cx, t = (h - 1) / 2, (w - 1) / 2, math.radians(r["angle"])
        assert -20 <= r["angle"] <= 20
        _within_neighbourhood(src, as_img(r["data"], h, w), lambda y, x: (
            cy + math.cos(t) * (y - cy) + math.sin(t) * (x - cx),
            cx - math.sin(t) * (y - cy) + math.cos(t) * (x - cx)))
    for r in images.zoom_images(spark, tables).collect():
        src = rgb[r["sample_id"]]
        h, w = src.shape[:2]
        cy, cx = (h - 1) / 2, (w - 1) / 2
        assert 0.8 <= r["zoom_y"] <= 1.2 and 0.8 <= r["zoom_x"] <= 1.2
        _within_neighbourhood(src, as_img(r["data"], h, w), lambda y, x: (
            cy + (y - cy) * r["zoom_y"], cx + (x - cx) * r["zoom_x"]))
    for r in images.shear_images(spark, tables).collect():
        src = rgb[r["sample_id"]]
        h, w = src.shape[:2]
        cy, s = (h - 1) / 2, math.radians(r["shear"])
        _within_neighbourhood(src, as_img(r["data"], h, w), lambda y, x: (
            cy + (y - cy) * math.cos(s), x - (y - cy) * math.sin(s)))


def test_photometric_jobs_match_formulas(spark, tables, rgb):
    for r in images.adjust_brightness(spark, tables).collect():
        src = rgb[r["sample_id"]].astype(float)
        got = as_img(r["data"], *src.shape[:2]).astype(float)
        assert 0.6 <= r["factor"] <= 1.4
        assert np.all(np.abs(got - np.minimum(255.0, src * r["factor"])) <= 1) and got.max() <= 255
    for r in images.shift_channels(spark, tables).collect():
        src = rgb[r["sample_id"]].reshape(-1).astype(float)
        want = np.minimum(np.maximum(src + r["offset"], src.min()), src.max())
        assert np.allclose(r["pixels"], want)
    for r in images.normalize_pixels(spark, tables).collect():
        src = rgb[r["sample_id"]].reshape(-1).astype(float)
        assert np.allclose(r["unit"], src / 255) and np.allclose(r["symmetric"], src / 127.5 - 1)
    for r in images.map_images(spark, tables).collect():
        assert (as_img(r["data"], r["height"], r["width"]) == 255 - rgb[r["sample_id"]]).all()


def test_features_match_loops(spark, tables, rgb):
    for r in images.pool_features(spark, tables).collect():
        src = rgb[r["sample_id"]].astype(float)
        assert np.allclose(r["mean"], src.mean(axis=(0, 1))) and r["max"] == src.max(axis=(0, 1)).tolist()
    filters = [[[0, 0, 0], [0, 1, 0], [0, 0, 0]], [[-1, 0, 1], [-1, 0, 1], [-1, 0, 1]]]
    for r in images.conv_features(spark, tables).collect():
        small = nearest_loop(rgb[r["sample_id"]], 16).astype(int)
        maps = np.zeros((14, 14, 2), dtype=int)
        for y in range(14):
            for x in range(14):
                for k in range(2):
                    maps[y, x, k] = max(0, sum(filters[k][i][j] * small[y + i, x + j, c]
                                               for i in range(3) for j in range(3) for c in range(3)))
        pooled = [max(maps[2 * y + a, 2 * x + b, k] for a in range(2) for b in range(2))
                  for y in range(7) for x in range(7) for k in range(2)]
        assert r["features"] == pooled
    for r in images.extract_features(spark, tables).collect():
        small = nearest_loop(rgb[r["sample_id"]], 16).astype(float)
        want = [sum(small[y, x, c] * ((((y + 2 * x + 3 * c + k) % 7) - 3) / 255)
                    for y in range(16) for x in range(16) for c in range(3)) for k in range(8)]
        assert np.allclose(r["features"], want)


def test_image_dataset_matches_loops(spark, tables, rgb):
    rows = images.image_dataset(spark, tables).collect()
    labels = sorted({r["label"] for r in rows}, key=lambda s: s.encode())
    for r in rows:
        assert r["label_id"] == labels.index(r["label"])
        assert (as_img(r["data"], 64, 64) == nearest_loop(rgb[r["sample_id"]], 64)).all()
