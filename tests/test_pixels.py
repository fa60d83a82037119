"""Per-image helpers: PNG decoding, resampling and geometric transforms."""

from __future__ import annotations

import struct
import zlib

import numpy as np
import pytest

from folia.functions import pixels as px
from folia.operators.images import colour_moments
from folia.plans.exports import preview


def ramp() -> np.ndarray:
    """The 4x4 example: channel value 10 * (4y + x), i.e. 0..150 by 10."""
    return (np.arange(16, dtype=np.uint8) * 10).reshape(4, 4, 1)


def _paeth(a, b, c):
    p = a + b - c
    pa, pb, pc = abs(p - a), abs(p - b), abs(p - c)
    return a if pa <= pb and pa <= pc else (b if pb <= pc else c)


def encode_filtered(img: np.ndarray, kinds) -> bytes:
    """A PNG whose scanlines use the given filter types, for decoder tests."""
    h, w, c = img.shape
    raw = bytearray()
    prev = [0] * (w * c)
    for y in range(h):
        line = img[y].reshape(-1).astype(int).tolist()
        kind = kinds[y % len(kinds)]
        out = []
        for i, v in enumerate(line):
            a = line[i - c] if i >= c else 0
            b = prev[i]
            cc = prev[i - c] if i >= c else 0
            pred = [0, a, b, (a + b) // 2, _paeth(a, b, cc)][kind]
            out.append((v - pred) & 0xFF)
        raw.append(kind)
        raw.extend(out)
        prev = line

    def chunk(t, body):
        return struct.pack(">I", len(body)) + t + body + struct.pack(">I", zlib.crc32(t + body) & 0xFFFFFFFF)
    colour = {1: 0, 3: 2, 4: 6}[c]
    return (px.PNG_SIGNATURE + chunk(b"IHDR", struct.pack(">IIBBBBB", w, h, 8, colour, 0, 0, 0))
            + chunk(b"IDAT", zlib.compress(bytes(raw))) + chunk(b"IEND", b""))


@pytest.mark.parametrize("channels", [1, 3, 4])
def test_decoder_undoes_every_filter(channels):
    rng = np.random.default_rng(channels)
    img = rng.integers(0, 256, size=(7, 5, channels), dtype=np.uint8)
    data = encode_filtered(img, [0, 1, 2, 3, 4])
    assert (px.decode_png(data) == img).all()
    assert px.image_shape(data) == (7, 5, channels)


def test_png_round_trip_and_corrupt_files():
    img = np.arange(60, dtype=np.uint8).reshape(4, 5, 3)
    data = px.encode_png(img)
    assert (px.decode_png(data) == img).all()
    # Made-up damaged files: truncated, a flipped byte, and plain text.
    for bad in (data[:-12], data[:len(data) // 2], data[:30] + bytes([data[30] ^ 1]) + data[31:],
                b"not an image at all", b""):
        with pytest.raises(px.UndecodableImage):
            px.decode_png(bad)


def test_to_rgb_orders():
    grey = np.array([[[7]]], dtype=np.uint8)
    assert px.to_rgb(grey).tolist() == [[[7, 7, 7]]]
    rgba = np.array([[[10, 20, 30, 40]]], dtype=np.uint8)
    assert px.to_rgb(rgba).tolist() == [[[10, 20, 30]]]
    bgr = np.array([[[30, 20, 10]]], dtype=np.uint8)
    assert px.to_rgb(bgr, "bgr").tolist() == [[[10, 20, 30]]]


def test_nearest_and_area_worked_example():
    img = ramp()
    assert px.resize(img, 2, 2, "nearest").reshape(-1).tolist() == [50, 70, 130, 150]
    assert px.resize(img, 2, 2, "area").reshape(-1).tolist() == [25, 45, 105, 125]
    assert px.nearest_index(5, 3).tolist() == [0, 2, 4]


def test_smooth_resizes_keep_constant_images():
    img = np.full((5, 7, 3), 90, dtype=np.uint8)
    for method in ("area", "bilinear", "bicubic"):
        assert np.allclose(px.resize(img, 3, 11, method), 90)


def test_rotation_by_right_angle_is_exact():
    out = px.affine(ramp(), angle_deg=90)
    assert out[0, :, 0].tolist() == [30, 70, 110, 150]
    assert (px.affine(ramp(), angle_deg=360) == ramp()).all()


def test_affine_values_come_from_the_source():
    rng = np.random.default_rng(1)
    pic = rng.integers(0, 256, size=(9, 13, 3), dtype=np.uint8)
    out = px.affine(pic, angle_deg=17.0, zoom_y=1.1, zoom_x=0.85, shear_deg=0.1, shift_y=1.3, shift_x=-2.0)
    assert out.shape == pic.shape
    assert set(map(tuple, out.reshape(-1, 3))) <= set(map(tuple, pic.reshape(-1, 3)))


def test_conv_relu_pool():
    img = np.zeros((4, 4, 3), dtype=np.uint8)
    img[:, 2:, 0] = 10
    filters = np.array([[[0, 0, 0], [0, 1, 0], [0, 0, 0]], [[-1, 0, 1], [-1, 0, 1], [-1, 0, 1]]])
    out = px.conv_relu_pool(img, filters)
    assert out.shape == (1, 1, 2)
    assert out.reshape(-1).tolist() == [10, 30]


def test_preview_halves_with_even_rounding_and_a_white_banner():
    img = np.zeros((15, 17, 3), dtype=np.uint8)
    small = preview(img, caption_rows=3)
    assert small.shape == (8, 8, 3)
    assert (small[:3] == 255).all() and (small[3:] == 0).all()
    assert preview(np.zeros((5, 9, 3), dtype=np.uint8)).shape[:2] == (2, 4)


def test_folded_resize_and_pool_equals_the_two_steps():
    rng = np.random.default_rng(3)
    img = rng.integers(0, 256, size=(37, 53, 3)).astype(np.uint8)
    for method in ("nearest", "bilinear"):
        two_steps = px.separable(px.resize(img, 300, 300, method).astype(float),
                                 px.area_matrix(300, 4), px.area_matrix(300, 4))
        folded = px.separable(img, px.resize_then_pool(37, 300, 4, method), px.resize_then_pool(53, 300, 4, method))
        assert np.allclose(two_steps, folded)


def test_mirrored_points_equal_mirrored_pixels():
    img = np.random.default_rng(5).integers(0, 256, (9, 7, 3), dtype=np.uint8)
    turned = px.affine(img, angle_deg=17.0, zoom_y=1.1)
    for flips in ((True, False), (False, True), (True, True)):
        assert (px.affine(img, "nearest", *flips, angle_deg=17.0, zoom_y=1.1) == px.flip(turned, *flips)).all()


def test_colour_moments_equal_those_of_the_pixels():
    img = np.random.default_rng(7).integers(0, 256, (11, 6, 3), dtype=np.uint8)
    mean, spread = colour_moments(img)
    x = img.reshape(-1, 3) / 255.0
    assert np.allclose(mean, x.mean(axis=0)) and np.allclose(spread, x.std(axis=0))
