"""Per-image NumPy helpers used inside Arrow batch tasks.

Images are ``uint8`` arrays of shape ``(height, width, channels)``. Spark
partitions and schedules the images; these functions only handle one image
at a time and never see a whole table.
"""

from __future__ import annotations

import re
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np

PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"
# Channels per pixel for PNG colour types: grey, RGB, palette, grey+alpha, RGBA.
_PNG_CHANNELS = {0: 1, 2: 3, 3: 1, 4: 2, 6: 4}


class UndecodableImage(ValueError):
    """The bytes are not a complete, valid image this module can read."""


def _unfilter(raw: bytes, height: int, width: int, bpp: int) -> np.ndarray:
    """Undo PNG scanline filters (None, Sub, Up, Average, Paeth)."""
    stride = width * bpp
    if len(raw) != height * (stride + 1):
        raise UndecodableImage("pixel data has the wrong size")
    rows = np.frombuffer(raw, dtype=np.uint8).reshape(height, stride + 1)
    kinds = rows[:, 0]
    if (kinds > 4).any():
        raise UndecodableImage("unknown scanline filter")
    data = rows[:, 1:].astype(np.int32)
    out = np.zeros((height, stride), dtype=np.int32)
    prev = np.zeros(stride, dtype=np.int32)
    for y in range(height):
        line, kind = data[y], kinds[y]
        if kind == 0:
            cur = line
        elif kind == 1:
            cur = np.cumsum(line.reshape(width, bpp), axis=0).reshape(stride) & 0xFF
        elif kind == 2:
            cur = (line + prev) & 0xFF
        else:
            cur = np.zeros(stride, dtype=np.int32)
            lst, up = line.tolist(), prev.tolist()
            res = [0] * stride
            for i in range(stride):
                a = res[i - bpp] if i >= bpp else 0
                b = up[i]
                if kind == 3:
                    res[i] = (lst[i] + ((a + b) >> 1)) & 0xFF
                else:
                    c = up[i - bpp] if i >= bpp else 0
                    p = a + b - c
                    pa, pb, pc = abs(p - a), abs(p - b), abs(p - c)
                    pred = a if (pa <= pb and pa <= pc) else (b if pb <= pc else c)
                    res[i] = (lst[i] + pred) & 0xFF
            cur = np.asarray(res, dtype=np.int32)
        out[y] = cur
        prev = cur
    return out.astype(np.uint8)


def _parse_png(content: bytes):
    """Check a PNG's structure and inflate its pixel stream.

    Every chunk's CRC is checked, IHDR must come first and IEND must be
    present, and the compressed stream must end exactly at the expected
    size with known scanline filters, so truncated or corrupted files are
    rejected. Returns ``(width, height, colour, bpp, raw, palette, alpha)``.
    """
    if content is None or not content.startswith(PNG_SIGNATURE):
        raise UndecodableImage("not a PNG")
    pos, n = len(PNG_SIGNATURE), len(content)
    header, palette, alpha, idat, ended = None, None, None, [], False
    while pos + 12 <= n:
        length, kind = struct.unpack(">I4s", content[pos:pos + 8])
        body = content[pos + 8:pos + 8 + length]
        if len(body) != length or pos + 12 + length > n:
            raise UndecodableImage("truncated chunk")
        (crc,) = struct.unpack(">I", content[pos + 8 + length:pos + 12 + length])
        if zlib.crc32(kind + body) & 0xFFFFFFFF != crc:
            raise UndecodableImage("bad chunk checksum")
        if header is None and kind != b"IHDR":
            raise UndecodableImage("IHDR is not first")
        if kind == b"IHDR":
            if length != 13:
                raise UndecodableImage("bad IHDR")
            header = struct.unpack(">IIBBBBB", body)
        elif kind == b"PLTE":
            if length % 3:
                raise UndecodableImage("bad palette")
            palette = np.frombuffer(body, dtype=np.uint8).reshape(-1, 3)
        elif kind == b"tRNS":
            alpha = np.frombuffer(body, dtype=np.uint8)
        elif kind == b"IDAT":
            idat.append(body)
        elif kind == b"IEND":
            ended = True
            break
        pos += 12 + length
    if header is None or not ended or not idat:
        raise UndecodableImage("incomplete PNG")
    width, height, depth, colour, _, _, interlace = header
    if depth != 8 or colour not in _PNG_CHANNELS or interlace != 0 or width == 0 or height == 0:
        raise UndecodableImage("unsupported PNG layout")
    inflater = zlib.decompressobj()
    try:
        raw = inflater.decompress(b"".join(idat)) + inflater.flush()
    except zlib.error as exc:
        raise UndecodableImage("bad compressed data") from exc
    if not inflater.eof:
        raise UndecodableImage("compressed data ends early")
    bpp = _PNG_CHANNELS[colour]
    stride = width * bpp + 1
    if len(raw) != height * stride:
        raise UndecodableImage("pixel data has the wrong size")
    if max(raw[::stride]) > 4:
        raise UndecodableImage("unknown scanline filter")
    if colour == 3 and palette is None:
        raise UndecodableImage("palette image without palette")
    return width, height, colour, bpp, raw, palette, alpha


def png_shape(content: bytes) -> tuple[int, int, int]:
    """``(height, width, channels)`` of a valid PNG without rebuilding
    its pixels; palette images count as RGB (RGBA with transparency)."""
    width, height, colour, bpp, _, _, alpha = _parse_png(content)
    channels = (4 if alpha is not None else 3) if colour == 3 else bpp
    return height, width, channels


def decode_png(content: bytes) -> np.ndarray:
    """Decode a complete 8-bit, non-interlaced PNG to ``(h, w, c)`` uint8.
    Palette images are expanded to RGB (or RGBA with transparency)."""
    width, height, colour, bpp, raw, palette, alpha = _parse_png(content)
    img = _unfilter(raw, height, width, bpp).reshape(height, width, bpp)
    if colour == 3:
        if int(img.max()) >= len(palette):
            raise UndecodableImage("bad palette index")
        rgb = palette[img[:, :, 0]]
        if alpha is not None:
            a = np.full(len(palette), 255, dtype=np.uint8)
            a[:len(alpha)] = alpha[:len(palette)]
            rgb = np.concatenate([rgb, a[img[:, :, 0]][:, :, None]], axis=2)
        img = rgb
    return np.ascontiguousarray(img)


JPEG_START = b"\xff\xd8\xff"
# In coded pixel data, 0xFF is followed by 0x00 or by a restart marker; anything else ends it.
_JPEG_MARKER = re.compile(rb"\xff[^\x00\xd0-\xd7\xff]", re.DOTALL)


def jpeg_segments(content: bytes) -> Iterator[tuple[int, bytes]]:
    """Marker and body of each segment of the main image up to its end marker. Thumbnails
    lie inside the bodies of application segments. Raises where the file breaks off."""
    if content is None or not content.startswith(JPEG_START):
        raise UndecodableImage("not a JPEG")
    pos = 2
    while True:
        found = _JPEG_MARKER.match(content, pos) or (content[pos:pos + 2] == b"\xff\xff" and _JPEG_MARKER.search(content, pos))
        if not found:
            raise UndecodableImage("JPEG breaks off or has a bad marker")
        marker, pos = content[found.end() - 1], found.end()
        if marker == 0xD9:
            yield marker, b""
            return
        size = int.from_bytes(content[pos:pos + 2], "big")
        if size < 2 or pos + size > len(content):
            raise UndecodableImage("JPEG breaks off in a segment")
        yield marker, content[pos + 2:pos + size]
        pos += size
        if marker == 0xDA:
            found = _JPEG_MARKER.search(content, pos)
            pos = found.start() if found else len(content)


def jpeg_header(content: bytes) -> tuple[int, int, int]:
    """Height, width and number of colour components as the main image's frame header states them."""
    for marker, body in jpeg_segments(content):
        # Frame headers; 0xC4, 0xC8 and 0xCC are tables.
        if 0xC0 <= marker <= 0xCF and marker not in (0xC4, 0xC8, 0xCC) and len(body) >= 6:
            return struct.unpack(">HHB", body[1:6])
    raise UndecodableImage("JPEG without a frame header")


def _jpeg_shape(content: bytes) -> tuple[int, int, int]:
    """Shape of a baseline or progressive JPEG that is complete up to its end marker;
    what follows the marker does not count."""
    markers = [marker for marker, _ in jpeg_segments(content)]
    if 0xDA not in markers or not {0xC0, 0xC1, 0xC2} & set(markers):
        raise UndecodableImage("JPEG without pixels")
    return jpeg_header(content)


def image_shape(content: bytes) -> tuple[int, int, int]:
    """Decoded ``(height, width, channels)`` of a PNG or JPEG, or raise."""
    if content is not None and content.startswith(JPEG_START):
        return _jpeg_shape(content)
    return png_shape(content)


def decode_image(content: bytes) -> np.ndarray:
    """Decode the bytes of a PNG to ``(h, w, c)`` uint8. Tables of JPEG files go through
    ``folia.operators.photos`` first, which has Spark decode them."""
    return decode_png(content)


def encode_png(img: np.ndarray) -> bytes:
    """Lossless PNG (filter 0) of a grey, RGB or RGBA uint8 image."""
    img = np.ascontiguousarray(img, dtype=np.uint8)
    if img.ndim == 2:
        img = img[:, :, None]
    h, w, c = img.shape
    colour = {1: 0, 2: 4, 3: 2, 4: 6}[c]
    rows = np.concatenate([np.zeros((h, 1), dtype=np.uint8), img.reshape(h, w * c)], axis=1)

    def chunk(kind: bytes, body: bytes) -> bytes:
        return (struct.pack(">I", len(body)) + kind + body
                + struct.pack(">I", zlib.crc32(kind + body) & 0xFFFFFFFF))

    return (PNG_SIGNATURE + chunk(b"IHDR", struct.pack(">IIBBBBB", w, h, 8, colour, 0, 0, 0))
            + chunk(b"IDAT", zlib.compress(rows.tobytes(), 6)) + chunk(b"IEND", b""))


def to_rgb(img: np.ndarray, order: str = "rgb") -> np.ndarray:
    """Three-channel RGB: grey is replicated, alpha dropped. ``order='bgr'``
    reads colour channels as B, G, R (camera frames)."""
    c = img.shape[2]
    if c in (1, 2):
        return np.repeat(img[:, :, :1], 3, axis=2)
    rgb = img[:, :, :3]
    if order == "bgr":
        rgb = rgb[:, :, ::-1]
    return np.ascontiguousarray(rgb)


def from_bytes(data: bytes, height: int, width: int, channels: int) -> np.ndarray:
    """View row-major bytes as a ``(height, width, channels)`` image."""
    return np.frombuffer(data, dtype=np.uint8).reshape(height, width, channels)


# ---- resampling as small matrix products -------------------------------

@lru_cache(maxsize=64)
def nearest_index(src: int, dst: int) -> np.ndarray:
    """Source index ``floor((i + 0.5) * src / dst)`` in exact integers."""
    i = np.arange(dst)
    return ((2 * i + 1) * src) // (2 * dst)


@lru_cache(maxsize=64)
def area_matrix(src: int, dst: int) -> np.ndarray:
    """``(dst, src)`` weights: each output cell averages the source over
    ``[i * src / dst, (i + 1) * src / dst)``, weighted by overlap."""
    lo = np.arange(dst)[:, None] * src / dst
    hi = (np.arange(dst)[:, None] + 1) * src / dst
    s = np.arange(src)[None, :]
    overlap = np.clip(np.minimum(hi, s + 1) - np.maximum(lo, s), 0, None)
    return overlap / (src / dst)


def _kernel_matrix(src: int, dst: int, kernel, support: int) -> np.ndarray:
    """Half-pixel-centred interpolation weights with edge clamping."""
    x = (np.arange(dst) + 0.5) * src / dst - 0.5
    base = np.floor(x).astype(int)
    m = np.zeros((dst, src))
    for off in range(-support + 1, support + 1):
        idx = base + off
        w = kernel(x - idx)
        np.add.at(m, (np.arange(dst), np.clip(idx, 0, src - 1)), w)
    return m / m.sum(axis=1, keepdims=True)


@lru_cache(maxsize=64)
def bilinear_matrix(src: int, dst: int) -> np.ndarray:
    """``(dst, src)`` bilinear weights with half-pixel centres."""
    return _kernel_matrix(src, dst, lambda d: np.clip(1 - np.abs(d), 0, None), 1)


@lru_cache(maxsize=64)
def bicubic_matrix(src: int, dst: int, a: float = -0.5) -> np.ndarray:
    """``(dst, src)`` bicubic (a = -0.5) weights with half-pixel centres."""
    def cubic(d):
        d = np.abs(d)
        return np.where(d <= 1, (a + 2) * d**3 - (a + 3) * d**2 + 1,
                        np.where(d < 2, a * d**3 - 5 * a * d**2 + 8 * a * d - 4 * a, 0.0))
    return _kernel_matrix(src, dst, cubic, 2)


def resize(img: np.ndarray, height: int, width: int, method: str = "nearest") -> np.ndarray:
    """Resize ignoring aspect ratio. ``nearest`` returns uint8; ``area``,
    ``bilinear`` and ``bicubic`` return float64 on the 0-255 scale."""
    h, w = img.shape[:2]
    if method == "nearest":
        return img.take(nearest_index(w, width), axis=1).take(nearest_index(h, height), axis=0)
    make = {"area": area_matrix, "bilinear": bilinear_matrix, "bicubic": bicubic_matrix}[method]
    return separable(img, make(h, height), make(w, width))


@lru_cache(maxsize=256)
def resize_then_pool(src: int, side: int, grid: int, method: str = "nearest") -> np.ndarray:
    """``(grid, src)`` weights equal to resizing ``src`` to ``side`` by
    ``method`` and then area-averaging ``side`` down to ``grid``: both
    steps are linear, so they fold into one small matrix."""
    if method == "nearest":
        step = np.zeros((side, src))
        step[np.arange(side), nearest_index(src, side)] = 1.0
    else:
        step = {"area": area_matrix, "bilinear": bilinear_matrix, "bicubic": bicubic_matrix}[method](src, side)
    return area_matrix(side, grid) @ step


def separable(img: np.ndarray, rows: np.ndarray, cols: np.ndarray) -> np.ndarray:
    """``rows @ img @ cols.T`` per channel: ``(H, h) x (h, w, c) x (W, w)``
    gives ``(H, W, c)`` as two matrix products."""
    tmp = np.tensordot(rows, img.astype(np.float64), axes=(1, 0))
    return np.tensordot(tmp, cols, axes=(1, 1)).transpose(0, 2, 1)


# ---- geometric transforms by inverse mapping ---------------------------

def _inside(at: np.ndarray, size: int, fill: str) -> np.ndarray:
    """Whole coordinates within ``0 .. size - 1``: clamped for ``nearest``, mirrored
    with the edge pixel repeated (dcba|abcd|dcba) for ``reflect``. ``at`` is overwritten, and its type kept."""
    if fill == "reflect":
        at = np.mod(at, 2 * size)
        at = np.minimum(at, 2 * size - 1 - at)
    return np.clip(at, 0, size - 1, out=at)


def warp(img: np.ndarray, src_y: np.ndarray, src_x: np.ndarray, fill: str = "nearest") -> np.ndarray:
    """Sample each output pixel at a real source point: nearest pixel, with
    points outside the image filled from its edge (``nearest``) or by ``reflect``."""
    h, w, *channels = img.shape
    at = _inside(np.rint(src_y), h, fill)
    at *= w
    at += _inside(np.rint(src_x), w, fill)
    # All places are inside; with "clip" NumPy does not look again.
    return img.reshape(h * w, *channels).take(at.astype(np.intp), axis=0, mode="clip")


def affine_points(h: int, w: int, angle_deg: float = 0.0, shift_y: float = 0.0,
                  shift_x: float = 0.0, zoom_y: float = 1.0, zoom_x: float = 1.0,
                  shear_deg: float = 0.0) -> tuple[np.ndarray, np.ndarray]:
    """Source points of every output pixel for one affine draw.

    The output point is moved back by the shift (pixels), then, about the
    centre ``((h-1)/2, (w-1)/2)``, rotated by the angle (positive is
    anticlockwise), sheared and scaled per axis. All-neutral parameters map
    each pixel onto itself.
    """
    cy, cx = (h - 1) / 2.0, (w - 1) / 2.0
    # One column and one row: only their sums have a value for every pixel.
    dy = (np.arange(h, dtype=np.float64) - shift_y - cy)[:, None]
    dx = (np.arange(w, dtype=np.float64) - shift_x - cx)[None, :]
    t = np.deg2rad(angle_deg)
    y = np.cos(t) * dy + np.sin(t) * dx
    x = -np.sin(t) * dy + np.cos(t) * dx
    if shear_deg:
        s = np.deg2rad(shear_deg)
        x -= y * np.sin(s)
        y *= np.cos(s)
    y *= zoom_y
    y += cy
    x *= zoom_x
    x += cx
    return y, x


def affine(img: np.ndarray, fill: str = "nearest", flip_h: bool = False, flip_v: bool = False, **params) -> np.ndarray:
    """Apply ``affine_points`` to an image with nearest sampling, then mirror it. Mirroring the
    points does that without another copy of the pixels."""
    h, w = img.shape[:2]
    mirrored = np.s_[::-1 if flip_v else 1, ::-1 if flip_h else 1]
    y, x = affine_points(h, w, **params)
    return warp(img, y[mirrored], x[mirrored], fill)


def shift_whole(img: np.ndarray, dy: int, dx: int) -> np.ndarray:
    """Translate by whole pixels: output (y, x) is source
    (clamp(y - dy), clamp(x - dx))."""
    h, w = img.shape[:2]
    ys = np.clip(np.arange(h) - dy, 0, h - 1)
    xs = np.clip(np.arange(w) - dx, 0, w - 1)
    return img[ys][:, xs]


def flip(img: np.ndarray, horizontal: bool, vertical: bool) -> np.ndarray:
    """Mirror vertically and/or horizontally."""
    out = img
    if vertical:
        out = out[::-1]
    if horizontal:
        out = out[:, ::-1]
    return np.ascontiguousarray(out)


# ---- features ----------------------------------------------------------

def conv_relu_pool(img: np.ndarray, filters: np.ndarray) -> np.ndarray:
    """Valid 2-D convolution summed over channels, ReLU, then 2x2 max-pool
    with stride 2. ``filters`` is ``(k, fh, fw)``; result ``(ph, pw, k)``."""
    x = img.astype(np.int64).sum(axis=2)
    k, fh, fw = filters.shape
    oh, ow = x.shape[0] - fh + 1, x.shape[1] - fw + 1
    windows = np.lib.stride_tricks.sliding_window_view(x, (fh, fw))[:oh, :ow]
    maps = np.einsum("yxij,kij->yxk", windows, filters.astype(np.int64))
    maps = np.maximum(maps, 0)
    ph, pw = oh // 2, ow // 2
    return maps[:ph * 2, :pw * 2].reshape(ph, 2, pw, 2, k).max(axis=(1, 3))
