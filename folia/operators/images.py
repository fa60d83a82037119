"""Image-table operators.

An image table has one row per image with ``height``, ``width``,
``channels`` and ``data`` (row-major ``(y, x, c)`` uint8 bytes) beside any
other columns. Pixel work runs in ``mapInArrow`` tasks: Spark partitions
the rows, other columns pass through as Arrow arrays untouched, and only
the pixel columns are handled per image by ``folia.functions.pixels``.
Output is cut into small Arrow batches so wide rows stay within Python
worker memory.

Random parameters (flips, angles, offsets, factors) are drawn by Spark
expressions from seeded row keys before the pixel pass, so they are
ordinary, auditable columns and do not depend on partitioning.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from folia.functions import pixels as px
from folia.functions.keys import coin, uniform, uniform_int
from folia.operators import photos

# Rows per Arrow batch written back by a pixel pass.
OUTPUT_ROWS_PER_BATCH = 32

SHAPE_FIELDS = [T.StructField("height", T.IntegerType()), T.StructField("width", T.IntegerType()),
                T.StructField("channels", T.IntegerType())]
DATA_FIELD = T.StructField("data", T.BinaryType())


def _arrow_column(values: list, field: T.StructField) -> pa.Array:
    """One output column. Array values are joined into one flat buffer with
    offsets, far faster than converting each array element by element."""
    arrow_type = to_arrow_schema(T.StructType([field])).field(0).type
    if not isinstance(field.dataType, T.ArrayType):
        return pa.array(values, type=arrow_type)
    item_type = arrow_type.value_type
    dtype = item_type.to_pandas_dtype()
    parts = [np.asarray(v, dtype=dtype) if v is not None else np.empty(0, dtype=dtype) for v in values]
    offsets = np.zeros(len(parts) + 1, dtype=np.int32)
    np.cumsum([len(p) for p in parts], out=offsets[1:])
    flat = pa.array(np.concatenate(parts) if parts else np.empty(0, dtype=dtype), type=item_type)
    mask = pa.array([v is None for v in values], type=pa.bool_())
    return pa.ListArray.from_arrays(pa.array(offsets), flat, type=arrow_type, mask=mask)


def pixel_map(df: DataFrame, fn: Callable[[dict], dict | None], fields: Sequence[T.StructField],
              inputs: Sequence[str] | None = None, drop: Sequence[str] = (),
              keep_rows: bool = True) -> DataFrame:
    """Apply ``fn`` to each row's ``inputs`` (a dict) in Arrow batches.

    ``fn`` returns a dict of values for ``fields`` (which replace columns of
    the same name), or ``None`` to drop the row when ``keep_rows`` is
    false (then the fields are null when ``keep_rows`` is true). Other
    columns, minus ``drop``, pass through unchanged.
    """
    names = {f.name for f in fields}
    keep = [c for c in df.columns if c not in names and c not in drop]
    inputs = list(inputs) if inputs is not None else list(df.columns)
    out_schema = T.StructType([df.schema[c] for c in keep] + list(fields))
    arrow_schema = to_arrow_schema(out_schema)
    fields = list(fields)

    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, OUTPUT_ROWS_PER_BATCH):
                part = batch.slice(start, OUTPUT_ROWS_PER_BATCH)
                rows = part.select(inputs).to_pylist()
                results = [fn(r) for r in rows]
                if not keep_rows:
                    chosen = [i for i, r in enumerate(results) if r is not None]
                    if not chosen:
                        continue
                    if len(chosen) < len(results):
                        part = part.take(pa.array(chosen, type=pa.int64()))
                        results = [results[i] for i in chosen]
                cols = [part.column(c) for c in keep]
                cols += [_arrow_column([None if r is None else r.get(f.name) for r in results], f)
                         for f in fields]
                yield pa.RecordBatch.from_arrays(cols, schema=arrow_schema)

    return df.mapInArrow(run, out_schema)


def _image(row: dict, data_col: str = "data") -> np.ndarray:
    return px.from_bytes(row[data_col], row["height"], row["width"], row["channels"])


# ---- decoding ------------------------------------------------------------

def image_shapes(df: DataFrame, content_col: str = "content") -> DataFrame:
    """Add the decoded ``height``, ``width``, ``channels`` of each file's
    bytes (channels as stored), null when the bytes are not a complete,
    valid PNG or JPEG. Pixels are not kept."""
    def shape(row):
        try:
            h, w, c = px.image_shape(row[content_col])
        except (px.UndecodableImage, ValueError, IndexError):
            return None
        return {"height": h, "width": w, "channels": c}
    return pixel_map(df, shape, SHAPE_FIELDS, inputs=[content_col])


def decode_images(df: DataFrame, content_col: str = "content", drop_undecodable: bool = True) -> DataFrame:
    """Decode each row's file bytes, PNG or JPEG, into ``height, width, channels, data``
    (channels and their order as stored). The bytes column is dropped.
    Undecodable rows are dropped, or kept with null pixels."""
    df = photos.jpeg_as_png(df, content_col)

    def decode(row):
        try:
            img = px.decode_image(row[content_col])
        except (px.UndecodableImage, ValueError, IndexError):
            return None
        h, w, c = img.shape
        return {"height": h, "width": w, "channels": c, "data": img.tobytes()}
    return pixel_map(df, decode, SHAPE_FIELDS + [DATA_FIELD], inputs=[content_col],
                     drop=[content_col], keep_rows=not drop_undecodable)


# ---- colour and size -------------------------------------------------------

def to_rgb(df: DataFrame, channel_order: str = "rgb") -> DataFrame:
    """Three-channel RGB: grey replicated, alpha dropped. Use
    ``channel_order='bgr'`` for B, G, R(, A) byte layouts such as camera
    frames."""
    def conv(row):
        rgb = px.to_rgb(_image(row), channel_order)
        return {"channels": 3, "data": rgb.tobytes()}
    return pixel_map(df, conv, [T.StructField("channels", T.IntegerType()), DATA_FIELD],
                     inputs=["height", "width", "channels", "data"])


def resize_images(df: DataFrame, height: int, width: int | None = None, method: str = "nearest",
                  out_col: str | None = None) -> DataFrame:
    """Resize ignoring aspect ratio. ``nearest`` writes bytes to ``data``
    (or ``out_col``) and updates the shape; ``area``, ``bilinear`` and
    ``bicubic`` write unrounded 0-255 values as ``array<double>`` to
    ``out_col`` (default ``pixels``)."""
    width = width or height
    if method == "nearest":
        col = out_col or "data"

        def near(row):
            out = px.resize(_image(row), height, width, "nearest")
            res = {col: out.tobytes()}
            if col == "data":
                res.update(height=height, width=width)
            return res
        fields = ([T.StructField("height", T.IntegerType()), T.StructField("width", T.IntegerType())]
                  if col == "data" else [])
        return pixel_map(df, near, fields + [T.StructField(col, T.BinaryType())],
                         inputs=["height", "width", "channels", "data"])
    col = out_col or "pixels"

    def smooth(row):
        return {col: px.resize(_image(row), height, width, method).reshape(-1)}
    return pixel_map(df, smooth, [T.StructField(col, T.ArrayType(T.DoubleType()))],
                     inputs=["height", "width", "channels", "data"])


def normalize_pixels(df: DataFrame, modes: Sequence[str] = ("unit", "symmetric")) -> DataFrame:
    """Pixel values as doubles: ``unit`` is x / 255, ``symmetric`` is
    x / 127.5 - 1; ``none`` keeps 0-255. One array column per mode."""
    def run(row):
        x = np.frombuffer(row["data"], dtype=np.uint8).astype(np.float64)
        out = {}
        for m in modes:
            out[m] = {"unit": x / 255.0, "symmetric": x / 127.5 - 1.0, "none": x}[m]
        return out
    return pixel_map(df, run, [T.StructField(m, T.ArrayType(T.DoubleType())) for m in modes],
                     inputs=["data"])


# ---- seeded draws ---------------------------------------------------------

def _draw_cols(seed: int, epoch: int | None, id_col: str):
    tag = "" if epoch is None else f":{epoch}"
    ids = [F.col(id_col)]
    return tag, ids


def draw_flips(df: DataFrame, horizontal: bool = True, vertical: bool = True, seed: int = 0,
               epoch: int | None = None, id_col: str = "sample_id") -> DataFrame:
    """Add seeded ``flip_h`` and ``flip_v`` draws, each true with probability one half."""
    tag, ids = _draw_cols(seed, epoch, id_col)
    return (df.withColumn("flip_h", coin(0.5, seed, f"flip_h{tag}", *ids) if horizontal else F.lit(False))
              .withColumn("flip_v", coin(0.5, seed, f"flip_v{tag}", *ids) if vertical else F.lit(False)))


# ---- geometric transforms --------------------------------------------------

_IMAGE_INPUTS = ["height", "width", "channels", "data"]


def flip_images(df: DataFrame, horizontal: bool = True, vertical: bool = True, seed: int = 3,
                id_col: str = "sample_id") -> DataFrame:
    """Mirror each enabled axis with probability one half; the draws are
    the ``flip_h`` and ``flip_v`` columns."""
    drawn = draw_flips(df, horizontal, vertical, seed, None, id_col)

    def run(row):
        return {"data": px.flip(_image(row), row["flip_h"], row["flip_v"]).tobytes()}
    return pixel_map(drawn, run, [DATA_FIELD], inputs=_IMAGE_INPUTS + ["flip_h", "flip_v"])


def rotate_images(df: DataFrame, degrees: float = 20.0, seed: int = 4,
                  id_col: str = "sample_id") -> DataFrame:
    """Rotate about the centre by ``angle`` uniform in ±degrees (positive is
    anticlockwise), nearest pixel, nearest edge fill."""
    drawn = df.withColumn("angle", uniform(-degrees, degrees, seed, "angle", F.col(id_col)))

    def run(row):
        return {"data": px.affine(_image(row), angle_deg=row["angle"]).tobytes()}
    return pixel_map(drawn, run, [DATA_FIELD], inputs=_IMAGE_INPUTS + ["angle"])


def shift_images(df: DataFrame, width: float = 0.2, height: float = 0.2, seed: int = 5,
                 id_col: str = "sample_id") -> DataFrame:
    """Translate by whole-pixel ``dx`` in ±floor(width * w) and ``dy`` in
    ±floor(height * h), filling from the nearest edge pixel."""
    from fractions import Fraction
    fw, fh = Fraction(str(width)), Fraction(str(height))
    max_dx = F.floor(F.col("width") * F.lit(fw.numerator) / F.lit(fw.denominator))
    max_dy = F.floor(F.col("height") * F.lit(fh.numerator) / F.lit(fh.denominator))
    drawn = (df.withColumn("dx", uniform_int(-max_dx, max_dx, seed, "dx", F.col(id_col)))
               .withColumn("dy", uniform_int(-max_dy, max_dy, seed, "dy", F.col(id_col))))

    def run(row):
        return {"data": px.shift_whole(_image(row), row["dy"], row["dx"]).tobytes()}
    return pixel_map(drawn, run, [DATA_FIELD], inputs=_IMAGE_INPUTS + ["dx", "dy"])


def zoom_images(df: DataFrame, zoom: float = 0.2, seed: int = 6, id_col: str = "sample_id") -> DataFrame:
    """Scale each axis about the centre by ``zoom_y`` and ``zoom_x`` drawn
    in [1 - zoom, 1 + zoom]."""
    drawn = (df.withColumn("zoom_y", uniform(1 - zoom, 1 + zoom, seed, "zoom_y", F.col(id_col)))
               .withColumn("zoom_x", uniform(1 - zoom, 1 + zoom, seed, "zoom_x", F.col(id_col))))

    def run(row):
        return {"data": px.affine(_image(row), zoom_y=row["zoom_y"], zoom_x=row["zoom_x"]).tobytes()}
    return pixel_map(drawn, run, [DATA_FIELD], inputs=_IMAGE_INPUTS + ["zoom_y", "zoom_x"])


def shear_images(df: DataFrame, degrees: float = 0.15, seed: int = 7, id_col: str = "sample_id") -> DataFrame:
    """Shear about the centre by ``shear`` degrees drawn in ±degrees."""
    drawn = df.withColumn("shear", uniform(-degrees, degrees, seed, "shear", F.col(id_col)))

    def run(row):
        return {"data": px.affine(_image(row), shear_deg=row["shear"]).tobytes()}
    return pixel_map(drawn, run, [DATA_FIELD], inputs=_IMAGE_INPUTS + ["shear"])


# ---- photometric transforms ------------------------------------------------

def brighten(img: np.ndarray, factor: float) -> np.ndarray:
    """Multiply by a factor, round and clip to 0-255."""
    return np.clip(np.rint(img.astype(np.float64) * factor), 0, 255).astype(np.uint8)


def adjust_brightness(df: DataFrame, low: float = 0.6, high: float = 1.4, seed: int = 8,
                      id_col: str = "sample_id") -> DataFrame:
    """Multiply every byte by one drawn ``factor`` in [low, high], rounded
    and clipped to 0-255."""
    drawn = df.withColumn("factor", uniform(low, high, seed, "brightness", F.col(id_col)))

    def run(row):
        x = np.frombuffer(row["data"], dtype=np.uint8)
        return {"data": brighten(x, row["factor"]).tobytes()}
    return pixel_map(drawn, run, [DATA_FIELD], inputs=["data", "factor"])


def channel_shift(x: np.ndarray, offset: float) -> np.ndarray:
    """Add an offset and clip to the image's own smallest and largest value."""
    lo, hi = float(x.min()), float(x.max())
    return np.clip(x.astype(np.float64) + offset, lo, hi)


def shift_channels(df: DataFrame, intensity: float = 0.7, seed: int = 9,
                   id_col: str = "sample_id") -> DataFrame:
    """Add one drawn ``offset`` in ±intensity to every value and clip to the
    image's own smallest and largest byte; ``pixels`` holds the reals."""
    drawn = df.withColumn("offset", uniform(-intensity, intensity, seed, "channel_shift", F.col(id_col)))

    def run(row):
        x = np.frombuffer(row["data"], dtype=np.uint8)
        return {"pixels": channel_shift(x, row["offset"])}
    return pixel_map(drawn, run, [T.StructField("pixels", T.ArrayType(T.DoubleType()))],
                     inputs=["data", "offset"])


def map_images(df: DataFrame, fn: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """Apply a user's shape-preserving function to each ``(h, w, c)`` uint8
    image. A function that changes the shape raises an error."""
    def run(row):
        img = _image(row)
        out = np.asarray(fn(img))
        if out.shape != img.shape:
            raise ValueError(f"map_images: function changed shape {img.shape} to {out.shape}")
        return {"data": np.clip(out, 0, 255).astype(np.uint8).tobytes()}
    return pixel_map(df, run, [DATA_FIELD], inputs=_IMAGE_INPUTS)


def pool_features(df: DataFrame) -> DataFrame:
    """Per-channel global mean (``mean``) and maximum (``max``)."""
    def run(row):
        img = _image(row).reshape(-1, row["channels"])
        return {"mean": img.mean(axis=0, dtype=np.float64), "max": img.max(axis=0).astype(np.int32)}
    return pixel_map(df, run, [T.StructField("mean", T.ArrayType(T.DoubleType())),
                               T.StructField("max", T.ArrayType(T.IntegerType()))], inputs=_IMAGE_INPUTS)


def conv_features(df: DataFrame, filters: np.ndarray) -> DataFrame:
    """Convolution with supplied integer filters ``(k, fh, fw)`` summed over
    channels (valid padding), ReLU and 2x2 max-pool, flattened in
    ``(y, x, k)`` order."""
    filters = np.asarray(filters, dtype=np.int64)

    def run(row):
        return {"features": px.conv_relu_pool(_image(row), filters).reshape(-1).astype(np.int32)}
    return pixel_map(df, run, [T.StructField("features", T.ArrayType(T.IntegerType()))],
                     inputs=_IMAGE_INPUTS)


def decode_rgb(df: DataFrame, content_col: str = "content", size: tuple[int, int] | None = None,
               method: str = "nearest", scale: float | None = None, offset: float = 0.0,
               out_col: str | None = None) -> DataFrame:
    """Decode, convert to RGB and optionally resize in one pass per image;
    rows whose bytes do not decode are dropped and the bytes column too.

    Without ``scale`` the result is ``data`` bytes (``nearest`` or no
    resize); with ``scale`` (or a smoothing ``method``) it is
    ``array<float>`` ``x * scale + offset`` in ``out_col`` (default
    ``pixels``)."""
    df = photos.jpeg_as_png(df, content_col)
    as_float = scale is not None or (size is not None and method != "nearest")
    col = out_col or ("pixels" if as_float else "data")
    fields = SHAPE_FIELDS + [T.StructField(col, T.ArrayType(T.FloatType()) if as_float else T.BinaryType())]

    def run(row):
        try:
            img = px.to_rgb(px.decode_image(row[content_col]))
        except (px.UndecodableImage, ValueError, IndexError):
            return None
        if size is not None:
            img = px.resize(img, size[0], size[1], method)
        h, w = img.shape[:2]
        out = {"height": h, "width": w, "channels": 3}
        if as_float:
            out[col] = (img.astype(np.float64).reshape(-1) * (1.0 if scale is None else scale)
                        + offset).astype(np.float32)
        else:
            out[col] = np.ascontiguousarray(img, dtype=np.uint8).tobytes()
        return out
    return pixel_map(df, run, fields, inputs=[content_col], drop=[content_col], keep_rows=False)


def encode_png_files(df: DataFrame, out_col: str = "png") -> DataFrame:
    """Lossless PNG bytes of each image in ``out_col``."""
    def run(row):
        return {out_col: px.encode_png(_image(row))}
    return pixel_map(df, run, [T.StructField(out_col, T.BinaryType())], inputs=_IMAGE_INPUTS)


def grid_features(df: DataFrame, side: int, grid: int = 4, scale: float = 1 / 255.0,
                  method: str = "nearest", out_col: str = "features") -> DataFrame:
    """Image-classifier preprocessing in one pass: resize the RGB image to
    ``side x side`` ignoring aspect ratio, scale values by ``scale``, then
    average each channel over a ``grid x grid`` partition of the image,
    giving ``3 * grid**2`` features in (y, x, c) order."""
    def run(row):
        img = _image(row)
        h, w = img.shape[:2]
        pooled = px.separable(img, px.resize_then_pool(h, side, grid, method),
                              px.resize_then_pool(w, side, grid, method)) * scale
        return {out_col: pooled.reshape(-1)}
    return pixel_map(df, run, [T.StructField(out_col, T.ArrayType(T.DoubleType()))], inputs=_IMAGE_INPUTS)


BYTE_VALUES = np.arange(256) / 255.0


def colour_moments(img: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mean and spread of every channel on the 0-1 scale, from how often each of the 256 byte values occurs."""
    x = img.reshape(-1, img.shape[2])
    shares = np.stack([np.bincount(channel, minlength=256) for channel in x.T]) / len(x)
    mean = shares @ BYTE_VALUES
    return mean, np.sqrt((shares * (BYTE_VALUES - mean[:, None]) ** 2).sum(axis=1))


def colour_features(df: DataFrame, out_col: str = "features") -> DataFrame:
    """Nine numbers for each RGB image: mean and spread of every channel on the 0-1 scale, and the
    logarithm of each mean's share of the overall brightness, which exposure does not change."""
    def run(row):
        mean, spread = colour_moments(_image(row))
        share = np.log(mean + 0.01)
        return {out_col: np.concatenate([mean, spread, share - share.mean()])}
    return pixel_map(df, run, [T.StructField(out_col, T.ArrayType(T.DoubleType()))], inputs=_IMAGE_INPUTS, drop=["data"])
