"""Jobs that decode, transform and featurize the corpus images.

Images come from the ``leaf_files`` listing's bytes. Pixel work runs in
Arrow batch tasks; seeded parameters are Spark columns beside the pixels.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from folia.functions import pixels as px
from folia.operators import augment, batches, images, profile, splits
from folia.operators.features import extract_features as run_model
from folia.operators.features import linear_probe
from folia.operators.labels import encode_labels
from folia.operators.sizing import measured
from folia.plans.common import corpus_files, image_files, table


def load_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manifest rows whose bytes decode, with shape and pixels as stored."""
    decoded = images.decode_images(corpus_files(spark, tables_dir))
    return decoded.select("sample_id", "label", "height", "width", "channels", "data")


def _rgb(spark: SparkSession, tables_dir: str) -> DataFrame:
    return images.decode_rgb(corpus_files(spark, tables_dir))


def to_rgb(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every decodable corpus image as three-channel RGB bytes."""
    decoded = images.decode_images(corpus_files(spark, tables_dir))
    return images.to_rgb(decoded).select("sample_id", "height", "width", "data")


def resize_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RGB images at 32x32 by nearest neighbour (bytes) and by area averaging (reals)."""
    rgb = _rgb(spark, tables_dir)
    near = images.resize_images(rgb, 32, 32, "nearest", out_col="nearest")
    both = images.resize_images(near, 32, 32, "area", out_col="area")
    return both.select("sample_id", "nearest", "area")


def flip_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seeded horizontal and vertical flips with the draws as columns."""
    out = images.flip_images(_rgb(spark, tables_dir), horizontal=True, vertical=True, seed=3)
    return out.select("sample_id", "flip_h", "flip_v", "data")


def rotate_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seeded rotation within plus or minus 20 degrees, nearest edge fill."""
    return images.rotate_images(_rgb(spark, tables_dir), degrees=20, seed=4).select("sample_id", "angle", "data")


def shift_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seeded whole-pixel shifts up to a fifth of each side, nearest edge fill."""
    out = images.shift_images(_rgb(spark, tables_dir), width=0.2, height=0.2, seed=5)
    return out.select("sample_id", "dx", "dy", "data")


def zoom_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seeded per-axis zoom within 0.8 to 1.2 about the centre."""
    out = images.zoom_images(_rgb(spark, tables_dir), zoom=0.2, seed=6)
    return out.select("sample_id", "zoom_y", "zoom_x", "data")


def shear_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seeded shear within plus or minus 0.15 degrees."""
    return images.shear_images(_rgb(spark, tables_dir), degrees=0.15, seed=7).select("sample_id", "shear", "data")


def adjust_brightness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seeded brightness factor within 0.6 to 1.4, clipped to 0-255."""
    out = images.adjust_brightness(_rgb(spark, tables_dir), 0.6, 1.4, seed=8)
    return out.select("sample_id", "factor", "data")


def shift_channels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seeded channel offset within plus or minus 0.7, clipped to each image's own range."""
    out = images.shift_channels(_rgb(spark, tables_dir), intensity=0.7, seed=9)
    return out.select("sample_id", "offset", "pixels")


def normalize_pixels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pixel values scaled to [0, 1] and to [-1, 1]."""
    return images.normalize_pixels(_rgb(spark, tables_dir)).select("sample_id", "unit", "symmetric")


def augment_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The geometric preset for epochs 1 and 2, with each epoch's draws beside the pixels."""
    out = augment.augment_images(_rgb(spark, tables_dir), "geometric", seed=11, epochs=(1, 2))
    return out.select("sample_id", "epoch", "angle", "shift_x", "shift_y", "zoom_x", "zoom_y",
                      "flip_h", "data")


def photometric_augmentation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The photometric preset at 227x227, scaled to [-1, 1], with its draws."""
    rgb = images.decode_rgb(corpus_files(spark, tables_dir), size=(227, 227), method="nearest")
    out = augment.augment_images(rgb, "photometric", seed=13, epochs=(1,))
    return out.select("sample_id", "angle", "shift_x", "shift_y", "zoom_x", "zoom_y", "shear",
                      "brightness", "channel_offset", "flip_h", "pixels")


def flip_rotate_augmentation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every image scaled to [-1, 1], flipped on both axes at random and turned by up
    to 72 degrees with reflected edges, with its draws."""
    out = augment.augment_images(_rgb(spark, tables_dir), "flip_rotate", seed=123, epochs=(1,))
    return out.select("sample_id", "angle", "flip_h", "flip_v", "height", "width", "pixels")


def invert(img: np.ndarray) -> np.ndarray:
    """The negative of an image: 255 - x on every byte."""
    return 255 - img


def map_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A user's per-image function (here the negative image) applied to every image."""
    return images.map_images(_rgb(spark, tables_dir), invert).select("sample_id", "height", "width", "data")


def pool_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-channel global mean and maximum of every image."""
    return images.pool_features(_rgb(spark, tables_dir)).select("sample_id", "mean", "max")


# Two 3x3 filters: the identity and a horizontal gradient (right minus left).
CONV_FILTERS = np.array([
    [[0, 0, 0], [0, 1, 0], [0, 0, 0]],
    [[-1, 0, 1], [-1, 0, 1], [-1, 0, 1]],
])


def conv_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two fixed 3x3 filters, ReLU and 2x2 max-pool on 16x16 images, flattened."""
    small = images.decode_rgb(corpus_files(spark, tables_dir), size=(16, 16), method="nearest")
    return images.conv_features(small, CONV_FILTERS).select("sample_id", "features")


def extract_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A fixed linear model over 16x16 RGB pixels, run once per batch with
    the model built once per Python worker."""
    small = images.decode_rgb(corpus_files(spark, tables_dir), size=(16, 16), method="nearest",
                              scale=1.0)
    out = run_model(small, linear_probe(16, 8), input_size=16 * 16 * 3)
    return out.select("sample_id", "features")


def _decodable(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``sample_id`` and ``label`` of the image-extension files whose bytes decode. They are stored, so
    that what is worked out from them doesn't parse the files again."""
    shaped = images.image_shapes(image_files(spark, tables_dir))
    return measured(shaped.filter(F.col("height").isNotNull()).select("sample_id", "label"))


def image_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled 64x64 RGB images (nearest) with label ids among the kept
    labels."""
    vocab = profile.class_vocabulary(_decodable(spark, tables_dir))
    rgb = images.decode_rgb(image_files(spark, tables_dir), size=(64, 64), method="nearest")
    return encode_labels(rgb, vocab).select("sample_id", "label", "label_id", "data")


def image_dataset_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """300x300 bilinear RGB float pixels on the 0-255 scale, label ids and a
    seeded 80/20 training/validation subset.

    Ids and subsets are settled on thin rows; each file then finds its own, so
    neither file bytes nor pixels are shuffled for them."""
    kept = _decodable(spark, tables_dir)
    subsets = splits.validation_subset(kept, 0.2, seed=123)
    files = splits.split_in_place(image_files(spark, tables_dir), subsets, 123, "validation_subset",
                                  "training", "validation", split_col="subset")
    files = encode_labels(files, profile.class_vocabulary(kept))
    rgb = images.decode_rgb(files, size=(300, 300), method="bilinear")
    return rgb.select("sample_id", "label", "label_id", "subset", "height", "width", "pixels")


def validation_subset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decodable images split by one seeded order: the last fifth validates."""
    kept = _decodable(spark, tables_dir)
    return splits.validation_subset(kept, 0.2, seed=123).select("sample_id", "label", "subset")


def holdout_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation images in seeded batches of 8; the first fifth of the batches test."""
    kept = _decodable(spark, tables_dir)
    valid = splits.subset(kept, "validation", 0.2, seed=123)
    return batches.holdout_batches(valid, batch_size=8, divisor=5, seed=123).select(
        "sample_id", "batch_id", "role")


def limit_steps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decodable images in seeded batches of 100, keeping the first four batches."""
    kept = _decodable(spark, tables_dir).select("sample_id")
    batched = batches.assign_batches(kept, 100, shuffle=True, seed=1, epoch=1)
    return batches.limit_steps(batched, 4).select("sample_id", "batch_id")


def image_size_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile of a seeded sample of 100 decodable files; only shapes are
    read, so no pixels are rebuilt, and only of as many files as it takes to find the 100."""
    def shapes(files: DataFrame) -> DataFrame:
        return images.image_shapes(files).filter(F.col("height").isNotNull()).drop("content")
    sample = profile.sample_passing(corpus_files(spark, tables_dir), shapes, n=100, seed=123)
    return profile.image_size_profile(sample, n=100, seed=123)


def jpeg_pixels_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every JPEG photo with the shape that its header states, the shape and the mean colour of
    its decoded pixels, and whether the shapes agree. Files that are cut, or are no JPEG, have no pixels."""
    files = table(spark, tables_dir, "photo_files").filter(F.lower("path").rlike(r"\.jpe?g$")).select("path", "content")

    def header(row):
        try:
            return dict(zip(("header_height", "header_width", "header_channels"), px.jpeg_header(row["content"])))
        except px.UndecodableImage:
            return None

    def mean(row):
        if row["data"] is None or row["header_height"] is None:
            return None
        return {"mean": px.to_rgb(images._image(row)).reshape(-1, 3).mean(axis=0)}
    stated = images.pixel_map(files, header, [T.StructField(f"header_{n}", T.IntegerType()) for n in ("height", "width", "channels")],
                              inputs=["content"])
    decoded = images.pixel_map(images.decode_images(stated, drop_undecodable=False), mean, [T.StructField("mean", T.ArrayType(T.DoubleType()))],
                               inputs=["height", "width", "channels", "data", "header_height"], drop=["data"])
    # A PNG under a JPEG's name decodes, but is none.
    shape = [F.when(F.col("header_height").isNotNull(), F.col(n)).alias(n) for n in ("height", "width", "channels")]
    same = (F.col("height") == F.col("header_height")) & (F.col("width") == F.col("header_width")) & (F.col("channels") == F.col("header_channels"))
    return decoded.select("path", "header_height", "header_width", "header_channels", *shape, "mean", F.coalesce(same, F.lit(False)).alias("agrees"))
