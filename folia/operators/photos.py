"""JPEG photos in tables of file bytes.

Spark decodes JPEG files through its ``image`` source, which reads files and not
columns. The photos of a table are therefore written to shared storage under the
digest of their bytes, decoded there, and put back as PNG bytes, which lose nothing. The
other rows stay where they are, and equal photos are decoded once.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folia.functions import pixels as px
from folia.session import join_path, shared_dir
from folia.sinks.files import write_files


def _complete(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Files that are whole up to their end marker; decoders would fill up the others with grey."""
    for batch in batches:
        whole = []
        for content in batch.column(1):
            try:
                px.image_shape(content.as_py())
                whole.append(True)
            except px.UndecodableImage:
                whole.append(False)
        yield batch.filter(pa.array(whole, pa.bool_()))


def _as_png(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        digests, files = [], []
        for start in range(len(batch)):
            name, height, width, channels, data = (c[start].as_py() for c in batch.columns)
            img = px.from_bytes(data, height, width, channels)
            digests.append(name)
            # The source has colours as blue, green, red.
            files.append(px.encode_png(img if channels == 1 else px.to_rgb(img, "bgr")))
        yield pa.RecordBatch.from_arrays([pa.array(digests, pa.string()), pa.array(files, pa.binary())], names=["digest", "png"])


def decode_jpeg(files: DataFrame, out: str) -> DataFrame:
    """``(digest, png)`` of the complete JPEG files in ``files`` (digest, content), each distinct
    one once. Files that are cut or do not decode have no row. ``out`` is a folder for the photos and the result."""
    spark = files.sparkSession
    named = (files.mapInArrow(_complete, "digest string, content binary")
             .withColumn("name", F.concat("digest", F.lit(".jpg"))))
    write_files(named, join_path(out, "photos"), "name", "content").write.parquet(join_path(out, "written"))
    schema = "digest string, png binary"
    if spark.read.parquet(join_path(out, "written")).isEmpty():
        return spark.createDataFrame([], schema)
    decoded = (spark.read.format("image").option("dropInvalid", True).load(join_path(out, "photos"))
               .select(F.regexp_extract("image.origin", r"([0-9a-f]+)\.jpg$", 1).alias("digest"),
                       "image.height", "image.width", "image.nChannels", "image.data"))
    decoded.mapInArrow(_as_png, schema).write.parquet(join_path(out, "decoded"))
    return spark.read.schema(schema).parquet(join_path(out, "decoded"))


def jpeg_as_png(df: DataFrame, content_col: str = "content") -> DataFrame:
    """``df`` with the bytes of its JPEG photos replaced by PNG bytes of the same pixels, or by null
    where a photo is not complete. Without photos the table stays as it is."""
    content = F.col(content_col)
    is_jpeg = F.coalesce(F.substring(content, 1, 3) == F.lit(px.JPEG_START), F.lit(False))
    digest = F.sha2(content, 256)
    photos = df.filter(is_jpeg)
    if photos.select(content_col).isEmpty():
        return df
    pngs = decode_jpeg(photos.select(digest.alias("digest"), content.alias("content")), shared_dir(df.sparkSession, "photos"))
    named = photos.withColumn("_digest", digest).drop(content_col)
    back = named.join(pngs, named["_digest"] == pngs["digest"], "left").withColumn(content_col, F.col("png"))
    return df.filter(~is_jpeg).unionByName(back.select(*df.columns))
