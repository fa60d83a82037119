"""Loose files written by executors.

Each task writes its rows' bytes straight to the target filesystem through
PyArrow (local paths, ``file:``, ``hdfs://``, ``s3://``, ``gs://``). A file
is first written under a hidden temporary name in its folder and then
renamed, and names are fixed by the row, so a retried or speculative task
rewrites the same file instead of adding a second one, and readers never
see half-written files (Spark's file sources skip names starting with '.').
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from folia.session import filesystem, hadoop_path

WRITTEN_SCHEMA = T.StructType([T.StructField("relative_path", T.StringType()),
                               T.StructField("length", T.LongType())])


def write_files(df: DataFrame, out: str, path_col: str, bytes_col: str) -> DataFrame:
    """Write each row's ``bytes_col`` to ``out/<path_col>``. Lazy: returns
    one row per written file (``relative_path``, ``length``); writing
    happens when that result is computed, for example when it is saved as
    the output's manifest."""
    full = hadoop_path(df.sparkSession, out)[1].toString()

    def run(batches):
        fsys, base = filesystem(full)
        made = set()
        for batch in batches:
            rels = batch.column(path_col).to_pylist()
            blobs = batch.column(bytes_col).to_pylist()
            for rel, blob in zip(rels, blobs):
                target = posixpath.join(base, rel)
                folder = posixpath.dirname(target)
                if folder not in made:
                    fsys.create_dir(folder, recursive=True)
                    made.add(folder)
                tmp = posixpath.join(folder, f".{uuid.uuid4().hex}.tmp")
                with fsys.open_output_stream(tmp) as stream:
                    stream.write(blob)
                fsys.move(tmp, target)
            yield pa.RecordBatch.from_arrays(
                [pa.array(rels, pa.string()), pa.array([len(b) for b in blobs], pa.int64())],
                names=["relative_path", "length"])
    return df.select(path_col, bytes_col).mapInArrow(run, WRITTEN_SCHEMA)


def write_tree(df: DataFrame, out: str, folders: Sequence[str], name_col: str, bytes_col: str) -> DataFrame:
    """Write each row's bytes to ``out/<folder values...>/<name>``, one
    folder level per column in ``folders`` (e.g. split and label). Lazy,
    like ``write_files``."""
    rel = F.concat_ws("/", *[F.col(c) for c in folders], F.col(name_col))
    return write_files(df.withColumn("_relative", rel), out, "_relative", bytes_col)


def write_image_tree(images: DataFrame, out: str, label_col: str = "label", name_col: str = "file_name",
                     prefix: str = "aug-") -> DataFrame:
    """Store RGB image rows losslessly as ``out/<label>/<prefix><file name>.png``, with the
    source's whole name, so that ``x.png`` and ``x.jpg`` both keep their image. Lazy, like
    ``write_files``; returns the written files."""
    from folia.operators.images import encode_png_files
    named = encode_png_files(images).withColumn("_png_name", F.concat(F.lit(prefix), F.col(name_col), F.lit(".png")))
    return write_tree(named, out, [label_col], "_png_name", "png")
