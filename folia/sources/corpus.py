"""Labelled corpus trees as manifest tables.

A corpus is a folder tree ``<root>/<label>/<file>``. Spark's ``binaryFile``
source lists it with the columns ``path, modification_time, length,
content``; a table with those columns (a saved listing) is handled the same
way. Manifest operators never select ``content``, so Parquet column pruning
and the ``binaryFile`` reader skip the bytes.
"""

from __future__ import annotations

import posixpath

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from folia.functions.labels import is_hidden_name
from folia.session import filesystem, hadoop_path

# The fixed schema of Spark's binaryFile source.
BINARY_FILE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType(), False),
    T.StructField("modificationTime", T.TimestampType(), False),
    T.StructField("length", T.LongType(), False),
    T.StructField("content", T.BinaryType(), True),
])

MANIFEST_COLUMNS = ["sample_id", "path", "file_name", "label", "length"]


def read_file_listing(spark: SparkSession, root: str, glob: str = "*/*") -> DataFrame:
    """List a corpus folder with the binaryFile source and its fixed schema,
    as ``path, modification_time, length, content``. ``content`` is only
    read if a later step selects it."""
    return (spark.read.format("binaryFile").schema(BINARY_FILE_SCHEMA)
            .load(root.rstrip("/") + "/" + glob)
            .withColumnRenamed("modificationTime", "modification_time"))


def _root(root: str) -> str:
    return root if root.endswith("/") else root + "/"


def corpus_candidates(files: DataFrame, root: str) -> DataFrame:
    """Files exactly one folder below ``root`` with a non-hidden name, any
    size: ``sample_id`` (path minus root), ``path``, ``file_name``,
    ``label`` (the folder, verbatim), ``length``, plus any other input
    columns."""
    root = _root(root)
    rel = F.substring(F.col("path"), len(root) + 1, 1 << 30)
    parts = F.split(rel, "/", -1)
    return (files
            .filter(F.col("path").startswith(root))
            .withColumn("sample_id", rel)
            .withColumn("_parts", parts)
            .filter((F.size("_parts") == 2) & (F.length(F.element_at("_parts", 1)) > 0))
            .withColumn("label", F.element_at("_parts", 1))
            .withColumn("file_name", F.element_at("_parts", 2))
            .drop("_parts")
            .filter(~is_hidden_name(F.col("file_name"))))


def scan_image_folder(files: DataFrame, root: str) -> DataFrame:
    """One manifest row per non-empty, non-hidden file one folder below
    ``root``, labelled by its folder; contents are not read."""
    cands = corpus_candidates(files.select("path", "length"), root)
    return cands.filter(F.col("length") > 0).select(*MANIFEST_COLUMNS)


def one_folder_below(files: DataFrame, root: str) -> DataFrame:
    """Files one folder below ``root`` whatever their name or size, as
    ``sample_id, label, length`` (hidden and empty ones included)."""
    root = _root(root)
    rel = F.substring(F.col("path"), len(root) + 1, 1 << 30)
    parts = F.split(rel, "/", -1)
    return (files.select("path", "length")
            .filter(F.col("path").startswith(root))
            .select(rel.alias("sample_id"), parts.alias("_parts"), "length")
            .filter((F.size("_parts") == 2) & (F.length(F.element_at("_parts", 1)) > 0))
            .select("sample_id", F.element_at("_parts", 1).alias("label"), "length"))


def read_tree(spark: SparkSession, root: str, folders: list[str]) -> DataFrame:
    """Files exactly ``len(folders) + 1`` levels below ``root``, naming each
    folder level (e.g. ``["split", "label"]``): those columns,
    ``file_name``, ``sample_id`` (last folder and file name), ``path``,
    ``length`` and the lazily read ``content``."""
    # Globs over folders only: one over files makes the driver look up each file by itself.
    whole = hadoop_path(spark, root)[1].toString().rstrip("/")
    below = F.size(F.split("path", "/")) - len(whole.split("/"))
    listing = (spark.read.format("binaryFile").schema(BINARY_FILE_SCHEMA).option("recursiveFileLookup", True)
               .load("/".join([root.rstrip("/"), *["*"] * len(folders)])).filter(below == len(folders) + 1))
    parts = F.split(F.col("path"), "/")
    depth = len(folders) + 1
    cols = [F.element_at(parts, -depth + i).alias(name) for i, name in enumerate(folders)]
    out = listing.select(*cols, F.element_at(parts, -1).alias("file_name"), "path", "length", "content")
    last = folders[-1] if folders else None
    sample = F.concat_ws("/", F.col(last), F.col("file_name")) if last else F.col("file_name")
    return out.withColumn("sample_id", sample)


def read_contents(df: DataFrame, root: str, path_col: str, batch_rows: int = 32) -> DataFrame:
    """``df`` with the bytes of each row's file ``root/<path_col>`` in ``content``, read where the row is.
    Rows can so be ranked, joined and dealt out while they are thin."""
    whole = hadoop_path(df.sparkSession, root)[1].toString()

    def run(batches):
        fsys, base = filesystem(whole)
        for batch in batches:
            for start in range(0, batch.num_rows, batch_rows):
                part = batch.slice(start, batch_rows)
                contents = []
                for rel in part.column(path_col).to_pylist():
                    with fsys.open_input_stream(posixpath.join(base, rel)) as stream:
                        contents.append(stream.read())
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(contents, pa.binary())],
                                                 names=[*part.schema.names, "content"])
    return df.mapInArrow(run, T.StructType([*df.schema.fields, T.StructField("content", T.BinaryType())]))
