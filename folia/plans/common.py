"""Table access shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folia.functions.labels import is_image_name
from folia.session import join_path
from folia.sources.corpus import scan_image_folder

# Corpus root recorded in the paths of the leaf_files listing.
LEAF_ROOT = "file:/data/leafbank/"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of a tables folder."""
    return spark.read.parquet(join_path(tables_dir, f"{name}.parquet"))


def leaf_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus file listing."""
    return table(spark, tables_dir, "leaf_files")


def leaf_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus manifest: non-empty, non-hidden files one folder below
    the root, labelled by folder."""
    return scan_image_folder(leaf_files(spark, tables_dir), LEAF_ROOT)


def image_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The manifest restricted to image extensions."""
    return leaf_manifest(spark, tables_dir).filter(is_image_name(F.col("file_name")))


# DuckDB CTEs matching the helpers above; views are named after the tables.
MANIFEST_CTE = """
scan AS (
  SELECT substr(path, 21) AS sample_id, path, string_split(substr(path, 21), '/') AS parts, length
  FROM leaf_files WHERE starts_with(path, 'file:/data/leafbank/')
),
manifest AS (
  SELECT sample_id, path, parts[2] AS file_name, parts[1] AS label, length
  FROM scan
  WHERE len(parts) = 2 AND length(parts[1]) > 0 AND length > 0
    AND NOT starts_with(parts[2], '_') AND NOT starts_with(parts[2], '.')
)"""

IMAGE_MANIFEST_CTE = MANIFEST_CTE + """,
image_manifest AS (
  SELECT * FROM manifest
  WHERE contains(file_name, '.')
    AND lower(split_part(file_name, '.', -1)) IN ('png', 'jpg', 'jpeg')
)"""

VOCABULARY_CTE = """
vocabulary AS (
  SELECT label, CAST(row_number() OVER (ORDER BY label) - 1 AS INTEGER) AS label_id
  FROM cultivars WHERE in_model
)"""


def corpus_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manifest rows with their file bytes in ``content``."""
    from folia.operators.sizing import spread
    from folia.sources.corpus import corpus_candidates
    files = leaf_files(spark, tables_dir).select("path", "length", "content")
    return spread(corpus_candidates(files, LEAF_ROOT).filter(F.col("length") > 0), "sample_id")


def image_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Manifest rows with an image extension and their file bytes."""
    return corpus_files(spark, tables_dir).filter(is_image_name(F.col("file_name")))
