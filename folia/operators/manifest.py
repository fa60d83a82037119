"""Manifest projections, filters, unions and checks against the files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folia.functions.labels import (
    is_hidden_name, is_image_name, label_from_file_name, normalize_file_uri)


def as_manifest(df: DataFrame, path_col: str = "path", label_col: str = "label") -> DataFrame:
    """Project any table to the manifest's ``path`` and ``label`` columns."""
    return df.select(F.col(path_col).alias("path"), F.col(label_col).alias("label"))


def union_manifests(*dfs: DataFrame, origins: Sequence[str] | None = None) -> DataFrame:
    """Append manifests by column name, keeping duplicates; with ``origins``
    each row notes which input it came from."""
    parts = []
    for i, df in enumerate(dfs):
        parts.append(df.withColumn("origin", F.lit(origins[i])) if origins else df)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out


def filter_classes(df: DataFrame, include: Sequence[str] = (), exclude_prefix: str | None = "G",
                   label_col: str = "label") -> DataFrame:
    """Keep classes in ``include`` when it is given, else those whose label
    does not start with ``exclude_prefix`` (case-sensitive)."""
    label = F.col(label_col)
    if include:
        return df.filter(label.isin(*include))
    if exclude_prefix:
        return df.filter(~label.startswith(exclude_prefix))
    return df


def drop_empty_files(df: DataFrame, kept_col: str = "kept") -> DataFrame:
    """Mark files of non-zero size kept; the rest form the report.
    File scans hide zero-byte files, so pass a full listing."""
    return df.withColumn(kept_col, F.col("length") > 0)


def labels_from_filenames(df: DataFrame, root: str) -> DataFrame:
    """Label by the file name text before the first ' (' and rebuild the
    path as ``root/label/file_name``."""
    root = root if root.endswith("/") else root + "/"
    label = label_from_file_name(F.col("file_name"))
    return df.select(
        "sample_id", "file_name", label.alias("label"),
        F.concat(F.lit(root), label, F.lit("/"), F.col("file_name")).alias("rebuilt_path"))


def existing_files(files: DataFrame) -> DataFrame:
    """Paths a folder scan would show: non-empty and not hidden."""
    name = F.element_at(F.split("path", "/"), -1)
    return files.select("path", "length").filter((F.col("length") > 0) & ~is_hidden_name(name))


def validate_manifest(manifest: DataFrame, files: DataFrame, path_col: str = "rebuilt_path",
                      name_col: str = "file_name") -> DataFrame:
    """Add ``reason``: 'missing' when no existing file has the path, else
    'not_image' without an image extension, else null (kept)."""
    present = existing_files(files).select(F.col("path").alias("_present")).distinct()
    joined = manifest.join(present, manifest[path_col] == present["_present"], "left")
    reason = (F.when(F.col("_present").isNull(), "missing")
              .when(~is_image_name(F.col(name_col)), "not_image"))
    return joined.withColumn("reason", reason).drop("_present")


def validation_counts(checked: DataFrame) -> DataFrame:
    """One row: kept, missing and not-image counts."""
    return checked.agg(
        F.count_if(F.col("reason").isNull()).alias("n_kept"),
        F.count_if(F.col("reason") == "missing").alias("n_missing"),
        F.count_if(F.col("reason") == "not_image").alias("n_not_image"))


def validate_sheet(sheet: DataFrame, files: DataFrame, root: str) -> DataFrame:
    """Check a people-made manifest sheet against the files.

    ``path`` is the normalized ``file_path``; ``reason`` is null when the
    file exists (non-empty, not hidden) with an image extension,
    'not_image' when it exists with another, else 'missing'. ``label`` is
    trimmed of spaces, null when empty.
    """
    root = root if root.endswith("/") else root + "/"
    present = existing_files(files).select(F.col("path").alias("_present")).distinct()
    typed = sheet.withColumn("path", normalize_file_uri(F.col("file_path"), root))
    joined = typed.join(present, typed["path"] == present["_present"], "left")
    name = F.element_at(F.split("path", "/"), -1)
    reason = (F.when(F.col("_present").isNull(), "missing")
              .when(~is_image_name(name), "not_image"))
    label = F.trim(F.col("label"))
    return joined.select(
        "row_no", "path", F.when(label == "", None).otherwise(label).alias("label"),
        "sheet", reason.alias("reason"))
