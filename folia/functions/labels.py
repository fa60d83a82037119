"""Path and label expressions for image corpora."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# File extensions treated as images, compared case-insensitively.
IMAGE_EXTENSIONS = ("png", "jpg", "jpeg")


def extension(file_name: Column) -> Column:
    """Lower-case text after the last dot, '' when there is none."""
    return F.when(F.instr(file_name, ".") > 0,
                  F.lower(F.substring_index(file_name, ".", -1))).otherwise(F.lit(""))


def is_image_name(file_name: Column) -> Column:
    """True for png, jpg or jpeg extensions, any case."""
    return extension(file_name).isin(*IMAGE_EXTENSIONS)


def is_hidden_name(file_name: Column) -> Column:
    """Names a folder scan hides: starting with '_' or '.'."""
    return file_name.startswith("_") | file_name.startswith(".")


def label_from_file_name(file_name: Column) -> Column:
    """Text before the first ' (' or the whole name without one."""
    return F.substring_index(file_name, " (", 1)


def normalize_file_uri(path: Column, root: str) -> Column:
    """Bring a typed path to the ``file:/...`` form of file listings.

    ``file:///`` becomes ``file:/`` and the rest is percent-decoded, or kept
    as typed where it is not valid percent-encoding; a path
    without a ``file:`` scheme is taken relative to ``root``; ``file:/``
    paths stay as they are.
    """
    rest = F.substring(path, len("file:///") + 1, 1 << 30)
    # '+' is literal in file names, so it must not decode to a space.
    decoded = F.coalesce(F.try_url_decode(F.replace(rest, F.lit("+"), F.lit("%2B"))), rest)
    return (F.when(path.startswith("file:///"), F.concat(F.lit("file:/"), decoded))
            .when(path.startswith("file:"), path)
            .otherwise(F.concat(F.lit(root), path)))


@F.pandas_udf(T.StringType())
def nfc(labels: pd.Series) -> pd.Series:
    """Unicode NFC form of each string (Spark SQL has no built-in for it)."""
    return labels.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)
