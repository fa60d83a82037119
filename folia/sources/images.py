"""Image folders read with Spark's ``image`` data source.

The ``image`` source decodes PNG and JPEG files on the JVM. It yields
``origin`` as a percent-encoded ``file:///`` URI and pixels in B, G, R(, A)
order; this module turns both into the library's image-table form: a
``path`` in the ``file:/`` form of file listings (so it joins with
manifests, including names with spaces, ``+`` or ``%``) and RGB-ordered
``data`` after ``to_rgb``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folia.functions.labels import is_image_name
from folia.operators.images import to_rgb


def listing_path(origin):
    """``file:///a%20b`` -> ``file:/a b``; '+' stays literal."""
    rest = F.regexp_replace(origin, "^file://", "")
    decoded = F.url_decode(F.replace(rest, F.lit("+"), F.lit("%2B")))
    return F.when(origin.startswith("file://"), F.concat(F.lit("file:"), decoded)).otherwise(decoded)


def read_image_files(spark: SparkSession, root: str, glob: str = "*/*") -> DataFrame:
    """Decode every image one folder below ``root``: ``sample_id`` (path
    minus root), ``path``, ``label`` (folder), ``file_name``, shape and RGB
    ``data``. Files that do not decode are dropped by the source."""
    root = root.rstrip("/") + "/"
    raw = (spark.read.format("image").option("dropInvalid", True).load(root + glob)
           .select(F.col("image.origin").alias("origin"), F.col("image.height").alias("height"),
                   F.col("image.width").alias("width"), F.col("image.nChannels").alias("channels"),
                   F.col("image.data").alias("data")))
    path = listing_path(F.col("origin"))
    rows = raw.withColumn("path", path).drop("origin")
    parts = F.split(F.col("path"), "/")
    rows = (rows.withColumn("file_name", F.element_at(parts, -1))
                .withColumn("label", F.element_at(parts, -2))
                .filter(is_image_name(F.col("file_name"))))
    rows = rows.withColumn("sample_id", F.concat_ws("/", "label", "file_name"))
    return to_rgb(rows, channel_order="bgr")


def image_dataset_from_folder(spark: SparkSession, root: str, size: int = 64,
                              method: str = "nearest") -> DataFrame:
    """A labelled, resized RGB dataset straight from an image folder tree
    ``root/<label>/<file>``: image extensions only, undecodable files
    skipped, ``label_id`` the label's rank among the kept labels by code
    point, ``data`` ``size x size x 3`` bytes (``nearest``) or
    ``pixels`` floats (smoothing methods)."""
    from folia.operators.images import resize_images
    from folia.operators.labels import encode_labels
    from folia.operators.profile import class_vocabulary
    rgb = read_image_files(spark, root)
    vocab = class_vocabulary(rgb.select("label"))
    out_col = "data" if method == "nearest" else "pixels"
    resized = resize_images(rgb, size, size, method, out_col=None if method == "nearest" else out_col)
    return encode_labels(resized, vocab).select("sample_id", "label", "label_id", out_col)


def load_manifest_images(spark: SparkSession, manifest: DataFrame, root: str,
                         path_col: str = "path") -> DataFrame:
    """Decode the images a manifest names, keeping its columns.

    Manifest paths may be relative to ``root``, ``file:/`` paths or
    percent-encoded ``file:///`` URIs; they are normalized to the listing
    form and equi-joined to the decoded files, so names with spaces, '+'
    or '%' find their own file. Rows whose file is missing or does not
    decode give no row (``validate_manifest`` reports them)."""
    from folia.functions.labels import normalize_file_uri
    root = root if root.endswith("/") else root + "/"
    decoded = read_image_files(spark, root).select(
        F.col("path").alias("_file"), "height", "width", "channels", "data")
    named = manifest.withColumn("_file", normalize_file_uri(F.col(path_col), root))
    return named.join(decoded, "_file").drop("_file")
