"""Jobs that ingest the corpus and write datasets, images and previews.

Every job writes under a fresh folder of the session's checkpoint folder
and returns what it wrote, read back. Heavy inputs (file bytes) are read
once: checks produce a thin staged table, and later outputs are derived
from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from folia.functions import pixels as px
from folia.functions.labels import is_image_name
from folia.operators import augment, batches, images, metrics as M, profile, splits
from folia.operators.images import pixel_map
from folia.operators.labels import encode_labels
from folia.operators.sizing import measured
from folia.plans.common import (
    IMAGE_MANIFEST_CTE, LEAF_ROOT, MANIFEST_CTE, corpus_files, image_files, image_manifest, leaf_files,
    leaf_manifest, table)
from folia.plans.manifests import IMAGE_STRATIFIED_SPLIT_CTE
from folia.session import join_path, output_folder, shared_dir
from folia.sinks.files import write_files, write_image_tree, write_tree
from folia.sinks.tables import read_partitioned, write_partitioned
from folia.sources.corpus import corpus_candidates, read_contents, read_tree

# ---- ingest and quarantine -------------------------------------------------

INGEST_COLUMNS = ["sample_id", "label", "length", "height", "width", "channels", "reason"]


def check_corpus(files: DataFrame, catalogue: DataFrame, root: str) -> DataFrame:
    """Every file one folder below ``root`` (hidden names excepted) with its
    decoded shape and the first failing check: 'empty', 'not_image',
    'undecodable', 'unknown_class' (label in no catalogue row) or
    'excluded_class' (label starts with 'G'); null when accepted. Also
    ``content_sha`` (SHA-256 of the bytes) for finding copies. Bytes are
    read once and only image candidates are parsed."""
    cands = corpus_candidates(files.select("path", "length", "content"), root)
    worth = (F.col("length") > 0) & is_image_name(F.col("file_name"))
    staged = (cands.withColumn("content_sha", F.when(F.col("length") > 0, F.sha2("content", 256)))
              .withColumn("content", F.when(worth, F.col("content"))))
    shaped = images.image_shapes(staged).drop("content")
    known = measured(catalogue.select(F.col("label").alias("_known")).distinct())
    joined = shaped.join(known, shaped["label"] == known["_known"], "left")
    reason = (F.when(F.col("length") == 0, "empty")
              .when(~is_image_name(F.col("file_name")), "not_image")
              .when(F.col("height").isNull(), "undecodable")
              .when(F.col("_known").isNull(), "unknown_class")
              .when(F.col("label").startswith("G"), "excluded_class"))
    return joined.withColumn("reason", reason).drop("_known")


def corpus_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validated corpus: accepted files written as a manifest partitioned by
    label, rejects with their reason in a separate table; returns both,
    read back, as one table."""
    base = shared_dir(spark, "corpus-ingest")
    staged, accepted_path, rejects_path = (join_path(base, p) for p in ("checked", "accepted", "rejects"))
    check_corpus(leaf_files(spark, tables_dir), table(spark, tables_dir, "cultivars"), LEAF_ROOT) \
        .write.parquet(staged)
    checked = spark.read.parquet(staged)
    accepted_rows = checked.filter(F.col("reason").isNull()).select(
        "sample_id", "path", "file_name", "label", "length", "height", "width", "channels")
    write_partitioned(accepted_rows, accepted_path, ["label"])
    checked.filter(F.col("reason").isNotNull()).select(*INGEST_COLUMNS, "path").write.parquet(rejects_path)
    accepted = read_partitioned(spark, accepted_path, ["label"]).select(
        "sample_id", "label", "length", "height", "width", "channels", F.lit(None).cast("string").alias("reason"))
    rejects = spark.read.parquet(rejects_path).select(*INGEST_COLUMNS)
    return accepted.unionByName(rejects)


def class_profile_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per class: files, rejects by reason, accepted files, mean decoded
    shape, and accepted files that are byte copies of an earlier-listed
    (smaller path) accepted file anywhere in the corpus."""
    staged = join_path(shared_dir(spark, "class-profile"), "checked")
    check_corpus(leaf_files(spark, tables_dir), table(spark, tables_dir, "cultivars"), LEAF_ROOT) \
        .write.parquet(staged)
    checked = spark.read.parquet(staged)
    counts = checked.groupBy("label").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(F.col("reason") == "empty").alias("empty"),
        F.count_if(F.col("reason") == "not_image").alias("not_image"),
        F.count_if(F.col("reason") == "undecodable").alias("undecodable"),
        F.count_if(F.col("reason").isNull()).alias("accepted"),
        F.avg("height").alias("mean_height"), F.avg("width").alias("mean_width"))
    accepted = checked.filter(F.col("reason").isNull())
    # Copies without pairing rows: per content, rows in each class minus one
    # for the class holding the smallest path. Both sides are aggregated
    # before they meet, so a file copied many times is not a hot join key.
    per_class = accepted.groupBy("content_sha", "label").agg(F.count(F.lit(1)).alias("n"))
    first = accepted.groupBy("content_sha").agg(
        F.min(F.struct("path", "label")).alias("first"))
    copies = per_class.join(first, "content_sha").groupBy("label").agg(
        F.sum(F.col("n") - F.when(F.col("first.label") == F.col("label"), 1).otherwise(0)).alias("copies"))
    out = counts.join(copies, "label", "left").select(
        "label", "files", "empty", "not_image", "undecodable", "accepted", "mean_height", "mean_width",
        F.coalesce("copies", F.lit(0)).cast("bigint").alias("copies"))
    return out


def quarantine_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Image-extension manifest rows split into accepted rows (written
    onward) and a quarantine table of rows that do not decode or whose
    class is not in the model vocabulary; returns the quarantine table."""
    vocab = M.vocabulary_from_catalogue(table(spark, tables_dir, "cultivars"))
    shaped = images.image_shapes(image_files(spark, tables_dir)).drop("content")
    reason = (F.when(F.col("height").isNull(), "undecodable")
              .when(M.label_to_id(F.col("label"), vocab).isNull(), "unknown_class"))
    base = shared_dir(spark, "quarantine")
    staged = join_path(base, "checked")
    shaped.withColumn("reason", reason).write.parquet(staged)
    checked = spark.read.parquet(staged)
    checked.filter(F.col("reason").isNull()).drop("reason").write.parquet(join_path(base, "accepted"))
    checked.filter(F.col("reason").isNotNull()).select("sample_id", "path", "label", "reason") \
        .write.parquet(join_path(base, "quarantine"))
    return spark.read.parquet(join_path(base, "quarantine")).select("sample_id", "label", "reason")


# ---- split datasets and trees ----------------------------------------------

def write_split_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The manifest with a seeded per-class 80/20 train/test split, stored
    partitioned by split and label, read back."""
    split = splits.per_class_split(leaf_manifest(spark, tables_dir), train=0.8, seed=0)
    out = join_path(shared_dir(spark, "split-dataset"), "dataset")
    write_partitioned(split.select("sample_id", "length", "split", "label"), out, ["split", "label"])
    return read_partitioned(spark, out, ["split", "label"]).select("sample_id", "label", "split", "length")


def split_files(spark: SparkSession, tables_dir: str, seed: int = 0) -> DataFrame:
    """The image-extension manifest files with their bytes and their part of the 80/20 split. The
    split is settled on thin rows, so the bytes are never shuffled."""
    names = ("training", "testing")
    split = splits.per_class_split(image_manifest(spark, tables_dir), train=0.8, seed=seed, names=names)
    files = corpus_candidates(leaf_files(spark, tables_dir).select("path", "length", "content"), LEAF_ROOT)
    files = files.filter((F.col("length") > 0) & is_image_name(F.col("file_name")))
    return splits.split_in_place(files, split, seed, "per_class", *names, by="label")


def export_split_tree(spark: SparkSession, tables_dir: str, out: str, seed: int = 0) -> DataFrame:
    """Write every image-extension manifest file, bytes unchanged, to
    ``out/<training|testing>/<label>/<file_name>``: in each class
    ``floor(0.8 n)`` seeded picks train. Returns the written files."""
    write_tree(split_files(spark, tables_dir, seed), out, ["split", "label"], "file_name", "content") \
        .write.parquet(out + "-written")
    return spark.read.parquet(out + "-written")


def read_split_tree(spark: SparkSession, out: str) -> DataFrame:
    """An exported split tree read back: ``split``, ``label``,
    ``file_name``, ``sample_id`` (label/file), ``length``, ``content``."""
    return read_tree(spark, out, ["split", "label"])


def tree_contents(rows: DataFrame, out: str) -> DataFrame:
    """Thin rows of a split tree (``split``, ``label``, ``file_name``, ``sample_id``) with their files' bytes,
    dealt evenly over the cluster before the files are read."""
    spark = rows.sparkSession
    tasks = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    dealt = rows.withColumn("_file", F.concat_ws("/", "split", "label", "file_name")).repartition(tasks, "sample_id")
    return read_contents(dealt, out, "_file").drop("_file")


def split_tree_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per split and class of an exported 80/20 split tree, read back: files and bytes."""
    out = join_path(shared_dir(spark, "split-tree"), "tree")
    export_split_tree(spark, tables_dir, out)
    tree = read_split_tree(spark, out)
    return tree.groupBy("split", "label").agg(F.count(F.lit(1)).alias("n_files"),
                                               F.sum("length").alias("total_bytes"))


def training_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One epoch's feed from an exported split tree: training images
    augmented with the wide-rotation preset, validation ('testing') as is,
    both at 300x300 and scaled to [0, 1], with one-hot targets over one
    shared vocabulary, in batches of 100 (reshuffled per epoch) and 50
    (fixed order). Batches are settled on thin rows, whose files are read after that. The feed is
    written with its pixels; the thin columns are returned."""
    base = shared_dir(spark, "training-feed")
    tree_path = join_path(base, "tree")
    export_split_tree(spark, tables_dir, tree_path)
    tree = read_split_tree(spark, tree_path)
    # A class whose files are all undecodable still has its place in the targets.
    vocab = profile.class_vocabulary(tree.select("label"))
    tree = images.image_shapes(tree).filter(F.col("height").isNotNull()).select("sample_id", "split", "label", "file_name")
    tree = measured(tree)
    train = tree.filter(F.col("split") == "training")
    valid = tree.filter(F.col("split") == "testing")
    epoch = 1
    train_b = batches.assign_batches(train, 100, shuffle=True, seed=1, epoch=epoch)
    valid_b = batches.assign_batches(valid, 50, shuffle=False)
    train_px = augment.augment_images(images.decode_rgb(tree_contents(train_b, tree_path), size=(300, 300), method="nearest"),
                                      "wide_rotation", seed=1, epochs=(epoch,))
    valid_px = images.decode_rgb(tree_contents(valid_b, tree_path), size=(300, 300), method="nearest", scale=1 / 255.0).withColumn(
        "epoch", F.lit(epoch))
    cols = ["sample_id", "label", "epoch", "batch_id", "pixels"]
    feed_path = join_path(base, "feed")
    # Each role is written on its own: writing both by role would sort the pixels of every task.
    for role, rows in (("training", train_px), ("validation", valid_px)):
        encode_labels(rows.select(*cols), vocab, one_hot=True).write.parquet(join_path(feed_path, f"role={role}"))
    return read_partitioned(spark, feed_path, ["role"]).select(
        "sample_id", "role", "batch_id", "label_id", "one_hot")


# ---- generated images ------------------------------------------------------

def write_images(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Decoded RGB images stored losslessly as ``aug/<label>/aug-<file name>.png`` in the run's
    output folder, read back and compared with the input. A later call with the same working
    folder replaces the output."""
    rgb = images.decode_rgb(corpus_files(spark, tables_dir))
    run = output_folder(spark, "generated", work)
    out = join_path(run, "aug")
    write_image_tree(rgb, out, prefix="aug-").write.parquet(join_path(run, "written"))

    decoded = images.decode_images(read_tree(spark, out, ["label"]))
    # Compare digests, so only hashes (not pixels) meet in the join.
    source = rgb.select("label", F.concat(F.lit("aug-"), F.col("file_name"), F.lit(".png")).alias("file_name"),
                        F.sha2(F.col("data"), 256).alias("_source"))
    both = decoded.withColumn("_back", F.sha2(F.col("data"), 256)).join(source, ["label", "file_name"], "left")
    return both.select("label", "file_name", "height", "width",
                       F.coalesce(F.col("_back") == F.col("_source"), F.lit(False)).alias("same"))


# Copies that one task draws. Their pixels pass between Spark and Python together.
COPIES_PER_TASK = 500


def deal_copies(to_draw: DataFrame, n: int) -> DataFrame:
    """``n`` copies dealt by image. Few bytes make many images, so adaptive execution would put them into
    one task; and tasks grow in number with the copies, not in size, so each needs the same memory."""
    spark = to_draw.sparkSession
    tasks = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")), -(-n // COPIES_PER_TASK))
    return to_draw.repartition(tasks, "sample_id")


def write_copies(files: DataFrame, copies: DataFrame, out: str, side: int, seed: int) -> DataFrame:
    """Draw each of ``copies`` (``sample_id, source_id, copy_no``) from its source's
    bytes with the geometric preset at ``side x side`` pixels, and store it as
    ``out/<label>/aug-<source file>-<copy_no>.png``. ``copies`` is a stored table, so
    that Spark moves the file bytes only where it is too large to broadcast.

    Returns ``(sample_id, source_id, copy_no, reason)`` of the copies without an image,
    which is also stored, as ``out-missing``."""
    sources = files.select(F.col("sample_id").alias("source_id"), "label", "file_name", "content")
    to_draw = sources.join(copies.select("sample_id", "source_id", "copy_no"), "source_id")
    small = images.decode_rgb(deal_copies(to_draw, copies.count()))
    preset = augment.PRESETS["geometric"]
    drawn = augment.draw_params(small, preset, seed=seed, epoch=1, id_col="sample_id")

    def render(row):
        img = px.resize(images._image(row), side, side)
        return {"png": px.encode_png(augment.apply_preset(img, row, preset).astype("uint8"))}
    pngs = pixel_map(drawn, render, [T.StructField("png", T.BinaryType())],
                     inputs=["height", "width", "channels", "data", "angle", "shift_x", "shift_y",
                             "zoom_x", "zoom_y", "flip_h"], drop=["data"])
    # A source's id is its label and its file name.
    rel = F.regexp_replace(F.concat("source_id", F.lit("-"), F.col("copy_no").cast("string"), F.lit(".png")),
                           "^([^/]*)/", "$1/aug-")
    write_files(pngs.withColumn("_rel", rel), out, "_rel", "png").write.parquet(out + "-written")

    spark = files.sparkSession
    written = spark.read.parquet(out + "-written").select(F.col("relative_path").alias("_rel"))
    (copies.withColumn("_rel", rel).join(written, "_rel", "left_anti")
     .select("sample_id", "source_id", "copy_no", F.lit("the source does not decode").alias("reason"))
     .write.parquet(out + "-missing"))
    return spark.read.parquet(out + "-missing")


def balanced_training_set(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """The stratified train split topped up to 200 rows per class with
    augmented copies (geometric preset at 200x200); the generated images
    are written by class with the prefix 'aug-', in place of the output of an earlier call with the
    same working folder. Copies whose source does not decode stay in the result and are
    listed beside the images."""
    target, seed = 200, 2
    manifest = image_files(spark, tables_dir).drop("content")
    train = splits.stratified_split(manifest, 0.9, 0.5, seed=12).filter(F.col("split") == "train")
    plan = augment.plan_copies(train, target=target, seed=seed)
    new_id = F.concat(F.col("source_id"), F.lit("#aug-"), F.col("copy_no").cast("string"))
    generated = measured(plan.select(new_id.alias("sample_id"), "source_id", "label", "copy_no",
                                     F.lit(True).alias("is_generated")))
    originals = train.select("sample_id", F.col("sample_id").alias("source_id"), "label",
                             F.lit(0).alias("copy_no"), F.lit(False).alias("is_generated"))
    rows = originals.unionByName(generated)

    out = join_path(output_folder(spark, "balanced", work), "images")
    write_copies(image_files(spark, tables_dir), generated, out, target, seed)
    return rows


def store_copies(files: DataFrame, train: DataFrame, out: str, target: int = 200, seed: int = 2) -> DataFrame:
    """Top up each class of ``train`` (sample_id, label) to ``target`` rows with augmented copies of
    its own images, stored under ``out/images``. Returns the stored files as listed from there:
    ``path``, ``label``, ``file_name``, ``length`` and ``content``. Which image each was drawn from stands in
    ``out/copies`` (sample_id, source_id, label, copy_no)."""
    spark = files.sparkSession
    plan = augment.plan_copies(train, target=target, seed=seed)
    new_id = F.concat(F.col("source_id"), F.lit("#aug-"), F.col("copy_no").cast("string"))
    plan.select(new_id.alias("sample_id"), "source_id", "label", "copy_no").write.parquet(join_path(out, "copies"))
    write_copies(files, spark.read.parquet(join_path(out, "copies")), join_path(out, "images"), target, seed)
    if spark.read.parquet(join_path(out, "images-written")).isEmpty():
        return files.select("path", "label", "file_name", "length", "content", "sample_id").limit(0)
    return read_tree(spark, join_path(out, "images"), ["label"])


def composite_training_manifest(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """The training rows of the stratified split with the generated images that top up short
    classes to 200. Every row names the file that holds its image, and its shape as decoded from there. Generated
    images replace those of an earlier call with the same working folder."""
    files = corpus_files(spark, tables_dir)
    shaped = images.image_shapes(files).filter(F.col("height").isNotNull())
    known = measured(shaped.select("sample_id", "path", "label", "height", "width"))
    train = measured(splits.stratified_split(known, 0.9, 0.5, seed=12).filter(F.col("split") == "train").drop("split"))
    stored = images.image_shapes(store_copies(files, train, output_folder(spark, "composite", work)))
    columns = lambda generated: ["path", "label", F.lit(generated).alias("is_generated"), "height", "width"]
    return train.select(*columns(False)).unionByName(stored.select(*columns(True)))


# ---- previews ---------------------------------------------------------------

BANNER_ROWS = 100


def preview(img, caption_rows: int = BANNER_ROWS):
    """Half-size bicubic copy (sides rounded half to even) with the top
    ``min(caption_rows, height)`` rows set to white."""
    import numpy as np
    h, w = img.shape[:2]
    nh, nw = int(round(h / 2)), int(round(w / 2))
    small = np.clip(np.rint(px.resize(img, nh, nw, "bicubic")), 0, 255).astype(np.uint8)
    small[:min(caption_rows, nh)] = 255
    return small


def prediction_previews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each usable score row, a half-size preview of its image with a
    white caption banner. Each image's preview is made and stored once, as PNG;
    the captions are stored beside them, one per score row."""
    vocab = M.vocabulary_from_catalogue(table(spark, tables_dir, "cultivars"))
    scored = table(spark, tables_dir, "score_log").filter(M.valid_scores(F.col("scores"))).select(
        "score_id", "sample_id", M.id_to_label(M.top_index(F.col("scores")), vocab).alias("caption"))
    files = corpus_files(spark, tables_dir).select("sample_id", "content")
    rgb = images.decode_rgb(files.join(measured(scored.select("sample_id").distinct()), "sample_id", "left_semi"))

    def run(row):
        small = preview(images._image(row))
        return {"height": small.shape[0], "width": small.shape[1],
                "banner_rows": min(BANNER_ROWS, small.shape[0]), "png": px.encode_png(small)}
    fields = [T.StructField("height", T.IntegerType()), T.StructField("width", T.IntegerType()),
              T.StructField("banner_rows", T.IntegerType()), T.StructField("png", T.BinaryType())]
    previews = pixel_map(rgb, run, fields, inputs=["height", "width", "channels", "data"], drop=["data"])
    base = shared_dir(spark, "previews")
    previews.select("sample_id", "height", "width", "banner_rows", "png").write.parquet(join_path(base, "previews"))
    made = spark.read.parquet(join_path(base, "previews")).drop("png")
    scored.join(made, "sample_id").write.parquet(join_path(base, "captions"))
    return spark.read.parquet(join_path(base, "captions")).select("score_id", "height", "width", "banner_rows", "caption")


# SQL statements of the results of the writing jobs above, over the table views.
WRITE_SPLIT_DATASET_SQL = f"""WITH {MANIFEST_CTE},
ranked AS (SELECT sample_id, label, length,
                  row_number() OVER (PARTITION BY label ORDER BY md5(concat_ws(':', '0', 'per_class', sample_id)),
                                     sample_id) AS r,
                  count(*) OVER (PARTITION BY label) AS n FROM manifest)
SELECT sample_id, label, CASE WHEN r <= (n * 4) // 5 THEN 'train' ELSE 'test' END AS split, length FROM ranked"""

SPLIT_TREE_EXPORT_SQL = f"""WITH {IMAGE_MANIFEST_CTE},
ranked AS (SELECT label, length,
                  row_number() OVER (PARTITION BY label ORDER BY md5(concat_ws(':', '0', 'per_class', sample_id)),
                                     sample_id) AS r,
                  count(*) OVER (PARTITION BY label) AS n FROM image_manifest)
SELECT CASE WHEN r <= (n * 4) // 5 THEN 'training' ELSE 'testing' END AS split, label,
       count(*) AS n_files, sum(length) AS total_bytes
FROM ranked GROUP BY ALL"""

BALANCED_TRAINING_SET_SQL = f"""WITH {IMAGE_STRATIFIED_SPLIT_CTE},
train AS (SELECT sample_id, label FROM split WHERE split = 'train'),
train_ranked AS (SELECT sample_id, label,
                  row_number() OVER (PARTITION BY label ORDER BY md5(concat_ws(':', '2', 'balance', sample_id)),
                                     sample_id) AS r,
                  count(*) OVER (PARTITION BY label) AS n FROM train),
copies AS (SELECT sample_id, label, greatest(0, 200 - n) // n
                  + CASE WHEN r <= greatest(0, 200 - n) % n THEN 1 ELSE 0 END AS c FROM train_ranked)
SELECT sample_id, sample_id AS source_id, label, 0 AS copy_no, false AS is_generated FROM train
UNION ALL
SELECT sample_id || '#aug-' || CAST(k AS VARCHAR), sample_id, label, CAST(k AS INTEGER), true
FROM (SELECT *, unnest(range(1, c + 1)) AS k FROM copies WHERE c > 0)"""
