"""Streaming jobs over the landed ``frame_feed`` files.

Each job runs its stream with an ``availableNow`` trigger into a Parquet
sink under the session's checkpoint folder, then returns the sink read
back. Frame classification uses an image classifier trained on the corpus
and saved with its vocabulary and preprocessing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folia.operators import metrics as M, models
from folia.plans.common import table
from folia.plans.models import score_image_table, train_image_classifier
from folia.session import join_path, shared_dir
from folia.streaming import frames as S


def frame_files(tables_dir: str) -> str:
    """The ``frame_feed`` table as the path of a stream, be it one Parquet file or a folder of
    them. Spark streams a single file only where a pattern names it."""
    return join_path(tables_dir, "{frame_feed.parquet}")


def _run(spark: SparkSession, stream: DataFrame, purpose: str, restarts: int = 0) -> DataFrame:
    base = shared_dir(spark, purpose)
    out, ckpt = join_path(base, "out"), join_path(base, "checkpoint")
    for _ in range(restarts + 1):
        S.run_to_completion(S.write_stream(stream, out, ckpt))
    return spark.read.parquet(out)


def _frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.read_frame_stream(spark, frame_files(tables_dir))


def read_frame_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed frame row, read as a stream with a declared schema."""
    stream = _frames(spark, tables_dir).select(
        "stream_id", "frame_no", F.col("captured_at").alias("ts"), "height", "width", "channels", "data")
    return _run(spark, stream, "frame-stream")


READ_FRAME_STREAM_SQL = """
SELECT stream_id, frame_no, captured_at AS ts, height, width, channels, data FROM frame_feed"""


def drop_missing_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed frames with bytes and a positive shape, read as a stream."""
    return _run(spark, S.drop_missing_frames(_frames(spark, tables_dir)), "kept-frames")


DROP_MISSING_FRAMES_SQL = """
SELECT stream_id, frame_no, captured_at, arrived_at, height, width, channels, data FROM frame_feed
WHERE data IS NOT NULL AND octet_length(data) > 0 AND height > 0 AND width > 0"""


def frames_to_rgb(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable landed frames converted to RGB, read as a stream."""
    rgb = S.frames_to_rgb(S.drop_missing_frames(_frames(spark, tables_dir)))
    return _run(spark, rgb.select("stream_id", "frame_no", "height", "width", "data"), "rgb-frames")


def _classifier(spark: SparkSession, tables_dir: str) -> models.HeadModel:
    vocab = M.vocabulary_from_catalogue(table(spark, tables_dir, "cultivars"))
    return models.load_model(spark, train_image_classifier(spark, tables_dir, vocab))


def classify_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each usable frame scored once at the model's 300x300 input side."""
    head = _classifier(spark, tables_dir)
    rgb = S.frames_to_rgb(S.drop_missing_frames(_frames(spark, tables_dir)))
    scored = score_image_table(head, rgb).select("stream_id", "frame_no", "scores", "pred_label", "confidence")
    return _run(spark, scored, "classified-frames")


def write_prediction_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled frames appended to a table, run twice from one checkpoint:
    the restart adds nothing already written."""
    head = _classifier(spark, tables_dir)
    rgb = S.frames_to_rgb(S.drop_missing_frames(_frames(spark, tables_dir)))
    scored = score_image_table(head, rgb).select("stream_id", "frame_no", "pred_label")
    return _run(spark, scored, "prediction-stream", restarts=1)


def start_frame_classification(spark: SparkSession, frames_folder: str, model_path: str, out: str,
                               checkpoint: str, file_pattern: str = "*.parquet",
                               available_now: bool = False, processing_time: str = "10 seconds"):
    """The production stream: frames landing in ``frames_folder`` are
    deduplicated per (stream_id, frame_no), missing ones skipped, turned
    to RGB, scored once by the classifier saved at ``model_path`` and
    appended to ``out``. Returns the running query; restart it with the
    same ``checkpoint`` to resume without repeats or gaps."""
    head = models.load_model(spark, model_path)
    frames = S.drop_missing_frames(S.read_frame_stream(spark, frames_folder, file_pattern))
    rgb = S.frames_to_rgb(S.dedupe_frames(frames))
    scored = score_image_table(head, rgb).select("stream_id", "frame_no", "captured_at", "pred_label",
                                                 "confidence")
    return S.write_stream(scored, out, checkpoint, available_now=available_now,
                          processing_time=processing_time)


def frame_stream_classification(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed frames, one result per (stream_id, frame_no), missing frames
    skipped, scored by a classifier trained on the corpus and saved, and
    appended durably; the stream is restarted from its checkpoint once to
    show nothing repeats."""
    vocab = M.vocabulary_from_catalogue(table(spark, tables_dir, "cultivars"))
    model_path = train_image_classifier(spark, tables_dir, vocab)
    base = shared_dir(spark, "frame-classification")
    out, ckpt = join_path(base, "out"), join_path(base, "checkpoint")
    for _ in range(2):
        S.run_to_completion(start_frame_classification(spark, frame_files(tables_dir), model_path, out, ckpt,
                                                       available_now=True))
    return spark.read.parquet(out)
