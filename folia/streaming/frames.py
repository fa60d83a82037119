"""Camera frames as a stream: read, clean, convert, classify and sink.

Frames land as Parquet files in a folder. The stream reads them with a
declared schema (no inference), a bounded number of files per trigger,
and the same operators as batch jobs apply unchanged, so streaming output
equals scoring the same rows as a batch. Results go to an append-only
Parquet sink whose checkpoint makes restarts neither repeat nor lose rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from folia.operators import images

# Schema of landed frame files: BGR (BGRA, grey) row-major bytes.
FRAME_SCHEMA = T.StructType([
    T.StructField("stream_id", T.StringType()),
    T.StructField("frame_no", T.LongType()),
    T.StructField("captured_at", T.TimestampType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("height", T.IntegerType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("channels", T.IntegerType()),
    T.StructField("data", T.BinaryType()),
])


def read_frame_stream(spark: SparkSession, folder: str, file_pattern: str = "*.parquet",
                      max_files_per_trigger: int = 16) -> DataFrame:
    """Unbounded frames from Parquet files landing in ``folder`` (files
    matching ``file_pattern``), at most ``max_files_per_trigger`` per
    micro-batch."""
    return (spark.readStream.schema(FRAME_SCHEMA)
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .option("pathGlobFilter", file_pattern)
            .parquet(folder))


def drop_missing_frames(frames: DataFrame) -> DataFrame:
    """Keep frames with bytes present and non-empty and a positive shape."""
    return frames.filter(F.col("data").isNotNull() & (F.length("data") > 0)
                         & (F.col("height") > 0) & (F.col("width") > 0))


def frames_to_rgb(frames: DataFrame) -> DataFrame:
    """B, G, R(, A) or grey frame bytes to RGB."""
    return images.to_rgb(frames, channel_order="bgr")


# Frame numbers that share one state entry. Small enough to spread a busy camera over many tasks.
FRAMES_PER_BLOCK = 4096


def add_numbers(starts: np.ndarray, ends: np.ndarray, new: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Add distinct numbers that no range holds to disjoint, ascending ranges (both ends included).
    Neighbouring ranges become one."""
    starts, ends = np.sort(np.concatenate([starts, new])), np.sort(np.concatenate([ends, new]))
    gap = starts[1:] > ends[:-1] + 1
    return starts[np.append(True, gap)], ends[np.append(gap, True)]


def _unseen(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    starts, ends = (np.array(v, dtype=np.int64) for v in (state.get if state.exists else ([], [])))
    for rows in batches:
        # Frames without a number have a block of their own and count as one frame there.
        numbers = rows["frame_no"].fillna(0).to_numpy(np.int64)
        at = np.searchsorted(starts, numbers, side="right") - 1
        seen = (at >= 0) & (numbers <= np.append(ends, 0)[at])
        fresh = rows[~(seen | rows["frame_no"].duplicated().to_numpy())]
        if len(fresh):
            starts, ends = add_numbers(starts, ends, fresh["frame_no"].fillna(0).to_numpy(np.int64))
            yield fresh.drop(columns="_block")
    state.update((starts.tolist(), ends.tolist()))


def dedupe_frames(frames: DataFrame) -> DataFrame:
    """One row per (stream_id, frame_no) of a stream, however late a frame or its copy
    lands.

    The state holds the numbers seen so far as ranges, one entry for each ``FRAMES_PER_BLOCK``
    numbers of a camera, so it grows with the gaps between frames and not with the frames.
    ``RECOMMENDED_CONF`` keeps it in RocksDB, on disk rather than in executor memory."""
    blocks = frames.withColumn("_block", F.floor(F.col("frame_no") / F.lit(FRAMES_PER_BLOCK)))
    return blocks.groupBy("stream_id", "_block").applyInPandasWithState(
        _unseen, frames.schema, "starts array<bigint>, ends array<bigint>", "append", GroupStateTimeout.NoTimeout)


def write_stream(df: DataFrame, out: str, checkpoint: str, available_now: bool = True,
                 processing_time: str | None = None, query_name: str | None = None) -> StreamingQuery:
    """Append ``df`` to a Parquet table at ``out`` with a checkpoint. With
    ``available_now`` the query processes what has landed and stops;
    otherwise it runs on ``processing_time`` triggers until stopped."""
    writer = (df.writeStream.format("parquet").outputMode("append")
              .option("path", out).option("checkpointLocation", checkpoint))
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def run_to_completion(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait until an ``availableNow`` query has stopped; re-raise its error.
    With ``timeout_s``, a query that still runs then is stopped and a
    ``TimeoutError`` tells that its result is incomplete."""
    if timeout_s is None:
        query.awaitTermination()
    elif not query.awaitTermination(timeout_s):
        query.stop()
        raise TimeoutError(f"the stream was stopped after {timeout_s} s with input left")
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def read_image_frame_stream(spark: SparkSession, folder: str, max_files_per_trigger: int = 64) -> DataFrame:
    """Frames landed as image files ``folder/<stream_id>/<frame_no>.<ext>``
    (PNG or JPEG), decoded by Spark's ``image`` source into the frame
    schema: ``stream_id`` is the camera folder, ``frame_no`` the number in
    the file name, ``captured_at`` and ``arrived_at`` are null (image files
    carry no times), bytes stay in the source's B, G, R(, A) order.
    Undecodable files arrive as frames with an empty ``data`` and height
    -1, as undecodable camera reads do."""
    from pyspark.ml.image import ImageSchema
    raw = (spark.readStream.format("image").schema(ImageSchema.imageSchema)
           .option("maxFilesPerTrigger", max_files_per_trigger)
           .load(folder.rstrip("/") + "/*"))
    parts = F.split(F.col("image.origin"), "/")
    name = F.element_at(parts, -1)
    return raw.select(
        F.url_decode(F.replace(F.element_at(parts, -2), F.lit("+"), F.lit("%2B"))).alias("stream_id"),
        F.regexp_extract(name, r"(\d+)", 1).cast("bigint").alias("frame_no"),
        F.lit(None).cast("timestamp").alias("captured_at"),
        F.lit(None).cast("timestamp").alias("arrived_at"),
        F.col("image.height").alias("height"), F.col("image.width").alias("width"),
        F.col("image.nChannels").alias("channels"), F.col("image.data").alias("data"))
