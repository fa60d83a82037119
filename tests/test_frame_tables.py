"""Frame jobs over a ``frame_feed`` table that is a folder of Parquet files."""

from __future__ import annotations

import os
import shutil

import pytest

from folia.plans import streams
from tests.test_streaming import land


@pytest.fixture(scope="module")
def foldered(tiny_tables, tmp_path_factory) -> str:
    """The miniature corpus with made-up frames in two files of one table: six frames with data, two without."""
    tables = str(tmp_path_factory.mktemp("foldered") / "tables")
    shutil.copytree(tiny_tables, tables)
    feed = os.path.join(tables, "frame_feed.parquet")
    os.mkdir(feed)
    land(feed, "part-0.parquet", 0)
    land(feed, "part-1.parquet", 100)
    return tables


@pytest.mark.parametrize("job, rows", [
    ("classify_stream", 6),
    ("drop_missing_frames", 6),
    ("frames_to_rgb", 6),
    ("read_frame_stream", 8),
    ("write_prediction_stream", 6),
    ("frame_stream_classification", 6),
])
def test_every_file_of_the_table_is_streamed(spark, foldered, job, rows):
    got = getattr(streams, job)(spark, foldered)
    assert got.count() == got.select("stream_id", "frame_no").distinct().count() == rows
