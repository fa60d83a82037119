"""Frame streams: restarts from a checkpoint and equality with batch."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest
import pyarrow as pa
import pyarrow.parquet as pq
from folia.session import join_path, shared_dir
from folia.streaming import frames as S


def land(folder: str, name: str, first_frame: int, n: int = 4, missing: int = 1) -> None:
    """Land one made-up file of ``n`` BGR frames; frame ``missing`` has no data."""
    rng = np.random.default_rng(first_frame)
    t0 = dt.datetime(2026, 5, 1, 12, 0, 0)
    rows = {k: [] for k in ("stream_id", "frame_no", "captured_at", "arrived_at", "height", "width",
                            "channels", "data")}
    for i in range(n):
        no = first_frame + i
        blank = i == missing
        rows["stream_id"].append("cam-test")
        rows["frame_no"].append(no)
        rows["captured_at"].append(t0 + dt.timedelta(seconds=no))
        rows["arrived_at"].append(t0 + dt.timedelta(seconds=no, milliseconds=300))
        rows["height"].append(None if blank else 6)
        rows["width"].append(None if blank else 8)
        rows["channels"].append(None if blank else 3)
        rows["data"].append(None if blank else rng.integers(0, 256, 6 * 8 * 3, dtype=np.uint8).tobytes())
    table = pa.table({k: pa.array(v, type=t) for (k, v), t in zip(rows.items(), [
        pa.string(), pa.int64(), pa.timestamp("us", "UTC"), pa.timestamp("us", "UTC"), pa.int32(),
        pa.int32(), pa.int32(), pa.binary()])})
    pq.write_table(table, os.path.join(folder, name))


def test_restart_adds_no_duplicates_and_picks_up_new_files(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    for k in range(3):
        land(str(landing), f"part-{k}.parquet", 100 * k)
    base = shared_dir(spark, "stream-test")
    out, ckpt = join_path(base, "out"), join_path(base, "ckpt")

    def query():
        frames = S.read_frame_stream(spark, str(landing), max_files_per_trigger=1)
        rgb = S.frames_to_rgb(S.drop_missing_frames(frames))
        return S.write_stream(rgb.select("stream_id", "frame_no", "data"), out, ckpt)

    S.run_to_completion(query())
    assert spark.read.parquet(out).count() == 9
    S.run_to_completion(query())
    assert spark.read.parquet(out).count() == 9
    land(str(landing), "part-3.parquet", 300)
    S.run_to_completion(query())
    got = spark.read.parquet(out)
    assert got.count() == 12 and got.select("frame_no").distinct().count() == 12

    batch = S.frames_to_rgb(S.drop_missing_frames(spark.read.schema(S.FRAME_SCHEMA).parquet(str(landing))))
    want = {(r["frame_no"], bytes(r["data"])) for r in batch.collect()}
    assert {(r["frame_no"], bytes(r["data"])) for r in got.collect()} == want
    first = [r for r in got.collect() if r["frame_no"] == 0][0]
    raw = [r for r in spark.read.parquet(str(landing)).collect() if r["frame_no"] == 0][0]
    assert bytes(first["data"])[:3] == bytes(raw["data"])[2::-1]


def test_image_file_frames_stream(spark, tmp_path):
    from folia.functions.pixels import encode_png
    cam = tmp_path / "frames" / "cam-7"
    cam.mkdir(parents=True)
    # Made-up camera frames: two PNG files and one broken file.
    rgb = np.array([[[10, 20, 30], [40, 50, 60]]], dtype=np.uint8)
    (cam / "000001.png").write_bytes(encode_png(rgb))
    (cam / "000002.png").write_bytes(encode_png(rgb[:, ::-1]))
    (cam / "000003.png").write_bytes(b"broken")
    base = shared_dir(spark, "image-frames")
    out, ckpt = join_path(base, "out"), join_path(base, "ckpt")
    frames = S.read_image_frame_stream(spark, str(tmp_path / "frames"))
    rgb_frames = S.frames_to_rgb(S.drop_missing_frames(frames)).select("stream_id", "frame_no", "data")
    S.run_to_completion(S.write_stream(rgb_frames, out, ckpt))
    rows = {r["frame_no"]: r for r in spark.read.parquet(out).collect()}
    assert set(rows) == {1, 2} and rows[1]["stream_id"] == "cam-7"
    assert bytes(rows[1]["data"]) == bytes([10, 20, 30, 40, 50, 60])


def test_late_frames_survive_a_restart(spark, tmp_path):
    """A file with much older frames that lands after a restart is kept; copies are not."""
    import datetime as dt

    landing = tmp_path / "late"
    base = shared_dir(spark, "late-frames")
    out, ckpt = join_path(base, "out"), join_path(base, "ckpt")
    # Made-up frames: day 20 first, then day 5 with a copy of an earlier frame.
    for day, numbers in ((20, [1, 2]), (5, [2, 3])):
        when = dt.datetime(2026, 4, day)
        rows = [("cam", n, when, when, 1, 1, 3, bytearray(b"abc")) for n in numbers]
        spark.createDataFrame(rows, S.FRAME_SCHEMA).write.mode("append").parquet(str(landing))
        S.run_to_completion(S.write_stream(S.dedupe_frames(S.read_frame_stream(spark, str(landing))), out, ckpt))
    assert sorted(r["frame_no"] for r in spark.read.parquet(out).collect()) == [1, 2, 3]


def test_an_expired_timeout_raises():
    class Running:
        """A made-up query that never ends."""
        def awaitTermination(self, timeout=None):
            return False

        def stop(self):
            self.stopped = True

    query = Running()
    with pytest.raises(TimeoutError):
        S.run_to_completion(query, timeout_s=1)
    assert query.stopped


def test_seen_numbers_are_kept_as_ranges():
    starts = ends = np.array([], dtype=np.int64)
    for new in ([5, 3], [4, 9], [10, 1], [2]):
        starts, ends = S.add_numbers(starts, ends, np.array(new))
    assert starts.tolist() == [1, 9] and ends.tolist() == [5, 10]


def test_copies_are_dropped_across_files_blocks_and_restarts(spark, tmp_path):
    landing = tmp_path / "copies"
    base = shared_dir(spark, "copied-frames")
    out, ckpt = join_path(base, "out"), join_path(base, "ckpt")
    when = dt.datetime(2026, 4, 1)
    # Made-up frames: two cameras, numbers on both sides of a block's end, and frames without a number.
    landed = [[("a", n) for n in (4094, 4095, 4096, 4096, -1)] + [("b", 4096), ("a", None)],
              [("a", n) for n in (4097, 4095, 0, -1)] + [("b", 4096), ("a", None), ("b", 0)]]
    for frames in landed:
        rows = [(cam, n, when, None, None, 2, 3, bytearray(b"abc")) for cam, n in frames]
        spark.createDataFrame(rows, S.FRAME_SCHEMA).write.mode("append").parquet(str(landing))
        S.run_to_completion(S.write_stream(S.dedupe_frames(S.read_frame_stream(spark, str(landing))), out, ckpt))
    got = [(r["stream_id"], r["frame_no"]) for r in spark.read.parquet(out).collect()]
    assert len(got) == len(set(got)) and set(got) == {frame for frames in landed for frame in frames}
