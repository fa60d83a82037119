"""Shared fixtures: one local Spark session and the table folders.

The folder holding the ``sf0.001``, ``sf0.01`` and ``sf0.1`` table sets is
taken from the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="folia-test-")
    session = (SparkSession.builder.master("local[8]").appName("folia-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .config("spark.sql.execution.arrow.maxRecordsPerBatch", "256")
               .config("spark.sql.execution.arrow.maxBytesPerBatch", str(64 << 20))
               .config("spark.driver.memory", "8g")
               .config("spark.checkpoint.dir", checkpoints)
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(checkpoints)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf01() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd table set")
    return path


def _png(img):
    from folia.functions.pixels import encode_png
    return encode_png(img)


@pytest.fixture(scope="session")
def tiny_tables(tmp_path_factory) -> str:
    """A made-up miniature corpus in the listing layout, with odd files:
    a name with '+', grey and RGBA images, a truncated PNG, a text note, an
    empty file, hidden names, a root-level file, a byte copy, a class that
    starts with 'G' and a class missing from the catalogue."""
    import datetime as dt

    import numpy as np
    import pandas as pd

    root = "file:/data/leafbank/"
    ramp = (np.arange(16, dtype=np.uint8) * 10).reshape(4, 4, 1)
    rgb = np.array([[[10, 20, 30], [40, 50, 60]], [[70, 80, 90], [100, 110, 120]]], dtype=np.uint8)
    rgba = np.concatenate([rgb, np.full((2, 2, 1), 200, dtype=np.uint8)], axis=2)
    wide = np.arange(6 * 10 * 3, dtype=np.uint8).reshape(6, 10, 3)
    files = {
        "Alba/Alba (1).png": _png(ramp),
        "Alba/x+y (2).png": _png(rgb),
        "Alba/Alba (3) - Copy.png": _png(ramp),
        "Alba/grey (4).PNG": _png(ramp),
        "Alba/rgba (5).jpg": _png(rgba),
        "Alba/broken (6).png": _png(rgb)[:-20],
        "Alba/notes.txt": b"made-up note, not an image",
        "Alba/empty (7).png": b"",
        "Alba/_hidden (8).png": _png(rgb),
        "Alba/.dot (9).png": _png(rgb),
        "root (10).png": _png(rgb),
        "Beta/Beta (11).png": _png(wide),
        "Beta/Beta (12).png": _png(rgb),
        "Gildora/Gildora (13).png": _png(rgb),
        "Unknown/Unknown (14).png": _png(rgb),
    }
    when = dt.datetime(2026, 3, 1)
    leaf = pd.DataFrame({
        "path": [root + k for k in files], "modification_time": [when] * len(files),
        "length": [len(v) for v in files.values()], "content": list(files.values())})
    cultivars = pd.DataFrame({"cultivar_id": [100, 101, 102, 103],
                              "label": ["Alba", "Beta", "Gildora", "Zeta"],
                              "display_name": ["A", None, "G", "Z"],
                              "in_model": [True, True, False, True]})
    out = tmp_path_factory.mktemp("tiny")
    leaf.to_parquet(out / "leaf_files.parquet", coerce_timestamps="us", allow_truncated_timestamps=True)
    cultivars.to_parquet(out / "cultivars.parquet")
    return str(out)
