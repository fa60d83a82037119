"""Session settings and shared storage for jobs."""

from __future__ import annotations

import os
import tempfile
import uuid
from urllib.parse import urlparse

from pyspark.sql import SparkSession

# Settings the library relies on: adaptive execution re-plans joins against
# class-sized tables into broadcasts only when their measured size is small,
# splits skewed shuffle partitions, and Arrow batches bounded by rows and by
# bytes keep wide image rows within Python worker memory.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "256",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(64 << 20),
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "folia",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


_LOCAL_ROOTS: dict[int, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder: ``spark.checkpoint.dir`` read
    from the session, else the context's checkpoint folder. Only a session
    with neither (a local session, as in tests) gets a private folder, which
    also becomes its context's checkpoint folder."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if base:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(base)
        return base
    key = id(spark.sparkContext)
    if key in _LOCAL_ROOTS:
        return _LOCAL_ROOTS[key]
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    if not spark.sparkContext.master.startswith("local[") and spark.sparkContext.master != "local":
        raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
    _LOCAL_ROOTS[key] = tempfile.mkdtemp(prefix="folia-")
    spark.sparkContext.setCheckpointDir(_LOCAL_ROOTS[key])
    return _LOCAL_ROOTS[key]


def shared_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one job's durable output, under the cluster's
    ``spark.checkpoint.dir``.

    Cluster deployments name a shared folder in ``spark.checkpoint.dir``; it
    is read from the session. Only when the session names none (a local
    session) is a private one made and set.
    """
    return join_path(checkpoint_root(spark), f"{purpose}-{uuid.uuid4().hex[:12]}")


def hadoop_path(spark: SparkSession, path: str):
    """The Hadoop filesystem and the full path that Spark itself uses for ``path``:
    one without a scheme belongs to the session's default filesystem."""
    named = spark._jvm.org.apache.hadoop.fs.Path(path)
    fsys = named.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return fsys, fsys.makeQualified(named)


def filesystem(path: str):
    """A PyArrow filesystem and the path within it, for local paths and
    ``file:``, ``hdfs://``, ``s3://`` or ``gs://`` URIs. Paths that Spark also
    reads or writes go through ``hadoop_path`` first, which adds the scheme."""
    from pyarrow import fs
    if path.startswith("file:"):
        return fs.LocalFileSystem(), local_path(path)
    if "://" not in path:
        return fs.LocalFileSystem(), path
    filesystem_, inner = fs.FileSystem.from_uri(path)
    return filesystem_, inner


# The last output folder of this process in each working folder.
_LAST_OUTPUT: dict[tuple[str, str], str] = {}


def output_folder(spark: SparkSession, purpose: str, work: str | None = None) -> str:
    """A fresh folder for one run's output, in ``work`` or on the cluster's shared storage. It takes
    the place of the one that this process made before for the same purpose in the same working
    folder, which is removed. Anything else in the working folder stays: library code never
    deletes what it did not create."""
    if work is None:
        return shared_dir(spark, purpose)
    before = _LAST_OUTPUT.get((work, purpose))
    if before is not None:
        fsys, inner = filesystem(hadoop_path(spark, before)[1].toString())
        fsys.delete_dir(inner)
    path = join_path(work, f"{purpose}-{uuid.uuid4().hex[:12]}")
    _LAST_OUTPUT[work, purpose] = path
    return path


def join_path(base: str, *parts: str) -> str:
    """Join path parts for local paths and URIs alike."""
    if "://" in base or base.startswith("file:"):
        return "/".join([base.rstrip("/"), *parts])
    return os.path.join(base, *parts)


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme for code that opens files directly."""
    if path.startswith("file://"):
        return urlparse(path).path
    if path.startswith("file:"):
        return path[len("file:"):]
    return path
