"""Tables of a known size, and inputs spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame

from folia.session import shared_dir


def measured(df: DataFrame) -> DataFrame:
    """``df`` written to shared storage and read back. Spark then knows its size in
    bytes before it plans a join: it broadcasts the table only below
    ``spark.sql.autoBroadcastJoinThreshold`` and never computes it twice."""
    path = shared_dir(df.sparkSession, "measured")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# Fewer rows than this are not worth a task of their own in a pass over features.
ROWS_PER_TASK = 1000


def dealt(df: DataFrame) -> DataFrame:
    """A stored table, written anew in one equal file for each core of the cluster. Thin rows otherwise end up
    in one file, and a single task then does all the work of every later pass, of which training makes
    hundreds. Tables too small to share out stay as they are."""
    tasks = min(df.sparkSession.sparkContext.defaultParallelism, df.count() // ROWS_PER_TASK)
    return measured(df.repartition(tasks)) if tasks > 1 else df


def spread(df: DataFrame, key: str) -> DataFrame:
    """Hash-partition ``df`` by ``key`` over the cluster's cores when it has
    fewer partitions than that (a small input feeding CPU-heavy per-row
    work); otherwise leave it as it is, adding no shuffle. Hashing a key
    keeps the placement the same when a task is retried."""
    try:
        target = df.sparkSession.sparkContext.defaultParallelism
        current = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without RDD access (Spark Connect) keep the input as it is.
        return df
    if current < target:
        return df.repartition(target, key)
    return df
