"""Intermediate tables on shared storage."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folia.session import shared_dir


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the cluster's shared checkpoint folder and read it
    back: the result has no lineage to recompute when an executor is lost, and
    joins with it can be split where a key is hot."""
    spark = df.sparkSession
    path = shared_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def numbered(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` with a column ``name`` that is unique to each row and the same on every read:
    the number of its Parquet file and its place in it. Rows that do not come straight from
    files are written first."""
    def placed(df: DataFrame) -> DataFrame:
        return df.select("*", F.col("_metadata.file_path").alias(f"{name}_file"), F.col("_metadata.row_index").alias(f"{name}_place"))
    try:
        found = placed(rows)
    except AnalysisException:
        found = placed(staged(rows, "rows"))
    paths = sorted(r[0] for r in found.select(f"{name}_file").distinct().collect())
    files = rows.sparkSession.createDataFrame(list(enumerate(paths)), f"{name}_number long, {name}_file string")
    return (found.join(F.broadcast(files), f"{name}_file")
            .select(*rows.columns, (F.shiftleft(f"{name}_number", 38) + F.col(f"{name}_place")).alias(name)))
