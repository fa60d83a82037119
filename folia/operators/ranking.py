"""Exact seeded ranks that scale past one task per group.

A plain ``row_number()`` over ``Window.partitionBy(label)`` puts a whole class
in one task, and a global one puts every row in one task. Here rows are first
spread over ``4096`` buckets by the leading hex digits of their key. Counting
rows per (group, bucket) gives a small table whose running sums are the
bucket offsets; adding a ``row_number`` inside each (group, bucket) gives the
same rank as the plain window, with the work spread over group x bucket
tasks. A hot class holding a third of all rows still fans out over 4096
tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET_HEX_DIGITS = 3


def _group_key(col: str):
    """A null-free string standing exactly for a group value: null and each
    value map to different keys, so plain equality joins on it."""
    c = F.col(col)
    return F.concat(F.when(c.isNull(), F.lit("\u0001")).otherwise(F.lit("\u0002")),
                    F.coalesce(c.cast("string"), F.lit("")))


def seeded_rank(df: DataFrame, key_col: str, by: Sequence[str] = (),
                rank_col: str = "rank", tie_col: str | None = None,
                total_col: str | None = None) -> DataFrame:
    """Add ``rank_col``: 1-based position of each row ordered by the hex key
    ``key_col`` (then ``tie_col``) within groups of ``by``. With ``total_col``
    the group's row count is added too, read from the same small table.

    The window and the join with the offsets use the same null-free keys
    ``(groups..., bucket)``, so the join can reuse the window's partitioning
    when the offsets are too large to broadcast."""
    by = list(by)
    groups = [f"_g{i}" for i in range(len(by))]
    bucket = F.conv(F.substring(F.col(key_col), 1, BUCKET_HEX_DIGITS), 16, 10).cast("int")
    keyed = df.withColumn("_bucket", bucket)
    for g, c in zip(groups, by):
        keyed = keyed.withColumn(g, _group_key(c))

    counts = keyed.groupBy(*groups, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    extra = [F.sum("_n").over(Window.partitionBy(*groups)).alias(total_col)] if total_col else []
    offsets = counts.select(*groups, "_bucket",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"), *extra)

    order = [F.col(key_col)] + ([F.col(tie_col)] if tie_col else [])
    inside = Window.partitionBy(*groups, "_bucket").orderBy(*order)
    ranked = keyed.withColumn("_inside", F.row_number().over(inside))
    joined = ranked.join(offsets, [*groups, "_bucket"], "inner")
    return joined.withColumn(rank_col, (F.col("_offset") + F.col("_inside")).cast("bigint")).drop(
        "_bucket", "_inside", "_offset", *groups)


def value_rank(df: DataFrame, value_col: str, rank_col: str = "rank",
               partitions: int | None = None) -> DataFrame:
    """SQL ``rank()`` by a numeric ``value_col`` ascending with nulls last
    (ties share the smaller rank) without a single-task window.

    Approximate quantiles give up to ``partitions - 1`` cut points (a list
    of that size reaches the driver). A row's bucket is the number of cut
    points below its value, a pure function of the value: equal values and
    all nulls share a bucket and buckets are ordered. ``rank()`` runs inside
    each bucket, and each bucket's offset is the number of rows in the
    buckets before it, read from a table with one row per bucket.
    """
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    value = F.col(value_col)
    probs = [i / n for i in range(1, n)]
    cuts = sorted(set(df.approxQuantile(value_col, probs, 0.001))) if probs else []
    below = F.size(F.filter(F.array(*[F.lit(float(c)) for c in cuts]).cast("array<double>"),
                            lambda c: c < value.cast("double")))
    bucketed = df.withColumn("_bucket", F.when(value.isNull(), F.lit(len(cuts) + 1)).otherwise(below))
    sizes = bucketed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    earlier = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_bucket", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_before"))
    inside = Window.partitionBy("_bucket").orderBy(value.asc_nulls_last())
    ranked = bucketed.withColumn("_inside", F.rank().over(inside))
    return (ranked.join(F.broadcast(offsets), "_bucket")
            .withColumn(rank_col, (F.col("_before") + F.col("_inside")).cast("int"))
            .drop("_bucket", "_inside", "_before"))
