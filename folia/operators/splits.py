"""Exact-size, seeded train / validation / test splits.

``randomSplit`` and ``sampleBy`` give approximate sizes; these give exact
ones. Rows are ordered by a seeded key (see ``folia.functions.keys``), ranked
exactly (``folia.operators.ranking``) and cut against quotas computed on the
class-sized count table.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from folia.functions.keys import seeded_key
from folia.operators.ranking import seeded_rank
from folia.operators.sizing import measured


def _ratio(fraction: float) -> Fraction:
    return Fraction(str(fraction)).limit_denominator(10**6)


def largest_remainder_quotas(counts: DataFrame, fraction: float, n_col: str = "n",
                             label_col: str = "label", out_col: str = "quota") -> DataFrame:
    """Share ``floor(fraction * N)`` among classes.

    Each class of ``n`` rows gets ``floor(fraction * n)``; the rows still
    missing go one each to the classes with the largest fractional part of
    ``fraction * n``, ties by label. The fraction is held as an integer ratio
    so no float rounding enters. ``counts`` is class-sized.
    """
    r = _ratio(fraction)
    num, den = F.lit(r.numerator).cast("bigint"), F.lit(r.denominator).cast("bigint")
    scaled = F.col(n_col) * num
    everything = Window.partitionBy()
    with_base = counts.select(
        "*",
        F.floor(scaled / den).cast("bigint").alias("_base"),
        F.pmod(scaled, den).alias("_rem"),
        F.sum(n_col).over(everything).alias("_total"),
    ).withColumn("_missing", F.floor(F.col("_total") * num / den).cast("bigint")
                 - F.sum("_base").over(everything))
    order = Window.partitionBy().orderBy(F.col("_rem").desc(), F.col(label_col).asc())
    return with_base.withColumn(
        out_col,
        F.col("_base") + F.when(F.row_number().over(order) <= F.col("_missing"), 1).otherwise(0),
    ).drop("_base", "_rem", "_total", "_missing")


def stratified_quotas(df: DataFrame, train: float = 0.9, valid_of_rest: float = 0.5,
                      label_col: str = "label") -> DataFrame:
    """Per class: ``n``, ``n_train`` and ``n_valid`` of the two stratified
    cuts (``n_test`` is the rest). Needs only the class counts, so split
    sizes are known without ranking any row."""
    counts = df.groupBy(label_col).agg(F.count(F.lit(1)).alias("n"))
    cut1 = largest_remainder_quotas(counts, train, label_col=label_col, out_col="n_train")
    leftover = cut1.select(label_col, "n", "n_train", (F.col("n") - F.col("n_train")).alias("_m"))
    cut2 = largest_remainder_quotas(leftover, valid_of_rest, n_col="_m",
                                    label_col=label_col, out_col="n_valid")
    return cut2.select(label_col, "n", "n_train", "n_valid")


def stratified_split(df: DataFrame, train: float = 0.9, valid_of_rest: float = 0.5,
                     seed: int = 12, id_col: str = "sample_id", label_col: str = "label",
                     split_col: str = "split") -> DataFrame:
    """Two stratified cuts of exact size: ``train`` of all rows, then
    ``valid_of_rest`` of the leftover rows to validation, the rest to test."""
    quotas = stratified_quotas(df, train, valid_of_rest, label_col).select(
        F.col(label_col).alias("_q_label"), F.col("n_train").alias("_q_train"),
        F.col("n_valid").alias("_q_valid"))

    keyed = df.withColumn("_key", seeded_key(seed, "stratified", F.col(id_col)))
    ranked = seeded_rank(keyed, "_key", by=[label_col], rank_col="_rank", tie_col=id_col)
    joined = ranked.join(quotas, ranked[label_col].eqNullSafe(quotas["_q_label"]), "inner")
    split = (F.when(F.col("_rank") <= F.col("_q_train"), "train")
             .when(F.col("_rank") <= F.col("_q_train") + F.col("_q_valid"), "valid")
             .otherwise("test"))
    return joined.withColumn(split_col, split).drop("_key", "_rank", "_q_label", "_q_train", "_q_valid")


def per_class_split(df: DataFrame, train: float = 0.8, seed: int = 0,
                    id_col: str = "sample_id", label_col: str = "label",
                    split_col: str = "split", names: tuple[str, str] = ("train", "test")) -> DataFrame:
    """In each class of ``n`` rows, ``floor(train * n)`` seeded rows train and
    the rest test; a fraction of 1.0 leaves test empty."""
    r = _ratio(train)
    counts = df.groupBy(label_col).agg(F.count(F.lit(1)).alias("_n")).select(
        F.col(label_col).alias("_q_label"),
        F.floor(F.col("_n") * F.lit(r.numerator) / F.lit(r.denominator)).cast("bigint").alias("_q"))
    keyed = df.withColumn("_key", seeded_key(seed, "per_class", F.col(id_col)))
    ranked = seeded_rank(keyed, "_key", by=[label_col], rank_col="_rank", tie_col=id_col)
    joined = ranked.join(counts, ranked[label_col].eqNullSafe(counts["_q_label"]), "inner")
    return joined.withColumn(
        split_col, F.when(F.col("_rank") <= F.col("_q"), names[0]).otherwise(names[1])
    ).drop("_key", "_rank", "_q_label", "_q")


def split_in_place(df: DataFrame, split: DataFrame, seed: int, purpose: str, first: str, second: str,
                   by: str | None = None, id_col: str = "sample_id", split_col: str = "split") -> DataFrame:
    """Give wide rows, such as those with file bytes, their part of a two-way ``split`` without moving them.

    ``split`` holds thin rows (``id_col``, ``by``, ``split_col``) cut in the seeded order of ``purpose``, so
    ``first`` ends at one key in each group of ``by``. Each row of ``df`` compares its own key with that
    one. The table of last keys has a row per group, and Spark broadcasts it by its size. Rows that repeat
    an id fall in the same part; groups without a row in ``first`` are all ``second``."""
    own = lambda: F.struct(seeded_key(seed, purpose, F.col(id_col)).alias("key"), F.col(id_col).alias("id"))
    of_first = split.filter(F.col(split_col) == first)
    part = lambda last: F.when(own() <= last, first).otherwise(second)
    if by is None:
        last = of_first.agg(F.max(own())).first()[0]
        if last is None:
            return df.withColumn(split_col, F.lit(second))
        return df.withColumn(split_col, part(F.struct(F.lit(last["key"]).alias("key"), F.lit(last["id"]).alias("id"))))
    ends = measured(of_first.groupBy(F.col(by).alias("_group")).agg(F.max(own()).alias("_last")))
    return (df.join(ends, df[by].eqNullSafe(ends["_group"]), "left")
            .withColumn(split_col, part(F.col("_last"))).drop("_group", "_last"))


def _global_rank(df: DataFrame, seed: int, purpose: str, id_col: str) -> DataFrame:
    keyed = df.withColumn("_key", seeded_key(seed, purpose, F.col(id_col)))
    return seeded_rank(keyed, "_key", rank_col="_rank", tie_col=id_col,
                       total_col="_total").drop("_key")


def random_split(df: DataFrame, test: float = 0.2, valid: float = 0.2, seed: int = 0,
                 id_col: str = "sample_id", split_col: str = "split") -> DataFrame:
    """Unstratified two-cut split: ``ceil(test * N)`` rows test, then
    ``ceil(valid * R)`` of the remaining ``R`` validate, the rest train."""
    t, v = _ratio(test), _ratio(valid)
    ranked = _global_rank(df, seed, "random_split", id_col)
    n_test = F.ceil(F.col("_total") * F.lit(t.numerator) / F.lit(t.denominator))
    n_valid = F.ceil((F.col("_total") - n_test) * F.lit(v.numerator) / F.lit(v.denominator))
    split = (F.when(F.col("_rank") <= n_test, "test")
             .when(F.col("_rank") <= n_test + n_valid, "valid").otherwise("train"))
    return ranked.withColumn(split_col, split).drop("_rank", "_total")


def validation_subset(df: DataFrame, fraction: float = 0.2, seed: int = 123,
                      id_col: str = "sample_id", subset_col: str = "subset") -> DataFrame:
    """In one seeded order of all rows, the last ``floor(fraction * N)`` are
    'validation' and the others 'training'."""
    f = _ratio(fraction)
    ranked = _global_rank(df, seed, "validation_subset", id_col)
    n_val = F.floor(F.col("_total") * F.lit(f.numerator) / F.lit(f.denominator))
    return ranked.withColumn(
        subset_col,
        F.when(F.col("_rank") > F.col("_total") - n_val, "validation").otherwise("training"),
    ).drop("_rank", "_total")


def subset(df: DataFrame, which: str, fraction: float = 0.2, seed: int = 123,
           id_col: str = "sample_id") -> DataFrame:
    """Only the 'training' or 'validation' rows of ``validation_subset``."""
    return validation_subset(df, fraction, seed, id_col).filter(F.col("subset") == which).drop("subset")
