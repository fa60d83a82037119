"""Scores, predictions and model-quality metrics.

Scores are ``array<double>`` in model-vocabulary order. The vocabulary is
model metadata (a list of class names); it is passed as a Python list and
turned into one constant array, so lookups need no join.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def vocabulary_from_catalogue(catalogue: DataFrame, label_col: str = "label",
                              flag_col: str | None = "in_model") -> list[str]:
    """The model vocabulary: flagged catalogue labels sorted by code point.
    Only the label list reaches the driver, as long as one row of the model's scores."""
    rows = catalogue.filter(F.col(flag_col)) if flag_col else catalogue
    labels = rows.select(label_col).distinct().collect()
    return sorted((r[0] for r in labels if r[0] is not None), key=lambda s: s.encode("utf-8"))


def labels_array(vocab: Sequence[str]) -> Column:
    """The vocabulary in id order, as one constant that Spark folds when it plans."""
    return F.from_json(F.lit(json.dumps(list(vocab))), "array<string>")


def label_to_id(label: Column, vocab: Sequence[str]) -> Column:
    """Id of the label, null when null or not in the vocabulary."""
    return (F.nullif(F.array_position(labels_array(vocab), label), F.lit(0).cast("long")) - 1).cast("int")


def id_to_label(label_id: Column, vocab: Sequence[str]) -> Column:
    """Label of a zero-based id, null when out of range."""
    return F.try_element_at(labels_array(vocab), (label_id + 1).cast("int"))


def has_nan(scores: Column) -> Column:
    """True when any element is NaN or null (``isnan(null)`` is false in
    Spark, so nulls are checked explicitly)."""
    return F.exists(scores, lambda x: x.isNull() | F.isnan(x))


def valid_scores(scores: Column) -> Column:
    """Scores that are present and free of NaN and null elements."""
    return scores.isNotNull() & ~has_nan(scores)


def top_index(scores: Column) -> Column:
    """Zero-based index of the first largest score (NaN-free scores)."""
    return (F.array_position(scores, F.array_max(scores)) - 1).cast("int")


def softmax(scores: Column) -> Column:
    """``exp(s - max) / sum(exp(s - max))`` per element."""
    top = F.array_max(scores)
    shifted = F.transform(scores, lambda x: F.exp(x - top))
    total = F.aggregate(shifted, F.lit(0.0), lambda acc, x: acc + x)
    return F.transform(shifted, lambda x: x / total)


def true_class_loss(scores: Column, true_id: Column, output_kind: Column) -> Column:
    """``-ln p(true class)``: for logits ``max + ln(sum(exp(s - max))) -
    s[true]``, which stays finite where the softmax underflows; for
    probabilities the share ``s[true] / sum(s)`` clipped into
    [1e-7, 1 - 1e-7]."""
    plus = lambda acc, x: acc + x
    share = F.try_divide(F.element_at(scores, true_id + 1), F.aggregate(scores, F.lit(0.0), plus))
    clipped = F.least(F.greatest(share, F.lit(1e-7)), F.lit(1 - 1e-7))
    top = F.array_max(scores)
    spread = F.aggregate(F.transform(scores, lambda x: F.exp(x - top)), F.lit(0.0), plus)
    return F.when(output_kind == "logits", top + F.log(spread) - F.element_at(scores, true_id + 1)).otherwise(-F.log(clipped))


def dedupe_logged(df: DataFrame, id_col: str = "score_id") -> DataFrame:
    """Rows equal in every column but ``id_col`` count once (the smallest
    id is kept). Aggregates map-side before the shuffle."""
    others = [c for c in df.columns if c != id_col]
    return df.groupBy(*others).agg(F.min(id_col).alias(id_col)).select(*df.columns)


def clean_scores(score_log: DataFrame, vocab: Sequence[str]) -> DataFrame:
    """Deduplicated score rows with a known label and usable scores, with
    ``true_id`` and ``pred_id``. Copies share their validity, so unusable
    rows are dropped before the deduplicating shuffle."""
    usable = score_log.filter(label_to_id(F.col("label"), vocab).isNotNull() & valid_scores(F.col("scores")))
    return (dedupe_logged(usable)
            .withColumn("true_id", label_to_id(F.col("label"), vocab))
            .withColumn("pred_id", top_index(F.col("scores"))))


def accuracy(clean: DataFrame, by: Sequence[str] = ("run_id",)) -> DataFrame:
    """Tests, errors, ``(1 - errors / tests) * 100`` and that figure
    truncated (not rounded) to two decimals."""
    agg = clean.groupBy(*by).agg(F.count(F.lit(1)).alias("tests"),
                                 F.count_if(F.col("pred_id") != F.col("true_id")).alias("errors"))
    acc = (F.lit(1.0) - F.col("errors") / F.col("tests")) * 100
    return agg.withColumn("accuracy", acc).withColumn(
        "accuracy_trunc", F.floor(F.col("accuracy") * 100) / 100)


def cross_entropy(clean: DataFrame, by: Sequence[str] = ("run_id", "split")) -> DataFrame:
    """Mean of ``-ln p(true class)``, with ``n`` the rows used."""
    loss = true_class_loss(F.col("scores"), F.col("true_id"), F.col("output_kind"))
    return clean.groupBy(*by).agg(F.count(F.lit(1)).alias("n"),
                                  F.avg(loss).alias("cross_entropy"))


def per_class_counts(clean: DataFrame, by: Sequence[str]) -> DataFrame:
    """Per group and class id: ``support`` (true count), ``predicted`` and
    ``correct``; classes appear when they are true or predicted."""
    hit = (F.col("pred_id") == F.col("true_id")).cast("long")
    actual = clean.groupBy(*by, F.col("true_id").alias("class_id")).agg(
        F.count(F.lit(1)).alias("support"), F.sum(hit).alias("correct"))
    predicted = clean.groupBy(*by, F.col("pred_id").alias("class_id")).agg(
        F.count(F.lit(1)).alias("predicted"))
    both = actual.join(predicted, [*by, "class_id"], "full_outer")
    return both.select(*by, "class_id",
                       F.coalesce("support", F.lit(0)).alias("support"),
                       F.coalesce("predicted", F.lit(0)).alias("predicted"),
                       F.coalesce("correct", F.lit(0)).alias("correct"))


def with_f1(counts: DataFrame) -> DataFrame:
    """Add ``precision``, ``recall`` and ``f1`` (0 where undefined) to per-class counts."""
    precision = F.coalesce(F.try_divide(F.col("correct"), F.col("predicted")), F.lit(0.0))
    recall = F.coalesce(F.try_divide(F.col("correct"), F.col("support")), F.lit(0.0))
    out = counts.withColumn("precision", precision.cast("double")).withColumn("recall", recall.cast("double"))
    f1 = F.coalesce(F.try_divide(2 * F.col("precision") * F.col("recall"),
                                 F.col("precision") + F.col("recall")), F.lit(0.0))
    return out.withColumn("f1", f1)


def f1_summary(clean: DataFrame, by: Sequence[str]) -> DataFrame:
    """Per group: macro F1 over classes true or predicted, and F1 weighted
    by true count."""
    scored = with_f1(per_class_counts(clean, by))
    return scored.groupBy(*by).agg(
        F.avg("f1").alias("macro_f1"),
        (F.sum(F.col("f1") * F.col("support")) / F.sum("support")).alias("weighted_f1"))


def classification_report(clean: DataFrame, vocab: Sequence[str],
                          by: Sequence[str] = ("run_id",)) -> DataFrame:
    """Precision, recall, F1 and support per class (0 when undefined),
    rounded to 4 places, plus 'macro avg' and 'weighted avg' rows computed
    from unrounded values."""
    scored = with_f1(per_class_counts(clean, by))
    per_class = scored.select(
        *by, id_to_label(F.col("class_id"), vocab).alias("class"),
        F.round("precision", 4).alias("precision"), F.round("recall", 4).alias("recall"),
        F.round("f1", 4).alias("f1"), F.col("support").cast("bigint").alias("support"))
    total = F.sum("support")
    macro = scored.groupBy(*by).agg(
        F.lit("macro avg").alias("class"), F.round(F.avg("precision"), 4).alias("precision"),
        F.round(F.avg("recall"), 4).alias("recall"), F.round(F.avg("f1"), 4).alias("f1"),
        total.cast("bigint").alias("support"))
    weighted = scored.groupBy(*by).agg(
        F.lit("weighted avg").alias("class"),
        F.round(F.sum(F.col("precision") * F.col("support")) / total, 4).alias("precision"),
        F.round(F.sum(F.col("recall") * F.col("support")) / total, 4).alias("recall"),
        F.round(F.sum(F.col("f1") * F.col("support")) / total, 4).alias("f1"),
        total.cast("bigint").alias("support"))
    return per_class.unionByName(macro).unionByName(weighted)


def confusion_matrix(clean: DataFrame, vocab: Sequence[str], by: Sequence[str] = ("run_id",)) -> DataFrame:
    """Counts by actual and predicted class, zero-filled over all ``K x K``
    vocabulary pairs for every group with at least one row. The grid is
    generated per group from the vocabulary, then the sparse counts are
    joined onto it."""
    k = len(vocab)
    counts = clean.groupBy(*by, F.col("true_id").alias("a"), F.col("pred_id").alias("p")).agg(
        F.count(F.lit(1)).alias("n"))
    groups = clean.select(*by).distinct()
    ids = F.sequence(F.lit(0), F.lit(k - 1))
    grid = groups.select(*by, F.explode(ids).alias("a")).select("*", F.explode(ids).alias("p"))
    full = grid.join(counts, [*by, "a", "p"], "left")
    return full.select(*by, id_to_label(F.col("a"), vocab).alias("actual"),
                       id_to_label(F.col("p"), vocab).alias("predicted"),
                       F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))


# ---- training history ------------------------------------------------------

HISTORY_METRICS = ("accuracy", "val_accuracy", "loss", "val_loss")


def latest_records(log: DataFrame, keys: Sequence[str] = ("run_id", "epoch"),
                   order_col: str = "logged_at") -> DataFrame:
    """Per key, the record with the greatest ``order_col``; exact duplicate
    records count once. A hash aggregate with a map-side partial step, so
    repeated keys shrink before the shuffle."""
    others = [c for c in log.columns if c not in keys]
    picked = log.groupBy(*keys).agg(F.max_by(F.struct(*others), F.col(order_col)).alias("_r"))
    return picked.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in others]).select(*log.columns)


def training_curves(history: DataFrame) -> DataFrame:
    """Long table ``(run_id, epoch, metric, value)`` of the non-null
    training and validation metrics; NaN stays NaN."""
    long = history.unpivot(["run_id", "epoch"], list(HISTORY_METRICS), "metric", "value")
    return long.filter(F.col("value").isNotNull())


def best_epoch(history: DataFrame, metric: str = "val_loss") -> DataFrame:
    """Running minimum of earlier epochs (null and NaN ignored), whether the
    epoch improved on it strictly, and the run's best epoch: the last
    improved one, 1 when none improved. Windows are per run, so each holds
    at most a run's epochs."""
    usable = F.when(F.col(metric).isNull() | F.isnan(metric), None).otherwise(F.col(metric))
    earlier = Window.partitionBy("run_id").orderBy("epoch").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("run_id")
    out = history.select("run_id", "epoch", metric).withColumn("prev_min", F.min(usable).over(earlier))
    improved = usable.isNotNull() & (F.col("prev_min").isNull() | (F.col(metric) < F.col("prev_min")))
    out = out.withColumn("improved", F.coalesce(improved, F.lit(False)))
    return out.withColumn("best_epoch", F.coalesce(
        F.max(F.when(F.col("improved"), F.col("epoch"))).over(whole), F.lit(1)).cast("int"))


def confusion_table(long: DataFrame, vocab: Sequence[str], by: Sequence[str] = ("run_id",)) -> DataFrame:
    """The confusion matrix in wide form: one row per group and actual
    class, one column per predicted class in vocabulary order. The pivot
    values are the known vocabulary, so Spark needs no pass to find them."""
    return (long.groupBy(*by, "actual").pivot("predicted", list(vocab)).agg(F.sum("n"))
            .na.fill(0, subset=list(vocab)))
