"""Jobs that train, save, reload and apply classifier heads.

Feature jobs read ``feature_rows`` (pooled features logged per image);
image jobs train on the decoded corpus itself. Models and checkpoints are
written under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folia.operators import images, metrics as M, models, splits
from folia.operators import features as feature_ops
from folia.operators.sizing import dealt, measured
from folia.plans.common import corpus_files, table
from folia.session import join_path, shared_dir

FEATURE_SIZE = 32


def usable_features(spark: SparkSession, tables_dir: str, extractor: str, vocab: list[str]) -> DataFrame:
    """Logged features of one extractor with a vocabulary label and exactly
    32 non-NaN values; a sample extracted again counts once (its first
    ``vec_id``)."""
    rows = table(spark, tables_dir, "feature_rows").filter(
        (F.col("extractor") == extractor) & (F.size("features") == FEATURE_SIZE)
        & ~M.has_nan(F.col("features")))
    rows = rows.withColumn("label_id", M.label_to_id(F.col("label"), vocab)).filter(F.col("label_id").isNotNull())
    first = rows.groupBy("sample_id").agg(F.min_by(F.struct("vec_id", "label", "label_id", "features"),
                                                   "vec_id").alias("r"))
    return first.select("sample_id", "r.vec_id", "r.label", "r.label_id", "r.features")


def _holdout(spark: SparkSession, df: DataFrame, seed: int) -> tuple[DataFrame, DataFrame]:
    """A seeded 80/20 cut of the samples, written once to shared storage so
    training iterations, predictions and counts read the thin table instead
    of recomputing the filtering and the split."""
    path = join_path(shared_dir(spark, "holdout"), "split")
    splits.validation_subset(df, 0.2, seed=seed).write.partitionBy("subset").parquet(path)
    cut = spark.read.parquet(path)
    return tuple(dealt(cut.filter(F.col("subset") == name).drop("subset")) for name in ("training", "validation"))


def _summary(spark: SparkSession, n_train: int, n_holdout: int, k: int, acc: float) -> DataFrame:
    return spark.createDataFrame([(n_train, n_holdout, k, acc)],
                                 "n_train bigint, n_holdout bigint, n_classes int, accuracy double")


def _accuracy(scored: DataFrame) -> float:
    row = scored.agg(F.avg((F.col("pred_id") == F.col("label_id")).cast("double"))).first()
    return float(row[0] or 0.0)


def fit_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A head with one hidden layer of 64 units on max-pooled features,
    holdout accuracy on a seeded fifth of the samples."""
    vocab = M.vocabulary_from_catalogue(table(spark, tables_dir, "cultivars"))
    data = usable_features(spark, tables_dir, "max_pool", vocab)
    train, holdout = _holdout(spark, data, seed=3)
    head = models.fit_classifier(train, vocab, hidden=(64,), l2=0.016, seed=3, max_iter=200)
    acc = _accuracy(models.predict(head, holdout))
    return _summary(spark, train.count(), holdout.count(), len(vocab), acc)


def head_training_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Softmax head on mean-pooled features: train, save with vocabulary,
    reload, check the reloaded model reproduces the holdout predictions,
    and report holdout accuracy."""
    vocab = M.vocabulary_from_catalogue(table(spark, tables_dir, "cultivars"))
    data = usable_features(spark, tables_dir, "mean_pool", vocab)
    train, holdout = _holdout(spark, data, seed=7)
    head = models.fit_classifier(train, vocab, seed=7, max_iter=100,
                                 preprocessing={"features": "mean_pool", "size": FEATURE_SIZE})
    path = shared_dir(spark, "head-model")
    models.save_model(spark, head, path)
    reloaded = models.load_model(spark, path)
    before = models.predict(head, holdout).select("sample_id", "label_id", F.col("pred_id").alias("p1"))
    after = models.predict(reloaded, holdout).select("sample_id", F.col("pred_id").alias("p2"))
    row = before.join(after, "sample_id").agg(
        F.count_if(~F.col("p1").eqNullSafe(F.col("p2"))).alias("changed"),
        F.avg((F.col("p1") == F.col("label_id")).cast("double")).alias("acc")).first()
    if row["changed"]:
        raise RuntimeError("reloaded model does not reproduce the holdout predictions")
    return _summary(spark, train.count(), holdout.count(), len(vocab), float(row["acc"] or 0.0))


# The project's classifier heads: hidden layers and the L2 penalty on their weights.
HEAD_RECIPES = {
    "cnn_small": ((128,), 0.0),
    "cnn_wide": ((256, 512, 64), 0.0),
    "frozen_backbone": ((512, 256), 0.0),
    "tuned_backbone": ((256,), 0.016),
}


def head_recipe_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every head recipe trained on the same samples, with its loss and accuracy on validation
    samples and its accuracy on test samples. The recipe with the lowest validation loss is
    selected and its model saved; test samples neither train nor choose."""
    vocab = M.vocabulary_from_catalogue(table(spark, tables_dir, "cultivars"))
    base = shared_dir(spark, "head-recipes")
    samples = measured(usable_features(spark, tables_dir, "mean_pool", vocab))
    cut = measured(splits.random_split(samples, seed=17).select("sample_id", "split", "label_id", "features"))
    train = cut.filter(F.col("split") == "train")
    scaler = feature_ops.scaler_of(train)
    ready = dealt(measured(feature_ops.apply_scaler(cut, scaler)))
    parts = {name: ready.filter(F.col("split") == name) for name in ("train", "valid", "test")}
    sizes = {r["split"]: r["count"] for r in ready.groupBy("split").count().collect()}
    rows, heads = [], {}
    for recipe, (hidden, l2) in HEAD_RECIPES.items():
        heads[recipe] = models.fit_classifier(parts["train"], vocab, hidden=hidden, l2=l2, seed=17, max_iter=100,
                                              preprocessing={"features": "mean_pool", "scaler": scaler}, n_features=FEATURE_SIZE)
        loss, accuracy = models.evaluate(heads[recipe], parts["valid"])
        rows.append((recipe, list(hidden), *(sizes.get(n, 0) for n in ("train", "valid", "test")), loss, accuracy,
                     models.evaluate(heads[recipe], parts["test"])[1]))
    best = min((r for r in rows if r[5] == r[5]), key=lambda r: (r[5], r[0]))[0]
    models.save_model(spark, heads[best], join_path(base, "selected"))
    return spark.createDataFrame([(*r, r[0] == best) for r in rows],
                                 "recipe string, hidden array<int>, n_train bigint, n_valid bigint, n_test bigint, val_loss double, "
                                 "val_accuracy double, test_accuracy double, selected boolean")


def model_save_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predictions on the training samples before saving and after
    reloading in a new session."""
    vocab = M.vocabulary_from_catalogue(table(spark, tables_dir, "cultivars"))
    data = usable_features(spark, tables_dir, "mean_pool", vocab)
    train, _ = _holdout(spark, data, seed=7)
    head = models.fit_classifier(train, vocab, seed=7, max_iter=100,
                                 preprocessing={"features": "mean_pool", "size": FEATURE_SIZE})
    path = shared_dir(spark, "saved-model")
    before = models.predict(head, train).select("sample_id", F.col("pred_label").alias("pred_before"))
    before_path = join_path(path, "before")
    before.write.parquet(before_path)
    models.save_model(spark, head, join_path(path, "model"))

    fresh = spark.newSession()
    reloaded = models.load_model(fresh, join_path(path, "model"))
    fresh_train = usable_features(fresh, tables_dir, "mean_pool", reloaded.vocab)
    fresh_train, _ = _holdout(fresh, fresh_train, seed=7)
    after = models.predict(reloaded, fresh_train).select("sample_id", F.col("pred_label").alias("pred_after"))
    after_path = join_path(path, "after")
    after.write.parquet(after_path)

    b, a = spark.read.parquet(before_path), spark.read.parquet(after_path)
    return b.join(a, "sample_id", "full_outer").select(
        "sample_id", "pred_before", "pred_after",
        F.coalesce(F.col("pred_before") == F.col("pred_after"), F.lit(False)).alias("same"))


def _history_frame(spark: SparkSession, records, best_epoch: int) -> DataFrame:
    rows = [(r.epoch, r.loss, r.accuracy, r.val_loss, r.val_accuracy, r.learning_rate, r.elapsed_s,
             r.epoch == best_epoch) for r in records]
    return spark.createDataFrame(rows, "epoch int, loss double, accuracy double, val_loss double, "
                                       "val_accuracy double, learning_rate double, elapsed_s double, "
                                       "is_best boolean")


def halt_after(epoch: int):
    """A per-epoch callback that halts training after ``epoch``."""
    def callback(record: models.EpochRecord) -> dict | None:
        return {"halt": True} if record.epoch >= epoch else None
    return callback


def fit_with_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to 40 validated, timed epochs with a callback that halts after
    epoch 5; the best epoch's model is kept and saved."""
    vocab = M.vocabulary_from_catalogue(table(spark, tables_dir, "cultivars"))
    data = usable_features(spark, tables_dir, "mean_pool", vocab)
    train, valid = _holdout(spark, data, seed=11)
    best, records, best_epoch = models.fit_with_validation(
        train, valid, vocab, epochs=40, learning_rate=0.001, on_epoch=halt_after(5), seed=11)
    models.save_model(spark, best, shared_dir(spark, "best-epoch-model"))
    return _history_frame(spark, records, best_epoch)


def standardize_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean-pooled 32-value features standardized with their own
    per-position mean and population variance."""
    rows = table(spark, tables_dir, "feature_rows").filter(
        (F.col("extractor") == "mean_pool") & (F.size("features") == FEATURE_SIZE)
        & ~M.has_nan(F.col("features")))
    return feature_ops.standardize_features(rows, rows, eps=0.001).select("vec_id", "standardized")


STANDARDIZE_FEATURES_SQL = """
WITH rows AS (
  SELECT vec_id, features FROM feature_rows
  WHERE extractor = 'mean_pool' AND len(features) = 32 AND len(list_filter(features, lambda x: x IS NULL OR isnan(x))) = 0
),
cells AS (SELECT vec_id, i, CAST(features[i] AS DOUBLE) AS x FROM rows, range(1, 33) AS t(i)),
stats AS (SELECT i, avg(x) AS m, var_pop(x) AS v FROM cells GROUP BY i)
SELECT vec_id, list(((x - m) / sqrt(v + 0.001)) ORDER BY i) AS standardized
FROM cells JOIN stats USING (i) GROUP BY vec_id"""


# ---- image classifier ------------------------------------------------------

IMAGE_PREPROCESSING = {"side": 300, "method": "nearest", "scale": 1 / 255.0, "grid": 4}


def image_features(df: DataFrame, spec: dict) -> DataFrame:
    """Apply a saved preprocessing spec to RGB images."""
    return images.grid_features(df, spec["side"], spec["grid"], spec["scale"], spec["method"])


def corpus_features(spark: SparkSession, tables_dir: str, spec: dict = IMAGE_PREPROCESSING) -> DataFrame:
    """``sample_id``, ``label`` and ``features`` of every decodable corpus image."""
    return image_features(images.decode_rgb(corpus_files(spark, tables_dir)), spec).select("sample_id", "label", "features")


def train_image_classifier(spark: SparkSession, tables_dir: str, vocab: list[str],
                           spec: dict = IMAGE_PREPROCESSING, features: DataFrame | None = None) -> str:
    """Train a softmax head on decodable corpus images whose folder label
    is in the vocabulary; save it with vocabulary and preprocessing and
    return its folder. ``features`` are stored ``corpus_features`` with the same preprocessing."""
    if features is None:
        features = corpus_features(spark, tables_dir, spec)
    feats = features.select("features", M.label_to_id(F.col("label"), vocab).alias("label_id")).filter(
        F.col("label_id").isNotNull())
    # Each optimizer iteration is a distributed pass; 40 L-BFGS iterations
    # settle a softmax head over 48 pooled features.
    head = models.fit_classifier(feats, vocab, seed=0, max_iter=40, preprocessing=dict(spec),
                                 n_features=3 * spec["grid"] ** 2)
    path = shared_dir(spark, "image-classifier")
    models.save_model(spark, head, path)
    return path


def score_image_table(head: models.HeadModel, rgb: DataFrame) -> DataFrame:
    """Scores, predicted class and confidence for RGB images, preprocessed
    as saved with the model."""
    return models.predict(head, image_features(rgb, head.preprocessing))


def score_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every decodable corpus image scored by a saved image classifier. Images are decoded once:
    training and scoring use the same stored features."""
    vocab = M.vocabulary_from_catalogue(table(spark, tables_dir, "cultivars"))
    features = measured(corpus_features(spark, tables_dir))
    head = models.load_model(spark, train_image_classifier(spark, tables_dir, vocab, features=features))
    return models.predict(head, features).select("sample_id", "scores", "pred_id", "pred_label", "confidence")


def feature_extraction_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run a frozen filter-bank backbone (global mean and max pooled) over
    every decodable corpus image at 32x32 and store one feature vector per
    image; the stored table is read back."""
    side = 32
    small = images.decode_rgb(corpus_files(spark, tables_dir), size=(side, side), method="bilinear")
    feats = feature_ops.extract_features(small, feature_ops.pooled_filter_bank(side, 16),
                                         input_size=side * side * 3)
    out = join_path(shared_dir(spark, "features"), "features")
    (feats.select("sample_id", "label", F.lit("filter_bank").alias("extractor"), "features")
     .write.mode("errorifexists").parquet(out))
    return spark.read.parquet(out)



def train_resumable(spark: SparkSession, train: DataFrame, valid: DataFrame, vocab: list[str],
                    checkpoint: str, epochs: int, stop_after: int | None = None,
                    learning_rate: float = 0.001, seed: int = 0) -> bool:
    """Train epoch by epoch with a checkpoint after every epoch: the
    epoch's model, then its record (the record commits the epoch). A call
    resumes after the last committed epoch, so a stop and a later call
    neither repeat nor skip epochs. ``stop_after`` stops after that epoch,
    as an interruption would. Returns True when all epochs are done."""
    from folia.operators.history import read_history, upsert_latest
    history_path = join_path(checkpoint, "history")
    done = read_history(spark, history_path)
    last = 0 if done is None else (done.agg(F.max("epoch")).first()[0] or 0)
    weights = None
    if last:
        weights = models.load_model(spark, join_path(checkpoint, f"epoch-{last:04d}")).model.weights.toArray()
    for epoch in range(last + 1, epochs + 1):
        if stop_after is not None and epoch > stop_after:
            return False
        head, rec = models.train_epoch(train, valid, vocab, weights, epoch, learning_rate, seed=seed)
        models.save_model(spark, head, join_path(checkpoint, f"epoch-{epoch:04d}"))
        record = spark.createDataFrame(
            [(rec.epoch, rec.loss, rec.accuracy, rec.val_loss, rec.val_accuracy, rec.elapsed_s)],
            "epoch int, loss double, accuracy double, val_loss double, val_accuracy double, elapsed_s double")
        upsert_latest(spark, history_path, record.withColumn("logged_at", F.current_timestamp()),
                      keys=("epoch",))
        weights = head.model.weights.toArray()
    return True


def resumable_training_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten checkpointed epochs, stopped after epoch 4 and resumed from the
    checkpoint; the best epoch's model (lowest validation loss, earliest on
    ties) is saved as the result."""
    from folia.operators.history import read_history
    epochs = 10
    vocab = M.vocabulary_from_catalogue(table(spark, tables_dir, "cultivars"))
    data = usable_features(spark, tables_dir, "mean_pool", vocab)
    train, valid = _holdout(spark, data, seed=13)
    checkpoint = shared_dir(spark, "resumable-training")
    train_resumable(spark, train, valid, vocab, checkpoint, epochs, stop_after=4, seed=13)
    train_resumable(spark, train, valid, vocab, checkpoint, epochs, seed=13)
    history = read_history(spark, join_path(checkpoint, "history")).withColumn("run_id", F.lit(0))
    best = M.best_epoch(history).select("epoch", "best_epoch")
    out = history.join(best, "epoch").select(
        "epoch", "loss", "accuracy", "val_loss", "val_accuracy",
        (F.col("epoch") == F.col("best_epoch")).alias("is_best"))
    best_epoch = out.filter("is_best").first()["epoch"]
    winner = models.load_model(spark, join_path(checkpoint, f"epoch-{best_epoch:04d}"))
    models.save_model(spark, winner, join_path(checkpoint, "best"))
    return out
