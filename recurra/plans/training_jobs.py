"""Training, scoring and model-cycle jobs on the labelled feature table."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recurra.operators import features, labels, linear, metrics, training
from recurra.plans.feature_jobs import features_training, usable_history
from recurra.schema import FEATURE_NAMES
from recurra.session import new_work_dir
from recurra.sources import sinks


def labelled_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled rows of the written training feature table, with their 0/1 label."""
    return training.labelled(features_training(spark, folder))


def suspect_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled expenses that most of their own series contradicts, to be corrected before training."""
    return labels.suspect_labels(usable_history(spark, folder))


def split_rows(rows: DataFrame, seed: int = training.SEED) -> DataFrame:
    """Labelled rows with ``split`` (exact stratified 80/20), written as a table."""
    return sinks.materialise(training.stratified_split(rows, seed), "train_test_split")


def stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    """(id, label, split) per labelled row; the training and test sets are written."""
    s = split_rows(labelled_rows(spark, folder))
    for part in ("train", "test"):
        sinks.materialise(s.where(F.col("split") == part).select(*FEATURE_NAMES, "label"), f"{part}_set")
    return s.select("id", "label", "split")


def fit_and_save(rows: DataFrame, model_path: str | None = None) -> tuple[PipelineModel, str, DataFrame]:
    """Fits on the training split of labelled rows, saves the model; returns (model, model path, split rows).

    ``rows`` come from a written table, as they are read several times. ``model_path`` names a new
    folder for the model; by default it is one below the work root.
    """
    s = split_rows(rows)
    training.require_both_labels(training.label_counts(s))
    model = training.fit(s.where(F.col("split") == "train"))
    path = model_path or new_work_dir(rows.sparkSession, "model")
    model.write().save(path)
    return model, path, s


def train_model(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Fits on 80% of the labelled rows, saves the model and reports hold-out metrics."""
    model, _, s = fit_and_save(labelled_rows(spark, folder), model_path)
    test = s.where(F.col("split") == "test")
    return metrics.headline(linear.predict(model, test))


def score_trained_model(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Loads the model that ``train_model`` saved and scores it on every labelled row.

    Without ``model_path`` a model is trained and saved first.
    """
    rows = labelled_rows(spark, folder)
    loaded = PipelineModel.load(model_path or fit_and_save(rows)[1])
    return metrics.headline(linear.predict(loaded, rows))


def grid_search(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-validated grid results; the best setting is refitted on all rows and saved."""
    results, best = training.grid_search(labelled_rows(spark, folder))
    best.write().overwrite().save(new_work_dir(spark, "grid_best_model"))
    return spark.createDataFrame(
        [(r["hidden_layers"], r["l2"], r["mean_accuracy"], r["best"]) for r in results],
        "hidden_layers STRING, l2 DOUBLE, mean_accuracy DOUBLE, best BOOLEAN")


def model_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Predictions of a fitted model before saving and after loading it in a new session.

    The reloaded model scores the written feature table inside a separate
    session and writes its predictions per distinct flag pattern; both sides
    then meet on the pattern, since a prediction depends on the flags only.
    """
    rows = features_training(spark, folder)
    model, path, _ = fit_and_save(training.labelled(rows))
    pattern = training.pattern_string().alias("_pattern")
    before = linear.predict(model, rows).select("id", pattern, F.col("occurs_monthly").alias("before"))
    other = spark.newSession()
    loaded = PipelineModel.read().session(other).load(path)
    other_rows = other.read.parquet(*rows.inputFiles())
    after = (linear.predict(loaded, other_rows)
             .select(training.pattern_string().alias("_pattern"), F.col("occurs_monthly").alias("after"))
             .dropDuplicates(["_pattern"]))
    after_path = new_work_dir(spark, "reloaded_predictions")
    after.write.parquet(after_path)
    # One row per distinct flag pattern (at most 2^35, in practice a few thousand).
    return (before.join(spark.read.parquet(after_path), "_pattern", "left")
            .select("id", "before", F.col("after").cast("int").alias("after")))


def train_then_predict(spark: SparkSession, folder: str, correlation_id: str = "train-then-predict") -> DataFrame:
    """Trains on the labelled rows, then classifies every unlabelled row and publishes updates."""
    usable = usable_history(spark, folder)
    known = sinks.materialise(features.build_features(usable, training=True), "features_training")
    model, _, _ = fit_and_save(training.labelled(known))
    new = sinks.materialise(features.build_features(usable, training=False), "features_inference")
    preds = linear.predict(model, new).select("id", "occurs_monthly")
    preds = sinks.materialise(preds, "predictions")
    sinks.publish_updates(spark, preds, correlation_id)
    return preds
