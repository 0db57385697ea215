"""Jobs that build the feature table and the match views behind it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recurra.operators import features, history, linear, matching, training
from recurra.schema import FEATURE_NAMES
from recurra.sources import sinks
from recurra.sources.tables import expense_history, read_table


def usable_history(spark: SparkSession, folder: str, user: str = "all", keep_raw: bool = False) -> DataFrame:
    """Conformed rows dated 2010-01-01 or later, written once as a table and read back.

    The feature build reads these rows in several branches (targets, day
    histograms, word table); a written table means the descriptions are
    parsed and tokenised once, and a lost executor restarts from the table.
    """
    u = history.for_user(history.usable(expense_history(spark, folder), keep_raw=keep_raw), user)
    return sinks.materialise(u, "usable_history")


def training_features(spark: SparkSession, folder: str) -> DataFrame:
    """The feature table of every usable row with its label (not yet written)."""
    return features.build_features(usable_history(spark, folder), training=True)


def inference_features(spark: SparkSession, folder: str) -> DataFrame:
    return features.build_features(usable_history(spark, folder), training=False)


def features_training(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the training feature table (35 flags, id, label) and returns it."""
    return sinks.materialise(training_features(spark, folder), "features_training")


def features_inference(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the inference feature table (unlabelled rows only) and returns it."""
    return sinks.materialise(inference_features(spark, folder), "features_inference")


def lag_matches(spark: SparkSession, folder: str) -> DataFrame:
    return matching.lag_matches(usable_history(spark, folder))


def same_month_peers(spark: SparkSession, folder: str, mode: str = "training") -> DataFrame:
    return matching.same_month_peers(usable_history(spark, folder), mode)


def match_counts(spark: SparkSession, folder: str) -> DataFrame:
    return matching.match_counts(usable_history(spark, folder))


def best_match(spark: SparkSession, folder: str) -> DataFrame:
    return matching.best_match(usable_history(spark, folder))


def quirk_counts(spark: SparkSession, folder: str) -> DataFrame:
    return matching.quirk_counts(usable_history(spark, folder))


def feature_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Sum of each feature in both modes, one row per feature in model order."""
    def sums(df: DataFrame, name: str) -> DataFrame:
        wide = df.agg(*[F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias(n) for n in FEATURE_NAMES])
        stacked = ", ".join(f"'{n}', `{n}`" for n in FEATURE_NAMES)
        return wide.selectExpr(f"stack({len(FEATURE_NAMES)}, {stacked}) AS (feature, {name})")
    u = usable_history(spark, folder)
    t = sums(features.build_features(u, True), "training")
    i = sums(features.build_features(u, False), "inference")
    order = F.array_position(F.array(*[F.lit(n) for n in FEATURE_NAMES]), F.col("feature"))
    # Both sides have exactly one row per feature (35 rows).
    return (t.join(F.broadcast(i), "feature").orderBy(order)
            .select("feature", "training", "inference"))


def labelled_features(spark: SparkSession, folder: str) -> DataFrame:
    return training.labelled(training_features(spark, folder))


def feature_patterns(spark: SparkSession, folder: str) -> DataFrame:
    return training.feature_patterns(labelled_features(spark, folder))


STAGES = ["history", "usable", "features_training", "labelled", "features_inference", "predictions"]


def stage_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row count and emptiness per stage of the classification flow.

    Every stage runs and writes its table, and the counts are those of the
    tables, so a stage that loses or repeats rows shows.
    """
    usable = usable_history(spark, folder)
    train = sinks.materialise(features.build_features(usable, training=True), "features_training")
    infer = sinks.materialise(features.build_features(usable, training=False), "features_inference")
    model = linear.fixed_model(read_table(spark, folder, "model_terms"))
    preds = sinks.materialise(linear.predict(model, infer).select("id", "occurs_monthly"), "predictions")
    tables = [expense_history(spark, folder), usable, train, training.labelled(train), infer, preds]
    counts = [t.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(s).alias("stage"), "rows", (F.col("rows") == 0).alias("empty"))
              for s, t in zip(STAGES, tables)]
    return reduce(DataFrame.unionAll, counts)
