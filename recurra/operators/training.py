"""Splitting, fitting and cross-validating the classifier on labelled feature rows.

The classifier is specified as a network with identity activations, which
collapses to one affine map followed by a logistic output: a regularised
logistic regression (``logistic``), with the L2 penalty scaled the way a
mini-batch solver applies it (penalty / 200 rows).

Scale: feature rows repeat heavily (35 binary flags), so every fit runs on
distinct (flags, label) patterns weighted by their row counts.  Identical rows
are collapsed before any ranking, so a huge group of copies is one row with a
count, never a long sort in one task.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recurra.functions import flags
from recurra.operators import linear, logistic
from recurra.schema import FEATURE_NAMES

SEED = 100
TEST_FRACTION = 0.2
# The specified network has hidden layers (5, 5) and an L2 penalty of 0.1.
L2_PENALTY = 0.1
# Its grid search: layers {(5, 5), (9, 9)} x L2 {0.01, 0.1}, 5 folds.
GRID_LAYERS = [(5, 5), (9, 9)]
GRID_L2 = [0.01, 0.1]
FOLDS = 5
# The specified penalty applies per mini-batch of 200 rows.
MINI_BATCH = 200
# Order buckets used to rank rows within a label without a single-task window.
RANK_BUCKETS = 1024


def labelled(features: DataFrame) -> DataFrame:
    """Labelled feature rows with ``label`` (1 when monthly is true, else 0)."""
    return features.where(F.col("monthly").isNotNull()).withColumn("label", flags.label("monthly"))


def pattern_string() -> F.Column:
    """The 35 flags in model order as a string of '0' and '1'."""
    return F.concat(*[F.col(n).cast("string") for n in FEATURE_NAMES])


def feature_patterns(labelled_rows: DataFrame) -> DataFrame:
    """Distinct flag patterns with their row and positive counts."""
    return labelled_rows.groupBy(pattern_string().alias("pattern")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("label").cast("bigint").alias("positives"))


def _ranked_classes(rows: DataFrame, seed: int) -> DataFrame:
    """Identical rows collapsed to classes, each with its first rank within its label.

    Rows are ordered within a label by md5('<seed>:<id>'), then by the flags
    pattern; ranks come from counts per (label, hash bucket) plus a window
    inside each bucket, so no task sees a whole label.
    """
    h = F.md5(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id"), F.lit(""))))
    classes = (rows.groupBy("id", "label", *FEATURE_NAMES).agg(F.count(F.lit(1)).alias("c"))
               .withColumn("_h", h).withColumn("_p", pattern_string())
               .withColumn("_b", F.conv(F.substring("_h", 1, 3), 16, 10).cast("int")
                           % F.lit(RANK_BUCKETS)))
    bucket_sizes = classes.groupBy("label", "_b").agg(F.sum("c").alias("_bn"))
    # At most 2 * RANK_BUCKETS rows: a bounded table.
    offsets = bucket_sizes.withColumn(
        "_off", F.sum("_bn").over(Window.partitionBy("label").orderBy("_b")
                                  .rowsBetween(Window.unboundedPreceding, -1))
    ).select("label", "_b", F.coalesce("_off", F.lit(0)).alias("_off"))
    w = Window.partitionBy("label", "_b").orderBy("_h", "_p").rowsBetween(Window.unboundedPreceding, -1)
    within = classes.withColumn("_in", F.coalesce(F.sum("c").over(w), F.lit(0)))
    return (within.join(F.broadcast(offsets), ["label", "_b"])
            .withColumn("start", F.col("_off") + F.col("_in"))
            .drop("_off", "_in", "_h", "_p", "_b"))


def split_quotas(counts: dict[int, int], test_fraction: float = TEST_FRACTION) -> dict[int, int]:
    """Training rows per label: test = ceil(f * N); training shared by largest remainder."""
    n = sum(counts.values())
    test = math.ceil(round(test_fraction * n, 9))
    train = n - test
    exact = {c: train * k / n for c, k in counts.items()} if n else {}
    quota = {c: math.floor(v) for c, v in exact.items()}
    left = train - sum(quota.values())
    for c in sorted(exact, key=lambda c: (-(exact[c] - quota[c]), c))[:left]:
        quota[c] += 1
    return quota


def label_counts(rows: DataFrame) -> dict[int, int]:
    """Rows per label: at most two numbers, read on the driver to set the quotas."""
    return {int(r["label"]): int(r["n"]) for r in
            rows.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}


def stratified_classes(rows: DataFrame, seed: int = SEED, test_fraction: float = TEST_FRACTION) -> DataFrame:
    """Classes of identical labelled rows with ``n_train`` and ``n_test`` row counts."""
    quota = split_quotas(label_counts(rows), test_fraction)
    q = F.lit(0)
    for c, k in quota.items():
        q = F.when(F.col("label") == c, F.lit(k)).otherwise(q)
    ranked = _ranked_classes(rows, seed)
    n_train = F.greatest(F.lit(0), F.least(F.col("c"), q - F.col("start")))
    return ranked.withColumn("n_train", n_train).withColumn("n_test", F.col("c") - F.col("n_train"))


def stratified_split(rows: DataFrame, seed: int = SEED, test_fraction: float = TEST_FRACTION) -> DataFrame:
    """One row per labelled row with ``split`` = 'train' or 'test' (exact stratified sizes)."""
    cls = stratified_classes(rows, seed, test_fraction)
    parts = F.array(F.struct(F.lit("train").alias("split"), F.col("n_train").alias("k")),
                    F.struct(F.lit("test").alias("split"), F.col("n_test").alias("k")))
    e = cls.select("id", "label", *FEATURE_NAMES, F.explode(parts).alias("p")).where(F.col("p.k") > 0)
    e = e.withColumn("_r", F.explode(F.sequence(F.lit(1), F.col("p.k").cast("int"))))
    return e.select("id", "label", F.col("p.split").alias("split"), *FEATURE_NAMES)


def weighted_patterns(split_rows: DataFrame) -> DataFrame:
    """Distinct (flags, label) with a weight: the compact input for fitting."""
    return split_rows.groupBy(*FEATURE_NAMES, "label").agg(F.count(F.lit(1)).cast("double").alias("weight"))


def require_both_labels(counts: dict[int, int]) -> None:
    if counts.get(0, 0) == 0 or counts.get(1, 0) == 0:
        raise ValueError("training needs labelled rows of both classes (monthly true and false)")


def as_model(weights: np.ndarray) -> PipelineModel:
    """A pipeline model of fitted weights, the intercept last."""
    return linear.linear_model(dict(zip([*FEATURE_NAMES, linear.INTERCEPT], map(float, weights))))


def fit(train_rows: DataFrame, l2: float = L2_PENALTY) -> PipelineModel:
    """Fits the classifier on training rows, collapsed to weighted patterns first."""
    # Distinct flag patterns are few (bounded by the flag combinations that occur), so a
    # handful of partitions keeps each pass to a few small tasks.
    patterns = weighted_patterns(train_rows).withColumn("part", F.lit(0)).coalesce(4).cache()
    try:
        return as_model(logistic.newton(patterns, FEATURE_NAMES, [logistic.Fit(l2 / MINI_BATCH)])[0])
    finally:
        patterns.unpersist()


def fold_patterns(rows: DataFrame, seed: int = SEED, folds: int = FOLDS) -> DataFrame:
    """Weighted (flags, label, fold) rows: fold = rank within label mod ``folds``.

    Per-label fold sizes differ by at most one.  A class of ``c`` identical
    rows starting at rank ``start`` puts the ranks ``start .. start+c-1`` into
    folds by their residue, computed arithmetically.
    """
    ranked = _ranked_classes(rows, seed)
    e = ranked.withColumn("fold", F.explode(F.sequence(F.lit(0), F.lit(folds - 1))))
    last = F.col("start") + F.col("c") - 1
    n = (F.floor((last - F.col("fold")) / folds) - F.floor((F.col("start") - 1 - F.col("fold")) / folds))
    return (e.withColumn("weight", n.cast("double")).where(F.col("weight") > 0)
            .groupBy(*FEATURE_NAMES, "label", "fold").agg(F.sum("weight").alias("weight")))


def grid_search(rows: DataFrame, seed: int = SEED) -> tuple[list[dict], PipelineModel]:
    """5-fold stratified cross-validation over the grid; returns results and the refitted best model.

    With identity activations the layer sizes add no capacity, so both layer
    settings of one penalty are the same linear model and score alike; the
    first grid point wins a tie.
    """
    require_both_labels(label_counts(rows))
    data = fold_patterns(rows, seed).withColumnRenamed("fold", "part").coalesce(4).cache()
    try:
        # All folds and penalties are fitted in the same passes; a last fit per penalty has all rows.
        settings = [(k, i) for k in range(FOLDS) for i in range(len(GRID_L2))]
        fits = [logistic.Fit(GRID_L2[i] / MINI_BATCH, frozenset(range(FOLDS)) - {k}) for k, i in settings]
        weights = logistic.newton(data, FEATURE_NAMES, fits + [logistic.Fit(l2 / MINI_BATCH) for l2 in GRID_L2])
        right = F.sum(F.when(F.col("occurs_monthly") == F.col("label"), F.col("weight")).otherwise(0)) / F.sum("weight")
        held_out = logistic.predicted(data, FEATURE_NAMES, dict(zip(settings, weights))).groupBy("model", "part").agg(right.alias("accuracy"))
        acc = {GRID_L2[r["model"]]: r["mean"] for r in held_out.groupBy("model").agg(F.avg("accuracy").alias("mean")).collect()}
    finally:
        data.unpersist()
    results = []
    for layers in GRID_LAYERS:
        for l2 in GRID_L2:
            results.append({"hidden_layers": ",".join(str(x) for x in layers), "l2": float(l2),
                            "mean_accuracy": float(acc[l2])})
    best = max(range(len(results)), key=lambda i: (results[i]["mean_accuracy"], -i))
    for i, r in enumerate(results):
        r["best"] = i == best
    return results, as_model(weights[len(settings) + GRID_L2.index(results[best]["l2"])])


def backtest(feature_rows: DataFrame, current: dict[str, float]) -> DataFrame:
    """How models trained on the years before would have done in each year, next to a current one.

    ``feature_rows`` are labelled and have ``year``; ``current`` has the weights of the current model. A
    year is left out if the years before it don't hold both labels. The rows are collapsed once to
    patterns by year, and the models of all years are fitted on these in the same passes.
    """
    patterns = feature_rows.groupBy(*FEATURE_NAMES, "label", F.col("year").alias("part")).agg(
        F.count(F.lit(1)).cast("double").alias("weight")).coalesce(4).cache()
    try:
        years: dict[int, dict[int, float]] = {}
        for r in patterns.groupBy("part", "label").agg(F.sum("weight").alias("n")).collect():  # two rows a year
            years.setdefault(r["part"], {})[r["label"]] = r["n"]
        before = {y: [sum(n.get(c, 0) for x, n in years.items() if x < y) for c in (0, 1)] for y in sorted(years)}
        tested = [y for y, n in before.items() if all(n)]
        fits = [logistic.Fit(L2_PENALTY / MINI_BATCH, frozenset(x for x in years if x < y)) for y in tested]
        fitted = logistic.newton(patterns, FEATURE_NAMES, fits) if tested else []
        own = np.array([current.get(n, 0.0) for n in [*FEATURE_NAMES, linear.INTERCEPT]])
        models = {(y, 1): w for y, w in zip(tested, fitted)} | {(y, 0): own for y in tested}
        p, y, w = F.col("occurs_monthly"), F.col("label"), F.col("weight")
        hits = [r.asDict() for r in logistic.predicted(patterns, FEATURE_NAMES, models).groupBy("part", "model").agg(
            F.sum(w * p * y).alias("tp"), F.sum(w * p).alias("found"), F.sum(w * y).alias("true")).collect()]
    finally:
        patterns.unpersist()

    def ratio(a: float, b: float) -> float:
        return a / b if b else 0.0
    scores = {(h["part"], h["model"]): (ratio(h["tp"], h["found"]), ratio(h["tp"], h["true"]), ratio(2 * h["tp"], h["found"] + h["true"])) for h in hits}
    return feature_rows.sparkSession.createDataFrame(
        [(y, int(sum(before[y])), int(sum(years[y].values())), *scores[y, 0], *scores[y, 1]) for y in tested],
        "year INT, train_rows BIGINT, test_rows BIGINT, current_precision DOUBLE, current_recall DOUBLE, current_f1 DOUBLE, "
        "new_precision DOUBLE, new_recall DOUBLE, new_f1 DOUBLE")
