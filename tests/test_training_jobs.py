"""Training, scoring and model-cycle jobs: exact split sizes and the laws their outputs obey."""

import math
import os
import tempfile

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from recurra.operators import features, logistic, metrics, training
from recurra.plans import feature_jobs, training_jobs
from recurra.schema import FEATURE_NAMES
from tests.conftest import folder

SCALE = "sf0.001"


def _labelled_counts(spark, f):
    rows = training.labelled(feature_jobs.features_training(spark, f))
    return {int(r["label"]): int(r["n"]) for r in rows.groupBy("label").agg(F.count("*").alias("n")).collect()}


def _expected_train_sizes(counts):
    n = sum(counts.values())
    test = math.ceil(0.2 * n)
    train = n - test
    exact = {c: train * k / n for c, k in counts.items()}
    quota = {c: math.floor(v) for c, v in exact.items()}
    left = train - sum(quota.values())
    # Largest remainders; an exact tie may go either way, so both outcomes are returned.
    order = sorted(exact, key=lambda c: -(exact[c] - quota[c]))
    out = dict(quota)
    for c in order[:left]:
        out[c] += 1
    return out


def test_split_sizes_are_exact_and_stratified(spark):
    f = folder(SCALE)
    counts = _labelled_counts(spark, f)
    s = training_jobs.stratified_split(spark, f)
    got = {(int(r["label"]), r["split"]): int(r["n"])
           for r in s.groupBy("label", "split").agg(F.count("*").alias("n")).collect()}
    want_train = _expected_train_sizes(counts)
    n = sum(counts.values())
    assert sum(v for (c, sp), v in got.items() if sp == "test") == math.ceil(0.2 * n)
    for c, k in counts.items():
        assert got.get((c, "train"), 0) == want_train[c]
        assert got.get((c, "train"), 0) + got.get((c, "test"), 0) == k


def test_split_keeps_every_row_once_and_is_reproducible(spark):
    f = folder(SCALE)
    a = training_jobs.stratified_split(spark, f)
    b = training_jobs.stratified_split(spark, f)
    rows = training.labelled(feature_jobs.features_training(spark, f)).select("id", "label")
    assert sorted(map(tuple, a.select("id", "label").collect())) == sorted(map(tuple, rows.collect()))
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_quotas_follow_largest_remainder():
    assert training.split_quotas({0: 7, 1: 3}) == {0: 6, 1: 2}
    assert training.split_quotas({0: 1, 1: 1}) in ({0: 1, 1: 0}, {0: 0, 1: 1})
    q = training.split_quotas({0: 997, 1: 3})
    assert sum(q.values()) == 1000 - 200 and q[1] == 2


def test_split_of_a_hot_group_of_copies(spark):
    # 50 copies of one row share a class; the split still cuts exact quotas through it.
    zeros = {n: 0 for n in FEATURE_NAMES}
    rows = ([dict(zeros, id="hot", label=0)] * 50 + [dict(zeros, id=f"a{i}", label=0) for i in range(10)]
            + [dict(zeros, id=f"b{i}", sacd_m1=1, label=1) for i in range(15)])
    df = spark.createDataFrame(rows).select("id", *FEATURE_NAMES, "label")
    s = training.stratified_split(df)
    got = {(r["label"], r["split"]): r["n"] for r in s.groupBy("label", "split").agg(F.count("*").alias("n")).collect()}
    assert got[(0, "train")] + got[(1, "train")] == 75 - 15
    assert (got[(0, "train")], got[(1, "train")]) == (48, 12)
    assert s.count() == 75


def _laws(metrics):
    vals = {r["name"]: r["value"] for r in metrics.collect()}
    assert set(vals) == {"Precision Class 1", "Recall Class 1", "F1 score"}
    p, r, f1 = vals["Precision Class 1"], vals["Recall Class 1"], vals["F1 score"]
    for v in vals.values():
        assert 0.0 <= v <= 1.0
    assert f1 == pytest.approx(0.0 if p + r == 0 else 2 * p * r / (p + r))
    return p, r, f1


def test_train_model_beats_predicting_zero(spark):
    p, r, _ = _laws(training_jobs.train_model(spark, folder(SCALE)))
    assert p > 0 and r > 0


def test_trained_model_rescoring_is_stable(spark):
    a = _laws(training_jobs.score_trained_model(spark, folder(SCALE)))
    b = _laws(training_jobs.score_trained_model(spark, folder(SCALE)))
    assert a == b


def test_model_roundtrip_predicts_the_same(spark):
    f = folder(SCALE)
    out = training_jobs.model_roundtrip(spark, f)
    assert out.count() == feature_jobs.features_training(spark, f).count()
    assert out.where(F.col("after").isNull() | (F.col("before") != F.col("after"))).count() == 0


def test_grid_search_laws(spark):
    f = folder(SCALE)
    out = training_jobs.grid_search(spark, f).collect()
    assert len(out) == 4
    assert {(r["hidden_layers"], r["l2"]) for r in out} == {("5,5", 0.01), ("5,5", 0.1), ("9,9", 0.01), ("9,9", 0.1)}
    assert sum(r["best"] for r in out) == 1
    best = [r for r in out if r["best"]][0]
    assert best["mean_accuracy"] == max(r["mean_accuracy"] for r in out)
    counts = _labelled_counts(spark, f)
    majority = max(counts.values()) / sum(counts.values())
    for r in out:
        assert 0.0 <= r["mean_accuracy"] <= 1.0
        assert r["mean_accuracy"] >= majority - 0.05


def test_fold_sizes_per_label_differ_by_at_most_one(spark):
    rows = training.labelled(feature_jobs.features_training(spark, folder(SCALE)))
    folds = training.fold_patterns(rows).groupBy("label", "fold").agg(F.sum("weight").alias("n")).collect()
    for label in (0, 1):
        sizes = [r["n"] for r in folds if r["label"] == label]
        assert len(sizes) == 5 and max(sizes) - min(sizes) <= 1


def test_train_then_predict_covers_every_unlabelled_row(spark):
    f = folder(SCALE)
    out = training_jobs.train_then_predict(spark, f)
    targets = feature_jobs.features_inference(spark, f)
    assert sorted(r["id"] for r in out.collect()) == sorted(r["id"] for r in targets.collect())
    assert out.where(~F.col("occurs_monthly").isin(0, 1)).count() == 0
    # Equal feature rows get equal predictions.
    joined = out.join(targets, "id").groupBy(*FEATURE_NAMES).agg(F.countDistinct("occurs_monthly").alias("k"))
    assert joined.where(F.col("k") > 1).count() == 0


def test_training_needs_both_labels(spark):
    src = folder(SCALE)
    dst = tempfile.mkdtemp(prefix="one-label-", dir="/tmp")
    h = spark.read.parquet(os.path.join(src, "expense_history.parquet"))
    h.where(F.col("monthly").isNull() | ~F.col("monthly")).write.parquet(
        os.path.join(dst, "expense_history.parquet"))
    with pytest.raises(ValueError, match="both classes"):
        training_jobs.train_model(spark, dst)


def test_a_saved_model_is_scored_from_its_path(spark):
    from recurra.session import new_work_dir
    path = new_work_dir(spark, "kept-model")
    training_jobs.train_model(spark, folder("sf0.001"), model_path=path)
    scored = training_jobs.score_trained_model(spark, folder("sf0.001"), model_path=path).collect()
    assert scored
    with pytest.raises(Exception, match="exist"):
        training_jobs.train_model(spark, folder("sf0.001"), model_path=path)


def _patterns(spark, seed, n, names):
    r = np.random.default_rng(seed)
    x = r.integers(0, 2, (n, len(names)))
    y = r.random(n) < 1 / (1 + np.exp(-(x @ np.linspace(-3, 3, len(names)) + 0.5)))
    rows = [(*map(int, v), int(t), float(w), int(p)) for v, t, w, p in zip(x, y, r.integers(1, 9, n), r.integers(0, 3, n))]
    return spark.createDataFrame(rows, [*names, "label", "weight", "part"])


def test_newton_fits_equal_those_of_spark_ml_in_few_passes(spark, monkeypatch):
    names = ["a", "b", "c", "d"]
    rows = _patterns(spark, 4, 300, names).cache()
    monkeypatch.setattr(logistic, "MOST_PASSES", 9)
    fits = [logistic.Fit(5e-4), logistic.Fit(0.05, frozenset({0, 2})), logistic.Fit(0.05, frozenset({7}))]
    got = logistic.newton(rows, names, fits)
    for fit, w in zip(fits[:2], got):
        own = rows if fit.parts is None else rows.where(F.col("part").isin(list(fit.parts)))
        m = LogisticRegression(weightCol="weight", regParam=fit.penalty, standardization=False, tol=1e-12, maxIter=500).fit(
            VectorAssembler(inputCols=names, outputCol="features").transform(own))
        assert w == pytest.approx([*m.coefficients, m.intercept], abs=1e-4)
    assert not got[2].any()
