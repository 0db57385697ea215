"""Linear models over the 35 flags, as Spark ML pipeline models.

A fixed model (``model_terms``: an intercept and one weight per feature)
predicts 1 when ``intercept + sum(weight * flag)`` is strictly above 0.  It is
wrapped as ``PipelineModel([SQLTransformer])`` so that it saves, loads and
transforms exactly like a fitted classifier.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recurra.schema import FEATURE_NAMES

INTERCEPT = "intercept"


def read_terms(terms: DataFrame) -> dict[str, float]:
    """The model's weights.  The table is bounded by the feature list (36 rows at most),
    so reading it on the driver is safe; anything larger is rejected."""
    allowed = set(FEATURE_NAMES) | {INTERCEPT}
    rows = terms.select("term", "weight").limit(len(allowed) + 1).collect()
    if len(rows) > len(allowed):
        raise ValueError("model terms hold more rows than there are features")
    weights = {}
    for r in rows:
        if r["term"] not in allowed:
            raise ValueError(f"unknown model term {r['term']!r}")
        if r["term"] in weights:
            raise ValueError(f"model term {r['term']!r} appears twice")
        weights[r["term"]] = float(r["weight"] or 0.0)
    return weights


def margin_sql(weights: dict[str, float]) -> str:
    parts = [repr(float(weights.get(INTERCEPT, 0.0)))]
    parts += [f"{float(w)!r} * CAST(`{name}` AS DOUBLE)" for name, w in
              ((n, weights.get(n, 0.0)) for n in FEATURE_NAMES) if w != 0.0]
    return " + ".join(parts)


def margin_column(weights: dict[str, float]) -> Column:
    return F.expr(margin_sql(weights))


def fixed_model(terms: DataFrame) -> PipelineModel:
    """The model that a table of terms describes."""
    return linear_model(read_terms(terms))


def linear_model(weights: dict[str, float]) -> PipelineModel:
    """A pipeline model adding ``margin`` and ``prediction`` (1.0 when margin > 0)."""
    m = margin_sql(weights)
    stmt = (f"SELECT *, CAST(({m}) AS DOUBLE) AS margin, "
            f"CASE WHEN ({m}) > 0 THEN 1.0 ELSE 0.0 END AS prediction FROM __THIS__")
    return PipelineModel(stages=[SQLTransformer(statement=stmt)])


def predict(model, features: DataFrame) -> DataFrame:
    """Applies any fitted pipeline model; adds ``occurs_monthly`` (INT 0/1)."""
    out = model.transform(features)
    return out.withColumn("occurs_monthly", F.col("prediction").cast("int"))
