"""DuckDB SQL stating the results of the model, metric and prediction queries.

The fixed model is read from the ``model_terms`` view: margin = intercept +
sum(weight * flag), predicted 1 when the margin is strictly above 0.
"""

from __future__ import annotations

from recurra.operators.features_sql import (FEATURES_INFERENCE_SQL, FEATURES_TRAINING_SQL,
                                            USABLE_ROWS_SQL, _features_with)
from recurra.schema import FEATURE_NAMES


def _weight(term: str) -> str:
    return f"coalesce((SELECT weight FROM model_terms WHERE term = '{term}'), 0)"


MARGIN = " + ".join([_weight("intercept")] + [f"{_weight(n)} * {n}" for n in FEATURE_NAMES])


def _scored(features_sql: str) -> str:
    return f"SELECT *, ({MARGIN}) AS margin, CAST(({MARGIN}) > 0 AS INTEGER) AS occurs_monthly FROM ({features_sql}) f"


APPLY_MODEL_SQL = f"SELECT id, CAST(margin AS DOUBLE) AS margin, occurs_monthly FROM ({_scored(FEATURES_TRAINING_SQL)}) s"

_LABELLED = (f"SELECT *, CAST(coalesce(monthly, false) AS INTEGER) AS label "
             f"FROM ({_scored(FEATURES_TRAINING_SQL)}) s WHERE monthly IS NOT NULL")

_CONFUSION = f"""
SELECT count(*) FILTER (WHERE occurs_monthly = 1 AND label = 1) AS tp,
       count(*) FILTER (WHERE occurs_monthly = 1 AND label = 0) AS fp,
       count(*) FILTER (WHERE occurs_monthly = 0 AND label = 1) AS fn,
       count(*) FILTER (WHERE occurs_monthly = 0 AND label = 0) AS tn
FROM ({_LABELLED}) l
"""

SCORE_MODEL_SQL = f"""
WITH c AS ({_CONFUSION})
SELECT 'Precision Class 1' AS name, CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS value FROM c
UNION ALL SELECT 'Recall Class 1', CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END FROM c
UNION ALL SELECT 'F1 score', CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2 * tp / (2 * tp + fp + fn) END FROM c
"""

CLASS_REPORT_SQL = f"""
WITH c AS ({_CONFUSION}),
k AS (
  SELECT 0 AS class, tn AS hit, tn + fn AS pred, tn + fp AS truth FROM c
  UNION ALL SELECT 1, tp, tp + fp, tp + fn FROM c
),
r AS (SELECT class, truth,
             CASE WHEN pred = 0 THEN 0.0 ELSE hit / pred END AS precision,
             CASE WHEN truth = 0 THEN 0.0 ELSE hit / truth END AS recall FROM k)
SELECT CAST(class AS INTEGER) AS class, precision, recall,
       CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1,
       CAST(truth AS BIGINT) AS support
FROM r
"""


def _labelled_with(extra: str) -> str:
    return (f"SELECT *, CAST(coalesce(monthly, false) AS INTEGER) AS label "
            f"FROM ({_scored(_features_with(True, [extra]))}) s WHERE monthly IS NOT NULL")


CONFUSION_BY_CATEGORY_SQL = f"""
SELECT category,
       count(*) FILTER (WHERE occurs_monthly = 1 AND label = 1) AS tp,
       count(*) FILTER (WHERE occurs_monthly = 1 AND label = 0) AS fp,
       count(*) FILTER (WHERE occurs_monthly = 0 AND label = 1) AS fn,
       count(*) FILTER (WHERE occurs_monthly = 0 AND label = 0) AS tn
FROM ({_labelled_with("category")}) l GROUP BY category
"""

METRICS_BY_USER_SQL = f"""
WITH c AS (
  SELECT user_id, count(*) AS labelled,
         count(*) FILTER (WHERE occurs_monthly = 1 AND label = 1) AS tp,
         count(*) FILTER (WHERE occurs_monthly = 1 AND label = 0) AS fp,
         count(*) FILTER (WHERE occurs_monthly = 0 AND label = 1) AS fn
  FROM ({_labelled_with("user_id")}) l GROUP BY user_id
)
SELECT user_id, labelled, tp, fp, fn,
       CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall
FROM c
"""

PREDICT_BATCH_SQL = f"SELECT id, occurs_monthly FROM ({_scored(FEATURES_INFERENCE_SQL)}) s"

UPDATE_EVENTS_SQL = f"""
SELECT id AS key,
       '{{"correlationId":"batch-prediction","id":' || to_json(id) || ',"monthly":'
       || CASE WHEN occurs_monthly = 1 THEN 'true' ELSE 'false' END || '}}' AS value
FROM ({PREDICT_BATCH_SQL}) p
"""

MONTHLY_COMMITMENTS_SQL = f"""
WITH u AS ({USABLE_ROWS_SQL}),
p AS ({_scored(_features_with(False, ["user_id", "year_month", "amount"]))}),
r AS (
  SELECT user_id, year_month, amount FROM u WHERE monthly
  UNION ALL SELECT user_id, year_month, amount FROM p WHERE occurs_monthly = 1
)
SELECT user_id, year_month, count(*) AS recurring_rows, coalesce(sum(amount), 0.0) AS committed
FROM r GROUP BY user_id, year_month
"""

# Predictions keyed by the whole stored row, written back onto the history.
LABEL_WRITEBACK_SQL = f"""
WITH p AS (
  {_scored(_features_with(False, ["raw_row"]))}
),
d AS (SELECT DISTINCT raw_row, occurs_monthly FROM p)
SELECT h.id, h.amount, h.category, h.date, h.description,
       CASE WHEN h.monthly IS NULL AND d.occurs_monthly IS NOT NULL THEN d.occurs_monthly = 1
            ELSE h.monthly END AS monthly,
       h."yearMonth", h."user"
FROM expense_history h
LEFT JOIN d ON d.raw_row IS NOT DISTINCT FROM
  {{'id': h.id, 'amount': h.amount, 'category': h.category, 'date': h.date, 'description': h.description,
   'monthly': h.monthly, 'yearMonth': h."yearMonth", 'user': h."user"}}
"""
