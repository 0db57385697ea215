"""DuckDB SQL stating the results of the single-expense request queries.

Each distinct accepted request is compared, by brute force, with every stored
row (any valid date) that does not carry the request's id.
"""

from __future__ import annotations

from recurra.operators.features_sql import CONFORMED_HISTORY_SQL
from recurra.schema import FEATURE_NAMES, LAG_FLAGS, LAGS
from recurra.operators.model_sql import MARGIN

_VALID_DATE = "(regexp_full_match(date, '[0-9]{8}') AND try_strptime(date, '%Y%m%d') IS NOT NULL)"

VALIDATE_REQUESTS_SQL = f"""
WITH r AS (
  SELECT "correlationId", id,
         list_filter([
           CASE WHEN id IS NULL THEN 'id' END,
           CASE WHEN "user" IS NULL THEN 'user' END,
           CASE WHEN category IS NULL THEN 'category' END,
           CASE WHEN amount IS NULL OR isnan(amount) THEN 'amount' END,
           CASE WHEN description IS NULL THEN 'description' END,
           CASE WHEN date IS NULL OR NOT {_VALID_DATE} THEN 'date' END], lambda x: x IS NOT NULL) AS reasons
  FROM prediction_requests
)
SELECT "correlationId", id, len(reasons) = 0 AS accepted, reasons FROM r
"""

_PIVOT = ",\n  ".join(f"max(CASE WHEN fl.lag = {k} THEN fl.{f} END) AS {f}_m{k}"
                      for k in range(1, LAGS + 1) for f in LAG_FLAGS)
_CATS = ",\n  ".join(f"CAST(coalesce(r.category = '{n[len('category_'):]}', false) AS INTEGER) AS {n}"
                     for n in FEATURE_NAMES if n.startswith("category_"))

REQUEST_FEATURES_SQL = f"""
WITH s AS ({CONFORMED_HISTORY_SQL}),
r0 AS (
  SELECT DISTINCT "correlationId", id, "user", category, amount, description, date
  FROM prediction_requests
  WHERE id IS NOT NULL AND "user" IS NOT NULL AND category IS NOT NULL AND amount IS NOT NULL
    AND NOT isnan(amount) AND description IS NOT NULL AND date IS NOT NULL AND {_VALID_DATE}
),
r AS (
  SELECT r0.*, row_number() OVER () AS qid, "user" AS user_id,
         day(try_strptime(date, '%Y%m%d')) AS day,
         year(try_strptime(date, '%Y%m%d')) * 12 + month(try_strptime(date, '%Y%m%d')) - 1 AS month_idx,
         list_sort(list_distinct(regexp_extract_all(lower(replace(description, '.', ' ')),
                                                    '[\\p{{L}}\\p{{N}}_]{{2,}}'))) AS tokens
  FROM r0
),
lags AS (SELECT * FROM (VALUES (1), (2), (3), (4)) v(lag)),
pairs AS (
  SELECT r.qid, lags.lag, m.day AS peer_day, len(list_intersect(r.tokens, m.tokens)) AS shared
  FROM r, lags, s m
  WHERE m.id <> r.id AND m.user_id = r.user_id AND m.category = r.category AND m.amount = r.amount
    AND m.month_idx = r.month_idx - lags.lag
),
st AS (
  SELECT r.qid, lags.lag, r.day, count(p.qid) AS n, count(p.qid) FILTER (WHERE p.shared > 0) AS s,
         min(p.peer_day) AS min_day, max(p.peer_day) AS max_day,
         coalesce(bool_or(p.peer_day = r.day), false) AS same_day
  FROM r CROSS JOIN lags LEFT JOIN pairs p ON p.qid = r.qid AND p.lag = lags.lag
  GROUP BY r.qid, lags.lag, r.day
),
fl AS (
  SELECT qid, lag,
    CAST(n = 1 AND s = 1 AS INTEGER) AS sacsw1, CAST(s = 2 AS INTEGER) AS sacsw2,
    CAST(s >= 3 AS INTEGER) AS sacsw3m, CAST(n = 1 AND s = 0 AS INTEGER) AS sac1,
    CAST(n >= 2 AND s = 0 AS INTEGER) AS sac2m, CAST(same_day AS INTEGER) AS sacd,
    CAST(NOT same_day AND n > 0 AND min_day <= day + 3 AND max_day >= day - 3 AS INTEGER) AS sacd3
  FROM st
)
SELECT r."correlationId", r.id,
  {_PIVOT},
  CAST(EXISTS (
    SELECT 1 FROM s p
    WHERE p.monthly IS NULL AND p.id <> r.id AND p.user_id = r.user_id AND p.category = r.category
      AND p.amount = r.amount AND p.month_idx = r.month_idx
      AND len(list_intersect(p.tokens, r.tokens)) > 0) AS INTEGER) AS sesm,
  {_CATS}
FROM r JOIN fl ON fl.qid = r.qid
GROUP BY r.qid, r."correlationId", r.id, r.user_id, r.category, r.amount, r.month_idx, r.tokens
"""

PREDICT_REQUESTS_SQL = f"""
SELECT "correlationId", id AS "expenseId", CAST(({MARGIN}) > 0 AS INTEGER) AS monthly
FROM ({REQUEST_FEATURES_SQL}) f
"""
