"""DuckDB SQL stating which labels are suspect, by comparing every row with every other."""

from __future__ import annotations

from recurra.operators.features_sql import USABLE_ROWS_SQL

SUSPECT_LABELS_SQL = f"""
WITH u AS MATERIALIZED (SELECT * FROM ({USABLE_ROWS_SQL}) x WHERE monthly IS NOT NULL),
n AS (
  SELECT t.rid, t.id, t.monthly,
         count(*) FILTER (WHERE o.monthly = t.monthly) AS agree, count(*) FILTER (WHERE o.monthly <> t.monthly) AS disagree
  FROM u t JOIN u o ON o.user_id = t.user_id AND o.category = t.category AND o.amount = t.amount
   AND abs(o.month_idx - t.month_idx) BETWEEN 1 AND 4 AND list_has_any(o.tokens, t.tokens)
  GROUP BY ALL
)
SELECT id, monthly, agree, disagree FROM n WHERE disagree > agree
"""
