"""DuckDB SQL stating the recurring series, written with correlated subqueries instead of a window."""

from __future__ import annotations

from recurra.operators.history_sql import USABLE_SQL

# A month starts a run when the key has no row in the month before; the run ends at the first
# later month whose next month is missing.
RECURRING_SERIES_SQL = f"""
WITH u AS ({USABLE_SQL}),
km AS (
  SELECT user_id, category, amount, month_idx, count(*) AS n,
         count(*) FILTER (WHERE monthly IS TRUE) AS t, count(*) FILTER (WHERE monthly IS NULL) AS un
  FROM u WHERE user_id IS NOT NULL AND category IS NOT NULL AND amount IS NOT NULL
  GROUP BY ALL),
starts AS (
  SELECT a.* FROM km a WHERE NOT EXISTS (
    SELECT 1 FROM km b WHERE b.user_id = a.user_id AND b.category = a.category AND b.amount = a.amount
      AND b.month_idx = a.month_idx - 1)),
ends AS (
  SELECT a.* FROM km a WHERE NOT EXISTS (
    SELECT 1 FROM km b WHERE b.user_id = a.user_id AND b.category = a.category AND b.amount = a.amount
      AND b.month_idx = a.month_idx + 1)),
runs AS (
  SELECT s.user_id, s.category, s.amount, s.month_idx AS f,
         (SELECT min(e.month_idx) FROM ends e WHERE e.user_id = s.user_id AND e.category = s.category
            AND e.amount = s.amount AND e.month_idx >= s.month_idx) AS l
  FROM starts s)
SELECT r.user_id, r.category, r.amount,
       CAST((r.f // 12) * 100 + r.f % 12 + 1 AS INTEGER) AS first_month,
       CAST((r.l // 12) * 100 + r.l % 12 + 1 AS INTEGER) AS last_month,
       CAST(r.l - r.f + 1 AS INTEGER) AS months,
       CAST(sum(k.n) AS BIGINT) AS rows, CAST(sum(k.t) AS BIGINT) AS labelled_recurring,
       CAST(sum(k.un) AS BIGINT) AS unlabelled
FROM runs r JOIN km k ON k.user_id = r.user_id AND k.category = r.category AND k.amount = r.amount
  AND k.month_idx BETWEEN r.f AND r.l
WHERE r.l - r.f + 1 >= 2
GROUP BY r.user_id, r.category, r.amount, r.f, r.l
"""

# A month with one amount for (user, category, words) whose previous month had one other amount.
PRICE_CHANGES_SQL = f"""
WITH u AS ({USABLE_SQL}),
m AS (
  SELECT user_id, category, tokens, month_idx, min(amount) AS lo, max(amount) AS hi, count(*) AS n
  FROM u WHERE user_id IS NOT NULL AND category IS NOT NULL AND amount IS NOT NULL AND len(tokens) > 0
  GROUP BY ALL)
SELECT cur.user_id, cur.category, cur.tokens,
       CAST((cur.month_idx // 12) * 100 + cur.month_idx % 12 + 1 AS INTEGER) AS year_month,
       prev.lo AS old_amount, cur.lo AS new_amount, CAST(cur.n AS BIGINT) AS rows
FROM m cur, m prev
WHERE cur.lo = cur.hi AND prev.lo = prev.hi AND cur.lo <> prev.lo
  AND prev.user_id = cur.user_id AND prev.category = cur.category AND prev.tokens = cur.tokens
  AND prev.month_idx = cur.month_idx - 1
"""
