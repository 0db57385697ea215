"""DuckDB SQL stating the results of the history, selection and descriptive queries.

Each text reads views named after the tables (``expense_history`` ...).
"""

from __future__ import annotations

from recurra.operators.features_sql import CONFORMED_HISTORY_SQL

# Words of a text column: lower-cased runs of 2+ letters, number characters or underscores
# after every '.' became a space (one entry per occurrence).
WORDS = r"regexp_extract_all(lower(replace(coalesce(description, ''), '.', ' ')), '[\p{L}\p{N}_]{2,}')"
TOKENS = f"list_sort(list_distinct({WORDS}))"
VALID_DATE = "(regexp_full_match(date, '[0-9]{8}') AND try_strptime(date, '%Y%m%d') IS NOT NULL)"
PARSED_DATE = f"CASE WHEN {VALID_DATE} THEN CAST(try_strptime(date, '%Y%m%d') AS DATE) END"

CONFORM_HISTORY_SQL = CONFORMED_HISTORY_SQL

# Usable rows: conformed and dated 2010-01-01 or later.
USABLE_SQL = f"SELECT * FROM ({CONFORMED_HISTORY_SQL}) c WHERE date >= DATE '2010-01-01'"

EXPENSE_SOURCE_SQL = USABLE_SQL

HISTORY_BY_DATE_SQL = f"SELECT * FROM ({CONFORMED_HISTORY_SQL}) c ORDER BY date, id"

# The latest conformed expense (date, then id) anchors the default lookback and month slice.
_LATEST = f"SELECT max({{'date': date, 'id': id, 'user_id': user_id}}) AS l FROM ({CONFORMED_HISTORY_SQL}) c"

LOOKBACK_HISTORY_SQL = f"""
SELECT c.* FROM ({CONFORMED_HISTORY_SQL}) c, ({_LATEST}) a
WHERE c.user_id = a.l.user_id
  AND c.date >= CAST(date_trunc('month', a.l.date) - INTERVAL 4 MONTH AS DATE)
"""

MONTH_SLICE_SQL = f"""
SELECT c.* FROM ({CONFORMED_HISTORY_SQL}) c, ({_LATEST}) a
WHERE c.year_month = CAST(strftime(date_trunc('month', a.l.date) - INTERVAL 1 MONTH, '%Y%m') AS INTEGER)
"""

APPEND_EXPENSES_SQL = f"""
SELECT id, amount, category, date, description, monthly, "yearMonth", "user" FROM expense_history
UNION ALL
SELECT l.id || '-next', l.amount, l.category, strftime(l.date + INTERVAL 1 MONTH, '%Y%m%d'), l.description,
       NULL, CAST(strftime(l.date + INTERVAL 1 MONTH, '%Y%m') AS INTEGER), l.user_id
FROM (SELECT * FROM ({CONFORMED_HISTORY_SQL}) c
      ORDER BY date DESC NULLS LAST, id DESC NULLS LAST, user_id DESC NULLS LAST, amount DESC NULLS LAST,
               category DESC NULLS LAST, description DESC NULLS LAST LIMIT 1) l
"""

DESCRIPTION_TOKENS_SQL = f"""
SELECT id, {TOKENS} AS tokens, CAST(len({TOKENS}) AS INTEGER) AS n_tokens FROM expense_history
"""

VOCABULARY_SQL = f"SELECT DISTINCT unnest({TOKENS}) AS token FROM expense_history"

TERM_COUNTS_SQL = f"""
WITH w AS (SELECT row_number() OVER () AS rid, unnest({WORDS}) AS token FROM expense_history)
SELECT token, count(DISTINCT rid) AS rows, count(*) AS occurrences FROM w GROUP BY token
"""

DISTINCT_MONTHS_SQL = f"SELECT year_month, count(*) AS rows FROM ({USABLE_SQL}) u GROUP BY year_month ORDER BY year_month"

LABEL_COVERAGE_BY_MONTH_SQL = f"""
SELECT year_month,
       count(*) FILTER (WHERE monthly) AS monthly_true,
       count(*) FILTER (WHERE NOT monthly) AS monthly_false,
       count(*) FILTER (WHERE monthly IS NULL) AS unlabelled
FROM ({USABLE_SQL}) u GROUP BY year_month
"""

UNLABELLED_BACKLOG_SQL = f"""
SELECT user_id, count(*) AS unlabelled, min(year_month) AS first_month, max(year_month) AS last_month
FROM ({USABLE_SQL}) u WHERE monthly IS NULL GROUP BY user_id
"""

APPROX_USERS_BY_MONTH_SQL = f"""
SELECT year_month, CAST(count(DISTINCT user_id) AS DOUBLE) AS users FROM ({USABLE_SQL}) u GROUP BY year_month
"""

APPROX_VOCABULARY_SIZE_SQL = f"SELECT CAST(count(*) AS DOUBLE) AS tokens FROM ({VOCABULARY_SQL}) v"

TOP_MATCH_KEYS_SQL = f"""
WITH u AS ({USABLE_SQL}),
k AS (SELECT * FROM u WHERE user_id IS NOT NULL AND category IS NOT NULL AND amount IS NOT NULL),
pm AS (SELECT user_id, category, amount, month_idx, count(*) AS cnt FROM k GROUP BY ALL),
pairs AS (
  SELECT a.user_id, a.category, a.amount, sum(a.cnt * b.cnt) AS pairs
  FROM pm a, pm b, (VALUES (1), (2), (3), (4)) l(lag)
  WHERE a.user_id = b.user_id AND a.category = b.category AND a.amount = b.amount
    AND b.month_idx = a.month_idx - l.lag
  GROUP BY ALL
)
SELECT pm.user_id, pm.category, pm.amount, sum(cnt) AS rows, count(*) AS months, max(cnt) AS peak,
       CAST(coalesce(any_value(p.pairs), 0) AS BIGINT) AS pairs
FROM pm LEFT JOIN pairs p USING (user_id, category, amount)
GROUP BY pm.user_id, pm.category, pm.amount
ORDER BY rows DESC, user_id, category, amount
LIMIT 20
"""

HISTORY_QUALITY_REPORT_SQL = f"""
WITH h AS (SELECT *, {PARSED_DATE} AS d FROM expense_history),
c AS (
  SELECT
    count(*) FILTER (WHERE date IS NULL) AS date_null,
    count(*) FILTER (WHERE date IS NOT NULL AND d IS NULL) AS date_invalid,
    count(*) FILTER (WHERE d < DATE '2010-01-01') AS before_2010,
    count(*) FILTER (WHERE amount IS NULL) AS amount_null,
    count(*) FILTER (WHERE isnan(amount)) AS amount_nan,
    count(*) FILTER (WHERE category IS NULL) AS category_null,
    count(*) FILTER (WHERE description IS NULL) AS description_null,
    count(*) FILTER (WHERE description IS NOT NULL AND len({TOKENS}) = 0) AS no_tokens,
    count(*) FILTER (WHERE d IS NOT NULL AND ("yearMonth" IS NULL
                     OR "yearMonth" <> year(d) * 100 + month(d))) AS year_month_mismatch,
    count(*) FILTER (WHERE monthly IS NULL) AS label_null,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM expense_history)) AS duplicate_row,
    count(*) - count(DISTINCT id) AS duplicate_id
  FROM h
)
UNPIVOT c ON COLUMNS(*) INTO NAME reason VALUE rows
"""

DUPLICATE_EXPENSES_SQL = """
WITH v AS (SELECT id, amount, category, date, description, monthly, "yearMonth", "user", count(*) AS n
           FROM expense_history GROUP BY ALL)
SELECT id, sum(n) AS rows, count(*) AS versions,
       coalesce(bool_or(monthly) AND bool_or(NOT monthly), false) AS label_conflict
FROM v GROUP BY id HAVING sum(n) >= 2
"""

STAGE_COUNTS_SQL = f"""
WITH u AS ({USABLE_SQL}),
c AS (
  SELECT (SELECT count(*) FROM expense_history) AS history,
         count(*) AS usable, count(*) AS features_training,
         count(*) FILTER (WHERE monthly IS NOT NULL) AS labelled,
         count(*) FILTER (WHERE monthly IS NULL) AS features_inference,
         count(*) FILTER (WHERE monthly IS NULL) AS predictions
  FROM u
)
SELECT stage, rows, rows = 0 AS empty FROM (UNPIVOT c ON COLUMNS(*) INTO NAME stage VALUE rows)
"""
