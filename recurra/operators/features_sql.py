"""DuckDB SQL stating the results of the history and feature queries.

These texts state the results by brute force (every target against every row
of its earlier months, correlated EXISTS for sesm) so that the Spark plans,
which avoid pairing rows, can be checked against an independent formulation.
They read a view named ``expense_history``.
"""

from __future__ import annotations

from recurra.schema import FEATURE_NAMES, LAG_FLAGS, LAGS

# Conformed rows: valid yyyyMMdd dates only, NaN amounts as null, tokens as the
# sorted distinct words of the lower-cased description after '.' became a space.
_CONFORMED_TEMPLATE = r"""
SELECT
  id,
  "user" AS user_id,
  CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount,
  category,
  CAST(try_strptime(date, '%Y%m%d') AS DATE) AS date,
  CAST(day(try_strptime(date, '%Y%m%d')) AS INTEGER) AS day,
  CAST(year(try_strptime(date, '%Y%m%d')) * 100 + month(try_strptime(date, '%Y%m%d')) AS INTEGER) AS year_month,
  CAST(year(try_strptime(date, '%Y%m%d')) * 12 + month(try_strptime(date, '%Y%m%d')) - 1 AS INTEGER) AS month_idx,
  description,
  list_sort(list_distinct(regexp_extract_all(lower(replace(coalesce(description, ''), '.', ' ')),
                                             '[\p{L}\p{N}_]{2,}'))) AS tokens,
  monthly{raw}
FROM expense_history
WHERE regexp_full_match(date, '[0-9]{8}') AND try_strptime(date, '%Y%m%d') IS NOT NULL
"""

CONFORMED_HISTORY_SQL = _CONFORMED_TEMPLATE.replace("{raw}", "")

# The stored row as one struct, for writing results back onto the history.
_RAW_ROW = (""",
  {'id': id, 'amount': amount, 'category': category, 'date': date, 'description': description,
   'monthly': monthly, 'yearMonth': "yearMonth", 'user': "user"} AS raw_row""")

# Usable rows (dated 2010-01-01 or later), each numbered so repeats stay distinct.
USABLE_ROWS_SQL = f"""
SELECT *, row_number() OVER () AS rid
FROM ({_CONFORMED_TEMPLATE.replace("{raw}", _RAW_ROW)}) c
WHERE date >= DATE '2010-01-01'
"""


def _lag_statistics_sql(target_filter: str) -> str:
    return f"""
WITH u AS ({USABLE_ROWS_SQL}),
t AS (SELECT * FROM u WHERE {target_filter}),
lags AS (SELECT * FROM (VALUES (1), (2), (3), (4)) v(lag)),
pairs AS (
  SELECT t.rid, lags.lag, m.day AS peer_day, len(list_intersect(t.tokens, m.tokens)) AS shared
  FROM t, lags, u m
  WHERE m.user_id = t.user_id AND m.category = t.category AND m.amount = t.amount
    AND m.month_idx = t.month_idx - lags.lag
),
st AS (
  SELECT t.rid, lags.lag, t.day,
         count(p.rid) AS n,
         count(p.rid) FILTER (WHERE p.shared > 0) AS s,
         min(p.peer_day) AS min_day, max(p.peer_day) AS max_day,
         coalesce(bool_or(p.peer_day = t.day), false) AS same_day
  FROM t CROSS JOIN lags LEFT JOIN pairs p ON p.rid = t.rid AND p.lag = lags.lag
  GROUP BY t.rid, lags.lag, t.day
),
fl AS (
  SELECT rid, lag,
    CAST(n = 1 AND s = 1 AS INTEGER) AS sacsw1,
    CAST(s = 2 AS INTEGER) AS sacsw2,
    CAST(s >= 3 AS INTEGER) AS sacsw3m,
    CAST(n = 1 AND s = 0 AS INTEGER) AS sac1,
    CAST(n >= 2 AND s = 0 AS INTEGER) AS sac2m,
    CAST(same_day AS INTEGER) AS sacd,
    CAST(NOT same_day AND n > 0 AND min_day <= day + 3 AND max_day >= day - 3 AS INTEGER) AS sacd3
  FROM st
)"""


def _features_sql(training: bool) -> str:
    target_filter = "TRUE" if training else "monthly IS NULL"
    pivot = ",\n  ".join(
        f"max(CASE WHEN fl.lag = {k} THEN fl.{f} END) AS {f}_m{k}"
        for k in range(1, LAGS + 1) for f in LAG_FLAGS)
    cats = ",\n  ".join(
        f"CAST(coalesce(t.category = '{n[len('category_'):]}', false) AS INTEGER) AS {n}"
        for n in FEATURE_NAMES if n.startswith("category_"))
    label = ",\n  t.monthly" if training else ""
    return _lag_statistics_sql(target_filter) + f"""
SELECT
  t.id,
  {pivot},
  CAST(EXISTS (
    SELECT 1 FROM t p
    WHERE p.rid <> t.rid AND p.user_id = t.user_id AND p.category = t.category
      AND p.amount = t.amount AND p.month_idx = t.month_idx
      AND len(list_intersect(p.tokens, t.tokens)) > 0) AS INTEGER) AS sesm,
  {cats}{label}
FROM t JOIN fl ON fl.rid = t.rid
GROUP BY t.rid, t.id, t.category, t.monthly, t.user_id, t.amount, t.month_idx, t.tokens
"""


# The 35 features of every usable row, with its label.
FEATURES_TRAINING_SQL = _features_sql(training=True)

# The 35 features of every unlabelled usable row; sesm only among unlabelled rows.
FEATURES_INFERENCE_SQL = _features_sql(training=False)


def _features_with(training: bool, extra: list[str]) -> str:
    """The feature SQL carrying extra target columns (for per-category or per-user reports)."""
    sql = _features_sql(training)
    cols = "".join(f",\n  t.{c}" for c in extra)
    sql = sql.replace("\nFROM t JOIN fl ON fl.rid = t.rid", f"{cols}\nFROM t JOIN fl ON fl.rid = t.rid")
    return sql.replace("t.month_idx, t.tokens\n", "t.month_idx, t.tokens" + cols.replace("\n ", "") + "\n")


_LAGGED_PAIRS = f"""
WITH u AS ({USABLE_ROWS_SQL}),
lags AS (SELECT * FROM (VALUES (1), (2), (3), (4)) v(lag))
SELECT t.rid, t.id, lags.lag, m.id AS peer_id, m.date AS peer_date,
       CAST(len(list_intersect(t.tokens, m.tokens)) AS INTEGER) AS shared, m.day AS peer_day
FROM u t, lags, u m
WHERE m.user_id = t.user_id AND m.category = t.category AND m.amount = t.amount
  AND m.month_idx = t.month_idx - lags.lag
"""

# Every (target, lag, earlier matching row) with the shared word count and the peer's day.
LAG_MATCHES_SQL = f"SELECT id, CAST(lag AS INTEGER) AS lag, peer_id, shared, peer_day FROM ({_LAGGED_PAIRS}) p"

# Ordered pairs of different usable rows with the same key and month sharing a word.
SAME_MONTH_PEERS_SQL = f"""
WITH u AS ({USABLE_ROWS_SQL})
SELECT t.id, p.id AS peer_id, CAST(len(list_intersect(t.tokens, p.tokens)) AS INTEGER) AS shared
FROM u t, u p
WHERE t.rid <> p.rid AND p.user_id = t.user_id AND p.category = t.category AND p.amount = t.amount
  AND p.year_month = t.year_month AND len(list_intersect(t.tokens, p.tokens)) > 0
"""

# Per target row and lag: n, s, day span and same-day flag.
MATCH_COUNTS_SQL = _lag_statistics_sql("TRUE") + """
SELECT t.id, CAST(st.lag AS INTEGER) AS lag, st.n, st.s, st.min_day, st.max_day, st.same_day
FROM st JOIN t ON t.rid = st.rid
"""

# Per target row and lag with matches: the peer sharing most words (earliest date, smallest id).
BEST_MATCH_SQL = f"""
SELECT id, CAST(lag AS INTEGER) AS lag,
       arg_min(peer_id, (-shared, peer_date, peer_id)) AS best_peer_id, max(shared) AS shared
FROM ({_LAGGED_PAIRS}) p
GROUP BY rid, id, lag
"""

QUIRK_COUNTS_SQL = _lag_statistics_sql("TRUE") + """,
near AS (
  SELECT t.rid, lags.lag, coalesce(bool_or(abs(p.peer_day - t.day) <= 3), false) AS near_day
  FROM t CROSS JOIN lags LEFT JOIN pairs p ON p.rid = t.rid AND p.lag = lags.lag
  GROUP BY ALL
)
SELECT
  count(*) FILTER (WHERE st.n >= 2 AND st.s = 1) AS q1_pairs,
  count(*) FILTER (WHERE fl.sacd3 = 1 AND NOT near.near_day) AS q2_pairs,
  count(*) FILTER (WHERE fl.sacd = 0 AND near.near_day AND fl.sacd3 = 0) AS q2_missed
FROM st JOIN fl USING (rid, lag) JOIN near USING (rid, lag)
"""

FEATURE_TOTALS_SQL = f"""
WITH tr AS (UNPIVOT (SELECT {", ".join(f"sum({n}) AS {n}" for n in FEATURE_NAMES)}
                     FROM ({FEATURES_TRAINING_SQL}) f) ON COLUMNS(*) INTO NAME feature VALUE training),
inf AS (UNPIVOT (SELECT {", ".join(f"coalesce(sum({n}), 0) AS {n}" for n in FEATURE_NAMES)}
                 FROM ({FEATURES_INFERENCE_SQL}) f) ON COLUMNS(*) INTO NAME feature VALUE inference)
SELECT feature, CAST(training AS BIGINT) AS training, CAST(inference AS BIGINT) AS inference
FROM tr JOIN inf USING (feature)
ORDER BY list_position({[n for n in FEATURE_NAMES]}, feature)
"""

FEATURE_PATTERNS_SQL = f"""
SELECT concat({", ".join(f"CAST({n} AS VARCHAR)" for n in FEATURE_NAMES)}) AS pattern,
       count(*) AS rows, CAST(count(*) FILTER (WHERE monthly) AS BIGINT) AS positives
FROM ({FEATURES_TRAINING_SQL}) f WHERE monthly IS NOT NULL GROUP BY pattern
"""
