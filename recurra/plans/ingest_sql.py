"""DuckDB SQL stating the results of the API-answer and upsert queries, using DuckDB's JSON functions."""

from __future__ import annotations

from recurra.operators.model_sql import PREDICT_BATCH_SQL

_OUTCOME = """
CASE WHEN status IS NULL OR status <> 200 THEN 'error_status'
     WHEN NOT coalesce(json_valid(body), false) THEN 'malformed'
     WHEN coalesce(json_type(body, '$.expenses'), '') <> 'ARRAY' THEN 'no_array'
     WHEN json_array_length(body, '$.expenses') = 0 THEN 'empty'
     ELSE 'accepted' END"""

_CLASSIFIED = f"SELECT *, {_OUTCOME} AS outcome FROM expense_responses"

_ELEMENTS = f"""
WITH a AS (SELECT * FROM ({_CLASSIFIED}) c WHERE outcome = 'accepted'),
e AS (
  SELECT fetch_id, fetched_at, pos, json_extract(body, '$.expenses[' || pos || ']') AS e
  FROM a, LATERAL (SELECT unnest(range(CAST(json_array_length(body, '$.expenses') AS BIGINT))) AS pos)
)
SELECT fetch_id, fetched_at, CAST(pos AS INTEGER) AS position,
  json_extract_string(e, '$.id') AS id,
  CASE WHEN json_type(e, '$.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN CAST(json_extract(e, '$.amount') AS DOUBLE)
       WHEN json_type(e, '$.amount') = 'VARCHAR'
            AND regexp_full_match(json_extract_string(e, '$.amount'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
         THEN CAST(json_extract_string(e, '$.amount') AS DOUBLE) END AS amount,
  json_extract_string(e, '$.category') AS category,
  json_extract_string(e, '$.date') AS date,
  json_extract_string(e, '$.description') AS description,
  CASE WHEN json_type(e, '$.monthly') = 'BOOLEAN' THEN CAST(json_extract(e, '$.monthly') AS BOOLEAN) END AS monthly,
  CASE WHEN regexp_full_match(json_extract_string(e, '$.date'), '[0-9]{{8}}')
        AND try_strptime(json_extract_string(e, '$.date'), '%Y%m%d') IS NOT NULL
       THEN CAST(substr(json_extract_string(e, '$.date'), 1, 6) AS INTEGER) END AS year_month,
  json_extract_string(e, '$.user') AS "user"
FROM e
"""

INGEST_RESPONSES_SQL = f"""
SELECT fetch_id, position, id, amount, category, date, description, monthly, year_month, "user"
FROM ({_ELEMENTS}) x
"""

RESPONSE_QUALITY_REPORT_SQL = f"""
WITH c AS ({_CLASSIFIED}),
o AS (SELECT * FROM (VALUES ('error_status'), ('malformed'), ('no_array'), ('empty'), ('accepted')) v(outcome))
SELECT o.outcome, count(c.fetch_id) AS answers,
       CAST(coalesce(sum(CASE WHEN c.outcome IN ('empty', 'accepted')
                              THEN json_array_length(c.body, '$.expenses') END), 0) AS BIGINT) AS expenses
FROM o LEFT JOIN c ON c.outcome = o.outcome
GROUP BY o.outcome
"""

REFRESH_HISTORY_SQL = f"""
WITH f AS (SELECT * FROM ({_ELEMENTS}) x WHERE id IS NOT NULL),
cand AS (
  SELECT id, 1 AS src, fetched_at, fetch_id, position, NULL::BOOLEAN AS labelled,
         CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount, category, date, description, monthly, "user"
  FROM f
  UNION ALL
  SELECT id, 0, NULL, NULL, NULL, monthly IS NOT NULL,
         CASE WHEN isnan(amount) THEN NULL ELSE amount END, category, date, description, monthly, "user"
  FROM expense_history
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY src DESC, fetched_at DESC NULLS LAST,
      fetch_id DESC NULLS LAST, position DESC NULLS LAST, labelled DESC NULLS LAST,
      description DESC NULLS LAST, amount DESC NULLS LAST, category DESC NULLS LAST,
      date DESC NULLS LAST, "user" DESC NULLS LAST, monthly DESC NULLS LAST) AS rn
  FROM cand
)
SELECT id, amount, category, date, description, monthly,
       CASE WHEN regexp_full_match(date, '[0-9]{{8}}') AND try_strptime(date, '%Y%m%d') IS NOT NULL
            THEN CAST(substr(date, 1, 6) AS INTEGER) END AS "yearMonth",
       "user"
FROM ranked WHERE rn = 1
"""

#: Batch prediction over the merged history in place of the stored one.
REFRESH_THEN_PREDICT_SQL = f"""
WITH expense_history AS MATERIALIZED ({REFRESH_HISTORY_SQL})
SELECT * FROM ({PREDICT_BATCH_SQL}) p
"""

EXPENSE_VERSIONS_SQL = f"""
WITH cand AS (
  SELECT id, fetched_at, fetch_id, position, amount, category, date, description, monthly, "user" FROM ({_ELEMENTS}) x
  UNION ALL
  SELECT id, NULL, NULL, NULL, amount, category, date, description, monthly, "user" FROM expense_history
),
r AS (
  SELECT id, fetched_at, category, date, description, monthly, "user",
         CASE WHEN isnan(amount) THEN NULL ELSE amount END AS a,
         row_number() OVER (PARTITION BY id, fetched_at ORDER BY fetch_id DESC NULLS LAST, position DESC NULLS LAST,
           monthly IS NOT NULL DESC, description DESC NULLS LAST, CASE WHEN isnan(amount) THEN NULL ELSE amount END DESC NULLS LAST,
           category DESC NULLS LAST, date DESC NULLS LAST, "user" DESC NULLS LAST, monthly DESC NULLS LAST) AS rn
  FROM cand WHERE id IS NOT NULL
),
n AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at NULLS FIRST) AS k FROM r WHERE rn = 1),
changed AS (
  SELECT n.* FROM n LEFT JOIN n b ON b.id = n.id AND b.k = n.k - 1
  WHERE b.id IS NULL OR (b.a, b.category, b.date, b.description, b.monthly, b."user")
        IS DISTINCT FROM (n.a, n.category, n.date, n.description, n.monthly, n."user")
)
SELECT id, a AS amount, category, date, description, monthly,
       CASE WHEN regexp_full_match(date, '[0-9]{{8}}') AND try_strptime(date, '%Y%m%d') IS NOT NULL
            THEN CAST(substr(date, 1, 6) AS INTEGER) END AS "yearMonth",
       "user", CAST(row_number() OVER w AS INTEGER) AS version, fetched_at AS valid_from, lead(fetched_at) OVER w AS valid_to
FROM changed WINDOW w AS (PARTITION BY id ORDER BY k)
"""
