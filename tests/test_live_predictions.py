"""Requests are answered from the history of their time, whichever stream is ahead."""

import tempfile

import pytest

from recurra.operators import linear, merging
from recurra.plans import ingest_sql
from recurra.sources.tables import history_records, read_table
from recurra.sources.versions import HistoryTable
from recurra.streaming import jobs
from tests.conftest import assert_same_rows, folder, spark_rows
from tests.test_streaming import _add_files, _split_into_files

# Rows of the request's user that counted when it arrived, from four months before its own month on.
ROWS_SEEN_SQL = f"""
WITH v AS MATERIALIZED (SELECT *, try_strptime(date, '%Y%m%d') AS d FROM ({ingest_sql.EXPENSE_VERSIONS_SQL}) x WHERE "yearMonth" IS NOT NULL),
r AS (
  SELECT "correlationId", id, "user", online, min(received_at) AS at, try_strptime(any_value(date), '%Y%m%d') AS d
  FROM prediction_requests
  WHERE id IS NOT NULL AND "user" IS NOT NULL AND category IS NOT NULL AND amount IS NOT NULL AND NOT isnan(amount)
    AND description IS NOT NULL AND regexp_full_match(date, '[0-9]{{8}}') AND try_strptime(date, '%Y%m%d') IS NOT NULL
  GROUP BY "correlationId", id, "user", category, amount, description, date, online
)
SELECT "correlationId", id, online, (
  SELECT count(*) FROM v WHERE v."user" = r."user" AND v.d >= date_trunc('month', r.d) - INTERVAL 4 MONTH
    AND (v.valid_from IS NULL OR v.valid_from <= r.at) AND (v.valid_to IS NULL OR v.valid_to > r.at)) AS history_rows
FROM r
"""


def test_results_do_not_depend_on_which_stream_is_ahead(spark):
    f = folder("sf0.001")
    asked, requests = _split_into_files(f"{f}/prediction_requests.parquet", "received_at", 3)
    fetched, answers = _split_into_files(f"{f}/expense_responses.parquet", "fetched_at", 2)
    paths = [jobs.StreamPaths(tempfile.mkdtemp(prefix="stream-out-", dir="/tmp")) for _ in range(2)]
    model = linear.fixed_model(read_table(spark, f, "model_terms"))
    table = HistoryTable(spark, paths[0].root, every_answer=True)
    table.replace(merging.latest(history_records(spark, f), per_answer=True))

    def ask(files, start):
        _add_files(asked, files, start)
        jobs._run(jobs.start_live_predictions(spark, asked, table, model, paths[1]))
        return jobs.read_output(spark, paths[1], "results", jobs.LIVE_SCHEMA).count()

    def answer(files, start):
        _add_files(fetched, files, start)
        jobs._run(jobs.start_history_refresh(spark, fetched, table, paths[0]))

    assert ask(requests[:1], 0) == 0  # no answer has come yet, so all requests wait
    answer(answers[:1], 0)
    assert ask([requests[1], requests[0]], 1) > 0  # the first ones are delivered again
    answer(answers[1:], 1)
    ask(requests[2:], 3)
    last = jobs.last_batch(spark, paths[1], "waiting")
    jobs.answer_waiting(jobs._waiting(spark, paths[1], last), table, model, paths[1], last + 1, all_answers_in=True)
    got = jobs.read_output(spark, paths[1], "results", jobs.LIVE_SCHEMA)
    assert_same_rows(spark_rows(got), spark_rows(jobs.stream_predict_live(spark, f)))
    told = [jobs.read_output(spark, paths[1], name, schema).count() for name, schema in (
        ("answers", jobs.ANSWER_SCHEMA), ("events", "key STRING, value STRING"))]
    assert sum(told) == got.count()
