"""Changes of predictions equal those found by predicting the whole history anew after each answer."""

import functools
import tempfile

import pytest

from recurra.operators import linear, merging
from recurra.plans import ingest_sql
from recurra.sources.tables import history_records, read_table
from recurra.sources.versions import HistoryTable
from recurra.streaming import jobs
from tests.conftest import assert_same_rows, duck, folder, spark_rows
from tests.test_streaming import _add_files, _split_into_files


@functools.cache
def anew(scale):
    """(changes, confusion counts by month) from the SQL of whole histories, one answer after the other."""
    con = duck(folder(scale))
    con.execute("CREATE TABLE all_answers AS SELECT * FROM expense_responses")
    con.execute("CREATE TABLE answers_so_far AS SELECT * FROM all_answers LIMIT 0")
    con.execute("CREATE OR REPLACE VIEW expense_responses AS SELECT * FROM answers_so_far")

    def state():
        predictions = dict(con.sql(f"SELECT id, occurs_monthly FROM ({ingest_sql.REFRESH_THEN_PREDICT_SQL}) p").fetchall())
        labels = dict(con.sql(f"SELECT id, monthly FROM ({ingest_sql.REFRESH_HISTORY_SQL}) h WHERE monthly IS NOT NULL").fetchall())
        return predictions, labels

    changes, months = [], {}
    old, _ = state()
    for fetch_id, month in con.sql("SELECT fetch_id, strftime(fetched_at, '%Y%m')::int FROM all_answers ORDER BY fetched_at, fetch_id").fetchall():
        con.execute("INSERT INTO answers_so_far SELECT * FROM all_answers WHERE fetch_id = ?", [fetch_id])
        new, labels = state()
        changes += [(fetch_id, i, p == 1) for i, p in new.items() if old.get(i) != p]
        for i in old.keys() & labels.keys():
            counts = months.setdefault(month, [0, 0, 0, 0])
            counts[(0 if labels[i] else 1) if old[i] else (2 if labels[i] else 3)] += 1
        old = new
    return changes, [(m, *c) for m, c in months.items()]


def test_each_change_is_reported_once(spark):
    changes, _ = anew("sf0.001")
    assert len(changes) > 20
    assert_same_rows(spark_rows(jobs.stream_prediction_changes(spark, folder("sf0.001"))), changes)


def test_micro_batches_and_replays_change_nothing(spark):
    f = folder("sf0.001")
    source, files = _split_into_files(f"{f}/expense_responses.parquet", "fetched_at", 3)
    paths = jobs.StreamPaths(tempfile.mkdtemp(prefix="stream-out-", dir="/tmp"))
    model = linear.fixed_model(read_table(spark, f, "model_terms"))
    table = HistoryTable(spark, paths.root)
    table.replace(merging.latest(history_records(spark, f)))
    for i, file in enumerate(files):
        _add_files(source, [file], i)
        jobs._run(jobs.start_prediction_changes(spark, source, table, model, paths))
    changes, _ = anew("sf0.001")
    assert_same_rows(spark_rows(jobs.read_output(spark, paths, "changes", jobs.CHANGE_SCHEMA)), changes)
    assert jobs.read_output(spark, paths, "events", "key STRING, value STRING").count() == len(changes)
    # The last answers once more: a batch that was merged leaves its output as it is.
    merged = table.current()
    _add_files(source, [files[-1]], len(files))
    jobs._run(jobs.start_prediction_changes(spark, source, table, model, paths))
    assert table.current().number == merged.number + 1
    assert jobs.read_output(spark, paths, "changes", jobs.CHANGE_SCHEMA).count() == len(changes)


@pytest.mark.parametrize("job", [jobs.stream_prediction_changes])
def test_odd_tables(spark, job):
    assert job(spark, folder("odd")).count() > 0
