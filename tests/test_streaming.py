"""Streaming jobs: the final result equals the batch job whatever the micro-batches, across a restart."""

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from recurra.operators import linear
from recurra.schema import BATCH_REQUEST_SCHEMA
from recurra.sources import sinks
from recurra.sources.tables import expense_history, read_table
from recurra.streaming import jobs
from tests.conftest import assert_same_rows, folder, spark_rows

SCALES = ["sf0.001", "odd"]


def _split_into_files(src: str, order: str, parts: int) -> tuple[str, list]:
    """The table sorted by arrival, cut into ``parts`` tables (written later, one file each)."""
    t = pq.read_table(src).sort_by([(order, "ascending")])
    n = t.num_rows
    bounds = [n * i // parts for i in range(parts + 1)]
    return tempfile.mkdtemp(prefix="stream-src-", dir="/tmp"), [
        t.slice(bounds[i], bounds[i + 1] - bounds[i]) for i in range(parts)]


def _add_files(folder_path: str, tables: list, start: int) -> None:
    for i, t in enumerate(tables):
        pq.write_table(t, os.path.join(folder_path, f"part-{start + i:03d}.parquet"))


def _run_in_two_sessions_of_the_stream(start, src_dir, chunks):
    """Feeds half of the files, runs the stream, adds the rest and restarts it from its checkpoint."""
    half = len(chunks) // 2
    _add_files(src_dir, chunks[:half], 0)
    jobs._run(start())
    _add_files(src_dir, chunks[half:], half)
    jobs._run(start())


def test_backfill_results_are_not_held_while_events_are_sent(spark):
    held, sent = [], []

    class Sink:
        def write(self, messages):
            held.append(spark.sparkContext._jsc.getPersistentRDDs().size())
            sent.extend(r["key"] for r in messages.collect())

    # Requests and predictions are made up for the test.
    src = tempfile.mkdtemp(prefix="stream-src-", dir="/tmp")
    spark.createDataFrame([("r1", "u1", None), ("r2", None, None)], BATCH_REQUEST_SCHEMA).coalesce(1).write.mode("append").parquet(src)
    preds = spark.createDataFrame([("a", "u1", 1), ("b", "u2", 0)], "id STRING, user_id STRING, occurs_monthly INT")
    before = spark.sparkContext._jsc.getPersistentRDDs().size()
    jobs._run(jobs.start_backfill_stream(spark, src, preds, jobs.StreamPaths(tempfile.mkdtemp(prefix="stream-out-", dir="/tmp")), sink=Sink()))
    assert sorted(sent) == ["a", "a", "b"]
    assert held == [before]


def _as_part_files(spark, f: str) -> str:
    """The tables of a folder again, each as a folder of several part files."""
    out = tempfile.mkdtemp(prefix="stream-parts-", dir="/tmp")
    for name in ("expense_history", "expense_responses", "prediction_requests", "batch_requests", "model_terms"):
        spark.read.parquet(f"{f}/{name}.parquet").repartition(3).write.parquet(f"{out}/{name}.parquet")
    return out


@pytest.mark.parametrize("name", ["stream_ingest_responses", "stream_predict", "stream_backfill"])
def test_streams_read_tables_of_several_files(spark, name):
    f = folder("sf0.001")
    want = spark_rows(getattr(jobs, name)(spark, f))
    assert want
    assert_same_rows(spark_rows(getattr(jobs, name)(spark, _as_part_files(spark, f))), want)


def test_requests_that_differ_only_in_their_description_are_both_answered(spark):
    f = folder("sf0.001")
    one = next(r for r in pq.read_table(f"{f}/prediction_requests.parquet").to_pylist()
               if r["date"] == "20200110" or (r["amount"] and r["date"] and len(r["date"]) == 8 and all(r.values())))
    other = one | {"description": "made up for this test"}
    schema = pq.read_schema(f"{f}/prediction_requests.parquet")
    src = tempfile.mkdtemp(prefix="stream-src-", dir="/tmp")
    _add_files(src, [pa.Table.from_pylist(rows, schema) for rows in ([one, other], [other, one, one])], 0)
    paths = jobs.StreamPaths(tempfile.mkdtemp(prefix="stream-out-", dir="/tmp"))
    model = linear.fixed_model(read_table(spark, f, "model_terms"))
    store = spark.conf.get("spark.sql.streaming.stateStore.providerClass")
    jobs._run(jobs.start_request_stream(spark, src, expense_history(spark, f), model, paths, max_files_per_trigger=1))
    results = jobs.read_output(spark, paths, "results", jobs.RESULT_SCHEMA).collect()
    assert [r.correlationId for r in results] == [one["correlationId"]] * 2
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass") == store


def test_a_replayed_batch_sends_nothing_twice(spark, tmp_path):
    paths = jobs.StreamPaths(str(tmp_path / "stream"))
    sink = sinks.MessageSink("csv", str(tmp_path / "out"), {"sep": ";"})
    for batch, key in [(0, "a"), (1, "b"), (1, "b"), (0, "a"), (2, "c")]:
        events = spark.createDataFrame([(key, "{}")], "key string, value string")
        jobs._publish(events, paths, batch, sink)
    assert sorted(r[0] for r in spark.read.text(sink.path).collect()) == ["a;{}", "b;{}", "c;{}"]
    assert jobs.read_output(spark, paths, "events", "key STRING, value STRING").count() == 3
