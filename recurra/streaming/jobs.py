"""Streaming jobs and the runners that drive them to completion over a table."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from recurra.functions import flags
from recurra.operators import changes, linear, merging
from recurra.plans import request_jobs
from recurra.plans.model_jobs import batch_predictions
from recurra.schema import BATCH_REQUEST_SCHEMA, EXPENSE_COLUMNS, PREDICTION_REQUEST_SCHEMA, RESPONSE_SCHEMA
from recurra.session import new_work_dir
from recurra.sources import responses, sinks
from recurra.sources.tables import expense_history, history_records, read_table, table_path
from recurra.sources.versions import HistoryTable

# Keyed state lies on the executors' disks and in the checkpoint, not in their memory.
STATE_STORE = {"spark.sql.streaming.stateStore.providerClass":
               "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
               "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true"}

REQUEST_KEY = request_jobs.REQUEST_KEY + ["online"]


@dataclass
class StreamPaths:
    """Where a streaming job keeps its checkpoint and writes its outputs."""
    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    def output(self, name: str) -> str:
        return f"{self.root}/{name}"


def _write_batch(df: DataFrame, paths: StreamPaths, name: str, batch_id: int, fmt: str = "parquet") -> None:
    # Overwriting the batch's own folder makes a replayed batch idempotent.
    df.write.mode("overwrite").format(fmt).save(f"{paths.output(name)}/batch={batch_id}")


def read_output(spark: SparkSession, paths: StreamPaths, name: str, schema: str) -> DataFrame:
    """All batches written so far to one output (empty when none was written)."""
    try:
        return spark.read.schema(schema).parquet(paths.output(name)).drop("batch")
    except Exception as e:  # no batch folder yet: the stream has produced nothing
        if "PATH_NOT_FOUND" in str(e) or "does not exist" in str(e):
            return spark.createDataFrame([], schema)
        raise


def last_batch(spark: SparkSession, paths: StreamPaths, name: str) -> int:
    """The number of the last micro-batch that wrote an output, -1 if none did."""
    path = spark._jvm.org.apache.hadoop.fs.Path(paths.output(name))
    fs = path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    names = [s.getPath().getName() for s in fs.listStatus(path)] if fs.exists(path) else []
    return max((int(n.removeprefix("batch=")) for n in names if n.startswith("batch=")), default=-1)


def table_stream(spark: SparkSession, source: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream over a parquet table, stored as a folder of part files or as a single file."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = spark._jvm.org.apache.hadoop.fs.Path(source)
    status = path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).getFileStatus(path)
    if status.isDirectory():
        return reader.parquet(source)
    # Streams read folders, so a single file is picked from its folder by name.
    folder, _, name = source.rpartition("/")
    return reader.option("pathGlobFilter", name).parquet(folder)


def _start(stream: DataFrame, process: Callable[[DataFrame, int], None], paths: StreamPaths, available_now: bool) -> StreamingQuery:
    """Starts a query that hands each micro-batch to ``process``; the session's own settings stay as they are."""
    conf = stream.sparkSession.conf
    before = {k: conf.get(k, None) for k in STATE_STORE}
    w = stream.writeStream.foreachBatch(process).outputMode("update").option("checkpointLocation", paths.checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    for k, v in STATE_STORE.items():
        conf.set(k, v)
    try:
        return w.start()  # a query keeps the settings that it was started with
    finally:
        for k, v in before.items():
            conf.unset(k) if v is None else conf.set(k, v)


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception():
        raise query.exception()


# --- API answers -----------------------------------------------------------------------

FLAT_SCHEMA = ("fetch_id BIGINT, position INT, id STRING, amount DOUBLE, category STRING, date STRING, "
               "description STRING, monthly BOOLEAN, year_month INT, user STRING")
QUARANTINE_SCHEMA = "fetch_id BIGINT, reason STRING"


def start_response_ingest(spark: SparkSession, source: str, paths: StreamPaths,
                          max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Flattens API answers arriving as parquet files; quarantines rejected answers."""
    stream = table_stream(spark, source, RESPONSE_SCHEMA, max_files_per_trigger)

    def process(batch: DataFrame, batch_id: int) -> None:
        c = responses.classify(batch).persist()
        try:
            _write_batch(responses.flatten(c).select(*responses.FLAT_COLUMNS), paths, "rows", batch_id)
            _write_batch(responses.quarantine(c), paths, "quarantine", batch_id)
        finally:
            c.unpersist()

    return _start(stream, process, paths, available_now)


def stream_ingest_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Runs the answer stream over the stored answers to completion and returns the rows."""
    paths = StreamPaths(new_work_dir(spark, "stream_ingest_responses"))
    _run(start_response_ingest(spark, table_path(folder, "expense_responses"), paths))
    return read_output(spark, paths, "rows", FLAT_SCHEMA)


def start_history_refresh(spark: SparkSession, source: str, table: HistoryTable, paths: StreamPaths,
                          max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Merges API answers into the history as they arrive; quarantines rejected answers.

    Each micro-batch makes one new version of ``table``. Answers may arrive in any order and twice.
    The version remembers the batch, so that one which is replayed after a stop isn't merged again.
    """
    stream = table_stream(spark, source, RESPONSE_SCHEMA, max_files_per_trigger)

    def process(batch: DataFrame, batch_id: int) -> None:
        c = responses.classify(batch).persist()
        try:
            _write_batch(responses.quarantine(c), paths, "quarantine", batch_id)
            seen = c.agg(F.max("fetched_at").cast("string")).first()[0]
            table.merge(merging.fetched(responses.flatten(c)), paths.root, batch_id, seen)
        finally:
            c.unpersist()

    return _start(stream, process, paths, available_now)


def stream_refresh_history(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Runs the answer stream over the stored answers to completion and returns the history it leaves.

    The history is kept in ``target`` (see ``refresh_history``); jobs that are given that folder see
    each micro-batch's version as soon as it is complete.
    """
    paths = StreamPaths(new_work_dir(spark, "stream_refresh_history"))
    table = HistoryTable(spark, target or paths.root)
    table.replace(merging.latest(history_records(spark, folder)))
    _run(start_history_refresh(spark, table_path(folder, "expense_responses"), table, paths))
    return table.records().select(*EXPENSE_COLUMNS)


# --- single-expense requests ------------------------------------------------------------

RESULT_SCHEMA = "correlationId STRING, id STRING, online BOOLEAN, monthly BOOLEAN"
ANSWER_SCHEMA = "correlationId STRING, expenseId STRING, monthly INT"
REJECTED_SCHEMA = "correlationId STRING, id STRING, reasons ARRAY<STRING>"


def _publish(events: DataFrame, paths: StreamPaths, batch_id: int, sink: sinks.MessageSink | None) -> None:
    """Writes down a batch's events and, if there is a sink, sends them there once.

    A batch that is replayed after its events were sent sends nothing. Only a stop while they are
    being sent makes them go out again.
    """
    _write_batch(events, paths, "events", batch_id)
    if sink and last_batch(events.sparkSession, paths, "sent") < batch_id:
        sink.write(events.sparkSession.read.schema("key STRING, value STRING").parquet(f"{paths.output('events')}/batch={batch_id}"))
        _write_batch(events.limit(0), paths, "sent", batch_id)


def _write_predictions(preds: DataFrame, paths: StreamPaths, batch_id: int, sink: sinks.MessageSink | None = None) -> None:
    """The results of a batch, the answers to online callers and the update events for the rest."""
    preds = preds.persist()
    try:
        _write_batch(preds, paths, "results", batch_id)
        _write_batch(preds.where(F.col("online")).select(
            "correlationId", F.col("id").alias("expenseId"), F.col("monthly").cast("int").alias("monthly")),
            paths, "answers", batch_id)
        _publish(preds.where(~F.col("online")).select(F.col("id").alias("key"), flags.update_message(
            F.col("correlationId"), F.col("id"), F.col("monthly")).alias("value")), paths, batch_id, sink)
    finally:
        preds.unpersist()


def start_request_stream(spark: SparkSession, source: str, history_rows: DataFrame, model,
                         paths: StreamPaths, max_files_per_trigger: int | None = None,
                         available_now: bool = True, sink: sinks.MessageSink | None = None) -> StreamingQuery:
    """Classifies single-expense requests; answers online callers, publishes updates for the rest to ``sink``.

    Requests may arrive in any order and late. Each distinct one is answered once, also when it is
    delivered again days later: the stream's state remembers it by its key, so a micro-batch only
    looks up its own requests, however many were answered before.

    The stored-side aggregates are built once, written, and shared by every
    micro-batch, so a batch costs in proportion to its requests.
    """
    index = request_jobs.stored_index(history_rows).materialised(
        lambda df, name: sinks.materialise(df, name))
    stream = table_stream(spark, source, PREDICTION_REQUEST_SCHEMA, max_files_per_trigger).dropDuplicates(REQUEST_KEY)

    def process(batch: DataFrame, batch_id: int) -> None:
        v = request_jobs.validate(batch).persist()
        try:
            _write_batch(v.where(~F.col("accepted")).select("correlationId", "id", "reasons"),
                         paths, "quarantine", batch_id)
            acc = v.where(F.col("accepted")).select(*REQUEST_KEY)
            scored = request_jobs.score_requests(acc, None, ["correlationId", "id", "online"], index=index)
            _write_predictions(linear.predict(model, scored).select(
                "correlationId", "id", "online", (F.col("occurs_monthly") == 1).alias("monthly")), paths, batch_id, sink)
        finally:
            v.unpersist()

    return _start(stream, process, paths, available_now)


def stream_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Runs the request stream over the stored requests to completion; returns the results."""
    paths = StreamPaths(new_work_dir(spark, "stream_predict"))
    model = linear.fixed_model(read_table(spark, folder, "model_terms"))
    _run(start_request_stream(spark, table_path(folder, "prediction_requests"),
                              expense_history(spark, folder), model, paths))
    return read_output(spark, paths, "results", RESULT_SCHEMA)


# --- requests against the history of their time -------------------------------------------

LIVE_SCHEMA = "correlationId STRING, id STRING, online BOOLEAN, history_rows BIGINT, monthly BOOLEAN"
WAITING_SCHEMA = ", ".join(f"{c} {'DOUBLE' if c == 'amount' else 'BOOLEAN' if c == 'online' else 'STRING'}" for c in REQUEST_KEY) + ", at TIMESTAMP"


def _waiting(spark: SparkSession, paths: StreamPaths, batch_id: int) -> DataFrame:
    """The requests that a micro-batch left unanswered."""
    if batch_id < 0:
        return spark.createDataFrame([], WAITING_SCHEMA)
    return spark.read.schema(WAITING_SCHEMA).parquet(f"{paths.output('waiting')}/batch={batch_id}")


def answer_waiting(waiting: DataFrame, table: HistoryTable, model, paths: StreamPaths, batch_id: int,
                   all_answers_in: bool = False, sink: sinks.MessageSink | None = None) -> None:
    """Answers the requests whose history is complete, and writes the others down for the next batch.

    A request waits until the answers that arrived before it are merged, which is certain once a
    later one is. With ``all_answers_in``, no more answers will come, and none waits.
    """
    version = table.current()
    ready = F.lit(True) if all_answers_in else F.col("at") < F.lit(version.seen).cast("timestamp")
    _write_batch(waiting.where(~F.coalesce(ready, F.lit(False))), paths, "waiting", batch_id)
    _write_predictions(request_jobs.predict_at_arrival(waiting.where(ready), table.timeline(version), model), paths, batch_id, sink)


def start_live_predictions(spark: SparkSession, source: str, table: HistoryTable, model, paths: StreamPaths,
                           max_files_per_trigger: int | None = None, available_now: bool = True,
                           sink: sinks.MessageSink | None = None) -> StreamingQuery:
    """Classifies requests from a stream against the history as it stood when each arrived.

    ``table`` keeps every answer, merged meanwhile by ``start_history_refresh``. Either stream may be
    ahead: a request waits for the answers before it, and answers after it never change its result. The
    stream's state counts deliveries by request, so a redelivery is neither answered nor rejected again.
    """
    # The current time is one for each micro-batch, and the same if the batch is replayed.
    stream = table_stream(spark, source, PREDICTION_REQUEST_SCHEMA, max_files_per_trigger).withColumn("_now", F.current_timestamp())
    deliveries = stream.groupBy(*REQUEST_KEY).agg(F.min("received_at").alias("at"), F.min("_now").alias("_first"), F.max("_now").alias("_last"))

    def process(batch: DataFrame, batch_id: int) -> None:
        v = request_jobs.validate(batch).persist()
        try:
            _write_batch(v.where(~F.col("accepted")).select("correlationId", "id", "reasons"), paths, "quarantine", batch_id)
            fresh = v.where(F.col("accepted")).select(*REQUEST_KEY, "at")
            answer_waiting(_waiting(spark, paths, batch_id - 1).unionByName(fresh), table, model, paths, batch_id, sink=sink)
        finally:
            v.unpersist()

    return _start(deliveries.where("_first = _last").drop("_first", "_last"), process, paths, available_now)


def stream_predict_live(spark: SparkSession, folder: str) -> DataFrame:
    """Runs the answer stream and the request stream to completion; returns the results."""
    answers, requests = (StreamPaths(new_work_dir(spark, f"stream_predict_live_{k}")) for k in ("answers", "requests"))
    model = linear.fixed_model(read_table(spark, folder, "model_terms"))
    table = HistoryTable(spark, answers.root, every_answer=True)
    table.replace(merging.latest(history_records(spark, folder), per_answer=True))
    _run(start_history_refresh(spark, table_path(folder, "expense_responses"), table, answers))
    _run(start_live_predictions(spark, table_path(folder, "prediction_requests"), table, model, requests))
    last = last_batch(spark, requests, "waiting")
    answer_waiting(_waiting(spark, requests, last), table, model, requests, last + 1, all_answers_in=True)
    return read_output(spark, requests, "results", LIVE_SCHEMA)


# --- predictions kept current ----------------------------------------------------------------

CHANGE_SCHEMA = "fetch_id BIGINT, id STRING, monthly BOOLEAN"


def start_prediction_changes(spark: SparkSession, source: str, table: HistoryTable, model, paths: StreamPaths,
                             max_files_per_trigger: int | None = None, available_now: bool = True,
                             sink: sinks.MessageSink | None = None) -> StreamingQuery:
    """Merges API answers into the history and publishes the predictions that each of them changed to ``sink``.

    Answers count one by one in order of arrival; one that the stream delivers after later ones counts
    when it is delivered, and never replaces newer values. The micro-batch is merged as its last step, so
    one that is replayed either finds the history as it was or is done already.
    """
    stream = table_stream(spark, source, RESPONSE_SCHEMA, max_files_per_trigger)

    def process(batch: DataFrame, batch_id: int) -> None:
        before = table.current()
        if before.batches.get(paths.root, -1) >= batch_id:
            return
        c = responses.classify(batch).persist()
        try:
            _write_batch(responses.quarantine(c), paths, "quarantine", batch_id)
            answers = merging.fetched(responses.flatten(c))
            _write_batch(merging.steps(table.records(before), answers), paths, "steps", batch_id)
            versions = spark.read.parquet(f"{paths.output('steps')}/batch={batch_id}")
            _write_batch(changes.prediction_changes(versions, model), paths, "changes", batch_id)
            changed = spark.read.schema(CHANGE_SCHEMA).parquet(f"{paths.output('changes')}/batch={batch_id}")
            _publish(changed.select(F.col("id").alias("key"), flags.update_message(
                F.col("fetch_id").cast("string"), F.col("id"), F.col("monthly")).alias("value")), paths, batch_id, sink)
            table.merge(answers, paths.root, batch_id)
        finally:
            c.unpersist()

    return _start(stream, process, paths, available_now)


def stream_prediction_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Runs the answer stream over the stored answers to completion; returns every change of a prediction."""
    paths = StreamPaths(new_work_dir(spark, "stream_prediction_changes"))
    model = linear.fixed_model(read_table(spark, folder, "model_terms"))
    table = HistoryTable(spark, paths.root)
    table.replace(merging.latest(history_records(spark, folder)))
    _run(start_prediction_changes(spark, table_path(folder, "expense_responses"), table, model, paths))
    return read_output(spark, paths, "changes", CHANGE_SCHEMA)


# --- batch requests -------------------------------------------------------------------------

BACKFILL_SCHEMA = "correlationId STRING, id STRING, monthly BOOLEAN"

# Requests for everyone are replicated over this many slices of the predictions,
# so that no single task joins them with every prediction.
ALL_SLICES = 64


def _is_everyone(user) -> F.Column:
    return user.isNull() | (user == F.lit("all"))


def serve_backfill_requests(requests: DataFrame, predictions: DataFrame, slices: int = ALL_SLICES) -> DataFrame:
    """(correlationId, id, monthly) for every request: its user's predictions, or everyone's.

    A request for one user is an equi-join on the user.  A request for
    everyone needs every prediction; the predictions are cut into ``slices``
    by a hash of their id and each such request is repeated once per slice,
    so the work is spread over ``slices`` tasks and the predictions are
    neither copied nor gathered in one place.
    """
    req = requests.select("correlationId", F.col("user").alias("user_id"))
    one = req.where(~_is_everyone(F.col("user_id"))).join(predictions, "user_id")
    everyone = (req.where(_is_everyone(F.col("user_id")))
                .select("correlationId", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))).alias("_slice")))
    sliced = predictions.withColumn("_slice", F.pmod(F.xxhash64("id"), F.lit(slices)).cast("int"))
    allr = everyone.join(sliced, "_slice")
    cols = ["correlationId", "id", (F.col("occurs_monthly") == 1).alias("monthly")]
    return one.select(*cols).unionByName(allr.select(*cols))


def start_backfill_stream(spark: SparkSession, source: str, predictions: DataFrame, paths: StreamPaths,
                          max_files_per_trigger: int | None = None, available_now: bool = True,
                          sink: sinks.MessageSink | None = None) -> StreamingQuery:
    """Serves batch-prediction requests: each gets the predictions of its user, or of everyone.

    ``predictions`` (id, user_id, occurs_monthly) covers all users and is
    computed once; each micro-batch only joins its requests with it.
    """
    stream = table_stream(spark, source, BATCH_REQUEST_SCHEMA, max_files_per_trigger)

    def process(batch: DataFrame, batch_id: int) -> None:
        # The results are far larger than what they are made of, so they are written once and not held by executors too.
        _write_batch(serve_backfill_requests(batch, predictions), paths, "results", batch_id)
        out = batch.sparkSession.read.schema(BACKFILL_SCHEMA).parquet(f"{paths.output('results')}/batch={batch_id}")
        events = out.select(F.col("id").alias("key"), flags.update_message(
            F.col("correlationId"), F.col("id"), F.col("monthly")).alias("value"))
        _publish(events, paths, batch_id, sink)

    return _start(stream, process, paths, available_now)


def stream_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Runs the batch-request stream over the stored requests to completion; returns the results."""
    paths = StreamPaths(new_work_dir(spark, "stream_backfill"))
    preds = sinks.materialise(batch_predictions(spark, folder, extra=["user_id"])
                              .select("id", "user_id", "occurs_monthly"), "predictions")
    _run(start_backfill_stream(spark, table_path(folder, "batch_requests"), preds, paths))
    return read_output(spark, paths, "results", BACKFILL_SCHEMA)

