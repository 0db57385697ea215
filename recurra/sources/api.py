"""Fetching expenses from the expenses API, one call per (user, start date), spread over executors.

The service answers ``GET expenses?user=U&dateGte=D`` with a JSON body
holding an ``expenses`` array.  How to call it (address, credentials,
retries) belongs to the caller, who passes a ``fetch(user, date_gte)``
function returning ``(status, body)``.  Calls run inside tasks with
``mapInPandas``: the requests table is split across executors, each task
calls the API for its own rows, and the answers come back in the schema of
the stored answer table, so ``responses.classify`` and ``responses.flatten``
turn them into expense rows exactly as for stored answers.

``expenses_api`` offers the same calls as a data source for ``spark.read``.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, Filter, In, InputPartition

from recurra.operators import history
from recurra.schema import HISTORY_START, RESPONSE_SCHEMA
from recurra.sources import responses, sinks

Fetch = Callable[[str, str], tuple[int, str]]

_ANSWER_SCHEMA = "user STRING, date_gte STRING, fetched_at TIMESTAMP, status INT, body STRING"


def fetch_answers(requests: DataFrame, fetch: Fetch, partitions: int | None = None) -> DataFrame:
    """One answer per request row (``user``, optional ``date_gte``), in the stored answer schema.

    ``partitions`` sets how many tasks share the calls (by default the
    requests' own partitioning).  ``fetch_id`` is a hash of the user, start
    date and arrival time.
    """
    cols = requests.columns
    req = requests.select(
        F.col("user"),
        (F.coalesce(F.col("date_gte"), F.lit(HISTORY_START)) if "date_gte" in cols
         else F.lit(HISTORY_START)).alias("date_gte"))
    if partitions:
        req = req.repartition(partitions)

    def call(batches: Iterator) -> Iterator:
        import pandas as pd
        for pdf in batches:
            stamps, statuses, bodies = [], [], []
            for user, date_gte in zip(pdf["user"], pdf["date_gte"]):
                status, body = fetch(user, date_gte)
                stamps.append(pd.Timestamp.now(tz="UTC").tz_localize(None))
                statuses.append(status)
                bodies.append(body)
            yield pd.DataFrame({"user": pdf["user"], "date_gte": pdf["date_gte"],
                                "fetched_at": pd.Series(stamps, dtype="datetime64[us]"),
                                "status": pd.Series(statuses, dtype="Int32"), "body": bodies})

    answers = req.mapInPandas(call, _ANSWER_SCHEMA)
    fid = F.xxhash64("user", "date_gte", "fetched_at")
    return answers.select(*[fid.alias("fetch_id") if f.name == "fetch_id" else F.col(f.name)
                            for f in RESPONSE_SCHEMA.fields])


def download(requests: DataFrame, fetch: Fetch, partitions: int | None = None) -> DataFrame:
    """Expense rows of every request's answer, typed like the stored history.

    The raw answers are written once under the work folder and read back, so
    the API is called once per request even when later stages are recomputed.
    Answers without a usable expense array give no rows (``responses.quarantine``
    lists them); an answer's elements keep their own fields, and the stored
    ``yearMonth`` is recomputed from the date.
    """
    answers = sinks.materialise(fetch_answers(requests, fetch, partitions), "api_answers")
    c = responses.classify(answers)
    flat = responses.flatten(c)
    return history.typed_history(flat.select(
        "id", "amount", "category", "date", "description", "monthly",
        F.col("year_month").alias("yearMonth"), "user"))


@dataclass
class UserPartition(InputPartition):
    """The call for one user, made by one task."""
    user: str


class _AnswerReader(DataSourceReader):
    def __init__(self, fetch: Fetch, users: list[str], date_gte: str):
        self.fetch, self.users, self.date_gte = fetch, users, date_gte

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        """Turns filters on user and date_gte into what the API is asked for."""
        for f in filters:
            if isinstance(f, EqualTo) and f.attribute == ("date_gte",):
                self.date_gte = f.value
            elif isinstance(f, (EqualTo, In)) and f.attribute == ("user",):
                named = [f.value] if isinstance(f, EqualTo) else list(f.value)
                self.users = [u for u in named if self.users == ["all"] or u in self.users]
            else:
                yield f

    def partitions(self) -> list[UserPartition]:
        return [UserPartition(u) for u in dict.fromkeys(self.users)]

    def read(self, partition: UserPartition) -> Iterator[tuple]:
        if partition is None:  # no user is left to ask for
            return
        status, body = self.fetch(partition.user, self.date_gte)
        now = dt.datetime.now(dt.timezone.utc)
        name = json.dumps([partition.user, self.date_gte, now.isoformat()])
        fetch_id = int.from_bytes(hashlib.sha256(name.encode()).digest()[:8], signed=True)
        yield fetch_id, partition.user, self.date_gte, now, status, body


def expenses_api(fetch: Fetch, name: str = "expenses_api") -> type[DataSource]:
    """A data source of API answers, in the schema of the stored answers, with a task for each user.

    Register it once and read it like any other::

        spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
        spark.dataSource.register(expenses_api(fetch))
        spark.read.format("expenses_api").option("users", '["ann", "bob"]').load()

    Option ``users`` is a JSON list (by default one call for everyone), ``dateGte`` the start date.
    Filters on ``user`` and ``date_gte`` narrow the calls down, for which Spark needs the setting above. Each evaluation calls the API again, so write the answers before using them twice.
    """

    class ExpensesApi(DataSource):
        @classmethod
        def name(cls) -> str:
            return name

        def schema(self):
            return RESPONSE_SCHEMA

        def reader(self, schema) -> DataSourceReader:
            return _AnswerReader(fetch, json.loads(self.options.get("users", '["all"]')), self.options.get("dateGte", HISTORY_START))

    return ExpensesApi
