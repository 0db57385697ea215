"""Versions of the history: readers see whole ones, and merging is free of order. Expenses are made up."""

import os
import random

import pytest

from recurra.operators import merging
from recurra.sources import versions
from recurra.sources.versions import HistoryTable, VersionConflict
from tests.conftest import assert_same_rows, spark_rows

SCHEMA = ("id string, amount double, category string, date string, description string, monthly boolean, yearMonth int, "
          "user string, fetched_at timestamp, fetch_id long, position int")


def records(spark, seed, n, fetched=True):
    import datetime as dt
    r = random.Random(seed)
    start = dt.datetime(2024, 1, 1)
    return spark.createDataFrame([
        (f"e{r.randrange(12)}", r.choice([1.0, 2.0, None, float("nan")]), "FOOD", r.choice(["20240105", "2024", None]), r.choice(["a", "b", None]),
         r.choice([True, False, None]), None, "u", *((start + dt.timedelta(hours=r.randrange(5)), r.randrange(3), i) if fetched else (None, None, None)))
        for i in range(n)], SCHEMA)


def test_any_grouping_and_order_of_changes_gives_the_same_history(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versions, "MOST_CHANGES", 2)
    monkeypatch.setattr(versions, "KEPT_VERSIONS", 1)
    stored, changes = records(spark, 0, 20, fetched=False), [records(spark, s, 6) for s in range(1, 8)]
    whole = stored
    for c in changes:
        whole = whole.union(c)
    want = spark_rows(merging.latest(whole))
    assert len(want) == len({r[0] for r in want})
    for order in range(2):
        table = HistoryTable(spark, f"{tmp_path}/{order}")
        table.replace(stored)
        for c in random.Random(order).sample(changes * 2, 14):
            table.merge(c)
            rows = spark_rows(table.records())
            assert len(rows) == len({r[0] for r in rows})
        assert_same_rows(spark_rows(table.records()), want)
        # Folders that only old versions name are gone.
        assert len(os.listdir(f"{table.root}/rows")) < 10


def test_a_writer_that_stops_or_comes_second_changes_nothing(spark, tmp_path, monkeypatch):
    table = HistoryTable(spark, str(tmp_path))
    assert table.current() is None
    with pytest.raises(FileNotFoundError):
        table.merge(records(spark, 1, 3))
    table.replace(records(spark, 1, 9, fetched=False))
    before, rows = table.current(), spark_rows(table.records())
    with monkeypatch.context() as m:
        m.setattr(HistoryTable, "_put", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            table.merge(records(spark, 2, 5))
    assert table.current() == before and spark_rows(table.records()) == rows
    table.merge(records(spark, 2, 5), "answers", 3)
    assert table.merge(records(spark, 3, 5), "answers", 3).number == 2  # replayed: not merged again
    with pytest.raises(VersionConflict):
        table._put(before, before.parts, {})
    # Readers of an older version still get it.
    assert spark_rows(table.records(before)) == rows
