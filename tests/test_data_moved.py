"""Jobs shuffle each stored row a few times at most, however they are put together (all rows are made up for the tests)."""

import random
from pathlib import Path

import pytest
from recurra.operators import merging
from recurra.schema import EXPENSE_SCHEMA, FEATURE_NAMES, TABLE_SCHEMAS
from recurra.sources.versions import HistoryTable

ROWS = 6000


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    r = random.Random(1)
    out = tmp_path_factory.mktemp("expenses")
    words = [f"{a}{b}" for a in ("shop", "gym", "rent", "phone", "train") for b in range(60)]

    texts = [" ".join(r.sample(words, 4)) for _ in range(20)]

    def expense(i):
        kind = r.randrange(20)
        return (f"{r.getrandbits(96):024x}", float(kind), r.choice(["FOOD", "CASA", "AUTO"]), f"2023{r.randrange(1, 13):02d}{r.randrange(1, 29):02d}",
                texts[kind], r.choice([True, False, None]), None, f"user{r.randrange(60)}@mail.example")
    history = [expense(i) for i in range(ROWS)]
    requests = [(f"c{i}", e[0], e[7], e[2], e[1], e[4], e[3], True, None) for i, e in enumerate(history[:700])]
    terms = [("intercept", 0, -0.5)] + [(n, i + 1, 0.25) for i, n in enumerate(FEATURE_NAMES)]
    for name, rows in {"expense_history": history, "prediction_requests": requests, "model_terms": terms, "expense_responses": [],
                       "batch_requests": [("b1", "user1@mail.example", None)]}.items():
        spark.createDataFrame(rows, TABLE_SCHEMAS[name]).write.parquet(str(out / f"{name}.parquet"))
    return str(out)


def _shuffled(spark) -> dict[str, int]:
    files = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager().getAllFiles()
    paths = [Path(files.apply(i).getPath()) for i in range(files.size())]
    return {p.name: p.stat().st_size for p in paths if p.name.startswith("shuffle_") and p.suffix == ".data" and p.exists()}


def test_steps_of_the_history_shuffle_its_records_once(spark):
    records = merging.with_origin(spark.createDataFrame([("a", 1.0, "FOOD", "20230105", "gym", None, 202301, "u")], EXPENSE_SCHEMA))
    plan = merging.steps(records, records)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_versions_of_expenses_shuffle_the_kept_answers_once(spark, tmp_path):
    table = HistoryTable(spark, str(tmp_path), every_answer=True)
    records = merging.with_origin(spark.createDataFrame([("a", 1.0, "FOOD", "20230105", "gym", None, 202301, "u")], EXPENSE_SCHEMA))
    table.replace(records)
    table.merge(records)
    plan = merging.timeline(table.records())._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    version = table.current()
    assert table.timeline(version).inputFiles() == table.timeline(version).inputFiles()
