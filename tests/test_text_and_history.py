"""Word, date and history rules on small rows built here (the rows are made up for the tests)."""

import pytest
from pyspark.sql import functions as F

from recurra.functions import dates, text
from recurra.operators import history
from recurra.schema import EXPENSE_SCHEMA

TOKEN_CASES = [
    ("Netflix.com", ["com", "netflix"]),
    ("A.B.", []),
    ("Caffè CAFFÈ", ["caffè"]),
    ("H&M 24/7", ["24"]),
    ("l'abbonamento wi-fi", ["abbonamento", "fi", "wi"]),
    ("rata_12 n.3", ["rata_12"]),
    ("København Ø", ["københavn"]),
    ("50m²", ["50m²"]),
    ("Streamora.tv", ["streamora", "tv"]),
    ("C.D.", []),
    ("B&B 7/24", ["24"]),
    ("quota_7 n.2", ["quota_7"]),
    ("Cantina 12m²", ["12m²", "cantina"]),
    (None, []),
    ("", []),
    ("  gym GYM gym  ", ["gym"]),
]


@pytest.mark.parametrize("description,expected", TOKEN_CASES)
def test_tokens(spark, description, expected):
    df = spark.createDataFrame([(description,)], "d STRING")
    assert df.select(text.tokens("d")).first()[0] == expected


DATE_CASES = [("20200105", "2020-01-05"), ("20190231", None), ("2019-03-05", None), ("2021/07/15", None),
              ("202002", None), (None, None), ("", None), (" 20190305", None), ("20200229", "2020-02-29")]


@pytest.mark.parametrize("raw,expected", DATE_CASES)
def test_strict_dates(spark, raw, expected):
    df = spark.createDataFrame([(raw,)], "d STRING")
    got = df.select(dates.parse_date("d").cast("string")).first()[0]
    assert got == expected


def test_year_month_comes_from_date_not_stored_value(spark):
    h = spark.createDataFrame([("a", 1.0, "X", "20200105", "t", None, 201912, "u")], EXPENSE_SCHEMA)
    r = history.conform(h).first()
    assert (r["year_month"], r["month_idx"], r["day"]) == (202001, 2020 * 12, 5)


def test_lookback_crosses_year_end(spark):
    rows = [(f"x{d}", 1.0, "X", d, "t", None, None, "u") for d in
            ["20191031", "20191101", "20200331", "20200415"]]
    h = spark.createDataFrame(rows, EXPENSE_SCHEMA)
    got = sorted(r["id"] for r in history.lookback(h, "u", "20200331", 4).collect())
    assert got == ["x20191101", "x20200331", "x20200415"]


def test_month_slice_signed_offsets(spark):
    rows = [(f"x{d}", 1.0, "X", d, "t", None, None, "u") for d in ["20191231", "20200115", "20200201"]]
    c = spark.createDataFrame(rows, EXPENSE_SCHEMA)
    assert [r["id"] for r in history.month_slice(c, "20200115", -1).collect()] == ["x20191231"]
    assert [r["id"] for r in history.month_slice(c, "20200115", 1).collect()] == ["x20200201"]


def test_quarantine_and_nan(spark):
    rows = [("a", float("nan"), "X", "20200105", "t", None, None, "u"),
            ("b", 1.0, "X", "20190231", "t", None, None, "u"),
            ("c", 1.0, "X", None, "t", None, None, "u")]
    good, bad = history.split_conformed(spark.createDataFrame(rows, EXPENSE_SCHEMA))
    g = good.collect()
    assert [r["id"] for r in g] == ["a"] and g[0]["amount"] is None
    assert sorted((r["id"], r["reason"]) for r in bad.collect()) == [("b", "date_invalid"), ("c", "date_null")]


def test_missing_user_column_is_an_error(spark):
    df = spark.createDataFrame([("a", 1.0, "X", "20200105", "t")], "id STRING, amount DOUBLE, category STRING, "
                               "date STRING, description STRING")
    with pytest.raises(ValueError):
        history.conform(df)


def test_absent_label_column_means_unlabelled(spark):
    df = spark.createDataFrame([("a", 1.0, "X", "20200105", "t", "u")],
                               "id STRING, amount DOUBLE, category STRING, date STRING, description STRING, user STRING")
    assert history.conform(df).first()["monthly"] is None


def test_append_keeps_duplicates(spark):
    h = spark.createDataFrame([("a", 1.0, "X", "20200105", "t", True, 202001, "u")], EXPENSE_SCHEMA)
    out = history.append_expense(h, "a", "u", 1.0, "X", "t", "20200105").collect()
    assert len(out) == 2 and out[1]["monthly"] is None and out[1]["yearMonth"] == 202001


def test_duplicate_ids(spark):
    rows = [("a", 1.0, "X", "20200105", "t", True, 202001, "u"),
            ("a", 1.0, "X", "20200105", "t", True, 202001, "u"),
            ("a", 1.0, "X", "20200105", "t", False, 202001, "u"),
            ("b", float("nan"), None, None, None, None, None, "u"),
            ("b", float("nan"), None, None, None, None, None, "u"),
            ("c", 1.0, "X", "20200105", "t", None, 202001, "u")]
    got = {r["id"]: (r["rows"], r["versions"], r["label_conflict"]) for r in
           history.duplicate_ids(spark.createDataFrame(rows, EXPENSE_SCHEMA)).collect()}
    assert got == {"a": (3, 2, True), "b": (2, 1, False)}


def test_shared_words(spark):
    df = spark.createDataFrame([(["a", "b", "c"], ["c", "b", "z"])], "x ARRAY<STRING>, y ARRAY<STRING>")
    assert df.select(text.shared_words("x", "y")).first()[0] == 2
    assert df.select(F.size(text.words(F.lit("gym gym GYM")))).first()[0] == 3


def test_word_runs_count_every_occurrence(spark):
    import random
    import re
    from collections import Counter
    from recurra.functions import text
    random.seed(7)
    # Made-up notes: a long one with many repeats, a punctuation-only one, an empty and a null one.
    long_note = " ".join(random.choice(["Affitto", "casa", "rata.mutuo", "ok", "x", "caffè"]) for _ in range(3000))
    rows = [(long_note,), ("C.D.",), ("",), (None,), ("Rata rata RATA 50m² 50m²",)]
    df = spark.createDataFrame(rows, "description string")
    got = (df.select(text.sorted_words("description").alias("_s"))
           .select("_s", text.run_starts("_s").alias("_b"))
           .select(text.word_runs("_s", "_b").alias("r")).collect())
    for (d,), r in zip(rows, got):
        want = Counter(re.findall(r"[^\W]{2,}", (d or "").replace(".", " ").lower()))
        assert {x["token"]: x["n"] for x in r["r"]} == dict(want)
        assert [x["token"] for x in r["r"]] == sorted(want)
