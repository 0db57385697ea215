"""Hand-derived feature cases on small rows built here (all rows are made up for the tests)."""

import random

import pytest

from recurra.operators import features, history
from recurra.schema import EXPENSE_SCHEMA, FEATURE_NAMES, LAG_FLAGS

USER = "gym.user@example.org"


def expense(i, date, description, amount=39.9, category="PALESTRA", user=USER, monthly=True):
    return (f"e{i}", amount, category, date, description, monthly, None, user)


def lag1_flags(spark, matches, target_monthly=None):
    """Flags of lag 1 for a 'Gym fee' target on 2020-01-15 with the given December matches."""
    rows = [expense(0, "20200115", "Gym fee", monthly=target_monthly)]
    rows += [expense(i + 1, f"201912{day:02d}", text) for i, (day, text) in enumerate(matches)]
    h = spark.createDataFrame(rows, EXPENSE_SCHEMA)
    f = features.build_features(history.usable(h), training=True).where("id = 'e0'").collect()
    assert len(f) == 1
    return "".join(str(f[0][f"{flag}_m1"]) for flag in LAG_FLAGS)


CASES = [
    ([], "0000000"),
    ([(15, "gym")], "1000010"),
    ([(18, "GYM.card")], "1000001"),
    ([(19, "gym")], "1000000"),
    ([(12, "yoga")], "0001001"),
    ([(11, "yoga")], "0001000"),
    ([(1, "yoga"), (2, "pool")], "0000100"),
    ([(1, "gym"), (2, "pool")], "0000000"),
    ([(14, "gym"), (15, "fee")], "0100010"),
    ([(1, "gym"), (2, "fee"), (3, "pool")], "0100000"),
    ([(20, "gym"), (21, "fee"), (22, "gym fee")], "0010000"),
    ([(1, "gym"), (28, "gym")], "0100001"),
    ([(15, "G.Y.M.")], "0001010"),
]


@pytest.mark.parametrize("matches,expected", CASES)
def test_lag_flags_hand_cases(spark, matches, expected):
    assert lag1_flags(spark, matches) == expected


def test_non_matches_are_ignored(spark):
    rows = [expense(0, "20200115", "Gym fee"),
            expense(1, "20191215", "gym", amount=40.0),          # other amount
            expense(2, "20191215", "gym", category="SALUTE"),    # other category
            expense(3, "20191215", "gym", user="other@example.org"),
            expense(4, "20190815", "gym"),                       # five months earlier
            expense(5, "20200215", "gym"),                       # one month later
            (("e6", None, "PALESTRA", "20191215", "gym", True, None, USER)),
            (("e7", float("nan"), "PALESTRA", "20191215", "gym", True, None, USER))]
    rows.append(("e8", float("nan"), "PALESTRA", "20200115", "gym", None, None, USER))
    h = spark.createDataFrame(rows, EXPENSE_SCHEMA)
    f = {r["id"]: r for r in features.build_features(history.usable(h), training=True).collect()}
    assert sum(f["e0"][n] for n in FEATURE_NAMES if not n.startswith("category")) == 0
    # A NaN amount is a null key: it matches nothing, not even another NaN.
    assert sum(f["e8"][n] for n in FEATURE_NAMES if not n.startswith("category")) == 0


SESM_CASES = [
    ("gym", None, 0, 0),
    ("gym", ("gym fee", None), 1, 1),
    ("gym", ("gym fee", True), 1, 0),
    ("gym", ("yoga", None), 0, 0),
    ("A.B.", ("A.B.", None), 0, 0),
]


@pytest.mark.parametrize("target,other,training,inference", SESM_CASES)
def test_same_month_flag(spark, target, other, training, inference):
    rows = [expense(0, "20200115", target, monthly=None)]
    if other:
        rows.append(expense(1, "20200120", other[0], monthly=other[1]))
    u = history.usable(spark.createDataFrame(rows, EXPENSE_SCHEMA))
    t = {r["id"]: r["sesm"] for r in features.build_features(u, training=True).collect()}
    i = {r["id"]: r["sesm"] for r in features.build_features(u, training=False).collect()}
    assert t["e0"] == training
    assert i["e0"] == inference


def test_repeated_rows_are_separate_rows(spark):
    rows = [expense(0, "20200115", "gym", monthly=None), expense(0, "20200115", "gym", monthly=None),
            expense(1, "20191215", "gym"), expense(1, "20191215", "gym")]
    u = history.usable(spark.createDataFrame(rows, EXPENSE_SCHEMA))
    out = features.build_features(u, training=True).where("id = 'e0'").collect()
    assert len(out) == 2
    for r in out:
        assert r["sesm"] == 1           # its copy shares a word
        assert r["sacsw2_m1"] == 1      # two December rows share a word
        assert r["sacd_m1"] == 1


def test_category_flags_are_exact(spark):
    rows = [expense(i, "20200115", "x", category=c) for i, c in
            enumerate(["AUTO", "food", None, " FOOD", "FOOD", "XMAS"])]
    u = history.usable(spark.createDataFrame(rows, EXPENSE_SCHEMA))
    got = {r["id"]: tuple(r[n] for n in FEATURE_NAMES[-6:])
           for r in features.build_features(u, training=True).collect()}
    assert got["e0"] == got["e1"] == got["e2"] == got["e3"] == (0, 0, 0, 0, 0, 0)
    assert got["e4"] == (0, 1, 0, 0, 0, 0)
    assert got["e5"] == (0, 0, 0, 0, 0, 1)


def test_features_do_not_depend_on_other_users_or_later_months(spark):
    base = [expense(0, "20200115", "Gym fee", monthly=None), expense(1, "20191215", "gym")]
    noise = [expense(10, "20191215", "gym", user="other@example.org"), expense(11, "20200315", "gym")]
    u1 = history.usable(spark.createDataFrame(base, EXPENSE_SCHEMA))
    u2 = history.usable(spark.createDataFrame(base + noise, EXPENSE_SCHEMA))
    a = features.build_features(u1, training=False).where("id = 'e0'").collect()
    b = features.build_features(u2, training=False).where("id = 'e0'").collect()
    assert a == b


def test_hot_key_candidate_cap_is_exact(spark):
    """Many matches sharing a word (more ids than the candidate cap) still give sacsw3m."""
    rows = [expense(0, "20200115", "caffe bar", amount=1.2, category="FOOD", monthly=None)]
    rows += [expense(100 + d, f"201912{d:02d}", "caffe", amount=1.2, category="FOOD") for d in range(1, 29)]
    u = history.usable(spark.createDataFrame(rows, EXPENSE_SCHEMA))
    r = features.build_features(u, training=True).where("id = 'e0'").collect()[0]
    assert (r["sacsw1_m1"], r["sacsw2_m1"], r["sacsw3m_m1"], r["sac2m_m1"]) == (0, 0, 1, 0)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_flag_laws_on_stored_history(spark, scale):
    # At most one count flag per lag, sacd and sacd3 exclusive, every flag 0 or 1.
    from pyspark.sql import functions as F
    from recurra.plans import feature_jobs
    from recurra.schema import FEATURE_NAMES
    from tests.conftest import folder
    f = feature_jobs.features_training(spark, folder(scale))
    bad = F.lit(False)
    for k in range(1, 5):
        counts = sum(F.col(f"{n}_m{k}") for n in ["sacsw1", "sacsw2", "sacsw3m", "sac1", "sac2m"])
        bad = bad | (counts > 1) | ((F.col(f"sacd_m{k}") + F.col(f"sacd3_m{k}")) > 1)
    for n in FEATURE_NAMES:
        bad = bad | ~F.col(n).isin(0, 1)
    assert f.where(bad).count() == 0
