"""Recurring series against a brute-force walk over each key's months, on hand-made rows."""

from collections import defaultdict

from recurra.operators import history, series
from recurra.schema import EXPENSE_SCHEMA

# Made-up expenses: a key with a gap, a repeated row, a year change, a lone month and odd rows.
ROWS = [
    ("a1", 9.99, "ABBONAMENTI", "20191105", "Streaming", True, 201911, "u1"),
    ("a2", 9.99, "ABBONAMENTI", "20191203", "Streaming", None, 201912, "u1"),
    ("a3", 9.99, "ABBONAMENTI", "20200107", "Streaming", None, 202001, "u1"),
    ("a3", 9.99, "ABBONAMENTI", "20200107", "Streaming", None, 202001, "u1"),
    ("a4", 9.99, "ABBONAMENTI", "20200304", "Streaming", False, 202003, "u1"),
    ("a5", 9.99, "ABBONAMENTI", "20200402", "Streaming", True, 202004, "u1"),
    ("b1", 30.0, "PALESTRA", "20200110", "Gym", None, 202001, "u1"),
    ("c1", 5.0, "FOOD", "20200110", "Bar", None, 202001, "u2"),
    ("c2", 5.0, "FOOD", "20200211", "Bar", None, 202002, "U2"),
    ("d1", None, "FOOD", "20200110", "x", None, 202001, "u3"),
    ("d2", None, "FOOD", "20200210", "x", None, 202002, "u3"),
    ("e1", 7.0, None, "20200110", "x", None, 202001, "u3"),
    ("e2", 7.0, None, "20200210", "x", None, 202002, "u3"),
    ("f1", 1.0, "CASA", "20200231", "bad date", None, 202002, "u4"),
    ("f2", 1.0, "CASA", "20200301", "ok", None, 202003, "u4"),
    ("g1", 2.0, "CASA", "20091215", "old", None, 200912, "u5"),
    ("g2", 2.0, "CASA", "20100115", "new", None, 201001, "u5"),
]


def brute_force(rows, min_months=2):
    months = defaultdict(lambda: defaultdict(list))
    for r in rows:
        if r["user_id"] is None or r["category"] is None or r["amount"] is None:
            continue
        months[(r["user_id"], r["category"], r["amount"])][r["month_idx"]].append(r["monthly"])
    out = []
    for key, by_month in months.items():
        ms = sorted(by_month)
        run = [ms[0]]
        for m in ms[1:] + [None]:
            if m is not None and m == run[-1] + 1:
                run.append(m)
                continue
            if len(run) >= min_months:
                labels = [x for k in run for x in by_month[k]]
                out.append((*key, (run[0] // 12) * 100 + run[0] % 12 + 1, (run[-1] // 12) * 100 + run[-1] % 12 + 1,
                            len(run), len(labels), sum(1 for x in labels if x is True),
                            sum(1 for x in labels if x is None)))
            if m is not None:
                run = [m]
    return sorted(out)


def test_series_equal_brute_force(spark):
    h = spark.createDataFrame(ROWS, EXPENSE_SCHEMA)
    usable = history.usable(h)
    got = sorted(tuple(r) for r in series.recurring_series(usable).collect())
    assert got == brute_force(usable.collect())
    assert got == [("u1", "ABBONAMENTI", 9.99, 201911, 202001, 3, 4, 1, 3),
                   ("u1", "ABBONAMENTI", 9.99, 202003, 202004, 2, 2, 1, 0)]


def test_single_months_are_not_series_unless_asked(spark):
    usable = history.usable(spark.createDataFrame(ROWS, EXPENSE_SCHEMA))
    got = series.recurring_series(usable, min_months=1).collect()
    assert sorted(tuple(r) for r in got) == brute_force(usable.collect(), 1)


def test_price_change_hand_cases(spark):
    # Made-up rent series: 500 in Jan, 520 in Feb and Mar (one change), a month with two amounts
    # (no change reported on either side of it) and a gap month.
    rows = [
        ("r1", 500.0, "CASA", "20200103", "Affitto casa", None, 202001, "u1"),
        ("r2", 520.0, "CASA", "20200203", "AFFITTO  casa.", None, 202002, "u1"),
        ("r3", 520.0, "CASA", "20200303", "Affitto casa", None, 202003, "u1"),
        ("r4", 530.0, "CASA", "20200403", "Affitto casa", None, 202004, "u1"),
        ("r5", 10.0, "CASA", "20200410", "Affitto casa", None, 202004, "u1"),
        ("r6", 540.0, "CASA", "20200503", "Affitto casa", None, 202005, "u1"),
        ("r7", 560.0, "CASA", "20200703", "Affitto casa", None, 202007, "u1"),
        ("s1", 9.0, "SVAGO", "20200103", "", None, 202001, "u1"),
        ("s2", 8.0, "SVAGO", "20200203", "", None, 202002, "u1"),
    ]
    usable = history.usable(spark.createDataFrame(rows, EXPENSE_SCHEMA))
    got = [tuple(r) for r in series.price_changes(usable).collect()]
    assert got == [("u1", "CASA", ["affitto", "casa"], 202002, 500.0, 520.0, 1)]
