"""The mix meets its targets, and positions follow the schedules."""

import random
import re

import pytest
from pyspark.sql import functions as F

from recurra.llm.curriculum import curriculum, targets, training_order

DOCS = "doc_id long, source string, text string, size int"
SCHEDULES = "source string, schedule array<struct<at double, weight double>>"


def made_up(seed, sizes):
    """Documents of 0 to 40 words, until each source has about so many."""
    rnd, rows = random.Random(seed), []
    for source, total in sizes.items():
        while total > 0:
            n = rnd.randrange(41)
            rows.append((len(rows), source, rnd.choice([" ", "\t\n"]).join(["w w"] * n), -1))
            total -= n
    return rows


def shares(sizes, weights, repeats):
    """Targets by handing out what sources can't take, one round after the other."""
    total, full = sum(sizes.values()), {}
    while True:
        left = {s: w for s, w in weights.items() if s not in full}
        level = (total - sum(full.values())) / sum(left.values())
        over = {s: repeats * sizes[s] for s, w in left.items() if w * level > repeats * sizes[s]}
        if not over:
            return full | {s: w * level for s, w in left.items()}
        full |= over


def test_sources_meet_their_targets(spark):
    rows = made_up(1, {"a": 300, "b": 20_000, "c": 9_000, None: 2_000}) + [(None, "b", None, 0), (None, "b", "odd one", 0), (7, "b", "", 0)] * 2
    weights = {"a": 5.0, "b": 2.0, "c": 1.0, None: 5.0}
    plan = spark.createDataFrame([(s, [(0.0, w), (1.0, w)]) for s, w in weights.items()], SCHEDULES)
    docs = spark.createDataFrame(rows, DOCS)
    mix = curriculum(docs.repartition(3), plan).collect()
    assert len(mix) == len(rows)
    sizes = {s: sum(len(re.findall("[^\x20\x09-\x0D]+", t or "")) for _, o, t, _ in rows if o == s) for s in weights}
    want = shares(sizes, weights, 3)
    for s in weights:
        own = [r for r in mix if r.source == s]
        assert {r.source_size for r in own} == {sizes[s]} and own[0].target == pytest.approx(want[s])
        assert abs(sum(r.taken for r in own) - want[s]) <= 1
    assert all(0 <= r.taken <= 3 * r.size and len(r.positions) <= 3 and (r.taken > 0) == bool(r.positions) for r in mix)
    assert want["a"] == 3 * sizes["a"]  # the small source is full
    again = curriculum(docs.repartition(11), plan).collect()
    assert sorted(map(str, again)) == sorted(map(str, mix))


def test_positions_follow_the_schedules(spark):
    rows = made_up(2, {"falls": 30_000, "rises": 30_000})
    plan = spark.createDataFrame([("falls", [(0.0, 2.0), (0.5, 2.0), (1.0, 0.0)]), ("rises", [(0.5, 0.0), (1.0, 2.0)])], SCHEDULES)
    order = training_order(curriculum(spark.createDataFrame(rows, DOCS), plan)).collect()
    assert [r.position for r in order] == sorted(r.position for r in order)
    assert all(0 <= r.position <= 1 for r in order)
    first = [r.source for r in order if r.position < 0.5]
    assert set(first) == {"falls"}
    # Integrals are 1.5 and 0.5, and two thirds of the first one lie before the middle.
    falls = [r for r in order if r.source == "falls"]
    assert len(first) / len(falls) == pytest.approx(2 / 3, abs=0.03)
    # Half of what rises comes after the square root of a half of the second half.
    rises = sorted(r.position for r in order if r.source == "rises")
    assert rises[len(rises) // 2] == pytest.approx(0.5 + 0.5 * 0.5 ** 0.5, abs=0.02)


def test_sources_without_a_schedule_and_empty_tables(spark):
    plan = spark.createDataFrame([("a", [(0.0, 1.0)])], SCHEDULES)
    docs = spark.createDataFrame([(1, "a", "x y z", 0), (2, "b", "x y", 0)], DOCS)
    assert {(r.doc_id, r.taken) for r in curriculum(docs, plan).collect()} == {(1, 5), (2, 0)}
    assert curriculum(docs.limit(0), plan).count() == 0
    assert curriculum(docs.withColumn("text", F.lit(None)), plan).agg(F.sum("taken")).first()[0] == 0


def test_full_sources_hand_on_their_share(spark):
    sources = spark.createDataFrame([("a", 5.0, 10), ("b", 5.0, 25), ("c", 1.0, 1000), ("d", 0.0, 50), ("e", 1.0, 0)],
                                    "source string, weight double, source_size long")
    assert {r.source: r.target for r in targets(sources, 3).collect()} == {"a": 30.0, "b": 75.0, "c": 980.0, "d": 0.0, "e": 0.0}
