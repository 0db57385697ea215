"""Distances and own terms of sources equal those worked out term by term."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from recurra.llm import source_divergence as sd

SCHEMA = "lang string, source string, text string, n int"


def by_hand(rows, min_docs, top):
    docs, counts = defaultdict(Counter), defaultdict(Counter)
    groups = defaultdict(set)
    for lang, source, text, *_ in rows:
        lang, source = lang or "", source or ""
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        terms = re.findall("[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower)
        groups[lang].add(source)
        docs[lang].update(set(terms))
        counts[lang, source].update(terms)
    out = set()
    for lang, sources in groups.items():
        kept = [t for t, n in docs[lang].items() if n >= min_docs]
        v = len(kept)

        def prices(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 1_000_000_000 * (count[t] + 5) // (total + 5 * v) for t in kept}
        p = {s: prices(counts[lang, s]) for s in sources}
        q = prices(sum((counts[lang, s] for s in sources), Counter()))
        for s in sources:
            pairs = [(sum(abs(p[s][t] - p[o][t]) for t in kept), o) for o in sources if o != s]
            own = [(p[s][t] - q[t], t) for t in kept if counts[lang, s][t] and p[s][t] > q[t]]
            for part, items, most in (("pair", pairs, None), ("term", own, top)):
                ranked = sorted(items, key=lambda x: (-x[0], x[1].encode()))[:most]
                out |= {(lang, s, part, item, value, rank) for rank, (value, item) in enumerate(ranked, 1)}
    return out


def made_up(seed, n):
    rnd = random.Random(seed)
    words = ["Alpha", "beta", "Ünder", "straße", "ÉTÉ", "été", "日本", "x1y", "a-b", "it's", " ", "zed", "b\x00c", "Q"]
    return [(rnd.choice(["en", "de", None]), rnd.choice(["a", "a", "a", "b", "ç", None]),
             rnd.choice([None, "", " ", *[" ".join(rnd.choices(words, k=rnd.randrange(1, 30))) for _ in range(20)]]), i) for i in range(n)]


def test_all_rows_equal_a_count_by_hand(spark, monkeypatch):
    rows = made_up(1, 300) + [("fr", "lone", "seul", 0), ("it", "u", None, 0), ("it", "v", "12 34", 0)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    want = by_hand(rows, 20, 3)
    got = [tuple(r) for r in sd.source_divergence(df, 20, 3).collect()]
    assert set(got) == want and len(got) == len(want)
    assert ("it", "u", "pair", "v", 0, 1) in want
    # Many small blocks give the same sums.
    monkeypatch.setattr(sd, "BLOCK_COUNTS", 10)
    assert {tuple(r) for r in sd.source_divergence(df, 20, 3).collect()} == want


def test_joint_tables_price_every_pair_of_groups(monkeypatch):
    rnd = np.random.default_rng(3)
    levels = rnd.integers(0, 6, (40, 7))
    prices = levels * 10 + np.arange(7)
    want = np.abs(prices[:, :, None] - prices[:, None, :]).sum(axis=0)
    assert (sd.joint_distances(levels, prices) == want).all()
    monkeypatch.setattr(sd, "PRODUCT_ENTRIES", 1)
    assert (sd.joint_distances(levels, prices) == want).all()


def test_long_texts_are_split_between_terms(monkeypatch):
    monkeypatch.setattr(sd, "PIECE_BYTES", 5)
    text = b"one two   three fourandmore five"
    assert [t for piece in sd._pieces(text) for t in piece] == text.split()


def test_empty_table(spark):
    assert sd.source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0
