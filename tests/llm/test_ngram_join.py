"""The n-gram join against a comparison of all pairs, on made-up texts."""

import random
import re

import pytest

from recurra.llm import ngram_join
from recurra.llm.components import components
from recurra.llm.ngram_join import similar_documents


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows):
    sets = [(i, shingles(t)) for i, t in rows]
    root = {i: i for i, _ in rows}
    links = dict.fromkeys(root, 0)

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for k, (i, a) in enumerate(sets):
        for j, b in sets[:k]:
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                links[i] += 1
                links[j] += 1
                x, y = sorted((find(i), find(j)))
                root[y] = x
    return sorted((i, len(s), find(i), links[i]) for i, s in sets)


def made_up_rows(seed):
    r = random.Random(seed)
    words = [f"w{i}" for i in range(500)] + ["Éa", "STOP", "ß", "日本"]
    passage = " ".join(r.choices(words, k=30))
    bases = [r.choices(words, k=r.choice([1, 3, 4, 5, 6, 20, 60, 200])) for _ in range(25)]
    texts = [None, "", " \t\n", " ", "one", "ONE", "a b c d", "a  b\nc d", "a b c d e", "a b c d e f"]
    for base in bases:
        for _ in range(r.choice([1, 2, 8])):
            t = list(base)
            for _ in range(r.choice([0, 0, 1, 2, 4])):
                t[r.randrange(len(t))] = r.choice(words)
            texts.append(r.choice(["", passage + " "]) + r.choice([" ", "\n"]).join(t))
    r.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("entries", [1_000_000, 300])
def test_groups_equal_those_of_all_pairs(spark, monkeypatch, entries):
    monkeypatch.setattr(ngram_join, "BLOCK_ENTRIES", entries)
    rows = made_up_rows(entries)
    docs = spark.createDataFrame([(i, t, 7) for i, t in rows], "doc_id long, text string, n_shingles int").repartition(3)
    assert sorted(map(tuple, similar_documents(docs).collect())) == brute_force(rows)


def test_a_template_with_many_endings_is_joined_in_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK_DOCUMENTS", 40)
    r = random.Random(2)
    template = " ".join(f"w{i}" for i in range(30))
    rows = [(i, f"{template} {i}" if i % 2 else f"one two three four five six seven eight {i}") for i in range(400)]
    r.shuffle(rows)
    members = spark.createDataFrame([(i, i, 4, 1, bytes(32)) for i, _ in rows], "doc_id long, set_a long, n long, copies long, shared binary")
    clusters = members.selectExpr("doc_id", "0L as cluster")
    sides = ngram_join._block_pairs(members, clusters, 75).groupBy("pair", "side").count()
    assert max(x["count"] for x in sides.collect()) < 80
    assert sorted(map(tuple, similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect())) == brute_force(rows)


def test_links_count_once_when_slices_of_a_cluster_are_empty(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK_ENTRIES", 25)
    text = [f"w{i}" for i in range(60)]
    rows = [(i, " ".join([*text, f"end{i}"])) for i in range(4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(tuple, similar_documents(docs).collect())) == brute_force(rows)


def test_empty_table_and_rows_without_id(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert similar_documents(docs).collect() == []
    docs = spark.createDataFrame([(None, "a b"), (3, "a b"), (3, "a b")], "doc_id long, text string")
    assert sorted(map(tuple, similar_documents(docs).collect())) == [(3, 1, 3, 1), (3, 1, 3, 1)]


def test_components_follow_long_chains(spark):
    chain = list(range(0, 80))
    random.Random(1).shuffle(chain)
    links = spark.createDataFrame([*zip(chain, chain[1:]), (100, 101), (5, 5), (None, 3)], "a long, b long")
    got = dict(map(tuple, components(links).collect()))
    assert got == {**{i: 0 for i in range(80)}, 100: 100, 101: 100}
