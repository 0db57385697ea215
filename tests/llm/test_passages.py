"""Repeated passages and benchmark overlaps, on made-up texts."""

import itertools
import random
from fractions import Fraction

import numpy as np

from recurra.llm import decontamination
from recurra.llm.decontamination import contaminated, longest_stretch
from recurra.llm.substring_dedup import repeated_passages, without_repeats

SCHEMA = "doc_id long, text string, source string, n_words int"


def words(r, n):
    return [f"{r.choice('abcdefgh')}{r.randrange(5000)}" for _ in range(n)]


def test_copied_passages_are_found_and_cut_and_clean_texts_stay(spark):
    r = random.Random(3)
    rows, copied = [], {}
    for k in range(120):
        passage = " ".join(words(r, r.randrange(51, 70)))
        for j in range(r.choice([2, 3])):
            i = len(rows)
            before, after = (" ".join(words(r, r.randrange(0, 80))) for _ in "ab")
            rows.append((i, f"{before}\n{passage} {after}", "x", k))
            if j:
                copied[i] = passage
    line = " ".join(words(r, 12))
    clean = {len(rows) + k: " ".join(words(r, 60)) + f"\n{line}" * 9 + "\n" + " ".join(words(r, 20)) for k in range(9)}
    rows += [(i, t, None, None) for i, t in clean.items()]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = {x.doc_id for x in repeated_passages(docs).collect()}
    assert found == set(copied)
    cut = {x.doc_id: x.text for x in without_repeats(docs).collect()}
    for i, text, *_ in rows:
        if i in copied:
            a, b = text.split(copied[i])
            assert cut[i].startswith(a) and cut[i].endswith(b) and copied[i] not in cut[i]
            assert len(cut[i].split()) - len((a + b).split()) < 30
        else:
            assert cut[i] == text


def test_common_phrases_of_different_documents_are_no_passage(spark):
    r = random.Random(12)
    text = words(r, 200)
    phrases = [text[k:k + 24] for k in range(0, 200, 6)]
    rows = [(k, " ".join([*words(r, 30), *phrase, *words(r, 30)]), "", 0) for k, phrase in enumerate(phrases)]
    rows.append((100, " ".join(text), "", 0))
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    assert repeated_passages(docs).collect() == []


def test_chunks_fall_into_step_after_an_insertion(spark):
    r = random.Random(5)
    text = words(r, 400)
    docs = spark.createDataFrame([(1, " ".join(text), "", 0), (2, " ".join([*text[:200], "new", *text[200:]]), "", 0)], SCHEMA)
    assert sum(x.n_words for x in repeated_passages(docs).collect()) > 380


def test_odd_rows_keep_their_place(spark):
    r = random.Random(4)
    long_text = " ".join(words(r, 3000)) + " é"
    rows = [(1, None, "a", 1), (2, "", "a", 1), (None, long_text, "a", 1), (3, long_text, "a", 1), (3, long_text, "b", 1),
            (4, "same " * 500, "c", 1), (5, " \n ", None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    key = lambda x: (str(x[0]), str(x[1]), str(x[2]))
    assert sorted(map(tuple, without_repeats(docs).collect()), key=key) == sorted(rows, key=key)
    assert without_repeats(docs.limit(0)).collect() == []


def test_rows_that_repeat_an_id_are_cut_like_others(spark):
    r = random.Random(11)
    passage = " ".join(words(r, 80))
    own = [" ".join(words(r, n)) for n in (0, 40, 90)]
    rows = [(1, passage, "a", 1), *((7, f"{own[k]} {passage}", "b", k) for k in (1, 1, 2))]
    docs = spark.createDataFrame(rows, SCHEMA).coalesce(1)
    found = repeated_passages(docs).collect()
    assert len(found) == 3 and all(x.doc_id == 7 and x.source_id == 1 and x.n_words > 60 for x in found)
    cut = sorted((x.n_words, x.text) for x in without_repeats(docs).where("doc_id = 7").collect())
    assert all(text.startswith(own[k]) and len(text.split()) < len(own[k].split()) + 20 for k, text in cut)


def brute_force_contains(text, item):
    """The item's words occur in the text with at most a tenth of them substituted."""
    a, b = (text or "").lower().split(), item.lower().split()
    return any(sum(x == y for x, y in zip(a[i:], b)) >= 0.9 * len(b) for i in range(len(a) - len(b) + 1))


def test_items_are_found_with_substituted_words(spark, monkeypatch):
    r = random.Random(6)
    items = [(k, " ".join(words(r, r.choice([6, 15, 30, 59])))) for k in range(60)]
    rows = [(1000 + k, " ".join(words(r, 200)), "", 0) for k in range(60)] + [(1, None, "", 0), (2, "", "", 0), (None, items[0][1], "", 0)]
    for k, (_, text) in enumerate(items):
        copy = text.split()
        for _ in range(len(copy) // 12):
            copy[r.randrange(len(copy))] = "other"
        rows.append((2000 + k, " ".join([*words(r, r.randrange(50)), *copy, *words(r, 30)]).upper(), "", 0))
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    table = spark.createDataFrame([*items, items[3], (99, None), (98, ""), (97, "a b")], "item_id long, text string")
    expected = {(i, k) for i, t, *_ in rows if i is not None for k, item in items if brute_force_contains(t, item)}
    assert len(expected) == 60
    assert {(x.doc_id, x.item_id) for x in contaminated(docs, table).collect()} == expected
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 3000)
    assert {(x.doc_id, x.item_id) for x in contaminated(docs, table).collect()} == expected
    assert contaminated(docs, table.limit(0)).collect() == []


def test_short_items_are_found_wherever_the_allowed_words_are_substituted(spark):
    r = random.Random(7)
    items = [(n, " ".join(words(r, n))) for n in range(5, 16)]
    rows = []
    for n, text in items:
        for k in range(n // 5 + 2):
            for places in itertools.combinations(range(n), k):
                copy = ["other" if i in places else w for i, w in enumerate(text.split())]
                rows.append((len(rows), " ".join([*words(r, 3), *copy, *words(r, 3)]), n, n - k))
    docs = spark.createDataFrame([x[:2] for x in rows], "doc_id long, text string")
    found = {(x.doc_id, x.item_id) for x in contaminated(docs, spark.createDataFrame(items, "item_id long, text string")).collect()}
    assert found == {(i, n) for i, _, n, equal in rows if 10 * equal >= 8 * n}


def test_longest_stretch_equals_a_search_of_all_stretches():
    r = random.Random(8)
    cases = [[1] * 13 + [0] * 6 + [1] * 13 + [0] * 6 + [1] * 13]
    cases += [[int(r.random() < 0.75) for _ in range(r.randrange(1, 60))] for _ in range(300)]
    for equal in cases:
        n = len(equal)
        most = max(sum(equal[a:b]) for a in range(n) for b in range(a, n + 1) if 10 * sum(equal[a:b]) >= 8 * (b - a))
        a, b = longest_stretch(np.array(equal, bool), Fraction(4, 5))
        assert sum(equal[a:b]) == most and 10 * most >= 8 * (b - a)


def test_a_partly_edited_copy_is_found(spark):
    r = random.Random(9)
    item = words(r, 51)
    copy = [*item[:13], *words(r, 6), *item[19:32], *words(r, 6), *item[38:]]
    docs = spark.createDataFrame([(1, " ".join(copy)), (2, " ".join(copy[:13]))], "doc_id long, text string")
    found = contaminated(docs, spark.createDataFrame([(5, " ".join(item))], "item_id long, text string"))
    assert {x.doc_id for x in found.collect()} == {1, 2}
