"""Learning and matching of the toxicity lexicon, on made-up texts and insults."""

import random

import pytest

from recurra.llm.toxicity import Lexicon, collected, fold, learn_lexicon, toxicity


@pytest.mark.parametrize("disguised", ["1d10t", "IDIOT", "іdіоt", "id​iot", "idi0t", "ｉｄｉｏｔ"])
def test_folding_undoes_disguises(disguised):
    assert fold(disguised) == "idiot"


def test_numbers_stay():
    assert fold("In 2015, 100 $ were 4") == "in 2015, 100 $ were 4"


def test_entries_match_words_beginnings_and_exceptions():
    a = Lexicon({"trash": 3.0, "mor*": 2.0, "moron": 5.0}).automaton()
    assert collected("nothing", a) == collected("", a) == collected("tremor", a) == collected("trashed", a) == 0
    once = collected("trash", a)
    assert once > 0 and collected("a trash can is here", a) == 0
    assert collected("moron", a) > collected("morose", a) > 0
    assert collected("trash " + "word " * 2000, a) < once


def test_held_out_accuracy(spark):
    r = random.Random(2)
    bad = [f"{stem}{end}" for stem in ("vexor", "grubni") for end in ("a", "ol", "ist", "ung", "é")]
    rows = []
    for i in range(900):
        words = ["".join(r.choices(["th", "er", "on", "ing", "é", "st"], k=3)) for _ in range(r.choice([5, 50, 400]))]
        toxic = i % 6 == 0
        for _ in range(3 * toxic):
            words.insert(r.randrange(len(words)), r.choice(bad).replace("o", r.choice("o0")))
        rows.append((i, " ".join(words), int(toxic), 0.5))
    rows += [(9000, None, 0, 0.0), (9001, "", 0, 0.0), (None, "text", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int, score double").repartition(3)
    scored = toxicity(docs.where("doc_id % 5 = 0 or doc_id is null"), learn_lexicon(docs.where("doc_id % 5 <> 0"))).collect()
    assert all(0 <= x.score <= 1 for x in scored)
    known = [x for x in scored if x.toxic is not None]
    assert sum((x.score >= 0.5) == x.toxic for x in known) >= 0.98 * len(known)


def test_without_labels_nothing_is_toxic(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    lexicon = learn_lexicon(spark.createDataFrame([], "text string, toxic int"))
    assert all(x.score < 0.5 for x in toxicity(docs, lexicon).collect())
    assert toxicity(docs.limit(0), lexicon).collect() == []


@pytest.mark.parametrize("insult", ["", " vexora vexora"])
def test_clean_texts_stay_clean_when_most_labels_are_toxic(spark, insult):
    r = random.Random(4)
    texts = [(" ".join("".join(r.choices("abcdefgh", k=4)) for _ in range(60)), int(i % 5 < 3)) for i in range(400)]
    docs = spark.createDataFrame([(t + insult * toxic, toxic) for t, toxic in texts], "text string, toxic int")
    scored = toxicity(docs, learn_lexicon(docs)).collect()
    assert all(x.score < 0.5 for x in scored if not x.toxic)
    assert not insult or all(x.score >= 0.5 for x in scored if x.toxic)
