"""Stages of the corpus pipeline, on made-up texts: odd rows, clashing column names and empty tables."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id long, text string, n_chars int, score double, place string, own_id int, own_doc_id string, _id int, _spans string"


def made_up(seed):
    """A benchmark item, documents with one problem each, and two clean ones."""
    r = random.Random(seed)
    text = lambda n: " ".join(f"w{r.randrange(100000)}" for _ in range(n))
    return text(20), text(90), text(50), text(40), text


def with_rest(spark, rows):
    return spark.createDataFrame([(i, t, None if t is None else len(t), 0.125, f"p{n}", n, "o", n, "s") for n, (i, t) in enumerate(rows)], SCHEMA)


@pytest.fixture()
def folder(spark, tmp_path):
    item = made_up(1)[0]
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    # Made-up labels: texts with the invented insult are toxic.
    labels = [(i, 1, int(i % 2)) for i in range(1000, 1400)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    return str(tmp_path)


def test_rows_without_an_id_of_their_own_are_compared_too(spark, folder):
    item, passage, twice, clean, text = made_up(1)
    rows = [(None, f"{clean} {item}"), (4, twice), (4, twice), (None, twice), (3, passage), (None, f"{text(200)} {passage}"), (None, clean), (9, None), (8, "")]
    docs = with_rest(spark, rows)
    kept = corpus_pipeline.keep_one_of_near_copies(spark, docs, folder)
    assert kept.schema == docs.schema
    assert [x.doc_id for x in kept.where(kept.text == twice).collect()] == [4]
    assert kept.count() == 7
    cut = corpus_pipeline.cut_repeated_passages(spark, docs, folder).collect()
    assert [x.doc_id for x in cut if passage in (x.text or "")] == [3] and len(cut) == 9
    assert all(x.n_chars == (None if x.text is None else len(x.text)) for x in cut)
    left = corpus_pipeline.drop_contaminated(spark, docs, folder).collect()
    assert len(left) == 8 and not any(item in (x.text or "") for x in left)
    assert {x.score for x in [*cut, *left]} == {0.125}


def test_ids_of_their_own_need_no_copy_of_the_table(spark):
    docs = with_rest(spark, [(5, "a"), (2, "b"), (9, None)])
    assert {(x.doc_id, x.own_id, x.text) for x in corpus_pipeline.with_keys(docs).collect()} == {(5, 5, "a"), (2, 2, "b"), (9, 9, None)}
    numbered = corpus_pipeline.with_keys(docs.union(docs)).orderBy("doc_id").collect()
    assert [x.own_id for x in numbered] == [2, 2, 5, 5, 9, 9] and len({x.doc_id for x in numbered}) == 6


def toxic_corpus(spark):
    r = random.Random(3)
    words = lambda: " ".join(r.choice("garden river letter window paper".split()) + str(r.randrange(50)) for _ in range(30))
    # "vexorist" is an invented insult.
    return with_rest(spark, [(i, words() + (" you vexorist " + words()) * (i % 2)) for i in range(1000, 1400)] + [(1, None), (2, " ")])


def test_toxicity_keeps_clean_documents_and_their_columns(spark, folder):
    docs = toxic_corpus(spark)
    kept = corpus_pipeline.drop_toxic(spark, docs, folder)
    assert kept.schema == docs.schema
    rows = kept.collect()
    assert {x.doc_id for x in rows} == {1, 2, *range(1000, 1400, 2)} and {x.score for x in rows} == {0.125}


def test_all_stages(spark, folder):
    toxic_corpus(spark).write.parquet(f"{folder}/documents.parquet")
    out = corpus_pipeline.run(spark, folder)
    assert out.agg(F.count("*"), F.count_distinct("ids_sha256")).first()[0] >= 200
    assert "text" not in out.columns and {x.n_tokens for x in out.where("doc_id in (1, 2)").collect()} == {0}


def test_stages_give_empty_tables_for_empty_tables(spark, folder):
    docs = with_rest(spark, [(1, "a")]).limit(0)
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, folder)
        assert out.count() == 0
        assert name == "encoding" or out.schema == docs.schema
