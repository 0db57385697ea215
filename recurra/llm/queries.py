"""The corpus operators applied to whole tables: functions of (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recurra.llm.bpe import encode_texts
from recurra.llm.centroids import centroid_clusters
from recurra.llm.curriculum import curriculum
from recurra.llm.decontamination import contaminated
from recurra.llm.labelled_pages import labelled_pages
from recurra.llm.main_text import main_texts, train
from recurra.llm.ngram_join import similar_documents
from recurra.llm.source_divergence import source_divergence
from recurra.llm.substring_dedup import repeated_passages
from recurra.llm.tables import stored, table
from recurra.llm.toxicity import Lexicon, learn_lexicon, toxicity
from recurra.llm.vector_search import exact_top_k
from recurra.llm.warc import assemble_captures, read_archives, write_archives
from recurra.session import new_work_dir

#: The vocabulary that documents are encoded with, in the folder that TOKENIZER_DIR names.
WORD_VOCABULARY = "word_bpe_49k.json"


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of near copies (five-word n-grams, similarity of 0.75)."""
    return similar_documents(table(spark, folder, "documents"))


def repeated_document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of about 50 words and more that a document shares with an earlier one."""
    return repeated_passages(table(spark, folder, "documents")).drop("text_key")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, word for word or with some words substituted."""
    return contaminated(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document's encoding and of the text decoded from it."""
    docs = table(spark, folder, "documents").select(F.col("doc_id").cast("long"), "text")
    return encode_texts(docs, tokenizer_file(WORD_VOCABULARY), keep_ids=False)


def held_out() -> Column:
    """Whether a document is kept from learning: a fifth of them, by the checksum of the id."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def document_lexicon(spark: SparkSession, folder: str, docs: DataFrame) -> Lexicon:
    """A toxicity lexicon learned from the labelled documents that aren't held out."""
    labels = table(spark, folder, "labels").select("doc_id", "toxic").where(~held_out())
    return learn_lexicon(docs.select("doc_id", "text").join(labels, "doc_id"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of every document, and whether it could have been learned from."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    scored = toxicity(docs, document_lexicon(spark, folder, docs))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page, without menus, notices, adverts, comments and the like."""
    return main_texts(table(spark, folder, "pages"), train(labelled_pages())).select("page_id", "url", "text", "n_chars")


def page_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Every web page written to WARC archives and read back, equal payloads stored once."""
    path = new_work_dir(spark, "archives")
    write_archives(table(spark, folder, "pages"), path)
    captures = stored(assemble_captures(read_archives(spark, path, with_payload=False)), "captures").select(
        "capture_id", F.col("metadata.fields")["page-id"].cast("long").alias("page_id"), "response")
    originals = captures.select(F.col("capture_id").alias("original"), F.col("page_id").alias("refers_to"))
    return captures.join(originals, F.col("response.refers_to") == F.col("original"), "left").select(
        "page_id", "response.payload_bytes", "response.payload_digest", F.col("response.type").alias("record_type"), "refers_to")


def whole_vectors(spark: SparkSession, folder: str, steps: int) -> DataFrame:
    """The stored vectors in steps of 1/`steps` a component; unsound ones are left out."""
    sound = "embedding is not null and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    return table(spark, folder, "embeddings").where(sound).select(
        "vec_id", F.expr(f"transform(embedding, x -> floor({steps} * double(x)))").alias("vector"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """For every twentieth vector, the 20 with the largest inner products, in steps of 1/64 a component."""
    vectors = whole_vectors(spark, folder, 64)
    return exact_top_k(vectors, vectors.where("vec_id % 20 = 0"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector of 64 components with its cluster, one of 40, in steps of 1/256 a component."""
    return centroid_clusters(whole_vectors(spark, folder, 256), clusters=40, rounds=5, width=64)


def document_source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language are from each other, and the terms that set each one apart."""
    return source_divergence(table(spark, folder, "documents"))


#: Weights of the sources in turn, at the start and at the end of training. Their means are 5, 2 and 1.
SOURCE_SCHEDULES = [(7.0, 3.0), (2.0, 2.0), (0.5, 1.5)]


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How often a training mix takes each document and when, in the order of training.

    Sources by name have the schedules in turn: the first ones fade out, the last ones fade in.
    """
    docs = table(spark, folder, "documents")
    # One row per source: the only rows that a single task puts in order.
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(SOURCE_SCHEDULES)
    points = F.array(*[F.array(*[F.struct(F.lit(at).alias("at"), F.lit(w).alias("weight")) for at, w in zip((0.0, 1.0), x)])
                       for x in SOURCE_SCHEDULES])
    schedules = docs.select("source").distinct().select("source", F.element_at(points, turn + 1).alias("schedule"))
    mix = curriculum(docs, schedules).drop("source")
    return mix.orderBy(F.get("positions", F.lit(0)).asc_nulls_last(), "doc_id")
