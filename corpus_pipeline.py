"""A corpus made ready for training: five stages, each written as a table that the next one reads.

Toxic documents go, one document of each group of near copies stays, passages that earlier documents
hold are cut, documents with benchmark items go, and the rest is encoded.

All stages keep rows with nulls, repeated rows and rows without an id of their own, unless they are
dropped for their text. Null and empty texts are never dropped or cut. Stages give empty tables for
empty tables. Columns other than doc_id and text may have any names and pass through unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recurra.llm.bpe import encode_texts
from recurra.llm.decontamination import contaminated
from recurra.llm.ngram_join import similar_documents
from recurra.llm.queries import WORD_VOCABULARY, document_lexicon, tokenizer_file
from recurra.llm.substring_dedup import without_repeats
from recurra.llm.tables import settled, stored, table
from recurra.llm.toxicity import toxicity


def plain(docs: DataFrame) -> DataFrame:
    """The documents with other columns under names that no operator uses."""
    return docs.toDF(*(c if c in ("doc_id", "text") else f"column_{i}" for i, c in enumerate(docs.columns)))


def restored(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """Rows of `plain` or `with_keys` with the columns of `docs` again."""
    if "own_id" in rows.columns:
        rows = rows.drop("doc_id").withColumnRenamed("own_id", "doc_id")
    return rows.select(plain(docs).columns).toDF(*docs.columns)


def with_keys(docs: DataFrame) -> DataFrame:
    """The documents with a number of their own as doc_id, and what it was as own_id.

    Where all rows have different ids, these serve. Otherwise rows are numbered in the order of their
    ids, those without one last, so that they are compared like all others. The numbered rows are
    written, so that all later reads agree.
    """
    docs = plain(docs).withColumn("own_id", F.col("doc_id"))
    key = F.col("doc_id").cast("long")
    n = docs.agg(F.count("*").alias("rows"), F.count_distinct(key).alias("ids")).first()
    if n.rows == n.ids:
        return docs.withColumn("doc_id", key)
    # The place in the input splits ids that many rows share between tasks.
    docs = docs.withColumn("place", F.monotonically_increasing_id()).sort(F.col("own_id").asc_nulls_last(), "place").drop("place")
    return stored(docs.withColumn("doc_id", F.monotonically_increasing_id()), "corpus-keys")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a toxicity score below 0.5."""
    lexicon = document_lexicon(spark, sf_dir, docs)
    return restored(toxicity(plain(docs), lexicon).where("score < 0.5 or trim(coalesce(text, '')) = ''"), docs)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near copies, the document with the smallest id."""
    keyed = with_keys(docs)
    extra = settled(spark, "near-copies", lambda: similar_documents(keyed).where("doc_id <> component_id").select("doc_id"))
    return restored(keyed.join(extra, "doc_id", "left_anti"), docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the passages that documents with smaller ids hold too. A column n_chars is renewed."""
    cut = restored(without_repeats(with_keys(docs)), docs)
    if "n_chars" not in docs.columns:
        return cut
    return cut.withColumn("n_chars", F.when(F.col("text").isNull(), F.col("n_chars")).otherwise(F.length("text")).cast(docs.schema["n_chars"].dataType))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    keyed = with_keys(docs)
    leaks = settled(spark, "leaks", lambda: contaminated(keyed, table(spark, sf_dir, "benchmark")).select("doc_id").distinct())
    return restored(keyed.join(leaks, "doc_id", "left_anti"), docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids, their number and digests in place of the texts. Stored columns of these names are replaced."""
    return encode_texts(docs, tokenizer_file(WORD_VOCABULARY), reuse=False)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", keep_one_of_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_contaminated),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table of documents; the last one's table is the result."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
