"""Mix sources to target weights that change over the course of training.

A source's schedule gives its weight at each point of training time, from 0 to 1. Its integral says
how many words of the source the mix wants in all, and how many up to each point. Inverted, it turns
a place in the running word count of the source's shuffled documents into the position in training
at which that place is reached. Sorting by position interleaves the sources as scheduled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recurra.llm.tables import stored
from recurra.llm.words import text_bytes, word_spans

#: Documents of one source that one task puts in order, about.
BUCKET_DOCUMENTS = 1_000


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = text_bytes(batch.column("text"))
        starts, _ = word_spans(data, offsets)
        size = np.diff(np.searchsorted(starts, offsets)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("source"), pa.array(size)], names=["doc_id", "source", "size"])


def document_sizes(docs: DataFrame) -> DataFrame:
    """doc_id, source and size (words: runs of characters other than ASCII white space) of every document."""
    return docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), F.col("text").cast("string")).mapInArrow(
        _word_counts, "doc_id long, source string, size long")


def integrated(schedules: DataFrame) -> DataFrame:
    """Each source's `weight`, the integral of its schedule, and `steps`, from which it can be inverted.

    `schedules` has source and schedule array<struct<at double, weight double>>: weights at points of
    time from 0 to 1 in ascending order, with straight lines between them and level ends.
    """
    ends = F.expr("concat(array(named_struct('at', 0D, 'weight', schedule[0].weight)), schedule, "
                  "array(named_struct('at', 1D, 'weight', element_at(schedule, -1).weight)))")
    steps = F.expr("""transform(slice(points, 1, size(points) - 1), (p, i) -> named_struct('at', p.at, 'weight', p.weight,
        'length', points[i + 1].at - p.at, 'rise', points[i + 1].weight - p.weight,
        'area', (points[i + 1].at - p.at) * (points[i + 1].weight + p.weight) / 2))""")
    before = F.expr("transform(steps, (s, i) -> struct(s.at, s.weight, s.length, s.rise, s.area, "
                    "aggregate(slice(steps, 1, i), 0D, (a, x) -> a + x.area) as before))")
    return schedules.select("source", ends.alias("points")).select("source", steps.alias("steps")).select(
        "source", F.expr("aggregate(steps, 0D, (a, s) -> a + s.area)").alias("weight"), before.alias("steps"))


def targets(sources: DataFrame, repeats: int) -> DataFrame:
    """Share the words of all sources by weight, none of them beyond `repeats` times its own.

    `sources` has source, weight and source_size. What a source can't take goes to the others by
    their weights, again and again until no target is too large. Adds `target`.
    """
    limit = F.col("source_size") * repeats
    level, full = 0.0, -1
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    while True:
        # A source is full at a level of words for each unit of weight; the level only rises.
        is_full = F.col("weight") * level >= limit
        x = sources.agg(F.count_if(is_full).alias("full"), F.sum(F.when(is_full, limit).otherwise(0)).alias("taken"),
                        F.sum(F.when(is_full, 0.0).otherwise(F.col("weight"))).alias("weight")).first()
        if x.full in (full, None) or not x.weight:
            return sources.withColumn("target", F.when(is_full, limit).otherwise(F.col("weight") * level).cast("double"))
        full, level = x.full, (total - x.taken) / x.weight


#: When in training the mix reaches each of `places` in a source's running word count: the cumulative
#: demand, inverted. Within a step it is quadratic in time; this form of its root also holds for level steps.
_POSITIONS = """transform(transform(transform(places,
    p -> p / target * weight),
    a -> struct(a, element_at(filter(steps, s -> s.before <= a and s.area > 0), -1) as s)),
    x -> least(1D, x.s.at + coalesce(try_divide(2 * (x.a - x.s.before), x.s.weight
        + sqrt(greatest(0D, x.s.weight * x.s.weight + 2 * x.s.rise / x.s.length * (x.a - x.s.before)))), 0D)))"""


def curriculum(docs: DataFrame, schedules: DataFrame, repeats: int = 3) -> DataFrame:
    """Assign training positions to documents, so that sources are mixed as their schedules say.

    The mix has as many words as all documents together. A source's target is its share of them by the
    integral of its schedule, but at most `repeats` times its own words. Its documents are taken in an
    order given by their ids, from the start again after the last one, until the target is met; the
    document in which that happens is taken up to there.

    `schedules` has source and schedule, as in `integrated`. Returns doc_id, source, size (words),
    source_size, target, taken (words that the mix takes of the document, repeats counted) and
    positions (when in training, from 0 to 1, each take begins). To train, sort by position.

    Null and empty texts have no words and are never taken. A null source is a source like others.
    Sources without a schedule aren't taken. Repeated rows are documents of their own. Other columns
    are ignored.
    """
    sized = stored(document_sizes(docs), "mix-sizes")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    plan = integrated(schedules).withColumnRenamed("source", "name")
    sources = stored(sources.join(plan, F.col("source").eqNullSafe(F.col("name")), "left").drop("name").fillna(0.0, ["weight"]), "mix-sources")
    sources = stored(targets(sources, repeats).withColumn("buckets", F.ceil(F.col("documents") / BUCKET_DOCUMENTS)), "mix-targets")

    order = F.xxhash64("doc_id", "size")
    dealt = sized.join(sources.select(F.col("source").alias("name"), "buckets"), F.col("source").eqNullSafe(F.col("name"))).select(
        "doc_id", "source", "size", order.alias("key"), F.pmod(order, "buckets").alias("bucket"))
    # The running word count of a source: that of its buckets, and of the documents within each.
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    buckets = dealt.groupBy("source", "bucket").agg(F.sum("size").alias("size")).select(
        F.col("source").alias("name"), F.col("bucket").alias("own"), F.coalesce(F.sum("size").over(
            before.partitionBy("source").orderBy("bucket")), F.lit(0)).alias("first"))
    within = F.sum("size").over(before.partitionBy("source", "bucket").orderBy("key", "doc_id", "size"))
    placed = dealt.withColumn("within", F.coalesce(within, F.lit(0))).join(
        buckets, F.col("source").eqNullSafe(F.col("name")) & (F.col("bucket") == F.col("own"))).select(
        "doc_id", "source", "size", (F.col("first") + F.col("within")).alias("start"))
    mixed = placed.join(sources.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name")))
    wanted = "cast(round(target) as long)"
    every = f"filter(transform(sequence(0, {repeats}), e -> e * source_size + start), p -> size > 0 and p < {wanted})"
    return mixed.withColumn("places", F.expr(every)).select(
        "doc_id", "source", "size", "source_size", "target",
        F.expr(f"aggregate(places, 0L, (n, p) -> n + least(size, {wanted} - p))").alias("taken"), F.expr(_POSITIONS).alias("positions"))


def training_order(mix: DataFrame) -> DataFrame:
    """A row for each time that the mix takes a document, sorted by its position in training."""
    return mix.withColumn("position", F.explode("positions")).drop("positions").orderBy("position", "doc_id")
