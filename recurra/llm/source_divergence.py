"""How the sources of a language differ in their words: distances between sources, and each one's own terms.

A term's price in a source depends on its count there alone. So the distance of two sources needs no
list of terms, only their joint table: how many terms have count i in one and count j in the other.
Every source gives a one-hot indicator column for each count level that occurs in it. The matrix of
these columns times its transpose holds the joint tables of all sources at once. It is multiplied in
blocks of terms, exactly, in integers; each block prices its tables and hands on one sum per pair of sources.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recurra.llm.tables import stored

#: Added to every count, so that a term which a source lacks has a price there.
PRIOR = 5
#: Prices are parts of this number, rounded down, plus one.
SCALE = 1_000_000_000
#: Counts in one block of terms, about: its terms times the sources of the language.
BLOCK_COUNTS = 250_000
#: Entries of the product that are added up at once, about.
PRODUCT_ENTRIES = 4_000_000
#: Counts that a task holds before it hands them on.
HELD_TERMS = 400_000
#: Bytes of a text that are split into terms at once.
PIECE_BYTES = 1 << 20

#: A-Z become a-z, other letters and all bytes of other alphabets stay, the rest separates terms.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def _pieces(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text, a piece of it at a time."""
    lo = 0
    while lo < len(text):
        hi = text.find(b" ", lo + PIECE_BYTES)
        hi = hi if hi >= 0 else len(text)
        yield text[lo:hi].split()
        lo = hi


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term by language and source; each group also has a row without a term."""
    held: dict[tuple[str, str], tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))

    def handed_on() -> Iterator[pa.RecordBatch]:
        for (lang, source), (n, docs) in held.items():
            terms = [None, *n]
            for lo in range(0, len(terms), 50_000):
                some = terms[lo:lo + 50_000]
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(pa.scalar(lang, pa.string()), len(some)), pa.repeat(pa.scalar(source, pa.string()), len(some)),
                     pa.array(some, pa.binary()).cast(pa.string()), pa.array([n[t] for t in some], pa.int64()),
                     pa.array([docs[t] for t in some], pa.int64())], names=["lang", "source", "term", "n", "docs"])
        held.clear()

    for batch in batches:
        for lang, source, text in zip(*(batch.column(c) for c in ("lang", "source", "text"))):
            n, docs = held[lang.as_py(), source.as_py()]
            seen: set[bytes] = set()
            for terms in _pieces(text.as_buffer().to_pybytes().translate(_TERM_BYTES)):
                n.update(terms)
                seen.update(terms)
            docs.update(seen)
        if sum(len(n) for n, _ in held.values()) > HELD_TERMS:
            yield from handed_on()
    yield from handed_on()


def _price(n: str, total: str) -> Column:
    """The price of a count in a group with that total, in decimals, as counts times SCALE can exceed a long."""
    return F.expr(f"1 + cast({SCALE} as decimal(11, 0)) * cast({n} + {PRIOR} as decimal(19, 0)) "
                  f"div cast({total} + {PRIOR} * vocabulary as decimal(20, 0))")


def joint_distances(levels: np.ndarray, prices: np.ndarray) -> np.ndarray:
    """For each pair of groups, the sum over all terms of the difference of their prices.

    `levels` has a row per term and a column per group: the term's count there; `prices` has the
    prices of these counts. The one-hot matrix has a column for each group and level that occur
    together. Its product with its transpose is sparse, so it is expanded row by row and equal
    entries are added up: these are the joint tables, which are then priced.
    """
    terms, groups = levels.shape
    out = np.zeros((groups, groups), np.int64)
    if not terms:
        return out
    hot, price, first = np.empty_like(levels), [], [0]
    for g in range(groups):
        _, at, column = np.unique(levels[:, g], return_index=True, return_inverse=True)
        hot[:, g] = column + first[-1]
        price.append(prices[at, g])
        first.append(first[-1] + len(at))
    price, owner = np.concatenate(price), np.repeat(np.arange(groups), np.diff(first))
    some = max(1, PRODUCT_ENTRIES // (terms * groups))
    for lo in range(0, groups, some):
        entries, times = np.unique(hot[:, lo:lo + some, None] * first[-1] + hot[:, None, :], return_counts=True)
        a, b = np.divmod(entries, first[-1])
        np.add.at(out, (owner[a], owner[b]), times * np.abs(price[a] - price[b]))
    return out


def _multiply(table: pa.Table) -> pa.Table:
    """One block of terms of a language: the distances that these terms add."""
    own = table.column("term").is_null().to_numpy()
    n, price = (table.column(c).to_numpy() for c in ("n", "price"))
    source = table.column("source").combine_chunks().dictionary_encode()
    group, names = source.indices.to_numpy(), source.dictionary
    term = table.column("term").combine_chunks().dictionary_encode()
    levels = np.zeros((len(term.dictionary), len(names)), np.int64)
    prices = np.empty_like(levels)
    prices[:, group[own]] = price[own]  # that of terms which the group lacks
    at = term.indices.to_numpy(zero_copy_only=False)[~own].astype(np.int64), group[~own]
    levels[at], prices[at] = n[~own], price[~own]
    a, b = np.divmod(np.arange(len(names) ** 2), len(names))
    return pa.table({"lang": pa.repeat(table.column("lang")[0], len(a)), "source": names.take(pa.array(a)),
                     "item": names.take(pa.array(b)), "value": joint_distances(levels, prices).ravel()})


def source_divergence(docs: DataFrame, min_docs: int = 30, top: int = 50) -> DataFrame:
    """Audit how far the sources of each language are from each other and from the language as a whole.

    Terms are runs of letters and non-ASCII characters, with A-Z as a-z. A language keeps those in at
    least `min_docs` of its documents. A term's price in a group is its share of the group's kept
    terms, smoothed by PRIOR and in parts of SCALE.

    Returns lang, source, part, item, value, rank. Part `pair` has every other source of the language
    with the sum over all kept terms of the difference in price. Part `term` has the `top` terms
    whose price in the source exceeds that in the language, with the excess. Ranks go by falling
    value, then by item.

    Null texts, languages and sources count as ''. A source without kept terms has its pairs, and no
    terms. A language without kept terms has distances of 0. Repeated rows are documents of their own.
    Other columns are ignored; an empty table gives an empty result.
    """
    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    parts = texts.mapInArrow(_count_terms, "lang string, source string, term string, n long, docs long")
    # Dealt by language and term once; sums by source and those over all sources both use that.
    same = Window.partitionBy("lang", "term")
    counts = parts.repartition("lang", "term").groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    counts = counts.select("lang", "source", "term", "n", F.sum("docs").over(same).alias("docs"), F.sum("n").over(same).alias("lang_n"),
                           (F.col("source") == F.min("source").over(same)).alias("once"))
    counts = stored(counts.where(f"term is null or docs >= {min_docs}").drop("docs"), "term-counts")

    once = F.col("once") & F.col("term").isNotNull()
    groups = counts.groupBy("lang", "source").agg(
        F.sum("n").alias("total"), F.count_if(once).alias("terms"), F.sum(F.when(once, F.col("lang_n")).otherwise(0)).alias("words"))
    langs = groups.groupBy("lang").agg(F.sum("terms").alias("vocabulary"), F.sum("words").alias("lang_total"), F.count("*").alias("sources"))
    blocks = F.greatest(F.lit(1), F.least("vocabulary", F.ceil(F.col("vocabulary") * F.col("sources") / BLOCK_COUNTS))).cast("int")
    groups = stored(groups.join(langs, "lang").select("lang", "source", "total", "vocabulary", "lang_total", blocks.alias("blocks")), "term-groups")

    priced = counts.where("term is not null").join(groups, ["lang", "source"]).withColumn("price", _price("n", "total"))
    excess = priced.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
                           (F.col("price") - _price("lang_n", "lang_total")).alias("value")).where("value > 0")
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    terms = excess.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)

    entries = priced.select("lang", "source", "term", "n", "price", F.expr("cast(pmod(xxhash64(term), blocks) as int)").alias("block"))
    # With no term yet, prices need a vocabulary; such a language has nothing to price.
    absent = groups.select("lang", "source", F.lit(None).cast("string").alias("term"), F.lit(0).cast("long").alias("n"),
                           F.when(F.col("vocabulary") > 0, _price("0", "total")).otherwise(0).alias("price"),
                           F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    pairs = entries.unionByName(absent).groupBy("lang", "block").applyInArrow(_multiply, "lang string, source string, item string, value long")
    pairs = pairs.where("source <> item").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value", F.row_number().over(order).alias("rank"))
    return pairs.unionByName(terms)
