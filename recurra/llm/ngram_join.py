"""Similarity join of documents on their word n-grams, as a blocked sparse matrix product.

The matrix has a row per document and a column per n-gram. Only n-grams that several documents
contain can add to an overlap, so the first step keeps those (`shared_keys`). Bounds derived from
the set sizes then discard most documents and pairs before any overlap is counted:

* a document whose shared n-grams are fewer than the threshold's part of its set has no partner;
* two similar sets have a common n-gram among their rarest ones (all but a threshold's part);
* the sizes of two similar sets lie within the threshold of each other.

What is left falls into clusters of documents connected by such rare n-grams. A cluster's rows are
cut into blocks, and each pair of blocks accumulates its overlap counts in one task. Tasks hand on
link counts and a spanning forest, never the pairs themselves.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recurra.llm.components import components
from recurra.llm.shared_keys import block_count, repeated_keys
from recurra.llm.tables import stored
from recurra.llm.words import mix, shingle_hashes, word_hashes

#: N-gram entries of one block of documents, about.
BLOCK_ENTRIES = 1_000_000
#: Documents of one block, about: two blocks have a matrix of overlaps with a cell per pair.
BLOCK_DOCUMENTS = 2_500

_HEAD = np.dtype([("id", np.int64), ("n", np.int64), ("a", np.uint64), ("b", np.uint64)])
_SETS = "doc_id long, n_shingles long, set_a long, set_b long, rare array<long>, shared binary"


def _sets(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Per document: the size and digest of its n-gram set and, if it can have a partner, what joins need."""

    def keys_of(piece: pa.RecordBatch):
        words, _, _, first = word_hashes(piece.column("text"))
        sets = [np.unique(shingle_hashes(words[a:b], width)) for a, b in zip(first[:-1], first[1:])]
        head = np.empty(len(sets), _HEAD)
        head["id"] = piece.column("doc_id").to_numpy(zero_copy_only=False)
        head["n"] = [len(s) for s in sets]
        head["a"] = [s.sum(dtype=np.uint64) for s in sets]
        head["b"] = [mix(s + np.uint64(1)).sum(dtype=np.uint64) for s in sets]
        keys = np.concatenate(sets)
        rows = np.repeat(np.arange(len(sets), dtype=np.uint64), head["n"])
        return {"places": rows, "keys": keys}, head.tobytes()

    def finish(found: dict[str, np.ndarray], head: bytes) -> pa.Table:
        docs = np.frombuffer(head, _HEAD)
        by = np.lexsort((found["keys"], found["commonness"], found["places"]))
        keys, rows = found["keys"][by].view(np.int64), found["places"][by].astype(np.int64)
        cuts = np.searchsorted(rows, np.arange(len(docs) + 1))
        rare: list = [None] * len(docs)
        shared: list = [None] * len(docs)
        for i, n in enumerate(docs["n"].tolist()):
            own = keys[cuts[i]:cuts[i + 1]]
            spare = len(own) - -(-n * percent // 100)  # shared n-grams that a partner may lack
            if n and spare >= 0:
                rare[i], shared[i] = own[:spare + 1], own.tobytes()
        return pa.table({"doc_id": docs["id"], "n_shingles": docs["n"], "set_a": docs["a"].view(np.int64),
                         "set_b": docs["b"].view(np.int64), "rare": pa.array(rare, pa.list_(pa.int64())),
                         "shared": pa.array(shared, pa.binary())})

    blocks = block_count(docs, "text", 6.5)
    return repeated_keys(docs, "text", blocks, keys_of, finish, _SETS, short=True)


def overlaps(a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
    """Overlap counts of every set in `a` with every set in `b`: a product of two 0/1 matrices.

    Columns that many rows have are multiplied as dense matrices, the others pair by pair.
    """
    rows_a = np.repeat(np.arange(len(a)), [len(x) for x in a])
    rows_b = np.repeat(np.arange(len(b)), [len(x) for x in b])
    keys, column = np.unique(np.concatenate([*a, *b]), return_inverse=True)
    col_a, col_b = column[:len(rows_a)], column[len(rows_a):]
    n_a, n_b = np.bincount(col_a, minlength=len(keys)), np.bincount(col_b, minlength=len(keys))
    total = np.zeros(len(a) * len(b), dtype=np.int64)
    dense = np.flatnonzero(n_a * n_b > max(16, len(a) * len(b) // 64))
    out = total.reshape(len(a), len(b))
    for lo in range(0, len(dense), 2048):
        place = np.full(len(keys), -1)
        place[dense[lo:lo + 2048]] = np.arange(len(dense[lo:lo + 2048]))
        left, right = (np.zeros((n, len(dense[lo:lo + 2048])), np.float32) for n in (len(a), len(b)))
        for m, rows, cols in ((left, rows_a, place[col_a]), (right, rows_b, place[col_b])):
            m[rows[cols >= 0], cols[cols >= 0]] = 1
        out += (left @ right.T).astype(np.int64)
    n_a[dense] = 0
    by_b = np.argsort(col_b, kind="stable")
    start_b = np.cumsum(n_b) - n_b
    for lo in range(0, len(rows_a), 1 << 16):
        rows, cols = rows_a[lo:lo + (1 << 16)], col_a[lo:lo + (1 << 16)]
        rows, cols = rows[n_a[cols] > 0], cols[n_a[cols] > 0]
        times = n_b[cols]
        within = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        partner = rows_b[by_b[np.repeat(start_b[cols], times) + within]]
        total += np.bincount(np.repeat(rows, times) * len(b) + partner, minlength=len(total))
    return out


def _forest(linked: np.ndarray, ids_a: np.ndarray, ids_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each document of two blocks with the smallest id that links within them lead to."""
    label_a, label_b = ids_a.copy(), ids_b.copy()
    left, right = np.nonzero(linked)
    while len(left):
        old = label_a.sum(dtype=np.float64), label_b.sum(dtype=np.float64)
        np.minimum.at(label_b, right, label_a[left])
        np.minimum.at(label_a, left, label_b[right])
        if (label_a.sum(dtype=np.float64), label_b.sum(dtype=np.float64)) == old:
            break
    return np.concatenate((ids_a, ids_b)), np.concatenate((label_a, label_b))


def _multiply(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = ((r["pair"], r["side"], r) for b in batches for r in b.to_pylist())
        ids, roots, links = [], [], []
        for _, group in itertools.groupby(rows, key=lambda r: r[0]):
            sides: tuple[list, list] = ([], [])
            one = False  # a block paired with itself
            for _, side, r in group:
                sides[side].append(r)
                one = r["itself"]
            a, b = sides[0], sides[0] if one else sides[1]
            if not a or not b or (one and len(a) < 2):
                continue
            sets = [[np.frombuffer(r["shared"], np.int64) for r in x] for x in (a, b)]
            n_a, n_b, id_a, id_b, m_a, m_b = (np.array([r[k] for r in x]) for k in ("n", "doc_id", "copies") for x in (a, b))
            both = overlaps(*sets)
            linked = 100 * both >= percent * (n_a[:, None] + n_b[None, :] - both)
            if one:
                np.fill_diagonal(linked, False)
            node, root = _forest(linked, id_a, id_b)
            degree = np.concatenate((linked @ m_b, np.zeros(len(b), np.int64) if one else m_a @ linked))
            keep = degree > 0
            ids.append(node[keep]), roots.append(root[keep]), links.append(degree[keep])
            if len(ids) >= 1000:
                yield pa.RecordBatch.from_arrays([np.concatenate(x) for x in (ids, roots, links)], names=["a", "b", "links"])
                ids, roots, links = [], [], []
        if ids:
            yield pa.RecordBatch.from_arrays([np.concatenate(x) for x in (ids, roots, links)], names=["a", "b", "links"])
    return run


def _block_pairs(members: DataFrame, clusters: DataFrame, percent: int) -> DataFrame:
    """Copy each document to the pairs of blocks that it belongs to.

    Blocks are slices of a band of set sizes. Bands are as wide as the threshold allows two similar
    sets to differ, so that a band only meets itself and the next one.
    """
    step = math.log(100 / percent) if percent < 100 else 1.0
    sized = members.select("doc_id", "set_a", F.floor(F.log("n") / step + 1e-9).alias("band"),
                           (F.length("shared") / 8).alias("size")).join(clusters, "doc_id")
    sums = sized.groupBy("cluster").agg(F.sum("size").alias("total"))
    small = F.col("total") <= BLOCK_ENTRIES
    sized = sized.join(sums, "cluster").withColumn("band", F.when(small, 0).otherwise(F.col("band")))
    slices = F.ceil(F.greatest(F.sum("size") / BLOCK_ENTRIES, F.count("*") / BLOCK_DOCUMENTS))
    bands = sized.groupBy("cluster", "band").agg(slices.cast("int").alias("slices"))
    around = bands.select("cluster", (F.col("band") - 1).alias("band"), F.col("slices").alias("above"))
    below = bands.select("cluster", (F.col("band") + 1).alias("band"), F.col("slices").alias("under"))
    bands = bands.join(around, ["cluster", "band"], "left").join(below, ["cluster", "band"], "left")
    sized = sized.join(bands, ["cluster", "band"]).withColumn("slice", F.pmod(F.xxhash64("doc_id"), "slices").cast("int"))
    pair = "struct(band + {0} as lower, {1} as i, band + {2} as upper, {3} as j, {4} as side)"
    every = "transform(sequence(0, {0} - 1), k -> {1})"
    own = every.format("slices", pair.format(0, "least(slice, k)", 0, "greatest(slice, k)", "if(slice <= k, 0, 1)"))
    up = every.format("above", pair.format(0, "slice", 1, "k", 0))
    down = every.format("under", pair.format(-1, "k", 0, "slice", 1))
    places = F.expr(f"concat({own}, if(above is null, array(), {up}), if(under is null, array(), {down}))")
    places = sized.select("cluster", "doc_id", "set_a", F.explode(places).alias("p")).select(
        F.xxhash64("cluster", "p.lower", "p.i", "p.upper", "p.j").alias("pair"), F.col("p.side").alias("side"),
        F.expr("p.lower = p.upper and p.i = p.j").alias("itself"), "doc_id", "set_a")
    return places.join(members.select("doc_id", "set_a", "n", "copies", "shared"), ["doc_id", "set_a"]).drop("set_a")


def similar_documents(docs: DataFrame, width: int = 5, percent: int = 75) -> DataFrame:
    """Group documents whose sets of word n-grams are similar.

    Words are runs of characters other than ASCII white space, with A-Z as a-z. A text of fewer than
    `width` words is one n-gram. Two documents link when their overlap is at least `percent` of
    their union. Groups are what links connect, also over several steps.

    Returns per row with an id: doc_id, n_shingles (set size), component_id (smallest id of the
    group) and n_links (documents it links with). Null, empty and blank texts have an empty set and
    link with nothing. Rows without an id are left out. Repeated rows are documents of their own and
    link with each other. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    sets = stored(_sets(docs, width, percent), "ngram-sets")
    classes = sets.where("n_shingles > 0").groupBy("set_a", "set_b").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("copies"))
    members = sets.where("shared is not null").join(classes, ["set_a", "set_b"]).where("doc_id = first_id").dropDuplicates(
        ["doc_id", "set_a", "set_b"]).select("doc_id", "set_a", F.col("n_shingles").alias("n"), "copies", "rare", "shared")
    members = stored(members, "ngram-members")
    rare = members.select("doc_id", F.explode("rare").alias("key"))
    hubs = rare.groupBy("key").agg(F.min("doc_id").alias("hub"), F.count("*").alias("n")).where("n > 1")
    near = components(rare.join(hubs, "key").select(F.col("doc_id").alias("a"), F.col("hub").alias("b")))
    near = near.select(F.col("node").alias("doc_id"), F.col("component").alias("cluster"))
    pairs = _block_pairs(members, near, percent)
    pairs = pairs.repartition("pair").sortWithinPartitions("pair")
    links = stored(pairs.mapInArrow(_multiply(percent), "a long, b long, links long"), "ngram-links")
    groups = components(links.select("a", "b")).select(F.col("node").alias("first_id"), F.col("component").alias("root"))
    degrees = links.groupBy(F.col("a").alias("first_id")).agg(F.sum("links").alias("links"))
    classes = classes.join(groups, "first_id", "left").join(degrees, "first_id", "left")
    return sets.select("doc_id", "n_shingles", "set_a", "set_b").join(classes, ["set_a", "set_b"], "left").select(
        "doc_id", "n_shingles", F.coalesce("root", "first_id", "doc_id").alias("component_id"),
        (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"))
