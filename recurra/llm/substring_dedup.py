"""Find passages that repeat across documents by content-defined chunking, and cut the later copies.

A gear rolling hash runs over the words of a text; a chunk ends where the hash is the largest of
its neighbourhood. Cuts thus depend on the words around them alone: after an insertion or at the
start of a copied passage, chunks fall into step again within a few words. Single chunks are common
phrases, so what is compared by digest (`shared_keys`) are windows: as many chunks in a row as make
a passage. A window that a smaller id also contains is repeated, and windows that meet are joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recurra.llm.shared_keys import block_count, repeated_keys
from recurra.llm.words import mix, running_hashes, word_hashes

#: A chunk ends where the hash is the largest among this many words on both sides.
REACH = 2
#: Longest chunk in words, for texts that repeat one word.
LONGEST = 31
_FACTORS = mix(np.arange(501, 501 + LONGEST + 1, dtype=np.uint64)) | np.uint64(1)


def chunks(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, number of words and digest of every chunk of the texts that start at `first`."""
    n = len(words)
    if not n:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), words
    gear = words.copy()
    gear[1:] += words[:-1] << np.uint64(1)  # the window is this word and the one before
    starts = first[:-1][np.diff(first) > 0]
    gear[starts] = words[starts]
    top = np.ones(n, dtype=bool)
    for k in range(1, REACH + 1):
        top[k:] &= gear[k:] > gear[:-k]
        top[:-k] &= gear[:-k] >= gear[k:]
    cut = np.zeros(n + 1, dtype=bool)  # a chunk starts here
    cut[1:] = top
    cut[starts] = True
    at = np.flatnonzero(cut[:n])
    length = np.diff(np.append(at, n))
    parts = -(-length // LONGEST)
    if len(parts) and parts.max() > 1:
        within = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        at = np.repeat(at, parts) + within * LONGEST
        length = np.diff(np.append(at, n))
    place = np.arange(n) - np.repeat(at, length)
    return at, length, mix(np.add.reduceat(words * _FACTORS[place], at) + length.astype(np.uint64))


def windows(digest: np.ndarray, length: np.ndarray, row: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """The chunks at which windows start, and for each the chunk after its end.

    A window is the shortest run of chunks of one text whose different chunks have `min_words` words.
    """
    chunk, size = digest.tolist(), length.tolist()
    ends = np.zeros(len(chunk), np.int64)
    cuts = np.flatnonzero(np.diff(row, prepend=-1, append=-1)).tolist() if len(row) else []
    for first, last in zip(cuts[:-1], cuts[1:]):
        held: dict[int, int] = {}
        total, end = 0, first
        for start in range(first, last):
            while total < min_words and end < last:
                times = held.get(chunk[end], 0)
                held[chunk[end]] = times + 1
                if not times:
                    total += size[end]
                end += 1
            if total < min_words:
                break
            ends[start] = end
            held[chunk[start]] -= 1
            if not held[chunk[start]]:
                total -= size[start]
    starts = np.flatnonzero(ends)
    return starts, ends[starts]


def repeated_passages(docs: DataFrame, min_words: int = 30) -> DataFrame:
    """Passages of each document that a document with a smaller id also contains.

    Each of its words lies in a run of at least `min_words` words that one such document holds as a
    whole. Chunks that occur in the run several times count once, so a short line repeated many times
    isn't a long passage. Up to about 20 words at the edges of a copied passage lie in chunks that
    differ, so the default of 30 words finds copies of 50 words and more. Texts that a document
    repeats within itself stay.

    Returns doc_id, text_key (xxhash64 of the text), first_word and n_words (position in the text's
    words, runs of characters other than ASCII white space), source_id (the first document with
    the run that starts the passage). Null and empty texts have no passages; rows without an id are left out.
    """

    def keys_of(piece: pa.RecordBatch):
        words, _, _, first = word_hashes(piece.column("text"))
        at, length, digest = chunks(words, first)
        row = np.searchsorted(first, at, side="right") - 1
        start, end = windows(digest, length, row, min_words)
        ids = piece.column("doc_id").to_numpy(zero_copy_only=False)
        keys = piece.column("text_key").to_numpy(zero_copy_only=False)
        n_words = (at + length)[end - 1] - at[start]
        place = at[start] << 32 | n_words  # counted over the whole piece, as rows can repeat an id
        head = np.stack([first[:-1], keys]).astype(np.int64).tobytes()
        return {"ids": ids[row[start]], "places": place.astype(np.uint64), "keys": running_hashes(digest, start, end)}, head

    def finish(found: dict[str, np.ndarray], head: bytes) -> pa.Table:
        first, keys = np.frombuffer(head, np.int64).reshape(2, -1)
        later = found["first_ids"] < found["ids"]
        x = {k: v[later] for k, v in found.items()}
        start = (x["places"] >> np.uint64(32)).astype(np.int64)
        end = start + (x["places"] & np.uint64(0xFFFFFFFF)).astype(np.int64)
        row = np.searchsorted(first, start, side="right") - 1
        fresh = np.ones(len(start), dtype=bool)
        fresh[1:] = (row[1:] != row[:-1]) | (start[1:] > end[:-1])
        at, last = np.flatnonzero(fresh), np.flatnonzero(np.append(fresh[1:], True)[:len(fresh)])
        return pa.table({"doc_id": x["ids"][at], "text_key": keys[row[at]], "first_word": start[at] - first[row[at]],
                         "n_words": end[last] - start[at], "source_id": x["first_ids"][at]})

    docs = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_key")).where("doc_id is not null")
    return repeated_keys(docs, "text", block_count(docs, "text", 30), keys_of, finish,
                         "doc_id long, text_key long, first_word long, n_words long, source_id long", with_ids=True)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, spans = batch.column("text").to_pylist(), batch.column("_spans").to_pylist()
        _, starts, ends, first = word_hashes(batch.column("text"))
        for i, own in enumerate(spans):
            if own:
                raw, done, kept = texts[i].encode(), 0, []
                for a, n in sorted((s["first_word"], s["n_words"]) for s in own):
                    kept.append(raw[done:starts[first[i] + a]])
                    done = ends[first[i] + a + n - 1]
                texts[i] = b"".join([*kept, raw[done:]]).decode()
        at = batch.schema.get_field_index("text")
        yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type)).drop_columns(["_spans"])


def without_repeats(docs: DataFrame, min_words: int = 30) -> DataFrame:
    """The documents without the passages that `repeated_passages` reports; all columns and rows stay."""
    spans = repeated_passages(docs, min_words).groupBy(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).agg(
        F.collect_set(F.struct("first_word", "n_words")).alias("_spans"))
    same: Column = (F.col("doc_id") == F.col("_id")) & (F.xxhash64("text") == F.col("_key"))
    return docs.join(spans, same, "left").drop("_id", "_key").mapInArrow(_cut, docs.schema)
