"""Find benchmark items in training documents by spaced seeds, tolerating substituted words.

A spaced seed hashes some words of a window and ignores the others, by a fixed mask. A copy whose
substituted words fall on ignored places still has the item's hash. The masks follow from the
length of an item: however the substitutions that are allowed fall, some seed stays whole. Documents
are scanned against a table of the items' hashes; around each hit, the words of both texts are
compared.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recurra.llm.tables import slices
from recurra.llm.words import mix, word_hashes

#: Words in a row that form a group, and groups of a seed. Items get the first layout that finds all copies.
LAYOUTS = ((2, 3), (1, 4), (1, 3), (1, 2), (1, 1))
#: Text of benchmark items that is sent to all tasks at once; larger sets are searched in turns.
BLOCK_BYTES = 8 << 20
#: Hits, or words around them, that are compared at once.
PORTION = 1 << 20

_FILTER_BITS = 22
_FACTORS = mix(np.arange(301, 310, dtype=np.uint64)) | np.uint64(1)


def reach(length: int, needed: int, share: Fraction, width: int, groups: int) -> int | None:
    """How far apart the groups of a seed can be (first to last) that survives in every copy.

    A copy is a stretch of the item with `needed` equal words or more and at least `share` of them
    equal. The item is cut into groups of `width` words, and each substitution spoils one of them at
    most. None if a copy can be left with fewer than `groups` whole groups.
    """
    words = np.arange(needed, length + 1)
    spoiled = np.minimum(words - needed, words * (share.denominator - share.numerator) // share.denominator)
    inside = np.where(words == length, length // width, (words - width + 1) // width)
    whole = inside - spoiled
    if whole.min() < groups:
        return None
    if groups == 1:
        return 0
    # Seeds laid end to end, each from the last group of the one before, fit in the stretch.
    seeds_in_row, rest = np.divmod(whole - 1, groups - 1)
    return int(((inside - 1 - rest) // seeds_in_row).max())


def seeds(words: np.ndarray, masks: list[tuple[int, ...]]) -> Iterator[np.ndarray]:
    """For each mask (group width, then where its groups start) the hash at every position that has room for it."""
    for width, same in itertools.groupby(masks, key=lambda m: m[0]):
        n = max(0, len(words) - width + 1)
        group = sum((words[k:k + n] * _FACTORS[k] for k in range(width)), np.zeros(n, np.uint64))
        scaled: list[np.ndarray] = []
        for mask in same:
            while len(scaled) < len(mask) - 1:
                scaled.append(group * _FACTORS[width + len(scaled)])
            room = max(0, n - mask[-1])
            total = np.zeros(room, np.uint64)
            for part, at in zip(scaled, mask[1:]):
                total += part[at:at + room]
            yield total


def portions(sizes: np.ndarray) -> Iterator[slice]:
    """Cut a row of sizes into ranges that sum to about PORTION each."""
    if len(sizes):
        cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // PORTION, prepend=-1, append=-1))
        yield from map(slice, cuts[:-1].tolist(), cuts[1:].tolist())


def within(sizes: np.ndarray) -> np.ndarray:
    """0, 1, 2, ... up to each size, in a row."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


class Items:
    """Words and seed table of some benchmark items."""

    def __init__(self, ids: list[int], texts: list[str], shortest: int, min_words: int, share: Fraction):
        self.ids = np.array(ids, dtype=np.int64)
        self.words, _, _, self.first = word_hashes(pa.array(texts, pa.string()))
        self.lengths = np.diff(self.first)
        #: Equal words that a copy of the item has at least.
        self.needed = np.minimum(min_words, -(-self.lengths * share.numerator // share.denominator))
        kinds, kind = np.unique(self.lengths, return_inverse=True)
        users: dict[tuple[int, ...], list[int]] = {}
        for k, length in enumerate(kinds.tolist()):
            if length >= max(1, shortest):
                needed = max(1, min(min_words, -(-length * share.numerator // share.denominator)))
                (width, groups), far = next((x, far) for x in LAYOUTS if (far := reach(length, needed, share, *x)) is not None)
                for more in itertools.combinations(range(1, far + 1), groups - 1):
                    users.setdefault((width, 0, *(width * m for m in more)), []).append(k)
        self.masks = sorted(users)
        item = np.repeat(np.arange(len(self.lengths)), self.lengths)
        start, left = within(self.lengths), np.repeat(self.lengths, self.lengths) - within(self.lengths)
        hashes, places = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for mask, own in zip(self.masks, seeds(self.words, self.masks)):
            uses = np.isin(np.arange(len(kinds)), users[mask])[kind]
            at = np.flatnonzero((uses[item] & (start % mask[0] == 0) & (left >= mask[-1] + mask[0]))[:len(own)])
            hashes.append(own[at])
            places.append(at)
        self.hashes, self.places = np.concatenate(hashes), np.concatenate(places)
        order = np.argsort(self.hashes, kind="stable")
        self.hashes, self.places = self.hashes[order], self.places[order]
        self.seen = np.zeros(1 << _FILTER_BITS, dtype=bool)
        self.seen[self.hashes >> np.uint64(64 - _FILTER_BITS)] = True

    def hits(self, words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Positions in `words` and in the items' words where windows have the same seed."""
        for own in seeds(words, self.masks):
            at = np.flatnonzero(self.seen[own >> np.uint64(64 - _FILTER_BITS)])
            lo, hi = (np.searchsorted(self.hashes, own[at], side=s) for s in ("left", "right"))
            times = hi - lo
            for some in portions(times):
                yield np.repeat(at[some], times[some]), self.places[np.repeat(lo[some], times[some]) + within(times[some])]

    def alignments(self, words: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Rows of document, item and shift between them that have as many equal words as a copy needs."""
        lines = [np.zeros((0, 3), np.int64)]
        for at, place in self.hits(words):
            doc = np.searchsorted(first, at, side="right") - 1
            item = np.searchsorted(self.first, place, side="right") - 1
            shift = (at - first[doc]) - (place - self.first[item])
            by = np.lexsort((shift, item, doc))
            line = np.stack([doc, item, shift], axis=1)[by]
            line = line[np.concatenate(([True], (line[1:] != line[:-1]).any(axis=1)))[:len(line)]]
            doc, item, shift = line.T
            lo = np.maximum(0, -shift)
            size = np.minimum(self.lengths[item], first[doc + 1] - first[doc] - shift) - lo
            for some in portions(size):
                n, step = size[some], within(size[some])
                equal = (words[np.repeat((first[doc] + shift + lo)[some], n) + step]
                         == self.words[np.repeat((self.first[item] + lo)[some], n) + step])
                count = np.add.reduceat(equal, np.cumsum(n) - n, dtype=np.int64)
                lines.append(line[some][count >= self.needed[item[some]]])
        return np.unique(np.concatenate(lines), axis=0)


def longest_stretch(equal: np.ndarray, share: Fraction) -> tuple[int, int]:
    """Start and end of the longest stretch with at least `share` equal words, without other words at its ends."""
    sums = np.concatenate(([0], np.cumsum(np.where(equal, share.denominator, 0) - share.numerator)))
    low = np.minimum.accumulate(sums)
    start = np.searchsorted(-low, -sums)  # for each end, the first start from which the share is reached
    end = int(np.argmax(np.arange(len(sums)) - start))
    inside = np.flatnonzero(equal[start[end]:end]) + start[end]
    return (int(inside[0]), int(inside[-1]) + 1) if len(inside) else (0, 0)


def contaminated(docs: DataFrame, items: DataFrame, min_words: int = 13, min_equal: float = 0.8,
                 shortest: int = 5) -> DataFrame:
    """Documents that contain benchmark items, or stretches of them with some words substituted.

    `docs` has doc_id and text, `items` has item_id and text. A stretch counts when at least
    `min_words` of its words are equal (`min_equal` of the item, if that is less) and at least the
    share `min_equal` of the words within it. Items of fewer than `shortest` words can't be told
    from common phrases and are not searched.

    Returns one row per document and item, for the longest stretch (ties: the first): doc_id,
    item_id, first_word (position in the document's words), n_words, n_equal. Null and empty texts
    match nothing; rows without an id are left out; repeated items are reported once per id.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
    items = items.select(F.col("item_id").cast("long"), "text").where("item_id is not null and text is not null")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    turns = -(-total // BLOCK_BYTES) or 1
    share = Fraction(min_equal).limit_denominator(1000)
    found = None
    for turn in range(turns):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(turns)) == turn).collect()
        table = docs.sparkSession.sparkContext.broadcast(
            Items(*map(list, zip(*block)) if block else ([], []), shortest, min_words, share))
        part = docs.mapInArrow(_search(table, min_words, share),
                               "doc_id long, item_id long, first_word long, n_words long, n_equal long")
        found = part if found is None else found.union(part)
    best = F.max(F.struct("n_equal", (-F.col("first_word")).alias("at"), "n_words")).alias("b")
    return found.groupBy("doc_id", "item_id").agg(best).select(
        "doc_id", "item_id", (-F.col("b.at")).alias("first_word"), "b.n_words", "b.n_equal")


def _search(table, min_words: int, share: Fraction):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items: Items = table.value
        for piece in slices(batches, "text"):
            words, _, _, first = word_hashes(piece.column("text"))
            ids = piece.column("doc_id").to_numpy(zero_copy_only=False)
            out = []
            for doc, item, shift in items.alignments(words, first).tolist():
                own = words[first[doc]:first[doc + 1]]
                other = items.words[items.first[item]:items.first[item + 1]]
                lo, hi = max(0, -shift), min(len(other), len(own) - shift)
                equal = own[lo + shift:hi + shift] == other[lo:hi]
                a, b = longest_stretch(equal, share)
                n = int(equal[a:b].sum())
                if n >= min(min_words, share * len(other)):
                    out.append((int(ids[doc]), int(items.ids[item]), lo + shift + a, b - a, n))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)],
                                                 names=["doc_id", "item_id", "first_word", "n_words", "n_equal"])
    return run
