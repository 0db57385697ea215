"""Token counts that follow edits: only what an edit touches is encoded again.

A text's pre-tokens are grouped into leaves of a segment tree, whose nodes hold the characters and
tokens below them. An edit finds its leaves from the root, splits and encodes them again together
with the context that decides where pre-tokens end, and updates the sums on the way up.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
import os

import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from recurra.llm.tables import slices

#: Pre-tokens of a new leaf.
LEAF = 64
#: Pre-tokens whose counts a Python worker keeps.
KEPT = 500_000

# How byte-level vocabularies cut texts before they merge bytes.
PATTERN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Characters after its end that decide whether a pre-token ends there.
CONTEXT = 2


class Counter:
    """Tokens of pre-tokens under a byte-level `tokenizers` file; special strings are ordinary text."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.known: dict[str, int] = {}

    def __call__(self, pieces: list[str]) -> list[int]:
        new = [p for p in set(pieces) if p not in self.known]
        if new:
            if len(self.known) > KEPT:
                self.known.clear()
                new = list(set(pieces))
            # One by one: a batch wakes a thread per core, which costs more than short strings do.
            encode = self.tokenizer.encode
            self.known.update((p, len(encode(p, add_special_tokens=False).ids)) for p in new)
        return list(map(self.known.__getitem__, pieces))


class Tree:
    """Sums of characters and tokens over a text's leaves; node i has the children 2i and 2i + 1."""

    def __init__(self, chars: list[int], tokens: list[int]):
        self.chars, self.tokens = chars, tokens
        self.leaves = len(chars) // 2

    @classmethod
    def build(cls, text: str, count: Counter) -> Tree:
        pieces = PATTERN.findall(text)
        counts = count(pieces)
        leaves = 1
        while leaves * LEAF < len(pieces):
            leaves *= 2
        tree = cls([0] * (2 * leaves), [0] * (2 * leaves))
        tree.fill(0, leaves - 1, [*map(len, pieces)], counts)
        return tree

    def fill(self, first: int, last: int, chars: list[int], tokens: list[int]) -> None:
        """Spread pre-tokens evenly over a range of leaves and update the sums above them."""
        width = -(-len(chars) // (last - first + 1))
        for k in range(last - first + 1):
            at = self.leaves + first + k
            self.chars[at], self.tokens[at] = (sum(x[k * width:(k + 1) * width]) for x in (chars, tokens))
        lo, hi = self.leaves + first, self.leaves + last
        while lo > 1:
            lo, hi = lo // 2, hi // 2
            for i in range(lo, hi + 1):
                self.chars[i] = self.chars[2 * i] + self.chars[2 * i + 1]
                self.tokens[i] = self.tokens[2 * i] + self.tokens[2 * i + 1]

    def find(self, position: int) -> tuple[int, int]:
        """The leaf that holds a position, and where that leaf starts."""
        i, start = 1, 0
        while i < self.leaves:
            i *= 2
            if position >= start + self.chars[i] and self.chars[i + 1]:
                start += self.chars[i]
                i += 1
        return i - self.leaves, start

    def edit(self, text: str, start: int, removed: int, inserted: str, count: Counter) -> tuple[str, int]:
        """Replace characters of the text; returns the new text and how many characters were encoded."""
        start = min(max(0, start), len(text))
        removed = min(max(0, removed), len(text) - start)
        first, begin = self.find(max(0, start - CONTEXT))
        last, edge = self.find(start + removed)
        edge += self.chars[self.leaves + last]
        text = text[:start] + inserted + text[start + removed:]
        shift = len(inserted) - removed
        pieces, at = [], begin
        for match in PATTERN.finditer(text, begin):
            pieces.append(match[0])
            at = match.end()
            while edge + shift < at and last + 1 < self.leaves:  # a pre-token now reaches beyond the leaf
                last += 1
                edge += self.chars[self.leaves + last]
            if at == edge + shift and at >= start + len(inserted):
                break
        else:
            last = self.leaves - 1
        self.fill(first, last, [*map(len, pieces)], count(pieces))
        return text, at - begin


@lru_cache(2)
def _counter(name: str) -> Counter:
    return Counter(SparkFiles.get(name))


TREE = "struct<chars:array<int>,tokens:array<int>>"
_TREE_TYPE = pa.struct([("chars", pa.list_(pa.int32())), ("tokens", pa.list_(pa.int32()))])


def with_token_trees(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Count the tokens of every text: all columns of `docs` and `tree`, whose root has the total.

    `vocabulary` is the path of a byte-level `tokenizers` file, which Spark ships to the executors.
    Null texts count as empty ones. A column named tree is replaced.
    """
    docs.sparkSession.sparkContext.addFile(vocabulary)
    name, docs = os.path.basename(vocabulary), docs.drop("tree")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = _counter(name)
        for piece in slices(batches, "text"):
            trees = [Tree.build(t or "", count) for t in piece.column("text").to_pylist()]
            made = pa.array([{"chars": t.chars, "tokens": t.tokens} for t in trees], _TREE_TYPE)
            yield pa.RecordBatch.from_arrays([*piece.columns, made], names=[*piece.schema.names, "tree"])

    return docs.mapInArrow(run, docs.withColumn("tree", F.lit(None).cast(TREE)).schema)


def apply_edits(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Apply each row's `edits` to its text and update its token tree.

    `docs` has text, tree (of `with_token_trees`) and edits: an array of structs (start int, removed
    int, inserted string), in characters, applied in order, each to the outcome of the one before.
    Positions beyond the text are moved to its end; null edits and a null `inserted` change nothing
    or insert nothing. Returns all columns but edits, with text and tree brought up to date, and
    n_tokens_before, n_tokens and encoded_chars (how much of the text was encoded again).
    """
    docs.sparkSession.sparkContext.addFile(vocabulary)
    name = os.path.basename(vocabulary)
    new = ["n_tokens_before", "n_tokens", "encoded_chars"]
    rest = [c for c in docs.columns if c not in ("text", "tree", "edits", *new)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = _counter(name)
        for piece in slices(batches, "text"):
            texts, trees, numbers = [], [], []
            for text, tree, edits in zip(*(piece.column(c).to_pylist() for c in ("text", "tree", "edits"))):
                tree, encoded = Tree(tree["chars"], tree["tokens"]), 0
                before = tree.tokens[1]
                for e in edits or ():
                    if e is not None:
                        text, n = tree.edit(text or "", e["start"] or 0, e["removed"] or 0, e["inserted"] or "", count)
                        encoded += n
                texts.append(text)
                trees.append({"chars": tree.chars, "tokens": tree.tokens})
                numbers.append((before, tree.tokens[1], encoded))
            yield pa.RecordBatch.from_arrays(
                [*(piece.column(c) for c in rest), pa.array(texts, pa.string()), pa.array(trees, _TREE_TYPE),
                 *(pa.array(c, pa.int64()) for c in zip(*numbers))], names=[*rest, "text", "tree", *new])

    schema = docs.select(*rest, "text", "tree", *(F.lit(None).cast("long").alias(c) for c in new)).schema
    return docs.mapInArrow(run, schema)
