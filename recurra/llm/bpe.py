"""Byte-pair encoding and decoding of texts with a word-level vocabulary file.

The encoding of a word's prefix doesn't depend on what follows, so it is fixed by its last token and
a shorter prefix. The distinct words of a batch form a trie: walking it depth first extends the
states of the path by one symbol at a time, and words that share a prefix share its encoding.
"""

from __future__ import annotations

import gc
import hashlib
import json
import os
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recurra.llm.tables import slices

#: Distinct words whose encodings a Python worker keeps between batches.
KEPT_WORDS = 500_000

_NEVER = 1 << 60
#: Longer words have their prefixes worked out one after the other, not from the end.
_DEEP = 200
_SEPARATORS = regex.compile("[\x1c-\x1f]")


def byte_symbols() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, the other bytes for the characters from 256 on.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printable)]
    return {b: chr(b) for b in printable} | {b: chr(256 + k) for k, b in enumerate(others)}


class _Pairs(dict):
    """Whether two tokens can follow each other in an encoding, worked out when first asked for."""

    def __init__(self, bpe: WordBpe):
        super().__init__()
        self.bpe = bpe

    def __missing__(self, pair: tuple[str | None, str]) -> bool:
        if len(self) > KEPT_WORDS:
            self.clear()
        self[pair] = apart = self.bpe.adjoin(*pair)
        return apart


class WordBpe:
    """Encoder and decoder of a `tokenizers` file: BPE with word ends over lower-cased words.

    The file's normaliser (NFC, white space, lower case), split pattern, merges, word-end mark and
    special strings are honoured; files of another make are refused.
    """

    def __init__(self, spec: str):
        data = json.loads(spec)
        model = data["model"]
        kinds = [x["type"] for x in data["normalizer"]["normalizers"]], [x["type"] for x in data["pre_tokenizer"]["pretokenizers"]]
        if model["type"] != "BPE" or kinds != (["NFC", "Replace", "Lowercase"], ["Split", "ByteLevel"]) or data["decoder"]:
            raise ValueError("not a word-level BPE vocabulary of the supported kind")
        self.end = model["end_of_word_suffix"] or ""
        self.vocab = model["vocab"]
        self.ranks = {tuple(m if isinstance(m, list) else m.split(" ")): k for k, m in enumerate(model["merges"])}
        self.special = {x["content"]: x["id"] for x in data["added_tokens"]}
        self.pattern = regex.compile(data["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.split = regex.compile("(" + "|".join(regex.escape(x) for x in self.special) + ")") if self.special else None
        self.symbols = byte_symbols()
        self.tokens = {i: t for t, i in self.vocab.items()} | {i: t for t, i in self.special.items()}
        self.longest = max(len(t.removesuffix(self.end)) for t in self.vocab)
        self.edges: tuple[dict, dict] = ({}, {})
        self.pairs = _Pairs(self)
        self.ids_of: dict[str, str] = {}
        self.written = {str(i): t for i, t in self.tokens.items()}

    def _parts(self, token: str) -> tuple[str, str] | None:
        """The two tokens that the last merge of a token's own encoding joins, if it encodes to itself."""
        body = token.removesuffix(self.end) if self.end and token != self.end else token
        symbols, last = [*body[:-1], body[-1] + token[len(body):]], None
        while len(symbols) > 1:
            rank, at = min((self.ranks.get(p, _NEVER), i) for i, p in enumerate(zip(symbols, symbols[1:])))
            if rank == _NEVER:
                return None
            last = symbols[at], symbols[at + 1]
            symbols[at:at + 2] = ["".join(last)]
        return last or ("", "")

    def edge(self, token: str, side: int) -> list[tuple[str, int]]:
        """The tokens that stand at the left (0) or right (1) edge while a token is put together.

        Each comes with the rank of the merge that absorbs it. Tokens that don't encode to
        themselves have none.
        """
        known = self.edges[side].get(token)
        if known is None:
            parts = self._parts(token)
            known = [(token, _NEVER)] if parts else []
            if parts and parts[0]:
                known += [(parts[side], self.ranks[parts]), *self.edge(parts[side], side)[1:]]
            self.edges[side][token] = known
        return known

    def adjoin(self, left: str | None, right: str) -> bool:
        """Whether two tokens stay apart and whole when their symbols are encoded together.

        They don't if some merge across the seam comes before those that absorb its two tokens. Of
        equal merges, the one further left comes first.
        """
        after = self.edge(right, 0)
        if left is None:
            return bool(after)
        ranks = self.ranks
        return bool(after) and not any(
            ranks.get((x, y), _NEVER) < gone_x and ranks[x, y] <= gone_y
            for x, gone_x in self.edge(left, 1) for y, gone_y in after)

    def encode_words(self, words: Iterable[str]) -> dict[str, list[str]]:
        """The tokens of distinct words, given as byte symbols.

        In sorted order the words are the leaves of their trie, depth first: `path` holds the last
        token of the current branch's prefixes and is cut back to where the next word parts. A
        prefix is worked out when a longer one first builds on it.
        """
        vocab, adjoin, longest, end = self.vocab, self.pairs, self.longest, self.end
        path: list[str | None] = [None]
        word = before = ""
        out = {}

        def last(upto: int) -> str | None:
            token = path[upto]
            if token == "":
                for start in range(upto - longest if upto > longest else 0, upto):
                    token = word[start:upto]
                    if token in vocab and adjoin[last(start), token]:
                        break
                path[upto] = token
            return token

        for word in sorted(words):
            token = word + end
            if token in vocab and adjoin[None, token]:
                out[word] = [token]
                continue
            shared = 0
            for x, y in zip(word, before):
                if x != y:
                    break
                shared += 1
            size = len(word)
            del path[shared + 1:]
            path += [""] * (size + 1 - len(path))
            if size > _DEEP:
                for upto in range(1, size):
                    last(upto)
            for start in range(size - longest if size > longest else 0, size):
                token = word[start:] + end
                if token in vocab and adjoin[last(start), token]:
                    break
            tokens = [token]
            while start:
                token = last(start)
                tokens.append(token)
                start -= len(token)
            tokens.reverse()
            out[word] = tokens
            before = word
        return out

    def _pieces(self, text: str) -> list[str]:
        """The normalised text, cut at white space."""
        if not text.isascii():
            # Lower-casing goes letter by letter: a capital sigma never becomes a final one.
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        text = text.lower()
        # str.split() also cuts at four control characters that aren't white space in the pattern.
        return text.split() if not _SEPARATORS.search(text) else regex.findall(r"\S+", text)

    def _learn(self, pieces: set[str]) -> None:
        """Encode pieces that weren't met before, and the words that the vocabulary's pattern cuts them into."""
        if len(self.ids_of) > KEPT_WORDS:
            self.ids_of.clear()
        ids_of, vocab, spell = self.ids_of, self.vocab, self.symbols.__getitem__
        cut = {p: self.pattern.findall(p) for p in pieces if p not in ids_of}
        # Printable ASCII characters stand for themselves.
        spelled = {w: w if w.isascii() and w.isprintable() else "".join(map(spell, w.encode()))
                   for own in cut.values() for w in own if w not in ids_of}
        known = self.encode_words(set(spelled.values()))
        for word, symbols in spelled.items():
            ids_of[word] = " ".join([str(vocab[t]) for t in known[symbols]])
        for piece, own in cut.items():
            if len(own) != 1 or own[0] != piece:
                ids_of[piece] = " ".join([ids_of[w] for w in own])

    def encode_batch(self, texts: Iterable[str]) -> Iterator[str]:
        """The ids of each text, joined by one space.

        Special strings are marked by a space in front, which no other piece has.
        """
        cut = []
        for text in texts:
            if self.split and any(s in text for s in self.special):
                parts = self.split.split(text)
                cut.append([x for k, p in enumerate(parts) for x in ([" " + p] if k % 2 else self._pieces(p))])
            else:
                cut.append(self._pieces(text))
        marks = {" " + s: s for s in self.special}
        gc.disable()  # many small lists, none in a cycle
        try:
            self._learn(set().union(*cut) - marks.keys())
        finally:
            gc.enable()
        self.ids_of.update((m, str(self.special[s])) for m, s in marks.items())
        for own in cut:
            yield " ".join(map(self.ids_of.__getitem__, own))

    def decode(self, ids: Iterable[int]) -> str:
        """The text of token ids: their tokens joined by one space, special ones included."""
        return " ".join(self.tokens[i] for i in ids)

    def decode_joined(self, ids: str) -> str:
        """The same for ids as `encode_batch` gives them."""
        return " ".join(map(self.written.__getitem__, ids.split()))


@lru_cache(2)
def _loaded(name: str) -> WordBpe:
    with open(SparkFiles.get(name), encoding="utf-8") as f:
        return WordBpe(f.read())


def encode_texts(docs: DataFrame, vocabulary: str, keep_ids: bool = True, reuse: bool = True) -> DataFrame:
    """Encode every text and decode it again.

    `vocabulary` is the path of a `tokenizers` JSON file (see `WordBpe`), which Spark ships to the
    executors. Returns all other columns of `docs` and: n_tokens, token_ids (array, only if
    `keep_ids`), ids_sha256 (hex digest of the decimal ids joined by one space) and decoded_sha256 (of the
    decoded text in UTF-8). With `reuse`, Python workers keep the encodings of words from task to task,
    up to about 300 MB each; without, later steps of the same job have that memory. Null texts count as empty ones. Columns of these names are replaced.
    """
    docs.sparkSession.sparkContext.addFile(vocabulary)
    name = os.path.basename(vocabulary)
    new = {"n_tokens": pa.int64(), **({"token_ids": pa.list_(pa.int32())} if keep_ids else {}),
           "ids_sha256": pa.string(), "decoded_sha256": pa.string()}
    rest = [c for c in docs.columns if c not in (*new, "text")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _loaded(name)
        for piece in slices(batches, "text"):
            ids, counts, first, second = [], [], [], []
            for own in bpe.encode_batch([t or "" for t in piece.column("text").to_pylist()]):
                if keep_ids:
                    ids.append(np.fromstring(own, np.int32, sep=" ") if own else ())
                counts.append(own.count(" ") + bool(own))
                first.append(hashlib.sha256(own.encode()).hexdigest())
                second.append(hashlib.sha256(bpe.decode_joined(own).encode()).hexdigest())
            made = {"n_tokens": counts, "token_ids": ids, "ids_sha256": first, "decoded_sha256": second}
            yield pa.RecordBatch.from_arrays([*(piece.column(c) for c in rest), *(pa.array(made[c], t) for c, t in new.items())],
                                             names=[*rest, *new])
        if not reuse:
            _loaded.cache_clear()
            del bpe
            gc.collect()

    kinds = {"n_tokens": "long", "token_ids": "array<int>", "ids_sha256": "string", "decoded_sha256": "string"}
    schema = docs.select(*rest, *(F.lit(None).cast(kinds[c]).alias(c) for c in new)).schema
    return docs.select(*rest, "text").mapInArrow(run, schema)
