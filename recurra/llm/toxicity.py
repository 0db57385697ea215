"""Toxicity scores from a weighted lexicon, matched by an Aho-Corasick automaton over folded text.

Folding undoes disguises: letters that look alike, digits in place of letters, invisible characters.
Entries are whole words or beginnings of words. Their weights are log-odds learned from labelled
documents; a document's score grows with the weights it collects, relative to its length.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recurra.llm.tables import slices, stored

#: Log-odds that an entry needs: it is 20 times as frequent in toxic texts.
LEAST_WEIGHT = 3.0
#: The log-odds of toxicity of a text without any entry are at most this.
NO_ENTRY = -1.0
#: Letters of other scripts that look like a Latin one.
LOOKALIKES = {
    "а": "a", "в": "b", "с": "c", "е": "e", "һ": "h", "і": "i", "ј": "j", "к": "k", "м": "m", "н": "h", "о": "o",
    "р": "p", "ѕ": "s", "т": "t", "у": "y", "х": "x", "α": "a", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o",
    "ρ": "p", "τ": "t", "υ": "u", "χ": "x", "ı": "i", "ɡ": "g", "ｌ": "l",
}
#: Digits and signs that stand for a letter inside a word.
SUBSTITUTES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}
#: Harmless phrases around words that are often insults.
EXCEPTIONS = ("trash can", "trash bin", "trash bag", "clown fish", "idiot proof", "sore loser rule", "stupid simple")

_FOLD = {ord(k): v for k, v in LOOKALIKES.items()} | {c: "" for c in (0xAD, 0x200B, 0x200C, 0x200D, 0x2060, 0xFEFF)}
_FOLD |= {0xFF41 + i: chr(97 + i) for i in range(26)}
_DISGUISED = re.compile(r"[013457@$]+(?=[^\W\d_])|(?<=[^\W\d_])[013457]+(?=[^\W\d_])")
_WORD = re.compile(r"\w+")
_PREFIXES = (5, 6, 7)


def fold(text: str) -> str:
    """Lower-cased text without disguises."""
    text = text.lower()
    if not text.isascii():
        text = text.translate(_FOLD)
    return _DISGUISED.sub(lambda m: "".join(map(SUBSTITUTES.__getitem__, m[0])), text)


class Lexicon(NamedTuple):
    """Weights of words and, with a trailing *, of beginnings of words; and how weights become a score."""

    weights: dict[str, float]
    slope: float = 1.0
    offset: float = -3.0
    exceptions: tuple[str, ...] = EXCEPTIONS

    def automaton(self) -> ahocorasick.Automaton:
        """Finds the entries and exceptions: length, weight as a word, weight as a beginning, exception or not."""
        found = ahocorasick.Automaton()
        for stem in {e.removesuffix("*") for e in self.weights}:
            part = self.weights.get(stem + "*", 0.0)
            found.add_word(stem, (len(stem), max(part, self.weights.get(stem, 0.0)), part, False))
        for phrase in self.exceptions:
            found.add_word(fold(phrase), (len(fold(phrase)), 0.0, 0.0, True))
        found.make_automaton()
        return found


def collected(text: str, automaton: ahocorasick.Automaton) -> float:
    """The weights of the lexicon's entries in a text, relative to its length.

    Where several entries match a word, the heaviest counts. Words in an exception phrase don't.
    """
    folded = fold(text)
    words: dict[int, float] = {}
    excused: list[tuple[int, int]] = []
    last = len(folded) - 1
    for end, (size, whole, part, exception) in automaton.iter(folded):
        start = end - size + 1
        if start and folded[start - 1].isalnum():
            continue
        inside = end < last and folded[end + 1].isalnum()
        if exception and not inside:
            excused.append((start, end))
        weight = part if inside else whole
        if weight > words.get(start, 0.0):
            words[start] = weight
    total = sum(w for at, w in words.items() if not any(a <= at <= b for a, b in excused))
    return math.log1p(total / (len(folded) / 1000 + 0.25))  # a short text counts as one of 250 characters more


def _entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many toxic and other documents of a piece hold each word and each beginning of a word."""
    for piece in slices(batches, "text"):
        counts: tuple[Counter, Counter] = (Counter(), Counter())
        for text, toxic in zip(piece.column("text").to_pylist(), piece.column("toxic").to_pylist()):
            words = set(_WORD.findall(fold(text or "")))
            counts[toxic].update(words | {w[:n] + "*" for w in words for n in _PREFIXES if len(w) > n})
        entries = list(counts[0].keys() | counts[1].keys())
        yield pa.RecordBatch.from_arrays([pa.array(entries, pa.string()), *(
            pa.array([c[e] for e in entries], pa.int64()) for c in (counts[1], counts[0]))], names=["entry", "t", "c"])


def learn_lexicon(labelled: DataFrame, sample: int = 20_000, evidence: float = 16.0) -> Lexicon:
    """Learn a lexicon from labelled texts (text, toxic 0 or 1).

    Fits on about `sample` rows, chosen by a hash of the text; copies of a text count once. An entry
    must be more frequent in toxic texts, with a log-likelihood ratio of at least `evidence`. Without
    toxic or other texts the lexicon is empty. Where most labels are toxic, these count for less, so
    that toxicity is never taken for granted: a text without any entry scores below 0.5.
    """
    labelled = labelled.where("toxic in (0, 1) and text is not null").select("text", F.col("toxic").cast("int"))
    turns = max(1, labelled.count() // sample)
    labelled = stored(labelled.withColumn("key", F.xxhash64("text")).where(F.pmod("key", F.lit(turns)) == 0).groupBy("key").agg(
        F.first("text").alias("text"), F.max("toxic").alias("toxic")), "toxicity-sample")
    n_t, n_c = (labelled.where(F.col("toxic") == k).count() for k in (1, 0))
    if not n_t or not n_c:
        return Lexicon({})
    found = labelled.mapInArrow(_entries, "entry string, t long, c long").groupBy("entry").agg(F.sum("t").alias("t"), F.sum("c").alias("c"))
    share = n_t / (n_t + n_c)
    ratio = 2 * (F.col("t") * F.log(F.col("t") / ((F.col("t") + F.col("c")) * share))
                 + F.when(F.col("c") > 0, F.col("c") * F.log(F.col("c") / ((F.col("t") + F.col("c")) * (1 - share)))).otherwise(0))
    weight = F.log((F.col("t") + 0.5) / (n_t + 1)) - F.log((F.col("c") + 0.5) / (n_c + 1))
    best = found.where("t > 0").select("entry", ratio.alias("ratio"), weight.alias("weight")).where(
        (F.col("ratio") >= evidence) & (F.col("weight") > LEAST_WEIGHT))
    lexicon = Lexicon({x.entry: x.weight for x in best.collect()})
    seen = _scored(labelled, lexicon, "toxic", raw=True).groupBy("toxic", F.round("score", 2).alias("x")).count().collect()
    less = min(1.0, n_c / n_t)
    slope, offset = _logistic(*(np.array(c, float) for c in zip(*((x["x"], x.toxic, x["count"] * (less if x.toxic else 1)) for x in seen))))
    return lexicon._replace(slope=slope, offset=min(offset, NO_ENTRY))


def _logistic(x: np.ndarray, y: np.ndarray, n: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve, by Newton steps with a small penalty on the slope."""
    design = np.stack([x, np.ones_like(x)], axis=1)
    beta = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        gradient = design.T @ (n * (y - p)) - [0.1 * beta[0], 0]
        hessian = (design * (n * p * (1 - p))[:, None]).T @ design + np.diag([0.1, 1e-6])
        step = np.linalg.solve(hessian, gradient)
        beta += np.clip(step, -2, 2)
    return float(max(beta[0], 0.0)), float(beta[1])


def _scored(docs: DataFrame, lexicon: Lexicon, *keep: str, raw: bool = False) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = lexicon.automaton()
        for piece in slices(batches, "_text"):
            found = np.array([collected(t or "", automaton) for t in piece.column("_text").to_pylist()])
            score = found if raw else 1 / (1 + np.exp(-np.clip(lexicon.slope * found + lexicon.offset, -30, 30)))
            yield pa.RecordBatch.from_arrays([*(piece.column(c) for c in keep), pa.array(score, pa.float64())],
                                             names=[*keep, "score"])

    return docs.select(*keep, F.col("text").alias("_text")).mapInArrow(
        run, docs.select(*keep, F.lit(None).cast("double").alias("score")).schema)


def toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Score whole texts: all columns of `docs` and score (0 to 1, higher: toxicity likelier).

    Null and empty texts get the score of a text without any entry. A column named score is replaced.
    """
    return _scored(docs, lexicon, *(c for c in docs.columns if c != "score"))
