"""The main text of web pages, by a linear-chain conditional random field over their text blocks.

A page is cut into its leaf blocks: the text between two block-level tags. Each block is described
by the tags and class names above it and by its text. The model weighs these features and how likely
a main block follows another one or a side block; Viterbi decoding then labels the page's blocks
together.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recurra.llm.tables import slices

#: The attribute that marks the main text in labelled pages; it is never a feature.
MARK = "data-main"

INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that a start tag of the same group ends.
CLOSED_BY = {"p": "p", "li": "li", "tr": "tr", "td": "td th", "th": "td th", "dt": "dt dd", "dd": "dt dd", "option": "option"}

#: Elements within elements that are told apart; deeper ones count as siblings, as in browsers.
DEEPEST = 512

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|textarea|iframe)\b[^>]*+>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*+)((?:[^>\"']|\"[^\"]*+\"|'[^']*+')*+)>|<(/?)([a-z][^\s/>]*+)([^>]*+)>|<[!?][^>]*+>", re.I | re.S)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
_LETTERS = re.compile(r"[a-z]+")


class Block(NamedTuple):
    text: str
    path: tuple[str, ...]  #: features of the elements above
    linked: int  #: characters within links
    marked: bool  #: within the main text of a labelled page


def blocks(page: str) -> list[Block]:
    """The text blocks of a page in order, character references decoded and white space made single."""
    out: list[Block] = []
    # Open elements: name, the features of it and all above, whether one of these is marked.
    stack: list[tuple[str, tuple[str, ...], bool]] = [("", (), False)]
    parts: list[str] = []
    state = {"link": 0, "linked": 0}

    def flush() -> None:
        if parts:
            text = " ".join(html.unescape("".join(parts)).split())
            if text:
                _, names, marked = stack[-1]
                out.append(Block(text, names, min(state["linked"], len(text)), marked))
            parts.clear()
        state["linked"] = 0

    def add(text: str) -> None:
        if text:
            parts.append(text)
            if state["link"]:
                state["linked"] += len(text)

    at = 0
    for m in _TAG.finditer(page):
        add(page[at:m.start()])
        at = m.end()
        name = (m[3] or m[6] or "").lower()
        if not name:
            continue
        closing, attributes = m[2] or m[5], m[4] or m[7] or ""
        if name in INLINE:
            if name == "a":
                state["link"] = 0 if closing else 1
            elif name == "br":
                parts.append(" ")
            continue
        flush()
        state["link"] = 0
        if name in VOID:
            continue
        if closing:
            if any(name == n for n, *_ in stack):
                while stack.pop()[0] != name:
                    pass
            continue
        if stack[-1][0] and (stack[-1][0] in CLOSED_BY.get(name, "").split() or stack[-1][0] == "p") or len(stack) > DEEPEST:
            stack.pop()
        words = {w for v in _NAMES.findall(attributes) for w in _LETTERS.findall(v.lower())} if attributes else ()
        _, above, marked = stack[-1]
        new = [n for n in (name, *("." + w for w in sorted(words))) if n not in above]
        stack.append((name, (*above, *new) if new else above, marked or MARK in attributes))
    add(page[at:])
    flush()
    return out


def text_features(block: Block) -> tuple[str, ...]:
    words = block.text.count(" ") + 1
    return ("#words:%d" % min(6, words.bit_length()), "#links:%d" % (4 * block.linked // len(block.text)),
            "#end:" + ("." if block.text[-1] in ".!?…:\"”»" else "-"), "#sign" if "©" in block.text else "#plain")


class Crf(NamedTuple):
    """Weights of the features for main text (against side text), and of the steps between blocks."""

    weights: dict[str, float]
    steps: tuple[tuple[float, float], tuple[float, float]]  #: [from][to], 0 side, 1 main

    def decode(self, page: list[Block]) -> list[bool]:
        """The most likely labels of all blocks together (Viterbi)."""
        if not page:
            return []
        (ss, sm), (ms, mm) = self.steps
        weight, known = self.weights.get, {}
        side = main = 0.0
        back: list[tuple[bool, bool]] = []
        for k, block in enumerate(page):
            score = known.get(block.path)
            if score is None:
                score = known[block.path] = sum(weight(f, 0.0) for f in block.path) + weight("#bias", 0.0)
            score += sum(weight(f, 0.0) for f in text_features(block))
            if k:
                a, b, c, d = side + ss, main + ms, side + sm, main + mm
                back.append((b > a, d > c))
                side, main = max(a, b), max(c, d)
            main += score
        label = main > side
        out = [label]
        for step in reversed(back):
            label = step[label]
            out.append(label)
        return out[::-1]


def train(pages: Iterable[str], rounds: int = 200, penalty: float = 1e-4) -> Crf:
    """Fit a model to labelled pages: HTML whose main text lies in elements with the attribute MARK.

    Maximises the likelihood of whole label sequences with a small penalty on large weights. All pages
    are held at once, so pass a bounded number of them.
    """
    read = [b for b in map(blocks, pages) if b]
    names: dict[str, int] = {}
    rows = [[[names.setdefault(f, len(names)) for f in ("#bias", *b.path, *text_features(b))] for b in page] for page in read]
    n, longest = len(read), max(map(len, read))
    features = np.zeros((n, longest, len(names)), np.float32)
    truth, there = np.zeros((n, longest), int), np.zeros((n, longest))
    for i, page in enumerate(rows):
        for t, own in enumerate(page):
            features[i, t, own] = 1
            truth[i, t], there[i, t] = read[i][t].marked, 1
    theta = np.zeros(len(names) + 4)
    speed, spread = np.zeros_like(theta), np.zeros_like(theta)
    pair_there = there[:, 1:]
    seen = np.array([[(pair_there * (truth[:, :-1] == a) * (truth[:, 1:] == b)).sum() for b in (0, 1)] for a in (0, 1)])
    for k in range(1, rounds + 1):
        w, steps = theta[:-4], theta[-4:].reshape(2, 2)
        emit = np.stack([np.zeros((n, longest)), features @ w.astype(np.float32)], axis=2) * there[:, :, None]
        # Where a page has ended, nothing is added, so that its last sums stay.
        go = np.where(pair_there[:, :, None, None] > 0, steps, 0)
        left, right = np.zeros((longest, n, 2)), np.zeros((longest, n, 2))
        left[0] = emit[:, 0]
        for t in range(1, longest):
            left[t] = np.logaddexp.reduce(left[t - 1][:, :, None] + go[:, t - 1], axis=1) + emit[:, t]
        for t in range(longest - 2, -1, -1):
            right[t] = np.logaddexp.reduce(go[:, t] + (emit[:, t + 1] + right[t + 1])[:, None, :], axis=2)
        total = np.logaddexp.reduce(left[-1], axis=1)
        p = np.exp(left + right - total[None, :, None])[:, :, 1].T * there
        pairs = np.exp(left[:-1].transpose(1, 0, 2)[:, :, :, None] + go + (emit[:, 1:] + right[1:].transpose(1, 0, 2))[:, :, None, :]
                       - total[:, None, None, None]) * pair_there[:, :, None, None]
        gradient = np.concatenate([np.einsum("ntf,nt->f", features, ((truth - p) * there).astype(np.float32)),
                                   (seen - pairs.sum(axis=(0, 1))).ravel()]) / n - penalty * theta
        speed, spread = 0.9 * speed + 0.1 * gradient, 0.99 * spread + 0.01 * gradient ** 2
        theta += 0.3 * (speed / (1 - 0.9 ** k)) / (np.sqrt(spread / (1 - 0.99 ** k)) + 1e-8)
    return Crf({f: float(theta[i]) for f, i in names.items()}, tuple(tuple(map(float, x)) for x in theta[-4:].reshape(2, 2)))


def main_texts(pages: DataFrame, model: Crf) -> DataFrame:
    """Extract the main text of every page: all columns but html, and text and n_chars.

    The text joins the main blocks in page order by line breaks. A null or empty html, or one without
    main text, gives an empty text. Columns named text or n_chars are replaced.
    """
    rest = [c for c in pages.columns if c not in ("html", "text", "n_chars")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches, "html"):
            texts = []
            for page in piece.column("html").to_pylist():
                own = blocks(page or "")
                texts.append("\n".join(b.text for b, main in zip(own, model.decode(own)) if main))
            yield pa.RecordBatch.from_arrays([*(piece.column(c) for c in rest), pa.array(texts, pa.string()),
                                              pa.array([len(t) for t in texts], pa.int64())], names=[*rest, "text", "n_chars"])

    schema = pages.select(*rest, F.lit("").cast("string").alias("text"), F.lit(None).cast("long").alias("n_chars")).schema
    return pages.select(*rest, "html").mapInArrow(run, schema)
