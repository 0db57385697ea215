"""Words and word shingles of text columns as 64-bit hashes, computed on whole Arrow batches.

A word is a run of bytes other than the ASCII white space characters; A-Z count as a-z. Hashes
depend on the words alone, so they agree between tasks, batches and runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes hashed at once. Longer texts are cut between words, so memory doesn't grow with them.
PIECE_BYTES = 1 << 19

_PRIME = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_PRIME), -1, 1 << 64))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class _Powers:
    """Powers of the hash base and of its inverse, computed once per process and length."""

    up = down = np.zeros(0, dtype=np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            cls.up, cls.down = _powers(_PRIME, n), _powers(_INVERSE, n)
        return cls.up[:n], cls.down[:n]


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and where each text starts (null: empty)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(texts) or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def _pieces(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cut the bytes into ranges of about PIECE_BYTES that end at a text's end or at white space."""
    lo, n = 0, len(data)
    while lo < n:
        hi = min(n, lo + PIECE_BYTES)
        if hi < n:
            at = int(offsets[np.searchsorted(offsets, hi, side="right") - 1])
            if at <= lo:
                step = 1 << 12
                while hi < n and not _SPACE[data[hi:hi + step]].any():
                    hi = min(n, hi + step)
                if hi < n:
                    hi += int(_SPACE[data[hi:hi + step]].argmax())
                after = int(offsets[np.searchsorted(offsets, lo, side="right")])
                at = min(hi, after)
            hi = at
        yield lo, hi
        lo = hi


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end of every word of all texts, in order."""
    starts, ends = [], []
    for lo, hi in _pieces(data, offsets):
        inside = ~_SPACE[data[lo:hi]]
        fresh = np.zeros(hi - lo + 1, dtype=bool)  # where a text starts, a word can't go on
        fresh[offsets[np.searchsorted(offsets, lo):np.searchsorted(offsets, hi, side="right")] - lo] = True
        fresh[0] = fresh[-1] = True
        before = np.concatenate(([False], inside[:-1]))
        starts.append(np.flatnonzero(inside & (~before | fresh[:-1])) + lo)
        after = np.concatenate((inside[1:], [False]))
        ends.append(np.flatnonzero(inside & (~after | fresh[1:])) + lo + 1)
    none = np.zeros(0, np.int64)
    return np.concatenate([none, *starts]), np.concatenate([none, *ends])


def word_hashes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first byte and end of every word, and the number of the first word of each text.

    Byte positions count from the start of the word's own text. The last array has one entry more
    than there are texts.
    """
    data, offsets = text_bytes(texts)
    starts, ends = word_spans(data, offsets)
    hashes = np.empty(len(starts), dtype=np.uint64)
    for lo, hi in _pieces(data, offsets):
        a, b = np.searchsorted(starts, [lo, hi])
        if a == b:
            continue
        up, down = _Powers.upto(hi - lo + 1)
        sums = np.zeros(hi - lo + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[_LOWER[data[lo:hi]]] * up[:-1], out=sums[1:])
        s, e = starts[a:b] - lo, ends[a:b] - lo
        hashes[a:b] = mix((sums[e] - sums[s]) * down[s])
    first = np.searchsorted(starts, offsets)
    base = np.repeat(offsets[:-1], np.diff(first))
    return hashes, starts - base, ends - base, first


def running_hashes(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each run of hashes from a start to before its end."""
    up, down = _powers(_PRIME, len(hashes) + 1), _powers(_INVERSE, len(hashes) + 1)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(hashes * up[:-1], dtype=np.uint64)))
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all runs of `width` words; fewer words count as one run, none as no run."""
    n = len(words)
    if not n:
        return words
    width = min(width, n)
    total = np.zeros(n - width + 1, dtype=np.uint64)
    for k, factor in enumerate(mix(np.arange(101, 101 + width, dtype=np.uint64))):
        total += words[k:n - width + 1 + k] * (factor | np.uint64(1))
    return mix(total)
