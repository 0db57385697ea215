"""Description words.

A word is a maximal run of two or more Unicode letters, Unicode number
characters (``²`` included) or underscores, found in the lower-cased
description after every ``.`` has become a space.  Only the presence of a
word matters for matching, so a description becomes a sorted array of
distinct words.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word pattern: two or more letters, number characters or underscores.
WORD_PATTERN = r"[\p{L}\p{N}_]{2,}"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_description(c: Column | str) -> Column:
    """Replaces each '.' with a space and changes nothing else."""
    return F.translate(_col(c), ".", " ")


def words(c: Column | str) -> Column:
    """Every word occurrence, in text order (empty for a null description)."""
    found = F.regexp_extract_all(F.lower(clean_description(c)), F.lit(WORD_PATTERN), 0)
    return F.coalesce(found, F.array().cast("array<string>"))


def tokens(c: Column | str) -> Column:
    """Distinct words sorted by code point; empty for null or empty text."""
    return F.sort_array(F.array_distinct(words(c)))


def shared_words(a: Column | str, b: Column | str) -> Column:
    """Number of distinct words two token arrays have in common."""
    return F.size(F.array_intersect(_col(a), _col(b)))


def sorted_words(c: Column | str) -> Column:
    """Every word occurrence, sorted by code point (repeats kept)."""
    return F.sort_array(words(c))


def run_starts(sorted_col: str) -> Column:
    """1-based positions in a column of sorted words where a run of equal words starts."""
    s = F.col(sorted_col)
    n = F.size(s)
    return F.filter(F.sequence(F.lit(1), F.greatest(n, F.lit(1))), lambda i: (i <= n) & (
        (i == 1) | (F.try_element_at(s, i) != F.try_element_at(s, F.greatest(i - 1, F.lit(1))))))


def word_runs(sorted_col: str, starts_col: str) -> Column:
    """Distinct words with their number of occurrences: array<struct<token, n>>.

    ``sorted_col`` holds the sorted words and ``starts_col`` their run starts
    (``run_starts``); each run becomes one entry, so a long note costs one
    sort, not a comparison of every word with every other.  Both inputs must
    be columns, since a lambda re-evaluates the expressions it refers to for
    every element.
    """
    s, b = F.col(sorted_col), F.col(starts_col)
    return F.transform(b, lambda x, j: F.struct(
        F.try_element_at(s, x).alias("token"),
        (F.coalesce(F.try_element_at(b, j + 2), F.size(s) + 1) - x).alias("n")))
