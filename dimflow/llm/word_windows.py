"""Words and word windows of whole texts as DataFrame expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: White space between words, as a Java character class.
BLANK = r"[\x20\x09-\x0D]"
WINDOW_WORDS = 5


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words_of(text: Column) -> Column:
    """The words of a text; a null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), f"{BLANK}+"), "")


def window_hashes(words: Column) -> Column:
    """A 64-bit hash for every run of five words, in text order; none if there are fewer words."""

    def hashed(own: Column) -> Column:
        last = F.size(own) - WINDOW_WORDS
        windows = F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*(F.get(own, i + k) for k in range(WINDOW_WORDS))))
        return F.when(last >= 0, windows).otherwise(F.array().cast("array<bigint>"))

    return let(words, hashed)
