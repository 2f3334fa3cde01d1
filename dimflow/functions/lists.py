"""Comma-separated list columns: splitting into members and all substrings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_pieces(text: Column, sep: str = ",") -> Column:
    """Split on a literal separator, keeping empty pieces; NULL gives NULL."""
    return F.split(text, _literal_regex(sep), -1)


def split_members(text: Column, sep: str = ",") -> Column:
    """Members of a list text: pieces trimmed of the space character only.

    Tabs and other white space stay; a trailing separator yields the empty
    member, as the dictionary rules require.
    """
    return F.transform(split_pieces(text, sep), lambda p: F.trim(p))


def split_tokens(text: Column, sep: str = ",") -> Column:
    """Whole-member tokens: trimmed members with empty ones removed, distinct."""
    return F.array_distinct(F.filter(split_members(text, sep), lambda m: m != F.lit("")))


def substrings_of_lengths(piece: Column, lengths: list[int]) -> Column:
    """Every distinct substring of ``piece`` whose length (in characters) is in ``lengths``.

    Used to turn "member name occurs inside the text" into an equi-join: a
    name of length L occurs in a piece exactly when it equals one of the
    piece's substrings of length L, so only the lengths that member names
    actually have are generated.  Lengths count characters, as SUBSTRING and
    INSTR do.
    """
    n = F.char_length(piece)
    fitting = F.filter(F.array(*[F.lit(int(v)) for v in lengths]), lambda length: length <= n)
    per_length = F.transform(
        fitting,
        lambda length: F.transform(F.sequence(F.lit(1), n - length + 1), lambda i: F.substring(piece, i, length)),
    )
    return F.array_distinct(F.flatten(per_length))


def _literal_regex(sep: str) -> str:
    return "".join("\\" + ch if ch in r".^$|?*+()[]{}\\" else ch for ch in sep)
