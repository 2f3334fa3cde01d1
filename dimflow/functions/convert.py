"""Strict text-to-type conversion as Column expressions.

Each converter returns ``(value, ok)``: the converted value and a boolean that
is false exactly when the text does not convert.  NULL always converts to
NULL; empty text converts to NULL for every non-text type.  All checks are
built-in expressions, so they stay inside whole-stage code generation and
hold whether or not ANSI mode is on.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dimflow.spec import Column as ColumnSpec

INT_PATTERN = r"^-?[0-9]+\z"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def decimal_pattern(precision: int, scale: int) -> str:
    whole = precision - scale
    return rf"^-?[0-9]{{1,{whole}}}(\.[0-9]{{1,{scale}}})?\z"


def _blank(c: Column) -> Column:
    return c.isNull() | (c == F.lit(""))


def parse(c: Column, spec: ColumnSpec) -> Column:
    """The typed value of text ``c``; NULL when it is NULL, empty or does not convert."""
    if spec.kind == "text":
        return c
    if spec.kind == "int":
        return F.when(c.rlike(INT_PATTERN), c.try_cast("bigint"))
    if spec.kind == "date":
        return F.when(c.rlike(DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))
    if spec.kind == "decimal":
        dtype = f"decimal({spec.precision},{spec.scale})"
        return F.when(c.rlike(decimal_pattern(spec.precision, spec.scale)), c.try_cast(dtype))
    raise ValueError(f"unknown column kind {spec.kind!r}")


def converts(c: Column, parsed: Column, spec: ColumnSpec) -> Column:
    """True when text ``c`` is acceptable for ``spec``, given its parsed value."""
    if spec.kind == "text":
        return c.isNull() | (F.char_length(c) <= F.lit(spec.length))
    return _blank(c) | parsed.isNotNull()


def null_tokens(c: Column, tokens: tuple[str, ...]) -> Column:
    """Turn exact sentinel texts (for example ``NULL``) into NULL."""
    if not tokens:
        return c
    return F.when(~c.isin(*tokens) | c.isNull(), c)
