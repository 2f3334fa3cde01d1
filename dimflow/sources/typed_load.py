"""Typed load of raw text rows with a quarantine for rows that do not convert.

One pass computes, for every row, the converted values and the first column
(in declared order) whose text fails its declared type or length.  Accepted
rows form the staged table; the others form the quarantine with their key,
the failing column and its original text.  Every field of every row is
checked: the failure test reads all columns, so column pruning by a later
``count()`` or projection cannot skip it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimflow.functions.convert import converts, null_tokens, parse
from dimflow.sources.csv_files import DAMAGED_LINE
from dimflow.spec import TableSpec

REASON = "_reject_column"
#: Stands for the column of a row that was rejected as a whole line.
WHOLE_LINE = "(line)"
REJECT_COLUMNS = ["table_name", "record_key", "column_name", "bad_value"]


def checked(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """Raw rows with converted columns, original texts and the reject column.

    Each field is parsed once into its own column; the acceptance tests then
    read those columns, so the regular expressions and casts run once per
    field rather than once per use.  Damaged lines of a CSV delivery fail as a
    whole, whatever their fields hold.
    """
    damaged = [DAMAGED_LINE] if DAMAGED_LINE in raw.columns else []
    texts = {c.name: null_tokens(raw[c.name], spec.null_tokens) for c in spec.columns}
    parsed = raw.select(
        *[raw[c.name].alias(f"_raw_{c.name}") for c in spec.columns],
        *[texts[c.name].alias(f"_txt_{c.name}") for c in spec.columns if c.kind != "text"],
        *[parse(texts[c.name], c).alias(c.name) for c in spec.columns],
        *damaged,
    )
    fails = [F.when(F.col(c).isNotNull(), F.lit(WHOLE_LINE)) for c in damaged]
    for c in spec.columns:
        text = F.col(c.name) if c.kind == "text" else F.col(f"_txt_{c.name}")
        fails.append(F.when(~converts(text, F.col(c.name), c), F.lit(c.name)))
    reason = F.coalesce(*fails) if len(fails) > 1 else fails[0]
    return parsed.select(*spec.column_names, *[f"_raw_{c}" for c in spec.column_names], *damaged, reason.alias(REASON))


def checked_compact(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """``checked`` with the original texts kept for rejected rows only.

    Written once, it yields both the staged table and the quarantine
    (``staged_from_checked`` and ``rejects_from_checked``) without a second
    scan of the raw file; the NULL originals of accepted rows cost almost
    nothing in Parquet.
    """
    rows = checked(raw, spec)
    bad = F.col(REASON).isNotNull()
    originals = [F.when(bad, F.col(f"_raw_{c}")).alias(f"_raw_{c}") for c in spec.column_names]
    return rows.select(*spec.column_names, *originals, *(c for c in rows.columns if c == DAMAGED_LINE), REASON)


def staged_from_checked(rows: DataFrame, spec: TableSpec) -> DataFrame:
    return rows.where(F.col(REASON).isNull()).select(*spec.column_names)


def staged(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """Rows whose every value converts, typed as declared."""
    rows = checked(raw, spec)
    return rows.where(F.col(REASON).isNull()).select(*spec.column_names)


def rejects(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """Quarantine rows: table, key after null tokens, first failing column, its text."""
    return rejects_from_checked(checked(raw, spec), spec)


def rejects_from_checked(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Quarantine rows from the output of ``checked``."""
    first = spec.columns[0].name
    bad_value = reduce(
        lambda acc, c: acc.when(F.col(REASON) == F.lit(c), F.col(f"_raw_{c}")),
        spec.column_names[1:],
        F.when(F.col(REASON) == F.lit(first), F.col(f"_raw_{first}")),
    )
    if DAMAGED_LINE in rows.columns:
        bad_value = F.coalesce(DAMAGED_LINE, bad_value)
    return rows.where(F.col(REASON).isNotNull()).select(
        F.lit(spec.name).alias("table_name"),
        F.col(first).cast("string").alias("record_key"),
        F.col(REASON).alias("column_name"),
        bad_value.alias("bad_value"),
    )


def load_summary(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """One row: rows read and rows rejected, from a single aggregation pass."""
    rows = checked(raw, spec)
    return rows.agg(
        F.lit(spec.name).alias("table_name"),
        F.count(F.lit(1)).alias("rows_read"),
        F.count(F.col(REASON)).alias("rows_rejected"),
    )


def strict(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """Typed rows, failing the job on the first row that does not convert.

    The failure sits in a filter, which no projection or count can prune.
    """
    rows = checked(raw, spec)
    failed = F.raise_error(F.concat(F.lit(f"{spec.name}: value does not convert in column "), F.col(REASON)))
    guard = F.when(F.col(REASON).isNull(), F.lit(True)).otherwise(failed.cast("boolean"))
    return rows.where(guard).select(*spec.column_names)
