"""CSV records that arrive as lines: split by their own quotes, checked, and kept apart when damaged.

A field that begins with ``"`` is enclosed: it ends at the next quote that is
not doubled, and a comma or the line's end must follow.  Any other quote is
plain text.  An empty bare field is NULL and ``""`` is empty text.  Each line is
split on its own, in built-in expressions, so a damaged line never affects
another one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimflow.functions.convert import converts, null_tokens, parse
from dimflow.spec import TableSpec

# Possessive, so that a long field cannot make the match step back.
_FIELD = r'"[^"]*+(?:""[^"]*+)*+"(?=,|\z)|(?!")[^,]*+'
_LINE = rf"\A(?:{_FIELD})(?:,(?:{_FIELD}))*+\z"
_NO_BARE_QUOTE = r'\A(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)(?:,(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+))*+\z'

BROKEN_QUOTES, WRONG_FIELD_COUNT, BAD_VALUE = "quoting", "field count", "value"


def split_line(line: Column, bare_quotes: bool = True) -> Column:
    """The fields of a line as an array of text; NULL if an enclosed field is broken.

    Without ``bare_quotes`` a quote inside a field that is not enclosed breaks
    it too.  That tells the second half of a record with a line break from a record.
    """
    # With a comma in front, every field is found with the comma before it.
    fields = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(f",({_FIELD})"), F.lit(1))

    def text(field: Column) -> Column:
        inner = F.substring(field, F.lit(2), F.length(field) - 2)
        return F.when(field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))).when(field != "", field)

    return F.when(line.rlike(_LINE if bare_quotes else _NO_BARE_QUOTE), F.transform(fields, text))


def _per_table(specs: dict[str, TableSpec], value) -> Column:
    """``value(spec)`` of the table that ``table_name`` names; NULL for an unknown table."""
    return reduce(lambda chain, spec: chain.when(F.col("table_name") == spec.name, value(spec)), specs.values(), F)


def checked_lines(lines: DataFrame, specs: dict[str, TableSpec]) -> DataFrame:
    """Every record with its fields, and why it is rejected, if it is.

    ``lines`` has ``table_name``, ``line_no`` (1 is a file's header) and
    ``line``.  Adds ``field_values``, the fields in order, NULL if rejected, and
    ``reject_reason``: broken quotes, a number of fields that is not the
    table's (also for a table without a spec), or a value that does not fit its
    column; NULL for loaded records.  An empty or NULL line has one field.
    """
    fields = split_line(F.coalesce("line", F.lit("")))
    tokens = _per_table(specs, lambda spec: F.transform("_fields", lambda f: null_tokens(f, spec.null_tokens)) if spec.null_tokens else F.col("_fields"))

    def fits(spec: TableSpec) -> Column:
        texts = [(F.get("_fields", F.lit(i)), c) for i, c in enumerate(spec.columns)]
        return reduce(Column.__and__, [converts(t, parse(t, c), c) for t, c in texts])

    size = F.coalesce(_per_table(specs, lambda spec: F.lit(len(spec.columns))), F.lit(-1))
    reason = (
        F.when(F.col("_fields").isNull(), BROKEN_QUOTES)
        .when(F.size("_fields") != size, WRONG_FIELD_COUNT)
        .when(~_per_table(specs, fits), BAD_VALUE)
    )
    split = lines.where(F.col("line_no") > 1).withColumn("_fields", fields)
    known = split.withColumn("_fields", F.when(F.col("table_name").isin(*specs), tokens).otherwise(F.col("_fields")))
    checked = known.withColumn("reject_reason", reason)
    return checked.withColumn("field_values", F.when(F.col("reject_reason").isNull(), F.col("_fields"))).drop("_fields")


def loaded_table(checked: DataFrame, spec: TableSpec) -> DataFrame:
    """The loaded records of one table, typed as declared."""
    own = checked.where((F.col("table_name") == spec.name) & F.col("reject_reason").isNull())
    return own.select(*[parse(F.get("field_values", F.lit(i)), c).alias(c.name) for i, c in enumerate(spec.columns)])
