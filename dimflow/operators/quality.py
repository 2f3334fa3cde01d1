"""Declared constraints checked as distributed queries that return violations.

Every check groups or anti-joins on the checked column, so partial
aggregation shrinks hot keys before any shuffle.  Nothing is removed or
failed here; callers decide whether a non-empty result stops a load.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimflow.spec import TableSpec


def duplicate_keys(df: DataFrame, table_name: str, column: str, primary: bool) -> DataFrame:
    """Values held by two or more rows, and (for a primary key) one row for NULLs."""
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias("row_count"))
    bad = (F.col(column).isNotNull() & (F.col("row_count") >= 2))
    if primary:
        bad = bad | F.col(column).isNull()
    return counts.where(bad).select(
        F.lit(table_name).alias("table_name"),
        F.lit(column).alias("column_name"),
        F.col(column).cast("string").alias("key_value"),
        F.col("row_count").cast("bigint"),
    )


def orphans(child: DataFrame, child_table: str, references: list[tuple[str, DataFrame, str]]) -> DataFrame:
    """Non-NULL child values equal to no parent value, with the rows holding each.

    A reference is a child column, its parent table and the column there.  All
    of them are counted in one pass, as a child such as the fact is costly to make.
    """
    fields = F.array(*[F.struct(F.lit(column).alias("child_column"), F.col(column).cast("string").alias("key_value"))
                       for column, _, _ in references])
    counts = child.select(F.inline(fields)).where(F.col("key_value").isNotNull()).groupBy(
        "child_column", "key_value").agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
    parents = union_all([
        parent.select(F.col(key).alias("_key")).where(F.col("_key").isNotNull()).distinct()
        .select(F.lit(column).alias("child_column"), F.col("_key").cast("string").alias("key_value"))
        for column, parent, key in references])
    return counts.join(parents, ["child_column", "key_value"], "left_anti").select(
        F.lit(child_table).alias("child_table"), "child_column", "key_value", "row_count")


def null_rows(df: DataFrame, table_name: str, column: str) -> DataFrame:
    """One row: how many rows hold NULL in ``column`` (0 included)."""
    return df.agg(
        F.lit(table_name).alias("table_name"),
        F.lit(column).alias("column_name"),
        F.count_if(F.col(column).isNull()).cast("bigint").alias("null_rows"),
    )


def length_violations(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """One row per row and text column whose value is longer than its declared length.

    A single scan per table: each row yields an array of its over-long
    columns, which is exploded.  Length counts characters (code points).
    """
    limited = [c for c in spec.columns if c.kind == "text" and c.length]
    if not limited:
        return raw.sparkSession.createDataFrame([], "table_name string, column_name string, record_key string, char_length int")
    first = spec.columns[0].name
    key = F.col(first)
    if spec.null_tokens:
        key = F.when(~key.isin(*spec.null_tokens), key)
    items = F.array(*[
        F.struct(F.lit(c.name).alias("column_name"), F.char_length(F.col(c.name)).alias("char_length"),
                 F.lit(c.length).alias("limit"))
        for c in limited
    ])
    over = F.filter(items, lambda x: x["char_length"] > x["limit"])
    return raw.select(key.alias("record_key"), F.explode(over).alias("_v")).select(
        F.lit(spec.name).alias("table_name"),
        F.col("_v.column_name").alias("column_name"),
        F.col("record_key"),
        F.col("_v.char_length").cast("int").alias("char_length"),
    )


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)
