"""Dense surrogate keys 1, 2, ... in a total order, assigned without one-task sorts.

A global ``row_number()`` moves every row into one partition.  Instead the
rows are range-partitioned on the order columns and sorted within partitions;
each row's position inside its partition comes from the partition-local
counter, the per-partition row counts give cumulative offsets (one small row
per partition, broadcast), and key = offset + position + start.  Because the
partitions are contiguous ranges of one total order, the keys equal the global
numbering whatever the partition count.  The ranged rows are checkpointed to
the shared checkpoint folder first, which fixes the sampled range bounds and
cuts lineage, so a lost executor recomputes nothing inconsistently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dimflow.session import checkpoint_root


def _order(cols: list[str | Column]) -> list[Column]:
    return [(F.col(c) if isinstance(c, str) else c).asc_nulls_last() for c in cols]


def assign_keys(df: DataFrame, key: str, order_by: list[str | Column], start: int = 1,
                partitions: int | None = None) -> DataFrame:
    """Add ``key`` numbering the rows start, start+1, ... ascending by ``order_by`` (NULLs last).

    Rows that tie on every order column must be identical for the result to be
    unique; distinct dictionaries and fully ordered facts satisfy this.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = _order(order_by)
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    part = F.spark_partition_id()
    ranged = ranged.withColumn("_part", part).withColumn(
        "_pos", F.monotonically_increasing_id() - F.shiftleft(part.cast("long"), 33)
    )
    ranged = ranged.checkpoint(eager=True)
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    keyed = ranged.join(F.broadcast(offsets), "_part")
    keyed = keyed.withColumn(key, (F.col("_offset") + F.col("_pos") + F.lit(start)).cast("bigint"))
    return keyed.select(key, *df.columns)


def build_dictionary(values: DataFrame, value_col: str, key: str, name: str, known: DataFrame | None = None) -> DataFrame:
    """Keyed dictionary of the distinct non-NULL values, keys in binary value order.

    Members of an earlier dictionary, ``known``, keep their keys even if no
    value uses them any more; new ones follow its highest key.
    """
    if known is not None:
        return known.select(key, name).unionByName(append_to_dictionary(known, values, value_col, key, name))
    members = values.select(F.col(value_col).alias(name)).where(F.col(name).isNotNull()).distinct()
    return assign_keys(members, key, [name])


def append_to_dictionary(existing: DataFrame, values: DataFrame, value_col: str, key: str, name: str) -> DataFrame:
    """Rows to append: values not yet members, keyed after the current maximum.

    Existing members keep their keys; the new ones are numbered max+1, max+2,
    ... in binary order.  The maximum is one scalar read from the dictionary.
    """
    current_max = existing.agg(F.max(key)).first()[0] or 0
    new = (
        values.select(F.col(value_col).alias(name))
        .where(F.col(name).isNotNull())
        .distinct()
        .join(existing.select(name), name, "left_anti")
    )
    return assign_keys(new, key, [name], start=current_max + 1)
