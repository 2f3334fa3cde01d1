"""Merge update: overwrite columns of matched target rows, never insert or delete."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def merge_update(target: DataFrame, source: DataFrame, on: str, assignments: dict[str, str]) -> DataFrame:
    """Target rows with ``assignments`` (target column -> source column) applied where matched.

    A target row matches when its ``on`` value equals a source row's; NULL
    never matches.  A matched row takes the source values even when they are
    NULL; every other row is unchanged, and the row count never changes.  Two
    source rows for one matched key fail the job, raised from inside a filter
    so that no later projection can prune the check.
    """
    src_cols = list(dict.fromkeys(assignments.values()))
    per_key = source.where(F.col(on).isNotNull()).groupBy(on).agg(
        F.count(F.lit(1)).alias("_matches"), *[F.first(c).alias(f"_src_{c}") for c in src_cols]
    )
    joined = target.join(per_key, on, "left")
    duplicate = F.raise_error(F.concat(F.lit("merge source holds several rows for key "), F.col(on).cast("string")))
    joined = joined.where(F.when(F.col("_matches") > 1, duplicate.cast("boolean")).otherwise(F.lit(True)))
    out = []
    for c in target.columns:
        if c in assignments:
            out.append(F.when(F.col("_matches").isNotNull(), F.col(f"_src_{assignments[c]}")).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)
