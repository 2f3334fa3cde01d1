"""Joins that stay balanced under skew and broadcast only what is bounded.

``join_dictionary`` broadcasts a lookup table only after checking that it
holds at most ``broadcast_rows`` rows; past that it falls back to a shuffle
join whose hot keys are salted.  ``salted_join`` spreads every key that holds
more than ``rows_per_bucket`` rows of the big side over several buckets and
copies the small side's rows of that key to each bucket, so no task receives
a whole hot key.  Hot keys are found by aggregating a sample of the big side
(salting only balances work, so a sampled estimate cannot change a result);
at most ``max_hot_keys`` of them are brought to the driver, a bounded list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimflow.session import checkpoint_root

BROADCAST_ROWS_CONF = "dimflow.join.broadcastRows"
ROWS_PER_BUCKET_CONF = "dimflow.skew.rowsPerBucket"
MAX_HOT_KEYS_CONF = "dimflow.skew.maxHotKeys"
SAMPLE_FRACTION_CONF = "dimflow.skew.sampleFraction"
DEFAULT_SAMPLE_FRACTION = 0.02
DEFAULT_BROADCAST_ROWS = 2_000_000
DEFAULT_ROWS_PER_BUCKET = 200_000
DEFAULT_MAX_HOT_KEYS = 10_000
MAX_BUCKETS = 4096


def _conf_int(df: DataFrame, key: str, default: int) -> int:
    return int(df.sparkSession.conf.get(key, str(default)))


def has_at_most(df: DataFrame, rows: int) -> bool:
    """True when ``df`` holds at most ``rows`` rows (reads no more than rows + 1).

    The answer is remembered on the DataFrame, so a dictionary joined several
    times is measured once.
    """
    memo = df.__dict__.setdefault("_dimflow_at_most", {})
    if rows not in memo:
        memo[rows] = df.limit(rows + 1).count() <= rows
    return memo[rows]


def _sample(df: DataFrame, fraction: float) -> DataFrame:
    """A fixed sample of ``df``, remembered on it, so that a table with hot keys in several columns is read once."""
    memo = df.__dict__.setdefault("_dimflow_samples", {})
    if fraction not in memo:
        checkpoint_root(df.sparkSession)
        memo[fraction] = df.sample(fraction=fraction, seed=17).checkpoint(eager=True)
    return memo[fraction]


def hot_keys(big: DataFrame, keys: list[str], rows_per_bucket: int | None = None) -> DataFrame | None:
    """Keys of ``big`` holding more than ``rows_per_bucket`` rows, with a bucket count.

    Returns a small DataFrame ``(keys..., _buckets)`` built from at most
    ``max_hot_keys`` collected rows, or None when no key is hot.
    """
    spark = big.sparkSession
    per = rows_per_bucket or _conf_int(big, ROWS_PER_BUCKET_CONF, DEFAULT_ROWS_PER_BUCKET)
    limit = _conf_int(big, MAX_HOT_KEYS_CONF, DEFAULT_MAX_HOT_KEYS)
    fraction = float(spark.conf.get(SAMPLE_FRACTION_CONF, str(DEFAULT_SAMPLE_FRACTION)))
    present = F.lit(True)
    for k in keys:
        present = present & F.col(k).isNotNull()
    sampled = _sample(big, fraction).where(present)
    counts = sampled.groupBy(*keys).agg((F.count(F.lit(1)) / F.lit(fraction)).cast("long").alias("count"))
    rows = counts.where(F.col("count") > per).orderBy(F.desc("count")).limit(limit).collect()
    if not rows:
        return None
    data = [tuple(r[k] for k in keys) + (min(MAX_BUCKETS, -(-r["count"] // per)),) for r in rows]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in big.select(*keys).schema.fields)
    return spark.createDataFrame(data, f"{schema}, _buckets int")


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` dealt by ``keys`` over all shuffle partitions.

    Adaptive execution merges shuffle partitions down to about one per core, so
    the sorts and hash tables of a task grow with the table.  A dealt side keeps
    the partitions of the joins and aggregations on its keys apart.
    """
    return df.repartition(_conf_int(df, "spark.sql.shuffle.partitions", 200), *keys)


def salted_join(big: DataFrame, small: DataFrame, keys: list[str], how: str = "inner",
                hot_in: DataFrame | None = None, rows_per_bucket: int | None = None,
                distinct: bool = False) -> DataFrame:
    """Equi-join ``big`` (left, possibly skewed) with ``small`` on ``keys``.

    ``how`` is ``inner``, ``left`` or ``right``.  Each big row goes to one bucket of its
    key, chosen by a hash of the whole row, so a recomputed task picks the same
    bucket; the small side's rows of a hot key are copied to every bucket.
    A hot key has rows in ``big``, so a right join drops the copies that meet none.
    Results equal the plain join exactly.  Hot keys are looked for in ``hot_in``,
    if that is given: rows with the same keys that are cheaper to read than ``big``.
    With ``distinct``, repeated rows of ``big`` count once; they are dropped after
    the shuffle that the join needs anyway.
    """
    if how not in ("inner", "left", "right"):
        raise ValueError("salted_join supports inner, left and right joins")
    hot = hot_keys(big.select(*keys) if hot_in is None else hot_in, keys, rows_per_bucket)
    if hot is None:
        return (spread(big, *keys).distinct() if distinct else big).join(small, keys, how)
    hot_b = F.broadcast(hot)
    salt = F.when(F.col("_buckets").isNull(), F.lit(0)).otherwise(
        F.pmod(F.xxhash64(*[F.col(c) for c in big.columns]), F.col("_buckets").cast("long")).cast("int")
    )
    b = big.join(hot_b, keys, "left").withColumn("_salt", salt).drop("_buckets")
    if distinct:
        b = spread(b, *keys, "_salt").distinct()
    copies = F.when(F.col("_buckets").isNull(), F.array(F.lit(0))).otherwise(
        F.sequence(F.lit(0), F.col("_buckets") - 1)
    )
    s = small.join(hot_b, keys, "left").withColumn("_salt", F.explode(copies))
    if how == "right":
        joined = b.withColumn("_met", F.lit(True)).join(s, keys + ["_salt"], how)
        return joined.where(F.col("_met") | F.col("_buckets").isNull()).drop("_salt", "_met", "_buckets")
    return b.join(s.drop("_buckets"), keys + ["_salt"], how).drop("_salt")


def join_dictionary(df: DataFrame, dim: DataFrame, left_key: str, dim_key: str, how: str = "left") -> DataFrame:
    """Look up dictionary rows for ``df[left_key]`` (``dim`` has one row per key).

    The dictionary is broadcast when its checked size allows; otherwise the
    join shuffles with salting of hot keys on ``df``'s side.
    """
    limit = _conf_int(df, BROADCAST_ROWS_CONF, DEFAULT_BROADCAST_ROWS)
    renamed = dim.withColumnRenamed(dim_key, left_key) if dim_key != left_key else dim
    if has_at_most(dim, limit):
        return df.join(F.broadcast(renamed), left_key, how)
    return salted_join(df, renamed, [left_key], how)


def join_small(big: DataFrame, small: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join ``big`` with a side expected to be small (any number of rows per key).

    ``small`` is broadcast when it holds at most the configured number of rows;
    otherwise the join shuffles, with hot keys of ``big`` salted.
    """
    limit = _conf_int(big, BROADCAST_ROWS_CONF, DEFAULT_BROADCAST_ROWS)
    if has_at_most(small, limit):
        return big.join(F.broadcast(small), keys, how)
    return salted_join(big, small, keys, how)
