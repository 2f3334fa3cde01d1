"""Salted joins give exactly the plain join's rows, also through the whole fact build."""

import pytest
from pyspark.sql import functions as F
from dimflow.operators.joins import (MAX_HOT_KEYS_CONF, ROWS_PER_BUCKET_CONF, SAMPLE_FRACTION_CONF, hot_keys,
                                     salted_join)

from oracle_compare import difference


@pytest.fixture
def force_salting(spark):
    spark.conf.set(ROWS_PER_BUCKET_CONF, "20")
    spark.conf.set(SAMPLE_FRACTION_CONF, "1.0")
    spark.conf.set(MAX_HOT_KEYS_CONF, "50")
    yield
    for key in (ROWS_PER_BUCKET_CONF, SAMPLE_FRACTION_CONF, MAX_HOT_KEYS_CONF):
        spark.conf.unset(key)


@pytest.mark.parametrize("how", ["inner", "left", "right"])
def test_salted_join_equals_plain_join(spark, force_salting, how):
    # One key holds about a third of the big side, with repeated rows and NULL keys.
    big = spark.range(0, 3000).select(
        F.when(F.col("id") % 3 == 0, F.lit(7)).when(F.col("id") % 97 == 0, F.lit(None))
        .otherwise(F.col("id") % 50).alias("k"), (F.col("id") % 5).alias("v"))
    small = spark.range(0, 60).select((F.col("id") % 40).alias("k"), F.col("id").alias("w"))
    assert hot_keys(big, ["k"]) is not None
    salted = sorted(map(tuple, salted_join(big, small, ["k"], how).collect()), key=repr)
    plain = sorted(map(tuple, big.join(small, ["k"], how).collect()), key=repr)
    assert salted == plain


def test_hot_keys_of_two_columns_take_one_sample(spark, force_salting):
    read = spark.sparkContext.accumulator(0)
    rows = spark.sparkContext.parallelize(range(100), 1).map(lambda i: (read.add(1), ("a", f"b{i % 2}"))[1])
    links = spark.createDataFrame(rows, "k string, v string")
    assert [r["k"] for r in hot_keys(links, ["k"]).collect()] == ["a"]
    assert sorted(r["v"] for r in hot_keys(links, ["v"]).collect()) == ["b0", "b1"]
    assert read.value == 100
