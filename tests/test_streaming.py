"""The incremental load gives every delivered row exactly once across restarts."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from dimflow.sources import typed_load
from dimflow.sources.raw import read_raw
from dimflow.spec import RATINGS
from dimflow.streaming.incremental import DELIVERY_COLUMN, read_loaded, run_load


def test_incremental_load_exactly_once(spark, data_root, tmp_path):
    raw = read_raw(spark, f"{data_root}/odd", RATINGS)
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in raw.columns]), F.lit(3))
    parts = [raw.where(bucket == i) for i in range(3)]
    landing, target, quarantine, checkpoint = (str(tmp_path / p) for p in ("in", "out", "bad", "ckpt"))

    for i in (0, 1):
        parts[i].repartition(2).write.parquet(f"{landing}/delivery_{i}")
    run_load(spark, landing, RATINGS, target, quarantine, checkpoint, files_per_batch=1)
    first = read_loaded(spark, target, RATINGS).count()

    parts[2].write.parquet(f"{landing}/delivery_2")
    run_load(spark, landing, RATINGS, target, quarantine, checkpoint, files_per_batch=1)
    run_load(spark, landing, RATINGS, target, quarantine, checkpoint)

    loaded = Counter(map(tuple, read_loaded(spark, target, RATINGS).collect()))
    expected = Counter(map(tuple, typed_load.staged(raw, RATINGS).collect()))
    assert first < sum(expected.values())
    assert loaded == expected
    rejected = Counter(map(tuple, spark.read.parquet(quarantine).drop(DELIVERY_COLUMN).collect()))
    assert rejected == Counter(map(tuple, typed_load.rejects(raw, RATINGS).collect()))


@pytest.fixture
def ratings_load(spark, tmp_path):
    """Deliver films to a folder, load what is there, and list the films loaded."""

    def deliver(films, name="first", parts=2, mode="overwrite"):
        rows = [(film, "7.5", "100", "8") for film in films]
        frame = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in RATINGS.column_names))
        frame.repartition(parts).write.mode(mode).parquet(f"{tmp_path}/in/{name}")

    def load(checkpoint="ckpt", files_per_batch=1):
        run_load(spark, f"{tmp_path}/in", RATINGS, f"{tmp_path}/out", f"{tmp_path}/bad", f"{tmp_path}/{checkpoint}", files_per_batch=files_per_batch)
        return sorted(r[0] for r in read_loaded(spark, f"{tmp_path}/out", RATINGS).collect())

    return deliver, load


def archive(folder):
    """Move the files of a delivery out of the landing folder."""
    target = folder.parent.parent / "archive"
    target.mkdir(exist_ok=True)
    for file in folder.glob("*.parquet"):
        file.rename(target / file.name)


def test_old_and_rewritten_deliveries_load_once(ratings_load, tmp_path):
    deliver, load = ratings_load
    deliver(["tt1", "tt2"])
    load()
    deliver(["tt3"], "old")
    for name in os.listdir(tmp_path / "in" / "old"):
        os.utime(tmp_path / "in" / "old" / name, (0, 0))
    assert load() == ["tt1", "tt2", "tt3"]
    deliver(["tt1", "tt2"])
    assert load() == ["tt1", "tt2", "tt3"]
    deliver(["tt1", "tt2"], parts=1)
    assert load() == ["tt1", "tt2", "tt3"]


def test_rows_of_archived_files_stay(ratings_load, tmp_path):
    deliver, load = ratings_load
    deliver(["tt1"], parts=1)
    assert load() == ["tt1"]
    archive(tmp_path / "in" / "first")
    deliver(["tt2"], parts=1, mode="append")
    assert load() == ["tt1", "tt2"]
    archive(tmp_path / "in" / "first")
    deliver(["tt1"], parts=1, mode="append")  # the first file, sent once more
    assert load() == ["tt1", "tt2"]
    deliver(["tt1"], parts=1, mode="append")  # an equal file beside it holds another row
    assert load() == ["tt1", "tt1", "tt2"]


def test_a_new_checkpoint_loads_nothing_twice(ratings_load):
    deliver, load = ratings_load
    deliver(["tt1", "tt2", "tt2"])
    assert load() == load("another") == ["tt1", "tt2", "tt2"]
