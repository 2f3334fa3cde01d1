"""Incremental typed load of arriving files with Structured Streaming.

The stream's own log tells which files are new, however old their file times
are, and lets a restart resume after the last committed batch.  Each batch reads
its new files only and writes their rows under its own name, so a retried batch
replaces what it had written.  Loaded files may be moved away at any time.

A list of loaded files, each with the number of its rows and a checksum of their
contents, tells files that are offered again from new ones: a delivery that is
written again, under other file names or in other parts, adds nothing.
"""

from __future__ import annotations

from collections import defaultdict
from urllib.parse import unquote

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from dimflow.sources import typed_load
from dimflow.spec import TableSpec

DELIVERY_COLUMN = "delivery"
#: The list of loaded files, kept beside the staged rows; readers pass over the name.
FILES = "_loaded_files"
_FILES_SCHEMA = "file string, row_count bigint, checksum decimal(38,0), again boolean, repeats array<string>"
#: The stream passes over files that are older than the newest one by more than this.
_ANY_AGE = "100000000d"


def raw_schema(spec: TableSpec) -> StructType:
    return StructType([StructField(c.name, StringType()) for c in spec.columns])


def _folder(file: str) -> str:
    return file.rpartition("/")[0]


def _present(spark: SparkSession, folder: str) -> set[str]:
    """Names of the files in a folder, as Spark lists them for a scan."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(unquote(folder))
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return {str(f.getPath().getName()) for f in fs.listStatus(path)} if fs.exists(path) else set()


def _offered_again(spark: SparkSession, new: list[Row], loaded: list[Row]) -> dict[str, list[str]]:
    """New files that repeat loaded ones, with the files that they repeat.

    A file repeats itself if it is offered under its old name with its old
    contents.  It repeats another one of its folder if that has gone and had the
    same contents.  What is left of a folder repeats all its other files that
    have gone, if both hold the same rows taken together.  Two equal files that
    are there at the same time are two files.
    """
    content = lambda f: (f.row_count, f.checksum)
    by_folder: dict[str, list[Row]] = defaultdict(list)
    for file in new:
        by_folder[_folder(file.file)].append(file)
    used = {name for file in loaded for name in file.repeats}
    again: dict[str, list[str]] = {}
    for folder, files in by_folder.items():
        earlier = [f for f in loaded if _folder(f.file) == folder and f.file not in used]
        known = {f.file: content(f) for f in earlier}
        again |= {f.file: [f.file] for f in files if known.get(f.file) == content(f)}
        names = _present(spark, folder)
        gone = [f for f in earlier if unquote(f.file.rpartition("/")[2]) not in names]
        rest = []
        for file in (f for f in files if f.file not in again):
            same = next((g for g in gone if content(g) == content(file)), None)
            if same is None:
                rest.append(file)
            else:
                gone.remove(same)
                again[file.file] = [same.file]
        total = lambda group: (sum(f.row_count for f in group), sum(f.checksum for f in group))
        if rest and gone and total(rest) == total(gone):
            again |= {f.file: [g.file for g in gone] for f in rest}
    return again


def start_load(spark: SparkSession, landing: str, spec: TableSpec, target: str, quarantine: str,
               checkpoint: str, files_per_batch: int | None = None):
    """Start the stream over ``landing`` and return the running query.

    It stops by itself once every file present at start has been loaded.
    """
    reader = (spark.readStream.schema(raw_schema(spec)).option("maxFileAge", _ANY_AGE)
              .option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet"))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    stream = reader.parquet(landing).select("*", F.col("_metadata.file_path").alias("_file"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        own = batch.sparkSession
        # The stream's id, which its checkpoint keeps: a new checkpoint starts new names.
        stream_id = own.read.text(f"{checkpoint}/metadata").select(F.get_json_object("value", "$.id")).first()[0]
        part = f"{stream_id}-{batch_id}"
        mark = F.xxhash64(*[F.struct(F.col(c)) for c in spec.column_names]).cast("decimal(38,0)")
        # One row per new file, as in the stream's own log.
        new = batch.groupBy(F.col("_file").alias("file")).agg(F.count(F.lit(1)).alias("row_count"), F.sum(mark).alias("checksum")).collect()
        loaded = []
        if _present(own, f"{target}/{FILES}"):
            files = own.read.schema(f"{_FILES_SCHEMA}, {DELIVERY_COLUMN} string").parquet(f"{target}/{FILES}")
            loaded = files.where(F.col(DELIVERY_COLUMN) != part).collect()
        again = _offered_again(own, new, loaded)
        seen = own.createDataFrame([(f,) for f in again], "_file string")
        rows = typed_load.checked(batch.join(seen, "_file", "left_anti").select(*spec.column_names), spec).persist()
        for frame, folder in ((typed_load.staged_from_checked(rows, spec), target), (typed_load.rejects_from_checked(rows, spec), quarantine)):
            frame.write.mode("overwrite").parquet(f"{folder}/{DELIVERY_COLUMN}={part}")
        rows.unpersist()
        listed = [(f.file, f.row_count, f.checksum, f.file in again, again.get(f.file, [])) for f in new]
        own.createDataFrame(listed, _FILES_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{target}/{FILES}/{DELIVERY_COLUMN}={part}")

    return (stream.writeStream.foreachBatch(write_batch)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start())


def run_load(spark: SparkSession, landing: str, spec: TableSpec, target: str, quarantine: str,
             checkpoint: str, files_per_batch: int | None = None) -> None:
    """Load every file present now, then stop."""
    query = start_load(spark, landing, spec, target, quarantine, checkpoint, files_per_batch)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_loaded(spark: SparkSession, target: str, spec: TableSpec) -> DataFrame:
    """The staged rows loaded so far, typed as declared."""
    df = spark.read.schema(f"{spec.ddl()}, {DELIVERY_COLUMN} string").parquet(target)
    return df.select(*spec.column_names)
