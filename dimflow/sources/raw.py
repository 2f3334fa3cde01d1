"""Raw deliveries stored as Parquet tables of text columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dimflow.spec import TableSpec


def read_raw(spark: SparkSession, folder: str, spec: TableSpec) -> DataFrame:
    """Read one raw delivery table (every column text) in declared column order."""
    df = spark.read.parquet(f"{folder.rstrip('/')}/{spec.name}.parquet")
    return df.select(*[df[c].cast("string").alias(c) for c in spec.column_names])
