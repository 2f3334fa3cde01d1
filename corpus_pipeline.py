"""From raw documents to tokens: reject, de-duplicate, decontaminate and encode.

Every stage takes ``(spark, docs, data_dir)`` and returns the documents that it
keeps, with the same columns; the last one returns their tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow.llm import byte_pair, decontamination, jobs, near_duplicates, quality_model, repeated_text
from dimflow.session import work_dir


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Reject documents that the co-trained classifier takes for poor ones."""
    labels = spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet")
    scored = quality_model.score(docs, quality_model.fit(docs, labels), column="__quality")
    return scored.where(F.col("__quality") >= jobs.LEAST_QUALITY).select(docs.columns)


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every near-duplicate class."""
    return near_duplicates.drop_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut strings of 100 bytes and more that an earlier document has; every document stays."""
    cut = repeated_text.drop_repeats(docs)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cut


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontamination.drop_leaked(docs, spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet"))


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace every text by its tokens."""
    return byte_pair.encode(docs, jobs.vocabulary())


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each_class),
    ("repeated_text", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each reading what the one before has written to shared storage."""
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    folder = work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
