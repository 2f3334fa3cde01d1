"""Training-data jobs over a folder with ``documents``, ``labels``, ``benchmark`` and ``pages`` tables.

Each takes ``(spark, data_dir)`` and returns a result for every row of its
table.  Tokenizer jobs read the vocabulary folder from ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow.llm import byte_pair, decontamination, license_scan, near_duplicates, page_text, quality_model, quality_rules, repeated_text, sentence_pieces, toxicity, warc, word_loops
from dimflow.session import work_dir

VOCABULARY = "byte_bpe_50k.tiktoken"
PIECE_MODEL = "piece_bpe_32k.model"
LEAST_QUALITY = 0.5


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def vocabulary() -> list[str]:
    return byte_pair.load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of good quality of every document, and whether it is high enough to keep it."""
    docs = _table(spark, data_dir, "documents")
    model = quality_model.fit(docs, _table(spark, data_dir, "labels"))
    scored = quality_model.score(docs, model)
    return scored.select("doc_id", "quality_score", (F.col("quality_score") >= LEAST_QUALITY).alias("kept"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    return page_text.extract(_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, with the item and the share contained."""
    return decontamination.find_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC archives and list the records read back from them."""
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    archives = warc.write_archives(_table(spark, data_dir, "pages"), work_dir(spark, "warc"), date)
    return warc.read_archives(archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document, decode it again, and give the digests of both."""
    tokens = byte_pair.encode(_table(spark, data_dir, "documents"), vocabulary(), keep=["doc_id"], with_decoded=True)
    return tokens.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicates.near_duplicate_classes(_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document by a model that never saw the labels of the held-out fifth."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = toxicity.fit(docs, labels.where(~held_out))
    scored = toxicity.score(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "sentences")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without strings that occurred earlier."""
    cut = repeated_text.remove_repeats(_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, distances from the language and the verdict for every document."""
    return quality_rules.judge(_table(spark, data_dir, "documents"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every licence notice in the documents."""
    return license_scan.find_licenses(_table(spark, data_dir, "documents"))


def piece_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document into sentence pieces, decode them again, and give the digests of both."""
    model = sentence_pieces.read_model(os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL))
    tokens = sentence_pieces.encode(_table(spark, data_dir, "documents"), model, keep=["doc_id"], with_decoded=True)
    ids = F.array_join(F.col("piece_ids").cast("array<string>"), " ")
    return tokens.select("doc_id", F.size("piece_ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def loop_digests(docs: DataFrame) -> DataFrame:
    """Per document: its periodic runs of words, the one with the most periods, and what is left without their repeats."""
    found = word_loops.find_runs(docs, keep=["doc_id"])

    def more_periods(a: Column, b: Column) -> Column:
        ahead = b.length * a.period - a.length * b.period
        return F.coalesce(*(F.when(x != 0, F.signum(x).cast("int")) for x in (ahead, a.start - b.start, a.period - b.period)), F.lit(0))

    best = F.get(F.array_sort("runs", more_periods), F.lit(0))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start.cast("string"), r.length.cast("string"), r.period.cast("string")), F.lit("\n")))
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.floor(F.lit(1000) * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
