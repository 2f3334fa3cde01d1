"""Benchmark items that leaked into training documents.

An item is short and a document may be very long, so their Jaccard similarity
says nothing; what counts is the share of the item that the document contains.
Each item is sketched by its smallest shingle hashes (a MinHash of the item
alone), and a document that holds enough of a sketch is a candidate, whatever
its length.  Items are partitioned by size, with a sketch size and a number of
hits for each partition.  Candidates are verified by the exact share of the
item's shingles that they contain.

Everything here is DataFrame expressions.
"""

from __future__ import annotations

from math import comb

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimflow.llm.tables import broadcast_if_small
from dimflow.llm.word_windows import window_hashes, words_of
from dimflow.session import checkpoint_root

CONTAINMENT = 0.8
#: Largest number of shingles of an item in each partition, and the hashes in its sketch.
SIZE_PARTITIONS = ((16, 16), (64, 20), (1 << 31, 28))
#: The share of true leaks that the search may miss before verification.
MISSED = 1e-6


def least_hits(sketch: int, containment: float) -> int:
    """Sketch hashes that a document with the wanted share of the item holds in all but ``MISSED`` of the cases."""
    below = 0.0
    for hits in range(sketch + 1):
        below += comb(sketch, hits) * containment**hits * (1 - containment) ** (sketch - hits)
        if below > MISSED:
            return max(1, hits)
    return sketch


def sketch_items(items: DataFrame, item_id: str, text: str, containment: float) -> DataFrame:
    """``item``, its distinct ``shingles``, its ``sketch`` and the ``least`` hits of a candidate.

    Items with fewer than five words have no shingle and are left out.
    """
    shingles = F.sort_array(F.array_distinct(window_hashes(words_of(F.lower(F.col(f"`{text}`"))))))
    sized = items.select(F.col(f"`{item_id}`").alias("item"), shingles.alias("shingles")).withColumn("n", F.size("shingles")).where("n > 0")
    size, least = None, None
    for limit, sketch in SIZE_PARTITIONS:
        inside = F.col("n") <= limit
        # A sketch of all shingles is exact; a sample of them leaves room for chance.
        hits = F.when(F.col("n") <= sketch, F.ceil(F.col("n") * containment)).otherwise(least_hits(sketch, containment))
        size = F.when(inside, sketch) if size is None else size.when(inside, sketch)
        least = F.when(inside, hits) if least is None else least.when(inside, hits)
    return sized.select("item", "shingles", F.slice("shingles", F.lit(1), size).alias("sketch"), least.alias("least"))


def find_leaks(
    docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text", containment: float = CONTAINMENT
) -> DataFrame:
    """Every pair of a document and an item of which it contains at least the given share of shingles.

    Returns the document id, the item id and ``containment``.  Letter case is
    ignored.  Null texts hold nothing; rows without a document id are left out.
    Repeated items are reported once for each distinct id.
    """
    checkpoint_root(docs.sparkSession)
    sketched = sketch_items(items, item_id, item_text, containment).checkpoint()
    entries = sketched.select("item", "least", F.explode("sketch").alias("shingle")).distinct().checkpoint()
    windows = docs.where(F.col(f"`{id_column}`").isNotNull()).select(F.col(f"`{id_column}`").alias("id"), window_hashes(words_of(F.lower(F.col(f"`{text}`")))).alias("windows"))

    hits = windows.select("id", F.explode("windows").alias("shingle")).join(broadcast_if_small(entries), "shingle")
    candidates = hits.groupBy("id", "item").agg(F.count_distinct("shingle").alias("hits"), F.min("least").alias("least")).where("hits >= least")
    candidates = candidates.select("id", "item").checkpoint()

    pairs = windows.join(broadcast_if_small(candidates), "id").join(broadcast_if_small(sketched.select("item", "shingles")), "item")
    share = F.size(F.array_intersect("windows", "shingles")) / F.size("shingles")
    found = pairs.select("id", "item", share.alias("containment")).where(F.col("containment") >= containment)
    return found.groupBy(F.col("id").alias(id_column), F.col("item").alias(item_id)).agg(F.max("containment").alias("containment"))


def drop_leaked(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """The documents without those that contain a benchmark item; rows without an id stay."""
    leaked = find_leaks(docs, items, id_column, text, item_id, item_text).select(F.col(id_column).alias("__leaked")).distinct().checkpoint()
    return docs.join(broadcast_if_small(leaked), docs[f"`{id_column}`"] == F.col("__leaked"), "left_anti")
