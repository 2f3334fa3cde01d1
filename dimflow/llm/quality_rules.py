"""Rules that judge a document by counts and by how far its writing lies from its language.

Each document has two histograms: one of character classes, one of common
words.  Both are compared with the histograms of all documents in the same
language by the Jensen-Shannon distance (0: equal, 1: nothing in common).
Short documents have too few words for a histogram to mean anything, so the
distances only count from a minimum length on.

Everything here is DataFrame expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimflow.llm.word_windows import BLANK, WINDOW_WORDS, let, window_hashes, words_of
from dimflow.session import checkpoint_root

LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20

#: The character classes of the first histogram, as Java patterns.  All other characters of
#: words, nearly always the small letters a to z, are one more class.
CHARACTER_CLASSES = (r"[A-Z]", r"[^\x00-\x7F]", r"[0-9]", r"[.,;:'\x22()!?-]", r"[#*$%&|<>]")
#: The most frequent words of English, German, French and Spanish, bins of the second histogram.
#: All other words are one more bin, so that a text without common words lies far from its language.
COMMON_WORDS = (
    *("the", "of", "and", "to", "in"),
    *("der", "die", "und", "den", "das"),
    *("de", "la", "le", "et", "les"),
    *("el", "que", "en", "los", "se"),
)

#: Above these distances a document does not read like its language.  Of prose with 200 words
#: or more, 99.9% lies within 0.14 by its words; lists of fragments lie at 0.18 and above.
MOST_CHARACTER_DISTANCE, MOST_WORD_DISTANCE = 0.35, 0.18
#: Letters and other characters, and words, that a histogram needs to count.
LEAST_CHARACTERS, LEAST_COMPARED_WORDS = 200, 100


def _covered(windows: Column) -> Column:
    """Words covered by the windows that are not unique.

    Windows are sorted by value, so that equal ones are neighbours.  The places
    of those are sorted again, and each adds the words that the next one does not.
    """
    placed = F.sort_array(F.transform(windows, lambda w, i: F.struct(w.alias("w"), i.alias("i"))))

    def repeated(entries: Column) -> Column:
        same = lambda x, i: ((i > 0) & (F.get(entries, i - 1)["w"] == x["w"])) | F.coalesce(F.get(entries, i + 1)["w"] == x["w"], F.lit(False))
        return F.sort_array(F.transform(F.filter(entries, same), lambda x: x["i"]))

    def total(places: Column) -> Column:
        own = F.transform(places, lambda p, k: F.least(F.lit(WINDOW_WORDS), F.coalesce(F.get(places, k + 1) - p, F.lit(WINDOW_WORDS))))
        return F.aggregate(own, F.lit(0), lambda a, b: a + b)

    return let(placed, lambda entries: let(repeated(entries), total))


def measure(docs: DataFrame, id_column: str = "doc_id", text: str = "text", language: str = "lang") -> DataFrame:
    """Counts and histograms of each whole text; a null text has no words."""
    content = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    rows = docs.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{language}`").alias("language"), content.alias("text"))
    rows = rows.withColumn("words", words_of(F.col("text")))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    rows = rows.withColumn("lines", lines).withColumn("windows", window_hashes(F.col("words")))
    common = F.transform(F.filter("words", lambda w: w.isin(*COMMON_WORDS)), lambda w: F.xxhash64(w))
    counts = [F.regexp_count("text", F.lit(pattern)) for pattern in CHARACTER_CLASSES]
    word_chars = F.length("text") - F.regexp_count("text", F.lit(BLANK))
    rows = rows.select(
        "id",
        "language",
        F.size("words").cast("long").alias("n_words"),
        word_chars.cast("long").alias("word_chars"),
        F.array(*counts).alias("classes"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.size(F.array_distinct("windows")) < F.size("windows"), _covered(F.col("windows"))).otherwise(0).cast("long").alias("n_repeat_words"),
        common.alias("common"),
    )
    # Common words are numbers here, so that one pass over them for each bin costs little.
    bins = F.array(*(F.size("common") - F.size(F.array_remove("common", F.xxhash64(F.lit(word)))) for word in COMMON_WORDS))
    bins = F.concat(bins, F.array((F.col("n_words") - F.size("common")).cast("int")))
    others = F.greatest(F.lit(0), F.col("word_chars") - reduce(lambda a, b: a + b, (F.get("classes", F.lit(i)) for i in range(len(CHARACTER_CLASSES)))))
    return rows.select(
        "id", "language", "n_words", "word_chars", F.get("classes", F.lit(len(CHARACTER_CLASSES) - 1)).cast("long").alias("n_symbols"), "n_dup_lines", "n_repeat_words",
        F.concat("classes", F.array(others.cast("int"))).alias("characters"), bins.alias("common"),
    )


def _total(histogram: Column) -> Column:
    return F.aggregate(histogram, F.lit(0.0), lambda a, b: a + b)


def _shares(histogram: Column) -> Column:
    return let(_total(histogram), lambda total: F.transform(histogram, lambda x: x / F.greatest(total, F.lit(1.0))))


def jensen_shannon(left: Column, right: Column) -> Column:
    """Distance of two histograms of counts: 0 if they are alike or one is empty, 1 if they share no bin."""
    part = lambda x, y: F.when(x > 0, x * F.log2(2 * x / (x + y))).otherwise(0.0)
    divergence = _total(F.zip_with(_shares(left), _shares(right), lambda p, q: (part(p, q) + part(q, p)) / 2))
    return F.when((_total(left) > 0) & (_total(right) > 0), F.sqrt(F.greatest(F.lit(0.0), divergence))).otherwise(0.0)


def language_references(measured: DataFrame) -> DataFrame:
    """The summed histograms of all documents of each language; documents without one form a language."""
    sums = lambda name, n: F.array(*(F.sum(F.get(name, F.lit(i))).cast("double") for i in range(n)))
    return measured.groupBy("language").agg(
        sums("characters", len(CHARACTER_CLASSES) + 1).alias("all_characters"), sums("common", len(COMMON_WORDS) + 1).alias("all_common")
    )


def judge(docs: DataFrame, id_column: str = "doc_id", text: str = "text", language: str = "lang") -> DataFrame:
    """One row for each document row: its counts, ``base_failed``, the verdict ``kept`` and both distances.

    ``base_failed``: fewer than ten words, or more than a fifth of the words in
    repeated windows.  ``kept``: not so, and no distance above its limit.
    """
    checkpoint_root(docs.sparkSession)
    measured = measure(docs, id_column, text, language).checkpoint()
    joined = measured.join(language_references(measured).withColumnRenamed("language", "reference"), F.col("language").eqNullSafe(F.col("reference")))
    counted = lambda name, least: _total(F.col(name)) >= least
    distance = lambda own, all_, least: F.when(counted(own, least), jensen_shannon(F.transform(own, lambda x: x.cast("double")), F.col(all_))).otherwise(0.0)
    base_failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    judged = joined.select(
        F.col("id").alias(id_column), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", base_failed.alias("base_failed"),
        distance("characters", "all_characters", LEAST_CHARACTERS).alias("character_distance"),
        distance("common", "all_common", LEAST_COMPARED_WORDS).alias("word_distance"),
    )
    near = (F.col("character_distance") <= MOST_CHARACTER_DISTANCE) & (F.col("word_distance") <= MOST_WORD_DISTANCE)
    distances = ("character_distance", "word_distance")
    return judged.select(*(c for c in judged.columns if c not in distances), (~F.col("base_failed") & near).alias("kept"), *distances)
