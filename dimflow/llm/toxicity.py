"""Toxicity of documents, learned from document labels and traced to sentences.

A document is a bag of sentences, and it is toxic if any sentence is: with the
sentence probabilities p, the document's is ``1 - (1 - leak) * prod(1 - p)``.
Only documents are labelled, so the sentence model is fitted through this
noisy-or, and then names the sentences at fault.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimflow.llm.labelled import labelled_sample, sigmoid
from dimflow.llm.text_arrays import SpanHasher, byte_flags, text_slices, word_spans
from dimflow.session import checkpoint_root

#: Labelled documents of either class that the model is fitted on, at most.
SAMPLE_PER_CLASS = 4000
#: A word or word beginning gets a weight if the labels of the sampled documents
#: holding it lie so many standard deviations from chance.
LEAST_DEVIATION = 4.5
#: Word beginnings (UTF-8 bytes) that count beside whole words, for inflected forms.
STEM_BYTES = (4, 5, 6)
#: Weighted words and beginnings, at most: those furthest from chance.
MOST_FEATURES = 5000

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_NOT_WORD = byte_flags(bytes(b for b in range(128) if not chr(b).isalnum()))
_SENTENCE_END = byte_flags(b".!?\n")


@dataclass
class ToxicityModel:
    features: np.ndarray  # sorted hashes of words and word beginnings
    weights: np.ndarray
    bias: float
    leak: float


def _look_up(features: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Places of the features among the sorted wanted ones, or -1."""
    if not len(wanted):
        return np.full(features.shape, -1)
    at = np.minimum(np.searchsorted(wanted, features), len(wanted) - 1)
    return np.where(wanted[at] == features, at, -1)


def _sentences(flat: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """Feature hashes of every word (0: none), the first word of every sentence, and each sentence's row and byte range."""
    lower = _LOWER[flat]
    starts, ends, rows = word_spans(lower, bounds, _NOT_WORD)
    hashes = SpanHasher(lower)
    stems = [np.where(ends - starts > n, hashes(starts, np.minimum(starts + n, ends)), np.uint64(0)) for n in STEM_BYTES]
    features = np.column_stack([hashes(starts, ends), *stems])
    closed = np.cumsum(_SENTENCE_END[flat])[starts] if len(starts) else starts
    first = np.flatnonzero((np.diff(closed, prepend=-1) != 0) | (np.diff(rows, prepend=-1) != 0))
    last = np.append(first[1:], len(starts))[: len(first)] - 1
    return features, first, rows[first], starts[first], ends[last]


def _document_features(texts: DataFrame) -> DataFrame:
    """Every distinct feature of every text, with the text's label."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, flat, bounds in text_slices(batch, "text"):
                features, first, rows, _, _ = _sentences(flat, bounds)
                row = np.repeat(np.repeat(rows, np.diff(np.append(first, len(features)))), features.shape[1])
                found = np.unique(np.rec.fromarrays([row, features.reshape(-1)], names="row,feature"))
                labels = part.column("label").to_numpy(zero_copy_only=False)[found.row]
                yield pa.RecordBatch.from_arrays([pa.array(labels, pa.int32()), pa.array(found.feature.view(np.int64))], names=["label", "feature"])

    return texts.mapInArrow(run, "label int, feature bigint").where("feature != 0")


def _sentence_features(texts: DataFrame, wanted: np.ndarray) -> DataFrame:
    """Per text its label, its number of sentences, and the wanted features found with their sentences."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, flat, bounds in text_slices(batch, "text"):
                features, first, rows, _, _ = _sentences(flat, bounds)
                first_of_row = np.searchsorted(rows, np.arange(part.num_rows + 1))
                code = _look_up(features, wanted)
                word, column = np.nonzero(code >= 0)
                sentence = np.searchsorted(first, word, side="right") - 1
                found_of_row = pa.array(np.searchsorted(rows[sentence], np.arange(part.num_rows + 1)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("label"),
                        pa.array(np.diff(first_of_row), pa.int32()),
                        pa.ListArray.from_arrays(found_of_row, pa.array(sentence - first_of_row[rows[sentence]], pa.int32())),
                        pa.ListArray.from_arrays(found_of_row, pa.array(code[word, column], pa.int32())),
                    ],
                    names=["label", "n_sentences", "sentences", "codes"],
                )

    return texts.mapInArrow(run, "label int, n_sentences int, sentences array<int>, codes array<int>")


def fit(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text: str = "text", label: str = "toxic", per_class: int = SAMPLE_PER_CLASS) -> ToxicityModel:
    """Fit the sentence model on a bounded sample of the labelled documents.

    Equal texts count once.  Without labelled documents of both classes the
    model knows no words and gives every document the share of toxic ones.
    """
    checkpoint_root(docs.sparkSession)
    sample, class_weights = labelled_sample(labels, id_column, label, per_class)
    content = F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text")
    texts = docs.select(F.col(f"`{id_column}`").alias("id"), content).join(F.broadcast(sample), "id")
    texts = texts.groupBy("text").agg(F.max("label").alias("label")).select("label", "text").checkpoint()
    sizes = {row.label: row["count"] for row in texts.groupBy("label").count().collect()}
    total, toxic = sum(sizes.values()), sizes.get(1, 0)
    if toxic in (0, total):
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), -40.0, (toxic + 0.5) / (total + 1))

    rate = toxic / total
    spread = F.sqrt(F.col("n") * (rate * (1 - rate)) * (1 - F.col("n") / (total + 1)))
    counted = _document_features(texts).groupBy("feature").agg(F.count("*").alias("n"), F.sum("label").alias("toxic"))
    marked = counted.withColumn("deviation", (F.col("toxic") - F.col("n") * rate) / spread).where(F.col("deviation") >= LEAST_DEVIATION)
    chosen = marked.orderBy(F.desc("deviation"), "feature").limit(MOST_FEATURES).select("feature").toPandas()["feature"]
    wanted = np.sort(chosen.to_numpy(np.int64).view(np.uint64))

    rows = _sentence_features(texts, wanted).toPandas()
    counts = rows["n_sentences"].to_numpy(np.int64)
    found = rows["codes"].map(len).to_numpy()
    sentence = np.concatenate([np.zeros(0, np.int64), *rows["sentences"]]).astype(np.int64) + np.repeat(np.cumsum(counts) - counts, found)
    code = np.concatenate([np.zeros(0, np.int64), *rows["codes"]]).astype(np.int64)
    target = rows["label"].to_numpy(np.float64)
    weights = np.where(target == 1, class_weights[1], class_weights[0])
    return _fit_noisy_or(wanted, code, sentence, np.repeat(np.arange(len(rows)), counts), target, weights)


def _fit_noisy_or(
    features: np.ndarray,
    code: np.ndarray,
    sentence_of_code: np.ndarray,
    document_of_sentence: np.ndarray,
    target: np.ndarray,
    weights: np.ndarray,
    steps: int = 200,
    ridge: float = 1e-4,
) -> ToxicityModel:
    """Weighted, slightly penalised maximum likelihood by Adam steps."""
    n_documents, n_sentences, size = len(target), len(document_of_sentence), len(features)
    beta = np.zeros(size + 2)
    beta[-2], beta[-1] = -6.0, -4.0
    mean, square = np.zeros_like(beta), np.zeros_like(beta)
    total = weights.sum()
    for step in range(1, steps + 1):
        sentence = sigmoid(beta[-2] + np.bincount(sentence_of_code, beta[code], n_sentences))
        leak = sigmoid(beta[-1])
        clean = np.exp(np.bincount(document_of_sentence, np.log1p(-np.minimum(sentence, 1 - 1e-9)), n_documents)) * (1 - leak)
        toxic = np.maximum(1 - clean, 1e-9)
        # d loss / d log(clean), from -y log(1 - clean) - (1 - y) log(clean)
        slope = weights / total * (target * clean / toxic - (1 - target))
        by_sentence = -slope[document_of_sentence] * sentence
        gradient = np.concatenate([np.bincount(code, by_sentence[sentence_of_code], size), [by_sentence.sum(), -(slope * leak).sum()]])
        gradient[:-2] += ridge * beta[:-2]
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        rate = 0.15 / (1 + step / 50)
        beta -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
    return ToxicityModel(features, beta[:-2], float(beta[-2]), float(sigmoid(beta[-1])))


def score(docs: DataFrame, model: ToxicityModel, id_column: str = "doc_id", text: str = "text", sentence_threshold: float = 0.5) -> DataFrame:
    """Per document: its id, ``score`` and the offending ``sentences``.

    ``sentences`` holds the UTF-8 byte range and score of every sentence at or
    above the threshold.  A text without words, null or not, scores the leak.
    """
    rows = docs.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text}`").alias("text"))
    span = T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType()), T.StructField("score", T.DoubleType())])
    schema = T.StructType([rows.schema["id"], T.StructField("score", T.DoubleType()), T.StructField("sentences", T.ArrayType(span))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, flat, bounds in text_slices(batch, "text"):
                features, first, rows, starts, ends = _sentences(flat, bounds)
                weight = np.append(model.weights, 0.0)[_look_up(features, model.features)].sum(axis=1)
                scores = sigmoid(model.bias + np.add.reduceat(weight, first)) if len(first) else weight
                clean = np.exp(np.bincount(rows, np.log1p(-np.minimum(scores, 1 - 1e-12)), part.num_rows))
                bad = np.flatnonzero(scores >= sentence_threshold)
                row = rows[bad]
                spans = pa.StructArray.from_arrays([pa.array(starts[bad] - bounds[row]), pa.array(ends[bad] - bounds[row]), pa.array(scores[bad])], ["start", "end", "score"])
                lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(part.num_rows + 1)), pa.int32()), spans)
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(1 - (1 - model.leak) * clean), lists], names=["id", "score", "sentences"])

    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_column)
