"""Document quality by co-training a text view and a metadata view.

The text view sees the writing only: shares of character classes, word and
line statistics.  The metadata view sees what came with the page: source,
language and declared size.  Each view labels the unlabelled documents that it
is surest of for the other one, for a few rounds.  Both are then calibrated on
labelled documents that neither was trained on, and combined.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimflow.llm.labelled import fit_logistic, labelled_sample, sigmoid
from dimflow.llm.text_arrays import WHITE_SPACE, SpanHasher, byte_flags, text_slices, word_spans

#: Documents the model is fitted on, at most: labelled ones of either class, and unlabelled ones.
SAMPLE_PER_CLASS, POOL = 6000, 12000
ROUNDS, SURE_SHARE = 5, 0.05
#: Each text statistic is cut into so many ranges, each with its own weight.
RANGES = 8
#: Sources, languages and sizes share so many weights, by hash.
METADATA_WEIGHTS = 256

_SPACES = byte_flags(WHITE_SPACE)
_CLASSES = np.array(
    [
        byte_flags(bytes(range(97, 123))),
        byte_flags(bytes(range(65, 91))),
        byte_flags(bytes(range(48, 58))),
        byte_flags(b".,;:'\"()-"),
        byte_flags(b"!?"),
        byte_flags(b"#*$%&|<>{}[]=+_~^@\\/"),
        byte_flags(bytes(range(128, 256))),
        byte_flags(b"\n"),
    ]
)
_CLASS_OF = np.where(_CLASSES.any(axis=0), _CLASSES.argmax(axis=0), len(_CLASSES))
N_STATISTICS = len(_CLASSES) + 4


def text_statistics(flat: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Per text: shares of character classes, log of the words, mean word length, distinct words, lines per word."""
    n = len(bounds) - 1
    row = np.repeat(np.arange(n), np.diff(bounds))
    width = len(_CLASSES) + 1
    classes = np.bincount(row * width + _CLASS_OF[flat], minlength=n * width).reshape(n, width)
    starts, ends, rows = word_spans(flat, bounds, _SPACES)
    words = np.bincount(rows, minlength=n)
    hashes = SpanHasher(flat)(starts, ends)
    order = np.lexsort((hashes, rows))
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(hashes[order].view(np.int64)) != 0) | (np.diff(rows[order]) != 0)
    distinct = np.bincount(rows[order][new], minlength=n)
    letters = np.bincount(rows, ends - starts, n)
    some = np.maximum(words, 1)
    return np.column_stack([classes[:, :-1] / np.maximum(letters, 1)[:, None], np.log1p(words), letters / some, distinct / some, classes[:, -2] / some])


def metadata_codes(values: pd.DataFrame) -> np.ndarray:
    """One weight number for each metadata column of each document; missing values have their own."""
    codes = []
    for name in values:
        column = values[name]
        if pd.api.types.is_numeric_dtype(column):
            column = np.floor(np.log2(column.astype(float).clip(lower=0) + 1))
        texts = column.astype(object).where(column.notna(), "").astype(str)
        known = {text: zlib.crc32(f"{name}={text}".encode()) % METADATA_WEIGHTS for text in texts.unique()}
        codes.append(texts.map(known).to_numpy(np.int64))
    return np.column_stack(codes) if codes else np.zeros((len(values), 0), np.int64)


@dataclass
class QualityModel:
    edges: np.ndarray
    text: np.ndarray
    metadata: np.ndarray
    combination: np.ndarray

    def text_features(self, statistics: np.ndarray) -> np.ndarray:
        """One column for each statistic and range."""
        columns = []
        for k, edges in enumerate(self.edges):
            columns.append(np.searchsorted(edges, statistics[:, k], side="right")[:, None] == np.arange(RANGES))
        return np.concatenate(columns, axis=1).astype(np.float64)

    @staticmethod
    def metadata_features(codes: np.ndarray) -> np.ndarray:
        columns = np.zeros((len(codes), METADATA_WEIGHTS))
        for own in codes.T:
            np.add.at(columns, (np.arange(len(codes)), own), 1)
        return columns

    def views(self, statistics: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Log odds of good quality in the text view and the metadata view."""
        own = self.text[:-1].reshape(len(self.edges), RANGES)
        text = self.text[-1] + sum(own[k, np.searchsorted(e, statistics[:, k], side="right")] for k, e in enumerate(self.edges))
        return np.column_stack([text, self.metadata[-1] + self.metadata[:-1][codes].sum(axis=1)])

    def score(self, statistics: np.ndarray, codes: np.ndarray) -> np.ndarray:
        return sigmoid(self.views(statistics, codes) @ self.combination[:-1] + self.combination[-1])


def _measured(rows: DataFrame, metadata: list[str]) -> DataFrame:
    """``key``, ``label`` and both views' inputs of the rows ``key``, ``label``, ``text`` and metadata."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, flat, bounds in text_slices(batch, "text"):
                codes = metadata_codes(part.select(metadata).to_pandas())
                yield pa.RecordBatch.from_arrays(
                    [part.column("key"), part.column("label"), pa.array(list(text_statistics(flat, bounds))), pa.array(list(codes), pa.list_(pa.int64()))],
                    names=["key", "label", "statistics", "codes"],
                )

    return rows.mapInArrow(run, "key bigint, label int, statistics array<double>, codes array<bigint>")


def fit(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text: str = "text", metadata: tuple[str, ...] = ("source", "lang", "n_chars"), label: str = "quality") -> QualityModel:
    """Co-train on a bounded sample: ``SAMPLE_PER_CLASS`` labelled documents a class and ``POOL`` others.

    Without labelled documents of both classes every document gets the share
    of good ones among the labelled.
    """
    sample, weights = labelled_sample(labels, id_column, label, SAMPLE_PER_CLASS)
    ids = docs.select(F.col(f"`{id_column}`").alias("id")).where("id is not null")
    pool = ids.join(labels.select(F.col(f"`{id_column}`").alias("id")), "id", "left_anti").orderBy(F.xxhash64("id"), "id").limit(POOL)
    chosen = sample.unionByName(pool.distinct().withColumn("label", F.lit(-1)))
    own = [F.col(f"`{c}`").alias(f"m{i}") for i, c in enumerate(metadata)]
    rows = docs.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text}`").alias("text"), *own).join(F.broadcast(chosen), "id")
    rows = rows.withColumn("key", F.xxhash64("id")).drop("id")
    # A fixed order, so that the same tables always give the same model.
    data = _measured(rows, [f"m{i}" for i in range(len(metadata))]).toPandas().sort_values("key", ignore_index=True)

    target = data["label"].to_numpy(np.int64)
    known = np.flatnonzero(target >= 0)
    importance = np.where(target == 0, weights[0], weights[1]).astype(float)
    model = QualityModel(np.zeros((N_STATISTICS, RANGES - 1)), np.zeros(N_STATISTICS * RANGES + 1), np.zeros(METADATA_WEIGHTS + 1), np.zeros(3))
    if len(np.unique(target[known])) < 2:
        share = (target[known].sum() + 0.5) / (len(known) + 1)
        model.combination[-1] = np.log(share / (1 - share))
        return model

    statistics = np.stack(data["statistics"].to_list())
    codes = np.stack(data["codes"].to_list()).reshape(len(data), -1).astype(np.int64)
    model.edges = np.quantile(statistics, np.arange(1, RANGES) / RANGES, axis=0).T
    views = [model.text_features(statistics), model.metadata_features(codes)]
    # A fixed third of the labelled documents calibrates the views and trains neither.
    held = known[known % 3 == 0]
    given = [np.setdiff1d(known, held)] * 2
    taught = [target.copy(), target.copy()]
    for _ in range(ROUNDS):
        fits = [fit_logistic(view[rows], taught[k][rows], importance[rows]) for k, (view, rows) in enumerate(zip(views, given))]
        given = list(given)
        for k in (0, 1):
            other = 1 - k
            open_rows = np.setdiff1d(np.flatnonzero(target < 0), given[other])
            odds = views[k][open_rows] @ fits[k][:-1] + fits[k][-1]
            # A view teaches only what it is sure of: at least 19 to 1, and its surest few each round.
            sure = open_rows[np.argsort(-np.abs(odds))[: int(SURE_SHARE * len(target))]]
            sure = sure[np.abs(views[k][sure] @ fits[k][:-1] + fits[k][-1]) > np.log(19)]
            taught[other][sure] = views[k][sure] @ fits[k][:-1] + fits[k][-1] > 0
            given[other] = np.concatenate([given[other], sure])
    model.text, model.metadata = (fit_logistic(view[rows], taught[k][rows], importance[rows]) for k, (view, rows) in enumerate(zip(views, given)))
    model.combination = fit_logistic(model.views(statistics[held], codes[held]), target[held], importance[held])
    return model


def score(docs: DataFrame, model: QualityModel, text: str = "text", metadata: tuple[str, ...] = ("source", "lang", "n_chars"), column: str = "quality_score") -> DataFrame:
    """The documents with their probability of good quality, between 0 and 1, in ``column``.

    Null texts count as empty and null metadata as a value of its own; a column
    of the same name is replaced.
    """
    docs = docs.drop(column)
    own = [F.col(f"`{c}`").alias(f"m{i}") for i, c in enumerate(metadata)]
    names = [f"m{i}" for i in range(len(metadata))]

    @F.pandas_udf(T.DoubleType())
    def probability(texts: pd.Series, values: pd.DataFrame) -> pd.Series:
        batch = pa.RecordBatch.from_arrays([pa.array(texts, pa.string(), from_pandas=True)], names=["text"])
        statistics = [text_statistics(flat, bounds) for _, flat, bounds in text_slices(batch, "text")]
        found = np.concatenate(statistics) if statistics else np.zeros((0, N_STATISTICS))
        return pd.Series(model.score(found, metadata_codes(values[names])))

    return docs.withColumn(column, probability(F.col(f"`{text}`"), F.struct(*own)))
