"""Bounded samples of labelled rows, and small models fitted on them."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(labels: DataFrame, id_column: str, label: str, per_class: int) -> tuple[DataFrame, dict[int, float]]:
    """At most ``per_class`` ids of either class, picked by a hash of the id, and each class's weight.

    A weight is the number of rows that one sampled row stands for.  Rows
    without an id or a 0/1 label are passed over; a repeated id counts once,
    with its highest label.
    """
    clean = labels.where(F.col(f"`{id_column}`").isNotNull() & F.col(f"`{label}`").isin(0, 1))
    clean = clean.groupBy(F.col(f"`{id_column}`").alias("id")).agg(F.max(f"`{label}`").cast("int").alias("label"))
    counts = {row.label: row["count"] for row in clean.groupBy("label").count().collect()}
    picked = None
    for value in (0, 1):
        own = clean.where(F.col("label") == value).orderBy(F.xxhash64("id"), "id").limit(per_class)
        picked = own if picked is None else picked.unionByName(own)
    return picked, {value: max(1.0, counts.get(value, 0) / per_class) for value in (0, 1)}


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit_logistic(features: np.ndarray, labels: np.ndarray, weights: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Logistic regression by Newton steps; the last coefficient is the intercept, which is hardly penalised."""
    x = np.column_stack([features, np.ones(len(features))])
    penalty = np.full(x.shape[1], ridge)
    penalty[-1] = 1e-3
    beta = np.zeros(x.shape[1])
    for _ in range(25):
        p = sigmoid(x @ beta)
        gradient = x.T @ (weights * (p - labels)) + penalty * beta
        curvature = (x * (weights * np.maximum(p * (1 - p), 1e-6))[:, None]).T @ x + np.diag(penalty)
        step = np.linalg.solve(curvature, gradient)
        step *= min(1.0, 5 / max(1e-12, np.abs(step).max()))
        beta -= step
        if np.abs(step).max() < 1e-6:
            break
    return beta
