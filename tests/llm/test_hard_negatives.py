"""Hard-negative mining against all pairs of rows, on small invented vectors."""

import random

import numpy as np
import pytest

from dimflow.llm import hard_negatives
from dimflow.llm.hard_negatives import CoverTree, mine

SCHEMA = "vec_id bigint, embedding array<float>, label int, id string, score double, vector string"


def by_all_pairs(rows, every, positives=5, negatives=3, least=50, most=95):
    """The rule as it is stated, over rows of (id, vector, label) of which each id occurs once."""
    whole = {i: ([int(np.floor(np.float64(np.float32(x)) * 256)) for x in v], k) for i, v, k in rows}
    found = set()
    for anchor, (own, label) in whole.items():
        if anchor % every:
            continue
        scores = {i: (sum(a * b for a, b in zip(own, v)), k) for i, (v, k) in whole.items() if i != anchor}
        best = sorted((-s, i) for i, (s, k) in scores.items() if k == label)[:positives]
        for minus, positive in best:
            other = sorted((-s, i) for i, (s, k) in scores.items() if k != label and -least * minus <= 100 * s <= -most * minus)
            found |= {(anchor, positive, r, i, -minus, -s) for r, (s, i) in enumerate(other[:negatives], 1)}
    return found


def vectors(seed, count, size):
    pick = random.Random(seed)
    return [[pick.gauss(0.3, 0.5) for _ in range(size)] for _ in range(count)]


@pytest.mark.parametrize("block_rows, leaf_points", [(10**6, 4), (40, 8)])
def test_mining_equals_all_pairs(spark, monkeypatch, block_rows, leaf_points):
    for name, value in (("BLOCK_ROWS", block_rows), ("LEAF_POINTS", leaf_points), ("GROUP_ANCHORS", 9), ("FAN_OUT", 3)):
        monkeypatch.setattr(hard_negatives, name, value)
    rows = [(i, v, i % 3) for i, v in enumerate(vectors(1, 150, 5))]
    rows += [(200 + i, rows[0][1], i % 2) for i in range(30)]  # ties
    rows += [(300, rows[5][1][:3], 1)]  # a shorter vector
    odd = [(400, None, 1), (405, [1.0, None], 1), (410, [float("nan")] * 5, 1), (415, [float("inf")] * 5, 2), (420, rows[0][1], None), (None, rows[0][1], 1), (425, [3e38] * 5, 1)]
    frame = spark.createDataFrame([(i, v, k, "a", 0.0, "b") for i, v, k in rows + rows[:20] + odd], SCHEMA)
    found = [tuple(r) for r in mine(frame, every=5).collect()]
    assert len(found) == len(set(found))
    assert set(found) == by_all_pairs(rows, 5)


def test_of_rows_that_share_an_id_the_least_counts(spark):
    rows = [(0, [1.0, 0.0], 1), (1, [1.0, 0.0], 1), (2, [0.75, 0.0], 2)]
    again = [(2, [0.5, 0.0], 3), (1, [1.0, 1.0], 1)]
    frame = spark.createDataFrame([(*r, "a", 0.0, "b") for r in again + rows], SCHEMA)
    assert {tuple(r) for r in mine(frame).collect()} == by_all_pairs(rows, 50) != set()


def test_no_rows_give_no_result(spark):
    assert mine(spark.createDataFrame([], SCHEMA)).collect() == []


def test_tree_finds_the_best_rows_of_any_score_range():
    pick = np.random.default_rng(0)
    for case in range(40):
        count = int(pick.integers(1, 700))
        points = pick.integers(-3, 4, (count, 6)) * 10 ** int(pick.integers(0, 9))
        labels, ids = pick.integers(0, 3, count), pick.permutation(count)
        tree = CoverTree.unpacked(CoverTree.build(ids, labels, points).packed())
        who = pick.choice(count, min(count, 5), replace=False)
        scores = points[who] @ points.T
        low, high = np.quantile(scores, [0.5, 0.9], axis=1).astype(np.int64)[:, :, None]
        anchor, _, found, score = tree.best(ids[who], labels[who], points[who], low, high, 4, False)
        for k, own in enumerate(who):
            fits = (labels != labels[own]) & (scores[k] >= low[k]) & (scores[k] <= high[k])
            expected = sorted((-s, i) for s, i in zip(scores[k][fits].tolist(), ids[fits].tolist()))[:4]
            assert sorted(zip((-score[anchor == k]).tolist(), found[anchor == k].tolist())) == expected
