"""Hard negatives for contrastive training: rows of other labels that score just below an anchor's positives.

The score of two rows is the inner product of their vectors.  Rows are dealt
into blocks of bounded size, and each block becomes a cover tree.  For the tree
every vector gets one more component that gives all of them the same length;
the anchor's is 0, so scores stay as they are, and a node's covering radius
becomes an angle that bounds the scores of everything below the node.  Anchors
descend level by level and leave out nodes whose bounds lie outside the wanted
scores.  They visit the leaf of the best bound first, drop leaves that cannot
beat what they have found, and compute exact integer scores in the others.

Every anchor meets every block: the anchors are the stated query set.  Both
sides travel in packed groups, so a task holds one block and one group at a time.
"""

from __future__ import annotations

import io

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimflow.session import checkpoint_root

#: Rows in a tree, anchors that meet it at once, points in a leaf, and children of a node.
BLOCK_ROWS, GROUP_ANCHORS, LEAF_POINTS, FAN_OUT = 16_384, 4_096, 256, 16
#: Scores must fit a long: no vector may be longer than the square root of this.
LARGEST_SQUARE = 9.2e18

_HIT = "anchor_id bigint, goal int, id bigint, score bigint"


def usable_rows(rows: DataFrame, id: str, vector: str, label: str, scale: int) -> DataFrame:
    """Rows that take part, once per id, as ``id``, ``label`` and whole-number ``vector``.

    Left out are rows with a null id, label or vector, with a null or non-finite
    component, or with a vector too long for its scores to fit a long.  Of rows
    that repeat an id, the one with the smallest label and then vector counts.
    """
    scaled = F.transform(F.col(f"`{vector}`"), lambda x: F.floor(x.cast("double") * scale))
    numbers = F.forall(F.col(f"`{vector}`"), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(LARGEST_SQUARE**0.5)))
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    own = rows.where(F.col(f"`{id}`").isNotNull() & F.col(f"`{label}`").isNotNull() & numbers)
    own = own.select(F.col(f"`{id}`").cast("bigint").alias("id"), F.col(f"`{label}`").cast("bigint").alias("label"), scaled.alias("vector"))
    best = own.where(square < LARGEST_SQUARE).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row"))
    return best.select("id", "row.label", "row.vector")


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Rows of a list column; shorter vectors end in zeros."""
    vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    matrix = np.zeros((len(lengths), max(1, lengths.max(initial=0))), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return matrix


class CoverTree:
    """Vectors of a block in the order of the leaves, and the nodes level by level.

    A node's children stand together behind it.  ``angle`` is how far the points
    below a node lie from its centre, seen from the origin.
    """

    FIELDS = ("ids", "labels", "vectors", "centre", "angle", "child", "children", "low", "high")

    def __init__(self, **arrays: np.ndarray):
        for name in self.FIELDS:
            setattr(self, name, arrays[name])
        self.length = float(np.sqrt((self.vectors.astype(np.float64) ** 2).sum(axis=1).max(initial=0)))

    @classmethod
    def build(cls, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> CoverTree:
        plain = vectors.astype(np.float64)
        squares = (plain**2).sum(axis=1)
        length = max(1.0, float(np.sqrt(squares.max())))
        points = np.column_stack([plain, np.sqrt(np.maximum(length**2 - squares, 0))]) / length
        order: list[np.ndarray] = []
        placed = 0
        nodes = [(np.arange(len(ids)), 0)]
        centre, angle, child, children, low, high = ([] for _ in range(6))
        for members, middle in nodes:  # grows while it is read: level after level
            apart = np.arccos(np.clip(points[members] @ points[middle], -1, 1))
            centre.append(middle)
            angle.append(float(apart.max()))
            child.append(len(nodes))
            if len(members) <= LEAF_POINTS:
                order.append(members)
                low.append(placed)
                placed += len(members)
            else:
                low.append(placed)
                if apart.max() < 1e-7:  # equal vectors: no centre tells them apart
                    nodes += [(members[k : k + LEAF_POINTS], middle) for k in range(0, len(members), LEAF_POINTS)]
                else:
                    # The farthest point becomes the next centre, until all lie within half the radius.
                    centres, nearest, owner = [middle], apart, np.zeros(len(members), int)
                    while len(centres) < FAN_OUT and (len(centres) < 2 or nearest.max() > angle[-1] / 2):
                        new = members[int(nearest.argmax())]
                        distance = np.arccos(np.clip(points[members] @ points[new], -1, 1))
                        closer = distance < nearest
                        owner[closer], nearest = len(centres), np.minimum(distance, nearest)
                        centres.append(new)
                    nodes += [(members[owner == k], c) for k, c in enumerate(centres) if (owner == k).any()]
            high.append(placed)
            children.append(len(nodes) - child[-1])
        rows = np.concatenate(order)
        moved = np.empty(len(rows), int)
        moved[rows] = np.arange(len(rows))
        smallest = np.min_scalar_type(int(-np.abs(vectors).max(initial=1) - 1))
        return cls(
            ids=ids[rows], labels=labels[rows], vectors=vectors[rows].astype(smallest), centre=moved[centre], angle=np.array(angle),
            child=np.array(child), children=np.array(children), low=np.array(low), high=np.array(high),
        )

    def packed(self) -> bytes:
        file = io.BytesIO()
        np.savez(file, **{name: getattr(self, name) for name in self.FIELDS})
        return file.getvalue()

    @classmethod
    def unpacked(cls, data: bytes) -> CoverTree:
        with np.load(io.BytesIO(data)) as arrays:
            return cls(**arrays)

    def best(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, low: np.ndarray, high: np.ndarray, count: int, same_label: bool) -> tuple[np.ndarray, ...]:
        """For every anchor and goal, the ``count`` best rows scoring from ``low`` to ``high``, ties by id.

        ``low`` and ``high`` have a row per anchor and a column per goal.  Only
        rows of the anchor's own label count, or only those of others; never
        the anchor itself.  Returns anchor and goal numbers, ids and scores.
        """
        width = max(vectors.shape[1], self.vectors.shape[1])
        anchors, points = (np.pad(v, ((0, 0), (0, width - v.shape[1]))) for v in (vectors, self.vectors))
        lengths = np.sqrt((anchors.astype(np.float64) ** 2).sum(axis=1))
        # Products of floats are exact, and much faster, while every partial sum stays below 2**53.
        kind = np.float64 if lengths.max(initial=0) * self.length < 2**52 else np.int64
        anchors, points = anchors.astype(kind), points.astype(kind)
        span = np.maximum(lengths * self.length, 1e-300)[:, None]

        def bounds(nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            to_centre = np.arccos(np.clip((anchors @ points[self.centre[nodes]].T) / span, -1, 1))
            slack = span * 1e-6 + 1
            return (
                span * np.cos(np.maximum(to_centre - self.angle[nodes], 0)) + slack,
                span * np.cos(np.minimum(to_centre + self.angle[nodes], np.pi)) - slack,
            )

        nodes, leaves = np.zeros(1, int), [np.zeros(0, int)]
        while len(nodes):
            most, least = bounds(nodes)
            wanted = np.zeros(len(nodes), bool)
            for goal in range(low.shape[1]):
                wanted |= ((most >= low[:, goal, None]) & (least <= high[:, goal, None]) & (low[:, goal] <= high[:, goal])[:, None]).any(axis=0)
            nodes = nodes[wanted]
            leaves.append(nodes[self.children[nodes] == 0])
            nodes = np.concatenate([np.zeros(0, int), *(np.arange(self.child[n], self.child[n] + self.children[n]) for n in nodes)])
        leaf = np.concatenate(leaves)

        nothing, no_id = kind(-(2**63 - 1)), np.iinfo(np.int64).max
        scores, found = np.full((*low.shape, count), nothing), np.full((*low.shape, count), no_id)

        def visit(node: int, who: np.ndarray) -> None:
            here = slice(self.low[node], self.high[node])
            own = anchors[who] @ points[here].T
            allowed = (labels[who, None] == self.labels[here]) == same_label
            allowed &= ids[who, None] != self.ids[here]
            for goal in range(low.shape[1]):
                last, last_id = scores[who, goal, -1, None], found[who, goal, -1, None]
                good = allowed & (own >= last) & (own >= low[who, goal, None]) & (own <= high[who, goal, None])
                row, column = np.nonzero(good & ((own > last) | (self.ids[here] < last_id)))
                if not len(row):
                    continue
                new, new_ids = own[row, column], self.ids[here][column]
                order = np.lexsort((new_ids, -new, row))
                row, new, new_ids = row[order], new[order], new_ids[order]
                place = np.arange(len(row)) - np.searchsorted(row, row)
                keep = place < count
                row, place = row[keep], place[keep]
                changed, at = np.unique(row, return_inverse=True)
                both, both_ids = np.full((len(changed), 2 * count), nothing), np.full((len(changed), 2 * count), no_id)
                both[:, :count], both_ids[:, :count] = scores[who[changed], goal], found[who[changed], goal]
                both[at, count + place], both_ids[at, count + place] = new[keep], new_ids[keep]
                order = np.lexsort((both_ids, -both), axis=1)[:, :count]
                scores[who[changed], goal] = np.take_along_axis(both, order, 1)
                found[who[changed], goal] = np.take_along_axis(both_ids, order, 1)

        if len(leaf):
            most, least = bounds(leaf)
            first = most.argmax(axis=1)
            for k in np.unique(first):
                visit(leaf[k], np.flatnonzero(first == k))
            for k in np.argsort(-most.max(axis=0)):
                open_goals = (most[:, k, None] >= np.maximum(low, scores[:, :, -1])) & (least[:, k, None] <= high)
                who = np.flatnonzero(open_goals.any(axis=1) & (first != k))
                if len(who):
                    visit(leaf[k], who)
        anchor, goal, place = np.nonzero(found != no_id)
        return anchor, goal, found[anchor, goal, place], scores[anchor, goal, place].astype(np.int64)


def _dealt(rows: DataFrame, name: str, size: int, total: int) -> tuple[DataFrame, int]:
    """Rows with the number of a group of about ``size`` rows, chosen by a hash of their id."""
    groups = max(1, -(-total // size))
    return rows.withColumn(name, F.pmod(F.xxhash64("id"), F.lit(groups)).cast("int")), groups


def _search(anchors: DataFrame, trees: DataFrame, blocks: int, count: int, same_label: bool) -> DataFrame:
    """The best rows of every anchor for each of its ``goals`` (arrays of low and high), over all trees."""
    anchors, groups = _dealt(anchors, "part", GROUP_ANCHORS, anchors.count())
    anchors = anchors.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    trees = trees.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))

    def meet(own: pa.Table, tree: pa.Table) -> pa.Table:
        hits = [np.zeros(0, np.int64)] * 4
        if own.num_rows and tree.num_rows:
            ids, labels = own["id"].to_numpy(), own["label"].to_numpy()
            low, high = (np.array(own[c].to_pylist(), np.int64).reshape(own.num_rows, -1) for c in ("low", "high"))
            anchor, *hits = CoverTree.unpacked(tree["tree"][0].as_py()).best(ids, labels, _matrix(own["vector"]), low, high, count, same_label)
            hits.insert(0, ids[anchor])
        return pa.table({"anchor_id": hits[0], "goal": hits[1].astype(np.int32), "id": hits[2], "score": hits[3]})

    hits = anchors.groupBy("block", "part").cogroup(trees.groupBy("block", "part")).applyInArrow(meet, _HIT)
    order = Window.partitionBy("anchor_id", "goal").orderBy(F.desc("score"), "id")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def mine(
    rows: DataFrame, id: str = "vec_id", vector: str = "embedding", label: str = "label", scale: int = 256, every: int = 50,
    positives: int = 5, negatives: int = 3, least_percent: int = 50, most_percent: int = 95,
) -> DataFrame:
    """Triples of anchor, positive and hard negative.

    Anchors are the rows whose id is divisible by ``every``.  An anchor's
    positives are the ``positives`` best other rows of its label.  For each, the
    negatives are the best rows of other labels whose score lies between the
    two percentages of the positive's score.  Components count as
    ``floor(scale * x)``, so scores are exact; ties go to the smaller id.  A
    shorter vector counts as if it ended in zeros.  ``usable_rows`` says which
    rows take part.  An anchor with fewer rows to choose from has fewer results.
    """
    spark = rows.sparkSession
    checkpoint_root(spark)
    usable, blocks = _dealt(usable_rows(rows, id, vector, label, scale), "block", BLOCK_ROWS, rows.count())

    def plant(key: tuple, own: pa.Table) -> pa.Table:
        tree = CoverTree.build(own["id"].to_numpy(), own["label"].to_numpy(), _matrix(own["vector"]))
        return pa.table({"block": pa.array([key[0].as_py()], pa.int32()), "tree": pa.array([tree.packed()], pa.binary())})

    trees = usable.groupBy("block").applyInArrow(plant, "block int, tree binary").checkpoint()
    chosen = rows.where(F.col(f"`{id}`") % every == 0)
    anchors = usable_rows(chosen, id, vector, label, scale).checkpoint()
    whole = F.array(F.lit(-(2**63) + 1)), F.array(F.lit(2**63 - 1))
    near = _search(anchors.select("*", whole[0].alias("low"), whole[1].alias("high")), trees, blocks, positives, True).checkpoint()

    # Whole scores s with least_percent * p <= 100 * s <= most_percent * p; slots without a positive want nothing.
    places = F.sequence(F.lit(1), F.lit(positives))
    goals = near.groupBy(F.col("anchor_id").alias("id")).agg(F.map_from_entries(F.collect_list(F.struct("rank", "score"))).alias("scores"))
    low = F.transform(places, lambda k: F.coalesce(F.ceil(F.try_element_at("scores", k) * F.lit(least_percent).cast("decimal(3,0)") / 100), F.lit(1)).cast("bigint"))
    high = F.transform(places, lambda k: F.coalesce(F.floor(F.try_element_at("scores", k) * F.lit(most_percent).cast("decimal(3,0)") / 100), F.lit(0)).cast("bigint"))
    wanted = anchors.join(goals.select("id", low.alias("low"), high.alias("high")), "id")
    far = _search(wanted, trees, blocks, negatives, False)
    of_goal = near.select("anchor_id", (F.col("rank") - 1).alias("goal"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return far.join(of_goal, ["anchor_id", "goal"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
