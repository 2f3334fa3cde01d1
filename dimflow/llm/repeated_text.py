"""Removal of long byte strings that occurred earlier in the corpus, exactly.

Every 100-byte window of a text belongs to the smallest hash among its 32-byte
substrings, and neighbouring windows with the same one form a stretch.  Equal
windows have the same smallest hash wherever they stand, so they meet in one
group of stretches, and most of the corpus, whose hashes occur once, needs no
further work.  Stretches that are equal as a whole are settled by their first
document.  The different ones of a group are joined to a text whose suffix
array puts equal windows side by side.  A passage that very many texts quote
makes a group too large for that; it is taken in parts, in the order of its
documents, and of the parts before only the hashes of their windows are kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimflow.llm.suffix_array import sorted_prefixes
from dimflow.llm.text_arrays import SpanHasher, text_slices
from dimflow.operators.joins import spread

WINDOW = 100
ANCHOR = 32
#: Windows of one stretch, at most (only text that repeats itself reaches it).
LONGEST = 1000
#: Bytes joined to one text for a suffix array, about.
SUFFIX_TEXT_BYTES = 1 << 20
#: A group with more stretches than this is taken in parts; the stretches of a document stay together.
CROWDED = 2000
#: A byte that UTF-8 never uses, between stretches.
_BORDER = b"\xff"


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while span < width:
        step = min(span, width - span)
        values = np.minimum(values[:-step], values[step:])
        span += step
    return values


def stretches(flat: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """Row, start in the text, number of windows, group hash, own hash and inner repeats of all stretches.

    A stretch can only hold the same window twice if it holds its smallest hash
    twice, which is what the last array tells.
    """
    if len(flat) < WINDOW:
        return tuple(np.zeros(0, kind) for kind in (np.int64, np.int64, np.int64, np.uint64, np.uint64, bool))
    hashes = SpanHasher(flat)
    at = np.arange(len(flat) - ANCHOR + 1)
    anchors = hashes(at, at + ANCHOR)
    groups = _sliding_minimum(anchors, WINDOW - ANCHOR + 1)
    last = np.maximum(bounds[1:] - WINDOW + 1, bounds[:-1])
    changes = np.flatnonzero(groups[1:] != groups[:-1]) + 1
    starts = np.unique(np.concatenate([changes, bounds[:-1], last]))
    starts = starts[starts < len(groups)]
    counts = np.diff(np.append(starts, len(groups)))
    parts = -(-counts // LONGEST)
    if parts.max(initial=1) > 1:
        offset = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        counts = np.minimum(np.repeat(counts, parts) - offset * LONGEST, LONGEST)
        starts = np.repeat(starts, parts) + offset * LONGEST
    rows = np.searchsorted(bounds, starts, side="right") - 1
    inside = starts + WINDOW <= bounds[rows + 1]
    rows, starts, counts = rows[inside], starts[inside], counts[inside]
    covered = counts + WINDOW - ANCHOR
    ends = np.cumsum(covered)
    held = anchors[np.arange(covered.sum()) + np.repeat(starts - ends + covered, covered)] == np.repeat(groups[starts], covered)
    found = np.append(0, np.cumsum(held))
    inner = found[ends] - found[ends - covered] > 1
    return rows, starts - bounds[rows], counts, groups[starts], hashes(starts, starts + counts + WINDOW - 1), inner


def _all_stretches(rows: DataFrame) -> DataFrame:
    """The stretches of all texts; ``again`` marks those that the same text had before."""
    schema = T.StructType(
        [
            T.StructField("group", T.LongType()),
            T.StructField("own", T.LongType()),
            rows.schema["id"],
            T.StructField("start", T.IntegerType()),
            T.StructField("n", T.ShortType()),
            T.StructField("again", T.BooleanType()),
            T.StructField("inner", T.BooleanType()),
        ]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, flat, bounds in text_slices(batch, "text"):
                row, start, count, group, own, inner = stretches(flat, bounds)
                order = np.lexsort((start, own, row))
                again = np.zeros(len(row), bool)
                again[order[1:]] = (row[order[1:]] == row[order[:-1]]) & (own[order[1:]] == own[order[:-1]])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(group.view(np.int64)),
                        pa.array(own.view(np.int64)),
                        part.column("id").take(pa.array(row)),
                        pa.array(start, pa.int32()),
                        pa.array(count, pa.int16()),
                        pa.array(again),
                        pa.array(inner),
                    ],
                    names=schema.names,
                )

    return rows.mapInArrow(run, schema)


def _shared_stretches(rows: DataFrame) -> DataFrame:
    """Per document, its stretches that are repeats as a whole (``later``) and those to compare with others of their group.

    All stretches are shuffled once, by group; what is asked of a group is then
    found in place.
    """
    group, equal = Window.partitionBy("group"), Window.partitionBy("group", "own")
    found = spread(_all_stretches(rows), "group").sortWithinPartitions("group", "own")
    found = found.withColumn("n_rows", F.count("*").over(group)).withColumn("inner", F.max("inner").over(group))
    found = found.withColumn("differ", F.col("inner") | (F.min("own").over(group) != F.max("own").over(group))).where("n_rows > 1 or inner")
    found = found.withColumn("later", F.col("again") | (F.col("id") != F.min("id").over(equal))).where("id is not null and (later or differ)")
    stretch = F.struct("group", "start", F.col("n").cast("int").alias("n"), "later")
    return found.groupBy("id").agg(F.collect_list(stretch).alias("stretches"))


def repeated_windows(pieces: list[bytes], positions: list[tuple[int, int]]) -> list[tuple[int, int, int]]:
    """Windows of the pieces that also start at an earlier position, as (document, start, number of windows).

    ``positions`` holds each piece's document and start.
    """
    order, same = sorted_prefixes(_BORDER.join(pieces) + _BORDER, WINDOW)
    lengths = np.array([len(piece) for piece in pieces])
    starts = np.cumsum(lengths + 1) - lengths - 1
    piece = np.searchsorted(starts, order, side="right") - 1
    offset = order - starts[piece]
    # Only whole windows that stand at several places matter.
    kept = (offset + WINDOW <= lengths[piece]) & (np.bincount(same)[same] > 1)
    order, piece, offset, same = order[kept], piece[kept], offset[kept], same[kept]
    if not len(order):
        return []
    places = np.array(positions, np.int64).reshape(-1, 2)
    document, start = places[piece, 0], places[piece, 1] + offset
    ranked = np.lexsort((start, document, same))
    document, start, same = document[ranked], start[ranked], same[ranked]
    opens = np.append(True, same[1:] != same[:-1])
    first = np.flatnonzero(opens)[np.cumsum(opens) - 1]
    # A window that two stretches share by their overlap is one place, not two.
    later = (document != document[first]) | (start != start[first])
    return _runs(document[later], start[later])


def _runs(document: np.ndarray, start: np.ndarray) -> list[tuple[int, int, int]]:
    """Windows as runs of consecutive ones: document, first start and number."""
    by_place = np.lexsort((start, document))
    document, start = document[by_place], start[by_place]
    breaks = np.flatnonzero((np.diff(document, prepend=-1) != 0) | (np.diff(start, prepend=-2) != 1))
    breaks = np.union1d(breaks, [0]) if len(document) else breaks
    counts = np.diff(np.append(breaks, len(document)))
    return list(zip(document[breaks].tolist(), start[breaks].tolist(), counts.tolist()))


class EarlierWindows:
    """Hashes of the windows of one group in the documents before, in sorted arrays of falling size."""

    def __init__(self) -> None:
        self._known: list[np.ndarray] = []

    def found_in(self, pieces: list[bytes], positions: list[tuple[int, int]]) -> list[tuple[int, int, int]]:
        """Windows of the pieces that are known, as in ``repeated_windows``; all of them are known from now on."""
        lengths = np.array([len(piece) for piece in pieces])
        counts = lengths - WINDOW + 1
        piece = np.repeat(np.arange(len(pieces)), counts)
        offset = np.arange(len(piece)) - np.repeat(np.cumsum(counts) - counts, counts)
        at = (np.cumsum(lengths) - lengths)[piece] + offset
        hashes = SpanHasher(np.frombuffer(b"".join(pieces), np.uint8))(at, at + WINDOW)
        seen = np.zeros(len(hashes), bool)
        for known in self._known:
            seen |= known[np.minimum(np.searchsorted(known, hashes), len(known) - 1)] == hashes
        self._known.append(np.unique(hashes[~seen]))
        while len(self._known) > 1 and len(self._known[-1]) >= len(self._known[-2]):
            self._known.append(np.union1d(self._known.pop(), self._known.pop()))
        self._known = [known for known in self._known if len(known)]
        places = np.array(positions, np.int64).reshape(-1, 2)[piece[seen]]
        return _runs(places[:, 0], places[:, 1] + offset[seen])


def _compared(pieces: DataFrame) -> DataFrame:
    """Repeated windows among different stretches of the same group; the rows come sorted by group and document."""
    schema = T.StructType([pieces.schema["id"], T.StructField("start", T.IntegerType()), T.StructField("n", T.IntegerType())])
    crowded = CROWDED

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, positions, size = [], [], 0
        # The last group starts at ``opened`` in the lists; ``earlier`` is there if parts of it are settled.
        group, opened, earlier = None, 0, None

        def settled() -> pa.RecordBatch:
            found = repeated_windows(texts, positions)
            if earlier:
                found += earlier.found_in(texts[opened:], positions[opened:])
            columns = list(zip(*found)) or [(), (), ()]
            return pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(columns, (pa.int64(), pa.int32(), pa.int32()))], names=schema.names)

        for batch in batches:
            for own, document, start, piece in zip(*(batch.column(c).to_pylist() for c in ("group", "id", "start", "piece"))):
                if own != group:
                    if earlier or size >= SUFFIX_TEXT_BYTES:
                        yield settled()
                        texts, positions, size = [], [], 0
                    group, opened, earlier = own, len(texts), None
                elif len(texts) - opened >= crowded and document != positions[-1][0]:
                    earlier = earlier or EarlierWindows()
                    yield settled()
                    texts, positions, size, opened = [], [], 0, 0
                texts.append(piece)
                positions.append((document, start))
                size += len(piece)
        if texts:
            yield settled()

    return pieces.mapInArrow(run, schema)


def _cut(rows: DataFrame) -> DataFrame:
    """Each text without the windows listed in ``starts`` and ``counts``."""
    schema = T.StructType([rows.schema["id"], *(T.StructField(c, T.LongType()) for c in ("n_bytes", "n_removed", "n_spans")), T.StructField("kept", T.BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
                data = np.frombuffer(text.encode(), np.uint8)
                depth = np.zeros(len(data) + 1, np.int64)
                if spans:
                    starts = np.array([s["start"] for s in spans])
                    np.add.at(depth, starts, 1)
                    np.add.at(depth, starts + np.array([s["n"] for s in spans]) + WINDOW - 1, -1)
                gone = np.cumsum(depth)[:-1] > 0
                out.append((len(data), int(gone.sum()), int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()), data[~gone].tobytes()))
            columns = zip(*out) if out else ((), (), (), ())
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("id"), *(pa.array(c, k) for c, k in zip(columns, kinds))], names=schema.names)

    return rows.mapInArrow(run, schema)


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: its id, ``n_bytes``, ``n_removed``, ``n_spans`` and the ``kept`` bytes.

    A byte goes if a 100-byte string that covers it also starts earlier: in a
    document with a smaller id, or before in the same one.  Strings are judged
    on the input.  Null texts are empty.  Rows without an id stay whole, and
    rows that repeat an id count as one document, which is not compared with
    itself across rows.
    """
    rows = docs.select(F.col(f"`{id_column}`").cast("long").alias("id"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    known = rows.where("id is not null")
    # Both tables are shuffled once and read from there by all that follows.
    texts, shared = spread(known, "id"), _shared_stretches(known)

    wanted = texts.join(shared, "id").select("id", F.encode("text", "UTF-8").alias("data"), F.explode(F.filter("stretches", lambda s: ~s.later)).alias("s"))
    piece = F.substring("data", F.col("s.start") + 1, F.col("s.n") + WINDOW - 1).alias("piece")
    pieces = wanted.select(F.col("s.group").alias("group"), "id", F.col("s.start").alias("start"), piece)
    compared = _compared(spread(pieces, "group").sortWithinPartitions("group", "id"))
    found = compared.groupBy("id").agg(F.collect_list(F.struct("start", "n")).alias("found"))

    none = F.array().cast("array<struct<start:int,n:int>>")
    whole = F.transform(F.filter("stretches", lambda s: s.later), lambda s: F.struct(s.start.alias("start"), s.n.alias("n")))
    spans = F.concat(F.coalesce(whole, none), F.coalesce("found", none)).alias("spans")
    marked = texts.join(shared, "id", "left").join(found, "id", "left").select("id", "text", spans)
    return _cut(marked.unionByName(rows.where("id is null").withColumn("spans", none))).withColumnRenamed("id", id_column)


def drop_repeats(docs: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents with their repeated strings cut out of ``text``; characters cut in two go as a whole."""
    cut = remove_repeats(docs.where(F.col(f"`{id_column}`").isNotNull()), id_column, text)
    changed = cut.where("n_removed > 0").select(F.col(id_column).alias("__id"), F.try_validate_utf8(F.col("kept").cast("string")).alias("__valid"), F.make_valid_utf8(F.col("kept").cast("string")).alias("__kept"))
    changed = changed.select("__id", F.coalesce("__valid", F.replace("__kept", F.lit("�"), F.lit(""))).alias("__kept")).dropDuplicates(["__id"])
    joined = docs.join(changed, docs[f"`{id_column}`"] == F.col("__id"), "left")
    return joined.select(*(F.coalesce("__kept", F.col(f"`{text}`")).alias(text) if c == text else F.col(f"`{c}`") for c in docs.columns))
