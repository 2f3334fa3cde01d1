"""Near-duplicate documents by weighted MinHash signatures of their word shingles.

A document is the multiset of its five-word shingles.  Every shingle owns a
Poisson process over weight and time, split into the weight ranges [0, 1),
[1, 2), [2, 4), [4, 8) and so on.  A document sees the points below the
shingle's count in it, and each register of its signature keeps the earliest
point that falls to it.  Two documents then agree in a register with a
probability equal to their weighted Jaccard similarity.  Points are drawn in
order of time and only until all registers are filled, so that the cost of a
signature hardly depends on the number of registers.

Documents that agree in a whole band of registers are candidates; links are
decided by the exact overlap of their multisets.  That joins most groups at
little cost.  Every link between documents still apart is then found by a
prefix filter: two multisets that overlap enough share one of their rarest
elements, so only documents that do are compared, and none of those is left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimflow.llm.components import components
from dimflow.llm.tables import broadcast_if_small
from dimflow.llm.text_arrays import WHITE_SPACE, SpanHasher, byte_flags, mix, shingle_hashes, text_slices, word_spans
from dimflow.session import checkpoint_root

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: 20 bands of 5 registers miss a pair of similarity 0.8 once in 2,800 times.
BANDS, BAND_REGISTERS = 20, 5
#: Of 100 registers, two texts of similarity 0.8 agree in fewer than this once in 50,000 times.
LEAST_EQUAL = 62
#: Texts of a large bucket that those in other classes are compared with before the exact search.
LEADERS = 8
#: Texts, and their most frequent elements, from which the order of rarity is taken.  Any order finds all links.
SAMPLED_TEXTS, FREQUENT_ELEMENTS = 8_000, 100_000
#: Times that the order is mended with the elements that turned out to be crowded, and how many of them each time.
MENDED, CROWDED_ELEMENTS = 2, 500_000
#: Texts with the same rare element that are paired one by one; more are compared in cells of so many texts a side.
CROWDED, CELL_TEXTS = 16, 512
#: Texts that are compared with one text in the same task.
HUB_PARTNERS = 64
#: Elements compared at once within a cell.
CELL_ELEMENTS = 8192

_SPACES = byte_flags(WHITE_SPACE)
_TO_UNIT = 2.0**-53


def text_shingles(flat: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts, ends, rows = word_spans(flat, bounds, _SPACES)
    return shingle_hashes(SpanHasher(flat)(starts, ends), rows, SHINGLE_WORDS)


def _counted(shingles: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each row with their counts."""
    order = np.lexsort((shingles, rows))
    shingles, rows = shingles[order], rows[order]
    first = np.ones(len(rows), bool)
    first[1:] = (shingles[1:] != shingles[:-1]) | (rows[1:] != rows[:-1])
    at = np.flatnonzero(first)
    return shingles[at], rows[at], np.diff(np.append(at, len(rows)))


def _elements(shingles: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every shingle with a number of its own for each repeat, so that multisets can be compared as sets."""
    shingles, rows, counts = _counted(shingles, rows)
    repeat = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    elements = np.repeat(shingles, counts)
    numbered = mix(elements + repeat.astype(np.uint64) * np.uint64(0xA0761D6478BD642F))
    return np.where(repeat > 0, numbered, elements), np.repeat(rows, counts)


def _needed(size: np.ndarray, similarity: float) -> np.ndarray:
    """Elements that a multiset of this size shares at least with any that is similar enough."""
    return np.maximum(1, np.ceil(similarity * size - 1e-9)).astype(np.int64)


def _rarest(elements: np.ndarray, rows: np.ndarray, sizes: np.ndarray, frequent: tuple[np.ndarray, np.ndarray], similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """The rarest elements of each row, rarest first, one of which is shared with every similar multiset."""
    known, counts = frequent
    place = np.minimum(np.searchsorted(known, elements), max(0, len(known) - 1))
    count = np.where(known[place] == elements, counts[place], 0) if len(known) else np.zeros(len(elements), np.int64)
    order = np.lexsort((elements, count, rows))
    position = np.arange(len(rows)) - (np.cumsum(sizes) - sizes)[rows]
    kept = position <= (sizes - _needed(sizes, similarity))[rows]
    return elements[order][kept], np.bincount(rows[kept], minlength=len(sizes))


def _frequent_elements(rows: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Elements that several texts of a sample have, sorted, with their counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, flat, bounds in text_slices(batch, "text"):
                elements, _ = _elements(*text_shingles(flat, bounds))
                yield pa.RecordBatch.from_arrays([pa.array(elements.view(np.int64))], names=["element"])

    share = max(1, rows.count() // SAMPLED_TEXTS)
    sample = rows.where(F.pmod(F.xxhash64("digest"), F.lit(share)) == 0).select("text")
    counts = sample.mapInArrow(run, "element long").groupBy("element").count().where("count > 2")
    found = counts.orderBy(F.desc("count"), "element").limit(FREQUENT_ELEMENTS).toArrow()
    elements = found["element"].to_numpy().view(np.uint64)
    order = np.argsort(elements)
    return elements[order], found["count"].to_numpy()[order]


def _uniform(seeds: np.ndarray) -> np.ndarray:
    """Numbers in (0, 1], the same for the same seed everywhere."""
    return ((seeds >> np.uint64(11)).astype(np.float64) + 1) * _TO_UNIT


def signatures(shingles: np.ndarray, rows: np.ndarray, n_rows: int, registers: int) -> np.ndarray:
    """Per row, the time of the earliest point in every register (infinite for a row without shingles)."""
    result = np.full(n_rows * registers, np.inf)
    if not len(shingles):
        return result.reshape(n_rows, registers)
    shingles, rows, counts = _counted(shingles, rows)
    totals = np.bincount(rows, counts, n_rows)
    # One process for every shingle and weight range that its count reaches into.
    ranges = np.where(counts > 1, np.ceil(np.log2(counts)).astype(np.int64) + 1, 1)
    element = np.repeat(np.arange(len(rows)), ranges)
    level = np.arange(len(element)) - np.repeat(np.cumsum(ranges) - ranges, ranges)
    low = np.where(level > 0, 2.0 ** (level - 1), 0.0)
    width = np.maximum(low, 1.0)
    inside = (counts[element] - low) / width
    row = rows[element]
    seed = mix(shingles[element] + level.astype(np.uint64) * np.uint64(0xD1B54A32D192ED03))
    time = -np.log(_uniform(seed)) / width
    with np.errstate(divide="ignore"):
        horizon = registers * (np.log(registers) + 3) / totals
    active = np.arange(len(row))
    while True:
        while len(active := active[time[active] < horizon[row[active]]]):
            pick = mix(seed[active] ^ np.uint64(0xA0761D6478BD642F))
            seen = (pick >> np.uint64(32)).astype(np.float64) * 2.0**-32 < inside[active]
            register = (pick & np.uint64(0xFFFFFFFF)) % np.uint64(registers)
            np.minimum.at(result, (row[active] * registers + register.astype(np.int64))[seen], time[active][seen])
            seed[active] = mix(seed[active] + np.uint64(0x9E3779B97F4A7C15))
            time[active] -= np.log(_uniform(seed[active])) / width[active]
        open_rows = np.isinf(result.reshape(n_rows, registers)).any(axis=1) & (totals > 0)
        if not open_rows.any():
            return result.reshape(n_rows, registers)
        horizon[open_rows] *= 2
        active = np.flatnonzero(open_rows[row])


def _band_keys(signature: np.ndarray) -> np.ndarray:
    bits = signature.view(np.uint64).reshape(len(signature), BANDS, BAND_REGISTERS)
    keys = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64), (len(signature), 1))
    for k in range(BAND_REGISTERS):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + bits[:, :, k])
    return keys.view(np.int64)


def _fingerprints(rows: DataFrame, frequent: tuple[np.ndarray, np.ndarray], similarity: float) -> DataFrame:
    """For each text in ``id``, ``digest``, ``text``: band keys, a byte of every register, rarest elements and number of elements."""
    lists = [
        T.StructField("bands", T.ArrayType(T.LongType())),
        T.StructField("sketch", T.ArrayType(T.ByteType())),
        T.StructField("rarest", T.ArrayType(T.LongType())),
        T.StructField("size", T.LongType()),
    ]
    schema = T.StructType([rows.schema["id"], rows.schema["digest"], *lists])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, flat, bounds in text_slices(batch, "text"):
                shingles, owners = text_shingles(flat, bounds)
                signature = signatures(shingles, owners, part.num_rows, BANDS * BAND_REGISTERS)
                has_words = np.isin(np.arange(part.num_rows), owners)
                lists = []
                for values in (_band_keys(signature), mix(signature.view(np.uint64)).astype(np.uint8).view(np.int8)):
                    ends = np.append(0, np.cumsum(has_words * values.shape[1])).astype(np.int32)
                    lists.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(values[has_words].reshape(-1))))
                sizes = np.bincount(owners, minlength=part.num_rows)
                rarest, counts = _rarest(*_elements(shingles, owners), sizes, frequent, similarity)
                ends = np.append(0, np.cumsum(counts)).astype(np.int32)
                lists += [pa.ListArray.from_arrays(pa.array(ends), pa.array(rarest.view(np.int64))), pa.array(sizes, pa.int64())]
                yield pa.RecordBatch.from_arrays([part.column("id"), part.column("digest"), *lists], names=schema.names)

    return rows.mapInArrow(run, schema)


def multiset(shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    return *np.unique(shingles, return_counts=True), len(shingles)


def multiset_similarity(left: tuple[np.ndarray, np.ndarray, int], right: tuple[np.ndarray, np.ndarray, int]) -> float:
    """Shared shingles over all shingles, repeats counted."""
    _, i, j = np.intersect1d(left[0], right[0], assume_unique=True, return_indices=True)
    shared = int(np.minimum(left[1][i], right[1][j]).sum())
    return shared / max(1, left[2] + right[2] - shared)


def _hubs_and_partners(pairs: DataFrame) -> DataFrame:
    """For each text ``id`` to read: its ``hub`` and ``chunk``, and its ``place``, 0 for the hub itself and 1 for a partner.

    Of a pair, the text with more partners is the hub.  It travels once for up
    to ``HUB_PARTNERS`` of them, and each partner once for its hub.
    """
    partners = pairs.select(F.explode(F.array("u", "v")).alias("id")).groupBy("id").agg(F.count("*").alias("n"))
    side = lambda name: partners.select(F.col("id").alias(name), F.struct("n", "id").alias(f"side_{name}"))
    ends = pairs.join(side("u"), "u").join(side("v"), "v").select(F.greatest("side_u", "side_v").alias("hub"), F.least("side_u", "side_v").alias("partner"))
    chunk = F.pmod(F.xxhash64("partner.id"), F.ceil(F.col("hub.n") / HUB_PARTNERS)).alias("chunk")
    # Both texts of a pair come from one pass over the joined pairs.
    places = F.array(*(F.struct(F.col(f"{name}.id").alias("id"), F.lit(place).alias("place")) for place, name in enumerate(("hub", "partner"))))
    return ends.select(F.col("hub.id").alias("hub"), chunk, F.inline(places)).distinct()


def _verified(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The pairs ``u``, ``v`` whose texts overlap enough."""
    pairs = pairs.checkpoint()
    wanted = _hubs_and_partners(pairs).checkpoint()
    rows = texts.join(broadcast_if_small(wanted), "id").select("hub", "chunk", "place", "id", "text")
    rows = rows.repartition("hub", "chunk").sortWithinPartitions("hub", "chunk", "place")
    kind = pairs.schema["u"].dataType
    schema = T.StructType([T.StructField("u", kind), T.StructField("v", kind)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hub = None
        for batch in batches:
            for part, flat, bounds in text_slices(batch, "text"):
                shingles, owners = text_shingles(flat, bounds)
                at = np.searchsorted(owners, np.arange(part.num_rows + 1))
                similar = np.zeros(part.num_rows, bool)
                for k, place in enumerate(part.column("place").to_pylist()):
                    own = multiset(shingles[at[k] : at[k + 1]])
                    if place == 0:
                        hub = own
                    else:
                        similar[k] = multiset_similarity(hub, own) >= similarity
                found = part.filter(pa.array(similar))
                yield pa.RecordBatch.from_arrays([found.column("hub"), found.column("id")], names=schema.names)

    return rows.mapInArrow(run, schema)


def _likely(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """For each two classes ``low``, ``high`` their pair ``u``, ``v`` whose sketches agree in most registers, if it is worth reading the texts.

    One link joins two classes, however many of their texts meet.
    """
    side = lambda name: sketches.select(F.col("id").alias(name), F.col("sketch").alias(f"sketch_{name}"))
    joined = pairs.join(side("u"), "u").join(side("v"), "v")
    equal = F.size(F.filter(F.zip_with("sketch_u", "sketch_v", lambda a, b: a == b), lambda same: same))
    compared = joined.select("low", "high", F.struct(equal.alias("equal"), "u", "v").alias("pair")).where(F.col("pair.equal") >= LEAST_EQUAL)
    return compared.groupBy("low", "high").agg(F.max("pair").alias("pair")).select("pair.u", "pair.v")


def _candidates(buckets: DataFrame, leaders: int) -> DataFrame:
    """Pairs ``u``, ``v`` of a text and a leader of its bucket in another class, with the two classes ``low`` and ``high``.

    A bucket with no more texts than twice the leaders is compared whole.  The
    first leader's class is taken for the main one: its own texts need not look
    for the others, which look for it.
    """
    ranked = buckets.withColumn("rank", F.xxhash64("id", "bucket"))
    main = ranked.groupBy("bucket").agg(F.min_by("class", "rank").alias("main"), F.count("*").alias("n"), F.min("class").alias("low"), F.max("class").alias("high"))
    ranked = ranked.join(main.where("low != high"), "bucket")
    whole = F.lit(leaders > 1) & (F.col("n") <= 2 * leaders)
    seat = F.when(whole, F.col("rank")).otherwise(F.pmod("rank", F.lit(leaders)))
    heads = ranked.groupBy("bucket", seat).agg(F.min_by(F.struct("id", "class"), "rank").alias("head")).select("bucket", "head")
    met = ranked.where("class != main").join(heads, "bucket").where("class != head.class")
    classes = F.least("class", "head.class").alias("low"), F.greatest("class", "head.class").alias("high")
    return met.select(F.least("id", "head.id").alias("u"), F.greatest("id", "head.id").alias("v"), *classes).distinct()


def _overlaps(left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray], shape: tuple[int, int]) -> np.ndarray:
    """Number of shared elements for each pair of a left and a right row."""
    shared = np.intersect1d(left[0], right[0])
    sides = []
    for elements, rows in (left, right):
        at = np.minimum(np.searchsorted(shared, elements), max(0, len(shared) - 1))
        known = shared[at] == elements if len(shared) else np.zeros(len(elements), bool)
        order = np.argsort(at[known], kind="stable")
        sides.append((at[known][order], rows[known][order]))
    total = np.zeros(shape, np.float32)
    for low in range(0, len(shared), CELL_ELEMENTS):
        flags = []
        for (at, rows), n in zip(sides, shape):
            a, b = np.searchsorted(at, [low, low + CELL_ELEMENTS])
            flag = np.zeros((n, min(CELL_ELEMENTS, len(shared) - low)), np.float32)
            flag[rows[a:b], at[a:b] - low] = 1
            flags.append(flag)
        total += flags[0] @ flags[1].T
    return total


def _cell_links(cells: DataFrame, similarity: float) -> DataFrame:
    """Links ``u``, ``v`` in cells of texts of two chunks: one for each two classes that have any."""
    schema = T.StructType([T.StructField("u", cells.schema["id"].dataType), T.StructField("v", cells.schema["id"].dataType)])

    def run(cell: pa.Table) -> pa.Table:
        batch = cell.combine_chunks().to_batches()[0]
        elements, rows, done = [], [], 0
        for part, flat, bounds in text_slices(batch, "text"):
            own, owners = _elements(*text_shingles(flat, bounds))
            elements.append(own)
            rows.append(owners + done)
            done += part.num_rows
        elements, rows = np.concatenate(elements), np.concatenate(rows)
        sizes = np.bincount(rows, minlength=done)
        chunk = batch.column("chunk").to_numpy()
        classes = batch.column("class").dictionary_encode().indices.to_numpy()
        sides = [np.flatnonzero(chunk == batch.column(name)[0].as_py()) for name in ("low", "high")]
        parts = []
        for members in sides:
            at = np.full(done, -1)
            at[members] = np.arange(len(members))
            inside = at[rows] >= 0
            parts.append((elements[inside], at[rows[inside]]))
        shared = _overlaps(*parts, (len(sides[0]), len(sides[1]))).astype(np.float64)
        united = sizes[sides[0]][:, None] + sizes[sides[1]][None, :] - shared
        i, j = np.nonzero((shared / np.maximum(united, 1) >= similarity) & (classes[sides[0]][:, None] != classes[sides[1]][None, :]))
        i, j = sides[0][i], sides[1][j]
        _, first = np.unique(classes[i].astype(np.int64) * (done + 1) + classes[j], return_index=True)
        ids = batch.column("id")
        return pa.table([ids.take(pa.array(i[first])), ids.take(pa.array(j[first]))], names=["u", "v"])

    return cells.groupBy("group", "low", "high").applyInArrow(run, schema)


def _shared_elements(rarest: DataFrame, classes: DataFrame) -> DataFrame:
    """Those of the ``rarest`` elements that texts of several classes have: a row for each text, with the number ``n`` of these texts."""
    classed = rarest.join(broadcast_if_small(classes), F.col("id") == F.col("node"), "left")
    entries = classed.select("id", "size", F.coalesce("component", "id").alias("class"), F.posexplode("rarest").alias("at", "element"))
    # Of all elements only those that several classes have are read again, and they are few.
    seen = entries.groupBy("element").agg(F.count("*").alias("n"), F.min("class").alias("a"), F.max("class").alias("b"))
    mixed = seen.where("a != b").select("element", "n").checkpoint()
    return entries.join(broadcast_if_small(mixed), "element").checkpoint()


def _moved_last(frequent: tuple[np.ndarray, np.ndarray], elements: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of rarity with these elements behind all others."""
    known, old = frequent
    last = int(old.max(initial=0)) + 1
    kept = ~np.isin(known, elements)
    elements, counts = np.append(known[kept], elements), np.append(old[kept], counts + last)
    order = np.argsort(elements)
    return elements[order], counts[order]


def _taken_anew(texts: DataFrame, frequent: tuple[np.ndarray, np.ndarray], similarity: float) -> DataFrame:
    """``id``, ``rarest`` elements and ``size`` of texts by another order of rarity."""
    schema = T.StructType([texts.schema["id"], T.StructField("rarest", T.ArrayType(T.LongType())), T.StructField("size", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, flat, bounds in text_slices(batch, "text"):
                shingles, owners = text_shingles(flat, bounds)
                sizes = np.bincount(owners, minlength=part.num_rows)
                rarest, counts = _rarest(*_elements(shingles, owners), sizes, frequent, similarity)
                ends = pa.array(np.append(0, np.cumsum(counts)).astype(np.int32))
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.ListArray.from_arrays(ends, pa.array(rarest.view(np.int64))), pa.array(sizes, pa.int64())], names=schema.names)

    return texts.select("id", "text").mapInArrow(run, schema)


def _remaining_links(texts: DataFrame, prints: DataFrame, classes: DataFrame, frequent: tuple[np.ndarray, np.ndarray], similarity: float) -> DataFrame:
    """Links ``u``, ``v`` that join all classes with texts of at least the given similarity.

    Such texts share one of their rarest elements.  Where few texts have an
    element, each two of them are a pair, unless too few elements are left after
    it.  A sample does not know all elements that are crowded: those found so
    are moved behind all others, which only changes the rarest elements of
    texts that had them among theirs.  What stays crowded and occurs in the
    same texts forms one group, so that its texts are compared once and not
    again for each element.
    """
    rarest = prints.select("id", "rarest", "size")
    entries = _shared_elements(rarest, classes)
    for _ in range(MENDED):
        crowded = entries.where(F.col("n") > CROWDED)
        found = crowded.select("element", "n").distinct().orderBy(F.desc("n"), "element").limit(CROWDED_ELEMENTS).toArrow()
        if not found.num_rows:
            break
        frequent = _moved_last(frequent, found["element"].to_numpy().view(np.uint64), found["n"].to_numpy())
        touched = broadcast_if_small(crowded.select("id").distinct().checkpoint())
        anew = _taken_anew(texts.join(touched, "id", "left_semi"), frequent, similarity)
        rarest = rarest.join(touched, "id", "left_anti").unionByName(anew).checkpoint()
        entries = _shared_elements(rarest, classes)

    few = entries.where(F.col("n") <= CROWDED)
    side = lambda name: few.select("element", *(F.col(c).alias(f"{c}_{name}") for c in ("id", "class", "size", "at")))
    left = F.least(F.col("size_u") - F.col("at_u"), F.col("size_v") - F.col("at_v"))
    enough = left >= (F.col("size_u") + F.col("size_v")) * (similarity / (1 + similarity)) - 1e-6
    pairs = side("u").join(side("v"), "element").where("id_u < id_v AND class_u != class_v").where(enough)
    pairs = pairs.select(F.col("id_u").alias("u"), F.col("id_v").alias("v")).distinct().checkpoint()

    many = entries.where(F.col("n") > CROWDED).select("id", "class", "element")
    lowest = many.groupBy("id").agg(F.min("element").alias("u"))
    groups = components(many.join(lowest, "id").select("u", F.col("element").alias("v")))
    members = lowest.join(groups, F.col("u") == F.col("node"), "left").select("id", F.coalesce("component", "u").alias("group"))
    members = members.join(many.select("id", "class").distinct(), "id").checkpoint()
    chunks = members.groupBy("group").agg(F.ceil(F.count("*") / CELL_TEXTS).alias("chunks"))
    members = members.join(F.broadcast(chunks), "group").withColumn("chunk", F.pmod(F.xxhash64("id"), F.col("chunks")))

    wanted = pairs.select(F.explode(F.array("u", "v")).alias("id")).unionByName(members.select("id")).distinct().checkpoint()
    texts = texts.join(broadcast_if_small(wanted), "id", "left_semi")
    cells = members.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1))).join(texts, "id")
    cells = cells.select("group", F.least("chunk", "other").alias("low"), F.greatest("chunk", "other").alias("high"), "chunk", "id", "class", "text")
    return _verified(pairs, texts, similarity).unionByName(_cell_links(cells, similarity))


def _linked_classes(texts: DataFrame, sketches: DataFrame, frequent: tuple[np.ndarray, np.ndarray], similarity: float) -> DataFrame:
    """``node`` and ``component`` of all texts that are linked to another one.

    Texts that share a bucket are candidates.  One leader joins nearly all of a
    large group at a cost in proportion to its size.  Texts that are still in
    different classes are then compared with each other or, in a large bucket,
    with several leaders.  What is linked to few texts of a large group may
    still be apart; the search by rarest elements joins it.
    """
    start = sketches.select("id", F.explode("bands").alias("bucket"))
    shared = start.groupBy("bucket").count().where("count > 1").select("bucket").checkpoint()
    start = start.join(broadcast_if_small(shared), "bucket").checkpoint()
    first = _verified(_likely(_candidates(start.withColumn("class", F.col("id")), 1), sketches), texts, similarity).checkpoint()
    classes = components(first)
    joined = start.join(classes, F.col("id") == F.col("node"), "left")
    buckets = joined.select("id", "bucket", F.coalesce("component", "id").alias("class"))
    second = _verified(_likely(_candidates(buckets, LEADERS), sketches), texts, similarity)
    # A class found so far stands for all links within it: one row a text, however many links it has.
    star = lambda found: found.select(F.col("node").alias("u"), F.col("component").alias("v"))
    classes = components(star(classes).unionByName(second))
    return components(star(classes).unionByName(_remaining_links(texts, sketches, classes, frequent, similarity)))


def near_duplicate_classes(docs: DataFrame, id_column: str = "doc_id", text: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """One row per document id: its class, which is the smallest id in it.

    Documents are in one class if a chain of links of at least the given
    similarity joins them.  Equal texts, empty and null ones included, are
    always one class.  Texts with fewer than five words count as one shingle.
    Rows without an id are left out; a repeated id counts once, in the smallest
    class of its texts.  ``representative`` is the smallest id with the same text.
    """
    checkpoint_root(docs.sparkSession)
    content = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    rows = docs.where(F.col(f"`{id_column}`").isNotNull()).select(
        F.col(f"`{id_column}`").alias("id"), F.unhex(F.md5(content.cast("binary"))).alias("digest"), content.alias("text")
    )
    frequent = _frequent_elements(rows)
    prints = _fingerprints(rows, frequent, similarity).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    firsts = prints.groupBy("digest").agg(F.min(F.struct("id", "row")).alias("first")).checkpoint()
    distinct = prints.join(broadcast_if_small(firsts.select("first.row")), "row", "left_semi")
    members = prints.select("id", "digest").join(firsts.select("digest", F.col("first.id").alias("representative")), "digest")
    members = members.groupBy("id").agg(F.min("representative").alias("representative"))

    classes = _linked_classes(rows.select("id", "text"), distinct.drop("digest", "row"), frequent, similarity)
    known = members.join(classes, members["representative"] == classes["node"], "left")
    return known.select(F.col("id").alias(id_column), F.coalesce("component", "representative").alias("class_id"), "representative")


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """One document of every class: the one with the smallest id.

    Of rows that repeat an id one stays.  Rows without an id stay as they are.
    """
    classes = near_duplicate_classes(docs, id_column, text, similarity)
    kept = classes.where(F.col(id_column) == F.col("class_id")).select(F.col(id_column).alias("__kept"))
    named = docs.join(kept, docs[f"`{id_column}`"] == kept["__kept"]).drop("__kept").dropDuplicates([id_column])
    return named.unionByName(docs.where(F.col(f"`{id_column}`").isNull()))
