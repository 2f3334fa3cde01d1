"""Periodic runs of words: stretches in which a text says the same few words over and over.

A run is a stretch that cannot be extended without breaking its period.  Runs
are found by their Lyndon roots: in one of the two orders of the words, every
period of a run holds a position whose longest Lyndon word is as long as the
period.  The first phase of Baier's suffix sorter groups positions by exactly
those words, so it gives their lengths without sorting the suffixes.  Roots
that repeat at once are extended to both sides as far as the words agree.

A run long enough to report makes its word windows recur within one period, all
along.  Only stretches where that happens are searched; nothing else can hold one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimflow.llm.text_arrays import WHITE_SPACE, SpanHasher, byte_flags, mix, text_slices, word_spans

#: The shortest run reported, in words and in periods; fewer than three periods are not supported.
LEAST_WORDS, LEAST_PERIODS = 24, 3

RUN = T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")])
_SEPARATORS = byte_flags(WHITE_SPACE)


def lyndon_lengths(symbols: list[int]) -> list[int]:
    """For every position, the length of the longest Lyndon word that begins there.

    ``symbols`` are numbers from 0.  Positions are grouped by a word that they
    begin with, at first their own symbol.  Groups are taken from the largest
    word down.  By then a group's word cannot grow any more; the nearest
    position before each member that is still open goes on with it, once for
    every member in a row, and moves to a group right above its old one.
    """
    n, kinds = len(symbols), max(symbols, default=-1) + 1
    group = list(symbols)
    members: list[list[int]] = [[] for _ in range(kinds)]
    for position, symbol in enumerate(symbols):
        members[symbol].append(position)
    length = [1] * kinds
    above, below = list(range(1, kinds)) + [-1] * (kinds > 0), list(range(-1, kinds - 1))
    #: For closed positions, one further left from which to go on looking for an open one.
    back = [-1] * n
    result = [0] * n
    current = kinds - 1
    while current >= 0:
        size = length[current]
        times: dict[int, int] = {}
        for position in members[current]:
            if group[position] != current:
                continue
            result[position] = size
            before = position - 1
            while before >= 0 and result[before]:
                before = back[before]
            back[position] = before
            if before >= 0:
                times[before] = times.get(before, 0) + 1
        rows: dict[int, list[int]] = {}
        for position, count in times.items():
            rows.setdefault(count, []).append(position)
        for count in sorted(rows, reverse=True):
            split: dict[int, int] = {}
            for position in rows[count]:
                old = group[position]
                new = split.get(old)
                if new is None:
                    new = split[old] = len(members)
                    members.append([])
                    length.append(length[old] + count * size)
                    higher = above[old]
                    above.append(higher)
                    below.append(old)
                    above[old] = new
                    if higher >= 0:
                        below[higher] = new
                members[new].append(position)
                group[position] = new
        members[current] = []
        current = below[current]
    return result


def _agreeing(words: np.ndarray, left: int, right: int, step: int) -> int:
    """How many words agree from two positions on, going right (``step`` 1) or left (-1)."""
    total, size = 0, 16
    while True:
        room = min(size, len(words) - right if step > 0 else left + 1)
        if room <= 0:
            return total
        if step > 0:
            differ = words[left : left + room] != words[right : right + room]
        else:
            differ = (words[left - room + 1 : left + 1] != words[right - room + 1 : right + 1])[::-1]
        first = int(differ.argmax())
        if differ[first]:
            return total + first
        total, left, right, size = total + room, left + step * room, right + step * room, size * 4


def runs_of(words: list, least_words: int = LEAST_WORDS, least_periods: int = LEAST_PERIODS) -> list[tuple[int, int, int]]:
    """Start, length and period of every run of at least that many words and periods, in this order.

    A run of three periods holds two whole roots in a row, both as long as the period.
    """
    if least_periods < 3:
        raise ValueError("runs of fewer than three periods are not supported")
    numbers: dict = {}
    symbols = [numbers.setdefault(word, len(numbers)) for word in words]
    flat = np.array(symbols, np.int64)
    found = set()
    for order in (symbols, (len(numbers) - 1 - flat).tolist()):
        lengths = np.array(lyndon_lengths(order), np.int64)
        following = np.arange(len(lengths)) + lengths
        again = np.flatnonzero(following < len(lengths))
        again = again[lengths[following[again]] == lengths[again]]
        reached: dict[int, int] = {}
        for root, period in zip(again.tolist(), lengths[again].tolist()):
            if root + period <= reached.get(period, -1):
                continue  # inside a run that is known
            end = root + period + _agreeing(flat, root, root + period, 1)
            if end < root + 2 * period:
                continue
            start = root - _agreeing(flat, root - 1, root + period - 1, -1)
            reached[period] = end
            if end - start >= max(least_words, least_periods * period):
                found.add((start, end - start, period))
    return sorted(found, key=lambda run: (run[0], run[2]))


def _recurring_stretches(words: np.ndarray, rows: np.ndarray, least_words: int, least_periods: int) -> list[tuple[int, int]]:
    """Stretches of word numbers, each within one row, outside which there is no run.

    ``words`` are hashes.  In a run with period q every window recurs at most q
    words later, until the last period; so enough neighbouring windows recur,
    none later than their number allows.
    """
    window = max(1, least_words * (least_periods - 1) // least_periods // 2)
    n = len(words) - window + 1
    if n < 1:
        return []
    hashes = mix(rows[:n].astype(np.uint64) + np.uint64(1))
    for k in range(window):
        hashes += mix(words[k : n + k] + np.uint64(k + 1)) * np.uint64(2 * k + 1)
    order = np.argsort(hashes, kind="stable")
    ordered = hashes[order]
    same = np.flatnonzero(ordered[1:] == ordered[:-1])
    later = np.zeros(n, np.int64)
    later[order[same]] = order[same + 1] - order[same]
    later[rows[:n] != rows[window - 1 :]] = 0

    at = np.flatnonzero(later)
    while len(at):
        first = np.flatnonzero((np.diff(at, prepend=-2) != 1) | (np.diff(rows[at], prepend=-1) != 0))
        sizes = np.diff(np.append(first, len(at)))
        longest = (sizes + window - 1) // (least_periods - 1)  # period of a run among these windows
        enough = sizes > least_words * (least_periods - 1) // least_periods - window
        possible = (later[at] <= np.repeat(longest, sizes)) & np.repeat(enough, sizes)
        if possible.all():
            break
        at = at[possible]
    if not len(at):
        return []
    starts, last = at[first], at[first + sizes - 1]
    ends = np.maximum.accumulate(np.minimum(last + longest + window, np.searchsorted(rows, rows[last], side="right")))
    new = np.flatnonzero(np.append(True, starts[1:] >= ends[:-1]))
    return list(zip(starts[new].tolist(), ends[np.append(new[1:] - 1, len(ends) - 1)].tolist()))


def find_runs(docs: DataFrame, text: str = "text", keep: list[str] | None = None, least_words: int = LEAST_WORDS, least_periods: int = LEAST_PERIODS) -> DataFrame:
    """The periodic runs of every text, and the text with each run cut down to its first period.

    Words are separated by ASCII white space and numbered from 0.  Returns the
    columns in ``keep`` (all but the text, if not given) with ``n_words``,
    ``runs`` (start, length, period; by start, then period) and ``collapsed``:
    the words that no run repeats, joined by one space.  A null or empty text
    has no words, no runs and an empty ``collapsed``.  Repeated rows each give a
    row.  Columns of those three names are replaced.
    """
    added = ("n_words", "runs", "collapsed")
    keep = [c for c in (docs.columns if keep is None else keep) if c not in added and (keep or c != text)]
    rows = docs.select(*[F.col(f"`{c}`") for c in keep], F.col(f"`{text}`").alias("__text"))
    schema = T.StructType(
        [rows.schema[c] for c in keep]
        + [T.StructField("n_words", T.LongType()), T.StructField("runs", T.ArrayType(RUN)), T.StructField("collapsed", T.StringType())]
    )
    run_type = pa.list_(pa.struct([(f.name, pa.int64()) for f in RUN]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, flat, bounds in text_slices(batch, len(keep)):
                starts, ends, owner = word_spans(flat, bounds, _SEPARATORS)
                counts = np.bincount(owner, minlength=part.num_rows)
                first = np.cumsum(counts) - counts
                runs: list[list[tuple[int, int, int]]] = [[] for _ in range(part.num_rows)]
                stay = np.ones(len(starts), bool)
                for low, high in _recurring_stretches(SpanHasher(flat)(starts, ends), owner, least_words, least_periods):
                    words = [flat[a:b].tobytes() for a, b in zip(starts[low:high].tolist(), ends[low:high].tolist())]
                    row = int(owner[low])
                    for start, length, period in runs_of(words, least_words, least_periods):
                        stay[low + start + period : low + start + length] = False
                        runs[row].append((low + start - int(first[row]), length, period))
                texts = _joined(flat, bounds, starts[stay], ends[stay], owner[stay])
                found = pa.array([[dict(zip(RUN.names, r)) for r in sorted(own, key=lambda r: (r[0], r[2]))] for own in runs], run_type)
                yield pa.RecordBatch.from_arrays([*(part.column(i) for i in range(len(keep))), pa.array(counts, pa.int64()), found, texts], names=[*keep, *added])

    return rows.mapInArrow(run, schema)


def _joined(flat: np.ndarray, bounds: np.ndarray, starts: np.ndarray, ends: np.ndarray, rows: np.ndarray) -> pa.Array:
    """Words of each row, joined by one space: the separator before each is kept, but not the first one's."""
    data = flat.copy()
    begins = starts - np.append(False, rows[1:] == rows[:-1])[: len(starts)]
    data[begins[begins < starts]] = 32
    inside = np.zeros(len(flat) + 1, np.int8)
    inside[begins] += 1
    np.subtract.at(inside, ends, 1)
    inside = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)
    offsets = np.append(0, np.cumsum(inside))[bounds].astype(np.int32)
    return pa.StringArray.from_buffers(len(bounds) - 1, pa.py_buffer(offsets.tobytes()), pa.py_buffer(data[inside].tobytes()))
