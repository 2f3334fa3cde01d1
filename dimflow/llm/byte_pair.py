"""Byte-level byte-pair encoding of whole texts, and its inverse.

Texts are cut into pieces without a regular expression.  Every code point gets
a class, every class stands for a function from the state before a character
to the state after it, and composing those functions (an associative scan)
gives the state, and with it the piece borders, of all characters at once.
Each distinct piece is merged once and then found in a cache.

The pieces are those of the pattern used by the public 50k byte-level
vocabularies::

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+
"""

from __future__ import annotations

import base64
import heapq
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimflow.llm.text_arrays import text_slices

# Classes of a character, some of them by what follows it.
LETTER, DIGIT, OTHER, SHORT_SUFFIX, LONG_SUFFIX, SPACES, LAST_BLANK, LAST_SPACE, NEW_TEXT = range(9)
# States after a character: the kind of piece that is still open, if any.
CLOSED, IN_LETTERS, IN_DIGITS, IN_OTHERS, IN_SPACES, AFTER_SPACE, ONE_MORE, TWO_MORE = range(8)

#: Cached pieces in a task, and the longest piece kept; beyond that pieces are merged again.
CACHE_PIECES, CACHE_PIECE_BYTES = 400_000, 64


def _transitions() -> tuple[np.ndarray, np.ndarray]:
    """For each class and state: the next state, and whether the character begins a piece."""
    after = np.zeros((9, 8), np.uint8)
    begins = np.ones((9, 8), bool)
    for kind, state in ((LETTER, IN_LETTERS), (DIGIT, IN_DIGITS), (OTHER, IN_OTHERS), (SPACES, IN_SPACES)):
        after[kind] = state
        begins[kind, state] = False
        begins[kind, AFTER_SPACE] = kind == SPACES
    after[LETTER, ONE_MORE], after[LETTER, TWO_MORE] = CLOSED, ONE_MORE
    begins[LETTER, [ONE_MORE, TWO_MORE]] = False
    for kind, state in ((SHORT_SUFFIX, ONE_MORE), (LONG_SUFFIX, TWO_MORE)):
        after[kind] = state
        after[kind, [IN_OTHERS, AFTER_SPACE]] = IN_OTHERS
        begins[kind, [IN_OTHERS, AFTER_SPACE]] = False
    after[LAST_BLANK], after[LAST_SPACE], after[NEW_TEXT] = CLOSED, AFTER_SPACE, CLOSED
    return after, begins


_AFTER, _BEGINS = _transitions()


@lru_cache(maxsize=1)
def _code_point_classes() -> np.ndarray:
    table = np.full(0x110000, OTHER, np.uint8)
    for code in range(0x110000):
        major = unicodedata.category(chr(code))[0]
        if major in "LN":
            table[code] = LETTER if major == "L" else DIGIT
        elif major == "Z":
            table[code] = SPACES
    table[[9, 10, 11, 12, 13, 0x85]] = SPACES
    return table


def _classify(codes: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Classes of all characters; each text is preceded by a separator at ``text_starts``."""
    classes = _code_point_classes()[codes]
    classes[text_starts] = NEW_TEXT
    padded = np.append(codes, [0, 0]).astype(np.uint32)
    following = np.append(classes, NEW_TEXT)[1:]
    last = (classes == SPACES) & (following != SPACES) & (following != NEW_TEXT)
    classes[last] = np.where(codes[last] == 32, LAST_SPACE, LAST_BLANK)
    quotes = np.flatnonzero(codes == 39)
    quotes = quotes[classes[quotes] == OTHER]
    one, two = padded[quotes + 1], padded[quotes + 2]
    classes[quotes[np.isin(one, [ord(c) for c in "stmd"])]] = SHORT_SUFFIX
    long = ((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))
    classes[quotes[long]] = LONG_SUFFIX
    return classes


def _scan_states(classes: np.ndarray) -> np.ndarray:
    """The state before each character, from ``CLOSED``, by composing transition functions in blocks."""
    n = len(classes)
    width = max(1, int(n**0.5))
    height = -(-n // width)
    grid = np.full(height * width, NEW_TEXT, np.uint8)
    grid[:n] = classes
    steps = np.ascontiguousarray(grid.reshape(height, width).T)
    whole = np.tile(np.arange(8, dtype=np.uint8), (height, 1))
    for step in steps:
        whole = _AFTER[step[:, None], whole]
    state = np.zeros(height, np.uint8)
    for row in range(1, height):
        state[row] = whole[row - 1, state[row - 1]]
    before = np.empty((width, height), np.uint8)
    for column, step in enumerate(steps):
        before[column] = state
        state = _AFTER[step, state]
    return before.T.reshape(-1)[:n]


def _piece_borders(texts: list[str]) -> tuple[np.ndarray, str]:
    joined = "\0" + "\0".join(texts)
    codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    text_starts = np.cumsum(lengths + 1) - lengths - 1
    classes = _classify(codes, text_starts)
    begins = _BEGINS[classes, _scan_states(classes)]
    begins[text_starts] = False
    return np.flatnonzero(begins), joined


class Vocabulary:
    """Byte strings by rank, with cached merging of pieces."""

    def __init__(self, lines: list[str]):
        pairs = [line.split() for line in lines if line.strip()]
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        ordered = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            ordered[rank] = token
        self.lengths = np.array([len(t) for t in ordered], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.data = np.frombuffer(b"".join(ordered), np.uint8)
        self._cache: dict[str, bytes] = {}

    def merge(self, piece: bytes) -> list[int]:
        """Ids of one piece: the adjacent pair of lowest rank is joined, the leftmost first, until none is left."""
        ranks = self.ranks
        if piece in ranks:
            return [ranks[piece]]
        n = len(piece)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        ends = list(range(1, n + 1))
        queue = [(ranks[piece[i : i + 2]], i, i + 2) for i in range(n - 1) if piece[i : i + 2] in ranks]
        heapq.heapify(queue)
        while queue:
            _, left, end = heapq.heappop(queue)
            right = after[left]
            if ends[left] == 0 or right >= n or ends[right] != end or ends[left] != right:
                continue
            ends[left], ends[right] = end, 0
            after[left] = after[right]
            if after[left] < n:
                before[after[left]] = left
                joined = piece[left : ends[after[left]]]
                if joined in ranks:
                    heapq.heappush(queue, (ranks[joined], left, ends[after[left]]))
            if before[left] >= 0:
                joined = piece[before[left] : end]
                if joined in ranks:
                    heapq.heappush(queue, (ranks[joined], before[left], end))
        ids, at = [], 0
        while at < n:
            ids.append(ranks[piece[at : ends[at]]])
            at = after[at]
        return ids

    def _packed(self, piece: str) -> bytes:
        packed = np.array(self.merge(piece.encode()), "<u4").tobytes()
        if len(piece) <= CACHE_PIECE_BYTES:
            if len(self._cache) >= CACHE_PIECES:
                self._cache.clear()
            self._cache[piece] = packed
        return packed

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text, packed as little-endian unsigned 32-bit integers."""
        starts, joined = _piece_borders(texts)
        results, at = [], 0
        cached, packed = self._cache.get, self._packed
        ends_of = np.cumsum(np.fromiter((len(t) + 1 for t in texts), np.int64, len(texts))).tolist()
        counts = np.searchsorted(starts, ends_of, side="right").tolist()
        borders = starts.tolist()
        for count, end in zip(counts, ends_of):
            own = borders[at:count]
            pieces = map(joined.__getitem__, map(slice, own, own[1:] + [end]))
            results.append(b"".join([cached(p) or packed(p) for p in pieces]))
            at = count
        return results

    def token_ends(self, packed: bytes) -> np.ndarray:
        """Byte position in the text where each token ends."""
        return np.cumsum(self.lengths[np.frombuffer(packed, "<u4")])

    def decode(self, packed: bytes, ends: np.ndarray) -> bytes:
        """The text's bytes: every token is copied to the place that its retained end gives."""
        if not len(ends):
            return b""
        ids = np.frombuffer(packed, "<u4")
        lengths = self.lengths[ids]
        source = np.repeat(self.starts[ids] - (ends - lengths), lengths)
        return self.data[source + np.arange(int(ends[-1]))].tobytes()


def load_vocabulary(path: str) -> list[str]:
    """Lines of a rank file (base64 token, rank), read on the driver; ``path`` needs to exist there only.

    A vocabulary has a fixed size (some 50,000 lines), whatever the corpus.
    """
    with open(path, encoding="ascii") as file:
        return file.read().splitlines()


_VOCABULARIES: dict[int, Vocabulary] = {}


def _vocabulary(shared: Broadcast) -> Vocabulary:
    """One vocabulary, and one cache of pieces, for all tasks of a Python worker."""
    key = hash(tuple(shared.value))
    if key not in _VOCABULARIES:
        _VOCABULARIES.clear()
        _VOCABULARIES[key] = Vocabulary(shared.value)
    return _VOCABULARIES[key]


def encode(docs: DataFrame, vocabulary: list[str], text: str = "text", keep: list[str] | None = None, with_decoded: bool = False) -> DataFrame:
    """Encode every text whole and keep what decoding needs.

    Returns the columns in ``keep`` (all but the text, if not given) with
    ``n_tokens``, ``token_ids`` (packed little-endian unsigned 32-bit integers)
    and ``token_ends`` (packed like them: the byte where each token ends).  A
    null or empty text has no tokens.  ``with_decoded`` decodes the tokens in the
    same pass, and gives ``decoded``, the bytes of the text, in place of
    ``token_ends``.  Columns of the names added are replaced.
    """
    added = ("n_tokens", "token_ids", "decoded" if with_decoded else "token_ends")
    keep = [c for c in (docs.columns if keep is None else keep) if c not in added and (keep or c != text)]
    rows = docs.select(*[F.col(f"`{c}`") for c in keep], F.col(f"`{text}`").alias("__text"))
    schema = T.StructType(
        [rows.schema[c] for c in keep]
        + [T.StructField("n_tokens", T.LongType()), T.StructField("token_ids", T.BinaryType()), T.StructField(added[2], T.BinaryType())]
    )
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = _vocabulary(shared)
        for batch in batches:
            for part, _, _ in text_slices(batch, len(keep)):
                packed = own.encode([t or "" for t in part.column(len(keep)).to_pylist()])
                last = [own.decode(p, own.token_ends(p)) if with_decoded else own.token_ends(p).astype("<u4").tobytes() for p in packed]
                counts = pa.array([len(p) // 4 for p in packed], pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(i) for i in range(len(keep))), counts, pa.array(packed, pa.binary()), pa.array(last, pa.binary())],
                    names=[*keep, *added],
                )

    return rows.mapInArrow(run, schema)


def decode(tokens: DataFrame, vocabulary: list[str]) -> DataFrame:
    """Replace ``token_ids`` and ``token_ends`` by ``decoded``, the text's bytes."""
    keep = [c for c in tokens.columns if c not in ("decoded", "token_ends")]
    schema = T.StructType([tokens.schema[c] for c in keep] + [T.StructField("decoded", T.BinaryType())])
    shared = tokens.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = _vocabulary(shared)
        for batch in batches:
            texts = [
                own.decode(ids or b"", np.frombuffer(ends or b"", "<u4").astype(np.int64))
                for ids, ends in zip(batch.column("token_ids").to_pylist(), batch.column("token_ends").to_pylist())
            ]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), pa.array(texts, pa.binary())], names=[*keep, "decoded"])

    return tokens.mapInArrow(run, schema)
