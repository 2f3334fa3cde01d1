"""SentencePiece encoding and decoding of whole texts, with merges done in rounds over flat arrays.

A text is cut where no piece of the vocabulary reaches across: before blanks,
behind letters, and around characters that never merge.  The words that a task has not seen before are laid out as one
array of symbols.  In every round each word finds its best pair and merges all
places of it at once; finished words leave the arrays.

Merging all places at once equals merging them one by one, from the left, if
what a merged pair forms with its neighbours always comes later.  For the few
pairs of a vocabulary where it does not, a round merges the leftmost place only.

Supported are models of the BPE kind with byte fallback and without text
normalisation; others are refused when the model is read.
"""

from __future__ import annotations

import codecs
import heapq
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimflow.llm.text_arrays import text_slices

BLANK = "▁"
NORMAL, CONTROL, BYTE = 1, 3, 6
#: Characters of a word above which pairs are merged from a queue: rounds over it would be too many.
LONG_WORD = 4_000
#: Bytes that remembered words may take in a task, and what each takes besides its characters and ids.
CACHE_BYTES, WORD_BYTES = 96 << 20, 190

_NEVER = np.iinfo(np.int32).max

codecs.register_error("dimflow_each_byte", lambda error: ("�" * (error.end - error.start), error.end))


@dataclass(frozen=True)
class PieceModel:
    """What encoding and decoding need of a model file: some ten thousand pieces, whatever the corpus."""

    pieces: list[str]
    scores: list[float]
    kinds: list[int]
    end_id: int


def read_model(path: str) -> PieceModel:
    """Read a SentencePiece model file on the driver; ``path`` needs to exist there only."""
    from sentencepiece import sentencepiece_model_pb2

    model = sentencepiece_model_pb2.ModelProto()
    with open(path, "rb") as file:
        model.ParseFromString(file.read())
    trained, normal = model.trainer_spec, model.normalizer_spec
    plain = not normal.precompiled_charsmap and normal.add_dummy_prefix and not normal.remove_extra_whitespaces
    if trained.model_type != 2 or not trained.byte_fallback or trained.treat_whitespace_as_suffix or not plain:
        raise ValueError(f"{path}: only BPE models with byte fallback and without normalisation are supported")
    return PieceModel([p.piece for p in model.pieces], [p.score for p in model.pieces], [p.type for p in model.pieces], trained.eos_id)


def _cutter(pieces: list[str]) -> Callable[[str], list[str]]:
    """Cuts a text where none of ``pieces`` (given without leading blanks) can reach across."""
    merging = set("".join(p for p in pieces if len(p) > 1))
    alone = "".join(re.escape(chr(c)) for c in range(128) if chr(c) not in merging and c != 32)
    before_others = {p[k] for p in pieces for k in range(len(p) - 1) if not re.match(r"[^\W\d_]", p[k + 1])}
    not_letters = "".join(map(re.escape, sorted(c for c in before_others if re.match(r"[^\W\d_]", c))))
    letters = rf"[^\W\d_{not_letters}]"
    others = rf"(?:(?!{letters})[^ {alone}])"
    return re.compile(rf" *(?:[{alone}]|{letters}+|{others}+{letters}*)| +").findall


class PieceCoder:
    """The merges of one model as sorted arrays, and the words that a task has met."""

    def __init__(self, model: PieceModel):
        normal = {p: i for i, p in enumerate(model.pieces) if model.kinds[i] == NORMAL}
        self.byte_ids = np.zeros(256, np.int64)
        for i, piece in enumerate(model.pieces):
            if model.kinds[i] == BYTE:
                self.byte_ids[int(piece[1:-1], 16)] = i
        # Symbols: all pieces by id, then characters that only occur inside longer pieces.
        self.symbols = dict(normal)
        for piece in normal:
            for char in piece:
                self.symbols.setdefault(char, len(model.pieces) + len(self.symbols) - len(normal))
        self.n_pieces = len(model.pieces)
        self.other = max(self.symbols.values()) + 1  # a character outside the vocabulary

        better = {score: place for place, score in enumerate(sorted({model.scores[i] for i in normal.values()}, reverse=True))}
        self.rank = np.full(self.other + 1, -1, np.int64)
        pairs = []
        for piece, i in normal.items():
            if len(piece) > 1:
                self.rank[i] = better[model.scores[i]]
                pairs += [(self.symbols[piece[:k]], self.symbols[piece[k:]], i) for k in range(1, len(piece)) if piece[:k] in self.symbols and piece[k:] in self.symbols]
        left, right, self.merged = np.array(pairs, np.int64).reshape(-1, 3).T
        keys = left * (self.other + 1) + right
        order = np.argsort(keys)
        self.keys, self.merged = keys[order], self.merged[order]
        self.single = np.zeros(self.other + 1, bool)  # pieces whose places are merged one at a time
        for part in (left[order], right[order]):
            self.single[part[self.rank[self.merged] <= self.rank[part]]] = True
        longer = self.rank[self.rank >= 0]
        self.single |= np.isin(self.rank, np.flatnonzero(np.bincount(longer) > 1)) if len(longer) else False

        #: Ids of the pieces made of blanks, by length.
        self.blanks = {len(p): i for p, i in normal.items() if not p.strip(BLANK)}
        runs = {int(self.rank[i]) for size, i in self.blanks.items() if size > 1}
        others = max((self.rank[i] for p, i in normal.items() if p.strip(BLANK)), default=-1)
        apart = all(BLANK not in p[1:] for p in normal if p.strip(BLANK))
        if 1 not in self.blanks or not apart or len(runs) > 1 or runs and min(runs) <= others:
            raise ValueError("a piece may have one leading blank, and pieces of blanks must merge after all others")

        self._words = _cutter([p.lstrip(BLANK) for p in normal if len(p) > 1])
        #: The symbol of every code point.
        self.chars = np.full(0x110000, self.other, np.int32)
        for char, symbol in self.symbols.items():
            if len(char) == 1:
                self.chars[ord(char)] = symbol
        self.sizes = np.ones(self.other + 1, np.int64)
        self.sizes[list(self.symbols.values())] = list(map(len, self.symbols))

        self.longest = max(map(len, normal))
        surface = [
            bytes([int(p[1:-1], 16)]) if kind == BYTE else b"" if kind == CONTROL else p.replace(BLANK, " ").encode() if kind == NORMAL else " ⁇ ".encode()
            for p, kind in zip(model.pieces, model.kinds)
        ]
        self.surface_lengths = np.array([len(s) for s in surface], np.int64)
        self.surface_starts = np.cumsum(self.surface_lengths) - self.surface_lengths
        self.surface = np.frombuffer(b"".join(surface), np.uint8)
        #: 1 for pieces that begin with a blank, which the start of a text adds.
        self.leading = np.array([kind == NORMAL and p[0] == BLANK for p, kind in zip(model.pieces, model.kinds)], np.int64)
        self.end = np.array([model.end_id], "<i4").tobytes()
        self._cache: dict[str, bytes] = {}
        self._cached = 0

    def _pair(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The symbol that each pair merges to, or -1."""
        keys = left * (self.other + 1) + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.merged[at], -1)

    def _merge_rounds(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Final symbols of all words, one word after the other, and how many each has.

        Characters outside the vocabulary come out as ``other``.
        """
        symbols = self.chars[np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)].astype(np.int64)
        word = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), np.int64, len(words)))
        done_symbols, done_words = [], []
        makes = np.full(len(symbols), -1, np.int64)
        makes[:-1] = np.where(word[1:] == word[:-1], self._pair(symbols[:-1], symbols[1:]), -1)
        while len(symbols):
            ranks = np.where(makes >= 0, self.rank[makes], _NEVER)
            first = np.flatnonzero(np.diff(word, prepend=-1))
            sizes = np.diff(np.append(first, len(word)))
            best = np.repeat(np.minimum.reduceat(ranks, first), sizes)
            finished = best == _NEVER
            if finished.any():
                done_symbols.append(symbols[finished])
                done_words.append(word[finished])
                symbols, word, makes, ranks, best = (a[~finished] for a in (symbols, word, makes, ranks, best))
                if not len(symbols):
                    break
            chosen = np.flatnonzero(ranks == best)
            # Of places that overlap, the leftmost goes first: every second one of an unbroken row.
            breaks = np.diff(chosen, prepend=-2) != 1
            row = np.flatnonzero(breaks)[np.cumsum(breaks) - 1]
            leftmost = np.diff(word[chosen], prepend=-1) != 0
            chosen = chosen[((np.arange(len(chosen)) - row) % 2 == 0) & (leftmost | ~self.single[makes[chosen]])]
            symbols[chosen] = makes[chosen]
            stay = np.ones(len(symbols), bool)
            stay[chosen + 1] = False
            moved = np.cumsum(stay)[chosen] - 1
            symbols, word, makes = symbols[stay], word[stay], makes[stay]
            for at in (moved, moved[moved > 0] - 1):
                following = np.minimum(at + 1, len(symbols) - 1)
                inside = (word[following] == word[at]) & (following > at)
                makes[at] = np.where(inside, self._pair(symbols[at], symbols[following]), -1)
        word = np.concatenate([word, *done_words])
        order = np.argsort(word, kind="stable")
        return np.concatenate([symbols, *done_symbols])[order], np.bincount(word, minlength=len(words))

    def _merge_long(self, text: str) -> np.ndarray:
        """The same for one very long word, with its pairs in a queue."""
        known, rank, other = self.symbols, self.rank, self.other
        n = len(text)
        ends, before = list(range(1, n + 1)), list(range(-1, n - 1))
        queue: list[tuple[int, int, int]] = []

        def offer(left: int) -> None:
            if left >= 0 and ends[left] < n:
                end = ends[ends[left]]
                made = known.get(text[left:end]) if end - left <= self.longest else None
                if made is not None:
                    queue.append((int(rank[made]), left, end))

        for i in range(n - 1):
            offer(i)
        heapq.heapify(queue)
        while queue:
            _, left, end = heapq.heappop(queue)
            middle = ends[left]
            if middle <= left or middle >= n or ends[middle] != end:
                continue
            ends[left], ends[middle] = end, -1
            if end < n:
                before[end] = left
            size = len(queue)
            offer(left)
            offer(before[left])
            added = queue[size:]
            del queue[size:]
            for pair in added:
                heapq.heappush(queue, pair)
        found, at = [], 0
        while at < n:
            found.append(known.get(text[at : ends[at]], other))
            at = ends[at]
        return np.array(found, np.int64)

    def _blank_run(self, count: int) -> list[int]:
        """Ids of a run of blanks: their pieces are equally good, so the leftmost pair that fits always merges."""
        sizes: list[int] = []
        for _ in range(count):
            sizes.append(1)
            while len(sizes) > 1 and sizes[-2] + sizes[-1] in self.blanks:
                sizes[-2:] = [sizes[-2] + sizes[-1]]
        return [self.blanks[size] for size in sizes]

    def _learn(self, words: list[str]) -> dict[str, bytes]:
        """Packed ids of new words, each with its leading blanks."""
        bare = [w.lstrip(" ") for w in words]
        cores = [b if len(b) == len(w) else BLANK + b for b, w in zip(bare, words)]
        long = {c: self._merge_long(c) for c in cores if len(c) > LONG_WORD}
        symbols, counts = self._merge_rounds(["" if c in long else c for c in cores])
        ends = np.cumsum(counts)
        packed, bounds = symbols.astype("<i4").tobytes(), (4 * np.append(0, ends)).tolist()
        learnt = dict(zip(words, map(packed.__getitem__, map(slice, bounds, bounds[1:]))))

        foreign = np.append(0, np.cumsum(symbols >= self.n_pieces))
        special = np.diff(foreign[np.append(0, ends)]) > 0
        special[[k for k, w in enumerate(words) if w[:2] == "  "]] = True
        special[[k for k, c in enumerate(cores) if c in long]] = True
        for k in np.flatnonzero(special).tolist():
            core, blanks = cores[k], len(words[k]) - len(bare[k])
            own = long[core] if core in long else symbols[bounds[k] // 4 : bounds[k + 1] // 4]
            ids, at = [], 0
            for symbol, size in zip(own.tolist(), self.sizes[own].tolist()):
                # Characters that are no pieces become their bytes.
                ids += [symbol] if symbol < self.n_pieces else self.byte_ids[list(core[at : at + size].encode())].tolist()
                at += size
            if blanks and ids[0] == self.blanks[1]:
                ids[:1] = self._blank_run(blanks)
            elif blanks > 1:
                ids[:0] = self._blank_run(blanks - 1)
            learnt[words[k]] = np.array(ids, "<i4").tobytes()
        return learnt

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text with the end id, packed as little-endian 32-bit integers."""
        cut = [self._words(" " + t.replace(BLANK, " ")) if t else [] for t in texts]
        if self._cached > CACHE_BYTES:
            self._cache, self._cached = {}, 0
        new = list(set().union(*cut).difference(self._cache))
        if new:
            self._cache |= self._learn(new)
            self._cached += WORD_BYTES * len(new) + 5 * sum(map(len, new))
        known = self._cache.__getitem__
        return [b"".join(map(known, words)) + self.end for words in cut]

    def decode(self, packed: bytes) -> str:
        """The text of packed ids: blanks restored, the one set before the text removed, bytes joined."""
        ids = np.frombuffer(packed, "<i4")
        lengths = self.surface_lengths[ids]
        ends = np.cumsum(lengths)
        if not len(ids) or not ends[-1]:
            return ""
        data = self.surface[np.repeat(self.surface_starts[ids] - ends + lengths, lengths) + np.arange(ends[-1])].tobytes()
        data = data[self.leading[ids[np.flatnonzero(lengths)[0]]] :]
        return data.decode("utf-8", "dimflow_each_byte")


_CODERS: dict[int, PieceCoder] = {}


def _coder(model: Broadcast) -> PieceCoder:
    """One coder, and one store of words, for all tasks of a Python worker."""
    value = model.value
    key = hash((tuple(value.pieces), tuple(value.scores), value.end_id))
    if key not in _CODERS:
        _CODERS.clear()
        _CODERS[key] = PieceCoder(value)
    return _CODERS[key]


def encode(docs: DataFrame, model: PieceModel, text: str = "text", keep: list[str] | None = None, with_decoded: bool = False) -> DataFrame:
    """Encode every text whole, with the end id and no other special id.

    Returns the columns in ``keep`` (all but the text, if not given) with
    ``piece_ids`` (array of int).  ``with_decoded`` adds ``decoded``, the text
    that these ids decode to, in the same pass.  A null or empty text gives the
    end id alone.  Repeated rows each give a row.  Columns of those two names
    are replaced.
    """
    added = ["piece_ids", *["decoded"] * with_decoded]
    keep = [c for c in (docs.columns if keep is None else keep) if c not in added and (keep or c != text)]
    rows = docs.select(*[F.col(f"`{c}`") for c in keep], F.col(f"`{text}`").alias("__text"))
    types = {"piece_ids": T.ArrayType(T.IntegerType()), "decoded": T.StringType()}
    schema = T.StructType([rows.schema[c] for c in keep] + [T.StructField(c, types[c]) for c in added])
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(shared)
        for batch in batches:
            for part, _, _ in text_slices(batch, len(keep)):
                packed = coder.encode([t or "" for t in part.column(len(keep)).to_pylist()])
                bounds = np.concatenate([[0], np.cumsum([len(p) // 4 for p in packed])]).astype(np.int32)
                ids = pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.frombuffer(b"".join(packed), "<i4")))
                decoded = [pa.array([coder.decode(p) for p in packed], pa.string())] * with_decoded
                yield pa.RecordBatch.from_arrays([*(part.column(i) for i in range(len(keep))), ids, *decoded], names=[*keep, *added])

    return rows.mapInArrow(run, schema)


def decode(tokens: DataFrame, model: PieceModel) -> DataFrame:
    """Add ``decoded``, the text of the ids in ``piece_ids``; no ids, or null, give empty text."""
    keep = [c for c in tokens.columns if c != "decoded"]
    schema = T.StructType([*(tokens.schema[c] for c in keep), T.StructField("decoded", T.StringType())])
    shared = tokens.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(shared)
        for batch in batches:
            texts = [coder.decode(np.array(ids or [], "<i4").tobytes()) for ids in batch.column("piece_ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), pa.array(texts, pa.string())], names=[*keep, "decoded"])

    return tokens.select(keep).mapInArrow(run, schema)
