"""Sampled subword segmentations of texts, and their exact decoding.

Every way to cut a word into pieces is a path through a lattice. A forward pass
sums the weights of all paths to each place; a backward pass then draws a path
piece by piece in proportion to its weight. Draws depend on the row's key and the
place of the word only, so a row is cut the same way on every run and machine.

Pieces are byte strings here. Each byte is a piece of its own, so every text has a
path and decoding gives back exactly its bytes.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain, count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.text import text_parts, utf8

_WORD = re.compile(rb" *[^ ]+| +")
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_TABLE_BITS = 20
#: Words whose lattices a task remembers hold about this many bytes together.
MEMO_BYTES = 1_000_000


def _noise(x: np.ndarray) -> np.ndarray:
    """Well-mixed 64-bit numbers from counters."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _hash(piece: bytes) -> int:
    code = 0
    for byte in piece:
        code = (code * int(_MULTIPLIER) + byte + 1) & (2**64 - 1)
    return code


class _Lines:
    """The lattices of the words met so far, as ``PieceLattice._forward`` lays them out."""

    def __init__(self):
        self.numbers: dict[bytes, int] = defaultdict(count().__next__)  # a new word gets the next number
        self.size = 0  # bytes of all words
        self.piece = self.sizes = np.empty(0, np.int32)
        self.starts = self.lengths = np.empty(0, np.int64)
        self.line = np.empty(0)

    def add(self, words: list[bytes], piece: np.ndarray, sizes: np.ndarray, line: np.ndarray, starts: np.ndarray) -> None:
        self.piece, self.sizes = np.append(self.piece, piece), np.append(self.sizes, sizes)
        self.line, self.starts = np.append(self.line, line + self.size), np.append(self.starts, starts + self.size)
        self.lengths = np.append(self.lengths, np.fromiter(map(len, words), np.int64, len(words)))
        self.size += int(self.lengths[len(self.lengths) - len(words):].sum())


@dataclass
class PieceLattice:
    """The pieces of a vocabulary with their log weights, and a table to find them by hash."""

    pieces: dict[int, bytes]
    weights: dict[int, float]
    longest: int = field(init=False)

    def __post_init__(self):
        self.longest = max(map(len, self.pieces.values()))
        ids = np.array(list(self.pieces))
        codes = np.array([_hash(p) for p in self.pieces.values()], np.uint64)
        self.ids, self.codes = ids, codes
        self.log_weight = np.array([self.weights[i] for i in self.pieces])
        # Open addressing: a piece stands in the first free place from its own.
        self.table = np.full(1 << _TABLE_BITS, -1, np.int32)
        for k, place in enumerate(_noise(codes) >> np.uint64(64 - _TABLE_BITS)):
            step = 0
            while self.table[(int(place) + step) % len(self.table)] >= 0:
                step += 1
            self.table[(int(place) + step) % len(self.table)] = k

    def _find(self, codes: np.ndarray) -> np.ndarray:
        """Number of the piece with each hash, or -1."""
        place = (_noise(codes) >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)
        found = self.table[place]
        # Most places are free, so few rows need a comparison or another step.
        rows, step = np.flatnonzero(found >= 0), 0
        while len(rows):
            rows, step = rows[self.codes[found[rows]] != codes[rows]], step + 1
            found[rows] = self.table[(place[rows] + step) % len(self.table)]
            rows = rows[found[rows] >= 0]
        return found

    def _forward(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The pieces that may end at each byte of the words, byte by byte.

        Returns each piece's number and size, its place on a line on which byte n's
        pieces divide the stretch from n to n + 1 by their chances, and the words' starts.
        """
        flat = np.frombuffer(b"".join(words), np.uint8).astype(np.uint64) + np.uint64(1)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        starts = np.cumsum(lengths) - lengths
        place = np.arange(len(flat)) - np.repeat(starts, lengths)  # bytes before this one in its word
        rolling = np.zeros(len(flat), np.uint64)  # hash of the bytes that end here
        rows, power = np.arange(len(flat)), 1
        ends, pieces, sizes, ranks = [], [], [], []
        n_pieces = np.zeros(len(flat), np.int64)  # that end at each byte
        for size in range(1, self.longest + 1):
            rows = rows[place[rows] >= size - 1]
            rolling[rows] += flat[rows - (size - 1)] * np.uint64(power)
            power = power * int(_MULTIPLIER) % 2**64
            found = self._find(rolling[rows])
            hit = found >= 0
            ends.append(rows[hit])
            pieces.append(found[hit])
            sizes.append(np.full(len(ends[-1]), size, np.int32))
            ranks.append(n_pieces[ends[-1]])
            n_pieces[ends[-1]] += 1
        end = np.repeat(np.arange(len(flat)), n_pieces)
        spot = (np.cumsum(n_pieces) - n_pieces)[np.concatenate(ends)] + np.concatenate(ranks)
        piece, size = np.empty(len(end), np.int32), np.empty(len(end), np.int32)
        piece[spot], size[spot] = np.concatenate(pieces), np.concatenate(sizes)
        weight, chance = self.log_weight[piece], np.empty(len(end))
        # Summed weight of the paths up to a byte; the last entry is a word's start.
        reach = np.zeros(len(flat) + 1)
        before = np.where(size > place[end], len(flat), end - size)
        level = place[end]
        by_level = np.argsort(level.astype(np.uint16) if place.max() < 2**16 else level, kind="stable")
        cuts = np.searchsorted(level[by_level], np.arange(place.max() + 2))
        for low, high in zip(cuts[:-1], cuts[1:]):
            now = by_level[low:high]
            row = end[now]
            first = np.flatnonzero(np.r_[True, row[1:] != row[:-1]])
            paths = weight[now] + reach[before[now]]
            top = np.maximum.reduceat(paths, first)
            ways = np.diff(np.r_[first, len(row)])
            share = np.exp(paths - np.repeat(top, ways))
            total = np.add.reduceat(share, first)
            reach[row[first]] = top + np.log(total)
            chance[now] = share / np.repeat(total, ways)
        first = np.flatnonzero(np.r_[True, end[1:] != end[:-1]])
        summed = np.cumsum(chance)
        summed -= np.repeat(summed[first] - chance[first], np.diff(np.r_[first, len(end)]))
        summed[np.r_[first[1:], len(end)] - 1] = 1.0  # rounding must not leave a gap
        return piece, size, end + summed, starts

    def sample(self, texts: list[bytes], keys: np.ndarray, seed: int, memo: _Lines | None = None) -> list[np.ndarray]:
        """Piece ids of each text, drawn by its key. A ``memo`` saves work on words met before."""
        memo = _Lines() if memo is None else memo
        if memo.size > MEMO_BYTES:
            memo.__init__()
        numbers, met = memo.numbers, len(memo.numbers)
        found = [_WORD.findall(t) for t in texts]
        counts = np.fromiter(map(len, found), np.int64, len(found))
        word = np.fromiter(map(numbers.__getitem__, chain.from_iterable(found)), np.int64, counts.sum())
        if not len(word):
            return [np.empty(0, np.int32) for _ in texts]
        if len(numbers) > met:
            new = list(islice(numbers, met, None))
            memo.add(new, *self._forward(new))
        piece, sizes, line, starts, lengths = memo.piece, memo.sizes, memo.line, memo.starts, memo.lengths
        owner = np.repeat(np.arange(len(texts)), counts)
        nth = np.arange(len(word)) - np.repeat(np.cumsum(counts) - counts, counts)
        base = _noise(keys.astype(np.uint64) * _MULTIPLIER + np.uint64(seed))[owner] + nth.astype(np.uint64) * np.uint64(2**20)
        live, step = np.argsort(word), 0  # equal words together look up the same places
        left = lengths[word[live]]
        drawn_at, drawn = [], []
        while len(live):
            row = starts[word[live]] + left - 1
            draw = (_noise(base[live] + np.uint64(step)) >> np.uint64(11)) * 2.0**-53
            # Places are rounded, so draws keep a little away from the neighbouring bytes.
            at = np.searchsorted(line, row + np.clip(draw, 1e-8, 1 - 1e-8))
            drawn_at.append(live)
            drawn.append(piece[at])
            left = left - sizes[at]
            live, left = live[left > 0], left[left > 0]
            step += 1
        # Pieces were drawn from the end of each word backwards.
        drawn_per_word = np.zeros(len(word), np.int64)
        for at in drawn_at:
            drawn_per_word[at] += 1
        ends = np.cumsum(drawn_per_word)
        ids = np.empty(ends[-1], np.int32)
        for step, (at, found) in enumerate(zip(drawn_at, drawn), 1):
            ids[ends[at] - step] = found
        cuts = np.r_[0, ends][np.cumsum(counts)]
        return np.split(self.ids[ids].astype(np.int32), cuts[:-1])


def load_lattice(model_path: str, flatness: float = 1.0) -> PieceLattice:
    """Read a SentencePiece model. Its merge order stands for frequency: the weight of
    the r-th piece is 1 / (r + 10) ** ``flatness``, and single bytes come last."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    pieces, weights, size = {}, {}, model.get_piece_size()
    for i in range(size):
        if model.is_byte(i):
            pieces[i], rank = bytes([int(model.id_to_piece(i)[3:5], 16)]), 100 * size
        elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
            pieces[i], rank = model.id_to_piece(i).replace("▁", " ").encode(), -model.get_score(i)
        else:
            continue
        weights[i] = -flatness * float(np.log(rank + 10))
    # A character's own piece and its byte are the same string; the character's is kept.
    by_text = {p: i for i, p in sorted(pieces.items(), key=lambda item: weights[item[0]])}
    if sum(len(p) == 1 for p in by_text) < 256:
        raise ValueError("the model lacks byte pieces, so some texts could not be encoded")
    return PieceLattice({i: p for p, i in by_text.items()}, {i: weights[i] for i in by_text.values()})


def encode_sampled(docs: DataFrame, model_path: str, seed: int = 1, id_col: str = "doc_id", text_col: str = "text",
                   keep_text: bool = False) -> DataFrame:
    """Per row its id and ``pieces``, a sampled segmentation of the whole text.

    The integer id seeds the draw, so rows that repeat an id and text agree. A null
    text gives null pieces, an empty one none. ``keep_text`` adds the ``text``;
    other columns are not read.
    """
    lattice = docs.sparkSession.sparkContext.broadcast(load_lattice(model_path))
    names = [id_col, "pieces", *(["text"] if keep_text else [])]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = _Lines()
        for whole in batches:
            for batch in text_parts(whole, "text", 300_000):
                texts = utf8(batch.column("text"))
                keys = batch.column("id").fill_null(0).to_numpy(zero_copy_only=False)
                ids = lattice.value.sample([t or b"" for t in texts], keys, seed, memo)
                offsets = np.r_[0, np.cumsum([len(i) for i in ids])].astype(np.int32)
                missing = pa.array([t is None for t in texts], pa.bool_())
                pieces = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids)), mask=missing)
                columns = [batch.column("id"), pieces, *([batch.column("text")] if keep_text else [])]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(
        encode, f"`{id_col}` bigint, pieces array<int>" + (", text string" if keep_text else ""))


def decode_pieces(encoded: DataFrame, model_path: str, pieces_col: str = "pieces", text_col: str = "text") -> DataFrame:
    """``encoded`` with ``text_col``, the exact text that its pieces came from; null pieces give null.

    A column of that name is replaced.
    """
    pieces = encoded.sparkSession.sparkContext.broadcast(load_lattice(model_path).pieces)
    kept = encoded.drop(text_col)
    names = [*kept.columns, text_col]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = pieces.value.__getitem__
        for batch in batches:
            column = batch.column(pieces_col)
            flat, offsets = column.values.to_numpy(), column.offsets.to_numpy()
            texts = [None if null else b"".join(map(part, flat[a:b].tolist()))
                     for null, a, b in zip(column.is_null().to_pylist(), offsets[:-1], offsets[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary()).cast(pa.string())], names=names)

    schema = type(kept.schema)([*kept.schema.fields]).add(text_col, "string")
    return kept.mapInArrow(decode, schema)
