"""Language-model scores from a probabilistic suffix tree over words.

The tree predicts each word, and the end of the text, from the words before it.
Its contexts have different lengths: a longer one is kept only when what follows
it diverges from what follows its shorter suffix. The longest kept suffix
predicts, smoothed with the shorter ones. A word that learning never met counts as
one more word, whose chance is estimated from how many words were met only once.

The tree grows with the corpus: every run of up to ``DEPTH`` words that learning met
twice may become a context, and all that follows it is counted. No machine holds the
whole tree. Its nodes are dealt out by hash into shards of bounded size. Texts stay
together in blocks; a block asks each shard about its distinct runs of words, in the
order of their codes, and gets the answers back in that order.

Words are told apart by 64-bit hashes. Runs of words have codes of 20 bits more than
it takes to number the corpus's tokens, so about one run in a million shares its code.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.groups import solve_groups
from tallyframe.llm.store import stored
from tallyframe.llm.text import utf8, words

DEPTH = 3
SMOOTHING = 8.0
BLOCK_BYTES = 8_000_000
SHARD_RUNS = 1_000_000

# No word holds a space, so these two are no words.
_START, _END = b" start", b" end"
_QUESTIONS = "length int, shard bigint, block bigint, codes binary, amounts binary"
_ANSWERS = "length int, shard bigint, block bigint, amounts binary, distinct bigint, once bigint"


def _planes(numbers: np.ndarray) -> np.ndarray:
    """The first bytes of all numbers in a row, the second ones in the next, and so on."""
    return numbers.view(np.uint8).reshape(len(numbers), numbers.itemsize).T


def _from_planes(data: np.ndarray, dtype: type) -> np.ndarray:
    return np.ascontiguousarray(data.reshape(np.dtype(dtype).itemsize, -1).T).view(dtype).ravel()


def _packed(numbers: np.ndarray) -> bytes:
    """Numbers as compressed bytes, all first bytes before all second ones.

    Counts are 64-bit integers, and most are below three: four of them share a byte,
    where a three stands for a larger one, which follows.
    """
    compressor = zstandard.ZstdCompressor(level=1)
    if numbers.dtype == np.int64:
        small = np.zeros((-(-len(numbers) // 4), 4), np.uint8)
        small.ravel()[: len(numbers)] = np.minimum(numbers, 3)
        fours = small @ np.array([1, 4, 16, 64], np.uint8)
        return compressor.compress(len(numbers).to_bytes(8, "little") + fours.tobytes() + _planes(numbers[numbers > 2]).tobytes())
    # The low bytes of codes look random. Coded together with them, the high bytes would take more room.
    stream = compressor.compressobj(size=numbers.nbytes)
    parts = [stream.compress(plane.tobytes()) + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK) for plane in _planes(numbers)]
    return b"".join(parts) + stream.flush()


def _unpacked(packed: bytes, dtype: type) -> np.ndarray:
    data = zstandard.decompress(packed)
    if dtype is not np.int64:
        return _from_planes(np.frombuffer(data, np.uint8), dtype)
    size, data = int.from_bytes(data[:8], "little"), np.frombuffer(data, np.uint8, offset=8)
    fours, large = np.split(data, [-(-size // 4)])
    counts = (fours[:, None] >> np.arange(0, 8, 2, np.uint8) & 3).ravel()[:size].astype(np.int64)
    counts[counts == 3] = _from_planes(large, np.int64)
    return counts


def _distinct(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct codes, and which of them each code is.

    Like ``np.unique`` with its inverse, at a fraction of the time: the leading bits of a
    code and its place share one number, so that plain numbers are sorted.
    """
    if not len(codes):
        return codes, np.zeros(0, np.int64)
    numbers = codes - codes.min()
    place = len(codes).bit_length()
    excess = int(numbers.max()).bit_length() + place - 64
    if excess > 0:
        numbers >>= np.uint64(excess)
    numbers <<= np.uint64(place)
    numbers |= np.arange(len(codes), dtype=np.uint64)
    numbers.sort()
    order = (numbers & np.uint64((1 << place) - 1)).view(np.int64)
    del numbers
    found = codes[order]
    if (found[1:] < found[:-1]).any():  # codes that differ in their last bits only
        again = np.argsort(found, kind="stable")
        order, found = order[again], found[again]
    first = np.r_[True, found[1:] != found[:-1]]
    which = np.empty(len(codes), np.int64)
    which[order] = np.cumsum(first) - 1
    return found[first], which


class _Numbers(dict):
    """Numbers words in order of first use."""

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        return number


def _text_blocks(docs: DataFrame) -> DataFrame:
    """Documents (``doc_id``, ``text``, ``held_out``) in blocks, one row each.

    ``tokens`` numbers the words of all texts in a row, each text between a start and
    an end; ``hashes`` holds the steps between the hashes of the numbers' words.
    """

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def finished() -> pa.RecordBatch:
            hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, numbers), np.uint64, len(numbers))
            every = np.concatenate(tokens)
            # Frequent words get small numbers, and equally frequent ones stand by hash: both compress well.
            order = np.lexsort((hashes, -np.bincount(every)))
            renumbered = np.empty(len(order), np.int32)
            renumbered[order] = np.arange(len(order))
            lengths = [len(t) for t in tokens]
            learned = sum(n - 1 for n, out in zip(lengths, held) if not out)
            return pa.RecordBatch.from_arrays(
                [pa.array([TaskContext.get().partitionId() << 32 | next(nth)]), pa.array([ids], pa.list_(pa.int64())),
                 pa.array([held], pa.list_(pa.bool_())), pa.array([lengths], pa.list_(pa.int64())),
                 pa.array([_packed(renumbered[every])], pa.binary()),
                 pa.array([_packed(np.diff(hashes[order], prepend=np.uint64(0)))], pa.binary()),
                 pa.array([learned], pa.int64()), pa.array([held.count(False)], pa.int64())],
                names=["block", "ids", "held_out", "lengths", "tokens", "hashes", "learned", "ends"])

        nth = itertools.count()
        numbers, ids, held, tokens, size = _Numbers(), [], [], [], 0
        for batch in batches:
            for doc_id, text, out in zip(batch.column("doc_id").to_pylist(), utf8(batch.column("text")),
                                         batch.column("held_out").to_pylist()):
                found = [_START, *words(text), _END]
                ids.append(doc_id)
                held.append(out)
                tokens.append(np.fromiter(map(numbers.__getitem__, found), np.int32, len(found)))
                size += len(text or b"")
                if size >= BLOCK_BYTES:
                    yield finished()
                    numbers, ids, held, tokens, size = _Numbers(), [], [], [], 0
        if ids:
            yield finished()

    return docs.mapInArrow(gather, "block bigint, ids array<bigint>, held_out array<boolean>, lengths array<bigint>, "
                                   "tokens binary, hashes binary, learned bigint, ends bigint")


@dataclass(frozen=True)
class _Layout:
    """How codes are cut and dealt out, which depends on the number of tokens alone."""

    tokens: int

    def bits(self, length: int) -> int:
        return 64 if length == 1 else min(64, max(40, 20 + self.tokens.bit_length()))

    def ask(self, block: int, length: int, codes: np.ndarray, amounts: np.ndarray) -> Iterator[tuple]:
        """One question per shard about sorted ``codes``, with this block's amount for each."""
        shards = np.uint64(self.tokens // SHARD_RUNS + 1)
        shard = (codes >> np.uint64(self.bits(length) - 32)) * shards >> np.uint64(32)
        cuts = (np.flatnonzero(np.diff(shard)) + 1).tolist()
        for start, stop in zip([0, *cuts], [*cuts, len(codes)]):
            if stop > start:
                yield (length, int(shard[start]), block, _packed(np.diff(codes[start:stop], prepend=np.uint64(0))),
                       _packed(amounts[start:stop]))


class _Block:
    """The texts of a block and the answers it has: ``answers[name, length]``."""

    def __init__(self, rows: pa.Table, layout: _Layout):
        self.layout, parts = layout, {}
        for row in rows.to_pylist():
            if row["tokens"] is not None:
                text = row
            else:
                parts.setdefault((row["kind"], row["length"]), []).append((row["shard"], row["amounts"]))
        self.block, self.ids, self.held_out = text["block"], text["ids"], text["held_out"]
        lengths = np.array(text["lengths"])
        self.starts = np.cumsum(lengths) - lengths
        self.tokens = np.cumsum(_unpacked(text["hashes"], np.uint64), dtype=np.uint64)[_unpacked(text["tokens"], np.int32)]
        self.place = np.arange(len(self.tokens)) - np.repeat(self.starts, lengths)
        self.is_end = np.zeros(len(self.tokens), bool)
        self.is_end[self.starts + lengths - 1] = True
        self.learns = np.repeat(~np.array(self.held_out, bool), lengths)
        self.answers = {key: np.concatenate([_unpacked(a, np.int64 if key[0] == "counts" else np.uint8) for _, a in sorted(found)])
                        for key, found in parts.items()}

    def runs(self) -> Iterator[tuple[int, np.ndarray]]:
        """For each length, the code of the run of so many tokens that ends at each token."""
        code = self.tokens
        for length in range(1, DEPTH + 2):
            if length > 1:
                code = (np.r_[np.uint64(0), code[:-1]] * np.uint64(0x9E3779B97F4A7C15)) ^ self.tokens
                code = (code ^ code >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
                code ^= code >> np.uint64(32)
            yield length, code >> np.uint64(64 - self.layout.bits(length))

    def counts(self) -> list[np.ndarray]:
        """How often learning met the run of each length that ends at each token."""
        found = []
        for length, code in self.runs():
            whole = self.place >= length - 1
            found.append(np.zeros(len(code), np.int64))
            if whole.any():
                found[-1][whole] = self.answers["counts", length][_distinct(code[whole])[1]]
        return found

    def contexts(self, counts: list[np.ndarray]) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Per length: where runs end that may be contexts, their distinct codes, and which one each has."""
        for length, code in itertools.islice(self.runs(), DEPTH):
            at = np.flatnonzero(~self.is_end & (counts[length - 1] >= 2))
            yield length, at, *_distinct(code[at])


def _questions(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [("length", pa.int32()), ("shard", pa.int64()), ("block", pa.int64()), ("codes", pa.binary()), ("amounts", pa.binary())]
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, (_, kind) in enumerate(kinds)],
                                      names=[name for name, _ in kinds])


def _answers(questions: DataFrame, amount: type, answer: type) -> DataFrame:
    """Add up what all blocks say of each code and tell every block that asked.

    With ``answer`` a byte, blocks learn only whether the sum is above zero.
    ``distinct`` and ``once`` count a shard's codes with a sum, and with a sum of one.
    """

    def solve(rows: pa.Table) -> pa.RecordBatch:
        rows = rows.sort_by("block")
        codes = [np.cumsum(_unpacked(c, np.uint64), dtype=np.uint64) for c in rows.column("codes").to_pylist()]
        amounts = np.concatenate([_unpacked(a, amount) for a in rows.column("amounts").to_pylist()])
        each, which = _distinct(np.concatenate(codes))
        sums = np.bincount(which, amounts, len(each))
        told = (sums if answer is np.int64 else sums > 0).astype(answer)[which]
        parts = np.split(told, np.cumsum([len(c) for c in codes])[:-1])
        first = np.arange(len(codes)) == 0
        return pa.RecordBatch.from_arrays(
            [*(rows.column(c).combine_chunks() for c in ("length", "shard", "block")), pa.array(map(_packed, parts), pa.binary()),
             pa.array(np.where(first, (sums > 0).sum(), 0)), pa.array(np.where(first, (sums == 1).sum(), 0))],
            names=["length", "shard", "block", "amounts", "distinct", "once"])

    return solve_groups(questions, ["length", "shard"], solve, _ANSWERS)


def score_texts(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Learn from the rows of ``docs`` that are not ``held_out`` and score all of them.

    Per row: ``doc_id``, ``held_out``, ``n_tokens`` (words and one end), ``n_known``
    (those seen in learning), ``train_tokens`` (all tokens learned from),
    ``base_score`` (log10 probability by smoothed word frequencies) and ``score``
    (by the suffix tree). A null text is an empty one: an end without words. Rows with
    equal ids are scored one by one; an empty table gives an empty result.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"),
                        F.coalesce(held_out, F.lit(False)).alias("held_out"))
    blocks = stored(_text_blocks(texts), "text-blocks")
    tokens, ends = blocks.agg(F.coalesce(F.sum("learned"), F.lit(0)), F.coalesce(F.sum("ends"), F.lit(0))).first()
    layout = _Layout(tokens)

    def ask_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                block = _Block(pa.Table.from_batches([batch.slice(i, 1)]), layout)
                for length, code in block.runs():
                    whole = block.place >= length - 1
                    codes, which = _distinct(code[whole])
                    amounts = np.bincount(which, block.learns[whole], len(codes)).astype(np.int64)
                    yield _questions(list(layout.ask(block.block, length, codes, amounts)))

    counted = stored(_answers(blocks.mapInArrow(ask_counts, _QUESTIONS), np.int64, np.int64), "run-counts")
    distinct, once = counted.filter("length = 1").agg(F.coalesce(F.sum("distinct"), F.lit(0)), F.coalesce(F.sum("once"), F.lit(0))).first()
    # Starts are no tokens, and an end that was met once is no rare word.
    distinct, once = distinct - (ends > 0), once - 2 * (ends == 1)
    new_word, room = (once + 0.5) / (tokens + 1), tokens + 0.5 * (distinct + 1)
    told = counted.select("block", F.lit("counts").alias("kind"), "length", "shard", "amounts")

    def ask_contexts(rows: pa.Table) -> pa.RecordBatch:
        """How much likelier each context makes what follows it than its shorter suffix does.

        Every token is left out of the counts that predict it. Added up over the corpus,
        this estimates the divergence of what follows the two, times the context's count.
        """
        block = _Block(rows, layout)
        counts, questions = block.counts(), []
        chance = np.maximum(counts[0] - 1, 0.5) / max(tokens, 1)
        for length, at, codes, which in block.contexts(counts):
            after = (counts[length][at + 1] - 1 + SMOOTHING * chance[at + 1]) / (counts[length - 1][at] - 1 + SMOOTHING)
            gain = np.zeros(len(at))
            learns = block.learns[at]
            gain[learns] = np.log(after[learns] / chance[at + 1][learns])
            chance[at + 1] = after
            questions += layout.ask(block.block, length, codes, np.bincount(which, gain, len(codes)).astype(np.float32))
        return _questions(questions)

    kept = stored(_answers(solve_groups(told.unionByName(blocks, allowMissingColumns=True), ["block"], ask_contexts, _QUESTIONS),
                           np.float32, np.uint8), "kept-contexts")
    told = told.unionByName(kept.select("block", F.lit("kept").alias("kind"), "length", "shard", "amounts"))

    def score(rows: pa.Table) -> pa.RecordBatch:
        block = _Block(rows, layout)
        counts = block.counts()
        chance = np.where(counts[0] > 0, counts[0] * (1 - new_word) / max(tokens, 1), new_word)
        for length, at, codes, which in block.contexts(counts):
            if len(at):
                at = at[block.answers["kept", length][which] > 0]
                chance[at + 1] = (counts[length][at + 1] + SMOOTHING * chance[at + 1]) / (counts[length - 1][at] + SMOOTHING)
        is_token = block.place > 0
        sums = (np.add.reduceat(np.where(is_token, of, 0), block.starts) for of in (
            np.ones(len(chance), np.int64), (counts[0] > 0).astype(np.int64), np.log10((counts[0] + 0.5) / room), np.log10(chance)))
        return pa.RecordBatch.from_arrays([pa.array(block.ids, pa.int64()), pa.array(block.held_out, pa.bool_()), *map(pa.array, sums)],
                                          names=["doc_id", "held_out", "n_tokens", "n_known", "base_score", "score"])

    scored = solve_groups(told.unionByName(blocks, allowMissingColumns=True), ["block"], score,
                          "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, base_score double, score double")
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"),
                         "base_score", "score")
