"""Best-fit packing of tokenised documents into fixed-length training sequences.

Packing is hierarchical. Every task packs its own pieces best-fit, and nearly
full sequences are finished there. The underfull ones go on as single items to
ever fewer tasks, where they are packed best-fit again. Only what is left over
travels, so the amount that moves shrinks from level to level.
"""

from __future__ import annotations

import weakref
import zlib
from collections.abc import Iterator
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.llm.text import WordMemo, text_parts
from tallyframe.session import durable

PIECE = "doc_id: bigint, piece: int, start: bigint, length: bigint, ids_crc32: bigint"
_PIECE_TYPE = pa.struct([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()),
                         ("length", pa.int64()), ("ids_crc32", pa.int64())])


class WordTokenizer:
    """Token ids of whole texts for a tokenizer that never merges across white space.

    Each distinct word is encoded once while it is remembered. Closing punctuation is
    looked up apart from its word, because such tokenizers split there as well. Special
    tokens written out in a text get their own ids, as by the tokenizer's default.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.forms = self._letter_forms()
        self.letters = frozenset(map(chr, self.forms))
        # Held weakly, so that all memory is free when a task ends and not when a cycle is found.
        encode = weakref.WeakMethod(self._encode)
        self.memo = WordMemo(lambda word: encode()(word))

    def _letter_forms(self) -> dict[int, str]:
        """What the tokenizer's model gets to see of each Latin letter.

        A word of such letters is never split or composed anew, so its form is theirs in a row.
        """
        forms = {}
        for letter in filter(str.isalpha, map(chr, range(0x250))):
            seen = self.tokenizer.pre_tokenizer.pre_tokenize_str(self.tokenizer.normalizer.normalize_str(letter))
            if len(seen) == 1:
                forms[ord(letter)] = seen[0][0]
        return forms

    def _encode(self, word: str) -> bytes:
        if self.letters.issuperset(word):
            found = self.tokenizer.model.tokenize(word.translate(self.forms))
            return pack(f"<{len(found)}I", *[t.id for t in found])
        if not any(token in word for token in self.special):
            core = word.rstrip("!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~")
            if core != word and core:
                # Lower case may end in an accent of its own, which stays with the punctuation.
                last = core[-1].lower()[-1]
                if last.isalpha() or last.isdecimal():
                    return self.memo[core] + self.memo[word[len(core):]]
        return self._ids(word)

    def _ids(self, text: str) -> bytes:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str) -> bytes:
        """Ids of ``text`` as little-endian unsigned 32-bit numbers."""
        if any(c in text for c in "\x1c\x1d\x1e\x1f"):  # white space to Python only
            return self._ids(text)
        return b"".join(map(self.memo.__getitem__, text.split()))


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0,
                 id_col: str = "doc_id", text_col: str = "text", keep_ids: bool = False) -> DataFrame:
    """One row per piece: a document's ids with ``end_id`` after them, cut every ``capacity`` ids.

    A null text counts as empty and so gives one piece that holds only the end.
    The tokenizer file is read where this is called and travels with the tasks.
    ``keep_ids`` adds the ids themselves as ``ids``, an array of integers.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    end = np.array([end_id], "<u4").tobytes()
    types = [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()),
             ("length", pa.int64()), ("ids_crc32", pa.int64())]
    if keep_ids:
        types.append(("ids", pa.list_(pa.int32())))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer(definition)
        for batch in (part for whole in batches for part in text_parts(whole, "text")):
            rows: list[list] = [[] for _ in types]
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                ids = tokenizer.encode(text or "") + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    values = [doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)]
                    if keep_ids:
                        values.append(np.frombuffer(part, "<i4"))
                    for column, value in zip(rows, values):
                        column.append(value)
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, (_, kind) in zip(rows, types)], names=[n for n, _ in types])

    schema = PIECE.replace(":", "") + (", ids array<int>" if keep_ids else "")
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(cut, schema)


def best_fit(lengths: list[int], capacity: int) -> list[tuple[int, list[int]]]:
    """Pack items into bins: longest first, each where it leaves the least room.

    Returns (used, item numbers) per bin. Open bins are kept by their room, and a
    bit per room tells which rooms exist, so finding the best fit is one shift.
    """
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    bins: list[list[int]] = []
    rooms = 0
    for item in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        length = lengths[item]
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
            bins[chosen].append(item)
        else:
            room, chosen = capacity, len(bins)
            bins.append([item])
        left = room - length
        by_room[left].append(chosen)
        rooms |= 1 << left
    return [(sum(lengths[i] for i in items), items) for items in bins]


def _packed(bins: DataFrame, capacity: int) -> DataFrame:
    """Pack the bins of each partition, taken as items, into fewer bins."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        used: list[int] = []
        members: list[list[dict]] = []
        for batch in batches:
            used += batch.column("used").to_pylist()
            members += batch.column("members").to_pylist()
        out = best_fit(used, capacity)
        for at in range(0, len(out), 5000):
            part = out[at:at + 5000]
            yield pa.RecordBatch.from_arrays([
                pa.array([n for n, _ in part], pa.int64()),
                pa.array([[m for i in items for m in members[i]] for _, items in part], pa.list_(_PIECE_TYPE)),
            ], names=["used", "members"])

    return bins.mapInArrow(merge, f"used bigint, members array<struct<{PIECE}>>")


def pack_pieces(pieces: DataFrame, capacity: int = 2048, slack: int = 8, items_per_task: int = 50_000) -> DataFrame:
    """Place every piece in a sequence of at most ``capacity`` tokens, using few sequences.

    ``pieces`` has the columns of :func:`token_pieces`. The result adds
    ``sequence_id`` and ``offset``; a sequence's pieces follow each other without
    gaps from offset 0. A sequence with at most ``slack`` free places is finished
    where it arises. The others are merged in groups of about ``items_per_task``,
    until one task holds them all or no two fit together.

    Of sequences more than half full, no two do. They can only take in others, so for
    each length as many of them go on as there are others; the rest are finished.
    """
    item = F.struct(*[F.col(f.split(":")[0].strip()) for f in PIECE.split(",")])
    bins = durable(_packed(pieces.select(F.col("length").alias("used"), F.array(item).alias("members")), capacity))
    done = [bins.filter(F.col("used") >= capacity - slack)]
    left = bins.filter(F.col("used") < capacity - slack)
    tasks = 0
    while tasks != 1:
        count, small = left.agg(F.count("*"), F.count_if(F.col("used") <= capacity // 2)).first()
        if count < 2 or not small:
            break
        if count > items_per_task:
            first = F.col("members")[0]
            part = F.pmod(F.xxhash64(first), F.lit(16))  # a usual length may hold many
            nth = F.row_number().over(Window.partitionBy("used", part).orderBy(first))
            ranked = durable(left.withColumn("goes_on", (F.col("used") <= capacity // 2) | (nth <= small)))
            done.append(ranked.filter("not goes_on").drop("goes_on"))
            left = ranked.filter("goes_on").drop("goes_on")
            count = left.count()
        tasks = max(1, min(-(-count // items_per_task), tasks // 2 or count))
        key = F.xxhash64(F.col("members")[0]["doc_id"], F.col("members")[0]["piece"], F.lit(tasks))
        merged = durable(_packed(left.repartition(tasks, key), capacity))
        done.append(merged.filter(F.col("used") >= capacity - slack))
        left = merged.filter(F.col("used") < capacity - slack)
    for part in done:
        left = left.unionByName(part)
    numbered = left.select(F.monotonically_increasing_id().alias("sequence_id"), "members")
    placed = numbered.select("sequence_id", F.posexplode("members").alias("at", "member"), "members")
    offset = F.aggregate(F.slice("members", F.lit(1), F.col("at")), F.lit(0).cast("long"), lambda a, m: a + m["length"])
    return placed.select("member.*", "sequence_id", offset.alias("offset"))


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, end_id: int = 0,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenise ``docs`` and pack them; one row per piece with its place.

    An empty table gives an empty result. Rows with the same id are packed as
    separate documents. Other columns of ``docs`` are not read.
    """
    # Kept in between, else each task needs two Python workers at a time, and their memory stays taken.
    pieces = durable(token_pieces(docs, tokenizer_path, capacity, end_id, id_col, text_col))
    return pack_pieces(pieces, capacity)
