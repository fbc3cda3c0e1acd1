"""Near-duplicate documents: a Jaccard join over word shingles with count-vector R-trees.

A document is the set of its distinct shingles. Hashing shingles into groups and
counting per group makes it a point; two sets cannot share more shingles than the
sum of the smaller count of each group. An R-tree over the points uses that bound
to discard whole boxes of documents, and what survives is compared exactly.

To run on many machines, the points are dealt into cells: cells are cut so that a
pair at the threshold shares at least one of ``CELLS`` with all but a chance of
3 in 10^9, while unrelated documents rarely share any. Each cell is searched with
its own tree. Exact copies of a set are folded into one point beforehand.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.graph import connected_components
from tallyframe.llm.groups import solve_groups
from tallyframe.llm.store import stored
from tallyframe.llm.text import WordMemo, text_parts, utf8, words

SHINGLE_WORDS = 5
CELLS = 24
FIRST_CELLS = 3
GROUPS = 128
LEAF = 16
#: What a block of a cell holds at most, about.
BLOCK_SHINGLES = 1_000_000
BLOCK_DOCUMENTS = 2_000
#: Bits of the filter that tells scans which texts are wanted.
FILTER_BITS = 1 << 26

_ODD = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def word_hashes() -> WordMemo:
    return WordMemo(xxhash.xxh3_64_intdigest, limit=150_000)


def shingles(text: bytes | None, memo: WordMemo, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's ``size``-word shingles.

    A shorter text is one shingle; a text without words has none.
    """
    found = words(text)
    codes = np.fromiter(map(memo.__getitem__, found), np.uint64, len(found))
    if len(codes) == 0:
        return codes
    span = min(size, len(codes))
    rolling = np.full(len(codes) - span + 1, span, np.uint64)
    for k in range(span):
        rolling = rolling * _ODD + codes[k:len(codes) - span + 1 + k]
    return np.unique(_mix(rolling))


def _signatures(docs: DataFrame) -> DataFrame:
    """Per document: set size, a 128-bit fingerprint of the set, and its cells."""
    rng = np.random.default_rng(20_011)
    masks = rng.integers(0, 2**63, 2 * CELLS, np.uint64)
    factors = rng.integers(0, 2**63, 2 * CELLS, np.uint64) | np.uint64(1)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = word_hashes()
        for whole in batches:
            for batch in text_parts(whole, "text"):
                sets = [shingles(t, memo) for t in utf8(batch.column("text"))]
                sizes = np.array([len(s) for s in sets], np.int64)
                filled = np.flatnonzero(sizes)
                cells = np.zeros((len(sets), CELLS), np.uint64)
                prints = np.zeros((2, len(sets)), np.uint64)
                if len(filled):
                    every = np.concatenate(sets)
                    starts = np.r_[0, np.cumsum(sizes[filled])[:-1]]
                    prints[0, filled] = np.bitwise_xor.reduceat(every, starts)
                    prints[1, filled] = np.add.reduceat(_mix(every ^ _ODD), starts)
                    for k in range(2 * CELLS):
                        lowest = np.minimum.reduceat((every ^ masks[k]) * factors[k], starts)
                        cells[filled, k // 2] = cells[filled, k // 2] * _ODD + lowest + np.uint64(k)
                    cells = _mix(cells)
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id"), pa.array(sizes),
                    pa.array(prints[0].view(np.int64)), pa.array(prints[1].view(np.int64)),
                    pa.ListArray.from_arrays(np.arange(len(sets) + 1, dtype=np.int32) * CELLS,
                                             pa.array(cells.view(np.int64).ravel())),
                ], names=["doc_id", "n_shingles", "print_a", "print_b", "cells"])

    return docs.mapInArrow(sign, "doc_id bigint, n_shingles bigint, print_a bigint, print_b bigint, cells array<bigint>")


def _spot(id_col: str) -> Column:
    return F.pmod(F.xxhash64(id_col), F.lit(FILTER_BITS))


def _shingle_sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Shingle sets of all documents whose id is in ``wanted``, and of a few others.

    One bit per hashed id says where the scan reads on, so that texts are never
    shuffled. The filter has a fixed size; in a very large table it lets more through.
    """
    place = _spot("id") + 1  # the bitmap functions count from one
    maps = wanted.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect()
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    for part, own in maps:
        bits[4096 * (part - 1):4096 * part] = np.frombuffer(own, np.uint8)
    shared = docs.sparkSession.sparkContext.broadcast(bits)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = word_hashes()
        for whole in batches:
            spot = whole.column("spot").to_numpy()
            whole = whole.filter(pa.array(shared.value[spot >> 3] >> (spot & 7) & 1 == 1))
            for batch in text_parts(whole, "text"):
                sets = [shingles(t, memo).tobytes() for t in utf8(batch.column("text"))]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sets, pa.binary())], names=["id", "shingles"])

    return docs.select("doc_id", "text", _spot("doc_id").alias("spot")).mapInArrow(cut, "id bigint, shingles binary")


class CountTree:
    """An R-tree over count vectors, packed bottom-up from points in order of size.

    Each node keeps the largest count per group and the smallest set size below it.
    """

    def __init__(self, counts: np.ndarray, sizes: np.ndarray):
        self.order = np.lexsort((counts.argmax(axis=1), sizes))
        self.levels = [(counts[self.order], sizes[self.order])]
        while len(self.levels[-1][1]) > LEAF:
            boxes, least = self.levels[-1]
            starts = np.arange(0, len(least), LEAF)
            self.levels.append((np.maximum.reduceat(boxes, starts), np.minimum.reduceat(least, starts)))

    def candidates(self, counts: np.ndarray, size: int, among: np.ndarray) -> np.ndarray:
        """Numbers of the points marked in ``among`` that may reach the threshold with the given point."""
        at = np.arange(len(self.levels[-1][1]))
        for depth in range(len(self.levels) - 1, -1, -1):
            boxes, least = self.levels[depth]
            if depth == 0:
                at = at[among[self.order[at]]]
            bound = np.minimum(boxes[at], counts).sum(axis=1)
            at = at[reaches(bound, size, least[at])]
            if depth and len(at):
                at = (at[:, None] * LEAF + np.arange(LEAF)).ravel()
                at = at[at < len(self.levels[depth - 1][1])]
        return self.order[at]


def reaches(shared, size_a, size_b):
    """Whether ``shared`` of the shingles of two sets make a similarity of at least 0.75."""
    return 100 * shared >= 75 * (size_a + size_b - shared)


def _codes(values: np.ndarray) -> np.ndarray:
    """Equal small numbers for equal values. Holds fewer arrays at a time than ``np.unique``."""
    order = np.argsort(values)
    values = values[order]
    steps = np.r_[False, values[1:] != values[:-1]]
    del values
    codes = np.empty(len(order), np.int32)
    codes[order] = np.cumsum(steps, dtype=np.int32)
    return codes


def link_block(ids: np.ndarray, components: np.ndarray, asks: np.ndarray, held: np.ndarray,
               sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links that join the components of one block's documents.

    Documents that ask are compared with those held. Pairs in one component
    already are skipped, so at most one link per document comes out, not one per pair.
    """
    sizes = np.array([len(s) for s in sets])
    counts = np.stack([np.bincount((s & np.uint64(GROUPS - 1)).astype(np.int64), minlength=GROUPS) for s in sets])
    held_at = np.flatnonzero(held)
    tree = CountTree(counts[held_at], sizes[held_at])
    codes = _codes(np.concatenate(sets))
    first = np.r_[0, np.cumsum(sizes)]
    mark = np.zeros(len(codes), bool)
    _, label = np.unique(components, return_inverse=True)
    links = []
    for a in np.flatnonzero(asks):
        others = label[held_at] != label[a]
        if not others.any():
            continue
        near = held_at[tree.candidates(counts[a], sizes[a], others)]
        if not len(near):
            continue
        own = codes[first[a]:first[a + 1]]
        mark[own] = True
        took = sizes[near]
        starts = np.r_[0, np.cumsum(took)[:-1]]
        take = np.arange(took.sum()) - np.repeat(starts - first[near], took)
        shared = np.add.reduceat(mark[codes[take]], starts, dtype=np.int64)
        mark[own] = False
        for b in near[reaches(shared, sizes[a], took)]:
            if label[b] != label[a]:
                links.append((int(ids[a]), int(ids[b])))
                label[label == label[b]] = label[a]
    return links


def _links(postings: DataFrame) -> DataFrame:
    """Search every block of ``postings`` (cell, block, id, component, asks, held, shingles)."""

    def search(block: pa.Table) -> pa.RecordBatch:
        columns = [block.column(c).to_numpy() for c in ("id", "component", "asks", "held")]
        links = link_block(*columns, [np.frombuffer(s, np.uint64) for s in block.column("shingles").to_pylist()])
        return pa.RecordBatch.from_arrays([pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], names=["a", "b"])

    return solve_groups(postings, ["cell", "block"], search, "a bigint, b bigint")


def _shared_cells(points: DataFrame, first: int, last: int) -> DataFrame:
    """Points (id, component, n_shingles, cells) with each cell that holds several components.

    Adds the cell's number of blocks and its largest component.
    """
    spread = points.select("id", "component", "n_shingles",
                           F.explode(F.slice("cells", first + 1, last - first)).alias("cell"))
    cells = (
        spread.groupBy("cell", "component").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("volume"))
        .groupBy("cell").agg(F.count("*").alias("components"), F.sum("n").alias("n"), F.sum("volume").alias("volume"),
                             F.max(F.struct("n", "component"))["component"].alias("largest"))
        .filter("components > 1")
        .select("cell", "largest", F.greatest(F.ceil(F.col("volume") / BLOCK_SHINGLES),
                                              F.ceil(F.col("n") / BLOCK_DOCUMENTS)).cast("int").alias("blocks"))
    )
    return spread.join(cells, "cell")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: ``doc_id``, ``n_shingles`` and ``component_id``.

    Documents are linked when their sets of five-word shingles have a similarity
    of at least 0.75; ``component_id`` is the smallest id reachable by links. Null
    texts and texts without words have no shingles and are linked with nothing.
    Ids are integers; rows that repeat an id are taken as copies of each other's
    class. An empty table gives an empty result; other columns are not read.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    signed = stored(_signatures(texts), "shingle-signatures")
    filled = signed.filter("n_shingles > 0")
    copies = stored(filled.groupBy("print_a", "print_b").agg(F.min("doc_id").alias("class_id")), "shingle-classes")
    points = filled.join(copies.select(F.col("class_id").alias("id")), F.col("id") == F.col("doc_id"), "left_semi")
    points = points.dropDuplicates(["doc_id"]).select(
        F.col("doc_id").alias("id"), F.col("doc_id").alias("component"), "n_shingles", "cells")

    # First a few cells, each block by itself: this joins nearly all copies.
    shared = stored(_shared_cells(points, 0, CELLS).select("id").distinct(), "shingle-candidates")
    sets = _shingle_sets(texts, shared)
    if not signed.groupBy("doc_id").count().filter("count > 1").isEmpty():
        sets = sets.dropDuplicates(["id"])
    sets = stored(sets, "shingle-sets")
    block = F.pmod(F.xxhash64("id", "cell"), F.col("blocks")).cast("int")
    near = _shared_cells(points, 0, FIRST_CELLS).select(
        "cell", block.alias("block"), "id", "component", F.lit(True).alias("asks"), F.lit(True).alias("held"))
    links = stored(_links(near.join(sets, "id")), "shingle-links")
    joined = connected_components(links)

    # Then all cells that still hold several components. A cell's largest one is
    # only held, each document in one block; the others ask in every block.
    labelled = points.join(joined.withColumnRenamed("component", "found"), "id", "left").select(
        "id", F.coalesce("found", "component").alias("component"), "n_shingles", "cells")
    rest = _shared_cells(labelled, 0, CELLS).withColumn("home", block).withColumn(
        "asks", F.col("component") != F.col("largest"))
    rest = rest.withColumn("block", F.explode(
        F.when(F.col("asks"), F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array("home"))))
    rest = rest.select("cell", "block", "id", "component", "asks", (F.col("home") == F.col("block")).alias("held"))
    more = stored(_links(rest.join(sets, "id")), "shingle-links")
    joined = connected_components(links.unionByName(more))

    classes = copies.join(joined, F.col("id") == F.col("class_id"), "left").select(
        "print_a", "print_b", F.coalesce("component", "class_id").alias("component_id"))
    classes = stored(classes, "shingle-components")
    found = filled.join(classes, ["print_a", "print_b"]).select("doc_id", "n_shingles", "component_id")
    return found.unionByName(signed.filter("n_shingles = 0").select(
        "doc_id", "n_shingles", F.col("doc_id").alias("component_id")))
