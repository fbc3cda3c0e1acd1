"""Exact top-k inner products over a bit-sliced index.

Vectors are turned into integers, and each bit of each component becomes a bitmap
over the rows of a block: a slice. A query's scores are the sum of its weighted
slices, added for all rows at once with bitmap arithmetic. The best rows are read
off the summed slices from the most significant one down; rows that tie at the
boundary are resolved exactly, by id.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.llm.groups import matrix, solve_groups
from tallyframe.llm.pivots import whole_vector
from tallyframe.llm.store import stored

BLOCK_ROWS = 16_384
BLOCK_QUERIES = 2_048


class SlicedBlock:
    """The slices of a block of integer vectors, in order of id."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.base = self.vectors.min(axis=0)
        raised = self.vectors - self.base
        self.bits = [int(top).bit_length() for top in raised.max(axis=0)]
        self.all = self._bitmap(np.ones(len(ids), bool))
        self.slices = [[self._bitmap((raised[:, d] >> bit) & 1 == 1) for bit in range(bits)]
                       for d, bits in enumerate(self.bits)]

    @staticmethod
    def _bitmap(rows: np.ndarray) -> np.ndarray:
        packed = np.packbits(rows, bitorder="little")
        return np.pad(packed, (0, -len(packed) % 8)).view(np.uint64)

    def _sum(self, query: np.ndarray) -> list[np.ndarray]:
        """Slices of every row's score, up to a constant; the least significant first.

        A negative weight takes the complement of a slice, which differs from it by
        a constant only. Three slices of one weight make one of that weight and one
        of the next, until a single slice per weight is left.
        """
        columns: list[list[np.ndarray]] = []
        for d, weight in enumerate(query.tolist()):
            size = abs(weight)
            for bit, rows in enumerate(self.slices[d]):
                rows = rows if weight > 0 else rows ^ self.all
                for shift in range(size.bit_length()):
                    if size >> shift & 1:
                        while len(columns) <= bit + shift:
                            columns.append([])
                        columns[bit + shift].append(rows)
        total, at = [], 0
        while at < len(columns):
            column = columns[at]
            if len(column) > 1 and at + 1 == len(columns):
                columns.append([])
            while len(column) > 2:
                a, b, c = column.pop(), column.pop(), column.pop()
                half = a ^ b
                column.insert(0, half ^ c)
                columns[at + 1].append((a & b) | (half & c))
            if len(column) == 2:
                a, b = column
                columns[at + 1].append(a & b)
                column = [a ^ b]
            total.append(column[0] if column else np.zeros_like(self.all))
            at += 1
        return total

    def top(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best rows other than the query's own, best first."""
        own = self._bitmap(self.ids == query_id)
        sure, open_rows, found = np.zeros_like(self.all), self.all & ~own, 0
        for rows in reversed(self._sum(query)):
            high = open_rows & rows
            count = int(np.bitwise_count(high).sum())
            if found + count > k:
                open_rows = high
            else:
                sure, open_rows, found = sure | high, open_rows & ~rows, found + count
                if found == k:
                    break
        chosen = self._rows(sure)
        if found < k:  # what is still open ties; rows are in order of id
            chosen = np.concatenate([chosen, self._rows(open_rows)[:k - found]])
        scores = self.vectors[chosen] @ query
        order = np.lexsort((self.ids[chosen], -scores))
        return self.ids[chosen][order], scores[order]

    def _rows(self, bitmap: np.ndarray) -> np.ndarray:
        return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little")[:len(self.ids)])


def top_matches(vectors: DataFrame, queries: DataFrame, k: int = 20, scale: int = 64,
                id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest score for each row of ``queries``.

    Components become floor(scale * x); the score is their integer inner product.
    Ties go to the smaller id, and a query never matches its own id. Only vectors
    of equal length are compared. Null and empty vectors and those with null or
    non-finite components take no part, nor do those whose length reaches 2^31 after
    scaling, so that every score fits 64 bits. Columns: ``query_id``, ``rank``,
    ``vec_id``, ``score``; a query without candidates has no rows.

    Rows and queries meet in blocks of bounded size, each of which returns at most
    ``k`` rows per query.
    """

    def whole(df: DataFrame) -> DataFrame:
        raw = df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
        return raw.select("id", F.size("v").alias("width"), whole_vector(F.col("v"), scale).alias("v")).filter("v is not null")

    rows, asked = stored(whole(vectors), "whole-vectors"), stored(whole(queries), "whole-queries")
    row_blocks = max(1, -(-rows.count() // BLOCK_ROWS))
    query_blocks = max(1, -(-asked.count() // BLOCK_QUERIES))

    def dealt(df: DataFrame, own: str, blocks: int, other: str, others: int, is_query: bool) -> DataFrame:
        """Each row in one block of its own kind, sent to all blocks of the other kind."""
        return df.select("*", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias(own),
                         F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other),
                         F.lit(is_query).alias("is_query"))

    pairs = dealt(rows, "row_block", row_blocks, "query_block", query_blocks, False).unionByName(
        dealt(asked, "query_block", query_blocks, "row_block", row_blocks, True))

    def search(block: pa.Table) -> pa.RecordBatch:
        is_query = block.column("is_query").to_numpy()
        ids, values = block.column("id").to_numpy(), matrix(block.column("v"), np.int64)
        out = [np.empty((3, 0), np.int64)]
        if not is_query.all():
            index = SlicedBlock(ids[~is_query], values[~is_query])
            for query_id, query in zip(ids[is_query], values[is_query]):
                found, scores = index.top(query_id, query, k)
                out.append(np.stack([np.full(len(found), query_id), found, scores]))
        return pa.RecordBatch.from_arrays([pa.array(c) for c in np.concatenate(out, axis=1)], names=["query_id", "vec_id", "score"])

    found = solve_groups(pairs, ["width", "row_block", "query_block"], search, "query_id bigint, vec_id bigint, score bigint")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
