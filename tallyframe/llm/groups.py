"""Arrow code over groups of rows, for groups that are many and small."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def solve_groups(df: DataFrame, keys: list[str], solve: Callable[[pa.Table], pa.RecordBatch], schema: str) -> DataFrame:
    """Apply ``solve`` to the rows of each distinct combination of ``keys`` (integers, not null).

    Groups are read one after the other from sorted partitions, so only one is in
    memory at a time. Callers bound the size of a group through its keys.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, rows = None, []
        for batch in batches:
            if not batch.num_rows:
                continue
            values = np.stack([batch.column(k).to_numpy() for k in keys])
            cuts = (np.flatnonzero((values[:, 1:] != values[:, :-1]).any(axis=0)) + 1).tolist()
            for start, stop in zip([0, *cuts], [*cuts, batch.num_rows]):
                key = tuple(values[:, start])
                if rows and key != current:
                    yield solve(pa.Table.from_batches(rows))
                    rows = []
                current = key
                rows.append(batch.slice(start, stop - start))
        if rows:
            yield solve(pa.Table.from_batches(rows))

    return df.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, schema)


def matrix(column: pa.ChunkedArray, dtype=np.float64) -> np.ndarray:
    """Equally long lists as the rows of a matrix."""
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.astype(dtype, copy=False).reshape(len(column), -1)


def exact_scores(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Inner products of all rows of two integer matrices, the fast way where doubles hold them exactly.

    No part of a product's sum exceeds the product of the two rows' lengths.
    """
    a, b = left.astype(np.float64), right.astype(np.float64)
    longest = np.sqrt((a * a).sum(axis=1).max(initial=0) * (b * b).sum(axis=1).max(initial=0))
    return (a @ b.T).astype(np.int64) if longest < 2.0**52 else left @ right.T
