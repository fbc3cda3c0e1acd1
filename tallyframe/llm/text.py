"""Words and per-task memory shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


class WordMemo(dict):
    """Values of a pure function of a word, computed once while they are remembered.

    Word use is so uneven that most lookups hit. At most ``limit`` words are held, so
    the memory never grows with the input. When half of them are new, the older half
    is forgotten, except for the words that were used again since.
    """

    def __init__(self, value_of: Callable[[Any], Any], limit: int = 200_000):
        super().__init__()
        self.value_of = value_of
        self.limit = limit
        self.older: dict = {}

    def __missing__(self, word):
        value = self.older[word] if word in self.older else self.value_of(word)
        if len(self) >= self.limit // 2:
            self.older = self.copy()
            self.clear()
        self[word] = value
        return value


def words(text: bytes | None) -> list[bytes]:
    """Words of UTF-8 ``text``: runs without ASCII white space, A-Z lower-cased; null has none."""
    return text.lower().split() if text else []


def utf8(column: pa.Array) -> list[bytes | None]:
    """The texts of an Arrow string column as UTF-8 bytes, without decoding them."""
    kind = pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()
    return column.cast(kind).to_pylist()


def id_fold(id_col: str, folds: int) -> Column:
    """A stable fold number of each row: crc32 of the id's text modulo ``folds``."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def text_parts(batch: pa.RecordBatch, text_col: str, size: int = 500_000) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold about ``size`` bytes together.

    Array work on a part then needs bounded memory, however long single texts are.
    What the parts leave behind goes back to the system, as tasks share a machine.
    """
    lengths = pc.fill_null(pc.binary_length(batch.column(text_col)), 0)
    sizes = np.cumsum(lengths.to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        done = sizes[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(sizes, done + size, side="right")))
        yield batch.slice(start, stop - start)
        start = stop
    pa.default_memory_pool().release_unused()
