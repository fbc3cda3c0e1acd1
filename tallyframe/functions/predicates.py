"""Row predicates over several columns."""

from __future__ import annotations

import functools
import operator
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def all_present(cols: Sequence[Column | str]) -> Column:
    """True when none of the columns is null."""
    return functools.reduce(operator.and_, [as_column(c).isNotNull() for c in cols])


def exact_in(col: Column | str, values: Iterable) -> Column:
    """True when the value equals one of ``values`` exactly; null never matches."""
    return as_column(col).isin(list(values))


def any_in(cols: Sequence[Column | str], values: Iterable) -> Column:
    """True when any of the columns holds one of ``values``.

    A row whose several columns match is still one row. A null cell is no match,
    but a row with a null in one column still matches on another.
    """
    values = list(values)
    return functools.reduce(operator.or_, [as_column(c).isin(values) for c in cols])
