"""Share of rows that satisfy a predicate, in one pass over the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.rates import ratio


def share(
    df: DataFrame,
    predicate: Column,
    groups: Sequence[str] = (),
    matched: str = "matched",
    total: str = "total",
    name: str = "share",
) -> DataFrame:
    """matched = rows where ``predicate`` is true, total = rows, share = matched / total.

    Both counts come from one aggregate, so the input is scanned once. Without
    groups the result is one row, with share null when there are no rows.
    """
    counts = [
        F.count_if(predicate).alias(matched),
        F.count(F.lit(1)).alias(total),
    ]
    agg = df.groupBy(*groups).agg(*counts) if groups else df.agg(*counts)
    return agg.select(*groups, matched, total, ratio(matched, total).alias(name))
