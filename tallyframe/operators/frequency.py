"""Counting rows per key and ranking the keys.

Counts are two-step aggregates: each task counts its own rows per key before
the shuffle, so a key that holds a large share of the rows costs one row per
task in the exchange, not one per input row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def key_counts(df: DataFrame, key: Column, name: str, groups: Sequence[str] = ()) -> DataFrame:
    """Rows per distinct ``key`` (within each group of ``groups``): columns groups..., name, n."""
    return df.groupBy(*groups, key.alias(name)).agg(F.count(F.lit(1)).alias("n"))


def rank_order(key: str, count: str = "n") -> list[Column]:
    """Largest count first; equal counts by key, ascending by code point."""
    return [F.col(count).desc(), F.col(key).asc_nulls_first()]


def top_counts(counts: DataFrame, k: int, key: str, count: str = "n") -> DataFrame:
    """The ``k`` rows with the largest counts, in rank order.

    Spark plans the sort and limit as one top-k step that keeps at most ``k``
    rows per task, so no full sort of the counts happens.
    """
    if k < 0:
        raise ValueError("k must not be negative")
    return counts.orderBy(*rank_order(key, count)).limit(k)


def top_counts_per_group(
    counts: DataFrame, groups: Sequence[str], k: int, key: str, count: str = "n"
) -> DataFrame:
    """Per group, the ``k`` keys with the largest counts, ranked 1..k.

    ``counts`` holds one row per group and key, so each window partition holds
    at most the number of distinct keys of one group.
    """
    w = Window.partitionBy(*groups).orderBy(*rank_order(key, count))
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select(*groups, "rank", key, count)
    )
