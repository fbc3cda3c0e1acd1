"""Per-entity profiles and success rates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.defaults import MADE
from tallyframe.functions.rates import made_flag, rate_pct


def mean_profile(
    df: DataFrame,
    key: str,
    measures: Sequence[str],
    names: Sequence[str],
    count: str | None = "n_shots",
) -> DataFrame:
    """One row per distinct ``key`` (nulls form one row) with the mean of each measure.

    Each mean skips its own nulls and is null when all are null; ``count``
    counts every row of the entity.
    """
    aggs = [F.count(F.lit(1)).alias(count)] if count else []
    aggs += [F.avg(m).alias(n) for m, n in zip(measures, names, strict=True)]
    return df.groupBy(key).agg(*aggs)


def success_counts(df: DataFrame, keys: Sequence[str], result: str, success: str = MADE) -> DataFrame:
    """successes and attempts per distinct ``keys``.

    successes counts rows whose ``result`` equals ``success`` exactly; attempts
    counts all rows, a null result being a miss.
    """
    return df.groupBy(*keys).agg(
        F.sum(made_flag(result, success)).cast("bigint").alias("successes"),
        F.count(F.lit(1)).alias("attempts"),
    )


def with_rate(counts: DataFrame, successes: str = "successes", attempts: str = "attempts") -> DataFrame:
    """Adds rate_pct: successes / attempts rounded half up to four places, times 100."""
    return counts.withColumn("rate_pct", rate_pct(successes, attempts))


def success_rates(df: DataFrame, keys: Sequence[str], result: str, success: str = MADE) -> DataFrame:
    """successes, attempts and rate_pct per distinct ``keys``."""
    return with_rate(success_counts(df, keys, result, success))


def id_filter(col: str, ids: Sequence[str | int]) -> Column:
    """True for rows whose numeric id equals one of ``ids``; ids may be given as text.

    Ids are converted on the client, so a malformed id fails before any job runs
    and the scan receives a plain ``IN`` list of numbers it can push down.
    """
    values = sorted({int(str(i).strip()) for i in ids})
    return F.col(col).isin(values)
