"""Success flags, ratios and percentages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyframe.defaults import MADE, RATE_DIGITS
from tallyframe.functions.predicates import as_column


def made_flag(result: Column | str, success: str = MADE) -> Column:
    """1 when the result equals ``success`` exactly, else 0; a null result gives 0."""
    return F.when(as_column(result) == F.lit(success), F.lit(1)).otherwise(F.lit(0))


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """True division as a double; null when the denominator is 0 or null."""
    return F.try_divide(as_column(numerator).cast("double"), as_column(denominator))


def rate_pct(successes: Column | str, attempts: Column | str, digits: int = RATE_DIGITS) -> Column:
    """successes / attempts rounded half up to ``digits`` places, then times 100.

    Rounding comes before scaling, so 57 of 800 gives 7.13.
    """
    return F.round(ratio(successes, attempts), digits) * F.lit(100)
