"""Column expressions used by the operators; all of them run inside the JVM."""

from tallyframe.functions.hours import hour_key, is_clock_hour_key
from tallyframe.functions.predicates import all_present, any_in, exact_in
from tallyframe.functions.rates import made_flag, rate_pct, ratio
from tallyframe.functions.typed import strict_integer

__all__ = [
    "all_present",
    "any_in",
    "exact_in",
    "hour_key",
    "is_clock_hour_key",
    "made_flag",
    "rate_pct",
    "ratio",
    "strict_integer",
]
