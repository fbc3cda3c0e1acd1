"""Hour keys cut from clock times written as text, such as ``0915A``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyframe.functions.predicates import as_column


def hour_key(time: Column | str) -> Column:
    """The first two characters of a time followed by its last character.

    ``0915A`` gives ``09A``. The time is never parsed, trimmed or validated:
    ``0915`` gives ``095``, ``7`` gives ``77`` and an empty time an empty key.
    Characters are Unicode code points. A null time gives a null key.
    """
    t = as_column(time).cast("string")
    return F.concat(F.substring(t, 1, 2), F.substring(t, -1, 1))


def is_clock_hour_key(key: Column | str) -> Column:
    """True when a key is an hour from 00 to 12 followed by an upper-case A or P."""
    return as_column(key).rlike("^(0[0-9]|1[0-2])[AP]$")
