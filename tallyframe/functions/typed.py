"""Strict conversion of raw text cells to declared types."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegerType, LongType, StringType

from tallyframe.functions.predicates import as_column

# An integer cell is an optional sign followed by ASCII digits, nothing else.
INTEGER_TEXT = "^[+-]?[0-9]+$"


def strict_integer(cell: Column | str, data_type: DataType) -> Column:
    """The cell as an integer of ``data_type``, or null when it is not one.

    Unlike a plain cast, surrounding spaces, decimals and non-ASCII digits are
    rejected; values out of the type's range are null as well.
    """
    c = as_column(cell)
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast(data_type)).otherwise(F.lit(None).cast(data_type))


def is_invalid_cell(cell: Column | str, data_type: DataType) -> Column:
    """True when a cell holds text that does not convert to ``data_type``.

    Empty and null cells are valid, since they stand for a missing value.
    """
    c = as_column(cell)
    present = c.isNotNull() & (c != F.lit(""))
    if isinstance(data_type, (IntegerType, LongType)):
        return present & strict_integer(c, data_type).isNull()
    return F.lit(False)


def convert_cell(cell: Column | str, data_type: DataType) -> Column:
    """A raw text cell converted to its declared type; text stays as it is."""
    if isinstance(data_type, StringType):
        return as_column(cell)
    if isinstance(data_type, (IntegerType, LongType)):
        return strict_integer(cell, data_type)
    return as_column(cell).try_cast(data_type)
