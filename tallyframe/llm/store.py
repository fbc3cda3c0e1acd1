"""Intermediate tables that later steps read several times."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from tallyframe.session import checkpoint_dir, new_dir
from tallyframe.sources.tables import write_table


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet in the session's shared folder and read back.

    Later steps read only the columns they need, know the table's size, and a lost
    executor costs a re-read. Without a shared folder the rows stay with the
    session's executors instead and are computed again if lost.
    """
    if checkpoint_dir(df.sparkSession):
        return write_table(df, new_dir(df.sparkSession, name))
    return df.persist(StorageLevel.MEMORY_AND_DISK)
