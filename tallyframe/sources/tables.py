"""Typed tables stored as Parquet, one folder or file per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SHOT_LOGS = "shot_logs"
PLAYERS = "players"
PARKING_VIOLATIONS = "parking_violations"
VIOLATION_CSV_LINES = "violation_csv_lines"
TICKET_MESSAGES = "ticket_messages"

# Columns naming each stored row: its file and its position in that file.
ROW_FILE = "_row_file"
ROW_INDEX = "_row_index"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, tables_dir: str, name: str, row_identity: bool = False
) -> DataFrame:
    """Read table ``name`` from a folder that holds ``<name>.parquet`` tables.

    Parquet keeps filters and column selection at the scan, so the jobs below
    read only the columns and row groups they need. With ``row_identity`` two
    more columns name each stored row (file and position in it), which stay
    the same however the files are split into tasks.
    """
    df = spark.read.parquet(table_path(tables_dir, name))
    if row_identity:
        df = df.select(
            "*",
            F.col("_metadata.file_path").alias(ROW_FILE),
            F.col("_metadata.row_index").alias(ROW_INDEX),
        )
    return df


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a Parquet table at a new ``path`` and return it read back."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
