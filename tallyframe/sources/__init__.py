"""Readers and writers for the raw exports and the typed tables."""

from tallyframe.sources.csv import (
    read_csv_declared,
    read_csv_inferred,
    read_csv_text,
    read_text_lines,
)
from tallyframe.sources.schemas import (
    SHOT_LOG_COLUMNS,
    TICKET_COLUMNS,
    TICKET_FIELDS,
    shot_log_schema,
    ticket_schema,
)
from tallyframe.sources.tables import read_table, table_path, write_table

__all__ = [
    "SHOT_LOG_COLUMNS",
    "TICKET_COLUMNS",
    "TICKET_FIELDS",
    "read_csv_declared",
    "read_csv_inferred",
    "read_csv_text",
    "read_text_lines",
    "read_table",
    "shot_log_schema",
    "table_path",
    "ticket_schema",
    "write_table",
]
