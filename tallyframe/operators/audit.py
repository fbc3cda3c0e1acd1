"""Audits of raw CSV lines against a declared layout."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType

from tallyframe.functions.typed import is_invalid_cell
from tallyframe.session import durable
from tallyframe.sources.csv import field_count, parse_line
from tallyframe.sources.schemas import TICKET_FIELDS, data_type

#: Lines whose findings are kept together in one row.
LINES_PER_RUN = 8192


def number_findings(lines: DataFrame, findings: Column) -> DataFrame:
    """source_file, line_number and finding, for every finding of every line.

    ``lines`` is a raw text scan as ``read_text_lines`` gives it and
    ``findings`` an array column computed per line (empty when the line is
    clean). The files are read once: each run of up to ``LINES_PER_RUN`` lines of
    a split becomes one row with its line count, its first row id and its flagged
    lines, so a file in which every line is flagged still makes small rows. Those
    rows are materialised, as a line's split and row id must come from the same
    scan. Numbers come from the line counts of the file's earlier runs; only the
    counts, not the flagged lines, are brought together per file.
    """
    run = ["file_path", "block_start", "_run"]
    runs = durable(
        lines.select(
            "file_path",
            "source_file",
            "block_start",
            F.floor(F.col("row_id") / LINES_PER_RUN).alias("_run"),
            "row_id",
            findings.alias("_found"),
        )
        .groupBy("source_file", *run)
        .agg(
            F.min("row_id").alias("_first"),
            F.count(F.lit(1)).alias("_lines"),
            F.collect_list(F.when(F.size("_found") > 0, F.struct("row_id", "_found"))).alias("_flagged"),
        )
    )
    earlier = Window.partitionBy("file_path").orderBy("block_start", "_run").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = runs.select(
        *run, (F.coalesce(F.sum("_lines").over(earlier), F.lit(0)) - F.col("_first") + 1).alias("_offset")
    )
    flagged = (
        runs.where(F.size("_flagged") > 0)
        .select("source_file", *run, "_flagged")
        .join(offsets, run)
        .select("source_file", "_offset", F.explode("_flagged").alias("_f"))
    )
    return flagged.select(
        "source_file",
        (F.col("_offset") + F.col("_f.row_id")).alias("line_number"),
        F.explode("_f._found").alias("finding"),
    )


def parse_failures(lines: DataFrame, fields: Sequence[tuple[str, str, str]] = TICKET_FIELDS) -> DataFrame:
    """One row per problem found in the data lines of CSV files.

    ``lines`` is a raw text scan as ``read_text_lines`` gives it. Data lines
    are all lines but each file's first and the empty ones. Problems:
    ``bad_value`` for a non-empty integer cell that is not an optional sign and
    digits within range (field = header text, value = the cell as the CSV
    parser reads it), and ``short_line`` / ``long_line`` for a line with fewer
    or more fields than the layout. Lines are checked where they are read.
    """
    width = len(fields)
    parsed = lines.select(
        "*",
        parse_line("line", [col for _, col, _ in fields]).alias("_cells"),
        field_count("line").alias("_width"),
    )
    checks = []
    for header, col, type_name in fields:
        t = data_type(type_name)
        if not isinstance(t, (IntegerType, LongType)):
            continue
        cell = F.col("_cells")[col]
        checks.append(
            F.struct(
                F.lit("bad_value").alias("problem"),
                F.lit(header).alias("field"),
                cell.alias("value"),
                is_invalid_cell(cell, t).alias("bad"),
            )
        )
    size = F.col("_width")
    checks.append(
        F.struct(
            F.when(size < width, F.lit("short_line")).otherwise(F.lit("long_line")).alias("problem"),
            F.lit(None).cast(StringType()).alias("field"),
            F.lit(None).cast(StringType()).alias("value"),
            (size != width).alias("bad"),
        )
    )
    found = F.filter(F.array(*checks), lambda c: F.coalesce(c["bad"], F.lit(False)))
    # An empty line is no data line: it keeps an empty list of the same type.
    per_line = F.when(F.col("line") == F.lit(""), F.filter(found, lambda c: F.lit(False))).otherwise(found)
    numbered = number_findings(parsed, per_line)
    return numbered.where(F.col("line_number") > 1).select(
        "source_file",
        "line_number",
        F.col("finding.problem").alias("problem"),
        F.col("finding.field").alias("field"),
        F.col("finding.value").alias("value"),
    )
