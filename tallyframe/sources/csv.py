"""CSV readers for the raw exports.

Three ways to read a folder of CSV files, each with a header line per file:

* ``read_csv_inferred``: names from the header, types inferred from the data.
* ``read_csv_declared``: a declared layout bound by position. Every cell is read
  as text and then converted strictly, so a cell that is not a valid value of
  its type becomes null instead of failing the job.
* ``read_text_lines``: the raw lines with the file split that read them, for
  audits of the files themselves.

Quoting follows RFC 4180: a cell with a comma or a quote is enclosed in double
quotes and a doubled quote inside stands for one quote. Empty cells are null.
Files and folders starting with ``_`` or ``.`` are skipped, as Spark does.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tallyframe.functions.typed import convert_cell
from tallyframe.sources.schemas import TICKET_FIELDS, data_type

CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "mode": "PERMISSIVE"}

# Inference treats only full date-times as timestamps; without a declared
# pattern Spark also reads clock readings such as 11:57 as today's timestamp.
INFER_OPTIONS = {
    "inferSchema": "true",
    "timestampFormat": "yyyy-MM-dd[ ]['T']HH:mm:ss[.SSS][XXX]",
    "timestampNTZFormat": "yyyy-MM-dd[ ]['T']HH:mm:ss[.SSS]",
}

# Read-ahead buffer, in characters, of the parser used on single lines.
LINE_BUFFER_CHARS = 16384

# A quoted cell: only a quote at the start of a cell opens one, and a doubled quote
# stays inside. The possessive repetition needs no deep recursion on long cells.
QUOTED_CELL = r'(^|,)"(?:[^"]++|"")*+"'


def clean_path(path: str) -> str:
    """Paths may arrive with surrounding white space, which is not part of them."""
    return path.strip()


def read_csv_inferred(
    spark: SparkSession, path: str, sampling_ratio: float = 1.0, text_fields: Sequence[int] = ()
) -> DataFrame:
    """Read CSV files with a header line and column types inferred from the data.

    Whole numbers become int or bigint, decimals double, full date-times
    timestamps and everything else text; times of day such as ``11:57`` stay
    text. Inference is an extra pass over the input; ``sampling_ratio`` below 1
    makes it read only that share of the rows on very large inputs. The fields at
    the positions ``text_fields`` stay text whatever they hold, so that digits
    keep their leading zeros.
    """
    reader = spark.read.options(**CSV_OPTIONS).options(**INFER_OPTIONS)
    found = reader.option("samplingRatio", str(sampling_ratio)).csv(clean_path(path))
    if not text_fields:
        return found
    schema = StructType([
        StructField(f.name, StringType() if i in text_fields else f.dataType, True) for i, f in enumerate(found.schema)
    ])
    return reader.schema(schema).csv(clean_path(path))


def read_csv_text(spark: SparkSession, path: str, names: Sequence[str]) -> DataFrame:
    """Read CSV files as text cells bound by position to ``names``.

    Blank lines (only spaces, tabs or control characters) are no rows. The first
    other line of each file is a header and is skipped; its texts never name columns. Missing trailing cells are null and extra ones are dropped.
    """
    schema = StructType([StructField(n, StringType(), True) for n in names])
    return spark.read.options(**CSV_OPTIONS).schema(schema).csv(clean_path(path))


def typed_columns(fields: Sequence[tuple[str, str, str]] = TICKET_FIELDS) -> list[Column]:
    """Text cells named as in a typed table, converted to their declared types."""
    return [convert_cell(F.col(col), data_type(t)).alias(col) for _, col, t in fields]


def read_csv_declared(
    spark: SparkSession,
    path: str,
    fields: Sequence[tuple[str, str, str]] = TICKET_FIELDS,
    with_source_file: bool = False,
) -> DataFrame:
    """Read CSV files with a declared layout of (header, column, type) fields.

    Fields bind by position. Integer cells must be an optional sign and digits
    within range, otherwise they are null; text cells are kept as they are.
    With ``with_source_file`` a ``source_file`` column holds each row's file name.
    """
    raw = read_csv_text(spark, path, [col for _, col, _ in fields])
    extra = [F.col("_metadata.file_name").alias("source_file")] if with_source_file else []
    return raw.select(*typed_columns(fields), *extra)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the files under ``path``, with where it was read.

    Columns: file_path, source_file (the file name), block_start (byte offset
    of the file split that read the line), row_id (consecutive within a split,
    in file order) and line. ``operators.audit.number_findings`` turns split
    and row id into 1-based line numbers.
    """
    return spark.read.text(clean_path(path)).select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_name").alias("source_file"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("row_id"),
        F.col("value").alias("line"),
    )


def field_count(line: Column | str) -> Column:
    """Number of fields of a CSV line: the commas outside quoted cells, plus one.

    Quotes within a cell that does not start with one are ordinary text.
    """
    c = F.col(line) if isinstance(line, str) else line
    return F.size(F.split(F.regexp_replace(c, QUOTED_CELL, "$1"), ",", -1))


def parse_line(line: Column | str, names: Sequence[str]) -> Column:
    """The cells of a CSV line as a struct of text fields ``names``, bound by position.

    Uses the same parser and options as the file readers: quotes removed, a
    doubled quote read as one, empty cells null, extra cells dropped. The
    parse is costly: compute it once per line in its own projection and read
    the cells from that column.
    """
    c = F.col(line) if isinstance(line, str) else line
    ddl = ", ".join(f"`{n}` STRING" for n in names)
    options = {k: v for k, v in CSV_OPTIONS.items() if k != "header"}
    # One line at a time needs no large read-ahead buffer; longer lines are read in chunks.
    options["inputBufferSize"] = str(LINE_BUFFER_CHARS)
    return F.from_csv(c, ddl, options)
