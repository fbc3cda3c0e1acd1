"""Ingest CSV files as they land in a folder into a typed Parquet table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyframe.session import ANY_FILE_AGE, read_committed
from tallyframe.sources.csv import CSV_OPTIONS, clean_path, typed_columns
from tallyframe.sources.schemas import TICKET_FIELDS, ticket_schema, ticket_text_schema


def ingest_ticket_files(
    spark: SparkSession,
    landing: str,
    table: str,
    checkpoint: str,
    max_files_per_trigger: int | None = 1000,
) -> DataFrame:
    """Append the rows of every new ticket file under ``landing`` to the table at ``table``.

    Files are read with the declared 43-field layout, fields bound by position
    and bad integer cells null, exactly as the batch reader does. The file sink
    and the checkpoint record which files were taken, so each file's rows are
    written once, also across restarts, whatever the files' own times are. The job takes the files present when it
    starts, at most ``max_files_per_trigger`` per micro-batch, and stops; run it
    again to take files that landed since. Returns the table as committed so far.
    """
    read_committed(spark, table, checkpoint, ticket_schema())  # the sink would start a lost table anew
    reader = spark.readStream.options(**CSV_OPTIONS).schema(ticket_text_schema())
    reader = reader.option("maxFileAge", ANY_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    typed = reader.csv(clean_path(landing)).select(*typed_columns(TICKET_FIELDS))
    query = (
        typed.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("path", table)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    taken = read_committed(spark, table, checkpoint, ticket_schema())
    return spark.createDataFrame([], ticket_schema()) if taken is None else taken
