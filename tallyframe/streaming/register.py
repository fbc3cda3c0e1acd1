"""A register of valid tickets, kept current from the stream of officers' messages.

The register is a log of changes: each micro-batch writes the latest message per ticket
that it holds, and reading the register keeps the latest of each ticket. So messages may
arrive in any order, late or twice, and no state has to be held between batches. A ticket
has few messages, so the log stays about as large as the register itself.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.session import read_committed, stable_dir
from tallyframe.sources.tables import TICKET_MESSAGES, table_path
from tallyframe.streaming.running import STATE_FORMAT, read_table_stream

TICKET = "summons_number"
REGISTER_COLUMNS = (
    TICKET, "version", "officer_id", "written_at", "received_at", "plate_id", "violation_code", "street_code",
    "vehicle_color",
)
ACTIONS = ("issue", "correct", "void")


def latest_messages(messages: DataFrame) -> DataFrame:
    """Per ticket, its message of the highest version; ties by later arrival, then message id."""
    order = ["version", "received_at", "message_id"]
    rest = [c for c in messages.columns if c not in (TICKET, *order)]
    latest = messages.groupBy(TICKET).agg(F.max(F.struct(*order, *rest)).alias("_m"))
    return latest.select(TICKET, "_m.*").select(*messages.columns)


def valid_tickets(changes: DataFrame) -> DataFrame:
    """The register that a log of changes describes: the latest message of each ticket not voided."""
    return latest_messages(changes).where(F.lower("action") != "void").select(*REGISTER_COLUMNS)


def keep_register(messages: DataFrame, changes: str, unusable: str, checkpoint: str) -> DataFrame:
    """Take all new messages of a stream into the register, and return the register.

    A message is usable if it names a ticket, a version of at least 1 and one of
    ``ACTIONS`` in any case. All others go to the table at ``unusable``. Progress is saved
    at ``checkpoint``; every batch writes folders of its own, which a repeated batch
    replaces, so a stopped job resumes with no message lost or taken twice.
    """
    spark = messages.sparkSession
    usable = F.coalesce(
        F.col(TICKET).isNotNull() & (F.col("version") >= 1) & F.lower("action").isin(*ACTIONS), F.lit(False)
    )

    def take(batch: DataFrame, batch_id: int) -> None:
        latest_messages(batch.where(usable)).write.mode("overwrite").parquet(f"{changes}/batch={batch_id}")
        batch.where(~usable).write.mode("overwrite").parquet(f"{unusable}/batch={batch_id}")

    query = (
        messages.writeStream.foreachBatch(take)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    log = read_committed(spark, changes, checkpoint, messages.schema)
    return valid_tickets(spark.createDataFrame([], messages.schema) if log is None else log)


def unusable_messages(spark: SparkSession, unusable: str) -> DataFrame | None:
    """The messages set aside so far, or None if no batch has run yet."""
    try:
        return spark.read.parquet(unusable).drop("batch")
    except AnalysisException:
        return None


def ticket_register_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The register of valid tickets after all messages in the table, read as a stream."""
    messages = read_table_stream(spark, tables_dir, TICKET_MESSAGES)
    source = table_path(tables_dir, TICKET_MESSAGES)
    base = stable_dir(spark, "ticket-register", source, str(STATE_FORMAT), messages.schema.json())
    return keep_register(messages, f"{base}/changes", f"{base}/unusable", f"{base}/checkpoint")
