"""Running results over tables read as streams, with exactly-once progress.

A table is read as a file stream: every file that lands in its folder is taken
once, in micro-batches of any size. Running aggregates keep their state in
Spark's state store under a checkpoint folder, so a stopped job resumes from
its saved progress with no row lost or counted twice. Each micro-batch
overwrites the result table with the complete current result; the write is
part of the batch, so a batch that failed midway is written again on restart.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.defaults import BLACK_SPELLINGS, LISTED_STREETS, TOP_HOURS
from tallyframe.functions import hour_key
from tallyframe.operators import success_counts, top_counts, with_rate
from tallyframe.plans import shots as shot_jobs
from tallyframe.plans import tickets as ticket_jobs
from tallyframe.session import ANY_FILE_AGE, read_committed, stable_dir
from tallyframe.sources.tables import PARKING_VIOLATIONS, SHOT_LOGS, table_path


def _is_single_file(spark: SparkSession, path: str) -> bool:
    """True when the table at ``path`` is one file rather than a folder of files."""
    files = spark.read.parquet(path).inputFiles()
    name = path.rstrip("/").rsplit("/", 1)[-1]
    return len(files) == 1 and files[0].rstrip("/").endswith("/" + name)


# Raised only when saved state can no longer be read by this code.
STATE_FORMAT = 1

# Files per micro-batch: a backlog of many files is taken in bounded batches,
# so progress is saved steadily and a failed batch repeats little work.
FILES_PER_BATCH = 1000


def read_table_stream(
    spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = FILES_PER_BATCH
) -> DataFrame:
    """Read table ``name`` of ``tables_dir`` as a stream of its Parquet files.

    A table stored as a folder streams the files that land in it; a table
    stored as one file streams that file. The schema comes from the table.
    """
    path = table_path(tables_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("maxFileAge", ANY_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if not _is_single_file(spark, path):
        return reader.parquet(path)
    folder, name = path.rstrip("/").rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(folder)


def run_complete(
    aggregate: DataFrame,
    output: str,
    checkpoint: str,
    finish: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Run a streaming aggregate over all available input and return its result table.

    ``finish`` turns the complete aggregate of a micro-batch into the published
    result (a ranking, a ratio). The query processes what is available and
    stops; run it again and it resumes from ``checkpoint``.
    """
    spark = aggregate.sparkSession

    def publish(batch: DataFrame, batch_id: int) -> None:
        result = finish(batch) if finish else batch
        result.write.mode("overwrite").parquet(output)

    query = (
        aggregate.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    empty = spark.createDataFrame([], aggregate.schema)
    nothing = finish(empty) if finish else empty
    found = read_committed(spark, output, checkpoint, nothing.schema)
    return nothing if found is None else found


def stream_locations(spark: SparkSession, job: str, source: str, aggregate: DataFrame) -> tuple[str, str]:
    """Result and checkpoint folders of a streaming job over ``source``, stable across runs.

    The folders also depend on the state's format and the aggregate's schema,
    so a changed job starts fresh instead of resuming state it cannot read.
    """
    base = stable_dir(spark, job, source, str(STATE_FORMAT), aggregate.schema.json())
    return f"{base}/result", f"{base}/checkpoint"


# ---------------------------------------------------------------- tickets


def running_hour_key_counts(tickets: DataFrame) -> DataFrame:
    """Streaming count per hour key of rows with a time."""
    return (
        tickets.select("violation_time")
        .where(F.col("violation_time").isNotNull())
        .groupBy(hour_key("violation_time").alias("hour_key"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


def running_share(
    tickets: DataFrame,
    colors=BLACK_SPELLINGS,
    streets=LISTED_STREETS,
) -> DataFrame:
    """Streaming matched and total counts of complete rows; the share is derived per batch."""
    complete = tickets.select(*ticket_jobs.SHARE_COLUMNS).where(ticket_jobs.is_complete())
    return complete.agg(
        F.count_if(ticket_jobs.is_match(colors, streets)).alias("matched"),
        F.count(F.lit(1)).alias("total"),
    )


def _with_share(batch: DataFrame) -> DataFrame:
    return batch.select(
        "matched", "total", F.try_divide(F.col("matched").cast("double"), F.col("total")).alias("share")
    )


def hour_key_counts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running ticket count per hour key over the ticket table read as a stream."""
    source = table_path(tables_dir, PARKING_VIOLATIONS)
    aggregate = running_hour_key_counts(read_table_stream(spark, tables_dir, PARKING_VIOLATIONS))
    output, checkpoint = stream_locations(spark, "hour-key-counts", source, aggregate)
    return run_complete(aggregate, output, checkpoint)


def busiest_hours_stream(spark: SparkSession, tables_dir: str, k: int = TOP_HOURS) -> DataFrame:
    """Running top-k hour keys; the ranking is refreshed after every micro-batch."""
    source = table_path(tables_dir, PARKING_VIOLATIONS)
    aggregate = running_hour_key_counts(read_table_stream(spark, tables_dir, PARKING_VIOLATIONS))
    output, checkpoint = stream_locations(spark, f"busiest-hours-{k}", source, aggregate)
    ranked = run_complete(aggregate, output, checkpoint, lambda b: top_counts(b, k, "hour_key"))
    return top_counts(ranked, k, "hour_key")


def violation_share_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running share of complete tickets with a black spelling on a listed street."""
    source = table_path(tables_dir, PARKING_VIOLATIONS)
    aggregate = running_share(read_table_stream(spark, tables_dir, PARKING_VIOLATIONS))
    output, checkpoint = stream_locations(spark, "violation-share", source, aggregate)
    return run_complete(aggregate, output, checkpoint, _with_share)


# ---------------------------------------------------------------- shots


def running_hit_counts(shots: DataFrame) -> DataFrame:
    """Streaming successes and attempts per (player_id, player_name), non-null ids."""
    rows = shots.select(shot_jobs.PLAYER, shot_jobs.NAME, shot_jobs.RESULT).where(
        F.col(shot_jobs.PLAYER).isNotNull()
    )
    return success_counts(rows, [shot_jobs.PLAYER, shot_jobs.NAME], shot_jobs.RESULT)


def running_profiles(shots: DataFrame) -> DataFrame:
    """Streaming n_shots and mean measures per player_id (null ids form one row).

    Means are kept as running sums and counts, which the state store merges
    exactly across batches.
    """
    return shot_jobs.player_profiles(shots)


def player_hit_rate_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running successes, attempts and rate_pct per player id and name spelling."""
    source = table_path(tables_dir, SHOT_LOGS)
    aggregate = running_hit_counts(read_table_stream(spark, tables_dir, SHOT_LOGS))
    output, checkpoint = stream_locations(spark, "player-hit-rates", source, aggregate)
    return run_complete(aggregate, output, checkpoint, with_rate)


def player_profile_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running shot count and mean measures per player."""
    source = table_path(tables_dir, SHOT_LOGS)
    aggregate = running_profiles(read_table_stream(spark, tables_dir, SHOT_LOGS))
    output, checkpoint = stream_locations(spark, "player-profiles", source, aggregate)
    return run_complete(aggregate, output, checkpoint)
