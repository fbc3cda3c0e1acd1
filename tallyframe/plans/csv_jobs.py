"""Jobs that read the raw CSV exports directly.

Each takes ``(spark, folder)``: every CSV file under ``folder`` (a path that
may carry surrounding white space) is read as part of one table. Ticket files
use the declared 43-field layout unless the job says otherwise; shot-log files
are read with a header and inferred types.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.defaults import (
    BLACK_SPELLINGS,
    CHOSEN_PLAYERS,
    CLUSTER_COUNT,
    CLUSTER_SEED,
    LISTED_STREETS,
    TOP_HOURS,
)
from tallyframe.operators import parse_failures
from tallyframe.plans import shots as shot_jobs
from tallyframe.plans import tickets as ticket_jobs
from tallyframe.sources.csv import read_csv_declared, read_csv_inferred, read_text_lines
from tallyframe.sources.schemas import TICKET_COLUMNS, TICKET_FIELDS
from tallyframe.sources.tables import write_table

# ---------------------------------------------------------------- tickets


def read_tickets(spark: SparkSession, folder: str) -> DataFrame:
    """Ticket files read with the declared layout, as a typed ticket table."""
    return read_csv_declared(spark, folder)


def rows_per_file(spark: SparkSession, folder: str) -> DataFrame:
    """source_file and n_rows = data rows read from it (header and empty lines excluded)."""
    return (
        read_csv_declared(spark, folder, with_source_file=True)
        .groupBy("source_file")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def tickets_to_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Load ticket files into a new Parquet table at ``table`` and return it read back.

    Later ticket jobs read the typed table instead of parsing the text again.
    """
    return write_table(read_tickets(spark, folder).select(*TICKET_COLUMNS), table)


def ticket_parse_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Bad integer cells and lines with the wrong field count, one row per problem."""
    return parse_failures(read_text_lines(spark, folder), TICKET_FIELDS)


def black_car_share(
    spark: SparkSession,
    folder: str,
    colors: Sequence[str] = BLACK_SPELLINGS,
    streets: Sequence[int] = LISTED_STREETS,
) -> DataFrame:
    """matched, total and share of complete rows, read with the declared layout."""
    return ticket_jobs.black_car_share(read_tickets(spark, folder), colors, streets)


def busiest_hours_declared(spark: SparkSession, folder: str, k: int = TOP_HOURS) -> DataFrame:
    """The k busiest hour keys; the declared layout keeps the time as text."""
    return ticket_jobs.busiest_hours(read_tickets(spark, folder), k)


def read_tickets_inferred(spark: SparkSession, folder: str) -> DataFrame:
    """Ticket files read with a header and types inferred from the data."""
    return read_csv_inferred(spark, folder)


def busiest_hours_inferred(spark: SparkSession, folder: str, k: int = TOP_HOURS) -> DataFrame:
    """The k busiest hour keys from files read with inferred types.

    The time is taken by position (field 20), whatever the header calls it,
    and read as text even if every time is a number, such as ``0915``.
    """
    field = [c for _, c, _ in TICKET_FIELDS].index("violation_time")
    raw = read_csv_inferred(spark, folder, text_fields=[field])
    timed = raw.select(F.col(f"`{raw.columns[field]}`").alias("violation_time"))
    return ticket_jobs.busiest_hours(timed, k)


# ---------------------------------------------------------------- shots


def read_shots(spark: SparkSession, folder: str) -> DataFrame:
    """Shot-log files read with a header and inferred types."""
    return read_csv_inferred(spark, folder)


def shots_to_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Load shot-log files into a new Parquet table at ``table``, columns in file order."""
    return write_table(read_shots(spark, folder), table)


def shots_per_player(spark: SparkSession, folder: str) -> DataFrame:
    """player_id and n_shots over every file of the folder (null ids form one row)."""
    return read_shots(spark, folder).groupBy("player_id").agg(F.count(F.lit(1)).alias("n_shots"))


@dataclass(frozen=True)
class PlayerClusterRun:
    """The three results of clustering players from shot-log files, from one fit.

    ``report``: chosen players' successes, attempts, rate_pct and cluster per
    name spelling; ``chosen``: their mean profiles with their cluster;
    ``centers``: every cluster's centre, members and within-cluster sum of squares.
    """

    report: DataFrame
    chosen: DataFrame
    centers: DataFrame


def player_clusters(
    spark: SparkSession,
    folder: str,
    players: Sequence[str] = CHOSEN_PLAYERS,
    k: int = CLUSTER_COUNT,
    seed: int = CLUSTER_SEED,
) -> PlayerClusterRun:
    """Fit k clusters on all complete player profiles of the shot-log files.

    The files are read once with inferred types; the fit uses every player,
    and only then are the chosen players picked out.
    """
    clusters = shot_jobs.fit_player_clusters(read_shots(spark, folder), k=k, seed=seed)
    return PlayerClusterRun(
        report=shot_jobs.cluster_report(clusters, players),
        chosen=shot_jobs.chosen_assignments(clusters, players),
        centers=clusters.centers(),
    )


def player_cluster_report(
    spark: SparkSession, folder: str, players: Sequence[str] = CHOSEN_PLAYERS
) -> DataFrame:
    """Chosen players' successes, attempts, rate_pct and cluster, from shot-log files."""
    return player_clusters(spark, folder, players).report
