"""Command line for the three standard jobs.

    python -m tallyframe busiest-hours PATH [--input csv|table] [--k 25] [--output DIR]
    python -m tallyframe violation-share PATH [--input csv|table] [--output DIR]
    python -m tallyframe player-clusters PATH [--input csv|table] [--players ID,ID,...] [--output DIR]
    python -m tallyframe ingest LANDING TABLE --checkpoint DIR

PATH is a folder of CSV exports (``--input csv``, the default) or a typed
Parquet table (``--input table``). Results are printed, or written as Parquet
under ``--output`` (one folder per result). ``ingest`` appends the ticket CSV
files that landed in LANDING since its last run to the Parquet table TABLE,
each file exactly once; run it on a schedule. The same module runs under
``spark-submit``, which supplies the cluster's session.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.defaults import CHOSEN_PLAYERS, TOP_HOURS
from tallyframe.plans import csv_jobs, shots, tickets
from tallyframe.streaming import ingest_ticket_files


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyframe", description="Parking-ticket and shot-log jobs on Spark.")
    jobs = parser.add_subparsers(dest="job", required=True)
    for name, text in (
        ("busiest-hours", "the hour keys with the most tickets"),
        ("violation-share", "share of complete tickets with a black car on a listed street"),
        ("player-clusters", "player profile clusters with chosen players' hit rates"),
    ):
        job = jobs.add_parser(name, help=text)
        job.add_argument("path", help="folder of CSV exports, or a Parquet table")
        job.add_argument("--input", choices=("csv", "table"), default="csv")
        job.add_argument("--output", help="folder to write results to as Parquet; printed if absent")
        if name == "busiest-hours":
            job.add_argument("--k", type=int, default=TOP_HOURS)
        if name == "player-clusters":
            job.add_argument("--players", default=",".join(CHOSEN_PLAYERS), help="comma-separated ids")
    ingest = jobs.add_parser("ingest", help="append newly landed ticket CSV files to a table")
    ingest.add_argument("landing", help="folder where ticket CSV files land")
    ingest.add_argument("table", help="Parquet table the rows are appended to")
    ingest.add_argument("--checkpoint", required=True, help="folder that records which files were taken")
    return parser


def _results(spark: SparkSession, args: argparse.Namespace) -> dict[str, DataFrame]:
    if args.job == "ingest":
        table = ingest_ticket_files(spark, args.landing, args.table, args.checkpoint)
        return {"ingested_rows": table.agg(F.count(F.lit(1)).alias("rows"))}
    from_csv = args.input == "csv"
    if args.job == "busiest-hours":
        if from_csv:
            return {"busiest_hours": csv_jobs.busiest_hours_inferred(spark, args.path, args.k)}
        return {"busiest_hours": tickets.busiest_hours(spark.read.parquet(args.path), args.k)}
    if args.job == "violation-share":
        if from_csv:
            return {"violation_share": csv_jobs.black_car_share(spark, args.path)}
        return {"violation_share": tickets.black_car_share(spark.read.parquet(args.path))}
    players = [p for p in args.players.split(",") if p.strip()]
    shot_log = csv_jobs.read_shots(spark, args.path) if from_csv else spark.read.parquet(args.path)
    clusters = shots.fit_player_clusters(shot_log)
    return {
        "chosen_profiles": shots.chosen_assignments(clusters, players),
        "hit_rates": shots.cluster_report(clusters, players),
        "centers": clusters.centers(),
    }


def main(argv: Sequence[str] | None = None) -> dict[str, DataFrame]:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"tallyframe-{args.job}").getOrCreate()
    results = _results(spark, args)
    output = getattr(args, "output", None)
    for name, df in results.items():
        if output:
            df.write.mode("errorifexists").parquet(f"{output.rstrip('/')}/{name}")
        else:
            print(name)
            df.show(truncate=False)
    return results
