"""Streams take late files and never hide a lost result; readers keep times as text."""

from __future__ import annotations

import os
import shutil
import time

import pytest

from tallyframe import streaming
from tallyframe.plans import csv_jobs, shots
from tallyframe.sources.schemas import TICKET_FIELDS
from tallyframe.streaming.running import read_table_stream, run_complete, running_hour_key_counts

HEADER = ",".join(name for name, _, _ in TICKET_FIELDS)
TIME = [column for _, column, _ in TICKET_FIELDS].index("violation_time")


def write_tickets(path, times):
    """Made-up ticket lines that hold a summons number and a time only."""
    lines = [",".join([str(i), *[""] * (TIME - 1), t, *[""] * (len(TICKET_FIELDS) - TIME - 1)]) for i, t in enumerate(times, 1)]
    path.write_text("\n".join([HEADER, *lines]) + "\n")


def date_back(path, days):
    then = time.time() - days * 86400
    os.utime(path, (then, then))


def test_ingest_takes_a_file_dated_a_month_back(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    places = [str(tmp_path / "table"), str(tmp_path / "checkpoint")]
    write_tickets(landing / "new.csv", ["0915A"])
    assert streaming.ingest_ticket_files(spark, str(landing), *places).count() == 1
    write_tickets(landing / "late.csv", ["0915A", "1015A"])
    date_back(landing / "late.csv", 30)
    for _ in range(2):
        assert streaming.ingest_ticket_files(spark, str(landing), *places).count() == 3
    shutil.rmtree(places[0])
    with pytest.raises(RuntimeError, match="missing"):
        streaming.ingest_ticket_files(spark, str(landing), *places)


def test_table_stream_takes_late_files_and_reports_a_lost_result(spark, tmp_path):
    table = tmp_path / "parking_violations.parquet"
    places = [str(tmp_path / "result"), str(tmp_path / "checkpoint")]

    def total():
        stream = running_hour_key_counts(read_table_stream(spark, str(tmp_path), "parking_violations"))
        return sum(r.n for r in run_complete(stream, *places).collect())

    rows = spark.createDataFrame([("0915A",)] * 10, "violation_time string").coalesce(1)
    rows.write.parquet(str(table))
    assert total() == 10
    before = set(table.glob("part-*"))
    rows.limit(5).coalesce(1).write.mode("append").parquet(str(table))
    for late in set(table.glob("part-*")) - before:
        date_back(late, 30)
    assert total() == 15 == total()
    shutil.rmtree(places[0])
    with pytest.raises(RuntimeError, match="missing"):
        total()


def test_times_of_digits_keep_their_leading_zero(spark, tmp_path):
    write_tickets(tmp_path / "a.csv", ["0915", "0915", "1405"])
    want = [("095", 2), ("145", 1)]
    assert [tuple(r) for r in csv_jobs.busiest_hours_inferred(spark, str(tmp_path)).collect()] == want
    assert [tuple(r) for r in csv_jobs.busiest_hours_declared(spark, str(tmp_path)).collect()] == want


def test_ids_missing_from_the_roster_are_reported_without_a_name(spark):
    log = spark.createDataFrame([(1, "ann"), (2, None), (3, "bob"), (3, "Bob")], "player_id bigint, player_name string")
    roster = spark.createDataFrame([(1, "ann"), (3, "bob")], "player_id bigint, player_name string")
    found = {tuple(r) for r in shots.roster_name_mismatches(log, roster).collect()}
    assert found == {(2, None, None, 1), (3, "Bob", "bob", 1)}
