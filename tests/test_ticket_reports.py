"""Busiest streets, distinct plates and rounds, on made-up tickets and the tables."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tallyframe.plans import ticket_reports
from tests.reference import assert_matches_reference


@pytest.mark.parametrize("name, job", [
    ("busiest_streets", ticket_reports.top_streets), ("ticket_rounds", ticket_reports.officer_rounds)])
def test_tables_match_reference_sql(spark, data_dir, name, job):
    tables_dir = str(data_dir / "sf0.01")
    assert_matches_reference(job(spark, tables_dir), name, tables_dir)


def test_streets_count_each_code_once_per_ticket(spark):
    rows = [(1, 1, 2, " Main st"), (1, 0, None, "MAIN ST "), (1, 3, 3, "Elm"), (3, 1, 0, None), (2, 0, 0, "  "), (None, 2, 2, "Oak")]
    tickets = spark.createDataFrame(rows, "street_code1 int, street_code2 int, street_code3 int, street_name string")
    got = {tuple(r) for r in ticket_reports.busiest_streets(tickets, k=2).collect()}
    assert got == {(1, "MAIN ST", 4), (2, None, 3)}


def test_plate_estimates_are_close_and_merge(spark, data_dir):
    tickets = spark.read.parquet(str(data_dir / "sf0.01" / "parking_violations.parquet"))
    summaries = ticket_reports.monthly_plate_summaries(tickets)
    got = {(r.violation_county, r.period): r for r in ticket_reports.plates_by_period(summaries).collect()}
    dated = tickets.where("plate_id is not null and issue_date is not null")
    year = F.substring("issue_date", 7, 4)
    month = F.concat_ws("-", year, F.substring("issue_date", 1, 2))
    exact = dated.select("violation_county", "plate_id", F.explode(F.array(month, year)).alias("period")).groupBy(
        "violation_county", "period").agg(F.count("*").alias("tickets"), F.count_distinct("plate_id").alias("plates")).collect()
    assert {(r.violation_county, r.period) for r in exact} == set(got)
    for r in exact:
        found = got[r.violation_county, r.period]
        assert found.tickets == r.tickets and abs(found.plates - r.plates) <= 0.05 * r.plates


def test_plates_of_odd_dates_are_left_out(spark):
    rows = [("K", "a", "02/30/2022"), ("K", "a", "2/3/2022"), ("K", "a", "02/03/2022"), (None, "b", "12/31/2021"),
            (None, None, "12/31/2021"), ("K", "a", None), ("K", "A", "03/03/2022"), ("K", "a", "03/03/2022 ")]
    tickets = spark.createDataFrame(rows, "violation_county string, plate_id string, issue_date string")
    got = ticket_reports.plates_by_period(ticket_reports.monthly_plate_summaries(tickets)).collect()
    assert {tuple(r) for r in got} == {("K", "2022-02", 1, 1.0), ("K", "2022-03", 1, 1.0), ("K", "2022", 2, 2.0),
                                       (None, "2021-12", 1, 1.0), (None, "2021", 1, 1.0)}


def test_rounds_end_with_a_full_pause_and_cross_midnight(spark):
    def at(day, clock):
        return datetime.fromisoformat(f"2025-03-0{day}T{clock}")

    rows = [(1, at(1, "23:40:00"), 10), (1, at(2, "00:09:59"), 11), (1, at(2, "00:39:59"), 12), (1, at(2, "00:39:59"), 12),
            (1, at(2, "01:00:00"), 12), (2, at(1, "23:40:00"), 10), (None, at(1, "23:41:00"), 10), (1, None, 10), (1, at(1, "23:50:00"), None)]
    messages = spark.createDataFrame(rows, "officer_id bigint, written_at timestamp_ntz, summons_number bigint")
    got = sorted(tuple(r) for r in ticket_reports.ticket_rounds(messages).collect())
    assert got == [(1, at(1, "23:40:00"), at(2, "00:09:59"), 2), (1, at(2, "00:39:59"), at(2, "01:00:00"), 1),
                   (2, at(1, "23:40:00"), at(1, "23:40:00"), 1)]
    longer = ticket_reports.ticket_rounds(messages, pause_minutes=31).where("officer_id = 1").collect()
    assert [tuple(r)[1:] for r in longer] == [(at(1, "23:40:00"), at(2, "01:00:00"), 3)]
