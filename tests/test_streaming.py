from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tallyframe import streaming
from tallyframe.plans import shots, tickets
from tallyframe.sources.schemas import TICKET_FIELDS
from tests.reference import rows_equal


def land(df, tables_dir: Path, name: str) -> None:
    """Append one wave of rows to the table folder, as new files."""
    df.repartition(2).write.mode("append").parquet(str(tables_dir / f"{name}.parquet"))


@pytest.fixture()
def ticket_waves(spark, data_dir):
    whole = tickets.tickets_table(spark, str(data_dir / "odd"))
    first = whole.where(F.col("summons_number") % 3 == 0)
    second = whole.where(F.col("summons_number") % 3 != 0)
    return whole, first, second


def run_in_waves(spark, tmp_path, first, second, name, job):
    land(first, tmp_path, name)
    partial = [tuple(r) for r in job(spark, str(tmp_path)).collect()]
    land(second, tmp_path, name)
    final = [tuple(r) for r in job(spark, str(tmp_path)).collect()]
    again = [tuple(r) for r in job(spark, str(tmp_path)).collect()]
    assert rows_equal(final, again)
    return partial, final


def test_hour_key_counts_resume_without_double_counting(spark, tmp_path, ticket_waves):
    whole, first, second = ticket_waves
    partial, final = run_in_waves(
        spark, tmp_path, first, second, "parking_violations", streaming.hour_key_counts_stream
    )
    assert rows_equal(partial, [tuple(r) for r in tickets.hour_key_counts(first).collect()])
    assert rows_equal(final, [tuple(r) for r in tickets.hour_key_counts(whole).collect()])


def test_running_top_hours_equal_batch_ranking(spark, tmp_path, ticket_waves):
    whole, first, second = ticket_waves
    _, final = run_in_waves(spark, tmp_path, first, second, "parking_violations", streaming.busiest_hours_stream)
    assert rows_equal(final, [tuple(r) for r in tickets.busiest_hours(whole).collect()], ordered=True)


def test_running_share_equals_batch_share(spark, tmp_path, ticket_waves):
    whole, first, second = ticket_waves
    _, final = run_in_waves(spark, tmp_path, first, second, "parking_violations", streaming.violation_share_stream)
    assert rows_equal(final, [tuple(r) for r in tickets.black_car_share(whole).collect()])


def test_running_player_jobs_equal_batch_jobs(spark, tmp_path, data_dir):
    whole = shots.shots_table(spark, str(data_dir / "odd"))
    first = whole.where(F.col("game_id") % 2 == 0)
    second = whole.where((F.col("game_id") % 2 != 0) | F.col("game_id").isNull())
    land(first, tmp_path, "shot_logs")
    streaming.player_hit_rate_stream(spark, str(tmp_path))
    streaming.player_profile_stream(spark, str(tmp_path))
    land(second, tmp_path, "shot_logs")
    rates = [tuple(r) for r in streaming.player_hit_rate_stream(spark, str(tmp_path)).collect()]
    profiles = [tuple(r) for r in streaming.player_profile_stream(spark, str(tmp_path)).collect()]
    assert rows_equal(rates, [tuple(r) for r in shots.hit_rates(whole).collect()])
    assert rows_equal(profiles, [tuple(r) for r in shots.player_profiles(whole).collect()])


def test_ingest_takes_each_landed_file_once(spark, tmp_path):
    header = ",".join(h for h, _, _ in TICKET_FIELDS)
    landing = tmp_path / "landing"
    landing.mkdir()

    def drop(name, summons):
        rows = [",".join([str(s), "PLATE"] + [""] * 41) for s in summons]
        (landing / name).write_text("\n".join([header, *rows]) + "\n")

    table, checkpoint = str(tmp_path / "table"), str(tmp_path / "checkpoint")
    drop("a.csv", [1, 2])
    drop("b.csv", [3])
    first = streaming.ingest_ticket_files(spark, str(landing), table, checkpoint, max_files_per_trigger=1)
    assert sorted(r.summons_number for r in first.collect()) == [1, 2, 3]
    drop("c.csv", [4, 4])
    second = streaming.ingest_ticket_files(spark, str(landing), table, checkpoint)
    assert sorted(r.summons_number for r in second.collect()) == [1, 2, 3, 4, 4]
    assert second.columns == [c for _, c, _ in TICKET_FIELDS]
    third = streaming.ingest_ticket_files(spark, str(landing), table, checkpoint)
    assert third.count() == 5


def test_many_small_batches_give_the_batch_result(spark, tmp_path, ticket_waves):
    from tallyframe.streaming.running import read_table_stream, run_complete, running_hour_key_counts

    whole, _, _ = ticket_waves
    whole.repartition(4).write.parquet(str(tmp_path / "parking_violations.parquet"))
    stream = read_table_stream(spark, str(tmp_path), "parking_violations", max_files_per_trigger=1)
    checkpoint = tmp_path / "state"
    result = run_complete(running_hour_key_counts(stream), str(tmp_path / "result"), str(checkpoint))
    assert rows_equal([tuple(r) for r in result.collect()], [tuple(r) for r in tickets.hour_key_counts(whole).collect()])
    batches = [p for p in (checkpoint / "offsets").iterdir() if p.name.isdigit()]
    assert len(batches) >= 4
