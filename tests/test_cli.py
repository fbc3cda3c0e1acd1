import pytest

from tallyframe.cli import main


@pytest.fixture()
def ticket_table(data_dir):
    return str(data_dir / "sf0.001" / "parking_violations.parquet")


def test_busiest_hours_from_a_table_are_written(spark, ticket_table, tmp_path):
    main(["busiest-hours", ticket_table, "--input", "table", "--k", "5", "--output", str(tmp_path)])
    rows = spark.read.parquet(str(tmp_path / "busiest_hours")).collect()
    assert len(rows) == 5


def test_violation_share_from_csv_files(spark, tmp_path):
    from tallyframe.sources.schemas import TICKET_FIELDS

    header = ",".join(h for h, _, _ in TICKET_FIELDS)
    cells = ["1"] + [""] * 42
    cells[9], cells[10], cells[11], cells[33] = "34510", "0", "0", "BK"
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "t.csv").write_text(header + "\n" + ",".join(cells) + "\n")
    results = main(["violation-share", str(tmp_path / "in")])
    row = results["violation_share"].first()
    assert (row.matched, row.total, row.share) == (1, 1, 1.0)


def test_player_clusters_report_three_results(spark, data_dir, tmp_path, capsys):
    shot_table = str(data_dir / "sf0.01" / "shot_logs.parquet")
    some = spark.read.parquet(shot_table).where("player_id IS NOT NULL").select("player_id").first().player_id
    results = main(["player-clusters", shot_table, "--input", "table", "--players", str(some)])
    assert set(results) == {"chosen_profiles", "hit_rates", "centers"}
    assert results["centers"].count() == 4
    assert results["chosen_profiles"].count() == 1
    assert "hit_rates" in capsys.readouterr().out


def test_ingest_appends_each_landed_file_once(spark, tmp_path):
    from tallyframe.sources.schemas import TICKET_FIELDS

    header = ",".join(h for h, _, _ in TICKET_FIELDS)
    landing = tmp_path / "landing"
    landing.mkdir()
    (landing / "a.csv").write_text(header + "\n" + ",".join(["1"] + [""] * 42) + "\n")
    args = ["ingest", str(landing), str(tmp_path / "table"), "--checkpoint", str(tmp_path / "cp")]
    assert main(args)["ingested_rows"].first().rows == 1
    (landing / "b.csv").write_text(header + "\n" + ",".join(["2"] + [""] * 42) + "\n")
    assert main(args)["ingested_rows"].first().rows == 2
    assert main(args)["ingested_rows"].first().rows == 2


def test_player_clusters_write_one_folder_per_result(spark, data_dir, tmp_path):
    shot_table = str(data_dir / "sf0.001" / "shot_logs.parquet")
    main(["player-clusters", shot_table, "--input", "table", "--output", str(tmp_path / "out")])
    assert sorted(p.name for p in (tmp_path / "out").iterdir()) == ["centers", "chosen_profiles", "hit_rates"]
    assert spark.read.parquet(str(tmp_path / "out" / "centers")).count() == 4
