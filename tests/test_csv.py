from pathlib import Path

import pytest

from tallyframe.operators import audit, parse_failures
from tallyframe.plans import csv_jobs
from pyspark.sql import functions as F

from tallyframe.operators import number_findings
from tallyframe.sources.csv import read_csv_declared, read_csv_inferred, read_text_lines
from tallyframe.sources.schemas import TICKET_FIELDS

SMALL_LAYOUT = (("x", "a", "string"), ("y", "b", "int"), ("z", "c", "int"))


def write_lines(folder: Path, name: str, lines, bom: bool = False) -> Path:
    folder.mkdir(parents=True, exist_ok=True)
    path = folder / name
    text = "\n".join(lines) + "\n"
    path.write_text(("﻿" if bom else "") + text, encoding="utf-8")
    return path


def test_declared_read_binds_by_position_and_nulls_bad_cells(spark, tmp_path):
    write_lines(tmp_path, "a.csv", ["x,y,z", "u,1,0915A", ",2,3", '"",5,6', "v,oops,4", "short", "long,1,2,3",
                                    '"q ""w"", e",+7, 8'])
    rows = read_csv_declared(spark, str(tmp_path), SMALL_LAYOUT).collect()
    assert [tuple(r) for r in rows] == [
        ("u", 1, None), (None, 2, 3), (None, 5, 6), ("v", None, 4), ("short", None, None), ("long", 1, 2),
        ('q "w", e', 7, None),
    ]


def test_declared_read_skips_each_header_and_empty_lines_but_keeps_repeated_headers(spark, tmp_path):
    write_lines(tmp_path, "one.csv", ["x,y,z", "a,1,2", "", "x,y,z", "b,3,4"], bom=True)
    write_lines(tmp_path, "two.csv", ["x,y,z", "c,5,6"])
    df = read_csv_declared(spark, f"  {tmp_path} ", SMALL_LAYOUT, with_source_file=True)
    got = sorted(tuple(r) for r in df.collect())
    assert got == [("a", 1, 2, "one.csv"), ("b", 3, 4, "one.csv"), ("c", 5, 6, "two.csv"), ("x", None, None, "one.csv")]


def test_declared_read_skips_blank_lines_before_and_after_the_header(spark, tmp_path):
    write_lines(tmp_path, "one.csv", ["", "  \t", "x,y,z", "   ", "a,1,2", "\x01", "b,3,4"])
    assert [tuple(r) for r in read_csv_declared(spark, str(tmp_path), SMALL_LAYOUT).collect()] == [("a", 1, 2), ("b", 3, 4)]


def test_inferred_read_keeps_clock_times_and_codes_as_text(spark, tmp_path):
    write_lines(tmp_path, "s.csv", ["game_clock,when,n,big,d", "11:57,0915A,1,3000000000,1.5", "1:05,0910P,2,4,2.0"])
    schema = read_csv_inferred(spark, str(tmp_path)).schema.simpleString()
    assert schema == "struct<game_clock:string,when:string,n:int,big:bigint,d:double>"


def test_line_numbers_survive_file_splits(spark, tmp_path):
    lines = ["h1,h2"] + [f"row{i},{i}" for i in range(1, 4001)]
    write_lines(tmp_path, "big.csv", lines)
    write_lines(tmp_path, "small.csv", ["h1,h2", "", "x,1"])
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        raw = read_text_lines(spark, str(tmp_path))
        assert raw.rdd.getNumPartitions() > 5
        # Every line is a finding of itself, so every line comes back numbered.
        numbered = number_findings(raw, F.array(F.col("line")))
        got = {(r.source_file, r.line_number): r.finding for r in numbered.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    want = {("big.csv", i + 1): line for i, line in enumerate(lines)}
    want.update({("small.csv", 1): "h1,h2", ("small.csv", 2): "", ("small.csv", 3): "x,1"})
    assert got == want


def test_only_flagged_lines_are_numbered(spark, tmp_path):
    lines = ["h"] + [f"{'bad' if i % 97 == 0 else 'ok'}{i}" for i in range(1, 3001)]
    write_lines(tmp_path, "f.csv", lines)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1024")
    try:
        raw = read_text_lines(spark, str(tmp_path))
        flags = F.when(F.col("line").startswith("bad"), F.array(F.col("line"))).otherwise(F.array().cast("array<string>"))
        got = sorted((r.line_number, r.finding) for r in number_findings(raw, flags).collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == [(i + 1, line) for i, line in enumerate(lines) if line.startswith("bad")]


def test_numbers_of_a_file_in_which_every_line_is_flagged(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(audit, "LINES_PER_RUN", 64)
    lines = [f"row{i}" for i in range(1000)]
    write_lines(tmp_path, "dirty.csv", lines)
    numbered = number_findings(read_text_lines(spark, str(tmp_path)), F.array(F.col("line")))
    assert sorted((r.line_number, r.finding) for r in numbered.collect()) == list(enumerate(lines, 1))


def test_parse_failures_report_bad_integer_cells_and_wrong_widths(spark, tmp_path):
    header = ",".join(h for h, _, _ in TICKET_FIELDS)
    good = ["1"] + ["t"] * 42
    bad = list(good)
    bad[0], bad[5], bad[9], bad[10], bad[11] = "NA", "20X1", "34510.0", " 34510", '"34050"'
    write_lines(tmp_path, "t.csv", [header, ",".join(good), ",".join(bad), "7,short", ",".join(good + ["extra"]), ""])
    raw = read_text_lines(spark, str(tmp_path))
    got = sorted((r.line_number, r.problem, r.field or "", r.value or "") for r in parse_failures(raw).collect())
    ints = [h for h, _, t in TICKET_FIELDS if t != "string"]
    # Line 2 holds "t" in every integer field but the first.
    line2 = [(2, "bad_value", h, "t") for h in ints[1:]]
    line3 = [(3, "bad_value", "Summons Number", "NA"), (3, "bad_value", "Violation Code", "20X1"),
             (3, "bad_value", "Street Code1", "34510.0"), (3, "bad_value", "Street Code2", " 34510")]
    line3 += [(3, "bad_value", h, "t") for h in ints[5:]]
    line4 = [(4, "short_line", "", "")]
    line5 = [(5, "bad_value", h, "t") for h in ints[1:]] + [(5, "long_line", "", "")]
    assert got == sorted(line2 + line3 + line4 + line5)


def test_quotes_inside_a_cell_are_ordinary_text(spark, tmp_path):
    header = ",".join(h for h, _, _ in TICKET_FIELDS)
    cells = ["1" if t != "string" else "t" for _, _, t in TICKET_FIELDS]
    inner, quoted, both = list(cells), list(cells), list(cells)
    inner[1], inner[3] = 'ab"c', 'de"f'
    quoted[1], quoted[3], quoted[6] = '"a, ""b"", c"', '""', '","'
    both[1], both[3], both[42] = 'x"y', '"a,b"', '"last, one"'
    write_lines(tmp_path, "q.csv", [header, *(",".join(c) for c in (inner, quoted, both, inner[:-1]))])
    got = [(r.line_number, r.problem) for r in parse_failures(read_text_lines(spark, str(tmp_path))).collect()]
    assert got == [(5, "short_line")]


def test_long_quoted_cells_split_correctly(spark, tmp_path):
    long_cell = '"' + ", ".join(f'street ""{i}""' for i in range(3000)) + '"'
    header = ",".join(h for h, _, _ in TICKET_FIELDS)
    cells = ["9"] + ["t"] * 42
    cells[25] = long_cell
    write_lines(tmp_path, "t.csv", [header, ",".join(cells)])
    problems = parse_failures(read_text_lines(spark, str(tmp_path))).collect()
    assert all(r.problem == "bad_value" for r in problems)
    row = read_csv_declared(spark, str(tmp_path)).first()
    assert row.intersecting_street == ", ".join(f'street "{i}"' for i in range(3000))
    assert row.summons_number == 9


def test_rows_per_file_and_table_load(spark, tmp_path):
    header = ",".join(h for h, _, _ in TICKET_FIELDS)
    row = ",".join(["5"] + ["v"] * 42)
    write_lines(tmp_path / "in", "f1.csv", [header, row, row, header])
    write_lines(tmp_path / "in", "f2.csv", [header, row, ""])
    counts = {r.source_file: r.n_rows for r in csv_jobs.rows_per_file(spark, str(tmp_path / "in")).collect()}
    assert counts == {"f1.csv": 3, "f2.csv": 1}
    table = csv_jobs.tickets_to_table(spark, str(tmp_path / "in"), str(tmp_path / "table"))
    assert table.count() == 4
    assert table.columns == [c for _, c, _ in TICKET_FIELDS]
    with pytest.raises(Exception):
        csv_jobs.tickets_to_table(spark, str(tmp_path / "in"), str(tmp_path / "table"))


@pytest.mark.parametrize("job", [csv_jobs.busiest_hours_inferred, csv_jobs.busiest_hours_declared])
def test_busiest_hours_from_files_keep_leading_zeros(spark, tmp_path, job):
    names = [c for _, c, _ in TICKET_FIELDS]
    at = names.index("violation_time")
    rows = [",".join(t if i == at else "1" for i in range(len(names))) for t in ("0915", "0925", "1405", "0935", "1415", "2300")]
    write_lines(tmp_path, "tickets.csv", [",".join(h for h, _, _ in TICKET_FIELDS), *rows])
    assert [tuple(r) for r in job(spark, str(tmp_path), 2).collect()] == [("095", 3), ("145", 2)]


def test_shots_per_player_and_table_cover_every_file(spark, tmp_path):
    write_lines(tmp_path / "in", "a.csv", ["player_id,player_name", "7,ash", "7,ash", "8,bo"])
    write_lines(tmp_path / "in", "b.csv", ["player_id,player_name", "7,Ash", ",cy"])
    counts = csv_jobs.shots_per_player(spark, str(tmp_path / "in")).collect()
    assert {tuple(r) for r in counts} == {(7, 3), (8, 1), (None, 1)}
    table = csv_jobs.shots_to_table(spark, str(tmp_path / "in"), str(tmp_path / "table"))
    assert sorted((r.player_id or 0, r.player_name) for r in table.collect()) == [
        (0, "cy"), (7, "Ash"), (7, "ash"), (7, "ash"), (8, "bo")]


def test_player_clusters_from_files_give_report_profiles_and_centres(spark, data_dir, tmp_path):
    folder = str(tmp_path / "shots")
    shots = spark.read.parquet(str(data_dir / "sf0.01" / "shot_logs.parquet"))
    shots.repartition(3).write.options(header="true", escape='"', ignoreLeadingWhiteSpace="false",
                                       ignoreTrailingWhiteSpace="false").csv(folder)
    chosen = [str(r.player_id) for r in shots.where("player_id IS NOT NULL").select("player_id").distinct().limit(3).collect()]
    run = csv_jobs.player_clusters(spark, f" {folder} ", chosen)
    centres = run.centers.collect()
    assert len(centres) == 4 and sum(r.members for r in centres) > 0
    profiles = {r.player_id: r.cluster for r in run.chosen.collect()}
    assert set(profiles) == {int(c) for c in chosen}
    report = run.report.collect()
    assert {r.player_id for r in report} == set(profiles)
    assert all(r.cluster == profiles[r.player_id] for r in report)
    assert run.report.schema["player_id"].dataType.simpleString() == "int"


def python_csv_rows(lines_by_file):
    """Rows of the files as Python's csv module reads them: header skipped, empty lines skipped."""
    import csv

    out = []
    for name, lines in lines_by_file.items():
        for cells in csv.reader(lines[1:]):
            if not cells:
                continue
            cells = (cells + [None] * 43)[:43]
            out.append(tuple(c if c != "" else None for c in cells))
    return out


def brute_int(cell, bits):
    import re

    if cell is None or not re.fullmatch(r"[+-]?[0-9]+", cell):
        return None
    v = int(cell)
    return v if -(2 ** (bits - 1)) <= v < 2 ** (bits - 1) else None


def export_files(data_dir, tables, tmp_path):
    """Write the export lines of a test table back as files; returns {file: lines}."""
    import pyarrow.parquet as pq

    table = pq.read_table(str(data_dir / tables / "violation_csv_lines.parquet")).to_pylist()
    files = {}
    for r in sorted(table, key=lambda r: (r["source_file"], r["line_number"])):
        files.setdefault(r["source_file"], []).append(r["line"])
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n", encoding="utf-8")
    return files


@pytest.mark.parametrize("tables", ["odd", "sf0.001"])
def test_declared_read_agrees_with_python_csv(spark, data_dir, tmp_path, tables):
    files = export_files(data_dir, tables, tmp_path)
    want = []
    for cells in python_csv_rows(files):
        row = []
        for cell, (_, _, t) in zip(cells, TICKET_FIELDS):
            row.append(cell if t == "string" else brute_int(cell, 64 if t == "bigint" else 32))
        want.append(tuple(row))
    got = [tuple(r) for r in read_csv_declared(spark, str(tmp_path)).collect()]
    assert sorted(map(repr, got)) == sorted(map(repr, want))


@pytest.mark.parametrize("tables", ["odd", "sf0.001"])
def test_inferred_read_keeps_every_row_and_time_text(spark, data_dir, tmp_path, tables):
    files = export_files(data_dir, tables, tmp_path)
    df = read_csv_inferred(spark, str(tmp_path))
    assert df.columns[19] == "Violation Time"
    assert df.schema[19].dataType.simpleString() == "string"
    times = sorted(repr(r[0]) for r in df.select(df.columns[19]).collect())
    assert times == sorted(repr(cells[19]) for cells in python_csv_rows(files))


def test_share_from_files_scans_once_and_parses_four_columns(spark, data_dir, tmp_path):
    export_files(data_dir, "sf0.001", tmp_path)
    df = csv_jobs.black_car_share(spark, str(tmp_path))
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    # An executed adaptive plan prints its initial and final forms; count distinct scans.
    scans = sorted({line.strip() for line in plan.splitlines() if "FileScan csv" in line})
    assert len(scans) == 1
    assert "FileScan csv [street_code1" in scans[0] and "vehicle_color" in scans[0]
    assert "plate_id" not in scans[0]
