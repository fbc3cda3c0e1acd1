import math
from collections import Counter

import pytest

from tallyframe.plans import tickets
from tallyframe.sources.schemas import ticket_schema
from tallyframe.sources.tables import read_table

SHARE_ROWS = [
    # colour, code1, code2, code3: made-up tickets around the colour and street lists
    ("BK", 34510, 0, 0),
    ("B LAC", 0, 10030, 0),
    ("Black", 0, 0, 34050),
    ("BLK", 34510, 10030, 34050),
    ("BLACK", 34510, 0, 0),
    ("bk", 34510, 0, 0),
    ("WH", 34510, 0, 0),
    ("BK", 0, 0, 0),
    ("BK", 34510, None, 0),
    (None, 34510, 0, 0),
]


def ticket_frame(spark, rows, columns):
    """A ticket table with only ``columns`` filled from ``rows``; other columns null."""
    full = []
    names = [f.name for f in ticket_schema().fields]
    for i, r in enumerate(rows):
        values = dict(zip(columns, r))
        values.setdefault("summons_number", i + 1)
        values.setdefault("issue_date", "01/01/2023")
        full.append(tuple(values.get(n) for n in names))
    return spark.createDataFrame(full, ticket_schema())


def test_share_counts_complete_rows_once(spark):
    df = ticket_frame(spark, SHARE_ROWS, ["vehicle_color", "street_code1", "street_code2", "street_code3"])
    r = tickets.black_car_share(df).first()
    assert (r.matched, r.total) == (4, 8)
    assert r.share == pytest.approx(0.5)


def test_share_of_no_complete_rows_is_null(spark):
    df = ticket_frame(spark, SHARE_ROWS[-2:], ["vehicle_color", "street_code1", "street_code2", "street_code3"])
    r = tickets.black_car_share(df).first()
    assert (r.matched, r.total, r.share) == (0, 0, None)


def test_listed_street_counts_count_each_listed_code_once_per_row(spark):
    rows = [("BK", 34510, 34510, 10030), ("BLK", 34510, 0, 0), ("WH", 34510, 0, 0), ("BK", 34050, None, 0)]
    df = ticket_frame(spark, rows, ["vehicle_color", "street_code1", "street_code2", "street_code3"])
    got = {r.street_code: r.n for r in tickets.listed_street_counts(df).collect()}
    assert got == {34510: 2, 10030: 1}


HOUR_TIMES = ["0915A", "0959A", "09:30A", "0915P", "0900P", "0010A", "0915", "1210A", "7", "8715P", None]


def test_busiest_hours_rank_by_count_then_key(spark):
    df = ticket_frame(spark, [(t,) for t in HOUR_TIMES], ["violation_time"])
    got = [(r.hour_key, r.n) for r in tickets.busiest_hours(df, k=25).collect()]
    assert got == [("09A", 3), ("09P", 2), ("00A", 1), ("095", 1), ("12A", 1), ("77", 1), ("87P", 1)]
    top3 = [r.hour_key for r in tickets.busiest_hours(df, k=3).collect()]
    assert top3 == ["09A", "09P", "00A"]


def test_invalid_hour_keys_keep_dirty_keys_only(spark):
    df = ticket_frame(spark, [(t,) for t in HOUR_TIMES + ["0915a", "0915A "]], ["violation_time"])
    got = {r.hour_key: r.n for r in tickets.invalid_hour_key_counts(df).collect()}
    assert got == {"095": 1, "77": 1, "87P": 1, "09a": 1, "09 ": 1}


def test_busiest_hours_per_group_keeps_null_group_and_breaks_ties_by_key(spark):
    rows = [("K", "0915A"), ("K", "1015A"), ("K", "1115A"), ("K", "1215A"), ("K", "0915A"),
            (None, "0101P"), (None, "0202P")]
    df = ticket_frame(spark, rows, ["violation_county", "violation_time"])
    got = [(r.violation_county, r.rank, r.hour_key, r.n)
           for r in tickets.busiest_hours_per_group(df, "violation_county").orderBy("violation_county", "rank").collect()]
    assert got == [(None, 1, "01P", 1), (None, 2, "02P", 1),
                   ("K", 1, "09A", 2), ("K", 2, "10A", 1), ("K", 3, "11A", 1)]


def test_duplicate_summons_counts_versions_with_nulls_equal(spark):
    rows = [(1, "BK", None), (1, "BK", None), (1, "WH", None), (2, "RED", 5), (3, None, None), (3, None, None)]
    df = ticket_frame(spark, rows, ["summons_number", "vehicle_color", "street_code1"])
    got = {r.summons_number: (r.n_rows, r.n_versions) for r in tickets.duplicate_summons(df).collect()}
    assert got == {1: (3, 2), 3: (2, 1)}


@pytest.mark.parametrize("identity", [True, False])
def test_sampled_share_is_reproducible_and_close(spark, data_dir, identity):
    tables = str(data_dir / "sf0.1")
    exact = tickets.violation_share_typed(spark, tables).first()
    df = read_table(spark, tables, "parking_violations", row_identity=identity)
    a = tickets.sampled_black_car_share(df, fraction=0.1, seed=11).first()
    b = tickets.sampled_black_car_share(df, fraction=0.1, seed=11).first()
    assert a == b
    f, n, p = 0.1, exact.total, exact.share
    assert abs(a.sample_total - f * n) <= 4 * math.sqrt(f * (1 - f) * n) + 1
    assert abs(a.share_estimate - p) <= 4 * math.sqrt(p * (1 - p) / (f * n)) + 2 / (f * n)


def test_identity_sample_ignores_how_files_are_split(spark, data_dir):
    tables = str(data_dir / "sf0.1")
    df = read_table(spark, tables, "parking_violations", row_identity=True)
    first = tickets.sampled_black_car_share(df, fraction=0.1, seed=5).first()
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        again = read_table(spark, tables, "parking_violations", row_identity=True)
        second = tickets.sampled_black_car_share(again.repartition(7), fraction=0.1, seed=5).first()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert first == second
    other_seed = tickets.sampled_black_car_share(df, fraction=0.1, seed=6).first()
    assert other_seed != first


def test_sampled_hours_stay_within_error_bounds(spark, data_dir):
    tables = str(data_dir / "sf0.1")
    df = read_table(spark, tables, "parking_violations", row_identity=True)
    exact = {r.hour_key: r.n for r in tickets.hour_key_counts(df).collect()}
    f = 0.1
    got = tickets.sampled_busiest_hours(df, fraction=f, seed=3).collect()
    assert len(got) == 25
    for r in got:
        n = exact[r.hour_key]
        assert abs(r.n_est - n) <= 4 * math.sqrt(n * (1 - f) / f) + 1 / f
    c = sorted(exact.values(), reverse=True)[24]
    must = {k for k, n in exact.items() if n > c + 8 * math.sqrt(c * (1 - f) / f) + 2 / f}
    assert must <= {r.hour_key for r in got}


def test_share_plan_scans_once_with_pushed_filters(spark, data_dir):
    df = tickets.violation_share_typed(spark, str(data_dir / "sf0.01"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    # An executed adaptive plan may print its initial and final forms; count distinct scans.
    assert len({line.strip() for line in plan.splitlines() if "FileScan parquet" in line}) == 1
    assert "PushedFilters: [IsNotNull(vehicle_color)" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_busiest_hours_plan_is_a_top_k(spark, data_dir):
    df = tickets.busiest_hours_typed(spark, str(data_dir / "sf0.01"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan
    assert "ReadSchema: struct<violation_time:string>" in plan


TYPED = [
    ("violation_share_typed", tickets.violation_share_typed, False),
    ("busiest_hours_typed", tickets.busiest_hours_typed, True),
    ("hour_key_counts", tickets.all_hour_key_counts, False),
    ("top_hour_keys", tickets.top_hour_keys, True),
    ("violation_dedup", tickets.violation_dedup, False),
    ("listed_street_counts", tickets.listed_street_match_counts, False),
    ("complete_violation_rows", tickets.complete_violation_rows, False),
    ("black_car_violations", tickets.black_car_violations, False),
    ("listed_street_violations", tickets.listed_street_violations, False),
    ("matching_violations", tickets.matching_violations, False),
    ("violation_hour_keys", tickets.violation_hour_keys, False),
    ("invalid_hour_keys", tickets.invalid_hour_keys, False),
    ("color_spelling_counts", tickets.color_spellings, False),
    ("duplicate_summons", tickets.repeated_summons, False),
    ("violation_share_by_precinct", tickets.violation_share_by_precinct, False),
    ("violation_share_by_county", tickets.violation_share_by_county, False),
    ("violation_share_by_code", tickets.violation_share_by_code, False),
    ("busiest_hours_by_precinct", tickets.busiest_hours_by_precinct, False),
    ("busiest_hours_by_county", tickets.busiest_hours_by_county, False),
    ("busiest_hours_by_code", tickets.busiest_hours_by_code, False),
    ("busiest_hours_by_weekday", tickets.busiest_hours_by_weekday, False),
    ("repeat_offender_plates", tickets.repeat_offenders, True),
]


@pytest.mark.parametrize("marks", [64, 1 << 24])
def test_distinct_rows_by_key_keep_what_differs_anywhere(spark, monkeypatch, marks):
    from tallyframe.operators import dedup

    monkeypatch.setattr(dedup, "MARKS", marks)  # with 64, keys that stand alone fall on marks too
    rows = [(None, "a"), (None, "a"), (None, None), (None, None), (1, "x"), (1, "y"), (1, "x"), (2, None), (-3, "z"), (-3, "z")]
    rows += [(k, "alone") for k in range(100, 300)]
    df = spark.createDataFrame(rows, "k long, v string").repartition(3)
    for some in (df, df.where("k >= 100"), df.where("k = -3"), df.where("false")):
        assert Counter(map(tuple, dedup.distinct_rows(some, "k").collect())) == Counter(map(tuple, some.distinct().collect()))


def test_tickets_alone_with_their_summons_number_are_not_shuffled(spark, data_dir):
    df = tickets.violation_dedup(spark, str(data_dir / "sf0.001"))
    lines = df._jdf.queryExecution().executedPlan().toString().splitlines()
    joins = [i for i, line in enumerate(lines) if "Join " in line]
    assert ["LeftAnti" in lines[i] for i in joins] == [True, False]
    assert all("BroadcastHashJoin" in lines[i] and "FileScan parquet" in lines[i + 1] for i in joins)


def test_repeated_keys_report_a_repeated_null_key(spark):
    from tallyframe.operators import repeated_keys

    df = spark.createDataFrame([(None, "a"), (None, "a"), (None, "b"), (1, "x"), (2, "y"), (2, "y")], "k long, v string")
    got = {(r.k, r.n_rows, r.n_versions) for r in repeated_keys(df, "k").collect()}
    assert got == {(None, 3, 2), (2, 2, 1)}


def test_repeated_keys_tell_shifted_nulls_and_nested_cells_apart(spark):
    from tallyframe.operators import repeated_keys

    rows = [(1, None, "a", [None, 1]), (1, "a", None, [None, 1]), (1, "a", None, [1, None]), (1, "a", None, [1, None])]
    df = spark.createDataFrame(rows, "k long, v string, w string, x array<int>")
    assert [tuple(r) for r in repeated_keys(df, "k").collect()] == [(1, 4, 3)]


def test_repeated_keys_never_shuffle_the_other_columns(spark):
    from tallyframe.operators import repeated_keys

    df = spark.range(100).selectExpr("id % 60 AS k", "repeat('x', 500) AS wide_text")
    plan = repeated_keys(df, "k")._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" in plan and "Join" not in plan
    assert not [line for line in plan.splitlines() if "Exchange" in line and "wide_text" in line]
