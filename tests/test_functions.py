import pytest
from pyspark.sql.types import IntegerType, LongType

from tallyframe.functions import hour_key, is_clock_hour_key, made_flag, rate_pct, strict_integer


def one_column(spark, values, name="v", type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"{name} {type_}")


def test_hour_key_cuts_two_leading_and_one_trailing_character(spark):
    cases = {
        "0915A": "09A", "0959A": "09A", "09:30A": "09A", "0915P": "09P", "0010A": "00A",
        "0915": "095", "1210A": "12A", "7": "77", "8715P": "87P", "0915A ": "09 ",
        "0915a": "09a", "": "", "ＢＫ12P": "ＢＫP", None: None,
    }
    rows = one_column(spark, list(cases)).select("v", hour_key("v").alias("k")).collect()
    assert {r.v: r.k for r in rows} == cases


def test_clock_hour_keys_are_00_to_12_with_upper_case_suffix(spark):
    valid = ["00A", "09A", "12P", "10P"]
    invalid = ["13A", "09a", "095", "09 ", "77", "", "9A", "012A"]
    rows = one_column(spark, valid + invalid).select("v", is_clock_hour_key("v").alias("ok")).collect()
    assert {r.v for r in rows if r.ok} == set(valid)


def test_made_flag_counts_only_the_exact_spelling(spark):
    values = ["made", "Made", "MADE", " made", "made ", "missed", None]
    rows = one_column(spark, values).select("v", made_flag("v").alias("m")).collect()
    assert {r.v: r.m for r in rows} == {v: int(v == "made") for v in values}


def test_rate_rounds_half_up_before_scaling(spark):
    df = spark.createDataFrame([(57, 800), (1, 3), (1, 1), (0, 5), (2, 0)], "s long, a long")
    got = [r.r for r in df.select(rate_pct("s", "a").alias("r")).collect()]
    assert got[0] == pytest.approx(7.13)
    assert got[1] == pytest.approx(33.33)
    assert got[2] == pytest.approx(100.0)
    assert got[3] == 0.0
    assert got[4] is None


def test_strict_integer_rejects_spaces_decimals_and_overflow(spark):
    values = ["34510", " 34510", "34510 ", "34510.0", "NA", "+5", "-7", "0123", "", "٣", "99999999999", None]
    df = one_column(spark, values).select(
        "v",
        strict_integer("v", IntegerType()).alias("i"),
        strict_integer("v", LongType()).alias("l"),
    )
    got = {r.v: (r.i, r.l) for r in df.collect()}
    assert got["34510"] == (34510, 34510)
    assert got["+5"] == (5, 5) and got["-7"] == (-7, -7) and got["0123"] == (123, 123)
    for bad in [" 34510", "34510 ", "34510.0", "NA", "", "٣", None]:
        assert got[bad] == (None, None)
    assert got["99999999999"] == (None, 99999999999)
