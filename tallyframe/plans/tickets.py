"""Parking-ticket jobs over the typed ticket table.

Each job has a DataFrame form, taking the ticket table, and a table form,
taking ``(spark, tables_dir)`` where ``tables_dir`` holds
``parking_violations.parquet``. Filters and column choices are written before
any aggregate, so the Parquet scan receives them (``PushedFilters`` and a
pruned ``ReadSchema`` in the plan).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.defaults import BLACK_SPELLINGS, LISTED_STREETS, PLACEHOLDER_PLATES, TOP_HOURS
from tallyframe.functions import all_present, any_in, exact_in, hour_key, is_clock_hour_key
from tallyframe.operators import (
    bernoulli_sample,
    distinct_rows,
    key_counts,
    repeated_keys,
    share,
    top_counts,
    top_counts_per_group,
)
from tallyframe.sources.tables import PARKING_VIOLATIONS, ROW_FILE, ROW_INDEX, read_table

COLOR = "vehicle_color"
STREET_CODES = ("street_code1", "street_code2", "street_code3")
SHARE_COLUMNS = (COLOR, *STREET_CODES)
TIME = "violation_time"


# ---------------------------------------------------------------- predicates


def is_complete() -> Column:
    """Colour and all three street codes present."""
    return all_present(SHARE_COLUMNS)


def is_black(colors: Sequence[str] = BLACK_SPELLINGS) -> Column:
    return exact_in(COLOR, colors)


def on_listed_street(streets: Sequence[int] = LISTED_STREETS) -> Column:
    return any_in(STREET_CODES, streets)


def is_match(colors: Sequence[str] = BLACK_SPELLINGS, streets: Sequence[int] = LISTED_STREETS) -> Column:
    return is_black(colors) & on_listed_street(streets)


# ---------------------------------------------------------------- row selections


def complete_rows(tickets: DataFrame) -> DataFrame:
    """Rows with colour and all three street codes present, projected to those four."""
    return tickets.select(*SHARE_COLUMNS).where(is_complete())


def black_car_rows(tickets: DataFrame, colors: Sequence[str] = BLACK_SPELLINGS) -> DataFrame:
    """summons_number and colour of rows whose colour is exactly a listed spelling."""
    return tickets.select("summons_number", COLOR).where(is_black(colors))


def listed_street_rows(tickets: DataFrame, streets: Sequence[int] = LISTED_STREETS) -> DataFrame:
    """summons_number and the three codes of rows with any code listed."""
    return tickets.select("summons_number", *STREET_CODES).where(on_listed_street(streets))


def matching_rows(
    tickets: DataFrame,
    colors: Sequence[str] = BLACK_SPELLINGS,
    streets: Sequence[int] = LISTED_STREETS,
) -> DataFrame:
    """Complete rows with a listed colour and a listed street code, each row once."""
    return tickets.select("summons_number", *SHARE_COLUMNS).where(
        is_complete() & is_match(colors, streets)
    )


# ---------------------------------------------------------------- shares


def black_car_share(
    tickets: DataFrame,
    colors: Sequence[str] = BLACK_SPELLINGS,
    streets: Sequence[int] = LISTED_STREETS,
    groups: Sequence[str] = (),
) -> DataFrame:
    """matched, total and share over complete rows, in one scan (per group if given)."""
    complete = tickets.select(*groups, *SHARE_COLUMNS).where(is_complete())
    return share(complete, is_match(colors, streets), groups=groups)


def listed_street_counts(
    tickets: DataFrame,
    colors: Sequence[str] = BLACK_SPELLINGS,
    streets: Sequence[int] = LISTED_STREETS,
) -> DataFrame:
    """Per listed code, the matching rows that carry it in any street-code column.

    A row with two listed codes counts for each; one with a code twice counts
    once for it. Each matching row emits at most ``len(streets)`` rows.
    """
    listed = F.array(*[F.lit(s) for s in streets])
    carried = F.array_distinct(
        F.filter(F.array(*[F.col(c) for c in STREET_CODES]), lambda code: F.array_contains(listed, code))
    )
    return (
        matching_rows(tickets, colors, streets)
        .select(F.explode(carried).alias("street_code"))
        .groupBy("street_code")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def color_spelling_counts(tickets: DataFrame, colors: Sequence[str] = BLACK_SPELLINGS) -> DataFrame:
    """Complete rows per exact colour spelling, flagged when the spelling is listed."""
    return (
        complete_rows(tickets)
        .groupBy(COLOR)
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("listed", F.coalesce(is_black(colors), F.lit(False)))
    )


# ---------------------------------------------------------------- hours


def hour_keys(tickets: DataFrame) -> DataFrame:
    """summons_number, violation_time and hour_key of rows with a time."""
    return tickets.select("summons_number", TIME).where(F.col(TIME).isNotNull()).withColumn(
        "hour_key", hour_key(TIME)
    )


def hour_key_counts(tickets: DataFrame, groups: Sequence[str] = (), time: str = TIME) -> DataFrame:
    """Rows per hour key (per group if given), over rows with a time."""
    timed = tickets.select(*groups, time).where(F.col(time).isNotNull())
    return key_counts(timed, hour_key(time), "hour_key", groups)


def busiest_hours(tickets: DataFrame, k: int = TOP_HOURS, time: str = TIME) -> DataFrame:
    """The k hour keys with most rows: by count descending, then key by code point."""
    return top_counts(hour_key_counts(tickets, time=time), k, "hour_key")


def busiest_hours_per_group(tickets: DataFrame, group: str, k: int = 3) -> DataFrame:
    """Per value of ``group`` (null is one group), its k busiest hour keys ranked 1..k."""
    counts = hour_key_counts(tickets, groups=[group])
    return top_counts_per_group(counts, [group], k, "hour_key").withColumn(
        "rank", F.col("rank").cast("int")
    )


def invalid_hour_key_counts(tickets: DataFrame) -> DataFrame:
    """Hour keys that are not 00-12 followed by A or P, with their row counts."""
    return hour_key_counts(tickets).where(~is_clock_hour_key("hour_key"))


def issue_weekday() -> Column:
    """ISO weekday (1 = Monday .. 7 = Sunday) of issue_date, written MM/DD/YYYY; null if unreadable."""
    day = F.try_to_timestamp(F.col("issue_date"), F.lit("MM/dd/yyyy"))
    return ((F.dayofweek(day) + 5) % 7 + 1).cast("int")


def busiest_hours_per_weekday(tickets: DataFrame, k: int = 3) -> DataFrame:
    """Per ISO weekday of issue, the k busiest hour keys ranked 1..k."""
    dated = tickets.select(issue_weekday().alias("weekday"), TIME)
    return busiest_hours_per_group(dated, "weekday", k)


# ---------------------------------------------------------------- repeats


def plate_key() -> Column:
    """plate_id trimmed and upper-cased, so that padded or lower-case copies meet."""
    return F.upper(F.trim(F.col("plate_id")))


def repeat_offender_plates(
    tickets: DataFrame, k: int = TOP_HOURS, placeholders: Sequence[str] = PLACEHOLDER_PLATES
) -> DataFrame:
    """The k plates on the most ticket rows: plate, n (rows) and n_summons (distinct numbers).

    Null, blank and placeholder plates are left out; ties go to the smaller plate.
    """
    plates = tickets.select(plate_key().alias("plate"), "summons_number").where(
        F.col("plate").isNotNull() & (F.col("plate") != F.lit("")) & ~F.col("plate").isin(list(placeholders))
    )
    counts = plates.groupBy("plate").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("summons_number").alias("n_summons")
    )
    return top_counts(counts, k, "plate")


def duplicate_summons(tickets: DataFrame) -> DataFrame:
    """Summons numbers on two or more rows: n_rows and n_versions (distinct rows)."""
    return repeated_keys(tickets, "summons_number")


# ---------------------------------------------------------------- estimates


def _identity(df: DataFrame) -> list[str]:
    return [c for c in (ROW_FILE, ROW_INDEX) if c in df.columns]


def sampled_black_car_share(
    tickets: DataFrame,
    fraction: float = 0.1,
    seed: int = 7,
    colors: Sequence[str] = BLACK_SPELLINGS,
    streets: Sequence[int] = LISTED_STREETS,
) -> DataFrame:
    """The black-car share estimated from one Bernoulli sample of the rows."""
    sample = bernoulli_sample(tickets.select(*SHARE_COLUMNS, *_identity(tickets)), fraction, seed)
    return black_car_share(sample, colors, streets).select(
        F.col("matched").alias("sample_matched"),
        F.col("total").alias("sample_total"),
        F.col("share").alias("share_estimate"),
    )


def sampled_busiest_hours(
    tickets: DataFrame, fraction: float = 0.1, seed: int = 7, k: int = TOP_HOURS
) -> DataFrame:
    """The k busiest hour keys with counts estimated as sampled rows / fraction."""
    sample = bernoulli_sample(tickets.select(TIME, *_identity(tickets)), fraction, seed)
    counts = hour_key_counts(sample).select("hour_key", (F.col("n") / F.lit(fraction)).alias("n_est"))
    return top_counts(counts, k, "hour_key", "n_est")


# ---------------------------------------------------------------- table forms


def tickets_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, PARKING_VIOLATIONS)


def violation_share_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of complete ticket rows with a black spelling and a listed street code."""
    return black_car_share(tickets_table(spark, tables_dir))


def busiest_hours_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 25 hour keys with the most tickets, in rank order."""
    return busiest_hours(tickets_table(spark, tables_dir))


def all_hour_key_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticket count of every hour key."""
    return hour_key_counts(tickets_table(spark, tables_dir))


def top_hour_keys(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The k busiest hour keys; ties at the cut go to the smaller key."""
    return busiest_hours(tickets_table(spark, tables_dir), k)


def violation_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ticket table with exact repeated rows collapsed to one."""
    return distinct_rows(tickets_table(spark, tables_dir), key="summons_number")


def listed_street_match_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matching black-car rows per listed street code."""
    return listed_street_counts(tickets_table(spark, tables_dir))


def complete_violation_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return complete_rows(tickets_table(spark, tables_dir))


def black_car_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return black_car_rows(tickets_table(spark, tables_dir))


def listed_street_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listed_street_rows(tickets_table(spark, tables_dir))


def matching_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return matching_rows(tickets_table(spark, tables_dir))


def violation_hour_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hour_keys(tickets_table(spark, tables_dir))


def invalid_hour_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return invalid_hour_key_counts(tickets_table(spark, tables_dir))


def color_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return color_spelling_counts(tickets_table(spark, tables_dir))


def repeated_summons(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_summons(tickets_table(spark, tables_dir))


def violation_share_by_precinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    return black_car_share(tickets_table(spark, tables_dir), groups=["violation_precinct"])


def violation_share_by_county(spark: SparkSession, tables_dir: str) -> DataFrame:
    return black_car_share(tickets_table(spark, tables_dir), groups=["violation_county"])


def violation_share_by_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    return black_car_share(tickets_table(spark, tables_dir), groups=["violation_code"])


def busiest_hours_by_precinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    return busiest_hours_per_group(tickets_table(spark, tables_dir), "violation_precinct")


def busiest_hours_by_county(spark: SparkSession, tables_dir: str) -> DataFrame:
    return busiest_hours_per_group(tickets_table(spark, tables_dir), "violation_county")


def busiest_hours_by_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    return busiest_hours_per_group(tickets_table(spark, tables_dir), "violation_code")


def violation_share_sampled(spark: SparkSession, tables_dir: str) -> DataFrame:
    tickets = read_table(spark, tables_dir, PARKING_VIOLATIONS, row_identity=True)
    return sampled_black_car_share(tickets)


def busiest_hours_sampled(spark: SparkSession, tables_dir: str) -> DataFrame:
    tickets = read_table(spark, tables_dir, PARKING_VIOLATIONS, row_identity=True)
    return sampled_busiest_hours(tickets)


def busiest_hours_by_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    return busiest_hours_per_weekday(tickets_table(spark, tables_dir))


def repeat_offenders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repeat_offender_plates(tickets_table(spark, tables_dir))
