"""Layouts of the two raw inputs: the parking-ticket export and the shot log."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

_TYPES: dict[str, DataType] = {
    "bigint": LongType(),
    "int": IntegerType(),
    "string": StringType(),
    "double": DoubleType(),
}

# The 43 fields of a parking-ticket export, in file order:
# (header text, column name in typed tables, declared type).
TICKET_FIELDS: tuple[tuple[str, str, str], ...] = (
    ("Summons Number", "summons_number", "bigint"),
    ("Plate ID", "plate_id", "string"),
    ("Registration State", "registration_state", "string"),
    ("Plate Type", "plate_type", "string"),
    ("Issue Date", "issue_date", "string"),
    ("Violation Code", "violation_code", "int"),
    ("Vehicle Body Type", "vehicle_body_type", "string"),
    ("Vehicle Make", "vehicle_make", "string"),
    ("Issuing Agency", "issuing_agency", "string"),
    ("Street Code1", "street_code1", "int"),
    ("Street Code2", "street_code2", "int"),
    ("Street Code3", "street_code3", "int"),
    ("Vehicle Expiration Date", "vehicle_expiration_date", "string"),
    ("Violation Location", "violation_location", "string"),
    ("Violation Precinct", "violation_precinct", "int"),
    ("Issuer Precinct", "issuer_precinct", "int"),
    ("Issuer Code", "issuer_code", "string"),
    ("Issuer Command", "issuer_command", "string"),
    ("Issuer Squad", "issuer_squad", "string"),
    ("Violation Time", "violation_time", "string"),
    ("Time First Observed", "time_first_observed", "int"),
    ("Violation County", "violation_county", "string"),
    ("Violation In Front Of Or Opposite", "violation_in_front_of_or_opposite", "string"),
    ("House Number", "house_number", "string"),
    ("Street Name", "street_name", "string"),
    ("Intersecting Street", "intersecting_street", "string"),
    ("Date First Observed", "date_first_observed", "string"),
    ("Law Section", "law_section", "string"),
    ("Sub Division", "sub_division", "string"),
    ("Violation Legal Code", "violation_legal_code", "string"),
    ("Days Parking In Effect", "days_parking_in_effect", "string"),
    ("From Hours In Effect", "from_hours_in_effect", "string"),
    ("To Hours In Effect", "to_hours_in_effect", "string"),
    ("Vehicle Color", "vehicle_color", "string"),
    ("Unregistered Vehicle?", "unregistered_vehicle", "string"),
    ("Vehicle Year", "vehicle_year", "int"),
    ("Meter Number", "meter_number", "string"),
    ("Feet From Curb", "feet_from_curb", "int"),
    ("Violation Post Code", "violation_post_code", "string"),
    ("Violation Description", "violation_description", "string"),
    ("No Standing or Stopping Violation", "no_standing_or_stopping_violation", "string"),
    ("Hydrant Violation", "hydrant_violation", "string"),
    ("Double Parking Violation", "double_parking_violation", "string"),
)

# The 19 columns of a shot log, in file order, with their types.
SHOT_LOG_FIELDS: tuple[tuple[str, str], ...] = (
    ("game_id", "bigint"),
    ("matchup", "string"),
    ("location", "string"),
    ("w", "string"),
    ("final_margin", "int"),
    ("shot_number", "int"),
    ("period", "int"),
    ("game_clock", "string"),
    ("shot_clock", "double"),
    ("dribbles", "int"),
    ("touch_time", "double"),
    ("shot_dist", "double"),
    ("pts_type", "int"),
    ("shot_result", "string"),
    ("closest_defender", "string"),
    ("closest_defender_player_id", "bigint"),
    ("close_def_dist", "double"),
    ("player_name", "string"),
    ("player_id", "bigint"),
)


def data_type(name: str) -> DataType:
    return _TYPES[name]


def ticket_schema() -> StructType:
    """Typed ticket table: snake-case names and declared types, all nullable."""
    return StructType([StructField(col, data_type(t), True) for _, col, t in TICKET_FIELDS])


def ticket_text_schema() -> StructType:
    """The 43 ticket fields as text, bound by position, for reading raw files."""
    return StructType([StructField(col, StringType(), True) for _, col, _ in TICKET_FIELDS])


def ticket_header_schema() -> StructType:
    """The 43 ticket fields under their header names, with declared types."""
    return StructType([StructField(h, data_type(t), True) for h, _, t in TICKET_FIELDS])


def shot_log_schema() -> StructType:
    return StructType([StructField(c, data_type(t), True) for c, t in SHOT_LOG_FIELDS])


TICKET_COLUMNS: tuple[str, ...] = tuple(col for _, col, _ in TICKET_FIELDS)
SHOT_LOG_COLUMNS: tuple[str, ...] = tuple(c for c, _ in SHOT_LOG_FIELDS)
