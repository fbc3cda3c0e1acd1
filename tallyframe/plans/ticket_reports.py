"""Ticket reports: busiest streets, distinct plates per period and officers' rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.defaults import ROUND_PAUSE_MINUTES, TOP_STREETS
from tallyframe.operators import key_counts, top_counts
from tallyframe.plans.tickets import STREET_CODES
from tallyframe.session import new_dir
from tallyframe.sources.tables import PARKING_VIOLATIONS, TICKET_MESSAGES, read_table, write_table

COUNTY = "violation_county"

# log2 of the registers of a plate summary: a standard error of about 0.8 %.
SKETCH_BITS = 14


# ---------------------------------------------------------------- streets


def busiest_streets(tickets: DataFrame, k: int = TOP_STREETS) -> DataFrame:
    """The ``k`` street codes on the most tickets, each with its usual street name.

    A ticket counts once for each distinct code it carries; null and 0 are no codes. The
    name is the most frequent one, in upper case and without outer spaces, among tickets
    that carry the code first. Names are counted for the ``k`` codes only.
    """
    codes = F.array_distinct(F.filter(F.array(*STREET_CODES), lambda code: code != 0))
    carried = tickets.select(F.explode(codes).alias("street_code"))
    top = top_counts(key_counts(carried, F.col("street_code"), "street_code"), k, "street_code")
    name = F.upper(F.trim("street_name"))
    named = tickets.select(F.col(STREET_CODES[0]).alias("street_code"), name.alias("name")).where("name <> ''")
    usual = (
        named.join(F.broadcast(top.select("street_code")), "street_code", "left_semi")
        .groupBy("street_code", "name")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("street_code")
        .agg(F.min(F.struct(-F.col("n"), "name"))["name"].alias("street_name"))
    )
    return top.join(usual, "street_code", "left").select("street_code", "street_name", F.col("n").alias("tickets"))


# ---------------------------------------------------------------- plates


def monthly_plate_summaries(tickets: DataFrame) -> DataFrame:
    """One mergeable summary per county and month: tickets, and a sketch of their plates.

    Tickets without a plate or without a valid MM/DD/YYYY date are left out. A sketch has
    a fixed size however many plates it stands for.
    """
    date = F.col("issue_date")
    valid = date.rlike("^[0-9]{2}/[0-9]{2}/[0-9]{4}$") & F.try_to_date(date, "MM/dd/yyyy").isNotNull()
    month = F.concat_ws("-", F.substring(date, 7, 4), F.substring(date, 1, 2))
    return (
        tickets.where(F.col("plate_id").isNotNull() & valid)
        .groupBy(COUNTY, month.alias("month"))
        .agg(F.count(F.lit(1)).alias("tickets"), F.hll_sketch_agg("plate_id", SKETCH_BITS).alias("plates"))
    )


def plates_by_period(summaries: DataFrame) -> DataFrame:
    """Tickets and estimated distinct plates per county, for every month and every year.

    Years are merged from the months' summaries; a plate seen in several months of a
    year counts once.
    """
    periods = F.explode(F.array("month", F.substring("month", 1, 4)))
    return (
        summaries.select(COUNTY, periods.alias("period"), "tickets", "plates")
        .groupBy(COUNTY, "period")
        .agg(
            F.sum("tickets").alias("tickets"),
            F.hll_sketch_estimate(F.hll_union_agg("plates")).cast("double").alias("plates"),
        )
    )


# ---------------------------------------------------------------- rounds


def ticket_rounds(messages: DataFrame, pause_minutes: int = ROUND_PAUSE_MINUTES) -> DataFrame:
    """Officers' rounds: started_at, ended_at and distinct tickets of each.

    A round lasts as long as each ticket was written less than ``pause_minutes`` after the
    one before. Messages without a ticket number, officer or time are left out.

    Times are first chained within each officer's day, then the few chains of an officer
    are joined across days. So an officer id with a large share of all tickets, such as a
    camera, is spread over as many tasks as it has days.
    """
    pause = F.expr(f"interval {int(pause_minutes)} minutes")
    written = messages.select("officer_id", "written_at", "summons_number").dropna().distinct().withColumn(
        "day", F.to_date("written_at")
    )
    in_day = Window.partitionBy("officer_id", "day").orderBy("written_at")
    starts = F.coalesce(F.col("written_at") >= F.lag("written_at").over(in_day) + pause, F.lit(True))
    chained = written.withColumn("_starts", starts.cast("int")).withColumn("chain", F.sum("_starts").over(in_day))
    chains = chained.groupBy("officer_id", "day", "chain").agg(
        F.min("written_at").alias("from"), F.max("written_at").alias("to")
    )
    in_order = Window.partitionBy("officer_id").orderBy("from")
    starts = F.coalesce(F.col("from") >= F.lag("to").over(in_order) + pause, F.lit(True))
    rounds = chains.withColumn("_starts", starts.cast("int")).withColumn("round", F.sum("_starts").over(in_order))
    return (
        chained.join(rounds.select("officer_id", "day", "chain", "round"), ["officer_id", "day", "chain"])
        .groupBy("officer_id", "round")
        .agg(
            F.min("written_at").alias("started_at"),
            F.max("written_at").alias("ended_at"),
            F.count_distinct("summons_number").alias("tickets"),
        )
        .drop("round")
    )


# ---------------------------------------------------------------- table forms


def top_streets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return busiest_streets(read_table(spark, tables_dir, PARKING_VIOLATIONS))


def distinct_plates_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly summaries are written as a table of their own; all periods are read from it."""
    summaries = monthly_plate_summaries(read_table(spark, tables_dir, PARKING_VIOLATIONS))
    return plates_by_period(write_table(summaries, new_dir(spark, "monthly-plates")))


def officer_rounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ticket_rounds(read_table(spark, tables_dir, TICKET_MESSAGES))
