"""The ticket register: any order of arrival, repeats, restarts and unusable messages."""

import itertools

from pyspark.sql import functions as F

from tallyframe.session import new_dir
from tallyframe.sources.tables import TICKET_MESSAGES
from tallyframe.streaming import keep_register, read_table_stream, ticket_register_stream, unusable_messages
from tests.reference import assert_matches_reference, duckdb_result, rows_equal


def test_register_matches_reference_sql(spark, data_dir):
    tables_dir = str(data_dir / "sf0.01")
    assert_matches_reference(ticket_register_stream(spark, tables_dir), "ticket_register", tables_dir)
    # A second run finds nothing new and gives the same register.
    assert_matches_reference(ticket_register_stream(spark, tables_dir), "ticket_register", tables_dir)


def test_register_resumes_and_ignores_order_and_repeats(spark, data_dir):
    tables_dir = str(data_dir / "sf0.001")
    messages = spark.read.parquet(f"{tables_dir}/{TICKET_MESSAGES}.parquet")
    landing = new_dir(spark, "messages")
    folders = [f"{new_dir(spark, 'register')}/{part}" for part in ("changes", "unusable", "checkpoint")]
    _, want = duckdb_result("ticket_register", tables_dir)
    # Latest messages land first; half of all messages land twice.
    waves = [messages.where("version > 1"), messages.where("message_id % 2 = 0"), messages.where("version <= 1 or version is null")]
    for wave in waves:
        wave.orderBy(F.xxhash64("message_id")).repartition(3).write.mode("append").parquet(f"{landing}/{TICKET_MESSAGES}.parquet")
        stream = read_table_stream(spark, landing, TICKET_MESSAGES, max_files_per_trigger=2)
        register = keep_register(stream, *folders)
    assert rows_equal([tuple(r) for r in register.collect()], want)
    usable = "summons_number is not null and version >= 1 and lower(action) in ('issue', 'correct', 'void')"
    refused = messages.where(f"not coalesce({usable}, false)").distinct()
    assert rows_equal(unusable_messages(spark, folders[1]).distinct().collect(), refused.collect())


def test_void_outlasts_older_versions(spark):
    rows = [(1, 7, 3, "VOID"), (2, 7, 2, "correct"), (3, 7, 1, "issue"), (4, 8, 1, "issue"), (5, 8, 1, "correct"), (6, 9, 0, "issue")]
    schema = "message_id bigint, summons_number bigint, version int, action string"
    times = "timestamp_ntz'2025-01-01 00:00:00'"
    full = spark.createDataFrame(rows, schema).selectExpr(
        "*", "message_id as officer_id", f"{times} as written_at", f"{times} as received_at", "'x' as plate_id",
        "1 as violation_code", "2 as street_code", "'BK' as vehicle_color").coalesce(1)
    for order in itertools.islice(itertools.permutations([1, 2, 3]), 0, 6, 3):
        landing = new_dir(spark, "messages")
        for number in order:
            full.where(f"message_id % 3 = {number - 1}").write.mode("append").parquet(f"{landing}/{TICKET_MESSAGES}.parquet")
        base = new_dir(spark, "register")
        got = keep_register(read_table_stream(spark, landing, TICKET_MESSAGES, 1), f"{base}/a", f"{base}/b", f"{base}/c")
        assert [(r.summons_number, r.officer_id) for r in got.collect()] == [(8, 5)]
