"""Runs the reference SQL kept beside the jobs in DuckDB and compares results."""

from __future__ import annotations

import math
from collections import Counter
from pathlib import Path

import duckdb

import tallyframe.plans

SQL_DIR = Path(tallyframe.plans.__file__).resolve().parent
TABLES = ("shot_logs", "players", "parking_violations", "violation_csv_lines", "ticket_messages")


def reference_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def duckdb_result(name: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(reference_sql(name))
    return [d[0] for d in cur.description], [tuple(r) for r in cur.fetchall()]


def normal(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(normal(x) for x in v)
    return v


def rows_equal(left, right, ordered: bool = False) -> bool:
    a = [tuple(normal(x) for x in r) for r in left]
    b = [tuple(normal(x) for x in r) for r in right]
    return a == b if ordered else Counter(a) == Counter(b)


def assert_matches_reference(df, name: str, tables_dir: str, ordered: bool = False) -> None:
    cols, want = duckdb_result(name, tables_dir)
    got = [tuple(r) for r in df.collect()]
    assert df.columns == cols
    assert rows_equal(got, want, ordered), f"{name}: {len(got)} rows vs {len(want)} expected"
