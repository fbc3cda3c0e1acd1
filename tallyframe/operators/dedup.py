"""Exact repeats and conflicting versions of records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


#: Bits in which repeated keys are marked, 64 to a row: a table that stays small, however large the data.
MARKS = 1 << 24


def distinct_rows(df: DataFrame, key: str | None = None) -> DataFrame:
    """One row per distinct row; all columns compared, a null equal to a null.

    The aggregate runs partially before the shuffle, so a record repeated many
    times in one task crosses the network once.

    ``key`` names a column of whole numbers that few rows share, if there is one.
    Equal rows have equal keys, so a row that is alone with its key has no copy and
    stays where it is read. Only rows whose key repeats are shuffled and compared,
    and the few whose key falls on a repeated key's mark. ``df`` is then read three
    times, once for ``key`` alone, and must give the same rows each time.
    """
    if key is None:
        return df.distinct()
    mark = F.pmod(F.xxhash64(key), F.lit(MARKS))
    place, bit = F.shiftright(mark, 6), F.pmod(mark, F.lit(64)).cast("int")
    repeated = df.groupBy(key).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > 1)
    one = F.call_function("shiftleft", F.lit(1).cast("long"), bit)
    marks = F.broadcast(repeated.groupBy(place.alias("_place")).agg(F.bit_or(one).alias("_bits")))
    is_marked = (place == marks["_place"]) & (F.getbit(marks["_bits"], bit) == 1)
    return df.join(marks, is_marked, "left_anti").union(df.join(marks, is_marked, "left_semi").distinct())


def _row_print(df: DataFrame) -> list[Column]:
    """Columns that together are equal for equal rows of ``df``, and differ for others.

    The plain columns become two 64-bit hashes from different starts, which only
    about one in 10^38 pairs of different rows shares. Hashes pass over nulls, so
    which cells are null is hashed too. Nested columns are kept as they are.
    """
    nested = [n for n, kind in df.dtypes if kind.startswith(("array", "map", "struct", "variant"))]
    plain = [F.col(f"`{n}`") for n in df.columns if n not in nested]
    cells = [*[c.isNull() for c in plain], *plain]
    return [
        F.xxhash64(F.lit(0), *cells).alias("_print_a"),
        F.xxhash64(F.lit(1), *reversed(cells)).alias("_print_b"),
        *[F.col(f"`{n}`").alias(f"_nested_{i}") for i, n in enumerate(nested)],
    ]


def repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """Keys on two or more rows: key, n_rows and n_versions = distinct rows among them.

    All columns are compared, a null equal to a null. The rows themselves never
    cross the network: each is reduced to its key and a 128-bit print where it is
    read. Versions are counted per key and print first, so one key with a large
    share of the rows still spreads over many tasks.
    """
    prints = df.select(F.col(key), *_row_print(df))
    versions = prints.groupBy(*prints.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        versions.groupBy(key)
        .agg(F.sum("_copies").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"))
        .where(F.col("n_rows") >= 2)
    )


def name_variants(df: DataFrame, key: str, name: str, count: str = "n_shots") -> DataFrame:
    """Non-null keys that carry two or more distinct non-null names.

    Columns: key, n_names, names (sorted by code point) and ``count`` = all rows
    of the key. Names are compared exactly.
    """
    per_name = (
        df.where(F.col(key).isNotNull())
        .groupBy(key, name)
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    return (
        per_name.groupBy(key)
        .agg(
            F.count(name).alias("n_names"),
            F.array_sort(F.collect_list(name)).alias("names"),
            F.sum("_rows").alias(count),
        )
        .where(F.col("n_names") >= 2)
    )
