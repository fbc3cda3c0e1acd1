"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.session import durable


def _relinked(edges: DataFrame, keep_smaller: bool) -> DataFrame:
    """Link the neighbours of every node to the smallest node of its neighbourhood.

    With ``keep_smaller`` only neighbours below the node take part, and the node
    itself is linked too; otherwise only neighbours above it.
    """
    if keep_smaller:
        around = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    else:
        around = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
            edges.select(F.col("b").alias("u"), F.col("a").alias("v")))
    lowest = around.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    linked = around.join(lowest, "u")
    if keep_smaller:
        out = linked.select(F.col("v").alias("a"), F.col("m").alias("b")).unionByName(
            lowest.select(F.col("u").alias("a"), F.col("m").alias("b")))
    else:
        out = linked.filter("v > u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    return out.filter("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Per node of ``edges`` (columns ``a`` and ``b``), the smallest node it can reach.

    Alternates between linking every node's larger and smaller neighbours to the
    smallest node around it, until nothing changes: a number of rounds that grows
    with the logarithm of the table. A node with very many neighbours is met by
    partial minima and by joins that can split it. Columns: ``id``, ``component``.
    Self-links are ignored; nodes without another neighbour do not appear.
    """
    edges = durable(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .filter("a <> b").distinct())
    state = None
    while True:
        row = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(row) == state or row[0] == 0:
            break
        state = tuple(row)
        edges = durable(_relinked(_relinked(edges, False), True))
    roots = edges.select("b").distinct().select(F.col("b").alias("id"), F.col("b").alias("component"))
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(roots)
