"""Near-duplicate vectors through an index of pivot permutations.

A vector is described by its nearest reference points (pivots), nearest first.
Inverted lists hold the vectors of each pivot. Two vectors become candidates when
they share at least ``MIN_SHARED`` pivots, and are then compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.graph import connected_components
from tallyframe.llm.groups import matrix, solve_groups
from tallyframe.llm.store import stored

PIVOTS = 128
#: Pivots are chosen among about this many vectors, and none is closer to another than this cosine.
SAMPLE = 4096
APART = 0.8
NEAREST = 16
MIN_SHARED = 3
BLOCK_ROWS = 2048


def _lowest_labels(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Per node 0..n-1, the smallest node reachable over the edges (a, b)."""
    label = np.arange(n)
    while True:
        low = label.copy()
        np.minimum.at(low, a, label[b])
        np.minimum.at(low, b, label[a])
        low = low[low]
        if (low == label).all():
            return label
        label = low


def usable(vector: Column) -> Column:
    """Whether a vector is not null, not empty and has only finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def whole_vector(vector: Column, scale: int) -> Column:
    """floor(scale * x) of each component, or null if the vector is not usable or too long.

    With lengths below 2^31, no inner product leaves 64 bits.
    """
    scaled = F.transform(vector, lambda x: F.floor(x * scale))
    length = F.aggregate(vector, F.lit(0.0), lambda total, x: total + (x * scale) * (x * scale))
    return F.when(usable(vector) & (length < 2.0**62 * (1 - 1e-9)), scaled)


def _unit(vector: np.ndarray) -> np.ndarray:
    """``vector`` at length 1; squares of very large and small components stay in range."""
    vector = vector / np.abs(vector).max()
    return vector / np.sqrt(vector @ vector)


def choose_pivots(sample: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``PIVOTS`` vectors of ``sample`` as seen from its mean, and that mean.

    Both are padded with zeros to the longest vector. Seen from their mean, vectors
    that all point much the same way still differ in their nearest pivots. A vector too
    close to a chosen one is passed over: otherwise a large group of near copies would
    supply many almost equal pivots, which its members rank by chance and share too rarely.
    """
    units = np.zeros((len(sample), max(map(len, sample), default=0)))
    for row, vector in zip(units, sample):
        row[:len(vector)] = _unit(vector)
    mean = units.mean(axis=0)
    chosen: list[np.ndarray] = []
    for vector in units - mean:
        if np.abs(vector).max() > 1e-9:
            vector = _unit(vector)
            if not chosen or (np.array(chosen) @ vector).max() < APART:
                chosen.append(vector)
        if len(chosen) == PIVOTS:
            break
    return np.array(chosen or units[:1]), mean


def describe_vectors(vectors: DataFrame, pivots: np.ndarray, mean: np.ndarray) -> DataFrame:
    """Add ``unit`` (length 1), ``nearest`` (numbers of the nearest pivots, nearest first) to ``vectors``."""
    count = min(NEAREST, len(pivots))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units, nearest = [], []
            for v in batch.column("vector").to_pylist():
                v = _unit(np.array(v, np.float64))
                units.append(v)
                size = min(len(v), len(mean))
                nearest.append(np.argsort(-(pivots[:, :size] @ (v[:size] - mean[:size])), kind="stable")[:count])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("grp"), pa.array(units, pa.list_(pa.float64())),
                 pa.array(nearest, pa.list_(pa.int32()))], names=["id", "grp", "unit", "nearest"])

    return vectors.mapInArrow(describe, "id bigint, grp bigint, unit array<double>, nearest array<int>")


def _linked(block: pa.Table, threshold: float) -> pa.RecordBatch:
    """Links in one block of a pivot's list: per vector its number of links and one neighbour.

    A pair is counted in the list of its lowest shared pivot only. The neighbours
    join what is linked here, one row per vector instead of one per pair.
    """
    ids, pivot = block.column("id").to_numpy(), int(block.column("pivot")[0].as_py())
    left = np.flatnonzero(block.column("part").to_numpy() == block.column("low").to_numpy())
    right = np.flatnonzero(block.column("part").to_numpy() == block.column("high").to_numpy())
    units, nearest = matrix(block.column("unit")), matrix(block.column("nearest"), np.int64)
    masks = np.zeros((len(ids), PIVOTS // 64), np.uint64)
    for place in nearest.T:
        masks[np.arange(len(ids)), place // 64] |= np.uint64(1) << (place % 64).astype(np.uint64)
    below = np.array([((1 << pivot) - 1) >> (64 * w) & (2**64 - 1) for w in range(PIVOTS // 64)], np.uint64)
    one, other = [], []
    for at in range(0, len(left), 512):
        rows = left[at:at + 512]
        both = masks[rows][:, None, :] & masks[right][None, :, :]
        near = (np.bitwise_count(both).sum(axis=2) >= min(MIN_SHARED, nearest.shape[1])) & ~(both & below).any(axis=2)
        a, b = np.nonzero(near & (units[rows] @ units[right].T >= threshold))
        one.append(rows[a])
        other.append(right[b])
    a, b = np.concatenate(one), np.concatenate(other)
    once = ids[a] < ids[b] if block.column("low")[0].as_py() == block.column("high")[0].as_py() else np.ones(len(a), bool)
    a, b = a[once], b[once]
    links = np.bincount(a, minlength=len(ids)) + np.bincount(b, minlength=len(ids))
    label = _lowest_labels(len(ids), a, b)
    found = np.flatnonzero(links)
    return pa.RecordBatch.from_arrays([pa.array(ids[found]), pa.array(ids[label[found]]), pa.array(links[found])],
                                      names=["id", "other", "links"])


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.93, id_col: str = "vec_id",
                           vector_col: str = "embedding", group_col: str = "label") -> DataFrame:
    """Per vector: ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Vectors of the same non-null group (an integer) and length are linked when
    their cosine is at least ``threshold``. ``component_id`` is the smallest id
    reachable by links and ``kept`` marks that row. Vectors that are null, empty or
    zero, or hold null or non-finite components, link with nothing. Of rows that
    repeat an id one is used. The pivots come from the about ``SAMPLE`` vectors with
    the smallest hashes; every vector is indexed. Lists longer than ``BLOCK_ROWS`` are
    searched in pairs of blocks, so that no task holds a whole long list.
    """
    given = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(group_col).cast("long").alias("grp"),
                           F.col(vector_col).cast("array<double>").alias("vector"))
    rows = given.dropDuplicates(["id"])
    comparable = F.col("grp").isNotNull() & usable(F.col("vector")) & F.exists("vector", lambda x: x != 0)
    valid = rows.filter(comparable)
    valid_ids = given.filter(comparable).agg(F.approx_count_distinct("id")).first()[0]
    spread = F.xxhash64("id")
    share = min(1.0, SAMPLE / max(1, valid_ids))
    sample = valid.filter(spread <= min(2**63 - 1, int(share * 2**64) - 2**63)).orderBy(spread, "id").select("vector").toArrow()
    everyone = rows.select("id")
    if not len(sample):
        return everyone.select(F.col("id").alias("vec_id"), F.lit(0).cast("long").alias("n_links"),
                               F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    pivots, mean = choose_pivots([v.values.to_numpy() for v in sample.column("vector")])

    described = stored(describe_vectors(valid, pivots, mean), "pivot-permutations")
    entries = described.select("id", "grp", F.size("unit").alias("width"), "unit", "nearest", F.explode("nearest").alias("pivot"))
    key = ["grp", "width", "pivot"]
    sizes = entries.groupBy(*key).agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("parts"))
    entries = entries.join(sizes, key).withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
    entries = entries.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    blocks = entries.select(*key, F.least("part", "with").alias("low"), F.greatest("part", "with").alias("high"),
                            "part", "id", "unit", "nearest")
    found = stored(solve_groups(blocks, [*key, "low", "high"], lambda block: _linked(block, threshold),
                                "id bigint, other bigint, links bigint"), "vector-links")

    counts = found.groupBy("id").agg(F.sum("links").alias("n_links"))
    joined = connected_components(found.select(F.col("id").alias("a"), F.col("other").alias("b")))
    component = F.coalesce("component", "id")
    return everyone.join(counts, "id", "left").join(joined, "id", "left").select(
        F.col("id").alias("vec_id"), F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
        component.alias("component_id"), (component == F.col("id")).alias("kept"))
