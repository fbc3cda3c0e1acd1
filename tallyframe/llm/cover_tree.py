"""Hard negatives: rows of other labels that score close below an anchor's positives.

Candidates get one more component that brings all of them to the same length, so that
those with high inner products are also the nearest. A cover tree groups them within
radii that halve from level to level. A node's covering radius bounds the inner products
below it: nodes outside all of an anchor's score windows are skipped, the others are
visited best first, and the rows of leaves are compared exactly.

Candidates are dealt into shards, each with a tree of its own, and anchors into blocks;
every block visits every shard once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.llm.groups import exact_scores, matrix, solve_groups
from tallyframe.llm.pivots import whole_vector
from tallyframe.llm.store import stored

SHARD_ROWS = 16_384
BLOCK_ANCHORS = 8_192
#: A level is added to the tree where its groups hold at least this many rows on average.
GROUP_ROWS = 16
#: Anchors that are compared with a leaf at once.
BATCH = 256

_LOWEST, _HIGHEST = -(2**62), 2**62


class CoverTree:
    """A cover tree over integer vectors, whose rows are in order of id."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        plain = vectors.astype(np.float64)
        squares = (plain * plain).sum(axis=1)
        self.longest = np.sqrt(squares.max())
        points = np.column_stack([plain, np.sqrt(squares.max() - squares)])
        reach = np.sqrt(((points - points[0]) ** 2).sum(axis=1)).max()
        self.centers, self.radii, self.parents, self.leaves = [0], [reach], [-1], {}
        self.levels = [[0]]
        rows = {0: np.arange(len(points))}
        while rows:
            reach /= 2
            below, level = {}, []
            for node, own in rows.items():
                groups = self._cover(points, own, reach) if self.radii[node] > 0 else None
                if groups is None:
                    self.leaves[node] = own
                    continue
                for center, members, radius in groups:
                    number = len(self.centers)
                    self.centers.append(center)
                    self.radii.append(radius)
                    self.parents.append(node)
                    level.append(number)
                    below[number] = members
            rows = below
            if level:
                self.levels.append(level)
        self.center_vectors = plain[self.centers].T
        self.parents = np.array(self.parents)

    @staticmethod
    def _cover(points: np.ndarray, rows: np.ndarray, reach: float) -> list[tuple[int, np.ndarray, float]] | None:
        """Centres further apart than ``reach``, each with the rows within reach; None if they are too many."""
        groups, most = [], len(rows) // GROUP_ROWS
        while len(rows):
            if len(groups) >= most:
                return None
            distance = np.sqrt(((points[rows] - points[rows[0]]) ** 2).sum(axis=1))
            near = distance <= reach
            groups.append((rows[0], rows[near], distance[near].max()))
            rows = rows[~near]
        return groups

    def best(self, anchors: np.ndarray, low: np.ndarray, high: np.ndarray, allowed, k: int) -> np.ndarray:
        """The ``k`` best rows per anchor and score window, ties to the earlier row.

        ``low`` and ``high`` have a row per anchor and a column per window, bounds
        included. ``allowed(anchors, rows)`` gives the pairs that count. Returns columns
        anchor, window, row and score.
        """
        plain = anchors.astype(np.float64)
        length = np.sqrt((plain * plain).sum(axis=1))[:, None]
        # A row's inner product differs from its centre's by the anchor's length times their distance, at most.
        middle, spread = plain @ self.center_vectors, length * (np.array(self.radii) + 1e-9 * self.longest)
        upper, lower = middle + spread, middle - spread
        floor = low.astype(np.float64)  # rises to the k-th best score found

        def useful(nodes: np.ndarray) -> np.ndarray:
            over = upper[:, nodes, None] >= floor[:, None, :]
            return (over & (lower[:, nodes, None] <= high[:, None, :]) & (low <= high)[:, None, :]).any(axis=2)

        alive = np.zeros(upper.shape, bool)
        alive[:, 0] = useful(np.array([0]))[:, 0]
        for level in self.levels[1:]:
            alive[:, level] = alive[:, self.parents[level]] & useful(np.array(level))
        leaves = np.array(list(self.leaves))
        place = np.argsort(np.argsort(-np.where(alive, upper, -np.inf)[:, leaves], axis=1, kind="stable"), axis=1)
        found, done, wave = np.empty((4, 0), np.int64), 0, 1
        while done < len(leaves):
            visit = alive[:, leaves] & (place >= done) & (place < done + wave) & useful(leaves)
            more = [self._compare(np.flatnonzero(visit[:, i]), self.leaves[leaves[i]], anchors, low, high, allowed, k)
                    for i in np.flatnonzero(visit.any(axis=0))]
            if more:
                found = _first_per_window(np.concatenate([found, *more], axis=1), k)
                count = np.zeros(low.shape, np.int64)
                least = np.full(low.shape, np.inf)
                np.add.at(count, (found[0], found[1]), 1)
                np.minimum.at(least, (found[0], found[1]), found[3])
                floor = np.where(count == k, np.maximum(floor, least), floor)
            done, wave = done + wave, 2 * wave
        return found

    def _compare(self, asking, rows, anchors, low, high, allowed, k) -> np.ndarray:
        """Exact scores of a leaf's rows: up to ``k`` rows for each asking anchor and window."""
        found = [np.empty((4, 0), np.int64)]
        scores, counts = exact_scores(anchors[asking], self.vectors[rows]), allowed(asking, rows)
        for window in range(low.shape[1]):
            inside = counts & (scores >= low[asking, window, None]) & (scores <= high[asking, window, None])
            if len(rows) > k:
                inner = np.where(inside, scores, _LOWEST)
                last = np.partition(inner, len(rows) - k, axis=1)[:, len(rows) - k, None]
                ties = inside & (scores == last)
                inside &= (scores > last) | (ties & (np.cumsum(ties, axis=1) <= k))
            one, row = np.nonzero(inside)
            found.append(np.stack([asking[one], np.full(len(one), window), rows[row], scores[one, row]]))
        return np.concatenate(found, axis=1)


def _first_per_window(found: np.ndarray, k: int) -> np.ndarray:
    """Of columns anchor, window, row and score, the first ``k`` per anchor and window."""
    found = found[:, np.lexsort((found[2], -found[3], found[1], found[0]))]
    new = np.r_[True, (found[:2, 1:] != found[:2, :-1]).any(axis=0)]
    at = np.arange(found.shape[1])
    return found[:, at - np.maximum.accumulate(np.where(new, at, 0)) < k]


def _search(same_label: bool, k: int):
    """Searches a group of candidates and anchors (rows with ``low``, ``high`` and ``key`` lists)."""

    def search(group: pa.Table) -> pa.RecordBatch:
        asks = group.column("low").is_valid().to_numpy()
        ids, labels = group.column("id").to_numpy(), group.column("label").to_numpy()
        vectors = matrix(group.column("v"), np.int64)
        held = np.flatnonzero(~asks)
        held = held[np.argsort(ids[held], kind="stable")]
        out = [np.empty((4, 0), np.int64)]
        if len(held) and asks.any():
            tree = CoverTree(vectors[held])
            anchors = group.filter(pa.array(asks))
            windows = [anchors.column(c).to_pylist() for c in ("key", "low", "high")]
            width = max(map(len, windows[0]))
            keys, low, high = (np.array([w + [empty] * (width - len(w)) for w in column], np.int64).reshape(-1, width)
                               for column, empty in zip(windows, (0, 1, 0)))
            asking = np.flatnonzero(asks)
            for at in range(0, len(asking), BATCH):
                own = asking[at:at + BATCH]

                def allowed(some: np.ndarray, rows: np.ndarray, own: np.ndarray = own) -> np.ndarray:
                    mine, theirs = own[some], held[rows]
                    return ((labels[mine][:, None] == labels[theirs]) == same_label) & (ids[mine][:, None] != ids[theirs])

                one, window, row, score = tree.best(vectors[own], low[at:at + BATCH], high[at:at + BATCH], allowed, k)
                out.append(np.stack([ids[own[one]], keys[at + one, window], ids[held[row]], score]))
        return pa.RecordBatch.from_arrays([pa.array(c) for c in np.concatenate(out, axis=1)],
                                          names=["anchor_id", "key", "found_id", "score"])

    return search


def _best(rows: DataFrame, anchors: DataFrame, cell: Column, parts: Column, blocks: Column, same_label: bool, k: int) -> DataFrame:
    """The ``k`` best rows per anchor and window, with their ``rank``.

    Rows and anchors meet within a ``cell``. Each row is in one of its ``parts`` and each
    anchor in one of its ``blocks``, which all meet.
    """

    def dealt(df: DataFrame, own: str, count: Column, other: str, others: Column) -> DataFrame:
        return df.select("id", "label", "v", "key", "low", "high", F.size("v").alias("width"), cell.alias("cell"),
                         F.pmod(F.xxhash64("id"), count).cast("int").alias(own),
                         F.explode(F.sequence(F.lit(0), others.cast("int") - 1)).alias(other))

    none = F.lit(None).cast("array<bigint>")
    rows = rows.select("*", *(none.alias(c) for c in ("key", "low", "high")))
    met = dealt(rows, "part", parts, "block", blocks).unionByName(dealt(anchors, "block", blocks, "part", parts))
    found = solve_groups(met, ["width", "cell", "part", "block"], _search(same_label, k),
                         "anchor_id bigint, key bigint, found_id bigint, score bigint")
    best = Window.partitionBy("anchor_id", "key").orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)


def _hundredths(value: Column) -> Column:
    """A hundredth of an integer, rounded down."""
    return F.call_function("div", value - F.pmod(value, F.lit(100)), F.lit(100))


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, low_pct: int = 50,
                   high_pct: int = 95, scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label") -> DataFrame:
    """For each anchor and each of its positives, the best rows of other labels in a score window.

    Components become floor(scale * x); a score is the integer inner product with the
    anchor. Higher scores come first, ties by smaller id. ``is_anchor`` is a condition on
    ``id_col``. An anchor's positives are the first ``positives`` other rows of its label.
    For each, the first ``negatives`` rows of other labels are returned whose score is
    from ``low_pct`` to ``high_pct`` percent of the positive's. Columns: ``anchor_id``,
    ``positive_id``, ``rank``, ``negative_id``, ``positive_score``, ``negative_score``.

    Labels are integers. Rows without an id or label, and vectors that are null, empty or
    hold null or non-finite components take no part, nor do those whose length reaches
    2^31 after scaling, so that scores fit 64 bits. Only vectors with equally many
    components are compared. Of rows that repeat an id, that of the smallest label and
    vector counts.
    """
    given = vectors.filter(F.col(id_col).isNotNull() & F.col(label_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.coalesce(is_anchor, F.lit(False)).alias("asks"),
        F.col(label_col).cast("long").alias("label"), F.col(vector_col).cast("array<double>").alias("v"))
    whole = given.withColumn("v", whole_vector(F.col("v"), scale)).filter("v is not null")
    rows = stored(whole.groupBy("id").agg(F.min(F.struct("label", "v", "asks")).alias("r")).select("id", "r.*"), "labelled-vectors")
    anchors = rows.filter("asks")

    sizes = rows.groupBy("label").agg(F.ceil(F.count("*") / SHARD_ROWS).alias("parts"),
                                      F.ceil(F.count_if("asks") / BLOCK_ANCHORS).alias("blocks")).filter("blocks > 0")
    every_score = [F.array(F.lit(x).cast("long")).alias(c) for c, x in (("key", 0), ("low", _LOWEST), ("high", _HIGHEST))]
    alike = _best(rows.join(sizes, "label"), anchors.join(sizes, "label").select("*", *every_score),
                  F.col("label"), F.col("parts"), F.col("blocks"), True, positives)
    alike = stored(alike.select("anchor_id", F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")

    score = F.col("positive_score")
    bounds = F.struct("positive_id", (-_hundredths(-score * low_pct)).alias("low"), _hundredths(score * high_pct).alias("high"))
    windows = alike.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(bounds).alias("w")).select(
        "id", F.col("w.positive_id").alias("key"), "w.low", "w.high")
    count, asking = rows.agg(F.count("*"), F.count_if("asks")).first()
    parts, blocks = (F.lit(max(1, -(-n // size))) for n, size in ((count, SHARD_ROWS), (asking, BLOCK_ANCHORS)))
    other = _best(rows, anchors.join(windows, "id"), F.lit(0), parts, blocks, False, negatives)
    return other.select("anchor_id", F.col("key").alias("positive_id"), "rank", F.col("found_id").alias("negative_id"),
                        F.col("score").alias("negative_score")).join(alike, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
