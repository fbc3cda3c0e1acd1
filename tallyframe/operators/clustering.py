"""K-means clustering of entity profiles with Spark MLlib.

The fit runs on the profile table, one small row per entity, never on the raw
events. The input is hash-partitioned on the entity key into a number of
partitions set by the profile count, and sorted within them, before fitting, so
the same profiles give the same model however the upstream job happened to be
partitioned and however large the cluster is.

Cluster numbers are made canonical by sorting the fitted centres, and every
profile is labelled with its nearest centre by a JVM-side expression over the
k centres (lowest number on an exact tie).
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType

from tallyframe.functions.predicates import all_present


@dataclass(frozen=True)
class ProfileClusters:
    """A fitted clustering: ``centers[j]`` is the centre of cluster ``j``."""

    features: tuple[str, ...]
    centers: tuple[tuple[float, ...], ...]
    seed: int

    @property
    def k(self) -> int:
        return len(self.centers)

    def squared_distance(self, j: int) -> Column:
        """Squared Euclidean distance of a row's features to centre ``j``."""
        terms = [(F.col(f) - F.lit(c)) ** 2 for f, c in zip(self.features, self.centers[j], strict=True)]
        total = terms[0]
        for t in terms[1:]:
            total = total + t
        return total

    def nearest(self) -> Column:
        """Number of the nearest centre; on an exact tie the lower number."""
        candidates = [
            F.struct(self.squared_distance(j).alias("d"), F.lit(j).alias("cluster"))
            for j in range(self.k)
        ]
        return F.array_min(F.array(*candidates))["cluster"].cast(IntegerType())

    def assign(self, profiles: DataFrame, name: str = "cluster") -> DataFrame:
        """Adds the nearest cluster's number to each profile with all features present."""
        return profiles.where(all_present(self.features)).withColumn(name, self.nearest())

    def centers_frame(self, spark: SparkSession, names: Sequence[str] | None = None) -> DataFrame:
        """One row per cluster: cluster and the centre's coordinates."""
        names = list(names or self.features)
        schema = StructType(
            [StructField("cluster", IntegerType(), False)]
            + [StructField(n, DoubleType(), False) for n in names]
        )
        return spark.createDataFrame(
            [(j, *map(float, c)) for j, c in enumerate(self.centers)], schema
        )

    def summary(self, profiles: DataFrame, names: Sequence[str] | None = None) -> DataFrame:
        """Per cluster: members, the centre and within_ss, the members' squared distances summed."""
        names = list(names or self.features)
        assigned = self.assign(profiles)
        per_cluster = F.element_at(
            F.array(*[self.squared_distance(j) for j in range(self.k)]), F.col("cluster") + 1
        )
        stats = assigned.groupBy("cluster").agg(
            F.count(F.lit(1)).alias("members"), F.sum(per_cluster).alias("within_ss")
        )
        centers = self.centers_frame(profiles.sparkSession, names)
        return (
            centers.join(stats, "cluster", "left")
            .select(
                "cluster",
                F.coalesce(F.col("members"), F.lit(0)).cast(LongType()).alias("members"),
                *names,
                F.coalesce(F.col("within_ss"), F.lit(0.0)).alias("within_ss"),
            )
        )


def fit_partitions(points: int, points_per_partition: int = 100_000) -> int:
    """Partitions for fitting ``points`` profiles: fixed by the data, not by the cluster.

    A small profile table fits fastest in one partition; a large one is spread
    so that each task holds about ``points_per_partition`` rows.
    """
    return max(1, math.ceil(points / points_per_partition))


def point_counts(profiles: DataFrame, features: Sequence[str]) -> tuple[int, int]:
    """(points, distinct points) among profiles with all features present, in one job."""
    row = (
        profiles.where(all_present(features))
        .groupBy(*features)
        .agg(F.count(F.lit(1)).alias("_copies"))
        .agg(F.sum("_copies").alias("points"), F.count(F.lit(1)).alias("distinct_points"))
        .first()
    )
    return int(row["points"] or 0), int(row["distinct_points"] or 0)


def fit_profile_clusters(
    profiles: DataFrame,
    key: str | Sequence[str],
    features: Sequence[str],
    k: int = 4,
    seed: int = 1,
    partitions: int | None = None,
    max_iter: int = 1000,
    tol: float = 1e-9,
    retries: int = 3,
    weight: str | None = None,
) -> ProfileClusters:
    """Fit k-means (Euclidean, unscaled) on profiles with all features present.

    Every profile counts once, or as often as the column ``weight`` says.

    Profiles with a null feature are left out. Fewer than ``k`` distinct points
    is an error. The fit iterates until the centres stop moving (``tol``), so
    each centre is the mean of its members. Should a fit leave a cluster empty,
    it is repeated with the next seed, at most ``retries`` times. A fit whose
    centres still move after ``max_iter`` rounds is an error. Without
    ``partitions`` the partitioning follows the number of profiles.
    """
    features = tuple(features)
    complete = profiles.where(all_present(features))
    points, distinct_points = point_counts(complete, features)
    if distinct_points < k:
        raise ValueError(f"k-means with k={k} needs at least {k} distinct complete profiles")
    if partitions is None:
        partitions = fit_partitions(points)
    keys = [key] if isinstance(key, str) else list(key)
    ordered = complete.repartition(partitions, *keys).sortWithinPartitions(*keys)
    train = VectorAssembler(inputCols=list(features), outputCol="_features").transform(ordered)
    train = train.select("_features", (F.col(weight).cast("double") if weight else F.lit(1.0)).alias("_weight")).persist()
    try:
        for attempt in range(retries + 1):
            model = KMeans(
                k=k, seed=seed + attempt, maxIter=max_iter, tol=tol, featuresCol="_features", weightCol="_weight"
            ).fit(train)
            if model.summary.numIter >= max_iter:
                raise ValueError(f"k-means with k={k} did not converge in {max_iter} rounds")
            centers = tuple(sorted(tuple(float(x) for x in c) for c in model.clusterCenters()))
            fitted = ProfileClusters(features=features, centers=centers, seed=seed + attempt)
            if len(centers) == k and _all_clusters_used(fitted, complete):
                return fitted
        raise ValueError(f"k-means left a cluster empty for seeds {seed}..{seed + retries}")
    finally:
        train.unpersist()


def _all_clusters_used(fitted: ProfileClusters, complete: DataFrame) -> bool:
    used = fitted.assign(complete).select("cluster").distinct().count()
    return used == fitted.k


def label_agreement(contingency: DataFrame, left: str, right: str, count: str = "n") -> DataFrame:
    """Agreement of two labelings, from their contingency table.

    ``contingency`` holds one row per pair of labels (left, right) with the
    number of items carrying both, so no pairs of items are ever formed; it has
    at most k x k rows. Returns one row: items, same_label_share (items whose
    two labels are equal) and adjusted_rand (the adjusted Rand index, 1 for
    identical partitions up to renumbering).
    """
    n = F.col(count)
    row_total = F.sum(n).over(Window.partitionBy(left))
    col_total = F.sum(n).over(Window.partitionBy(right))
    table = contingency.select(left, right, n.alias("_n"), row_total.alias("_a"), col_total.alias("_b"))
    cell_n = F.col("_n")
    # Each row total a contributes a(a-1)/2 pairs; spread over its cells as n(a-1)/2.
    sums = table.agg(
        F.sum(cell_n).alias("items"),
        F.sum(F.when(F.col(left) == F.col(right), cell_n).otherwise(F.lit(0))).alias("same"),
        F.sum(cell_n * (cell_n - 1) / 2).alias("sum_cells"),
        F.sum(cell_n * (F.col("_a") - 1) / 2).alias("sum_a"),
        F.sum(cell_n * (F.col("_b") - 1) / 2).alias("sum_b"),
    )
    all_pairs = F.col("items") * (F.col("items") - 1) / 2
    expected = F.try_divide(F.col("sum_a") * F.col("sum_b"), all_pairs)
    maximum = (F.col("sum_a") + F.col("sum_b")) / 2
    ari = F.when(F.coalesce(maximum == expected, F.lit(True)), F.lit(1.0)).otherwise(
        F.try_divide(F.col("sum_cells") - expected, maximum - expected)
    )
    return sums.select(
        F.col("items").cast(LongType()).alias("items"),
        F.try_divide(F.col("same"), F.col("items")).alias("same_label_share"),
        ari.alias("adjusted_rand"),
    )
