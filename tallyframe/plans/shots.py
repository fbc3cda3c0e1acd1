"""Shot-log jobs: player profiles, hit rates and profile clusters.

Each job has a DataFrame form, taking the shot log, and a table form, taking
``(spark, tables_dir)`` where ``tables_dir`` holds ``shot_logs.parquet``.

Every job that joins shots to clusters first reduces the shots to one row per
player (or player and name) with a partial aggregate, and only then joins the
cluster labels: a player who takes a large share of all shots never sends their
raw rows through a join.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType

from tallyframe.defaults import (
    CHOSEN_PLAYERS,
    CLUSTER_COUNT,
    CLUSTER_SEED,
    DEFENDER_BAND_FEET,
    DEFENDER_BAND_LAST,
)
from tallyframe.functions import all_present, made_flag
from tallyframe.operators import (
    ProfileClusters,
    distinct_rows,
    fit_profile_clusters,
    id_filter,
    label_agreement,
    mean_profile,
    name_variants,
    point_counts,
    success_rates,
    with_rate,
)
from tallyframe.session import durable
from tallyframe.sources.tables import PLAYERS, SHOT_LOGS, read_table

PLAYER = "player_id"
NAME = "player_name"
RESULT = "shot_result"
MEASURES = ("shot_dist", "close_def_dist", "shot_clock")
FEATURES = ("avg_shot_dist", "avg_close_def_dist", "avg_shot_clock")


# ---------------------------------------------------------------- rows and flags


def chosen_player_shots(shots: DataFrame, players: Sequence[str] = CHOSEN_PLAYERS) -> DataFrame:
    """All shot rows of the chosen players; ids given as text match numerically."""
    return shots.where(id_filter(PLAYER, players))


def made_flags(shots: DataFrame) -> DataFrame:
    """game_id, player_id, shot_number, shot_result and made (1 only for exactly 'made')."""
    return shots.select("game_id", PLAYER, "shot_number", RESULT, made_flag(RESULT).alias("made"))


# ---------------------------------------------------------------- profiles


def player_profiles(shots: DataFrame) -> DataFrame:
    """Per player_id (null ids form one row): n_shots and the three mean measures."""
    return mean_profile(shots.select(PLAYER, *MEASURES), PLAYER, MEASURES, FEATURES)


def incomplete_profiles(shots: DataFrame) -> DataFrame:
    """Profiles with at least one null mean, which cannot be clustered."""
    return player_profiles(shots).where(~all_present(FEATURES))


def feature_vectors(shots: DataFrame) -> DataFrame:
    """player_id and features = [mean shot_dist, mean close_def_dist, mean shot_clock].

    Built with the same assembler that feeds the clustering, then unpacked from
    an ML vector to a plain array of three doubles.
    """
    complete = player_profiles(shots).where(all_present(FEATURES))
    assembled = VectorAssembler(inputCols=list(FEATURES), outputCol="_v").transform(complete)
    return assembled.select(PLAYER, vector_to_array("_v").alias("features"))


# ---------------------------------------------------------------- hit rates


def hit_rates(shots: DataFrame) -> DataFrame:
    """successes, attempts and rate_pct per (player_id, player_name), non-null ids only."""
    rows = shots.select(PLAYER, NAME, RESULT).where(F.col(PLAYER).isNotNull())
    return success_rates(rows, [PLAYER, NAME], RESULT)


def chosen_hit_rates(shots: DataFrame, players: Sequence[str] = CHOSEN_PLAYERS) -> DataFrame:
    """hit_rates of the chosen players only; the id filter reaches the scan."""
    return hit_rates(shots.select(PLAYER, NAME, RESULT).where(id_filter(PLAYER, players)))


def hit_rate_by_shot_type(shots: DataFrame) -> DataFrame:
    """successes, attempts and rate_pct per pts_type over every row."""
    return success_rates(shots.select("pts_type", RESULT), ["pts_type"], RESULT)


def hit_rate_by_defender_band(
    shots: DataFrame, width: int = DEFENDER_BAND_FEET, last: int = DEFENDER_BAND_LAST
) -> DataFrame:
    """successes, attempts and rate_pct per closest-defender distance band.

    defender_band_ft is the band's lower bound in feet: [0, 2), [2, 4), ... and
    ``last`` onwards in one band; a null distance is its own band.
    """
    band = F.least(F.floor(F.col("close_def_dist") / width) * width, F.lit(last)).cast("int")
    rows = shots.select(band.alias("defender_band_ft"), RESULT)
    return success_rates(rows, ["defender_band_ft"], RESULT)


def player_name_variants(shots: DataFrame) -> DataFrame:
    """Ids logged under two or more exact name spellings, with the sorted names."""
    return name_variants(shots.select(PLAYER, NAME), PLAYER, NAME, "n_shots")


def roster_name_mismatches(shots: DataFrame, roster: DataFrame) -> DataFrame:
    """Logged name spellings that differ from the roster's canonical name for the id.

    One row per (player_id, logged name) of shots with a non-null id whose name
    is not exactly the roster's: player_id, logged_name (null when the log has
    none), roster_name (null for ids missing from the roster, which are always
    reported) and n_shots. The shots are first reduced to one row per id and
    spelling.
    """
    spellings = (
        shots.select(PLAYER, NAME)
        .where(F.col(PLAYER).isNotNull())
        .groupBy(PLAYER, NAME)
        .agg(F.count(F.lit(1)).alias("n_shots"))
    )
    canonical = roster.select(PLAYER, F.col(NAME).alias("roster_name"), F.lit(True).alias("listed"))
    joined = spellings.join(canonical, PLAYER, "left")
    return joined.where(F.col("listed").isNull() | ~F.col(NAME).eqNullSafe(F.col("roster_name"))).select(
        PLAYER, F.col(NAME).alias("logged_name"), "roster_name", "n_shots"
    )


def shot_log_dedup(shots: DataFrame) -> DataFrame:
    return distinct_rows(shots)


# ---------------------------------------------------------------- clusters


def player_name_totals(shots: DataFrame) -> DataFrame:
    """One row per (player_id, player_name) with everything the cluster jobs need.

    n_shots, successes (results exactly 'made'), and per measure the sum and
    the count of its non-null values. One pass over the shots, partially
    aggregated in every task, gives a table of about one row per player
    spelling; profiles, hit rates and cluster reports are all derived from it.
    """
    return shots.groupBy(PLAYER, NAME).agg(
        F.count(F.lit(1)).alias("n_shots"),
        F.sum(made_flag(RESULT)).cast("bigint").alias("successes"),
        *[F.sum(m).alias(f"sum_{m}") for m in MEASURES],
        *[F.count(m).alias(f"count_{m}") for m in MEASURES],
    )


def profiles_from_totals(totals: DataFrame) -> DataFrame:
    """Per player_id: n_shots and each measure's mean over all name spellings."""
    return totals.groupBy(PLAYER).agg(
        F.sum("n_shots").alias("n_shots"),
        *[
            F.try_divide(F.sum(f"sum_{m}"), F.sum(f"count_{m}").cast("double")).alias(f)
            for m, f in zip(MEASURES, FEATURES, strict=True)
        ],
    )


@dataclass(frozen=True)
class PlayerClusters:
    """Per-spelling totals and player profiles, checkpointed, and the fitted clustering."""

    totals: DataFrame
    profiles: DataFrame
    model: ProfileClusters

    def assignments(self) -> DataFrame:
        """Every complete profile with its cluster."""
        return self.model.assign(self.profiles).select(PLAYER, *FEATURES, "cluster")

    def centers(self) -> DataFrame:
        """Per cluster: members, centre coordinates and within-cluster sum of squares."""
        return self.model.summary(self.profiles)

    def labels(self) -> DataFrame:
        """player_id and cluster of every clustered profile."""
        return self.model.assign(self.profiles).select(PLAYER, "cluster")

    def release(self) -> None:
        self.profiles.unpersist()
        self.totals.unpersist()


def fit_player_clusters(
    shots: DataFrame,
    k: int = CLUSTER_COUNT,
    seed: int = CLUSTER_SEED,
    partitions: int | None = None,
) -> PlayerClusters:
    """Fit k-means on the complete profiles of all players.

    The shots are read once, into per-spelling totals (one small row per
    player spelling); both they and the profiles derived from them are
    checkpointed, so later reports neither rescan the shots nor hold memory.
    """
    totals = durable(player_name_totals(shots))
    profiles = durable(profiles_from_totals(totals))
    model = fit_profile_clusters(profiles, PLAYER, FEATURES, k=k, seed=seed, partitions=partitions)
    return PlayerClusters(totals, profiles, model)


def chosen_assignments(
    clusters: PlayerClusters, players: Sequence[str] = CHOSEN_PLAYERS
) -> DataFrame:
    """The chosen players' profiles with their cluster; the fit used all players."""
    return clusters.assignments().where(id_filter(PLAYER, players))


def cluster_report(clusters: PlayerClusters, players: Sequence[str] = CHOSEN_PLAYERS) -> DataFrame:
    """Chosen players' successes, attempts and rate_pct per name spelling, with the cluster.

    Read from the per-spelling totals of the fit, so the shots are not scanned again.
    """
    rates = clusters.totals.where(id_filter(PLAYER, players)).select(
        PLAYER, NAME, "successes", F.col("n_shots").alias("attempts")
    )
    labels = clusters.labels().where(id_filter(PLAYER, players))
    return with_rate(rates.join(labels, PLAYER, "inner")).select(
        PLAYER, NAME, "successes", "attempts", "rate_pct", "cluster"
    )


def hit_rate_per_cluster(clusters: PlayerClusters) -> DataFrame:
    """Per cluster: players, and successes, attempts and rate_pct over their shots.

    Null-id shots belong to the null-id profile, so the join on the id is
    null-safe. Both sides hold about one row per player.
    """
    per_player = clusters.totals.groupBy(PLAYER).agg(
        F.sum("successes").alias("successes"), F.sum("n_shots").alias("attempts")
    )
    labels = clusters.labels()
    joined = per_player.join(labels, per_player[PLAYER].eqNullSafe(labels[PLAYER]), "inner")
    return with_rate(
        joined.groupBy("cluster").agg(
            F.count(F.lit(1)).alias("players"),
            F.sum("successes").alias("successes"),
            F.sum("attempts").alias("attempts"),
        )
    ).select("cluster", "players", "successes", "attempts", "rate_pct")


def cost_by_k(
    shots: DataFrame,
    ks: Sequence[int] = tuple(range(2, 11)),
    seed: int = CLUSTER_SEED,
    parallelism: int = 4,
) -> DataFrame:
    """Within-cluster sum of squares of the profile clustering for each k, to choose k.

    The profile table is computed once and shared by every fit; up to
    ``parallelism`` fits run at once as concurrent Spark jobs, as MLlib's
    model selection does. Values of k above the number of distinct complete
    profiles cannot be fitted; their rows have a null cost and cluster size.
    """
    spark = shots.sparkSession
    profiles = profiles_from_totals(durable(player_name_totals(shots))).persist()

    def fit(k: int) -> tuple[int, float, int]:
        model = fit_profile_clusters(profiles, PLAYER, FEATURES, k=k, seed=seed)
        summary = model.summary(profiles).agg(
            F.sum("within_ss").alias("within_ss"), F.min("members").alias("smallest_cluster")
        ).first()
        return k, float(summary["within_ss"]), int(summary["smallest_cluster"])

    try:
        _, distinct_points = point_counts(profiles, FEATURES)
        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            rows = list(pool.map(lambda k: fit(k) if k <= distinct_points else (k, None, None), ks))
    finally:
        profiles.unpersist()
    schema = StructType(
        [
            StructField("k", IntegerType(), False),
            StructField("within_ss", DoubleType(), True),
            StructField("smallest_cluster", LongType(), True),
        ]
    )
    return spark.createDataFrame(rows, schema)


def cluster_stability(
    shots: DataFrame,
    k: int = CLUSTER_COUNT,
    seed: int = CLUSTER_SEED,
    partitions: int | None = None,
    variants: Sequence[tuple[int, int]] = ((2, 1), (3, 1), (1, 2), (1, 8)),
    parallelism: int = 4,
) -> DataFrame:
    """Agreement of cluster labels between the standard fit and fits with another seed or partitioning.

    One row per variant: seed, partitions, items, same_label_share and
    adjusted_rand. Labels are comparable across fits because clusters are
    numbered by sorted centres; the adjusted Rand index ignores numbering.
    Agreement comes from the k x k contingency table of the two labelings, so
    no pairs of players are formed. Up to ``parallelism`` variants are fitted
    at once as concurrent Spark jobs.
    """
    profiles = profiles_from_totals(durable(player_name_totals(shots))).persist()
    try:
        base = fit_profile_clusters(profiles, PLAYER, FEATURES, k=k, seed=seed, partitions=partitions)
        base_labels = base.assign(profiles).select(PLAYER, F.col("cluster").alias("base"))

        def compare(variant: tuple[int, int]) -> tuple[int, int, int, float, float]:
            other_seed, other_partitions = variant
            other = fit_profile_clusters(
                profiles, PLAYER, FEATURES, k=k, seed=other_seed, partitions=other_partitions
            )
            other_labels = other.assign(profiles).select(PLAYER, F.col("cluster").alias("other"))
            contingency = (
                base_labels.join(other_labels, base_labels[PLAYER].eqNullSafe(other_labels[PLAYER]))
                .groupBy("base", "other")
                .agg(F.count(F.lit(1)).alias("n"))
            )
            agreement = label_agreement(contingency, "base", "other").first()
            return (
                other_seed,
                other_partitions,
                int(agreement["items"]),
                float(agreement["same_label_share"]),
                float(agreement["adjusted_rand"]),
            )

        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            results = list(pool.map(compare, variants))
    finally:
        profiles.unpersist()
    schema = StructType(
        [
            StructField("seed", IntegerType(), False),
            StructField("partitions", IntegerType(), False),
            StructField("items", LongType(), False),
            StructField("same_label_share", DoubleType(), False),
            StructField("adjusted_rand", DoubleType(), False),
        ]
    )
    return shots.sparkSession.createDataFrame(results, schema)


# ---------------------------------------------------------------- table forms


def shots_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, SHOT_LOGS)


def player_shot_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return player_profiles(shots_table(spark, tables_dir))


def player_hit_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hit_rates(shots_table(spark, tables_dir))


def chosen_player_hit_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return chosen_hit_rates(shots_table(spark, tables_dir))


def chosen_player_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return chosen_player_shots(shots_table(spark, tables_dir))


def shot_made_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return made_flags(shots_table(spark, tables_dir))


def name_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return player_name_variants(shots_table(spark, tables_dir))


def distinct_shots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shot_log_dedup(shots_table(spark, tables_dir))


def roster_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return roster_name_mismatches(shots_table(spark, tables_dir), read_table(spark, tables_dir, PLAYERS))


def player_feature_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feature_vectors(shots_table(spark, tables_dir))


def incomplete_player_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return incomplete_profiles(shots_table(spark, tables_dir))


def shot_type_hit_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hit_rate_by_shot_type(shots_table(spark, tables_dir))


def defender_distance_hit_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hit_rate_by_defender_band(shots_table(spark, tables_dir))


def player_cluster_centers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fit_player_clusters(shots_table(spark, tables_dir)).centers()


def player_cluster_assignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fit_player_clusters(shots_table(spark, tables_dir)).assignments()


def chosen_player_assignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return chosen_assignments(fit_player_clusters(shots_table(spark, tables_dir)))


def player_cluster_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cluster_report(fit_player_clusters(shots_table(spark, tables_dir)))


def hit_rate_by_cluster(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hit_rate_per_cluster(fit_player_clusters(shots_table(spark, tables_dir)))


def kmeans_cost_by_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cost_by_k(shots_table(spark, tables_dir))


def player_cluster_stability(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cluster_stability(shots_table(spark, tables_dir))
