"""Shooting skill: results against expectation, hardest defenders and streaks.

Every job first folds the shots into counts per player and circumstance, so a player
who takes a large share of all shots sends few rows through the shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.functions import made_flag, ratio
from tallyframe.operators import success_counts, with_rate
from tallyframe.plans.shots import NAME, PLAYER, RESULT, shots_table
from tallyframe.sources.tables import PLAYERS, read_table

DEFENDER = "closest_defender_player_id"


def hits_vs_expected(shots: DataFrame) -> DataFrame:
    """Per player_id, successes beside those that all players together would make.

    ``expected`` sums, over the player's attempts, the success rate of all attempts
    from the same distance in whole feet. Null ids form one row. Over all players,
    expected and successes add up to the same total.
    """
    foot = F.floor("shot_dist").alias("foot")
    counts = success_counts(shots.select(PLAYER, foot, RESULT), [PLAYER, "foot"], RESULT)
    rates = counts.groupBy(F.col("foot").alias("rate_foot")).agg(
        ratio(F.sum("successes"), F.sum("attempts")).alias("rate")
    )
    return (
        counts.join(rates, F.col("foot").eqNullSafe(F.col("rate_foot")))
        .groupBy(PLAYER)
        .agg(
            F.sum("successes").alias("successes"),
            F.sum("attempts").alias("attempts"),
            F.sum(F.col("attempts") * F.col("rate")).alias("expected"),
        )
    )


def toughest_defenders(shots: DataFrame, roster: DataFrame) -> DataFrame:
    """Per player, the closest defender against whom the smallest share of shots goes in.

    Ties go to the defender faced more often, then to the smaller id. The lowest
    (rate, attempts, id) is one aggregate, so the pairs are never sorted. Names come
    from ``roster`` and are null for ids that it lacks.
    """
    faced = shots.select(PLAYER, F.col(DEFENDER).alias("defender_id"), RESULT).where(
        F.col(PLAYER).isNotNull() & F.col(DEFENDER).isNotNull()
    )
    pairs = success_counts(faced, [PLAYER, "defender_id"], RESULT)
    order = F.struct(
        ratio("successes", "attempts").alias("rate"), (-F.col("attempts")).alias("fewer"), "defender_id", "successes"
    )
    hardest = pairs.groupBy(PLAYER).agg(F.min(order).alias("_h")).select(
        PLAYER, "_h.defender_id", "_h.successes", (-F.col("_h.fewer")).alias("attempts")
    )
    shooters = roster.select(PLAYER, NAME)
    defenders = roster.select(F.col(PLAYER).alias("defender_id"), F.col(NAME).alias("defender_name"))
    named = hardest.join(shooters, PLAYER, "left").join(defenders, "defender_id", "left")
    return with_rate(named).select(
        PLAYER, NAME, "defender_id", "defender_name", "successes", "attempts", "rate_pct"
    )


def longest_hit_streaks(shots: DataFrame) -> DataFrame:
    """Per player, the longest run of made shots within one game, and where it began.

    Rows with the same player, game and shot number are one shot, made if any of them
    says so. Missing numbers do not end a run. Ties go to the smaller game, then to the
    earlier shot. Players without a made shot have a streak of 0 and no place.
    """
    single = (
        shots.select(PLAYER, "game_id", "shot_number", RESULT)
        .where(F.col(PLAYER).isNotNull())
        .groupBy(PLAYER, "game_id", "shot_number")
        .agg(F.max(made_flag(RESULT)).alias("made"))
    )
    # Made shots with the same number of earlier misses in their game form one run.
    so_far = Window.partitionBy(PLAYER, "game_id").orderBy("shot_number")
    runs = (
        single.withColumn("misses", F.sum(1 - F.col("made")).over(so_far))
        .groupBy(PLAYER, "game_id", "misses")
        .agg(
            F.sum("made").alias("streak"),
            F.min(F.when(F.col("made") == 1, F.col("shot_number"))).alias("first_shot_number"),
        )
    )
    game = F.when(F.col("streak") > 0, F.col("game_id")).alias("game_id")
    best = runs.groupBy(PLAYER).agg(
        F.min(F.struct((-F.col("streak")).alias("shorter"), game, "first_shot_number")).alias("_b")
    )
    return best.select(PLAYER, (-F.col("_b.shorter")).alias("streak"), "_b.game_id", "_b.first_shot_number")


# ---------------------------------------------------------------- table forms


def player_hits_vs_expected(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hits_vs_expected(shots_table(spark, tables_dir))


def player_toughest_defenders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return toughest_defenders(shots_table(spark, tables_dir), read_table(spark, tables_dir, PLAYERS))


def player_hit_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return longest_hit_streaks(shots_table(spark, tables_dir))
