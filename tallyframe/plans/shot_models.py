"""Models learned from the shot log: shot zones, shot chances and joint ratings.

Each model is learned from a folded table whose size depends on the values that occur,
not on the number of shots: equal shots, cells of similar shots, or pairs of players.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.defaults import CLUSTER_SEED, HELD_OUT_EVERY, RATING_RIDGE, ZONE_COUNT
from tallyframe.functions import all_present, made_flag, ratio
from tallyframe.operators import fit_profile_clusters, success_counts, with_rate
from tallyframe.plans.shot_skill import DEFENDER
from tallyframe.plans.shots import MEASURES, PLAYER, RESULT, shots_table
from tallyframe.session import durable

# ---------------------------------------------------------------- zones

# Zone centres may still move by this many feet or seconds when the fit ends.
ZONE_TOLERANCE = 1e-5


def shot_zones(shots: DataFrame, k: int = ZONE_COUNT, seed: int = CLUSTER_SEED) -> DataFrame:
    """Every player's hit rate in each of ``k`` zones of similar shots, and their best zone.

    Zones are k-means clusters of all shots whose distance, defender distance and shot
    clock are known. The fit sees each distinct combination once, weighted by its shots.
    Fewer than ``k`` distinct shots is an error. Per player and zone: successes,
    attempts, rate_pct, the zone's centre, and ``best``, true for the player's zone with
    the highest rate (ties by more attempts, then by lower number).
    """
    complete = shots.select(PLAYER, *MEASURES, RESULT).where(all_present(MEASURES))
    points = durable(complete.groupBy(*MEASURES).agg(F.count(F.lit(1)).alias("shots")))
    zones = fit_profile_clusters(points, MEASURES, MEASURES, k=k, seed=seed, tol=ZONE_TOLERANCE, weight="shots")
    placed = complete.where(F.col(PLAYER).isNotNull()).select(PLAYER, zones.nearest().alias("zone"), RESULT)
    rates = with_rate(success_counts(placed, [PLAYER, "zone"], RESULT))
    best = rates.groupBy(PLAYER).agg(
        F.min(F.struct(-ratio("successes", "attempts"), -F.col("attempts"), "zone"))["zone"].alias("best_zone")
    )
    centers = zones.centers_frame(shots.sparkSession, [f"center_{m}" for m in MEASURES])
    return (
        rates.join(best, PLAYER)
        .join(F.broadcast(centers.withColumnRenamed("cluster", "zone")), "zone")
        .select(
            PLAYER, "zone", "successes", "attempts", "rate_pct",
            (F.col("zone") == F.col("best_zone")).alias("best"), *[f"center_{m}" for m in MEASURES],
        )
    )


# ---------------------------------------------------------------- chances

# Per measure, the width of a cell and the points where the log odds may change slope.
CHANCE_MEASURES = {
    "shot_dist": (1.0, (0.0, 3.0, 6.0, 10.0, 16.0, 22.0, 26.0, 32.0)),
    "close_def_dist": (0.5, (0.0, 2.0, 4.0, 6.0, 10.0)),
    "shot_clock": (1.0, (0.0, 3.0, 7.0, 15.0, 21.0)),
}
CHANCE_CEILING = 60.0


def _cell(measure: str) -> Column:
    """The measure's cell, as the cell's lower end; null when it is missing or not a number."""
    width, _ = CHANCE_MEASURES[measure]
    value = F.greatest(F.lit(0.0), F.least(F.col(measure), F.lit(CHANCE_CEILING)))
    return F.when(F.col(measure).isNotNull() & ~F.isnan(measure), F.floor(value / width) * width).alias(measure)


def _chance_features(cells: DataFrame) -> DataFrame:
    """``cells`` with the vector ``features``: whether each measure is known, and its bends."""
    names, columns = [], []
    for measure, (_, bends) in CHANCE_MEASURES.items():
        value = F.col(measure)
        parts = [value.isNull().cast("double")]
        parts += [F.coalesce(F.greatest(value - b, F.lit(0.0)) / 10, F.lit(0.0)) for b in bends]
        for i, part in enumerate(parts):
            names.append(f"_{measure}_{i}")
            columns.append(part.alias(names[-1]))
    wide = cells.select("*", *columns)
    return VectorAssembler(inputCols=names, outputCol="features").transform(wide).drop(*names)


def shot_chances(shots: DataFrame, held_out_every: int = HELD_OUT_EVERY) -> DataFrame:
    """The chance of every shot of the held-out games, learned from the other games.

    A logistic regression whose log odds bend with shot distance, defender distance and
    shot clock. It learns from counts per cell of similar shots, so one pass over the log
    is enough. Games whose id is divisible by ``held_out_every`` are held out; every row
    of theirs comes back with game_id, player_id, shot_number and chance, also where
    measures are missing. Without any shot to learn from, every chance is one half.
    """
    held_out = F.coalesce(F.col("game_id") % held_out_every == 0, F.lit(False))
    cells = [_cell(m) for m in CHANCE_MEASURES]
    learn = shots.where(~held_out).select(*cells, made_flag(RESULT).alias("made"))
    learn = durable(learn.groupBy(*CHANCE_MEASURES, "made").agg(F.count(F.lit(1)).cast("double").alias("shots")))
    asked = shots.where(held_out).select("game_id", PLAYER, "shot_number", *cells)
    total = learn.agg(F.sum("shots").alias("shots"), F.sum(F.col("shots") * F.col("made")).alias("made")).first()
    if not total["shots"] or total["made"] in (0.0, total["shots"]):
        constant = ((total["made"] or 0.0) + 1) / ((total["shots"] or 0.0) + 2)
        return asked.select("game_id", PLAYER, "shot_number", F.lit(constant).alias("chance"))
    model = LogisticRegression(
        featuresCol="features", labelCol="made", weightCol="shots", regParam=1e-5, maxIter=200
    ).fit(_chance_features(learn))
    scored = model.transform(_chance_features(asked))
    return scored.select("game_id", PLAYER, "shot_number", vector_to_array("probability")[1].alias("chance"))


# ---------------------------------------------------------------- ratings

_NODE = ("role", PLAYER)


@dataclass(frozen=True)
class _Sums:
    """Sums over all players that set the next step of the conjugate gradient."""

    pq: float
    rr: float
    rq: float
    qq: float


def shooter_defender_ratings(
    shots: DataFrame, ridge: float = RATING_RIDGE, tolerance: float = 1e-10, max_rounds: int = 200
) -> DataFrame:
    """Joint success rates of shooters and of the defenders they face.

    Each shooter has an effect a and each defender an effect b that together minimise the
    squared errors of ``base + a + b`` over all attempts, plus ``ridge`` times the squares
    of all effects; base is the overall rate. Per player and role: attempts and
    ``rate``, base plus the effect.

    The normal equations have one row per player and role. They are solved by conjugate
    gradients over the table of pairs that met: each round is a join and a sum per
    player, and only four sums reach the driver. Ends when no residual is larger than
    ``tolerance`` times the first ones, together; an error after ``max_rounds``.
    """
    faced = shots.select(PLAYER, F.col(DEFENDER).alias("defender"), made_flag(RESULT).alias("made")).where(
        F.col(PLAYER).isNotNull() & F.col(DEFENDER).isNotNull()
    )
    pairs = durable(faced.groupBy(PLAYER, "defender").agg(F.count(F.lit(1)).alias("n"), F.sum("made").alias("made")))
    base = pairs.agg(ratio(F.sum("made"), F.sum("n"))).first()[0]
    if base is None:
        return shots.sparkSession.createDataFrame([], f"{PLAYER} bigint, role string, attempts bigint, rate double")

    def meetings(role: str, player: str, other: str) -> DataFrame:
        other_role = "defender" if role == "shooter" else "shooter"
        return pairs.select(
            F.lit(role).alias("role"), F.col(player).alias(PLAYER),
            F.lit(other_role).alias("other_role"), F.col(other).alias("other"), "n", "made",
        )

    met = durable(meetings("shooter", PLAYER, "defender").unionByName(meetings("defender", "defender", PLAYER)))
    # x: effects, r: what the equations still lack, d: their diagonal, p: the direction of search.
    state = met.groupBy(*_NODE).agg(F.sum("n").alias("attempts"), F.sum("made").alias("made")).select(
        *_NODE, "attempts", (F.col("attempts") + ridge).alias("d"), F.lit(0.0).alias("x"),
        (F.col("made") - F.col("attempts") * base).alias("r"),
    ).withColumn("p", F.col("r") / F.col("d"))
    first = None
    for _ in range(max_rounds):
        others = state.select(F.col("role").alias("other_role"), F.col(PLAYER).alias("other"), F.col("p").alias("other_p"))
        pulled = met.join(others, ["other_role", "other"]).groupBy(*_NODE).agg(
            F.sum(F.col("n") * F.col("other_p")).alias("pull")
        )
        state = durable(state.join(pulled, list(_NODE)).withColumn("q", F.col("d") * F.col("p") + F.col("pull")).drop("pull"))
        sums = _Sums(*state.agg(
            F.sum(F.col("p") * F.col("q")), F.sum(F.col("r") ** 2 / F.col("d")),
            F.sum(F.col("r") * F.col("q") / F.col("d")), F.sum(F.col("q") ** 2 / F.col("d")),
        ).first())
        first = sums.rr if first is None else first
        if sums.rr <= tolerance**2 * first:
            return state.select(PLAYER, "role", "attempts", (F.col("x") + base).alias("rate"))
        step = sums.rr / sums.pq
        turn = max(0.0, (sums.rr - 2 * step * sums.rq + step**2 * sums.qq) / sums.rr)
        left = F.col("r") - step * F.col("q")
        state = state.select(
            *_NODE, "attempts", "d", (F.col("x") + step * F.col("p")).alias("x"), left.alias("r"),
            (left / F.col("d") + turn * F.col("p")).alias("p"),
        )
    raise ValueError(f"the ratings did not settle in {max_rounds} rounds")


# ---------------------------------------------------------------- table forms


def player_shot_zones(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shot_zones(shots_table(spark, tables_dir))


def held_out_shot_chances(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shot_chances(shots_table(spark, tables_dir))


def joint_player_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shooter_defender_ratings(shots_table(spark, tables_dir))
