"""Shot zones, shot chances and joint ratings, checked by their laws and by brute force."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyframe.plans import shot_models, shots
from tests.test_shot_skill import shot_log

CENTERS = ["center_shot_dist", "center_close_def_dist", "center_shot_clock"]


def test_zones_are_clusters_of_all_shots(spark, data_dir):
    log = shots.shots_table(spark, str(data_dir / "sf0.01"))
    rows = shot_models.shot_zones(log).toPandas()
    centers = rows.groupby("zone")[CENTERS].first().sort_index()
    assert len(centers) == 4 and (rows.groupby("zone")[CENTERS].nunique() == 1).all(axis=None)
    raw = log.select("player_id", *shots.MEASURES, shots.made_flag("shot_result").alias("made")).toPandas()
    raw = raw.dropna(subset=list(shots.MEASURES))
    points = raw[list(shots.MEASURES)].to_numpy()
    distance = ((points[:, None] - centers.to_numpy()) ** 2).sum(axis=2)
    raw["zone"] = distance.argmin(axis=1)
    means = raw.groupby("zone")[list(shots.MEASURES)].mean()
    assert np.allclose(means.to_numpy(), centers.to_numpy(), rtol=1e-3)
    want = raw.dropna(subset=["player_id"]).groupby(["player_id", "zone"])["made"].agg(["sum", "count"])
    got = rows.set_index(["player_id", "zone"])[["successes", "attempts"]]
    assert len(got) == len(want)
    assert (got.sort_index().to_numpy() == want.sort_index().to_numpy()).all()
    for _, player in rows.groupby("player_id"):
        order = sorted(zip(-player.successes / player.attempts, -player.attempts, player.zone))
        assert player.loc[player.best, "zone"].tolist() == [order[0][2]]


def test_zones_need_four_distinct_shots(spark):
    rows = [dict(player_id=1, shot_dist=float(i % 3), close_def_dist=1.0, shot_clock=2.0) for i in range(9)]
    with pytest.raises(ValueError, match="at least 4 distinct"):
        shot_models.shot_zones(shot_log(spark, rows))


def test_chances_beat_the_overall_rate_on_held_out_games(spark, data_dir):
    log = shots.shots_table(spark, str(data_dir / "sf0.1"))
    spoiled = log.withColumn("shot_result", F.when(F.col("game_id") % 5 != 0, F.col("shot_result")))
    chances = [r.chance for r in shot_models.shot_chances(log).orderBy("game_id", "player_id", "shot_number", "chance").collect()]
    again = [r.chance for r in shot_models.shot_chances(spoiled).orderBy("game_id", "player_id", "shot_number", "chance").collect()]
    assert chances == pytest.approx(again, abs=1e-12)
    held_out = log.where("game_id % 5 = 0").select("game_id", "player_id", "shot_number", *shots.MEASURES,
                                                   (F.col("shot_result") == "made").alias("made")).fillna({"made": False})
    base = log.where("game_id % 5 <> 0").agg(F.avg((F.coalesce("shot_result", F.lit("")) == "made").cast("int"))).first()[0]
    # Copies of a shot have equal chances, so one of them stands for all.
    one = shot_models.shot_chances(log).groupBy("game_id", "player_id", "shot_number").agg(F.first("chance").alias("chance"))
    keys = ["game_id", "player_id", "shot_number"]
    joined = held_out.dropna(subset=keys).join(one, keys)
    made = F.col("made").cast("int")
    error, plain = joined.agg(F.avg((F.col("chance") - made) ** 2), F.avg((F.lit(base) - made) ** 2)).first()
    assert len(chances) == held_out.count()
    assert error < 0.98 * plain


def test_chances_are_never_null(spark):
    rows = [dict(game_id=g, player_id=g, shot_number=1, shot_dist=d, close_def_dist=c, shot_clock=c, shot_result=r)
            for g, d, c, r in [(1, 2.0, 3.0, "made"), (2, 25.0, 1.0, "missed"), (3, 2.5, None, "made"),
                               (5, None, None, None), (10, float("nan"), 1e9, "made"), (15, -3.0, 4.0, "x")]]
    got = shot_models.shot_chances(shot_log(spark, rows)).collect()
    assert sorted(r.game_id for r in got) == [5, 10, 15] and all(0 <= r.chance <= 1 for r in got)
    for learned in ([], rows[:1]):  # nothing to learn from, or one result only
        got = shot_models.shot_chances(shot_log(spark, learned + rows[3:])).collect()
        assert len(got) == 3 and all(0 < r.chance < 1 for r in got)


def brute_ratings(log, ridge=20.0):
    """Effects from the dense normal equations."""
    rows = log.select("player_id", "closest_defender_player_id", (F.coalesce("shot_result", F.lit("")) == "made").alias("made"))
    rows = rows.toPandas().dropna()
    shooters, s = np.unique(rows.player_id, return_inverse=True)
    defenders, d = np.unique(rows.closest_defender_player_id, return_inverse=True)
    design = np.zeros((len(rows), len(shooters) + len(defenders)))
    design[np.arange(len(rows)), s] = 1
    design[np.arange(len(rows)), len(shooters) + d] = 1
    made = rows.made.astype(float).to_numpy()
    effects = np.linalg.solve(design.T @ design + ridge * np.eye(design.shape[1]), design.T @ (made - made.mean()))
    rates = effects + made.mean()
    return {("shooter", int(p)): r for p, r in zip(shooters, rates)} | {
        ("defender", int(p)): r for p, r in zip(defenders, rates[len(shooters):])}


def test_ratings_solve_the_joint_equations(spark, data_dir):
    log = shots.shots_table(spark, str(data_dir / "sf0.01"))
    got = shot_models.shooter_defender_ratings(log).collect()
    want = brute_ratings(log)
    assert {(r.role, r.player_id) for r in got} == set(want)
    assert max(abs(r.rate - want[r.role, r.player_id]) for r in got) < 1e-9


def test_ratings_of_few_shots(spark):
    assert shot_models.shooter_defender_ratings(shot_log(spark, [])).isEmpty()
    always = [dict(player_id=1, closest_defender_player_id=2, shot_result="made")] * 3
    got = shot_models.shooter_defender_ratings(shot_log(spark, always)).collect()
    assert sorted((r.role, r.player_id, r.attempts, r.rate) for r in got) == [("defender", 2, 3, 1.0), ("shooter", 1, 3, 1.0)]
