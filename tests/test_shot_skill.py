"""Hits against expectation, toughest defenders and streaks, on made-up shots and the tables."""

import pytest

from tallyframe.plans import shot_skill
from tallyframe.sources.schemas import shot_log_schema
from tests.reference import assert_matches_reference


def shot_log(spark, rows):
    """Made-up shots given as dicts; other columns are null."""
    names = [f.name for f in shot_log_schema().fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], shot_log_schema())


@pytest.mark.parametrize("name, job", [
    ("player_hits_vs_expected", shot_skill.player_hits_vs_expected),
    ("toughest_defenders", shot_skill.player_toughest_defenders),
    ("longest_hit_streaks", shot_skill.player_hit_streaks),
])
def test_tables_match_reference_sql(spark, data_dir, name, job):
    tables_dir = str(data_dir / "sf0.01")
    assert_matches_reference(job(spark, tables_dir), name, tables_dir)


def test_expected_hits_use_everyones_rate_from_the_same_foot(spark):
    rows = [dict(player_id=p, shot_dist=d, shot_result=r) for p, d, r in [
        (1, 5.0, "made"), (1, 5.9, "Made"), (2, 5.5, "made"), (2, 6.0, "missed"), (None, 5.2, None), (None, None, "made")]]
    got = {r.player_id: (r.successes, r.attempts, r.expected) for r in shot_skill.hits_vs_expected(shot_log(spark, rows)).collect()}
    assert got == {1: (1, 2, 1.0), 2: (1, 2, 0.5), None: (1, 2, 1.5)}


def test_toughest_defender_ties_and_missing_names(spark):
    def faced(player, defender, made, missed):
        row = dict(player_id=player, closest_defender_player_id=defender)
        return [row | dict(shot_result="made")] * made + [row | dict(shot_result="missed")] * missed

    rows = faced(1, 10, 1, 1) + faced(1, 11, 2, 2) + faced(1, 12, 2, 2) + faced(1, 13, 2, 1)
    rows += faced(2, 10, 1, 0) + faced(2, None, 0, 5) + faced(None, 10, 0, 5)
    roster = spark.createDataFrame([(1, "ash"), (12, "cy")], "player_id bigint, player_name string")
    got = [tuple(r) for r in shot_skill.toughest_defenders(shot_log(spark, rows), roster).orderBy("player_id").collect()]
    assert got == [(1, "ash", 11, None, 2, 4, 50.0), (2, None, 10, None, 1, 1, 100.0)]


def test_streaks_end_with_a_miss_or_the_game_but_not_with_a_gap(spark):
    def game(player, game_id, results, first=1, step=1):
        return [dict(player_id=player, game_id=game_id, shot_number=first + i * step,
                     shot_result={"x": "made", "-": "missed", "?": None}[c]) for i, c in enumerate(results)]

    rows = game(1, 7, "xx-xx") + game(1, 8, "xx", step=5) + game(1, 6, "?xx")
    rows += game(2, 1, "--") + game(None, 1, "xxxx")
    rows += game(3, 1, "x-x") + game(3, 1, "xxx")  # one shot reported twice, once as made
    got = {r.player_id: tuple(r)[1:] for r in shot_skill.longest_hit_streaks(shot_log(spark, rows)).collect()}
    assert got == {1: (2, 6, 2), 2: (0, None, None), 3: (3, 1, 1)}


def test_empty_log(spark):
    empty = shot_log(spark, [])
    roster = spark.createDataFrame([], "player_id bigint, player_name string")
    assert shot_skill.hits_vs_expected(empty).isEmpty()
    assert shot_skill.longest_hit_streaks(empty).isEmpty()
    assert shot_skill.toughest_defenders(empty, roster).isEmpty()
