"""Laws that tie the jobs together, checked on the tables with nulls and repeats."""

import pytest
from pyspark.sql import functions as F

from tallyframe.plans import shots, tickets


@pytest.fixture(scope="module")
def odd(data_dir):
    return str(data_dir / "odd")


@pytest.mark.parametrize("job", [tickets.violation_share_by_precinct, tickets.violation_share_by_county,
                                 tickets.violation_share_by_code])
def test_group_shares_add_up_to_the_overall_share(spark, odd, job):
    overall = tickets.violation_share_typed(spark, odd).first()
    sums = job(spark, odd).agg(F.sum("matched").alias("m"), F.sum("total").alias("t"),
                               F.max(F.col("matched") > F.col("total")).alias("over")).first()
    assert (sums.m, sums.t) == (overall.matched, overall.total)
    assert not sums.over


def test_colour_spelling_counts_add_up(spark, odd):
    overall = tickets.violation_share_typed(spark, odd).first()
    counts = tickets.color_spellings(spark, odd)
    assert counts.agg(F.sum("n")).first()[0] == overall.total
    listed = counts.where("listed").agg(F.sum("n")).first()[0]
    black = tickets.complete_rows(tickets.tickets_table(spark, odd)).where(tickets.is_black()).count()
    assert listed == black


def test_listed_street_counts_cover_every_match(spark, odd):
    matched = tickets.violation_share_typed(spark, odd).first().matched
    per_code = tickets.listed_street_match_counts(spark, odd).agg(F.sum("n")).first()[0]
    assert per_code >= matched
    assert tickets.matching_violations(spark, odd).count() == matched


def test_top_keys_are_the_head_of_all_counts(spark, odd):
    ranked = sorted(((r.hour_key, r.n) for r in tickets.all_hour_key_counts(spark, odd).collect()),
                    key=lambda kv: (-kv[1], kv[0]))
    assert [tuple(r) for r in tickets.top_hour_keys(spark, odd).collect()] == ranked[:5]
    assert [tuple(r) for r in tickets.busiest_hours_typed(spark, odd).collect()] == ranked[:25]
    invalid = {r.hour_key for r in tickets.invalid_hour_keys(spark, odd).collect()}
    assert invalid <= {k for k, _ in ranked}


def test_incomplete_and_complete_profiles_make_up_all_profiles(spark, odd):
    profiles = {r.player_id for r in shots.player_shot_profiles(spark, odd).collect()}
    incomplete = [r.player_id for r in shots.incomplete_player_profiles(spark, odd).collect()]
    complete = [r.player_id for r in shots.player_feature_vectors(spark, odd).collect()]
    assert len(incomplete) + len(complete) == len(profiles)
    assert set(incomplete) | set(complete) == profiles


def test_shot_type_attempts_add_up_to_the_rows(spark, odd):
    total = shots.shots_table(spark, odd).count()
    assert shots.shot_type_hit_rates(spark, odd).agg(F.sum("attempts")).first()[0] == total
